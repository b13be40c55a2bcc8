import os
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tradebars.llm.queries import VOCABULARY_FILE
from tradebars.llm.token_counts import UnigramCounter, count_tokens

# Appended to a SentencePiece file, these bytes set trainer_spec.model_type to UNIGRAM.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = (
        [(f"<0x{byte:02X}>", 0.0) for byte in range(256)] if byte_fallback else []
    )
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


# A small alphabet and integer scores produce many tied segmentations.
@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("abé▁😀", max_size=14),
    st.booleans(),
)
def test_counts_match_unigram_tokenizer_for_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    expected = len(build_reference_model(scores, byte_fallback).tokenize(text))
    assert UnigramCounter(scores, byte_fallback).count(text) == expected


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0, "c": -9.0}
    assert UnigramCounter(scores, False).count("abcd") == 3


def test_document_token_counts_match_unigram_tokenizer(spark, model_path):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    piece_ids = [
        i for i in range(len(model)) if not model.is_byte(i) and i > model.eos_id()
    ]
    reference_model = build_reference_model(
        dict(zip(model.id_to_piece(piece_ids), model.get_score(piece_ids))), True
    )
    edge_case_texts = [
        generate_text(random.Random(5), 30_000),
        "ab" * 20_000,
        "a      b  ",
    ]
    rows = corpus.generate_overlapping_documents(5) + [
        (None, text) for text in edge_case_texts * 2
    ]
    df = corpus.with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    actual = count_tokens(df, model_path).collect()
    assert len(actual) == len(rows) and corpus.preserves_conflicting_columns(actual)
    for row in actual:
        assert row.n_tokens == len(
            reference_model.tokenize(model.normalize(row.text or ""))
        )


def test_sentence_token_counts_match_sentencepiece(model_path):
    proto = Path(model_path).read_bytes() + UNIGRAM_MODEL_TYPE_PROTO
    unigram = sentencepiece.SentencePieceProcessor(model_proto=proto)
    counter = UnigramCounter.of(unigram)
    rng = random.Random(6)
    for text in (generate_text(rng, 30) for _ in range(200)):
        assert counter.count(unigram.normalize(text)) == len(unigram.encode(text))


def test_empty_table(spark, model_path):
    assert count_tokens(documents(spark, []), model_path).collect() == []
