import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tradebars.llm.suffix_array import longest_previous_factors
from tradebars.llm.suffix_dedup import remove_repeated_bytes
from tradebars.llm.texts import to_text_buffer


def assert_matches_reference(actual: list, rows: list[tuple], min_bytes: int) -> None:
    rows = sorted(rows)
    encoded_docs = [(text or "").encode() for _, text in rows]
    assert sorted(row.doc_id for row in actual) == [doc_id for doc_id, _ in rows]
    by_id = {row.doc_id: row for row in actual}
    for (doc_id, text), doc_bytes, removed in zip(
        rows, encoded_docs, corpus.find_repeated_positions(encoded_docs, min_bytes)
    ):
        expected_bytes = bytes(
            byte for i, byte in enumerate(doc_bytes) if i not in removed
        )
        row = by_id[doc_id]
        assert list(map(tuple, row.removed_spans)) == corpus.positions_to_intervals(
            removed
        )
        assert (row.n_bytes, row.kept_bytes) == (len(doc_bytes), expected_bytes)
        assert removed or row.text == text


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("ab\0", max_size=14), max_size=6), st.integers(1, 4))
def test_longest_previous_factors_match_brute_force(strings, min_length):
    suffixes = [s[i:] for s in strings for i in range(len(s) - min_length + 1)]
    match_lengths = [
        max(
            (len(os.path.commonprefix([suffix, other])) for other in suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    _, _, factors = longest_previous_factors(
        to_text_buffer(pa.array(strings, pa.string())), min_length
    )
    assert factors.tolist() == [n if n >= min_length else 0 for n in match_lengths]


@pytest.mark.parametrize("min_bytes, shard_pieces", [(100, 2048), (100, 3), (7, 8)])
def test_matches_brute_force_regardless_of_shard_size(spark, min_bytes, shard_pieces):
    rows = corpus.generate_overlapping_documents(min_bytes + shard_pieces)
    actual = remove_repeated_bytes(
        documents(spark, rows), min_bytes, shard_pieces
    ).collect()
    assert_matches_reference(actual, rows, min_bytes)


def test_long_texts_and_line_shared_by_most_documents(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    shared_line = generate_text(rng, 40).encode()[:98].decode(errors="ignore")
    rows = [(0, long_text), (1, long_text[1000:200_000] + "z" * 150_000)]
    rows += [
        (i, f"{generate_text(rng, 9)} {shared_line} {generate_text(rng, 9)}")
        for i in range(2, 300)
    ]
    assert_matches_reference(
        remove_repeated_bytes(documents(spark, rows), 100, 32).collect(), rows, 100
    )


def test_matches_stop_at_document_boundaries_and_partial_characters_are_dropped(spark):
    rows = [(1, "abc"), (2, "def"), (3, "abcdef"), (4, "wxyzé"), (5, "-wxyzè!")]
    actual = remove_repeated_bytes(
        corpus.with_conflicting_columns(documents(spark, rows)), 4
    ).collect()
    assert_matches_reference(actual, rows, 4)
    assert {row.doc_id: row.text for row in actual}[5] == "-!"
    assert corpus.preserves_conflicting_columns(actual)


def test_drops_partial_characters_but_preserves_replacement_characters(spark):
    rows = [
        (1, "abcdef😀"),
        (2, "\ufffdé abcdef😁\ufffd"),
        (3, "€ghijkl"),
        (4, "ñ↬ghijkl→"),
    ]
    actual = remove_repeated_bytes(documents(spark, rows), 6).collect()
    assert_matches_reference(actual, rows, 6)
    texts = {row.doc_id: row.text for row in actual}
    assert (texts[2], texts[4]) == ("\ufffdé \ufffd", "ñ→")


def test_duplicate_rows_and_null_or_duplicate_ids(spark):
    rows = [(1, "abcdef"), (1, "abcdef"), (1, "uvwxyz")]
    rows += [(None, "+abcd"), (None, None), (2, "wxyz.")]
    actual = (
        remove_repeated_bytes(documents(spark, rows), 4)
        .select("doc_id", "text")
        .collect()
    )
    assert corpus.has_same_rows(
        actual, [*rows[:3], (None, "+"), (None, None), (2, ".")]
    )


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
