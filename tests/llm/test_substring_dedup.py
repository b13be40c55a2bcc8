import random

import pytest

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, tokenize
from tradebars.llm import recurrence
from tradebars.llm.substring_dedup import remove_repeated_windows


def assert_matches_reference(actual: list, rows: list[tuple], window: int) -> None:
    rows = sorted(rows)
    tokenized_docs = [tuple(tokenize(text)) for _, text in rows]
    assert sorted(row.doc_id for row in actual) == [doc_id for doc_id, _ in rows]
    by_id = {row.doc_id: row for row in actual}
    for (doc_id, text), words, removed in zip(
        rows, tokenized_docs, corpus.find_repeated_positions(tokenized_docs, window)
    ):
        row = by_id[doc_id]
        assert row.n_words == len(words)
        assert list(map(tuple, row.removed_spans)) == corpus.positions_to_intervals(
            removed
        )
        assert tokenize(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        assert removed or row.text == text


@pytest.mark.parametrize("window", [1, 3, 20])
def test_matches_brute_force(spark, window):
    rows = corpus.generate_overlapping_documents(window)
    assert_matches_reference(
        remove_repeated_windows(documents(spark, rows), window).collect(), rows, window
    )


def test_long_texts_and_many_duplicates_across_hash_batches(spark, monkeypatch):
    monkeypatch.setattr(recurrence, "HASHES_PER_PACK", 1000)
    rng = random.Random(2)
    long_text = generate_text(rng, 80_000)
    duplicate_text = generate_text(rng, 400)
    rows = [
        (2**62, long_text),
        (-(2**62), long_text[5000:]),
        *((i, duplicate_text) for i in range(400)),
    ]
    assert_matches_reference(
        remove_repeated_windows(documents(spark, rows)).collect(), rows, 20
    )


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, "a b c"), (2, " x\n\na\tb  c y\n"), (3, "z a b c ")]
    actual = remove_repeated_windows(
        corpus.with_conflicting_columns(documents(spark, rows)), 3
    ).collect()
    assert {row.doc_id: row.text for row in actual} == {
        1: "a b c",
        2: " x\n\ny\n",
        3: "z ",
    }
    assert corpus.preserves_conflicting_columns(actual)


def test_duplicate_rows_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "x y"),
        (None, "k a b"),
        (None, "p q"),
        (2, "x y z"),
    ]
    actual = (
        remove_repeated_windows(documents(spark, rows), 2)
        .select("doc_id", "text")
        .collect()
    )
    assert corpus.has_same_rows(
        actual, [*rows[:3], (None, "k "), (None, "p q"), (2, "z")]
    )


def test_empty_table(spark):
    assert remove_repeated_windows(documents(spark, [])).collect() == []
