import random
import re

import pytest

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tradebars.llm import decontamination
from tradebars.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text: str | None, items: list[tuple]) -> tuple:
    ngram_index = {}
    for item_id, item_text in items:
        words = tokenize(item_text)
        for i in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[i : i + 10], set()).add(item_id)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for n in set(map(len, ngram_index)):
        for i in range(len(words) - n + 1):
            if words[i : i + n] in ngram_index:
                matched_positions.update(range(i, i + n))
                matched_ids |= ngram_index[words[i : i + n]]
    return (
        len(words),
        corpus.positions_to_intervals(matched_positions),
        sorted(matched_ids - {None}),
    )


def generate_contaminated_corpus(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)
    prefix = generate_text(rng, 11)
    texts = [generate_text(rng, n) for n in (3, 7, 9, 10, 11, 30, 45)] + [
        "Zebra",
        f"{prefix} a",
        f"{prefix} b",
    ]
    items = [
        *enumerate([*texts, None, "", "?!"]),
        (5, texts[5]),
        (None, generate_text(rng, 12)),
    ]
    rows = corpus.generate_overlapping_documents(seed, 20)
    for doc_id in range(1000, 1120):
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, 0, rng.randrange(len(words) + 1)])
        excerpt = rng.choice([" ", ", ", "_\n"]).join(
            words[start : start + rng.choice([9, 10, 50])]
        )
        cased_excerpt = excerpt.encode().upper().decode() if doc_id % 2 else excerpt
        before = generate_text(rng, rng.randint(0, 8))
        after = generate_text(rng, doc_id % 3)
        rows.append((doc_id, f"{before} {cased_excerpt}. {after}"))
    return [*rows, (5000, f"{generate_text(rng, 60_000)} {texts[6]}")], items


@pytest.mark.parametrize("gram, filter_bits", [(6, 2**26), (1, 2**26), (10, 64)])
def test_matches_brute_force_even_with_saturated_bitset(
    spark, monkeypatch, gram, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rows, items = generate_contaminated_corpus(gram)
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA), gram=gram
    )
    actual = [
        (i, n, list(map(tuple, spans)), ids) for i, n, spans, ids in result_df.collect()
    ]
    assert sorted(actual) == sorted(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "b"), (None, "x a-b"), (None, "a"), (2, None)]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows))
    benchmark_df = corpus.with_conflicting_columns(
        documents(spark, [(7, "A b")], BENCHMARK_SCHEMA)
    )
    actual = [
        (i, n, *ids)
        for i, n, _, ids in find_contamination(docs_df, benchmark_df).collect()
    ]
    assert corpus.has_same_rows(
        actual, [(1, 2, 7), (1, 2, 7), (1, 1), (None, 3, 7), (None, 1), (2, 0)]
    )
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert corpus.has_same_rows(
        [row[:2] for row in clean_rows], [(1, "b"), (None, "a"), (2, None)]
    )
    assert corpus.preserves_conflicting_columns(clean_rows)


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = documents(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert find_contamination(docs_df, benchmark_df.limit(0)).collect() == [
        (1, 2, [], [])
    ]
