import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm import corpus
from tests.llm.corpus import documents, tokenize
from tests.support import create_df
from tradebars.llm import mixing
from tradebars.llm.mixing import MixConfig, allocate_copies, mix
from tradebars.llm.tables import assign_round_robin_weights

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {
    "big": 1,
    "mid": 2,
    "small": 5,
    "tiny": 5,
    "": 1,
    None: 2,
    "blank": 5,
    "banned": 0,
}


def generate_documents() -> list[tuple]:
    rng = random.Random(9)
    counts = {"big": 900, "mid": 120, "small": 60, "tiny": 1, "": 90, None: 200}
    counts |= {"banned": 9, "unweighted": 5}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(i, "w\t" * rng.randint(0, 40), source) for i, source in enumerate(sources)]
    return [*rows, (-1, None, "blank"), (-2, None, "big")]


def create_weights_df(spark, weights: dict):
    return create_df(spark, "source string, weight long", weights.items())


def reference_water_filling(source_sizes: dict, config: MixConfig) -> dict:
    targets, remaining = dict.fromkeys(source_sizes, 0), Fraction(config.budget) * sum(
        source_sizes.values()
    )
    uncapped = {source for source in source_sizes if WEIGHTS.get(source)}
    while uncapped:
        total_weight = sum(WEIGHTS[source] for source in uncapped)
        targets |= {
            source: remaining * WEIGHTS[source] / total_weight for source in uncapped
        }
        caps = {
            source: Fraction(config.max_epochs) * source_sizes[source]
            for source in uncapped
        }
        capped = {source: cap for source, cap in caps.items() if targets[source] > cap}
        if not capped:
            break
        targets, remaining, uncapped = (
            targets | capped,
            remaining - sum(capped.values()),
            uncapped - set(capped),
        )
    return targets


@pytest.mark.parametrize(
    "recipe, slot_bits",
    [(MixConfig(), 12), (MixConfig(1.25, 1.5), 2), (MixConfig(9), 12)],
)
def test_allocation_meets_water_filling_targets_within_half_a_document(
    spark, monkeypatch, recipe, slot_bits
):
    monkeypatch.setattr(mixing, "SLOT_BITS", slot_bits)
    rows = generate_documents()
    source_sizes = Counter()
    sampled_sizes = Counter()
    allocation_df = allocate_copies(
        documents(spark, rows, DOCUMENTS_SCHEMA),
        create_weights_df(spark, WEIGHTS),
        recipe,
    )
    allocation_by_id = {row.doc_id: row for row in allocation_df.collect()}
    for doc_id, text, source in rows:
        source_sizes[source] += len(tokenize(text))
        sampled_sizes[source] += allocation_by_id[doc_id].taken
    targets = reference_water_filling(source_sizes, recipe)
    for doc_id, text, source in rows:
        row = allocation_by_id[doc_id]
        assert (row.size, row.source_size) == (
            len(tokenize(text)),
            source_sizes[source],
        )
        assert row.target == pytest.approx(float(targets[source]))
        assert row.taken == row.copies * row.size
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )


def test_mix_matches_allocation_and_is_deterministic_per_seed(spark):
    docs_df = corpus.with_conflicting_columns(
        documents(spark, generate_documents(), DOCUMENTS_SCHEMA)
    )
    weights_df = create_weights_df(spark, WEIGHTS)
    expected = {
        (r.doc_id, i)
        for r in allocate_copies(docs_df, weights_df).collect()
        for i in range(r.copies)
    }
    mixed_df = mix(docs_df.repartition(5), weights_df)
    rows = mixed_df.collect()
    assert corpus.has_same_rows([(row.doc_id, row.epoch) for row in rows], expected)
    assert corpus.preserves_conflicting_columns(rows) and corpus.has_no_python_udfs(
        mixed_df
    )
    assert {
        (r.doc_id, r.epoch)
        for r in mix(docs_df, weights_df, MixConfig(seed=1)).collect()
    } != expected


def test_handles_duplicate_rows_null_ids_and_long_text(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (None, "w " * 300_000, "y"),
    ]
    allocation_df = allocate_copies(
        documents(spark, rows, DOCUMENTS_SCHEMA),
        create_weights_df(spark, {"x": 1, "y": 1}),
    )
    expected = [(1, 15.0, 3), (1, 15.0, 3), (None, 15.0, 3), (None, 299_990.0, 1)]
    assert corpus.has_same_rows(
        allocation_df.select("doc_id", "target", "copies").collect(), expected
    )


def test_nan_and_null_weights_are_treated_as_zero(spark):
    docs_df = documents(
        spark, [(1, "a b", "x"), (2, "c d", "y"), (3, "e f", "z")], DOCUMENTS_SCHEMA
    )
    weights = [("x", 1.0), ("x", float("nan")), ("y", float("nan")), ("z", None)]
    allocation_df = allocate_copies(
        docs_df, create_df(spark, "source string, weight double", weights)
    )
    assert dict(allocation_df.select("doc_id", "taken").collect()) == {1: 6, 2: 0, 3: 0}


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "Z", "a", "～", "😀", None]
    docs_df = documents(
        spark, [(1, "", source) for source in sources * 2], DOCUMENTS_SCHEMA
    )
    assert dict(assign_round_robin_weights(docs_df).collect()) == dict(
        zip(sources, [5, 2, 1, 5, 2, 1])
    )


def test_empty_table(spark):
    empty_df = documents(spark, [], DOCUMENTS_SCHEMA)
    assert (
        allocate_copies(empty_df, assign_round_robin_weights(empty_df)).collect() == []
    )
