import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, tokenize
from tests.support import create_df
from tradebars.llm import frames, jaccard_join
from tradebars.llm.components import connected_components
from tradebars.llm.jaccard_join import (
    deduplicate_by_similarity,
    cluster_near_duplicates,
)
from tradebars.llm.minhash import SimilarityConfig, filter_by_signature


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = tokenize(text)
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    labels, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(doc_id, labels[doc_id], degrees[doc_id]) for doc_id in shingles]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1, "x y z q")
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate a large near-duplicate cluster, a chain, near-threshold pairs and unrelated texts."""
    rng = random.Random(seed)
    texts = [text for _, text in corpus.generate_overlapping_documents(seed, 30)] + [
        "one",
        " one",
        "two words",
    ]
    template, chain_text, long_text = (
        generate_text(rng, 120),
        generate_text(rng, 100),
        generate_text(rng, 50_000),
    )
    texts += [apply_random_edits(rng, template, rng.randint(0, 3)) for _ in range(90)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(25)]
    texts += [long_text, apply_random_edits(rng, long_text, 500)]
    for extra_words in (9, 10, 11):
        texts += [
            base := generate_text(rng, 44),
            f"{base} {generate_text(rng, extra_words)}",
        ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("block_texts, broadcast_rows", [(512, 500_000), (7, 0)])
def test_clusters_and_degrees_match_brute_force(
    spark, monkeypatch, block_texts, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = generate_near_duplicates(block_texts)
    actual = cluster_near_duplicates(
        documents(spark, rows), block_texts=block_texts
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_clusters(rows))


def test_keeps_one_row_per_cluster_when_connected_tiles_are_skipped(spark):
    rows = generate_near_duplicates(3)
    deduped_rows = deduplicate_by_similarity(
        corpus.with_conflicting_columns(documents(spark, rows)), block_texts=2
    ).collect()
    cluster_ids = {label for _, label, _ in brute_force_clusters(rows)}
    assert sorted(row.doc_id for row in deduped_rows) == sorted(cluster_ids)
    assert corpus.preserves_conflicting_columns(deduped_rows)


def test_deduplicates_large_cluster_with_linear_work(spark, monkeypatch):
    def tiles_spy(buckets_df):
        tiles_df = original_tiles(buckets_df)
        row_counts.append((buckets_df.count(), tiles_df.count()))
        return tiles_df

    original_tiles = jaccard_join._tiles
    row_counts = []
    template = generate_text(random.Random(0), 100)
    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    docs_df = documents(spark, [(i, f"{template} {i}") for i in range(1000)])
    assert [
        row.doc_id
        for row in deduplicate_by_similarity(docs_df, block_texts=25).collect()
    ] == [0]
    ((bucket_row_count, tile_row_count),) = row_counts
    assert tile_row_count < 3 * bucket_row_count


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "a  b"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (1, None),
    ]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows))
    expected = [(1, 1, 3)] * 3 + [(None, 1, 3)] + [(None, None, 1)] * 2 + [(1, 1, 0)]
    assert corpus.has_same_rows(cluster_near_duplicates(docs_df).collect(), expected)
    deduped_rows = [
        (row.doc_id, *tokenize(row.text))
        for row in deduplicate_by_similarity(docs_df).collect()
    ]
    assert corpus.has_same_rows(deduped_rows, [(1, "a", "b"), (None, "c"), (1,)])


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_tie_breaking_is_independent_of_row_order(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = [(1, b"tied", f"source {n}") for n in range(20)] + [(2, b"tied", "later")]
    rows += [
        (3, b"near", "led"),
        (4, b"sole", "first"),
        (5, b"sole", "copy"),
        (6, b"", "alone"),
    ]
    clusters = [(b"tied", 1, True), (b"near", 1, False), (b"sole", 4, True)]
    clusters = create_df(spark, "digest binary, class_id long, leads boolean", clusters)
    results = []
    for ordered_rows in (rows, rows[::-1]):
        docs_df = create_df(spark, "id long, digest binary, row string", ordered_rows)
        representatives_df = jaccard_join._select_representatives(
            docs_df, docs_df.drop("row"), clusters
        )
        results.append(sorted(row for (row,) in representatives_df.collect()))
    assert results[0] == results[1]
    assert [row.split()[0] for row in results[0]] == ["alone", "first", "source"]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("compared", [16, 64, 160, 240])
def test_prunes_candidate_when_posterior_is_below_tolerance(compared):
    config = SimilarityConfig()
    s = np.linspace(0, 1, 200_001)

    def posterior(matches: int) -> float:
        density = s**matches * (1 - s) ** (compared - matches)
        return density[s >= config.threshold].sum() / density.sum()

    min_matches = config.needed_matches(compared)
    assert posterior(min_matches - 1) < config.tolerance <= posterior(min_matches)


@pytest.mark.parametrize("agreement, survivors", [(0.8, 5000), (0.4, 0)])
def test_pruning_keeps_pairs_at_threshold(agreement, survivors):
    samples = np.random.default_rng(0).random((5001, SimilarityConfig().values))
    signatures = (samples > agreement).astype(np.uint16)
    signatures[0] = 0
    remaining_pairs = filter_by_signature(
        signatures, np.zeros(5000, int), np.arange(1, 5001), SimilarityConfig()
    )
    assert len(remaining_pairs) == survivors


def test_false_negative_rate_at_threshold_is_below_one_in_100_million():
    config = SimilarityConfig()
    match_count_pmf = np.ones(1)
    for num_compared in range(1, config.values + 1):
        match_count_pmf = np.convolve(match_count_pmf, [0.2, 0.8])
        if num_compared % config.step == 0:
            match_count_pmf[: config.needed_matches(num_compared)] = 0
    lsh_miss_probability = (1 - 0.8**config.band_values) ** config.bands
    assert (
        lsh_miss_probability + 1 - match_count_pmf.sum()
        <= config.miss_probability
        < 1e-8
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(200)]
        + [(500, i) for i in range(501, 600)]
        + [(900, 900)]
    )
    nodes_by_component = {}
    for node, component in connected_components(
        create_df(spark, "a long, b long", edges)
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(201)),
        list(range(500, 600)),
    ]
