"""Check the predefined text queries on full tables against SQL or pure Python references."""

import hashlib

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus, test_jaccard_join, test_quality
from tests.support import assert_same_rows, get_data_folder
from tradebars.llm import queries, queries_sql
from tradebars.llm.quality import METRIC_COLUMNS


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("name", ["substring_dedup", "decontamination"])
def test_query_matches_reference_sql(spark, name):
    folder = get_data_folder("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, folder).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected.to_pylist())


def test_suffix_dedup(spark, folder, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, content, repeated_positions in zip(
        texts, encoded_texts, corpus.find_repeated_positions(encoded_texts, 100)
    ):
        deduped = bytes(
            byte for i, byte in enumerate(content) if i not in repeated_positions
        )
        expected.append(
            (
                doc_id,
                len(content),
                len(repeated_positions),
                len(corpus.positions_to_intervals(repeated_positions)),
                sha256(deduped),
            )
        )
    assert corpus.has_same_rows(queries.suffix_dedup(spark, folder).collect(), expected)


def test_near_duplicate_clusters(spark, folder, texts):
    expected = test_jaccard_join.brute_force_clusters(list(texts.items()))
    assert corpus.has_same_rows(queries.jaccard_join(spark, folder).collect(), expected)


def test_quality_rules(spark, folder, texts):
    actual_df = queries.quality_rules(spark, folder).select(
        "doc_id", *METRIC_COLUMNS, "base_failed"
    )
    expected = [
        (doc_id, *test_quality.brute_force_metrics(text))
        for doc_id, text in texts.items()
    ]
    assert corpus.has_same_rows(actual_df.collect(), expected)


def test_token_counts(spark, folder, texts):
    counts = dict(queries.token_counts(spark, folder).collect())
    assert all(
        len(t.split()) <= counts[i] <= len(t.encode()) + 1 for i, t in texts.items()
    )


def test_source_mix_size_approximates_corpus_size(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    word_counts = {doc_id: len(corpus.tokenize(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == word_counts
    assert sum(r.taken for r in rows) == pytest.approx(
        sum(r.size for r in rows), rel=0.1
    )
    assert all(row.taken <= 3 * row.size for row in rows)


def test_warc_round_trip(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    actual = (
        queries.warc_round_trip(spark, folder)
        .select("page_id", "payload_bytes")
        .collect()
    )
    assert corpus.has_same_rows(
        actual, [(p["page_id"], len(p["html"].encode())) for p in pages]
    )
