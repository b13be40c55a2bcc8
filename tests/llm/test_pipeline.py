"""End-to-end tests for the corpus pipeline. All texts and the email address are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.support import create_df
from tradebars.llm.frames import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(11)
    folder = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_text(rng, 150) for _ in range(40)]
    benchmark_text = generate_text(rng, 20)
    edge_cases = {
        100: " ".join(f"{word}!!" for word in generate_text(rng, 150).split()),
        101: None,
        102: "",
        110: clean_texts[0],
        111: f"{clean_texts[1]} more",
        120: f"{generate_text(rng, 100)} {benchmark_text}",
        130: f"{generate_text(rng, 100)} jo@mail.example",
        140: generate_text(rng, 30_000),
        None: generate_text(rng, 100),
    }
    rows = [(i, text, None, "ab"[i % 2], None) for i, text in enumerate(clean_texts)]
    rows += [rows[2], *((i, text, "xx", None, 0) for i, text in edge_cases.items())]
    labels = [(i, 1, 0) for i in range(30)] + [(100, 0, 0), (101, None, None)]
    tables = {
        "documents": create_df(spark, DOCUMENTS_SCHEMA, rows),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, benchmark_text)]
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_transforms_expected_rows_and_preserves_columns(spark, folder):
    docs_df = corpus.with_conflicting_columns(
        spark.read.parquet(f"{folder}/documents.parquet")
    )
    expected_ids = [*range(40), 2, 110, 111, 120, 130, 140, None]
    input_dtypes = docs_df.dtypes
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[], [2, 110, 111], [120], []]
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert (
            corpus.has_same_rows(docs_df.select("doc_id").collect(), zip(expected_ids))
            and docs_df.dtypes == input_dtypes
        )
    masked_row = docs_df.filter("doc_id = 130").first()
    assert masked_row.text.endswith(" [EMAIL]") and masked_row.n_chars == len(
        masked_row.text
    )

    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, folder).collect()
    assert sorted(row.epoch for row in mixed_rows if row.doc_id == 0) == [0, 1, 2]
    assert corpus.preserves_conflicting_columns(mixed_rows)


def test_empty_corpus_produces_empty_mix(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = spark.read.parquet(f"{folder}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/mix"])
    assert spark.read.parquet(f"{tmp_path}/mix").collect() == []


def test_cli_rejects_existing_output_path(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path), str(tmp_path)])
    assert "already exists" in capsys.readouterr().err
