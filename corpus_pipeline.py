"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes (spark, docs, sf_dir). ``docs`` is the output of the previous stage, and ``sf_dir``
is the input directory, which also contains the ``labels`` and ``benchmark`` tables.

Usage: ``spark-submit corpus_pipeline.py <folder> <output>``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.llm import decontamination, jaccard_join, mixing, pii, quality, tables
from tradebars.llm.frames import materialize
from tradebars.session import build_session
from tradebars.sources import files


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or dissimilar to trusted text."""
    labels_df = tables.read(spark, sf_dir, "labels")
    return quality.drop_low_quality(
        docs, tables.fit_ratios_from_labels(docs, labels_df)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the lowest ID. Texts with no words are kept."""
    return jaccard_join.deduplicate_by_similarity(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, tables.read(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null texts remain null."""
    masked_df = pii.mask_pii(docs)
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents using round-robin source weights of 5, 2 and 1.

    Returns one row per sampled copy. Texts with no words are dropped.
    """
    return mixing.mix(docs, tables.assign_round_robin_weights(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "folder", help="holds the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus_pipeline")
    if files.exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    run(spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
