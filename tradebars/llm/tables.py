"""Helpers for reading the tables in a corpus folder and deriving inputs for the built-in jobs."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.llm.frames import skew_safe_join
from tradebars.llm.quality import fit_log_ratios
from tradebars.operators.ordered import with_position


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fit_ratios_from_labels(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the quality model, using documents labelled good and non-toxic as trusted text."""
    trusted_ids_df = labels.filter("quality = 1 AND toxic = 0").select("doc_id")
    texts_df = documents.select("doc_id", "text")
    return fit_log_ratios(
        skew_safe_join(texts_df, trusted_ids_df, "doc_id", F.col("text"), "left_semi"),
        texts_df,
    )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights`` in name order, nulls last."""
    sources_df = documents.select("source").distinct()
    numbered_df = with_position(sources_df, [F.asc_nulls_last("source")])
    weight_idx = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered_df.select(
        "source", F.lit(list(weights))[weight_idx].alias("weight")
    )
