"""Single-row summaries that span multiple tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row, computed in parallel."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
