"""Exact percentiles computed from histograms, so no task has to hold all of a group's values."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.functions.numbers import integer_divide
from tradebars.operators.ordered import scan, total

# Each histogram block spans 2 ** 12 consecutive values.
_BLOCK_BITS = 12


class RankRule(Enum):
    """Rule for choosing a percentile's 1-based rank, where x is ``n * percent / 100``."""

    FLOOR = "floor"  # max(1, floor(x))
    CEIL = "ceil"  # ceil(x), as in SQL's percentile_disc
    NEXT = "next"  # floor(x) + 1

    def rank(self, n: Column, percent: int) -> Column:
        if self is RankRule.CEIL:
            return integer_divide(n * percent + 99, F.lit(100))
        floor = integer_divide(n * percent, F.lit(100))
        return F.greatest(floor, F.lit(1)) if self is RankRule.FLOOR else floor + 1


def with_ranks(histogram: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add the rank columns that :func:`percentile` needs to a histogram.

    Each row represents ``weight`` occurrences of an integer ``value``. Null values are kept but
    not ranked. Two columns are added: ``last_rank``, the highest rank that the row occupies, and
    ``n``, the group's number of non-null values.
    """
    non_null_weight = F.when(F.col("value").isNotNull(), F.col("weight")).otherwise(0)
    running_counts = scan(
        histogram,
        group=group,
        order=["value"],
        block=F.shiftright(F.coalesce("value", F.lit(0)), _BLOCK_BITS),
        preceding={"smaller": total(non_null_weight)},
        overall={"n": total(non_null_weight)},
    )
    return running_counts.withColumn(
        "last_rank", F.coalesce("smaller", F.lit(0)) + non_null_weight
    ).drop("smaller")


def percentile(percent: int, rule: RankRule) -> Column:
    """Aggregate :func:`with_ranks` output to the value at the rule's rank, never interpolating."""
    reaches_rank = F.col("last_rank") >= rule.rank(F.col("n"), percent)
    return F.min(F.when(reaches_rank, F.col("value")))


def histogram_sum() -> Column:
    """Return an aggregate for the weighted sum of a histogram's values."""
    return F.sum(F.col("value") * F.col("weight"))


def histogram_count_if(condition: Column) -> Column:
    """Return an aggregate for the weighted count of histogram rows that satisfy ``condition``."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))
