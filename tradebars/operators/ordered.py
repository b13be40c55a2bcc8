"""Running totals, row numbers and as-of lookups for groups too large for one task.

A window function sends a whole group to one task, and a single symbol, test or run can make up much
of a table. To avoid that skew, each group is split into blocks along its sort order. One window
runs within each block, a second runs over the per-block aggregates, and the results are combined.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradebars.functions.columns import ColumnOrName
from tradebars.functions.times import clock
from tradebars.scratch import pin


class PartialAggregate(NamedTuple):
    """An aggregate whose partial results can be merged. Null represents an empty input."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> PartialAggregate:
    return PartialAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def greatest(value: ColumnOrName) -> PartialAggregate:
    return PartialAggregate(value, F.max, F.greatest)


def least(value: ColumnOrName) -> PartialAggregate:
    return PartialAggregate(value, F.min, F.least)


def scan(
    df: DataFrame,
    *,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    preceding: Mapping[str, PartialAggregate],
    overall: Mapping[str, PartialAggregate] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add running and whole-group aggregates to each row.

    Args:
        group: Grouping columns, which must not be null.
        order: Sort order within each group.
        preceding: New columns that aggregate the rows strictly before each row.
        overall: New columns that aggregate the whole group.
        block: A non-null value that is non-decreasing along ``order``, such as a timestamp's
            minute. Defaults to range partitions, which are balanced for any distribution of values
            but require a write.
    """
    overall = overall or {}
    if block is None:
        # Range boundaries are sampled, so materialize the result before it is used twice.
        partitioned = df.repartitionByRange(*group, *order)
        with_block = pin(partitioned.withColumn("_block", F.spark_partition_id()))
    else:
        with_block = df.withColumn("_block", block)
    block_key = [*group, "_block"]
    block_aggs = with_block.groupBy(*block_key).agg(
        *[
            agg.aggregate(agg.value).alias(name)
            for name, agg in {**preceding, **overall}.items()
        ]
    )
    group_window = Window.partitionBy(*group).orderBy("_block")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_block_aggs = block_aggs.withColumns(
        {
            name: agg.aggregate(name).over(_before(group_window))
            for name, agg in preceding.items()
        }
        | {name: agg.aggregate(name).over(full_window) for name, agg in overall.items()}
    )
    block_window = _before(Window.partitionBy(*block_key).orderBy(*order))
    return with_block.join(cross_block_aggs, block_key).select(
        *df.columns,
        *[
            agg.combine(F.col(name), agg.aggregate(agg.value).over(block_window)).alias(
                name
            )
            for name, agg in preceding.items()
        ],
        *overall,
    )


def with_position(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    group: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as ``position``. ``order`` must have no ties."""
    running_counts = scan(
        df,
        group=group,
        order=order,
        preceding={"_before": total(F.lit(1))},
        block=block,
    )
    return running_counts.select(
        *df.columns, (F.coalesce("_before", F.lit(0)) + 1).alias("position")
    )


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    agg: PartialAggregate,
    *,
    group: Sequence[str] = (),
    forward: bool = False,
) -> DataFrame:
    """Aggregate a group's events at or before each probe, or at or after it if ``forward``.

    Both inputs need the ``group`` columns and an ``instant`` timestamp. The result has one row per
    distinct probe: ``probes`` counts its occurrences and ``found`` is the aggregate. Probes and
    events are unioned into one timeline, which avoids a range join.
    """
    key = [*group, "instant"]
    timeline = pin(
        probes.select(*key, F.lit(1).alias("probes"))
        .unionByName(
            events.select(*key, agg.value).toDF(*key, "own"), allowMissingColumns=True
        )
        .filter(F.col("instant").isNotNull())
        .groupBy(*key)
        .agg(F.count("probes").alias("probes"), agg.aggregate("own").alias("own"))
        .filter("probes > 0 OR own IS NOT NULL")
    )
    minute = clock("instant", "minute")
    running_aggs = scan(
        timeline,
        group=group,
        order=[F.desc("instant") if forward else F.asc("instant")],
        block=-minute if forward else minute,
        preceding={"passed": agg._replace(value="own")},
    )
    as_of_value = agg.combine(F.col("passed"), F.col("own"))
    return running_aggs.filter(F.col("probes") > 0).select(
        *key, "probes", as_of_value.alias("found")
    )


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_batches`` batches of similar size, ascending by ``column``.

    Every row is kept. Rows with equal values stay in the same batch, and nulls go in the first.
    """
    if num_batches == 1:
        return [df]
    value = F.col(column)
    data_type = df.schema[column].dataType
    quantiles = [i / num_batches for i in range(1, num_batches)]
    (bound_strings,) = df.agg(
        F.percentile_approx(value, quantiles, 100).cast("array<string>")
    ).first()
    bounds = [
        F.lit(bound).cast(data_type) for bound in dict.fromkeys(bound_strings or [])
    ]
    if not bounds:
        return [df]
    return [
        df.filter(value.isNull() | (value <= bounds[0])),
        *[df.filter((value > low) & (value <= high)) for low, high in pairwise(bounds)],
        df.filter(value > bounds[-1]),
    ]


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
