"""Tests that blockwise scans match a single window over the whole group."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import at, create_df, collect_sorted
from tradebars.operators import ordered
from tradebars.operators.lookup import build_bloom_filter, salted_join
from tradebars.operators.percentiles import RankRule, percentile, with_ranks


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    values = [None, *range(-50, 50)]
    data = [(rng.choice("aaab"), step, rng.choice(values)) for step in range(-300, 300)]
    return create_df(spark, "key string, step bigint, value bigint", data)


def test_scan_matches_window_aggregates(rows):
    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, -1
    )
    actual_df = ordered.scan(
        rows,
        group=["key"],
        order=["step"],
        block=F.shiftright("step", 3),
        preceding={
            "sum": ordered.total("value"),
            "max": ordered.greatest("value"),
            "min": ordered.least("value"),
        },
        overall={"all": ordered.total("value")},
    )
    expected_df = rows.withColumns(
        {
            "sum": F.sum("value").over(preceding_window),
            "max": F.max("value").over(preceding_window),
            "min": F.min("value").over(preceding_window),
            "all": F.sum("value").over(group_window),
        }
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_positions_are_consecutive_across_range_partitions(spark, rows):
    order = [F.desc("value"), "step"]
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert collect_sorted(
            ordered.with_position(rows, order, ["key"])
        ) == collect_sorted(expected_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_includes_events_at_the_same_instant(spark, forward):
    rng = random.Random(9)
    instants = [at("10:00") + timedelta(seconds=20 * step) for step in range(30)]
    probes = [(rng.choice(instants),) for _ in range(60)]
    events = [(rng.choice(instants[5:25]), rng.randint(1, 9)) for _ in range(25)]
    actual_df = ordered.aggregate_as_of(
        create_df(spark, "instant timestamp_ntz", [*probes, (None,)]),
        create_df(spark, "instant timestamp_ntz, size int", [*events, (None, 100)]),
        ordered.total("size"),
        forward=forward,
    )

    def sum_as_of(probe):
        sizes = [
            size for ts, size in events if (ts >= probe if forward else ts <= probe)
        ]
        return sum(sizes) or None

    expected = [
        (probe, count, sum_as_of(probe)) for (probe,), count in Counter(probes).items()
    ]
    assert collect_sorted(actual_df) == sorted(expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup_df = create_df(
        spark, "key string, answer int", [("a", 1), ("a", 2), ("c", 3)]
    )
    salted_df = salted_join(rows, lookup_df, ["key"], "step", how)
    assert collect_sorted(salted_df) == collect_sorted(rows.join(lookup_df, "key", how))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(600_000).selectExpr("string(id) AS name", "id % 3 AS part")
    filtered_df = df.transform(
        build_bloom_filter(df.filter("part = 0"), ["name", "part"])
    )
    counts = dict(
        collect_sorted(filtered_df.groupBy(F.expr("part = 0 AS wanted")).count())
    )
    assert counts[True] == 200_000 and counts.get(False, 0) < 400


def test_percentile_for_each_rank_rule(spark):
    values = [("wide", 5000 * step, 1) for step in range(-10, 40)]
    values += [("one", 7, 1), ("one", None, 9), ("none", None, 2)]
    histogram_df = create_df(spark, "key string, value bigint, weight bigint", values)
    grouped = with_ranks(histogram_df, ["key"]).groupBy("key")
    assert collect_sorted(
        grouped.agg(*[percentile(95, rule).alias(rule.value) for rule in RankRule])
    ) == [
        ("none", None, None, None),
        ("one", 7, 7, 7),
        ("wide", 5000 * 36, 5000 * 37, 5000 * 37),
    ]
