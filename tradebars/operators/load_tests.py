"""Load test summaries. A *level* is a group of calls with the same test, kind and worker count."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebars.functions.numbers import divide_truncate, divide_half_even
from tradebars.operators.bulk_reports import REPORT_KINDS
from tradebars.operators.percentiles import (
    RankRule,
    percentile,
    histogram_sum,
    histogram_count_if,
    with_ranks,
)

LEVEL_KEY = ["test_id", "kind", "workers"]
LEVEL_DURATION_SECONDS = 20
PERCENTILES = (50, 95, 99)

# HTTP status codes of successful calls.
INGEST_SUCCESS_STATUS = 202
REPORT_SUCCESS_STATUS = 200

# A level is slow when its mean latency exceeds that of the lowest level by more than this factor.
SLOWDOWN_FACTOR = 3

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

LEVEL_MEASURES = [
    "total",
    "ok",
    "errors",
    "error_pct",
    "rps",
    "min_ms",
    "avg_ms",
    "p95_ms",
    "p99_ms",
    "max_ms",
]


@dataclass(frozen=True)
class Thresholds:
    """Error rate and p99 latency limits above which a level is flagged."""

    error_pct: int
    p99_ms: int

    def exceeded(self) -> Column:
        is_slow = F.coalesce(F.col("p99_ms") > self.p99_ms, F.lit(False))
        return (F.col("error_pct") > self.error_pct) | is_slow


WARN_THRESHOLDS = Thresholds(error_pct=1, p99_ms=500)
BREAK_THRESHOLDS = Thresholds(error_pct=5, p99_ms=1000)
CACHED_REPORT_THRESHOLDS = Thresholds(error_pct=1, p99_ms=200)
UNCACHED_REPORT_THRESHOLDS = Thresholds(error_pct=1, p99_ms=1000)


def summarize_load_levels(
    calls: DataFrame, duration_seconds: int = LEVEL_DURATION_SECONDS
) -> DataFrame:
    """Compute throughput, errors and latency per level. A null status counts as an error."""
    total = F.sum("weight")
    errors = histogram_count_if(~F.col("ok"))
    return (
        _build_latency_histogram(calls)
        .groupBy(*LEVEL_KEY)
        .agg(
            total.alias("total"),
            (total - errors).alias("ok"),
            errors.alias("errors"),
            divide_truncate(100 * errors, total, 2)
            .cast("decimal(5,2)")
            .alias("error_pct"),
            divide_truncate(total, F.lit(duration_seconds), 1).alias("rps"),
            F.min("value").alias("min_ms"),
            divide_half_even(histogram_sum(), F.max("n")).alias("avg_ms"),
            percentile(95, RankRule.FLOOR).alias("p95_ms"),
            percentile(99, RankRule.FLOOR).alias("p99_ms"),
            F.max("value").alias("max_ms"),
            histogram_sum().alias("latency_sum"),
            F.max("n").alias("timed_calls"),
        )
    )


def grade_ingest_levels(
    calls: DataFrame,
    warn_thresholds: Thresholds = WARN_THRESHOLDS,
    break_thresholds: Thresholds = BREAK_THRESHOLDS,
) -> DataFrame:
    """Grade each ingest test level as ``ok``, ``warn`` or ``break``."""
    grade = (
        F.when(break_thresholds.exceeded(), "break")
        .when(warn_thresholds.exceeded(), "warn")
        .otherwise("ok")
    )
    levels = summarize_load_levels(calls.filter(F.col("kind") == "ingest"))
    return levels.select("test_id", "workers", *LEVEL_MEASURES, grade.alias("grade"))


def grade_report_levels(
    calls: DataFrame,
    cached_thresholds: Thresholds = CACHED_REPORT_THRESHOLDS,
    uncached_thresholds: Thresholds = UNCACHED_REPORT_THRESHOLDS,
) -> DataFrame:
    """Grade report tests per worker count: ``warn`` if one kind degrades, ``break`` if both do."""
    levels = summarize_load_levels(calls.filter(F.col("kind").isin(*REPORT_KINDS)))
    is_degraded = F.when(
        F.col("kind") == "simple", cached_thresholds.exceeded()
    ).otherwise(uncached_thresholds.exceeded())
    degraded_count = F.count_if(is_degraded).over(
        Window.partitionBy("test_id", "workers")
    )
    grade = (
        F.when(degraded_count == 2, "break")
        .when(degraded_count == 1, "warn")
        .otherwise("ok")
    )
    return levels.select(
        "test_id",
        "workers",
        "kind",
        *LEVEL_MEASURES,
        is_degraded.alias("degraded"),
        grade.alias("level_grade"),
    )


def find_saturation_points(
    calls: DataFrame,
    warn_thresholds: Thresholds = WARN_THRESHOLDS,
    break_thresholds: Thresholds = BREAK_THRESHOLDS,
) -> DataFrame:
    """Find the lowest warn, break and slow levels and the peak throughput, per test and kind."""
    workers = F.col("workers")
    window = Window.partitionBy("test_id", "kind").orderBy(workers)
    latency_sum = F.col("latency_sum").cast("decimal(20,0)")
    timed_calls = F.col("timed_calls")
    is_slow = (workers > F.first(workers).over(window)) & (
        latency_sum * F.first(timed_calls).over(window)
        > SLOWDOWN_FACTOR * F.first(latency_sum).over(window) * timed_calls
    )
    return (
        summarize_load_levels(calls)
        .withColumn("slow", is_slow)
        .groupBy("test_id", "kind")
        .agg(
            F.min(F.when(warn_thresholds.exceeded(), workers)).alias("warn_workers"),
            F.min(F.when(break_thresholds.exceeded(), workers)).alias("break_workers"),
            F.min(F.when(F.col("slow"), workers)).alias("slow_workers"),
            F.min_by(workers, F.struct(-F.col("total"), workers)).alias("peak_workers"),
            F.max("rps").alias("peak_rps"),
        )
    )


def compute_latency_percentiles(
    calls: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return one row per level and percentile, with the exact latency under each rank rule."""
    percentile_structs = [
        F.struct(
            F.lit(percent).alias("percent"),
            F.max("n").alias("n"),
            *[percentile(percent, rule).alias(f"{rule.value}_ms") for rule in RankRule],
        )
        for percent in percents
    ]
    histogram = _build_latency_histogram(calls.filter(F.col("latency_ms").isNotNull()))
    levels = histogram.groupBy(*LEVEL_KEY).agg(
        F.array(*percentile_structs).alias("rows")
    )
    return levels.select(*LEVEL_KEY, F.inline("rows"))


def estimate_latency_percentiles(
    calls: DataFrame, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate latency percentiles per kind and worker count across all tests, in one pass."""
    quantiles = [percent / 100 for percent in percents]
    estimates = (
        calls.filter(F.col("latency_ms").isNotNull())
        .groupBy("kind", "workers")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("latency_ms", quantiles, SKETCH_ACCURACY).alias(
                "latencies"
            ),
        )
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percents)), "latencies"))
    return estimates.select("*", pairs.alias("percent", "latency_ms")).select(
        "kind", "workers", "percent", "n", "latency_ms"
    )


def summarize_cache_performance(calls: DataFrame) -> DataFrame:
    """Compute the report cache hit rate and the speedup of hits over misses, per test."""
    is_hit = F.col("cache_hit")
    latency = F.col("latency_ms")
    hit_ms = F.avg(F.when(is_hit, latency))
    miss_ms = F.avg(F.when(~is_hit, latency))
    return calls.groupBy("test_id").agg(
        F.count_if(is_hit).alias("hits"),
        F.count_if(~is_hit).alias("misses"),
        F.coalesce(
            F.try_divide(100 * F.count_if(is_hit), F.count(is_hit)), F.lit(0.0)
        ).alias("hit_pct"),
        hit_ms.alias("hit_avg_ms"),
        miss_ms.alias("miss_avg_ms"),
        F.try_divide(miss_ms, hit_ms).alias("speedup"),
    )


def _build_latency_histogram(calls: DataFrame) -> DataFrame:
    expected_status = F.when(
        F.col("kind") == "ingest", INGEST_SUCCESS_STATUS
    ).otherwise(REPORT_SUCCESS_STATUS)
    keys = [
        F.col("latency_ms").alias("value"),
        F.col("status").eqNullSafe(expected_status).alias("ok"),
    ]
    return with_ranks(
        calls.groupBy(*LEVEL_KEY, *keys).agg(F.count("*").alias("weight")), LEVEL_KEY
    )
