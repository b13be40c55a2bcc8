"""Detect redundant job runs: bar rebuilds with no new trades in the bucket since the last run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.functions.times import truncate_to_day, interval
from tradebars.operators.bars import BUCKET_KEY, make_bucket_prefilter
from tradebars.operators.jobs import SUCCESS
from tradebars.operators.ordered import scan, total


def get_successful_runs(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the bucket, ``started_at`` and duration of successful ledger and attempt log runs.

    ``turn`` is the tie-breaker for runs with the same start time; ledger runs sort first.
    """
    start_time = F.col("updated_at") - interval(1, "millisecond") * F.col("duration_ms")
    ledger_runs = ledger.filter(F.col("status") == SUCCESS).select(
        F.upper("symbol").alias("symbol"),
        "time_bucket",
        F.coalesce(start_time, "created_at").alias("started_at"),
        F.array(F.lit(0), "id").alias("turn"),
        "duration_ms",
    )
    attempt_runs = attempts.filter(
        (F.col("outcome") == SUCCESS) & F.col("started_at").isNotNull()
    )
    tie_breaker = F.array(F.lit(1), "attempt_id")
    return ledger_runs.union(
        attempt_runs.select(
            *BUCKET_KEY, "started_at", tie_breaker, "duration_ms"
        ).distinct()
    )


def summarize_redundant_runs(runs: DataFrame, trades: DataFrame) -> DataFrame:
    """Aggregate total runs, ``redundant`` runs and wasted time per symbol and day.

    Runs that start with the same number of landed trades in their bucket build the same bar, so all
    but the first are redundant. Runs for a bucket with no trades are counted as ``unjudged``.
    """
    duration = F.zeroifnull("duration_ms")
    run_struct = F.struct("started_at", "turn", duration.alias("duration_ms"))
    run_starts = runs.select(
        *BUCKET_KEY, F.col("started_at").alias("instant"), run_struct.alias("run")
    )
    trade_arrivals = trades.transform(make_bucket_prefilter(runs)).selectExpr(
        *BUCKET_KEY, "created_at AS instant"
    )
    timeline = (
        run_starts.unionByName(trade_arrivals, allowMissingColumns=True)
        .groupBy(*BUCKET_KEY, "instant")
        .agg(
            F.count_if(F.col("run").isNull()).alias("landed"),
            F.count("run").alias("runs"),
            F.sum("run.duration_ms").alias("spent_ms"),
            F.min("run").alias("first"),
        )
    )
    running_totals = scan(
        timeline,
        group=BUCKET_KEY,
        order=["instant"],
        preceding={"landed_before": total("landed")},
        overall={"trades": total("landed")},
    )
    cumulative_trades = F.zeroifnull("landed_before") + F.col("landed")
    run_groups = (
        running_totals.filter("runs > 0")
        .groupBy(*BUCKET_KEY, "trades", cumulative_trades)
        .agg(
            F.sum("runs").alias("runs"),
            (F.sum("spent_ms") - F.min("first")["duration_ms"]).alias("repeated_ms"),
        )
    )
    has_trades = F.col("trades") > 0
    run_count = F.col("runs")
    return run_groups.groupBy(
        "symbol", truncate_to_day("time_bucket").alias("day")
    ).agg(
        F.count_distinct("time_bucket").alias("buckets"),
        F.sum(run_count).alias("runs"),
        F.sum(F.when(has_trades, 0).otherwise(run_count)).alias("unjudged"),
        F.sum(F.when(has_trades, run_count - 1).otherwise(0)).alias("redundant"),
        F.sum(F.when(has_trades, F.col("repeated_ms")).otherwise(0)).alias("wasted_ms"),
    )
