"""Lag, rates and alerts from the snapshots taken during monitored runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebars.functions.columns import ColumnOrName, first_matching_label
from tradebars.functions.numbers import divide_truncate, parse_digits
from tradebars.functions.times import clock, units_between
from tradebars.operators.ordered import greatest, least, scan
from tradebars.schemas import BACKLOG_EPISODE
from tradebars.scratch import pin

# Severity levels and the thresholds above which they apply, most severe first.
QUEUE_THRESHOLDS = {"overload": 200, "warning": 50}
LAG_THRESHOLDS = {"overwhelmed": 5000, "behind": 500}
DEAD_LETTER_THRESHOLDS = {"failing": 0}
LAG_GROWTH_THRESHOLDS = {"critical": 500, "growing": 50}
LAG_SHRINK_THRESHOLD = -50

COUNTERS = ("raw_rows", "fact_rows", "etl_total")

STAGE_KEY = ["run_id", "stage"]
SNAPSHOT_ORDER = ["taken_at", "snapshot_id"]

_OFFSET_FIELDS = ("current_offset", "end_offset", "lag")


def severity(value: Column, thresholds: Mapping[str, int]) -> Column:
    """Return the highest severity whose threshold ``value`` exceeds, or null if there is none."""
    return first_matching_label(
        (value > threshold, name) for name, threshold in thresholds.items()
    )


def compute_consumer_lag(snapshots: DataFrame) -> DataFrame:
    """Sum each snapshot's lag and offsets across partitions, skipping unparseable values."""
    unknown_lags = F.filter(
        "offsets", lambda entry: parse_digits(entry["lag"]).isNull()
    )
    return snapshots.select(
        "snapshot_id",
        "run_id",
        "taken_at",
        F.zeroifnull(F.array_size("offsets")).alias("partitions"),
        F.zeroifnull(F.array_size(unknown_lags)).alias("unknown_lags"),
        _sum_offsets("lag").alias("total_lag"),
        _sum_offsets("end_offset").alias("end_offsets"),
        _sum_offsets("current_offset").alias("current_offsets"),
    )


def compute_topic_throughput(snapshots: DataFrame) -> DataFrame:
    """Compute the messages produced and consumed and the consumer lag trend, per stage.

    Snapshots with any unparseable offset are excluded, since a partial sum would look like a drop.
    """
    all_offsets_valid = F.forall(
        "offsets",
        lambda entry: F.least(
            *[parse_digits(entry[name]).isNotNull() for name in _OFFSET_FIELDS]
        ),
    )
    sample = _snapshot_struct(
        *[_sum_offsets(name).alias(name) for name in _OFFSET_FIELDS]
    )
    stage_bounds = (
        snapshots.filter((F.array_size("offsets") > 0) & all_offsets_valid)
        .groupBy(*STAGE_KEY)
        .agg(F.min(sample).alias("first"), F.max(sample).alias("last"))
    )
    first, last = F.col("first"), F.col("last")
    seconds = units_between(first["taken_at"], last["taken_at"], "second")
    produced = F.greatest(last["end_offset"] - first["end_offset"], F.lit(0))
    consumed = F.greatest(last["current_offset"] - first["current_offset"], F.lit(0))
    lag_change = last["lag"] - first["lag"]
    trend = severity(lag_change, LAG_GROWTH_THRESHOLDS).when(
        lag_change < LAG_SHRINK_THRESHOLD, "shrinking"
    )
    return stage_bounds.select(
        *STAGE_KEY,
        seconds.alias("seconds"),
        produced.alias("produced"),
        consumed.alias("consumed"),
        divide_truncate(produced, seconds, 1).alias("produce_rps"),
        divide_truncate(consumed, seconds, 1).alias("consume_rps"),
        last["lag"].alias("final_lag"),
        lag_change.alias("lag_change"),
        trend.otherwise("stable").alias("trend"),
    )


def summarize_stage_load(snapshots: DataFrame, probes: DataFrame) -> DataFrame:
    """Compute each stage's actual and target ingestion rates, peak backlog and probe latency."""
    raw_rows_sample = F.when(
        F.col("raw_rows").isNotNull(),
        _snapshot_struct(F.col("raw_rows").alias("value")),
    )
    stage_stats = snapshots.groupBy(*STAGE_KEY).agg(
        F.max("target_rps").alias("target_rps"),
        _rate_per_second(F.min(raw_rows_sample), F.max(raw_rows_sample)).alias(
            "actual_rps"
        ),
        F.max(_sum_offsets("lag")).alias("peak_lag"),
        F.max("queue_ready").alias("peak_ready"),
        F.max("queue_dead").alias("peak_dead"),
    )
    probe_stats = probes.groupBy(*STAGE_KEY).agg(
        F.count("delay_ms").alias("found"),
        F.count_if("missed").alias("missed"),
        F.avg("delay_ms").alias("avg_e2e_ms"),
    )
    return stage_stats.join(probe_stats, STAGE_KEY, "left").fillna(
        0, ["found", "missed"]
    )


def compute_counter_rates(
    snapshots: DataFrame, counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Convert cumulative counters to per-second rates: since the previous sample, since the stage
    began, and the run's peak. A counter reset appears as a negative rate."""
    series_key = ["run_id", "counter"]
    sample = _snapshot_struct("value")
    minute = clock("taken_at", "minute")
    samples = snapshots.unpivot(
        [*STAGE_KEY, *SNAPSHOT_ORDER], list(counters), "counter", "value"
    )
    with_previous = scan(
        samples.filter(F.col("value").isNotNull()),
        group=series_key,
        order=SNAPSHOT_ORDER,
        block=minute,
        preceding={"previous": greatest(sample)},
    )
    step_rate = _rate_per_second(F.col("previous"), sample)
    step_rates = pin(
        with_previous.withColumns({"step_rate": step_rate, "minute": minute}).drop(
            "previous"
        )
    )

    # Join the stage and run aggregates back per minute, so a long run does not skew the join.
    join_key = [*series_key, "stage", "minute"]
    aggregates = (
        step_rates.groupBy(*join_key)
        .agg(F.min(sample).alias("first"), F.max("step_rate").alias("peak_rate"))
        .select(
            *join_key,
            F.min("first")
            .over(Window.partitionBy(*series_key, "stage"))
            .alias("first"),
            F.max("peak_rate").over(Window.partitionBy(*series_key)).alias("peak_rate"),
        )
    )
    return step_rates.join(aggregates, join_key).select(
        "snapshot_id",
        "counter",
        *STAGE_KEY,
        "value",
        "step_rate",
        _rate_per_second(F.col("first"), sample).alias("stage_rate"),
        "peak_rate",
    )


def detect_alerts(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and firing ``signal``: backlog, consumer lag or dead letters."""
    signals = {
        "queue": (F.col("queue_ready"), QUEUE_THRESHOLDS),
        "lag": (F.col("total_lag"), LAG_THRESHOLDS),
        "dead": (F.col("queue_dead"), DEAD_LETTER_THRESHOLDS),
    }
    checks = [
        F.struct(
            F.lit(name).alias("signal"),
            value.alias("value"),
            severity(value, thresholds).alias("severity"),
        )
        for name, (value, thresholds) in signals.items()
    ]
    return (
        snapshots.withColumn("total_lag", _sum_offsets("lag"))
        .select("snapshot_id", "run_id", "taken_at", F.inline(F.array(*checks)))
        .filter(F.col("severity").isNotNull())
        .select("snapshot_id", "signal", "run_id", "taken_at", "value", "severity")
    )


def find_backlog_episodes(
    snapshots: DataFrame, open_episodes: DataFrame | None = None
) -> DataFrame:
    """Return one row per sequence of consecutive snapshots in a run that have a job backlog.

    Snapshots are grouped into episodes by the next healthy snapshot. ``open_episodes`` from earlier
    snapshots are carried forward, each as a single sample weighted by its snapshot count.
    """
    queue_depth = F.col("queue_ready")
    samples = snapshots.filter(queue_depth.isNotNull()).select(
        "run_id", *SNAPSHOT_ORDER, queue_depth, F.lit(1).alias("snapshots")
    )
    if open_episodes is not None:
        carryover_cols = [
            "run_id",
            "started_at",
            "first_snapshot_id",
            "peak_ready",
            "snapshots",
        ]
        samples = samples.union(open_episodes.select(*carryover_cols))
    is_healthy = severity(queue_depth, QUEUE_THRESHOLDS).isNull()
    with_next_healthy = scan(
        samples,
        group=["run_id"],
        order=[F.desc(name) for name in SNAPSHOT_ORDER],
        block=-clock("taken_at", "minute"),
        preceding={"next_calm": least(F.when(is_healthy, _snapshot_struct()))},
    )
    first_snapshot = F.min(_snapshot_struct())
    episodes = (
        with_next_healthy.filter(~is_healthy)
        .groupBy("run_id", "next_calm")
        .agg(
            first_snapshot["snapshot_id"].alias("first_snapshot_id"),
            first_snapshot["taken_at"].alias("started_at"),
            F.sum("snapshots").alias("snapshots"),
            F.max(queue_depth).alias("peak_ready"),
            severity(F.max(queue_depth), QUEUE_THRESHOLDS).alias("severity"),
        )
    )
    return episodes.withColumn("cleared_at", F.col("next_calm.taken_at")).select(
        *BACKLOG_EPISODE.columns
    )


def _sum_offsets(field: str) -> Column:
    total = F.aggregate(
        "offsets",
        F.lit(0).cast("bigint"),
        lambda acc, entry: acc + F.coalesce(parse_digits(entry[field]), F.lit(0)),
    )
    return F.coalesce(total, F.lit(0))


def _snapshot_struct(*values: ColumnOrName) -> Column:
    """Wrap ``values`` in a struct that sorts in snapshot order."""
    return F.struct(*SNAPSHOT_ORDER, *values)


def _rate_per_second(earlier: Column, later: Column) -> Column:
    seconds = units_between(earlier["taken_at"], later["taken_at"], "second")
    return divide_truncate(later["value"] - earlier["value"], seconds, 1)
