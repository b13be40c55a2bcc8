"""Parse and summarize metric files, which mix commas and spaces as delimiters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.functions.columns import with_pushdown_barrier
from tradebars.functions.numbers import divide_half_even, parse_digits, parse_decimal
from tradebars.operators.monitoring import QUEUE_THRESHOLDS, STAGE_KEY, severity
from tradebars.operators.percentiles import (
    RankRule,
    percentile,
    histogram_sum,
    histogram_count_if,
    with_ranks,
)

# The metric files and their fields, in order.
PROBE_FILE = "e2e_latency.csv"
PROBE_FIELDS = ("clock", "stage", "symbol", "e2e_ms", "found")
QUEUE_FILE = "queue_depth.csv"
QUEUE_FIELDS = (
    "clock",
    "ready",
    "unacked",
    "total",
    "in_rate",
    "out_rate",
    "dead",
    "notices",
    "success",
    "failed",
    "avg_ms",
)
QUEUE_FRACTIONAL_FIELDS = ("in_rate", "out_rate", "avg_ms")

LOAD_STAGES = ("LOW", "MID", "HIGH")


def filter_lines_by_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Return the lines from files named ``file_name``, across all runs."""
    return lines.filter(F.col("file_name") == file_name)


def parse_queue_records(lines: DataFrame) -> DataFrame:
    """Parse queue depth lines that start with an HH:MM:SS time. Invalid numbers become null."""
    records = _split_fields(lines, QUEUE_FILE, QUEUE_FIELDS)
    numeric_cols = {
        name: (
            parse_decimal(name, 2)
            if name in QUEUE_FRACTIONAL_FIELDS
            else parse_digits(name)
        )
        for name in QUEUE_FIELDS[1:]
    }
    return records.filter(F.col("clock").rlike(r"\A\d\d:\d\d:\d\d\z")).withColumns(
        numeric_cols
    )


def summarize_queue_depth(lines: DataFrame) -> DataFrame:
    """Compute each run's peak backlog, samples above alert thresholds and completed job count."""
    required_cols = {name: parse_digits(name) for name in ("ready", "dead", "success")}
    samples = (
        _split_fields(lines, QUEUE_FILE, QUEUE_FIELDS)
        .withColumns(required_cols)
        .dropna(subset=[*required_cols])
    )
    alert_level = severity(F.col("ready"), QUEUE_THRESHOLDS)
    return samples.groupBy("run_id").agg(
        F.count("*").alias("samples"),
        F.max("ready").alias("peak_ready"),
        F.count_if(alert_level == "warning").alias("warning_samples"),
        F.count_if(alert_level == "overload").alias("overload_samples"),
        F.count_if(F.col("dead") > 0).alias("dead_samples"),
        (F.max_by("success", "line_no") - F.min_by("success", "line_no")).alias(
            "jobs_completed"
        ),
    )


def parse_probe_samples(lines: DataFrame) -> DataFrame:
    """Return one row per probe trade with a ``missed`` flag and its ``delay_ms``.

    The delay is null if the probe was missed or the value cannot be parsed.
    """
    found = F.col("found")
    return (
        _split_fields(lines, PROBE_FILE, PROBE_FIELDS)
        .filter(found.isin("true", "false"))
        .select(
            *STAGE_KEY,
            (found == "false").alias("missed"),
            F.when(found == "true", parse_digits("e2e_ms")).alias("delay_ms"),
        )
    )


def summarize_probes(probes: DataFrame) -> DataFrame:
    """Compute end-to-end probe latency and the number of missed probes, per run and load stage."""
    histogram = (
        probes.filter(F.col("stage").isin(*LOAD_STAGES))
        .groupBy(*STAGE_KEY, F.col("delay_ms").alias("value"), "missed")
        .agg(F.count("*").alias("weight"))
    )
    return (
        with_ranks(histogram, STAGE_KEY)
        .groupBy(*STAGE_KEY)
        .agg(
            F.max("n").alias("n"),
            histogram_count_if(F.col("missed")).alias("missed"),
            F.min("value").alias("min_ms"),
            divide_half_even(histogram_sum(), F.max("n")).alias("avg_ms"),
            percentile(95, RankRule.NEXT).alias("p95_ms"),
            F.max("value").alias("max_ms"),
        )
    )


def _split_fields(
    lines: DataFrame, file_name: str, field_names: Sequence[str]
) -> DataFrame:
    """Split the file's lines into string columns, dropping lines with the wrong field count."""
    fields = F.col("fields")
    return (
        filter_lines_by_file(lines, file_name)
        .select(
            "run_id",
            "line_no",
            with_pushdown_barrier(F.split("line", "[, ]")).alias("fields"),
        )
        .filter(F.size(fields) == len(field_names))
        .select(
            "run_id",
            "line_no",
            *[F.get(fields, i).alias(name) for i, name in enumerate(field_names)],
        )
    )
