"""Summaries of load tests and monitored runs."""

from pyspark.sql import DataFrame, SparkSession

from tradebars.operators import load_tests, metric_files, monitoring
from tradebars.plans.reviews import clean_queue_files
from tradebars.schemas import METRIC_LINE, MONITOR_SNAPSHOT, REQUEST_LOG
from tradebars.scratch import scratch_folder
from tradebars.sources.inputs import Inputs
from tradebars.sources.revisions import Export


def ingest_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize and grade each concurrency level of the ingest tests, and export the result as CSV."""
    return _export_csv(
        load_tests.grade_ingest_levels(Inputs(spark, folder).read(REQUEST_LOG))
    )


def report_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare cached and uncached report requests per concurrency level, exporting one CSV per kind."""
    return _export_csv(
        load_tests.grade_report_levels(Inputs(spark, folder).read(REQUEST_LOG)), "kind"
    )


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact latency percentiles per concurrency level, using each of the three rank methods."""
    return load_tests.compute_latency_percentiles(
        Inputs(spark, folder).read(REQUEST_LOG)
    )


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate latency percentiles per request kind and worker count, across all tests."""
    return load_tests.estimate_latency_percentiles(
        Inputs(spark, folder).read(REQUEST_LOG)
    )


def saturation_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find the worker counts at which each load test degrades, fails and reaches peak throughput."""
    return load_tests.find_saturation_points(Inputs(spark, folder).read(REQUEST_LOG))


def hit_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the report cache's hit ratio and the speedup of hits over misses for each test."""
    return load_tests.summarize_cache_performance(
        Inputs(spark, folder).read(REQUEST_LOG)
    )


def topic_throughput_report(spark: SparkSession, folder: str) -> DataFrame:
    """Export produced and consumed message counts and the consumer lag trend per stage as CSV."""
    return _export_csv(
        monitoring.compute_topic_throughput(
            Inputs(spark, folder).read(MONITOR_SNAPSHOT)
        )
    )


def stage_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize actual versus target ingest rate, peak backlog and probe latency per stage."""
    inputs = Inputs(spark, folder)
    probes = metric_files.parse_probe_samples(inputs.read(METRIC_LINE))
    return monitoring.summarize_stage_load(inputs.read(MONITOR_SNAPSHOT), probes)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consumer lag and topic offsets for each snapshot."""
    return monitoring.compute_consumer_lag(Inputs(spark, folder).read(MONITOR_SNAPSHOT))


def counter_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Convert cumulative counters to per-second rates."""
    return monitoring.compute_counter_rates(
        Inputs(spark, folder).read(MONITOR_SNAPSHOT)
    )


def backlog_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for snapshots with a job backlog, consumer lag or dead letters."""
    return monitoring.detect_alerts(Inputs(spark, folder).read(MONITOR_SNAPSHOT))


def queue_depth_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each run's peak backlog, alert counts and completed jobs from its queue depth file."""
    return metric_files.summarize_queue_depth(Inputs(spark, folder).read(METRIC_LINE))


def freshness_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize trade-to-report latency and count missed probe trades per stage."""
    lines = Inputs(spark, folder).read(METRIC_LINE)
    return metric_files.summarize_probes(metric_files.parse_probe_samples(lines))


def metrics_csv_io(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the queue depth files as clean, typed CSV and return their records."""
    lines = Inputs(spark, folder).read(METRIC_LINE)
    records, _ = clean_queue_files(lines, scratch_folder(spark, "queue-depth"))
    return records


def _export_csv(summary: DataFrame, *partition_cols: str) -> DataFrame:
    spark = summary.sparkSession
    return Export(spark, scratch_folder(spark, "summary"), "csv").publish(
        summary, *partition_cols
    )
