"""Reports on the job ledger and on attempts as returned by :func:`jobs.normalize_attempts`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.functions.numbers import divide_half_up
from tradebars.operators import jobs
from tradebars.operators.bars import BUCKET_KEY
from tradebars.operators.jobs import FAILED, RUNNING, SUCCESS
from tradebars.operators.paging import Page, paginate, top_n
from tradebars.operators.summaries import combine_summaries

OPEN_STATES = ["pending", "retrying", "running", "dead"]


def attempts_to_job_states(attempts: DataFrame) -> DataFrame:
    """Convert each distinct attempt to a partial job state covering only that attempt."""
    return attempts.select(
        "job_id",
        jobs.state().alias("state"),
        F.col("attempt_id").alias("last_attempt_id"),
        "retry_count",
        F.col("started_at").isNotNull().cast("bigint").alias("attempts"),
        F.col("outcome").eqNullSafe(FAILED).cast("bigint").alias("failures"),
        F.col("queued_at").alias("first_queued_at"),
    ).distinct()


def merge_job_states(states: DataFrame) -> DataFrame:
    """Merge each job's states over disjoint attempts. The highest attempt id sets the state."""
    return states.groupBy("job_id").agg(
        F.max_by("state", "last_attempt_id").alias("state"),
        F.max("last_attempt_id").alias("last_attempt_id"),
        F.max_by("retry_count", "last_attempt_id").alias("retry_count"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.min("first_queued_at").alias("first_queued_at"),
    )


def summarize_backlog(attempts: DataFrame) -> DataFrame:
    """Return job and bucket counts and the oldest queue time for every open state, even if empty."""
    counts = (
        jobs.get_latest_attempts(attempts)
        .groupBy(jobs.state().alias("state"))
        .agg(
            F.count("*").alias("jobs"),
            F.count_distinct(*BUCKET_KEY).alias("buckets"),
            F.min("queued_at").alias("oldest_queued_at"),
        )
    )
    states = attempts.sparkSession.range(1).select(
        F.explode(F.lit(OPEN_STATES)).alias("state")
    )
    return states.join(counts, "state", "left").fillna(0, ["jobs", "buckets"])


def compute_job_stats(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return one row with job counts by status, attempt metrics and the dead-letter count."""
    status = F.col("status")
    ledger_stats = ledger.agg(
        F.count("*").alias("total"),
        *[
            F.count_if(status == name).alias(name.lower())
            for name in (SUCCESS, FAILED, RUNNING)
        ],
        F.avg(F.when(status == SUCCESS, F.col("duration_ms"))).alias("ledger_avg_ms"),
    )
    attempt_stats = _aggregate_attempts(attempts).select(
        F.try_divide(100 * F.col("successes"), "total").alias("success_pct"),
        F.try_divide("busy_ms", "timed").alias("attempt_avg_ms"),
    )
    dead_letter_stats = jobs.get_latest_attempts(attempts).agg(
        F.count_if(jobs.route() == "dead").alias("dead_letters")
    )
    return combine_summaries(ledger_stats, attempt_stats.fillna(0.0), dead_letter_stats)


def compute_attempt_metrics(attempts: DataFrame) -> DataFrame:
    """Return one row of finished-attempt counts, with formatted success rate and mean duration."""
    return _aggregate_attempts(attempts).select(
        "total",
        "successes",
        "failures",
        _format_ratio(100 * F.col("successes"), F.col("total"), "%").alias(
            "success_rate"
        ),
        _format_ratio(F.col("busy_ms"), F.col("timed"), "ms").alias("avg_duration"),
    )


def summarize_by_status(ledger: DataFrame) -> DataFrame:
    """Return the job count and mean duration per status."""
    return ledger.groupBy("status").agg(
        F.count("*").alias("jobs"),
        divide_half_up(F.sum("duration_ms"), F.count("duration_ms"), 1).alias("avg_ms"),
    )


def get_jobs_page(
    ledger: DataFrame, status: str | None = None, page: Page = Page()
) -> DataFrame:
    """Return a page of jobs, newest first, with totals. ``status`` is case-insensitive."""
    matches = (
        ledger if status is None else ledger.filter(F.col("status") == status.upper())
    )
    return paginate(matches, "created_at", _newest_first_order(), page)


def find_jobs(ledger: DataFrame, job_ids: DataFrame) -> DataFrame:
    """Return the ledger rows whose ``job_id`` is in ``job_ids``. Unknown ids are ignored."""
    return ledger.join(job_ids.select("job_id").distinct(), "job_id", "left_semi")


def get_replay_candidates(ledger: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently created successful jobs."""
    latest_jobs = top_n(
        ledger.filter(F.col("status") == SUCCESS), _newest_first_order(), limit
    )
    return latest_jobs.select(
        "job_id", "position", F.upper("symbol").alias("symbol"), "time_bucket"
    )


def summarize_failure_causes(attempts: DataFrame) -> DataFrame:
    """Count failed attempts by cause, along with the affected jobs that later succeeded.

    The cause is the first line of the error message, lower-cased and with numbers masked.
    """
    first_line = F.trim(F.lower(F.substring_index("error_msg", "\n", 1)))
    cause = F.when(first_line != "", F.regexp_replace(first_line, "[0-9]+", "#"))
    failures = (
        attempts.filter(F.col("outcome") == FAILED)
        .select(
            "attempt_id",
            "job_id",
            "retry_count",
            cause.otherwise("unknown").alias("cause"),
        )
        .distinct()
        .groupBy("cause", "job_id")
        .agg(
            F.count("*").alias("failures"),
            F.count_if(F.col("retry_count") >= jobs.MAX_RETRIES).alias("fatal"),
            F.max("attempt_id").alias("last_failure"),
        )
    )
    successes = (
        attempts.filter(F.col("outcome") == SUCCESS)
        .groupBy("job_id")
        .agg(F.max("attempt_id").alias("last_success"))
    )
    return (
        failures.join(successes, "job_id", "left")
        .groupBy("cause")
        .agg(
            F.sum("failures").alias("failures"),
            F.count("*").alias("jobs"),
            F.sum("fatal").alias("fatal"),
            F.count_if(F.col("last_success") > F.col("last_failure")).alias(
                "recovered_jobs"
            ),
        )
    )


def _aggregate_attempts(attempts: DataFrame) -> DataFrame:
    succeeded = F.col("outcome") == SUCCESS
    duration = F.when(succeeded, F.col("duration_ms"))
    finished = attempts.filter(F.col("outcome").isin(SUCCESS, FAILED))
    return (
        finished.select("attempt_id", "outcome", "duration_ms")
        .distinct()
        .agg(
            F.count("*").alias("total"),
            F.count_if(succeeded).alias("successes"),
            F.count_if(~succeeded).alias("failures"),
            F.sum(duration).alias("busy_ms"),
            F.count(duration).alias("timed"),
        )
    )


def _format_ratio(numerator: Column, denominator: Column, unit: str) -> Column:
    ratio = divide_half_up(numerator, denominator, 2).cast("string")
    return F.concat(F.coalesce(ratio, F.lit("0.00")), F.lit(unit))


def _newest_first_order() -> list[Column]:
    return [F.desc("created_at"), F.asc("job_id")]
