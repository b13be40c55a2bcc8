"""Job lifecycle: queued, attempted, retried or dead-lettered, and recorded in the ledger.

Each job builds the bar for one bucket. The attempt log is the source of truth; routes, states and
the ledger are all derived from it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.functions.columns import first_matching_label
from tradebars.functions.times import (
    interval,
    format_iso_time,
    parse_time,
    time_literal,
)
from tradebars.operators.bars import BUCKET_KEY, build_minute_bars, with_bucket
from tradebars.operators.changes import preserve_columns
from tradebars.operators.lookup import (
    SMALL_BATCH,
    lane_join,
    disable_broadcast_if_large,
)
from tradebars.operators.paging import top_n_per_group
from tradebars.operators.star import with_listed_flag
from tradebars.schemas import DEAD_LETTER, JOB_FIELDS

JOB_TYPE = "BUILD_STAGING_1M"

# Ledger statuses. SUCCESS and FAILED are also used as attempt outcomes.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Retry policy: four attempts in total, a fixed delay, and a length limit on stored errors.
MAX_RETRIES = 3
RETRY_DELAY_SECONDS = 10
MAX_ERROR_LENGTH = 500

# Bar build results. UNLISTED and TOO_LARGE fail the bucket's jobs with the errors below.
BUILT = "built"
EMPTY = "empty"
UNLISTED = "unlisted"
TOO_LARGE = "too_large"
BUILD_ERRORS = {
    UNLISTED: "symbol is not listed in dim_symbol",
    TOO_LARGE: "total volume does not fit 64 bits",
}

# Attempt id for a dead letter or retry message whose attempt has not (or not yet) been logged.
PLACEHOLDER_ATTEMPT_ID = 0

# Columns preserved when an existing job restarts.
LEDGER_START_RULES = preserve_columns(
    "job_type", "time_bucket", "created_at", "duration_ms", "error_msg"
)

# Merge rules for updating an existing job: values that no attempt sets are preserved.
LEDGER_UPDATE_RULES = preserve_columns("job_type", "time_bucket", "created_at") | {
    "duration_ms": "if(sets_duration, duration_ms, stored.duration_ms)",
    "error_msg": "if(sets_error, error_msg, stored.error_msg)",
}


def create_jobs(buckets: DataFrame, batch_id: Column) -> DataFrame:
    """Create one job per row. The id is a hash of batch and bucket, so it is stable across reruns."""
    job_id = F.md5(F.concat_ws("|", batch_id, format_iso_time("time_bucket"), "symbol"))
    return buckets.withColumns({"job_id": job_id, "job_type": F.lit(JOB_TYPE)})


def create_jobs_per_batch(landed: DataFrame) -> DataFrame:
    """Create one job per delivery batch and affected bucket, with its ``messages`` count."""
    message_count = F.count_distinct("message_id").alias("messages")
    affected_buckets = (
        with_bucket(landed).groupBy("batch_no", *BUCKET_KEY).agg(message_count)
    )
    return create_jobs(affected_buckets, F.col("batch_no"))


def build_bucket_bars(
    buckets: DataFrame,
    trades: DataFrame,
    symbols: DataFrame,
    bucket_count: int | None = None,
) -> DataFrame:
    """Add a bar and ``result`` to the distinct ``buckets``, which number at most ``bucket_count``."""
    bars = disable_broadcast_if_large(build_minute_bars(trades), bucket_count)
    return with_build_result(buckets.join(bars, BUCKET_KEY, "left"), symbols)


def with_build_result(bars: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add a ``result`` column: ``built`` if the bar can be stored, otherwise the reason it cannot."""
    skip_reason = first_matching_label(
        [
            (F.col("event_count").isNull(), EMPTY),
            (~F.col("listed"), UNLISTED),
            (F.col("total_volume").isNull(), TOO_LARGE),
        ]
    )
    labelled = with_listed_flag(bars, symbols).withColumn(
        "result", skip_reason.otherwise(BUILT)
    )
    return labelled.drop("listed")


def build_error_message() -> Column:
    """Map a build's ``result`` to the error message for its jobs, or null if they succeed."""
    return first_matching_label(
        (F.col("result") == name, error) for name, error in BUILD_ERRORS.items()
    )


def create_running_entries(jobs: DataFrame, started_at: datetime) -> DataFrame:
    """Create ledger rows for jobs about to run, to be merged using ``LEDGER_START_RULES``."""
    now = time_literal(started_at)
    null_columns = {
        "duration_ms": F.lit(None).cast("bigint"),
        "error_msg": F.lit(None).cast("string"),
    }
    return jobs.select(*JOB_FIELDS, "retry_count").withColumns(
        {"status": F.lit(RUNNING), "created_at": now, "updated_at": now, **null_columns}
    )


def create_attempts(
    jobs: DataFrame,
    builds: DataFrame,
    started_at: datetime,
    finished_at: datetime,
    job_count: int | None = None,
) -> DataFrame:
    """Create one attempt per job from the results in ``builds``. Attempt ids are not yet assigned.

    The jobs ran as one batch, so they share start and finish times and have no individual duration.
    Only failed builds are joined, and only those with many jobs are replicated. Salting is skipped
    when ``job_count`` is small.
    """
    failures = builds.select(
        *BUCKET_KEY, build_error_message().alias("error_msg")
    ).dropna()
    has_error = F.col("error_msg").isNotNull()
    if job_count is not None and job_count <= SMALL_BATCH:
        joined = jobs.join(failures, BUCKET_KEY, "left")
    else:
        joined = lane_join(jobs, failures, BUCKET_KEY, "job_id", "left")
    return joined.select(
        *JOB_FIELDS,
        F.least("retry_count", F.when(has_error, MAX_RETRIES)).alias("retry_count"),
        "queued_at",
        time_literal(started_at).alias("started_at"),
        time_literal(finished_at).alias("finished_at"),
        F.when(has_error, FAILED).otherwise(SUCCESS).alias("outcome"),
        F.lit(None).cast("bigint").alias("duration_ms"),
        "error_msg",
    )


def normalize_attempts(attempt_log: DataFrame) -> DataFrame:
    """Upper-case ``symbol``, parse ``time_bucket`` and default a null ``retry_count`` to 0."""
    return attempt_log.withColumns(
        {"symbol": F.upper("symbol"), "time_bucket": parse_time("time_bucket")}
    ).fillna({"retry_count": 0})


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempt with the highest id for each job."""
    return top_n_per_group(attempts, ["job_id"], [F.desc("attempt_id")], 1).drop(
        "position"
    )


def get_pending_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempts that are still waiting for a worker."""
    return attempts.filter(F.col("started_at").isNull())


def waiting_jobs(attempts: DataFrame) -> DataFrame:
    """Return one row per job with a pending attempt, with the latest such attempt's ``retry_count``."""
    return get_latest_attempts(get_pending_attempts(attempts)).select(
        *JOB_FIELDS, "retry_count"
    )


def route() -> Column:
    """Return an attempt's route: done, retry or dead. Null if the attempt is unfinished."""
    failure_route = F.when(F.col("retry_count") < MAX_RETRIES, "retry").otherwise(
        "dead"
    )
    return F.when(F.col("outcome") == SUCCESS, "done").when(
        F.col("outcome") == FAILED, failure_route
    )


def state() -> Column:
    """Derive the job state from an attempt: pending, retrying, running, done or dead."""
    queued_state = F.when(F.col("retry_count") == 0, "pending").otherwise("retrying")
    return (
        F.when(F.col("started_at").isNull(), queued_state)
        .when(route() == "retry", "retrying")
        .otherwise(F.coalesce(route(), F.lit("running")))
    )


def fatal_error_message() -> Column:
    """Return a dead-lettered attempt's error, truncated to ``MAX_ERROR_LENGTH``; otherwise null."""
    return F.when(route() == "dead", F.substring("error_msg", 1, MAX_ERROR_LENGTH))


def route_attempts(attempts: DataFrame) -> DataFrame:
    """Return finished attempts with their ``route`` and, for retries, the next count and due time."""
    should_retry = route() == "retry"
    due_at = F.col("finished_at") + interval(RETRY_DELAY_SECONDS, "second")
    return attempts.filter(F.col("outcome").isin(SUCCESS, FAILED)).select(
        "attempt_id",
        *JOB_FIELDS,
        "retry_count",
        route().alias("route"),
        F.when(should_retry, F.col("retry_count") + 1).alias("next_retry_count"),
        F.when(should_retry, due_at).alias("due_at"),
        fatal_error_message().alias("error_msg"),
    )


def create_retry_messages(routed_attempts: DataFrame) -> DataFrame:
    """Create the messages that requeue failed jobs."""
    return routed_attempts.filter(F.col("route") == "retry").select(
        "attempt_id",
        *JOB_FIELDS,
        F.col("next_retry_count").alias("retry_count"),
        "due_at",
    )


def dead_letters(routed_attempts: DataFrame) -> DataFrame:
    """Create dead letters for attempts that exhausted their job's retries."""
    return routed_attempts.filter(F.col("route") == "dead").select(*DEAD_LETTER.columns)


def dead_letters_from_ledger(ledger: DataFrame) -> DataFrame:
    """Create one dead letter per failed job in the ledger."""
    failed = ledger.filter(F.col("status") == FAILED).withColumn(
        "symbol", F.upper("symbol")
    )
    return _to_dead_letters(failed)


def dead_letters_from_builds(builds: DataFrame, batch_id: str) -> DataFrame:
    """Create one dead letter per failed bucket of a load that ran without jobs."""
    with_errors = builds.withColumns(
        {"retry_count": F.lit(0), "error_msg": build_error_message()}
    )
    return _to_dead_letters(
        create_jobs(with_errors.dropna(subset="error_msg"), F.lit(batch_id))
    )


def create_ledger_entries(attempts: DataFrame) -> DataFrame:
    """Aggregate started attempts into one ledger row per job, to merge using ``LEDGER_UPDATE_RULES``.

    Status and retry count come from the latest attempt, duration from the latest success, and the
    error from the latest terminal attempt (a success clears it). Duplicates and row order do not
    affect the result, since every aggregate is a minimum or maximum by attempt id.
    """
    attempt_id = F.col("attempt_id")
    is_success = route() == "done"
    is_terminal = route().isin("done", "dead")
    status = F.when(is_terminal, F.col("outcome")).otherwise(RUNNING)
    updated_at = F.when(is_terminal, F.col("finished_at")).otherwise(
        F.col("started_at")
    )
    return (
        attempts.filter(F.col("started_at").isNotNull())
        .groupBy("job_id")
        .agg(
            *[
                F.min_by(name, attempt_id).alias(name)
                for name in ("job_type", *BUCKET_KEY)
            ],
            F.min_by("started_at", attempt_id).alias("created_at"),
            F.max_by(status, attempt_id).alias("status"),
            F.max_by("retry_count", attempt_id).alias("retry_count"),
            F.max_by(updated_at, attempt_id).alias("updated_at"),
            F.max_by("duration_ms", F.when(is_success, attempt_id)).alias(
                "duration_ms"
            ),
            F.max_by(fatal_error_message(), F.when(is_terminal, attempt_id)).alias(
                "error_msg"
            ),
            F.bool_or(is_success).alias("sets_duration"),
            F.bool_or(is_terminal).alias("sets_error"),
        )
    )


def with_placeholder_attempt_id(df: DataFrame) -> DataFrame:
    """Set ``attempt_id`` to the placeholder used for rows without a logged attempt."""
    return df.withColumn("attempt_id", F.lit(PLACEHOLDER_ATTEMPT_ID).cast("bigint"))


def _to_dead_letters(jobs: DataFrame) -> DataFrame:
    return with_placeholder_attempt_id(jobs).select(*DEAD_LETTER.columns)
