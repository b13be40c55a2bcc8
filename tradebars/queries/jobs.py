"""Queries that run, replay and report on the jobs that build bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.operators import job_reports, jobs, redundancy
from tradebars.operators.bars import BUCKET_KEY
from tradebars.operators.paging import Page
from tradebars.plans import job_control, worker
from tradebars.plans.imports import BAR_TABLES
from tradebars.plans.run import Run
from tradebars.plans.star_load import FactMode
from tradebars.queries.copies import RUN_TIME, create_scratch_warehouse
from tradebars.schemas import JOB_ATTEMPT, JOB_EXECUTION, RAW_TRADE, STAGING_MEASURES
from tradebars.sources.inputs import Inputs

_LEDGER = [name for name in JOB_EXECUTION.columns if name != "id"]


def staging_job_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all pending jobs to load staging and the star schema, and return each job's outcome."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, *BAR_TABLES, JOB_EXECUTION)
    run = Run(at=RUN_TIME)
    config = worker.Rules(FactMode.INSERT_ONCE, trades=inputs.read(RAW_TRADE))
    return _get_job_outcomes(
        worker.run_jobs(
            warehouse, jobs.waiting_jobs(_read_attempts(inputs)), run, config
        )
    )


def dead_letter_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all dead-lettered jobs to backfill bars for symbols listed since they failed."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, *BAR_TABLES, JOB_EXECUTION)
    run = Run(at=RUN_TIME)
    result = job_control.replay_dead_letters(
        warehouse, run, trades=inputs.read(RAW_TRADE)
    )
    return _get_job_outcomes(result).drop("staged_close")


def job_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all successful jobs to refresh stale staging bars. Existing facts are unchanged."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, *BAR_TABLES, JOB_EXECUTION)
    run = Run(at=RUN_TIME)
    successful_jobs = inputs.read(JOB_EXECUTION).filter(F.col("status") == jobs.SUCCESS)
    result = job_control.replay_jobs(
        warehouse, successful_jobs, run, trades=inputs.read(RAW_TRADE)
    )
    job_counts = result.jobs.groupBy(*BUCKET_KEY).agg(F.count("*").alias("jobs"))
    return job_counts.join(result.per_bucket(), BUCKET_KEY).select(
        *BUCKET_KEY,
        "jobs",
        F.col("action").startswith("fact_").alias("rebuilt"),
        *STAGING_MEASURES,
        "fact_count",
        (F.col("action") == "fact_inserted").alias("fact_inserted"),
    )


def dead_letter_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Purge dead letters twice to show that purging is idempotent and leaves the ledger intact."""
    warehouse = create_scratch_warehouse(Inputs(spark, folder), JOB_EXECUTION)
    counts = {
        "cleared": job_control.purge_dead_letters(warehouse),
        "remaining": warehouse.dead_letters.read().count(),
        "cleared_again": job_control.purge_dead_letters(warehouse),
    }
    return warehouse.ledger.read().agg(
        *[F.lit(count).cast("bigint").alias(name) for name, count in counts.items()],
        F.count("*").alias("ledger_rows"),
        F.count_if(F.col("status") == jobs.FAILED).alias("ledger_failed"),
    )


def job_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Update the ledger from the attempt log and return it."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, JOB_EXECUTION)
    worker.update_ledger(warehouse, _read_attempts(inputs), Run())
    return (
        warehouse.ledger.read().withColumn("symbol", F.upper("symbol")).select(*_LEDGER)
    )


def retry_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route each finished attempt to completion, a delayed retry, or the dead-letter queue."""
    inputs = Inputs(spark, folder)
    routed = job_control.route_finished_attempts(
        create_scratch_warehouse(inputs), _read_attempts(inputs)
    )
    return routed.drop("job_type", *BUCKET_KEY)


def job_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and wait times for pending, retrying, running and dead-lettered jobs."""
    return job_reports.summarize_backlog(_read_attempts(Inputs(spark, folder)))


def job_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger counts by status, attempt-level rates and the dead-letter count."""
    inputs = Inputs(spark, folder)
    return job_reports.compute_job_stats(
        inputs.read(JOB_EXECUTION), _read_attempts(inputs)
    )


def job_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the job count and mean duration per status."""
    return job_reports.summarize_by_status(Inputs(spark, folder).read(JOB_EXECUTION))


def attempt_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return worker health metrics across all attempts, as numbers and formatted strings."""
    return job_reports.compute_attempt_metrics(_read_attempts(Inputs(spark, folder)))


def jobs_page(
    spark: SparkSession, folder: str, status: str | None = "failed", page: Page = Page()
) -> DataFrame:
    """Return one page of jobs with the given status, newest first, with the total row count."""
    page_df = job_reports.get_jobs_page(
        Inputs(spark, folder).read(JOB_EXECUTION), status, page
    )
    return page_df.select(*_LEDGER, "position", "total_rows")


def job_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the ledger entry for each job in the attempt log."""
    inputs = Inputs(spark, folder)
    matched_jobs = job_reports.find_jobs(
        inputs.read(JOB_EXECUTION), inputs.read(JOB_ATTEMPT)
    )
    return matched_jobs.select(*_LEDGER, "id")


def replay_candidates(spark: SparkSession, folder: str, count: int = 100) -> DataFrame:
    """Return the most recent successful jobs as candidates for replay."""
    return job_reports.get_replay_candidates(
        Inputs(spark, folder).read(JOB_EXECUTION), count
    )


def job_failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failed attempts by cause, showing which causes are resolved by retrying."""
    return job_reports.summarize_failure_causes(_read_attempts(Inputs(spark, folder)))


def job_redundancy(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize jobs that rebuilt an unchanged bucket, and the time wasted, per symbol and day."""
    inputs = Inputs(spark, folder)
    runs = redundancy.get_successful_runs(
        inputs.read(JOB_EXECUTION), _read_attempts(inputs)
    )
    return redundancy.summarize_redundant_runs(runs, inputs.read(RAW_TRADE))


def _read_attempts(inputs: Inputs) -> DataFrame:
    return jobs.normalize_attempts(inputs.read(JOB_ATTEMPT))


def _get_job_outcomes(result: worker.WorkerResult) -> DataFrame:
    return result.per_job().select(
        "job_id",
        *BUCKET_KEY,
        "action",
        "status",
        "retry_count",
        F.col("event_count").alias("staged_count"),
        F.col("close_price").alias("staged_close"),
        "fact_count",
        "fact_avg",
    )
