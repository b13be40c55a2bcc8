"""End-to-end loads from messages or requests to the star schema, and backfills from raw trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.operators import jobs as lifecycle
from tradebars.operators import landing, validation
from tradebars.operators.bars import build_minute_bars
from tradebars.operators.landing import OnDuplicate
from tradebars.plans import serving, worker
from tradebars.plans.consumer import consume_messages
from tradebars.plans.ingest import read_requests, quarantine_rejected_requests
from tradebars.plans.run import Run, run_concurrently
from tradebars.plans.star_load import FactMode, check_star_constraints, write_bars
from tradebars.plans.worker import MESSAGE, Rules, WorkerResult
from tradebars.schemas import TRADE_MESSAGE_FIELDS
from tradebars.scratch import pin
from tradebars.sources.warehouse import Warehouse


def load_messages(
    warehouse: Warehouse,
    messages: DataFrame,
    run: Run,
    mode: FactMode = FactMode.REFRESH,
    on_duplicate: OnDuplicate = OnDuplicate.LAST,
) -> WorkerResult:
    """Land messages and rebuild every affected bar, regardless of its age."""
    jobs = consume_messages(warehouse, landing.normalize(messages), run, on_duplicate)
    return worker.run_queued_jobs(warehouse, jobs, run, Rules(mode, drop_empty=True))


def load_micro_batch(
    warehouse: Warehouse,
    normalized: DataFrame,
    run: Run,
    mode: FactMode = FactMode.REFRESH,
    on_duplicate: OnDuplicate = OnDuplicate.LAST,
) -> WorkerResult:
    """Land one micro-batch, then attempt its jobs and any pending retries once each."""
    jobs = consume_messages(warehouse, normalized, run, on_duplicate).select(*MESSAGE)
    due_jobs = jobs.unionByName(worker.get_pending_retries(warehouse))
    return worker.run_jobs_once(warehouse, due_jobs, run, Rules(mode, drop_empty=True))


def drain_retries(warehouse: Warehouse, mode: FactMode = FactMode.REFRESH) -> None:
    """Run the retries still pending after a stream has stopped.

    The run is named after the stream's last batch, so calling this again resumes an interrupted run.
    """
    last_batch = max(
        (revision.number for revision in warehouse.queue.revisions.all()), default=0
    )
    run = Run(f"after-batch-{last_batch}")
    pending_retries = worker.get_pending_retries(warehouse)
    already_started = any(
        revision.step == run.name for revision in warehouse.taken.revisions.all()
    )
    if already_started or not pending_retries.isEmpty():
        worker.run_jobs(warehouse, pending_retries, run, Rules(mode, drop_empty=True))


def load_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    run: Run | None = None,
    mode: FactMode = FactMode.REFRESH,
) -> WorkerResult:
    """Validate requests, load the valid ones and quarantine the rest.

    The default run name is a fingerprint of the input, so reloading the same requests resumes an
    interrupted load and is a no-op after a completed one.
    """
    normalized = landing.normalize(validation.validate_requests(requests))
    is_loadable = (F.col("verdict") == validation.ACCEPTED) & (
        F.col("landing") == landing.VALID_STATUS
    )
    validated = pin(
        normalized.withColumn("payload", F.when(~is_loadable, F.col("payload")))
    )
    run = run or Run(f"load-{_fingerprint(validated)}")
    quarantine_rejected_requests(validated, warehouse.quarantine, run.name)
    jobs = consume_messages(warehouse, validation.get_accepted_messages(validated), run)
    return worker.run_queued_jobs(warehouse, jobs, run, Rules(mode, drop_empty=True))


def load_files(
    spark: SparkSession, source_path: str, warehouse_root: str
) -> WorkerResult:
    """Load the requests at ``source_path`` into the warehouse at ``warehouse_root``."""
    return load_requests(
        Warehouse(spark, warehouse_root), read_requests(spark, source_path)
    )


def backfill(warehouse: Warehouse, run: Run, trades: DataFrame | None = None) -> None:
    """Rebuild bars from all raw trades, bypassing the job queue, and check the star schema's keys.

    Buckets of unlisted symbols are dead-lettered for replay once the symbol is listed. Bars for
    buckets with no retained trades are left unchanged.
    """
    trades = warehouse.raw.read() if trades is None else trades
    build_results = lifecycle.with_build_result(
        build_minute_bars(trades), warehouse.symbols.read()
    )
    builds = worker.record_builds(warehouse, build_results, run)
    bars = builds.filter(F.col("result") == lifecycle.BUILT)
    fact_changes = write_bars(
        warehouse, bars, run, FactMode.REFRESH, warehouse.staging.days_of(bars)
    )
    dead_letters = lifecycle.dead_letters_from_builds(builds, "backfill")
    run_concurrently(
        warehouse.spark,
        lambda: serving.propagate_fact_changes(warehouse, fact_changes, run),
        lambda: warehouse.dead_letters.insert_missing(dead_letters, step=run.name),
        lambda: check_star_constraints(warehouse),
    )


def _fingerprint(requests: DataFrame) -> str:
    checksum = F.hex(
        F.bit_xor(F.xxhash64("request_id", "received_at", *TRADE_MESSAGE_FIELDS))
    )
    return requests.agg(F.concat_ws("-", F.count("*"), checksum)).first()[0]
