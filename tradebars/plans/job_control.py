"""Administrative job operations: replay, purge and route."""

import logging

from pyspark.sql import DataFrame

from tradebars.operators import jobs as lifecycle
from tradebars.operators.job_reports import find_jobs
from tradebars.plans.run import Run, run_concurrently
from tradebars.plans.star_load import FactMode
from tradebars.plans.worker import Rules, WorkerResult, run_jobs
from tradebars.schemas import JOB_FIELDS
from tradebars.scratch import pin
from tradebars.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def replay_dead_letters(
    warehouse: Warehouse,
    run: Run,
    mode: FactMode = FactMode.INSERT_ONCE,
    trades: DataFrame | None = None,
) -> WorkerResult:
    """Rerun all dead-lettered jobs with retries reset. Only repeat failures stay dead-lettered."""
    return _rerun_jobs(warehouse, warehouse.dead_letters.read(), run, mode, trades)


def replay_jobs(
    warehouse: Warehouse,
    job_ids: DataFrame,
    run: Run,
    mode: FactMode = FactMode.INSERT_ONCE,
    trades: DataFrame | None = None,
) -> WorkerResult:
    """Rerun jobs by ``job_id``, keeping their original ids. Unknown ids are ignored."""
    return _rerun_jobs(
        warehouse, find_jobs(warehouse.ledger.read(), job_ids), run, mode, trades
    )


def purge_dead_letters(warehouse: Warehouse) -> int:
    """Delete all dead letters and return the number deleted. The ledger is left unchanged."""
    dead_letters = warehouse.dead_letters.read()
    purged_count = dead_letters.count()
    if purged_count:
        warehouse.dead_letters.replace(dead_letters.limit(0))
    log.info("cleared %d dead letters", purged_count)
    return purged_count


def route_finished_attempts(warehouse: Warehouse, attempts: DataFrame) -> DataFrame:
    """Idempotently write each failed attempt's retry message or dead letter; return the routes."""
    routed_attempts = pin(lifecycle.route_attempts(attempts).distinct())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.retries.insert_missing(
            lifecycle.create_retry_messages(routed_attempts)
        ),
        lambda: warehouse.dead_letters.insert_missing(
            lifecycle.dead_letters(routed_attempts)
        ),
    )
    return routed_attempts


def _rerun_jobs(
    warehouse: Warehouse,
    jobs: DataFrame,
    run: Run,
    mode: FactMode,
    trades: DataFrame | None,
) -> WorkerResult:
    result = run_jobs(
        warehouse, jobs.select(*JOB_FIELDS).distinct(), run, Rules(mode, trades=trades)
    )
    log.info("replayed %d jobs", result.jobs.count())
    return result
