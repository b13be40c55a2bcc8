"""Capture metric snapshots of a live warehouse, used by monitoring queries for rates and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.functions.times import time_literal
from tradebars.operators.jobs import FAILED, SUCCESS
from tradebars.operators.summaries import combine_summaries
from tradebars.plans.run import Run
from tradebars.plans.worker import get_pending_jobs
from tradebars.schemas import MONITOR_SNAPSHOT
from tradebars.sources.warehouse import Warehouse


def take_snapshot(
    warehouse: Warehouse, run: Run, run_id: int, stage: str, target_rps: int
) -> DataFrame:
    """Append and return one snapshot of the backlog and the running totals.

    ``run_id``, ``stage`` and ``target_rps`` identify the monitored run and the load being applied.
    Topic offsets are left null because they are reported by the broker.
    """
    metric_sources = {
        "queue_ready": get_pending_jobs(warehouse),
        "queue_dead": warehouse.dead_letters.read(),
        "raw_rows": warehouse.raw.read(),
        "stg_rows": warehouse.staging.read(),
        "fact_rows": warehouse.facts.read(),
    }
    job_counts = warehouse.ledger.read().agg(
        F.count("*").alias("etl_total"),
        F.count_if(F.col("status") == SUCCESS).alias("etl_success"),
        F.count_if(F.col("status") == FAILED).alias("etl_failed"),
    )
    row_counts = [
        df.agg(F.count("*").alias(name)) for name, df in metric_sources.items()
    ]
    metadata = {
        "run_id": run_id,
        "stage": stage,
        "target_rps": target_rps,
        "offsets": None,
    }
    snapshot = combine_summaries(job_counts, *row_counts).withColumns(
        {
            name: F.lit(value).cast(MONITOR_SNAPSHOT.types[name])
            for name, value in metadata.items()
        }
        | {"taken_at": time_literal(run.at.replace(microsecond=0))}
    )
    snapshot_with_id = warehouse.snapshots.with_ids(
        snapshot, order=["run_id", "taken_at"]
    )
    return warehouse.snapshots.append(snapshot_with_id, step=run.name).added
