"""Consumer: land messages in the raw table and enqueue a job for every affected bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.operators import landing
from tradebars.operators.bars import get_distinct_buckets
from tradebars.operators.jobs import create_jobs
from tradebars.operators.landing import OnDuplicate
from tradebars.plans.run import Run, run_concurrently
from tradebars.plans.worker import enqueue
from tradebars.sources.table import ChangeSet
from tradebars.sources.warehouse import Warehouse


def land(
    warehouse: Warehouse,
    normalized: DataFrame,
    run: Run,
    on_duplicate: OnDuplicate = OnDuplicate.LAST,
) -> ChangeSet:
    """Merge normalized messages into the raw table and return the change set.

    Rejected messages are quarantined. A message older than the stored version of its trade is
    ignored. That version may be in any day partition, so ids are scanned across all partitions, but
    full rows are read only from partitions that contain an id from the batch.
    """
    deduplicated = landing.deduplicate_trades(normalized, on_duplicate)

    def write_raw() -> ChangeSet:
        message_count = normalized.count()
        if on_duplicate is OnDuplicate.FIRST:
            return warehouse.raw.insert_missing(
                deduplicated, count=message_count, step=run.name
            )
        valid_trades = landing.landed(normalized)
        days = warehouse.raw.days_holding(valid_trades, message_count)
        is_newer = "stored.message_id IS NULL OR message_id > stored.message_id"
        return warehouse.raw.merge(
            deduplicated,
            update_if=is_newer,
            days=days,
            count=message_count,
            keys=valid_trades,
            step=run.name,
        )

    def write_quarantine() -> ChangeSet:
        rejected = landing.get_rejected_messages(normalized)
        days = warehouse.quarantine.days_of(rejected)
        return warehouse.quarantine.insert_missing(
            rejected, days=days, step=f"{run.name}-landing"
        )

    changes, _ = run_concurrently(warehouse.spark, write_raw, write_quarantine)
    return changes


def consume_messages(
    warehouse: Warehouse,
    normalized: DataFrame,
    run: Run,
    on_duplicate: OnDuplicate = OnDuplicate.LAST,
) -> DataFrame:
    """Land normalized messages and return the jobs enqueued for them.

    A corrected trade affects both its old bucket and its new one.
    """
    changes = land(warehouse, normalized, run, on_duplicate)
    affected_trades = changes.touched.select("symbol", "event_time")
    if on_duplicate is OnDuplicate.LAST:
        # Include versions superseded within the batch, since they would count in a separate
        # batch. Otherwise batch boundaries would determine which bars are rebuilt.
        affected_trades = affected_trades.unionByName(
            landing.landed(normalized).select("symbol", "event_time")
        )
    return enqueue(
        warehouse.queue,
        create_jobs(get_distinct_buckets(affected_trades), F.lit(run.name)),
        run,
    )
