"""Real-time bar aggregation directly from a stream, bypassing the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradebars import schemas
from tradebars.functions.times import clock
from tradebars.operators import landing
from tradebars.operators.bars import (
    BUCKET_KEY,
    finalize_bars,
    merge_partial_bars,
    build_partial_bars,
)
from tradebars.operators.landing import OnDuplicate
from tradebars.operators.serving import get_latest_bars_per_symbol
from tradebars.plans.run import Run, run_concurrently
from tradebars.sources.table import Table
from tradebars.streaming.runner import cached, foreach_batch

# A one-minute window accepts trades until this many minutes after its start.
CLOSE_AFTER_MINUTES = 3


def first_version_bars(
    messages: DataFrame, seen: Table, bars: Table, checkpoint: str
) -> DataStreamWriter:
    """Incrementally update partial ``bars`` from messages, using each trade's first version only.

    Late trades are never dropped. ``seen`` stores the event ids processed so far. ``dropDuplicates``
    is unsuitable because it keeps an arbitrary version among duplicates in the same micro-batch.
    """

    @cached
    def process_batch(batch_df: DataFrame, run: Run) -> None:
        deduplicated_df = landing.deduplicate_trades(batch_df, OnDuplicate.FIRST)
        new_ids_df = seen.insert_missing(
            deduplicated_df.select("event_id"), step=run.name
        ).added
        _merge_into_bars(
            deduplicated_df.join(new_ids_df, "event_id", "left_semi"), bars, run
        )

    return foreach_batch(landing.normalize(messages), checkpoint, process_batch)


def running_bars(trades: DataFrame, bars: Table, checkpoint: str) -> DataStreamWriter:
    """Incrementally update partial ``bars`` from trades that are never resent or corrected.

    Late trades are never dropped, and the executors hold no state: each batch reads only the bars
    it updates, from the affected day partitions.
    """
    return foreach_batch(
        trades,
        checkpoint,
        cached(lambda batch_df, run: _merge_into_bars(batch_df, bars, run)),
    )


def latest_bars(trades: DataFrame, latest: Table, checkpoint: str) -> DataStreamWriter:
    """Incrementally update each symbol's latest partial bars from landed trades.

    The table is the only state. A minute evicted from a symbol's latest bars can never re-enter
    them, so no state is needed for older minutes.
    """

    @cached
    def process_batch(batch_df: DataFrame, run: Run) -> None:
        new_bars_df = build_partial_bars(batch_df)
        existing_df = latest.read().join(
            new_bars_df.select("symbol").distinct(), "symbol", "left_semi"
        )
        merged_df = merge_partial_bars(existing_df.unionByName(new_bars_df))
        latest_df = get_latest_bars_per_symbol(merged_df, "time_bucket").drop(
            "position"
        )
        latest.swap(existing_df, latest_df, step=run.name)

    return foreach_batch(trades, checkpoint, process_batch)


class ClosedBarTables:
    """The two output tables and two state tables that :func:`closed_bars` writes under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.closed = Table(spark, root, schemas.MINUTE_BAR)
        self.late = Table(spark, root, schemas.LATE_TRADE)
        self.open = Table(spark, root, schemas.OPEN_BAR)
        self.clock = Table(spark, root, schemas.LANDING_WATERMARK)


def closed_bars(
    trades: DataFrame, tables: ClosedBarTables, checkpoint: str
) -> DataStreamWriter:
    """Append each finalized bar once, when any trade lands at or after its window's close time.

    Every trade goes to either its bar or the late trades table. A trade is late if it landed after
    the close, or is delivered so far out of order that an earlier batch has closed its window. The
    state consists of the open bars and a watermark: the latest minute in which a trade landed.
    """
    landing_minute = clock("created_at", "minute")

    @cached
    def process_batch(batch_df: DataFrame, run: Run) -> None:
        (previous_watermark,) = tables.clock.read().agg(F.max("minute")).first()
        row_watermark = F.greatest(landing_minute, F.lit(previous_watermark))
        (watermark,) = batch_df.agg(F.max(row_watermark)).first()
        is_late = clock("event_time", "minute") + CLOSE_AFTER_MINUTES <= row_watermark
        bars_df = merge_partial_bars(
            tables.open.read().unionByName(
                build_partial_bars(batch_df.filter(~is_late))
            )
        )
        is_closed = clock("time_bucket", "minute") + CLOSE_AFTER_MINUTES <= watermark
        run_concurrently(
            batch_df.sparkSession,
            lambda: tables.late.append(batch_df.filter(is_late), step=run.name),
            lambda: tables.closed.append(
                finalize_bars(bars_df.filter(is_closed)), step=run.name
            ),
        )
        # Write the state last so that a batch retried after a failure produces the same result.
        tables.open.replace(bars_df.filter(~is_closed), step=run.name)
        tables.clock.replace(
            batch_df.sparkSession.range(watermark, watermark + 1).toDF("minute"),
            step=run.name,
        )

    return foreach_batch(trades, checkpoint, process_batch)


def _merge_into_bars(trades: DataFrame, bars: Table, run: Run) -> None:
    new_bars_df = build_partial_bars(trades).persist()
    try:
        existing_df = bars.read_near(new_bars_df, bars.days_of(new_bars_df)).join(
            new_bars_df, BUCKET_KEY, "left_semi"
        )
        bars.swap(
            existing_df,
            merge_partial_bars(existing_df.unionByName(new_bars_df)),
            step=run.name,
        )
    finally:
        new_bars_df.unpersist()
