"""Queries that aggregate raw trades into bars or scan the raw trades directly."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradebars.functions.times import day_in_range, format_iso_time
from tradebars.operators import bars, jobs, landing, trade_scans
from tradebars.operators.landing import OnDuplicate
from tradebars.plans.reviews import screen_price_outliers
from tradebars.schemas import JOB_ATTEMPT, RAW_TRADE, TRADE_MESSAGE
from tradebars.scratch import pin, scratch_folder
from tradebars.sources.inputs import Inputs

AS_OF = datetime(2026, 1, 2, 15)

_TRADE = ["price", "volume", "event_time"]


def ohlcv_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Build a one-minute OHLCV bar for each symbol and minute that has trades."""
    return bars.build_minute_bars(Inputs(spark, folder).read(RAW_TRADE))


def late_trade_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute only the existing bars affected by late or corrected trades."""
    inputs = Inputs(spark, folder)
    normalized = landing.normalize(inputs.read(TRADE_MESSAGE))
    deduplicated = pin(landing.deduplicate_trades(normalized, OnDuplicate.LAST))
    return bars.compute_bar_corrections(inputs.read(RAW_TRADE), deduplicated)


def dirty_bucket_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored trades in buckets with pending jobs, numbered in event-time order per bucket."""
    inputs = Inputs(spark, folder)
    pending_attempts = jobs.get_pending_attempts(
        jobs.normalize_attempts(inputs.read(JOB_ATTEMPT))
    )
    trades = trade_scans.get_trades_in_buckets(inputs.read(RAW_TRADE), pending_attempts)
    return trades.select("event_id", *bars.BUCKET_KEY, "position", *_TRADE)


def raw_bucket_scan(
    spark: SparkSession,
    folder: str,
    symbol: str = "QEMEL",
    start: datetime = datetime(2025, 12, 31, 9, 1),
    end: datetime = datetime(2025, 12, 31, 9, 2),
) -> DataFrame:
    """Return a bar's source trades: those for ``symbol`` in ``[start, end)``, oldest first."""
    raw_trades = Inputs(spark, folder).read(RAW_TRADE, day_in_range(start, end))
    trades = trade_scans.get_trades_between(raw_trades, symbol, start, end)
    return trades.select("event_id", "position", "symbol", *_TRADE, "created_at")


def raw_recent_scan(
    spark: SparkSession,
    folder: str,
    symbol: str = "QEMEL",
    as_of: datetime = AS_OF,
    count: int = 200,
) -> DataFrame:
    """Return the latest trades for one symbol within the last hour."""
    raw_trades = Inputs(spark, folder).read(
        RAW_TRADE, day_in_range(as_of - trade_scans.RECENT_WINDOW, None)
    )
    trades = trade_scans.recent_trades(raw_trades, symbol, as_of, count)
    return trades.select("event_id", "position", "symbol", *_TRADE, "created_at")


def raw_recent_count(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count each symbol's trades in the last hour."""
    return trade_scans.count_recent_trades(Inputs(spark, folder).read(RAW_TRADE), as_of)


def latest_trades(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the latest trades across all symbols."""
    trades = trade_scans.get_latest_trades(Inputs(spark, folder).read(RAW_TRADE), count)
    return trades.select("position", "event_id", "symbol", *_TRADE)


def recent_buckets(spark: SparkSession, folder: str, count: int = 30) -> DataFrame:
    """Return the latest non-empty buckets, with timestamps in the ISO format used by job messages."""
    buckets = trade_scans.get_latest_buckets(
        Inputs(spark, folder).read(RAW_TRADE), count
    )
    return buckets.select(
        "position", "symbol", format_iso_time("time_bucket").alias("time_bucket")
    )


def bad_tick_clipping(spark: SparkSession, folder: str) -> DataFrame:
    """Remove price outliers per symbol and day until convergence, and quarantine them for review."""
    trades = Inputs(spark, folder).read(RAW_TRADE)
    return screen_price_outliers(trades, scratch_folder(spark, "bad-ticks"))
