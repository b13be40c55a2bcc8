"""Query raw trades by time range, bucket or recency."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.functions.times import time_literal
from tradebars.operators.bars import (
    BUCKET_KEY,
    TRADE_ORDER,
    get_distinct_buckets,
    make_bucket_prefilter,
)
from tradebars.operators.ordered import with_position
from tradebars.operators.paging import top_n
from tradebars.scratch import pin

RECENT_WINDOW = timedelta(hours=1)


def get_trades_between(
    trades: DataFrame, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Return a symbol's trades in the range ``[start, end)``, numbered oldest first."""
    event_time = F.col("event_time")
    in_range = (event_time >= time_literal(start)) & (event_time < time_literal(end))
    return with_position(
        _filter_by_symbol(trades, symbol).filter(in_range), TRADE_ORDER
    )


def get_trades_in_buckets(trades: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return all trades in the buckets of ``jobs``, numbered oldest first within each bucket."""
    buckets = pin(jobs.select(*BUCKET_KEY).distinct())
    matched_trades = trades.transform(make_bucket_prefilter(buckets)).join(
        buckets, BUCKET_KEY, "left_semi"
    )
    return with_position(matched_trades, TRADE_ORDER, BUCKET_KEY)


def recent_trades(
    trades: DataFrame, symbol: str, as_of: datetime, limit: int
) -> DataFrame:
    """Return up to ``limit`` of a symbol's latest trades after ``as_of - RECENT_WINDOW``."""
    return get_latest_trades(
        _filter_by_symbol(trades, symbol).filter(_is_recent(as_of)), limit
    )


def count_recent_trades(trades: DataFrame, as_of: datetime) -> DataFrame:
    """Count each symbol's trades after ``as_of - RECENT_WINDOW``."""
    return trades.groupBy(F.upper("symbol").alias("symbol")).agg(
        F.count_if(_is_recent(as_of)).alias("recent_trades")
    )


def get_latest_trades(trades: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` trades by event time, with their ``position``."""
    latest = top_n(trades, [F.desc(name) for name in TRADE_ORDER], limit)
    return latest.withColumn("symbol", F.upper("symbol"))


def get_latest_buckets(trades: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` buckets that contain trades, with their ``position``."""
    return top_n(
        get_distinct_buckets(trades), [F.desc("time_bucket"), F.asc("symbol")], limit
    )


def _filter_by_symbol(trades: DataFrame, symbol: str) -> DataFrame:
    upper_cased = trades.withColumn("symbol", F.upper("symbol"))
    return upper_cased.filter(F.col("symbol") == F.upper(F.lit(symbol)))


def _is_recent(as_of: datetime) -> Column:
    return F.col("event_time") > time_literal(as_of - RECENT_WINDOW)
