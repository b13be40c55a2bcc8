"""Aggregate trades into one-minute OHLCV bars with a mean price.

A *bucket* is an upper-cased symbol and a minute. A *partial bar* is a mergeable aggregate over a
subset of a bucket's trades, which the streaming jobs keep as state.

``total_volume`` is null on 64-bit overflow, so a single producer cannot fail an entire load.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tradebars.functions.columns import ColumnOrName
from tradebars.functions.numbers import divide_half_up
from tradebars.operators.lookup import RowFilter, build_bloom_filter
from tradebars.schemas import PARTIAL_BAR, STAGING_MEASURES
from tradebars.scratch import pin

BUCKET_KEY = ["symbol", "time_bucket"]

# Break timestamp ties by event ID so open and close prices are deterministic.
TRADE_ORDER = ["event_time", "event_id"]


def with_bucket(trades: DataFrame) -> DataFrame:
    """Upper-case ``symbol`` and add ``time_bucket``, the start of the trade's minute."""
    minute_start = F.window("event_time", "1 minute")["start"]
    return trades.withColumns(
        {"symbol": F.upper("symbol"), "time_bucket": minute_start}
    )


def get_distinct_buckets(trades: DataFrame) -> DataFrame:
    """Return the distinct bucket keys in ``trades``."""
    return with_bucket(trades).select(*BUCKET_KEY).distinct()


def build_minute_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades into one bar per bucket. Minutes with no trades produce no row."""
    return finalize_bars(build_partial_bars(trades))


def make_bucket_prefilter(
    buckets: DataFrame, num_buckets: int | None = None
) -> RowFilter:
    """Return a transform that adds each trade's bucket and applies a Bloom filter of ``buckets``.

    All trades in the given buckets are kept, possibly along with a few false positives.
    """
    bloom_filter = build_bloom_filter(buckets, BUCKET_KEY, num_buckets)
    return lambda trades: bloom_filter(with_bucket(trades))


def build_partial_bars(trades: DataFrame, *extra_keys: ColumnOrName) -> DataFrame:
    """Aggregate trades into partial bars. Streaming jobs pass their window in ``extra_keys``."""
    sort_key = F.struct(*TRADE_ORDER)
    partial_bars = _group_by_bucket(with_bucket(trades), *extra_keys).agg(
        F.min(sort_key).alias("first_trade"),
        F.max(sort_key).alias("last_trade"),
        F.min_by("price", sort_key).alias("open_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.try_sum("volume").alias("total_volume"),
        F.count("*").cast("int").alias("event_count"),
        F.sum("price").alias("price_sum"),
    )
    return partial_bars.select(*PARTIAL_BAR.columns)


def merge_partial_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars by bucket. The inputs must cover disjoint sets of trades."""
    volume = F.col("total_volume")
    merged_bars = _group_by_bucket(partial_bars).agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.min_by("open_price", "first_trade").alias("open_price"),
        F.max_by("close_price", "last_trade").alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.when(F.bool_and(volume.isNotNull()), F.try_sum(volume)).alias("total_volume"),
        F.sum("event_count").cast("int").alias("event_count"),
        F.sum("price_sum").cast(PARTIAL_BAR.types["price_sum"]).alias("price_sum"),
    )
    return merged_bars.select(*PARTIAL_BAR.columns)


def finalize_bars(partial_bars: DataFrame) -> DataFrame:
    """Convert partial bars to final bars. ``avg_price`` is a simple mean, not volume-weighted."""
    avg_price = divide_half_up("price_sum", "event_count", 4)
    return partial_bars.select(
        *BUCKET_KEY, *STAGING_MEASURES, avg_price.alias("avg_price")
    )


def compute_bar_corrections(stored_trades: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return before and after values for each existing bucket affected by ``upserts``.

    ``upserts`` replace stored trades with the same ``event_id``. A bucket that loses its last trade
    keeps a row with null prices and zero volume. Unchanged trades are aggregated once and reused
    for both the before and after values.
    """
    candidate_trades = stored_trades.transform(
        build_bloom_filter(upserts, ["event_id"])
    )
    replaced_trades = pin(candidate_trades.join(upserts, "event_id", "left_semi"))
    removed_partials = build_partial_bars(replaced_trades)
    added_partials = build_partial_bars(upserts)
    affected_buckets = pin(
        removed_partials.unionByName(added_partials).select(*BUCKET_KEY).distinct()
    )
    unchanged_trades = stored_trades.transform(
        make_bucket_prefilter(affected_buckets)
    ).join(replaced_trades, "event_id", "left_anti")
    unchanged_partials = pin(
        build_partial_bars(unchanged_trades).join(
            affected_buckets, BUCKET_KEY, "left_semi"
        )
    )

    old_bars = merge_partial_bars(
        unchanged_partials.unionByName(removed_partials)
    ).select(
        *BUCKET_KEY,
        F.col("event_count").alias("old_count"),
        F.col("total_volume").alias("old_volume")
    )
    new_bars = finalize_bars(
        merge_partial_bars(unchanged_partials.unionByName(added_partials))
    )
    is_empty = F.col("event_count").isNull()
    zero_filled_cols = {
        c: F.when(is_empty, 0).otherwise(F.col(c))
        for c in ("total_volume", "event_count")
    }
    return old_bars.join(new_bars, BUCKET_KEY, "left").withColumns(zero_filled_cols)


def _group_by_bucket(df: DataFrame, *extra_keys: ColumnOrName) -> GroupedData:
    """Group by bucket, using the bucket's hash as the leading key.

    The string field in ``TRADE_ORDER`` forces a sort-based aggregate, and Spark's sort is only fast
    when the first key alone distinguishes two rows.
    """
    return df.groupBy(F.xxhash64(*BUCKET_KEY), *BUCKET_KEY, *extra_keys)
