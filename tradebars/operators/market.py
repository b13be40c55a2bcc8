"""Market summaries. Fact inputs must include their minute timestamp as ``ts``."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebars.functions.numbers import divide_half_up, integer_divide, price_to_ticks
from tradebars.functions.times import truncate_to_day, truncate_to_period
from tradebars.operators.paging import top_n_per_group

MINUTES_PER_DAY = 1440


def roll_up_bars(facts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Resample bars to each of the ``widths``, in minutes, weighting ``avg_price`` by trade count.

    The facts are pre-aggregated to the greatest common divisor of the widths, and only that result
    is replicated per width.
    """
    if any(width < 1 or MINUTES_PER_DAY % width for width in widths):
        raise ValueError(
            f"every width must divide a day of {MINUTES_PER_DAY} minutes: {widths}"
        )
    minute_bars = facts.withColumns(
        {
            "width_minutes": F.lit(math.gcd(*widths)),
            "period_start": F.col("ts"),
            "bars": F.lit(1),
            "price_sum": F.col("avg_price") * F.col("trade_count"),
        }
    )
    base_bars = _resample_bars(minute_bars).withColumn(
        "width_minutes", F.explode(F.lit(list(widths)))
    )
    avg_price = divide_half_up("price_sum", "trade_count", 4)
    return (
        _resample_bars(base_bars)
        .withColumn("price_sum", avg_price)
        .withColumnRenamed("price_sum", "avg_price")
    )


def compute_sector_totals(facts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Sum daily trading by exchange and sector, with exchange and day subtotals marked ``*``."""
    per_symbol = facts.groupBy(truncate_to_day("ts").alias("day"), "symbol").agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_volume").alias("total_volume"),
        F.sum(F.col("avg_price") * F.col("total_volume")).alias("turnover"),
    )
    level = (
        F.when(F.grouping("exchange") == 1, "day")
        .when(F.grouping("sector") == 1, "exchange")
        .otherwise("sector")
    )
    measures = ["trade_count", "total_volume", "turnover"]
    keys = ["day", "exchange", "sector"]
    return (
        per_symbol.join(symbols, "symbol")
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            level.alias("level"),
            F.count("*").alias("symbols"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .fillna("*", ["exchange", "sector"])
        .select("day", "level", "exchange", "sector", "symbols", *measures)
    )


def get_top_movers(facts: DataFrame, n: int) -> DataFrame:
    """Return each day's top ``n`` symbols by absolute percentage change from the previous close."""
    close = F.col("close_price")
    previous_close = F.col("previous_close")
    window = Window.partitionBy("symbol").orderBy("day")
    daily_closes = (
        facts.groupBy(truncate_to_day("ts").alias("day"), "symbol")
        .agg(
            F.max_by(close, "ts").alias("close_price"),
            F.sum("total_volume").alias("total_volume"),
        )
        .withColumn("previous_close", F.lag(close).over(window))
        .filter(previous_close != 0)
    )
    change = price_to_ticks(close) - price_to_ticks(previous_close)
    base = price_to_ticks(previous_close)
    moves = daily_closes.withColumn("size", _ratio_sort_key(F.abs(change), F.abs(base)))
    return top_n_per_group(moves, ["day"], [F.desc("size"), F.asc("symbol")], n).select(
        "day",
        "position",
        "symbol",
        close,
        previous_close,
        (100.0 * change / base).alias("change_pct"),
        "total_volume",
    )


def _resample_bars(bars: DataFrame) -> DataFrame:
    start = F.col("period_start")
    bucket_start = truncate_to_period(start, F.col("width_minutes"))
    return bars.groupBy(
        "width_minutes", "symbol", bucket_start.alias("period_start")
    ).agg(
        F.sum("bars").alias("bars"),
        F.min_by("open_price", start).alias("open_price"),
        F.max_by("close_price", start).alias("close_price"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("trade_count").alias("trade_count"),
    )


def _ratio_sort_key(dividend: Column, divisor: Column) -> Column:
    """Build an exact sort key for a ratio of 18-digit numbers by long division to 36 places.

    Any two distinct ratios differ within those places, whereas doubles could compare them as equal.
    """
    quotient_parts = []
    for _ in range(3):
        quotient_parts.append(integer_divide(dividend, divisor))
        dividend = (dividend % divisor) * F.lit(Decimal(10**18))
    return F.array(*quotient_parts)
