"""Detect price outliers (fat-finger errors) by sigma clipping, per symbol and day.

Trades are aggregated once into counts per price level. Clipping only removes the lowest and highest
levels, so the state of each symbol and day is just the remaining price range and its moments. Each
iteration recomputes that state for the groups that have not converged.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.functions.numbers import ticks_to_price, integer_divide, price_to_ticks
from tradebars.functions.times import truncate_to_day
from tradebars.operators.lookup import salted_join
from tradebars.scratch import pin

MAX_STD_DEVIATIONS = Fraction(7, 2)
MAX_ROUNDS = 10

_GROUP_KEY = ["symbol", "day"]


def compute_clipping_ranges(
    trades: DataFrame,
    max_deviations: Fraction = MAX_STD_DEVIATIONS,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Compute each symbol and day's range initially and after each ``round`` that removes trades.

    ``n`` is the number of remaining trades; ``low`` and ``high`` are their price bounds in ticks.
    """
    levels = pin(
        _with_price_ticks(trades)
        .groupBy(*_GROUP_KEY, "level")
        .agg(F.count("*").alias("trades"))
    )
    level = F.col("level")
    low = F.col("low")
    high = F.col("high")
    states = [pin(_compute_moments(levels, 0))]
    for round_no in range(1, max_rounds + 1):
        unconverged = states[-1].filter(
            _is_outlier(low, max_deviations) | _is_outlier(high, max_deviations)
        )
        if unconverged.isEmpty():
            break
        is_inlier = level.between(low, high) & ~_is_outlier(level, max_deviations)
        states.append(
            pin(
                _compute_moments(
                    levels.join(unconverged, _GROUP_KEY).filter(is_inlier), round_no
                )
            )
        )
    return reduce(DataFrame.unionByName, states).select(
        *_GROUP_KEY, "round", "n", low, high
    )


def summarize_clipping(ranges: DataFrame) -> DataFrame:
    """Return the number of removed trades and the final price range per symbol and day."""
    return ranges.groupBy(*_GROUP_KEY).agg(
        F.max("n").alias("trades"),
        (F.max("n") - F.min("n")).alias("removed"),
        F.max("round").alias("rounds"),
        ticks_to_price(F.max("low")).alias("low_price"),
        ticks_to_price(F.min("high")).alias("high_price"),
    )


def get_clipped_trades(trades: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the outlier trades, each with the ``round`` that removed it."""
    level = F.col("level")
    history = ranges.groupBy(*_GROUP_KEY).agg(
        F.collect_list(F.struct("low", "high")).alias("ranges"),
        F.max("low").alias("low"),
        F.min("high").alias("high"),
    )
    containing_ranges = F.filter(
        "ranges", lambda bounds: level.between(bounds["low"], bounds["high"])
    )
    return (
        salted_join(
            _with_price_ticks(trades),
            history.filter(F.size("ranges") > 1),
            _GROUP_KEY,
            "event_id",
        )
        .filter(~level.between(F.col("low"), F.col("high")))
        .select(*trades.columns, F.size(containing_ranges).alias("round"))
    )


def _with_price_ticks(trades: DataFrame) -> DataFrame:
    return trades.withColumns(
        {
            "symbol": F.upper("symbol"),
            "day": truncate_to_day("event_time"),
            "level": price_to_ticks("price"),
        }
    )


def _as_wide_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(38,0)")


def _compute_moments(levels: DataFrame, round_no: int) -> DataFrame:
    """Compute moments about ``centre``, the mean truncated to a tick; ``rest`` is the remainder."""
    sums = levels.groupBy(*_GROUP_KEY).agg(
        F.lit(round_no).alias("round"),
        F.min("level").alias("low"),
        F.max("level").alias("high"),
        F.sum("trades").alias("n"),
        F.sum(_as_wide_decimal("level") * F.col("trades")).alias("total"),
        F.sum(_as_wide_decimal("level") * F.col("level") * F.col("trades")).alias(
            "squares"
        ),
    )
    total = F.col("total")
    centre = integer_divide(total, "n")
    remainder = total % F.col("n")
    return sums.withColumns(
        {
            "centre": centre,
            "rest": remainder,
            "squares": F.col("squares") - centre * (total + remainder),
        }
    ).drop("total")


def _is_outlier(level: Column, max_deviations: Fraction) -> Column:
    """Check if ``level`` is strictly more than ``max_deviations`` standard deviations from the mean.

    The arithmetic is exact. With d = level - centre and a / b the squared threshold, the test is
    ``b (n d - rest)^2 > a (n squares - rest^2)``. Dividing by n keeps every term within 38 digits
    for any stored price and up to 10^13 trades.
    """
    a = max_deviations.numerator**2
    b = max_deviations.denominator**2
    n = _as_wide_decimal("n")
    remainder = _as_wide_decimal("rest")
    distance = level - F.col("centre")
    margin = a * F.col("squares") + b * distance * (2 * remainder - n * distance)
    return margin < integer_divide((a + b) * remainder * remainder + n - 1, n)
