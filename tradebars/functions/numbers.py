"""Exact division and strict number parsing.

Spark's ``/`` and ``avg`` round a decimal quotient, so rounding their result again can introduce a
double-rounding error. The division functions here use integer arithmetic and round exactly once.
All of them return null for a zero divisor.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebars.functions.columns import ColumnOrName, as_column
from tradebars.schemas import PRICE

TICKS_PER_UNIT = 10**PRICE.scale


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient of two numbers or two intervals as a ``bigint``."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def divide_truncate(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int
) -> Column:
    """Divide and truncate toward zero, returning ``decimal(18, scale)``."""
    return _unscaled_to_decimal(
        integer_divide(as_column(dividend) * 10**scale, _null_if_zero(divisor)), scale
    )


def divide_half_up(dividend: ColumnOrName, divisor: ColumnOrName, scale: int) -> Column:
    """Divide and round ties away from zero, returning ``decimal(18, scale)``."""
    scaled = as_column(dividend) * (2 * 10**scale)
    divisor = _null_if_zero(divisor)
    # Bigint division is many times faster than decimal division, and nearly all sums fit a bigint.
    doubled_quotient = F.coalesce(
        integer_divide(scaled.try_cast("bigint"), divisor),
        integer_divide(scaled, divisor),
    )
    return _unscaled_to_decimal(
        doubled_quotient - integer_divide(doubled_quotient, F.lit(2)), scale
    )


def divide_half_even(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and round to the nearest integer, with ties to even (banker's rounding)."""
    dividend = as_column(dividend)
    divisor = _null_if_zero(divisor)
    remainder = F.pmod(dividend, divisor)
    quotient = integer_divide(dividend - remainder, divisor)
    round_up = (2 * remainder > divisor) | (
        (2 * remainder == divisor) & (quotient % 2 != 0)
    )
    return quotient + round_up.cast("bigint")


def price_to_ticks(price: ColumnOrName) -> Column:
    """Convert a stored price to an integer number of ticks, its smallest increment."""
    return (as_column(price) * TICKS_PER_UNIT).cast("bigint")


def ticks_to_price(ticks: ColumnOrName) -> Column:
    """Convert ticks to a decimal price; the inverse of :func:`price_to_ticks`."""
    return _unscaled_to_decimal(as_column(ticks), PRICE.scale)


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a string of only the digits 0-9 as a ``bigint``; return null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_decimal(text: ColumnOrName, scale: int) -> Column:
    """Parse digits with an optional fraction, rounding half up; return null for any other input."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast(f"decimal(18,{scale})")
    )


def _null_if_zero(number: ColumnOrName) -> Column:
    number = as_column(number)
    return F.when(number != 0, number)


def _unscaled_to_decimal(unscaled: Column, scale: int) -> Column:
    return (unscaled * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(18,{scale})")
