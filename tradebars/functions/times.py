"""Wall-clock time arithmetic that does not depend on the session time zone.

All timestamps are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff``
first interpret these in the session time zone, which shifts values in a daylight-saving gap.
The functions here use interval arithmetic instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradebars.functions.columns import ColumnOrName, as_column
from tradebars.functions.numbers import integer_divide

# An ISO local date-time: seconds and fraction are optional, and there is no time zone.
ISO_LOCAL_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"
_ISO_MILLIS_LENGTH = len("yyyy-MM-ddTHH:mm:ss.SSS")
_EPOCH = datetime(1970, 1, 1)


def time_literal(value: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval(amount: int, unit: str) -> Column:
    """Return a fixed-length interval literal, such as ``interval(1, "hour")``."""
    return F.expr(f"INTERVAL {amount:d} {unit}")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a strict ISO local date-time, rounding half up to milliseconds; null if invalid."""
    text = as_column(text)
    truncated = F.upper(F.substring(text, 1, _ISO_MILLIS_LENGTH)).try_cast(
        "timestamp_ntz"
    )
    round_up = F.substring(text, _ISO_MILLIS_LENGTH + 1, 1) >= "5"
    carry = F.when(round_up, interval(1, "millisecond")).otherwise(
        interval(0, "millisecond")
    )
    return F.when(text.rlike(ISO_LOCAL_TIME_PATTERN), truncated + carry)


def format_iso_time(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, with fractional seconds if present."""
    return F.replace(as_column(time).cast("string"), F.lit(" "), F.lit("T"))


def truncate_to_day(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def time_in_range(
    time: ColumnOrName, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is within the optional inclusive bounds."""
    in_range = F.lit(True) if start is None else as_column(time) >= time_literal(start)
    return (
        in_range if end is None else in_range & (as_column(time) <= time_literal(end))
    )


def day_in_range(start: datetime | None, end: datetime | None) -> Column:
    """Check whether the date in the ``day`` column overlaps the optional inclusive bounds."""
    in_range = (
        F.lit(True)
        if start is None
        else F.col("day") >= truncate_to_day(time_literal(start))
    )
    return (
        in_range
        if end is None
        else in_range & (F.col("day") <= truncate_to_day(time_literal(end)))
    )


def truncate_to_minute(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its minute."""
    return _time_origin() + (as_column(time) - _time_origin()).cast("interval minute")


def truncate_to_period(time: ColumnOrName, minutes: Column) -> Column:
    """Truncate a timestamp to its midnight-aligned period. ``minutes`` must divide a day evenly."""
    elapsed = clock(time, "minute")
    return _time_origin() + interval(1, "minute") * (elapsed - elapsed % minutes)


def clock(time: ColumnOrName, unit: str) -> Column:
    """Return the number of whole units from 0000-01-01 to a timestamp, as a ``bigint``."""
    return units_between(_time_origin(), time, unit)


def units_between(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Return the number of whole units from ``start`` to ``end``; negative if ``end`` is earlier."""
    return integer_divide(as_column(end) - as_column(start), interval(1, unit))


def ntz_to_instant(time: ColumnOrName) -> Column:
    """Interpret a wall-clock time as UTC, since watermarks accept only zoned timestamps."""
    return F.timestamp_micros(units_between(time_literal(_EPOCH), time, "microsecond"))


def instant_to_ntz(instant: ColumnOrName) -> Column:
    """Convert a zoned timestamp to UTC wall-clock time with millisecond precision."""
    return time_literal(_EPOCH) + interval(1, "millisecond") * F.unix_millis(instant)


def calendar_parts(time: ColumnOrName) -> list[Column]:
    """Return the attribute columns of the time dimension."""
    return [
        F.minute(time).cast("tinyint").alias("minute_of_hour"),
        F.hour(time).cast("tinyint").alias("hour_of_day"),
        F.dayofmonth(time).cast("tinyint").alias("day_of_month"),
        F.month(time).cast("tinyint").alias("month_of_year"),
        F.year(time).cast("smallint").alias("year"),
    ]


def _time_origin() -> Column:
    """Return a midnight before any supported timestamp, so truncating toward zero acts as floor."""
    return F.expr("TIMESTAMP_NTZ '0000-01-01 00:00:00'")
