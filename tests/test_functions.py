"""Tests for exact arithmetic and timezone-independent timestamp handling."""

import random
from datetime import datetime
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F

from tests.support import at, create_df, collect_sorted
from tradebars.functions import numbers, times
from tradebars.functions.arrays import running_sum


def test_division_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    pairs = [(a, b) for a in range(-25, 26) for b in (1, 2, 4, 20)]
    pairs += [
        (rng.randint(-(10**15), 10**15), rng.randint(1, 10**12)) for _ in range(300)
    ]
    # Quotients within 1e-13 of a rounding tie, where double rounding would give the wrong result.
    pairs += [(5 * 10**13 + delta, 2 * 10**13) for delta in (-1, 0, 1)]
    quotients_df = create_df(spark, "a bigint, b bigint", pairs).select(
        "a",
        "b",
        numbers.divide_truncate("a", "b", 1),
        numbers.divide_half_up("a", "b", 1),
        numbers.divide_half_even("a", "b"),
    )
    for a, b, truncated, half_up, half_even in quotients_df.collect():
        assert truncated == (Decimal(a) / b).quantize(Decimal("0.1"), ROUND_DOWN)
        assert half_up == (Decimal(a) / b).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert half_even == round(Fraction(a, b))


def test_division_by_zero_returns_null(spark):
    quotients_df = create_df(spark, "a bigint, b bigint", [(1, 0)]).select(
        numbers.divide_truncate("a", "b", 1),
        numbers.divide_half_up("a", "b", 1),
        numbers.divide_half_even("a", "b"),
    )
    assert tuple(quotients_df.first()) == (None, None, None)


def test_numbers_are_parsed_strictly(spark):
    expected = {
        "007": (7, Decimal(7)),
        "1.005": (None, Decimal("1.01")),
        **dict.fromkeys(
            ["", "-", "?", "-1", "+1", " 1", "1\n", "1.", ".5", "1e3"], (None, None)
        ),
        **dict.fromkeys(["٣", "9" * 30], (None, None)),
    }
    parsed_df = create_df(spark, "text string", [(text,) for text in expected]).select(
        "text", numbers.parse_digits("text"), numbers.parse_decimal("text", 2)
    )
    assert {
        text: (int_value, decimal_value)
        for text, int_value, decimal_value in parsed_df.collect()
    } == expected


def test_timestamps_are_parsed_strictly_and_rounded_half_up(spark):
    expected = {
        "2026-04-02T10:00": at("10:00"),
        "2026-04-02t10:00:01": at("10:00:01"),
        "2026-04-02T10:00:01.5": at("10:00:01.500"),
        "2026-04-02T10:00:01.123499999": at("10:00:01.123"),
        "2026-04-02T10:00:59.9995": at("10:01"),
        "2025-12-31T23:59:59.9996": datetime(2026, 1, 1),
        "2024-02-29T00:00": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "",
        "2026-04-02",
        "2026-04-02 10:00:00",
        " 2026-04-02T10:00:00",
        "2026-04-02T10:00:00\n",
        "2026-04-02T10:00:00Z",
        "2026-04-02T10:00:00+07:00",
        "2026-04-02T10:00:00.",
        "2026-04-02T10:00:00.0123456789",
        "2026-04-02T10:00:010",
        "2026-04-02T24:00:00",
        "2026-04-02T23:59:60",
        "2026-02-30T10:00:00",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(df.select("text", times.parse_time("text")).collect()) == expected


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 37, 12, 345000)
    result_df = create_df(spark, "t timestamp_ntz", [(dst_gap_time,)]).select(
        times.truncate_to_minute("t"),
        times.truncate_to_period("t", F.lit(15)),
        times.format_iso_time(times.truncate_to_minute("t")),
        times.units_between(
            times.time_literal(datetime(2026, 3, 8, 1, 37)), "t", "minute"
        ),
        times.instant_to_ntz(times.ntz_to_instant("t")),
        *times.calendar_parts("t"),
    )
    minute = datetime(2026, 3, 8, 2, 37)
    quarter_hour = datetime(2026, 3, 8, 2, 30)
    iso_string = "2026-03-08T02:37:00"
    assert tuple(result_df.first()) == (
        minute,
        quarter_hour,
        iso_string,
        60,
        dst_gap_time,
        37,
        2,
        8,
        3,
        2026,
    )


def test_pre_epoch_timestamps_are_floored_to_minute(spark):
    pre_epoch_df = create_df(
        spark, "t timestamp_ntz", [(datetime(1969, 12, 31, 23, 59, 30),)]
    )
    floored_df = pre_epoch_df.select(times.truncate_to_minute("t").alias("minute"))
    assert collect_sorted(floored_df) == [(datetime(1969, 12, 31, 23, 59),)]


def test_running_sum_handles_varying_array_lengths(spark):
    arrays_df = create_df(
        spark, "a array<long>", [(list(range(1, n)),) for n in range(1, 36)]
    )
    for values, sums in arrays_df.select("a", running_sum(F.col("a"))).collect():
        assert sums == list(accumulate(values))
