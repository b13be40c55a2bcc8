"""Tests for minute bars, sigma clipping and market aggregations."""

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, create_df, collect_sorted, trade
from tradebars.operators import bars, clipping, market
from tradebars.schemas import RAW_TRADE, STORED_FACT

TRADES_STRATEGY = st.lists(
    st.tuples(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from(["vcb", "VCB", "VCB ", "É"]),
        st.decimals("0", "9999999.9999", places=4),
        st.integers(1, 2**40),
        st.sampled_from(["10:00", "10:00:00.001", "10:00:59.999", "10:01"]).map(at),
        st.just(at("11:00")),
    ),
    unique_by=lambda row: row[0],
    max_size=40,
)


def reference_bars(trades):
    buckets = defaultdict(list)
    for event_id, symbol, price, volume, time, _ in trades:
        minute = time.replace(second=0, microsecond=0)
        buckets[symbol.upper(), minute].append((time, event_id.encode(), price, volume))
    for key, bucket_trades in sorted(buckets.items()):
        *_, prices, volumes = zip(*sorted(bucket_trades))
        mean = (sum(prices) / len(prices)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        yield *key, prices[0], prices[-1], max(prices), min(prices), sum(volumes), len(
            bucket_trades
        ), mean


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(TRADES_STRATEGY, st.integers(0, 40))
def test_bars_match_reference_for_any_batch_split(spark, trades, split_index):
    expected = list(reference_bars(trades))
    assert (
        collect_sorted(bars.build_minute_bars(create_df(spark, RAW_TRADE, trades)))
        == expected
    )
    first_df = bars.build_partial_bars(
        create_df(spark, RAW_TRADE, trades[:split_index])
    )
    second_df = bars.build_partial_bars(
        create_df(spark, RAW_TRADE, trades[split_index:])
    )
    assert (
        collect_sorted(
            bars.finalize_bars(bars.merge_partial_bars(second_df.unionByName(first_df)))
        )
        == expected
    )


def test_open_and_close_break_timestamp_ties_by_event_id(spark):
    trades_df = create_df(
        spark, RAW_TRADE, [trade("b", "X", "1", "10:00"), trade("a", "X", "2", "10:00")]
    )
    assert collect_sorted(
        bars.build_minute_bars(trades_df), "open_price", "close_price"
    ) == [(2, 1)]


def test_avg_price_is_rounded_only_once(spark):
    prices = ["1.0001"] * 10_000 + ["1.0000"] * 10_001
    trades = [trade(str(i), "X", price, "10:00") for i, price in enumerate(prices)]
    assert collect_sorted(
        bars.build_minute_bars(create_df(spark, RAW_TRADE, trades)), "avg_price"
    ) == [(1,)]


def test_overflowed_volume_stays_null_after_merge(spark):
    large_trades = [
        trade(event_id, "X", "1", "10:00", volume=2**62) for event_id in "abcde"
    ]
    first_df, second_df = (
        bars.build_partial_bars(create_df(spark, RAW_TRADE, batch))
        for batch in (large_trades[:4], large_trades[4:])
    )
    merged_df = bars.merge_partial_bars(first_df.unionByName(second_df))
    assert collect_sorted(merged_df, "total_volume", "event_count") == [(None, 5)]


def test_corrected_trade_counts_only_in_new_bucket(spark):
    existing = [
        trade(event_id, "x", "2", f"10:0{minute}")
        for minute, event_id in enumerate("abc")
    ]
    updates = [trade("a", "X", "4", "10:01:30")]
    corrections_df = bars.compute_bar_corrections(
        create_df(spark, RAW_TRADE, existing), create_df(spark, RAW_TRADE, updates)
    )
    assert collect_sorted(
        corrections_df, "time_bucket", "old_count", "event_count", "avg_price"
    ) == [
        (at("10:00"), 1, 0, None),
        (at("10:01"), 1, 2, 3),
    ]


def reference_clip_passes(prices):
    """Map each outlier price to the sigma-clipping round that removes it."""
    removed, remaining = {}, [Fraction(price) for price in prices]
    for round_no in range(1, clipping.MAX_ROUNDS + 1):
        mean = sum(remaining) / len(remaining)
        threshold = (
            clipping.MAX_STD_DEVIATIONS**2
            * sum((price - mean) ** 2 for price in remaining)
            / len(remaining)
        )
        removed |= {
            price: round_no for price in remaining if (price - mean) ** 2 > threshold
        }
        remaining = [price for price in remaining if price not in removed]
    return removed


def test_clipping_matches_exact_arithmetic(spark):
    rng = random.Random(3)
    prices_by_symbol = {
        # 4 of 53 prices are exactly 3.5 standard deviations out and are kept; 4 of 54 are clipped.
        "EDGE": ["9999999.9998"] * 49 + ["9999999.9999"] * 4,
        "OVER": ["9999999.9998"] * 50 + ["9999999.9999"] * 4,
        "ONE": ["5"],
        "TYPOS": [f"{rng.gauss(60, 0.3):.2f}" for _ in range(200)]
        + ["0", "600", "9999999.9999"],
        "ENDLESS": ["0"] * 40
        + [str(Decimal(6**power) / 10_000) for power in range(14)],
    }
    rows = [
        trade(f"{symbol}-{i}", symbol, price, "10:00")
        for symbol, prices in prices_by_symbol.items()
        for i, price in enumerate(prices)
    ]
    expected_rounds = {
        symbol: reference_clip_passes(prices)
        for symbol, prices in prices_by_symbol.items()
    }
    trades_df = create_df(spark, RAW_TRADE, rows)
    ranges_df = clipping.compute_clipping_ranges(trades_df)

    assert dict(
        collect_sorted(
            clipping.get_clipped_trades(trades_df, ranges_df), "event_id", "round"
        )
    ) == {
        event_id: expected_rounds[symbol][Fraction(price)]
        for event_id, symbol, price, *_ in rows
        if Fraction(price) in expected_rounds[symbol]
    }
    summary = collect_sorted(
        clipping.summarize_clipping(ranges_df), "symbol", "removed", "rounds"
    )
    assert summary[:4] == [
        ("EDGE", 0, 0),
        ("ENDLESS", 10, 10),
        ("ONE", 0, 0),
        ("OVER", 4, 1),
    ]


def test_top_movers_ranking_is_exact_beyond_double_precision(spark):
    close_prices = {
        "A": ("9999999.9998", "9999999.9999"),
        "B": ("9999999.9997", "9999999.9998"),
    }
    close_prices |= {
        "C": ("9999999.9998", "0.0001"),
        "D": ("9999999.9999", "0.0001"),
        "E": ("0", "5"),
    }
    facts = [
        {
            "symbol": symbol,
            "ts": at(f"2026-04-0{day}T10:00"),
            "close_price": Decimal(price),
        }
        for symbol, prices in close_prices.items()
        for day, price in zip((1, 7), prices)
    ]
    ranked_df = market.get_top_movers(create_df(spark, STORED_FACT, facts), 10)
    assert collect_sorted(ranked_df, "position", "symbol") == [
        (1, "D"),
        (2, "C"),
        (3, "B"),
        (4, "A"),
    ]


def test_rollup_interval_must_divide_day_evenly(spark):
    with pytest.raises(ValueError, match="divide a day"):
        market.roll_up_bars(create_df(spark, STORED_FACT, []), [7])
