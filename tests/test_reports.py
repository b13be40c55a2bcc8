"""Tests for paginated reports, for single requests and in bulk from a request log."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import at, create_df, count_exchanged_rows, collect_sorted
from tradebars import scratch
from tradebars.operators import bulk_reports, lookup, reports, serving
from tradebars.operators.paging import Page, paginate
from tradebars.schemas import DIM_TIME, FACT_MEASURES, REQUEST_LOG, STORED_FACT

MINUTES = [
    at("09:00") + timedelta(days=day, minutes=3 * n)
    for day in (0, 1, 5)
    for n in range(25)
]


@pytest.fixture(scope="module")
def facts():
    rng = random.Random(11)
    keys = rng.sample(
        [(symbol, ts) for symbol in ("A", "B", "É") for ts in MINUTES], 170
    )
    return [
        {
            "id": index - 50,
            "symbol": symbol,
            "ts": ts,
            "total_volume": rng.randint(1, 3),
        }
        | {"avg_price": Decimal(rng.randint(0, 12)) / 10_000 + 7}
        for index, (symbol, ts) in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def calls():
    rng = random.Random(13)

    def randomly_null(value):
        return value if rng.random() < 0.5 else None

    def random_ts():
        return randomly_null(
            rng.choice(MINUTES) + timedelta(seconds=rng.choice([0, 30, -(10**6)]))
        )

    def random_price():
        return randomly_null(Decimal(rng.randint(-1, 13)) / 10_000 + 7)

    params = [
        {
            "kind": "filtered",
            "symbol": rng.choice(["A", "a", "b", "é", "A ", None, None]),
        }
        | {
            "from_ts": random_ts(),
            "to_ts": random_ts(),
            "price_from": random_price(),
            "price_to": random_price(),
        }
        | {"page_no": rng.choice([None, -1, 0, 0, 1, 2, 2**31 - 1])}
        | {"page_size": rng.choice([None, 0, 1, 7, 20, 21, 60, 2**31 - 1])}
        for _ in range(700)
    ]
    return [
        call | {"call_id": index} for index, call in enumerate(params + params[:100])
    ]


def reference_matches(call, facts):
    def in_range(value, low, high):
        return (low is None or value >= low) and (high is None or value <= high)

    matches = [
        fact
        for fact in facts
        if (call["symbol"] is None or call["symbol"].upper() == fact["symbol"])
        and in_range(fact["ts"], call["from_ts"], call["to_ts"])
        and in_range(fact["avg_price"], call["price_from"], call["price_to"])
    ]
    return sorted(matches, key=lambda fact: (MINUTES[0] - fact["ts"], fact["id"]))


def test_bulk_pages_equal_a_search_through_all_facts(spark, facts, calls):
    expected = []
    for call in calls:
        page = Page(call["page_no"] or 0, call["page_size"] or 0)
        page_rows = list(enumerate(reference_matches(call, facts), 1))[page.offset :][
            : page.length
        ]
        expected += [
            (call["call_id"], position, fact["id"]) for position, fact in page_rows
        ]
    calls_df = bulk_reports.parse_report_calls(create_df(spark, REQUEST_LOG, calls))
    results_df = bulk_reports.get_call_results(
        calls_df, create_df(spark, STORED_FACT, facts)
    )
    assert collect_sorted(results_df, "call_id", "position", "id") == expected


def test_bulk_totals_equal_a_search_through_all_facts(spark, facts, calls):
    calls_df = bulk_reports.parse_report_calls(create_df(spark, REQUEST_LOG, calls))
    totals_df = bulk_reports.compute_call_totals(
        calls_df, create_df(spark, STORED_FACT, facts)
    )
    expected = [
        (call["call_id"], len(reference_matches(call, facts))) for call in calls
    ]
    assert collect_sorted(totals_df, "call_id", "total_rows") == expected


def test_salting_hot_keys_preserves_bulk_pages(spark, facts, calls, monkeypatch):
    monkeypatch.setattr(lookup, "LANE_ROWS", 1)
    test_bulk_pages_equal_a_search_through_all_facts(spark, facts, calls)


def test_bulk_pages_do_not_shuffle_per_call_matches(spark, monkeypatch):
    def record_shuffle_and_pin(df):
        shuffle_counts.append(count_exchanged_rows(df)["shuffled"])
        return scratch.pin(df)

    minutes = [at("09:00") + timedelta(minutes=n) for n in range(400)]
    facts = [
        {"id": 10 * n + k, "symbol": symbol, "ts": ts, "avg_price": Decimal(500 + n)}
        for n, ts in enumerate(minutes)
        for k, symbol in enumerate("ABCDEFGHIJ")
    ]
    params = [{"symbol": "A", "price_from": Decimal(n)} for n in range(600)]
    params += [{"page_no": n} for n in range(40)]
    calls = [call | {"call_id": n, "kind": "filtered"} for n, call in enumerate(params)]
    shuffle_counts = []
    monkeypatch.setattr(bulk_reports, "pin", record_shuffle_and_pin)
    calls_df = bulk_reports.parse_report_calls(create_df(spark, REQUEST_LOG, calls))
    results_df = record_shuffle_and_pin(
        bulk_reports.get_call_results(calls_df, create_df(spark, STORED_FACT, facts))
    )
    assert results_df.count() == 20 * len(calls)
    assert sum(shuffle_counts) < 5 * (len(calls) + len(facts))


def test_pages_are_disjoint_and_cover_all_facts(spark, facts):
    facts_df = create_df(spark, STORED_FACT, facts)
    sort = ["totalVolume,desc"]
    pages = [
        reports.get_bars_page(facts_df, page=Page(page_no, 80), sort=sort)
        for page_no in range(3)
    ]
    sorted_facts = sorted(
        facts, key=lambda f: (MINUTES[0] - f["ts"], -f["total_volume"], f["id"])
    )
    actual = [
        row
        for page in pages
        for row in collect_sorted(page, "position", "id", "total_pages")
    ]
    assert actual == [
        (position, fact["id"], 3) for position, fact in enumerate(sorted_facts, 1)
    ]


def test_deep_pagination_writes_no_scratch_files(spark, monkeypatch):
    monkeypatch.delattr(scratch, "scratch_folder")
    ts_expr = "TIMESTAMP_NTZ '2026-04-02 10:00' - INTERVAL 1 MINUTE * (id DIV 7) AS ts"
    df = spark.range(50_000).selectExpr("id", ts_expr)
    page_df = paginate(
        df, "ts", reports.build_report_order(), Page(number=4000, size=10)
    )
    assert collect_sorted(page_df, "position", "id") == [
        (n + 1, n) for n in range(40_000, 40_010)
    ]


@pytest.mark.parametrize("key", ["colour", "id,sideways", "id; DROP"])
def test_rejects_invalid_sort_key(spark, key):
    with pytest.raises(ValueError, match="cannot sort by"):
        reports.build_report_order([key])


def test_bounds_snap_to_time_dimension_regardless_of_distance(spark):
    dim_time_df = create_df(
        spark, DIM_TIME, [(9, at("10:00")), (1, at("2026-05-01T09:00"))]
    )
    bounds = [
        (at("10:00"), at("10:00")),
        (at("10:00:01"), at("09:59:59")),
        (None, None),
    ]
    bounds += [(at("2027-01-01T00:00"), None), (None, at("2027-01-01T00:00"))]
    request_log = [
        {"call_id": n, "from_ts": start, "to_ts": end}
        for n, (start, end) in enumerate(bounds)
    ]
    snapped_df = bulk_reports.snap_bounds(
        create_df(spark, REQUEST_LOG, request_log), dim_time_df
    )
    assert collect_sorted(snapped_df, "call_id", "first_time_id", "last_time_id") == [
        (0, 9, 9),
        (1, 1, None),
        (3, None, None),
        (4, None, 1),
    ]


def test_cache_document_uses_plain_number_notation_and_minimal_escaping(spark):
    fact = dict.fromkeys(FACT_MEASURES, Decimal(0)) | {
        "total_volume": 2**40,
        "trade_count": 3,
    }
    fact |= {
        "id": 7,
        "symbol": 'É/"',
        "ts": at("10:00"),
        "max_price": Decimal(1_000_000),
    }
    documents_df = serving.cache_documents(
        serving.latest_bars(create_df(spark, STORED_FACT, [fact]))
    )
    assert collect_sorted(documents_df) == [
        (
            'stock:É/":1m',
            1,
            '[{"id":7,"symbol":"É/\\"","timestamp":"2026-04-02T10:00:00","avgPrice":0.0000,'
            '"maxPrice":1000000.0000,"minPrice":0.0000,"openPrice":0.0000,"closePrice":0.0000,'
            '"totalVolume":1099511627776,"tradeCount":3}]',
        )
    ]
