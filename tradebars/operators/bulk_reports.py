"""Evaluate a log of report calls in bulk. Calls with identical arguments are evaluated once.

Facts are pre-aggregated per *cell*: one symbol and day, so at most 1,440 rows. If a cell lies
entirely within a filter's bounds, its count comes from that summary. Individual facts are only
scanned for cells that partially match the filter or overlap the requested page. Pages without a
symbol filter are narrowed from days to minutes, which are then used as the cells.

Each cell's facts are collected into one array, and pages are sliced from it after the last shuffle.
Shuffle size therefore scales with the number of calls and facts, not with the matches per call.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebars.functions.columns import with_pushdown_barrier
from tradebars.functions.times import truncate_to_day, interval, truncate_to_minute
from tradebars.operators.lookup import (
    build_bloom_filter,
    lane_join,
    salted_join,
    with_salt,
)
from tradebars.operators.ordered import aggregate_as_of, greatest, least
from tradebars.operators.paging import DEFAULT_PAGE_SIZE, page_count
from tradebars.operators.reports import REPORT_COLUMNS
from tradebars.scratch import pin

REPORT_KINDS = ("simple", "filtered")

# Calls that share these columns request the same page.
PAGE_KEY = ["filter", "offset", "size"]
CELL = ["symbol", "day"]
MINUTE = ["day", "ts"]


def parse_report_calls(request_log: DataFrame) -> DataFrame:
    """Parse logged report calls into ``call_id``, a ``filter`` struct, ``offset`` and ``size``."""
    size = F.when(F.col("page_size") >= 1, F.col("page_size")).otherwise(
        DEFAULT_PAGE_SIZE
    )
    page_no = F.greatest("page_no", F.lit(0)).cast("bigint")
    symbol = F.upper("symbol").alias("symbol")
    filter_struct = F.struct(symbol, "from_ts", "to_ts", "price_from", "price_to")
    return request_log.filter(F.col("kind").isin(*REPORT_KINDS)).select(
        "call_id",
        filter_struct.alias("filter"),
        (page_no * size).alias("offset"),
        size.alias("size"),
    )


def get_call_results(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per call and bar on its page, with the bar's ``position`` among all matches."""
    grouped_calls = with_salt(calls, PAGE_KEY, "call_id").groupBy(*PAGE_KEY, "_lane")
    pages = grouped_calls.agg(
        F.min("call_id").alias("question"), F.collect_list("call_id").alias("calls")
    )
    results = _populate_pages(pin(pages.drop("_lane")), facts)
    return results.select(
        F.explode("calls").alias("call_id"), "position", *REPORT_COLUMNS
    )


def compute_call_totals(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute ``total_rows`` and ``total_pages`` for each call."""
    cell_counts = _count_matches_per_cell(
        _deduplicate_queries(calls, ["filter"]), facts
    )
    totals = cell_counts.groupBy("filter").agg(F.sum("matches").alias("total_rows"))
    call_totals = salted_join(calls, totals, ["filter"], "call_id", "left").fillna(
        0, ["total_rows"]
    )
    total_pages = page_count(F.col("total_rows"), F.col("size"))
    return call_totals.select("call_id", "total_rows", total_pages.alias("total_pages"))


def find_pages(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the bars of each distinct page requested by ``calls``, with their ``position``."""
    page_bars = _populate_pages(_deduplicate_queries(calls, PAGE_KEY), facts)
    return page_bars.select(*PAGE_KEY, "position", *REPORT_COLUMNS)


def snap_bounds(request_log: DataFrame, minutes: DataFrame) -> DataFrame:
    """Snap each call's lower bound forward and its upper bound backward to a known minute.

    Bounds are first rounded inward to whole minutes, and each distinct minute is looked up once.
    """
    just_under_a_minute = interval(1, "minute") - interval(1, "microsecond")
    bounds = request_log.dropna(how="all", subset=["from_ts", "to_ts"]).select(
        "call_id",
        truncate_to_minute(F.col("from_ts") + just_under_a_minute).alias("first"),
        truncate_to_minute("to_ts").alias("last"),
    )
    lookup_times = pin(
        bounds.select(F.explode(F.array("first", "last")).alias("instant")).distinct()
    )
    known_minutes = minutes.select(
        F.col("ts").alias("instant"), F.struct("ts", "time_id").alias("minute")
    )
    for side, nearest in (("first", least), ("last", greatest)):
        matched = aggregate_as_of(
            lookup_times, known_minutes, nearest("minute"), forward=side == "first"
        )
        renamed = matched.select("instant", "found.*").toDF(
            side, f"{side}_ts", f"{side}_time_id"
        )
        bounds = bounds.join(pin(renamed), side, "left").drop(side)
    return bounds


def _deduplicate_queries(calls: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate calls by ``key``, using the lowest call id as the query id (``question``)."""
    return calls.groupBy(*key).agg(F.min("call_id").alias("question"))


def _populate_pages(pages: DataFrame, facts: DataFrame) -> DataFrame:
    """Expand each page to one row per bar, with the bar's ``position``."""
    filters = pages.groupBy("filter").agg(F.min("question").alias("question"))
    per_day = _count_matches_per_cell(filters, facts).groupBy("filter", "day")
    day_counts = per_day.agg(F.sum("matches").alias("matches")).withColumn(
        "before", _count_newer_matches("day")
    )
    page_days = pin(_join_overlapping_cells(pages, day_counts))
    symbol = F.col("filter.symbol")
    page_cells = page_days.filter(symbol.isNotNull()).withColumn("symbol", symbol)
    minute_counts = _count_matches_per_minute(page_days.filter(symbol.isNull()), facts)
    page_minutes = pin(
        _join_overlapping_cells(pages.filter(symbol.isNull()), minute_counts)
    )
    return _slice_page_bars(page_cells, facts, CELL).unionByName(
        _slice_page_bars(page_minutes, facts, MINUTE)
    )


def _count_matches_per_cell(queries: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row per query and cell in which its ``filter`` has ``matches``."""
    # Each cell joins to the filters on its symbol and to the filters without a symbol.
    scopes = F.explode(F.array(F.array("symbol"), F.array()))
    cell_stats = _summarize_cells(facts, CELL).withColumn("scope", scopes)
    scoped_queries = queries.withColumn(
        "scope", F.array_compact(F.array("filter.symbol"))
    )
    return _count_matches(
        salted_join(scoped_queries, cell_stats, ["scope"], "question").drop("scope"),
        facts,
        CELL,
    )


def _count_matches_per_minute(days: DataFrame, facts: DataFrame) -> DataFrame:
    """Count ``matches`` and newer matches (``before``) per filter and minute, across all symbols."""
    queries = days.groupBy("filter", "day", "before").agg(
        F.min("question").alias("question")
    )
    query_minutes = salted_join(
        queries, _summarize_cells(facts, MINUTE), ["day"], "question"
    )
    before = (F.col("before") + _count_newer_matches("ts", "day")).alias("before")
    return _count_matches(query_minutes, facts, MINUTE).select(
        "filter", *MINUTE, "matches", before
    )


def _summarize_cells(facts: DataFrame, cell_key: list[str]) -> DataFrame:
    return (
        facts.withColumn("day", truncate_to_day("ts"))
        .groupBy(*cell_key)
        .agg(
            F.count("*").alias("matches"),
            F.min("ts").alias("oldest"),
            F.max("ts").alias("newest"),
            F.min("avg_price").alias("cheapest"),
            F.max("avg_price").alias("dearest"),
        )
    )


def _count_matches(
    query_cells: DataFrame, facts: DataFrame, cell_key: list[str]
) -> DataFrame:
    """Count ``matches`` for each (query, cell summary) pair, dropping pairs that have none."""
    min_ts, max_ts, min_price, max_price = map(
        F.col, ("oldest", "newest", "cheapest", "dearest")
    )
    overlaps = _above_lower_bounds(max_ts, max_price) & _below_upper_bounds(
        min_ts, min_price
    )
    is_contained = _above_lower_bounds(min_ts, min_price) & _below_upper_bounds(
        max_ts, max_price
    )
    flagged = query_cells.filter(overlaps).withColumn("whole", is_contained)
    candidates = pin(flagged.drop("oldest", "newest", "cheapest", "dearest"))
    partial_cells = _collect_matching_bars(
        candidates.filter("NOT whole"), facts, cell_key, F.struct("ts", "avg_price")
    )
    partial_counts = partial_cells.withColumn(
        "matches", with_pushdown_barrier(F.size("bars"))
    ).filter("matches > 0")
    return (
        candidates.filter("whole")
        .unionByName(partial_counts.drop("bars"))
        .drop("whole")
    )


def _count_newer_matches(time: str, *partition_cols: str) -> Column:
    """Count the filter's matches that are later than the current row's ``time``."""
    newest_first = Window.partitionBy("filter", *partition_cols).orderBy(F.desc(time))
    return F.sum("matches").over(newest_first) - F.col("matches")


def _join_overlapping_cells(pages: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Join each page to the days or minutes of its filter that overlap its row range."""
    overlaps = "before < offset + size AND before + matches > offset"
    return pages.join(match_counts, "filter").filter(overlaps)


def _slice_page_bars(
    page_cells: DataFrame, facts: DataFrame, cell_key: list[str]
) -> DataFrame:
    """Expand each (page, cell) pair to one row per bar of the cell that falls on the page."""
    cell_offset = F.col("offset") - F.col("before")
    start = F.greatest(cell_offset, F.lit(0))
    end = F.least(cell_offset + F.col("size"), "matches")
    page_slice = F.slice("bars", (start + 1).cast("int"), (end - start).cast("int"))
    # Bitwise NOT reverses the id order, so the descending sort leaves ids ascending within a minute.
    other_cols = [name for name in REPORT_COLUMNS if name != "ts"]
    bar = F.struct("ts", F.bitwise_not("id").alias("turn"), *other_cols)
    page_cols = [name for name in page_cells.columns if name not in cell_key]
    bars = _collect_matching_bars(page_cells, facts, cell_key, bar).select(
        *page_cols, F.posexplode(page_slice).alias("place", "bar")
    )
    position = F.col("before") + start + F.col("place") + 1
    return bars.select(*page_cols, position.alias("position"), "bar.*")


def _collect_matching_bars(
    query_cells: DataFrame, facts: DataFrame, cell_key: list[str], bar: Column
) -> DataFrame:
    """Add the ``bars`` that pass the filter to each (query, cell) pair, in descending order.

    Only facts in the requested cells are shuffled, and only cells with many queries are replicated.
    """
    pruned_facts = facts.withColumn("day", truncate_to_day("ts")).transform(
        build_bloom_filter(query_cells, cell_key)
    )
    sorted_bars = F.sort_array(F.collect_list(bar), asc=False)
    cell_bars = (
        pruned_facts.dropna(subset="avg_price")
        .groupBy(*cell_key)
        .agg(sorted_bars.alias("bars"))
    )
    start = F.col("filter.from_ts")
    end = F.col("filter.to_ts")
    low = F.col("filter.price_from")
    high = F.col("filter.price_to")

    def is_in_price_range(x: Column) -> Column:
        return (low.isNull() | (x.avg_price >= low)) & (
            high.isNull() | (x.avg_price <= high)
        )

    slice_start = F.when(end.isNull(), 0).otherwise(_bisect_bars(lambda ts: ts > end))
    slice_end = F.when(start.isNull(), F.size("bars")).otherwise(
        _bisect_bars(lambda ts: ts >= start)
    )
    in_time_range = F.slice(
        "bars", F.col("too_new") + 1, F.greatest(slice_end - F.col("too_new"), F.lit(0))
    )
    matching_bars = F.when(low.isNull() & high.isNull(), in_time_range).otherwise(
        F.filter(in_time_range, is_in_price_range)
    )
    joined = lane_join(query_cells, cell_bars, cell_key, "question").withColumn(
        "too_new", slice_start
    )
    return joined.withColumn("bars", matching_bars).drop("too_new")


def _bisect_bars(predicate: Callable[[Column], Column]) -> Column:
    """Count the descending ``bars`` that satisfy a lower-bound time predicate, by binary search."""

    def advance(acc: Column, exponent: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            predicate(F.get("bars", candidate - 1)["ts"]), candidate
        ).otherwise(acc)

    exponents = F.sequence(F.ceil(F.log2(F.size("bars"))).cast("int"), F.lit(0))
    return F.aggregate(exponents, F.lit(0), advance)


def _above_lower_bounds(time: Column, price: Column) -> Column:
    start = F.coalesce("filter.from_ts", time)
    low = F.coalesce("filter.price_from", price)
    return (time >= start) & (price >= low)


def _below_upper_bounds(time: Column, price: Column) -> Column:
    end = F.coalesce("filter.to_ts", time)
    high = F.coalesce("filter.price_to", price)
    return (time <= end) & (price <= high)
