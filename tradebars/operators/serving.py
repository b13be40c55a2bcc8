"""The serving table: each symbol's latest bars, precomputed for the most common report call."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.functions.wire import report_struct
from tradebars.operators.bulk_reports import PAGE_KEY, find_pages
from tradebars.operators.lookup import build_bloom_filter, salted_join
from tradebars.operators.paging import top_n_per_group
from tradebars.operators.reports import REPORT_COLUMNS
from tradebars.schemas import LATEST_BARS

SERVING_BARS_PER_SYMBOL = 20

# Cache key template for a symbol's bars.
CACHE_KEY_FORMAT = "stock:%s:1m"


def get_latest_bars_per_symbol(bars: DataFrame, time_col: str) -> DataFrame:
    """Return each symbol's latest bars by ``time_col``; ``position`` is 1 for the most recent."""
    return top_n_per_group(
        bars, ["symbol"], [F.desc(time_col)], SERVING_BARS_PER_SYMBOL
    )


def latest_bars(facts: DataFrame, row_counts: DataFrame | None = None) -> DataFrame:
    """Build the serving table rows. ``total_rows`` is computed unless ``row_counts`` is given."""
    if row_counts is None:
        row_counts = facts.groupBy("symbol").agg(F.count("*").alias("total_rows"))
    latest = get_latest_bars_per_symbol(facts.select(*REPORT_COLUMNS), "ts")
    return latest.join(row_counts, "symbol").select(*LATEST_BARS.columns)


def cache_documents(serving_bars: DataFrame) -> DataFrame:
    """Build one ``cache_key`` per symbol with a JSON array of its bars, newest first."""
    entries = F.sort_array(
        F.collect_list(F.struct("position", report_struct().alias("bar")))
    )
    return (
        serving_bars.groupBy("symbol")
        .agg(entries.alias("entries"))
        .select(
            F.format_string(CACHE_KEY_FORMAT, "symbol").alias("cache_key"),
            F.size("entries").alias("bars"),
            F.to_json("entries.bar").alias("document"),
        )
    )


def filter_first_page_calls(calls: DataFrame) -> DataFrame:
    """Filter :func:`bulk_reports.parse_report_calls` output to unbounded first pages of a symbol."""
    bounds = [
        f"filter.{name}" for name in ("from_ts", "to_ts", "price_from", "price_to")
    ]
    is_unbounded = F.least(*[F.col(bound).isNull() for bound in bounds])
    return calls.filter(
        F.col("filter.symbol").isNotNull() & is_unbounded & (F.col("offset") == 0)
    )


def get_first_pages(
    calls: DataFrame, serving_bars: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the rows of the distinct first pages requested by ``calls``.

    ``source`` is ``hot`` if the page size fits within the serving table, otherwise ``fact``.
    Facts are used only for symbols with such an oversized page.
    """
    fits_serving_table = F.col("size") <= SERVING_BARS_PER_SYMBOL
    join_condition = [
        F.col("filter.symbol") == F.col("symbol"),
        F.col("position") <= F.col("size"),
    ]
    matched_bars = (
        calls.filter(fits_serving_table)
        .select(*PAGE_KEY)
        .distinct()
        .join(serving_bars, join_condition)
    )
    hot_pages = matched_bars.select(
        *PAGE_KEY, "position", *REPORT_COLUMNS, F.lit("hot").alias("source")
    )
    oversized_calls = calls.filter(~fits_serving_table)
    if oversized_calls.isEmpty():
        return hot_pages
    candidate_facts = facts.transform(
        build_bloom_filter(oversized_calls.select("filter.symbol"), ["symbol"])
    )
    return hot_pages.unionByName(
        find_pages(oversized_calls, candidate_facts).withColumn("source", F.lit("fact"))
    )


def summarize_first_pages(
    calls: DataFrame, serving_bars: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the page source, page statistics and ``total_rows`` for each first-page call."""
    summaries = (
        get_first_pages(calls, serving_bars, facts)
        .groupBy(*PAGE_KEY, "symbol", "source")
        .agg(
            F.count("*").cast("int").alias("page_rows"),
            F.sum("total_volume").alias("page_volume"),
            F.max("ts").alias("newest_ts"),
            F.min("ts").alias("oldest_ts"),
        )
        .join(
            serving_bars.filter("position = 1").select("symbol", "total_rows"), "symbol"
        )
    )
    call_summaries = salted_join(calls, summaries, PAGE_KEY, "call_id", "left")
    return call_summaries.drop(*PAGE_KEY, "symbol").fillna(
        {"source": "fact", "page_rows": 0, "page_volume": 0, "total_rows": 0}
    )
