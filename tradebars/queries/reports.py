"""Report queries on the fact table, and the serving table for the most common report."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.operators import bulk_reports, market, reports, serving
from tradebars.operators.paging import Page
from tradebars.operators.reports import REPORT_COLUMNS, BarFilter
from tradebars.operators.star import SYMBOL_DEFAULTS
from tradebars.plans.run import Run
from tradebars.plans.serving import preload, refresh_serving_table
from tradebars.plans.star_load import FactMode, publish_change_notices, load_facts
from tradebars.queries.copies import (
    RUN_TIME,
    build_listed_bars,
    create_scratch_warehouse,
)
from tradebars.schemas import (
    DIM_SYMBOL,
    DIM_TIME,
    FACT_MARKET_1M,
    FACT_MEASURES,
    REQUEST_LOG,
)
from tradebars.scratch import scratch_folder
from tradebars.sources.inputs import Inputs
from tradebars.sources.revisions import Export

REPORT_FILTER = BarFilter(
    symbol="qemel",
    start=datetime(2025, 12, 26, 9, 0, 30),
    end=datetime(2025, 12, 29, 14, 58),
    min_price=Decimal("63.70"),
    max_price=Decimal("64.25"),
)
EXPORT_FILTER = BarFilter(
    start=datetime(2025, 12, 24, 9, 1),
    end=datetime(2025, 12, 29, 14, 58, 30),
    min_price=Decimal(20),
)


def bars_report(
    spark: SparkSession,
    folder: str,
    wanted: BarFilter = REPORT_FILTER,
    page: Page = Page(),
) -> DataFrame:
    """Return a page of a symbol's bars within time and price bounds, newest first, with totals."""
    facts = Inputs(spark, folder).timed_facts(wanted.start, wanted.end)
    return reports.get_bars_page(facts, wanted, page).select(
        "id", "position", "symbol", "ts", *FACT_MEASURES, "total_rows", "total_pages"
    )


def bars_sorted(
    spark: SparkSession,
    folder: str,
    sort: Sequence[str] = ("total_volume,desc",),
    page: Page = Page(number=1),
) -> DataFrame:
    """Return a page of all symbols' bars, newest first and ordered by ``sort`` within a minute."""
    page_df = reports.get_bars_page(
        Inputs(spark, folder).timed_facts(), page=page, sort=sort
    )
    return page_df.select("position", *REPORT_COLUMNS)


def bars_export(
    spark: SparkSession, folder: str, wanted: BarFilter = EXPORT_FILTER
) -> DataFrame:
    """Export all bars matching a filter, enriched with symbol attributes, for bulk consumers."""
    inputs = Inputs(spark, folder)
    filtered_df = reports.filter_bars(
        inputs.timed_facts(wanted.start, wanted.end), wanted
    )
    enriched_df = reports.with_symbol_attributes(filtered_df, inputs.read(DIM_SYMBOL))
    export = Export(spark, scratch_folder(spark, "bars"))
    return export.publish(
        enriched_df.select("id", "symbol", *SYMBOL_DEFAULTS, "ts", *FACT_MEASURES)
    )


def symbols_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct symbols in the fact table with their sort positions."""
    return reports.served_symbols(Inputs(spark, folder).read(FACT_MARKET_1M))


def report_requests_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requested page of bars for each logged report call."""
    inputs = Inputs(spark, folder)
    return bulk_reports.get_call_results(
        _read_report_calls(inputs), inputs.timed_facts()
    )


def page_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the matching bars and pages for each logged report call."""
    inputs = Inputs(spark, folder)
    return bulk_reports.compute_call_totals(
        _read_report_calls(inputs), inputs.timed_facts()
    )


def time_asof_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Snap each call's time bounds to minutes in the time dimension using an as-of lookup."""
    inputs = Inputs(spark, folder)
    return bulk_reports.snap_bounds(inputs.read(REQUEST_LOG), inputs.read(DIM_TIME))


def latest_bars_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the serving table of each symbol's latest bars."""
    return _build_serving_table(Inputs(spark, folder)).drop("total_rows")


def latest_bars_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load new facts, publish change notices, and refresh only changed symbols' serving rows."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, DIM_TIME, FACT_MARKET_1M)
    run = Run(at=RUN_TIME)
    changes = load_facts(
        warehouse, build_listed_bars(inputs), run, FactMode.INSERT_ONCE
    )
    notices = publish_change_notices(warehouse, changes, run)
    refresh_serving_table(warehouse, notices, run)
    serving_df = warehouse.latest_bars.read().join(notices, "symbol", "left")
    is_changed = F.col("changed_at").isNotNull().alias("changed")
    return serving_df.select("symbol", "position", "ts", is_changed, *FACT_MEASURES)


def latest_bars_serve(spark: SparkSession, folder: str) -> DataFrame:
    """Serve first-page calls from the serving table, falling back to the fact table if needed."""
    inputs = Inputs(spark, folder)
    calls = serving.filter_first_page_calls(_read_report_calls(inputs))
    return serving.summarize_first_pages(
        calls, _build_serving_table(inputs), inputs.timed_facts()
    )


def serving_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export each symbol's latest bars as one JSON document with a cache key."""
    latest_bars = serving.get_latest_bars_per_symbol(
        Inputs(spark, folder).timed_facts(), "ts"
    )
    documents = serving.cache_documents(latest_bars)
    return Export(spark, scratch_folder(spark, "cache-documents")).publish(documents)


def bars_rollup(
    spark: SparkSession, folder: str, widths: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Roll up one-minute facts into five-minute, hourly and daily bars by default."""
    return market.roll_up_bars(Inputs(spark, folder).timed_facts(), widths)


def sector_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily trading by exchange and sector, with subtotals."""
    inputs = Inputs(spark, folder)
    return market.compute_sector_totals(inputs.timed_facts(), inputs.read(DIM_SYMBOL))


def daily_movers(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` symbols by absolute close-to-close percentage change."""
    return market.get_top_movers(Inputs(spark, folder).timed_facts(), count)


def _read_report_calls(inputs: Inputs) -> DataFrame:
    return bulk_reports.parse_report_calls(inputs.read(REQUEST_LOG))


def _build_serving_table(inputs: Inputs) -> DataFrame:
    return preload(create_scratch_warehouse(inputs), inputs.timed_facts()).added
