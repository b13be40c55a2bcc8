"""Maintain the serving table and serve reports from the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.operators.paging import Page, page_count
from tradebars.operators.reports import BarFilter, get_bars_page
from tradebars.operators.serving import SERVING_BARS_PER_SYMBOL, latest_bars
from tradebars.plans.run import Run
from tradebars.plans.star_load import publish_change_notices
from tradebars.sources.table import ChangeSet
from tradebars.sources.warehouse import Warehouse


def preload(warehouse: Warehouse, facts: DataFrame | None = None) -> ChangeSet:
    """Fully rebuild the serving table from ``facts``, which defaults to the fact table."""
    facts = warehouse.facts.read() if facts is None else facts
    return warehouse.latest_bars.replace(latest_bars(facts))


def refresh_serving_table(warehouse: Warehouse, notices: DataFrame, run: Run) -> None:
    """Rebuild the serving rows for the symbols in ``notices``. A null symbol rebuilds them all."""
    if not notices.filter("symbol IS NULL").isEmpty():
        preload(warehouse)
        return
    serving_bars = warehouse.latest_bars.read().join(notices, "symbol", "left_semi")
    facts = warehouse.facts.read().join(notices, "symbol", "left_semi")
    warehouse.latest_bars.swap(serving_bars, latest_bars(facts), step=run.name)


def propagate_fact_changes(
    warehouse: Warehouse, facts: ChangeSet | None, run: Run
) -> None:
    """Publish change notices for a fact table write and update the affected serving rows.

    The latest bars are computed incrementally from the current serving rows and the newly written
    facts. The fact table is scanned only if a served bar was deleted and an older one is needed
    to replace it.
    """
    if not facts:
        return
    notices = publish_change_notices(warehouse, facts, run)
    key = list(warehouse.facts.spec.key)
    serving_bars = warehouse.latest_bars.read().join(notices, "symbol", "left_semi")
    added_facts = facts.added
    unmatched_bars = serving_bars.join(added_facts, key, "left_anti")
    if unmatched_bars.join(facts.removed, key, "left_semi").isEmpty():
        counts = (
            serving_bars.filter("position = 1")
            .select("symbol", "total_rows")
            .union(added_facts.select("symbol", F.lit(1)))
            .union(facts.removed.select("symbol", F.lit(-1)))
        )
        totals = counts.groupBy("symbol").agg(F.sum("total_rows").alias("total_rows"))
        updated_bars = latest_bars(
            unmatched_bars.unionByName(added_facts, allowMissingColumns=True), totals
        )
        warehouse.latest_bars.swap(serving_bars, updated_bars, step=run.name)
    else:
        refresh_serving_table(warehouse, notices, run)


def report(
    warehouse: Warehouse,
    bar_filter: BarFilter = BarFilter(),
    page: Page = Page(),
    sort: Sequence[str] = (),
) -> DataFrame:
    """Return one page of bars with the total row and page counts.

    Pages of a single symbol's latest bars are read from the serving table, and all other pages
    from the fact table. Both paths return the same rows and totals.
    """
    symbol_only = bar_filter.symbol is not None and bar_filter == BarFilter(
        bar_filter.symbol
    )
    if not symbol_only or page.offset + page.length > SERVING_BARS_PER_SYMBOL:
        return get_bars_page(
            warehouse.facts.read(bar_filter.days()), bar_filter, page, sort
        )
    serving_bars = warehouse.latest_bars.read().filter(bar_filter.condition())
    page_df = get_bars_page(serving_bars, bar_filter, page, sort)
    with_total = page_df.withColumn(
        "total_rows", serving_bars.agg(F.max("total_rows")).scalar()
    )
    return with_total.withColumn(
        "total_pages", page_count(F.col("total_rows"), F.lit(page.length))
    )
