"""Write bars to staging and to the star schema.

A bar with a null ``event_count`` is a tombstone for a bucket that no longer has any trades. Callers
can make writes cheaper by passing the bars' ``days`` or an upper bound on their ``count``.
"""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.functions.times import time_literal
from tradebars.operators import star
from tradebars.operators.changes import preserve_columns
from tradebars.operators.constraints import (
    enforce_constraints,
    count_foreign_key_violations,
    count_constraint_violations,
)
from tradebars.plans.run import Run, run_concurrently
from tradebars.sources.table import ChangeSet, DayFilter
from tradebars.sources.warehouse import Warehouse


class FactMode(Enum):
    """How an existing fact is handled when its bucket is rebuilt."""

    REFRESH = (
        "refresh"  # Update or delete it to match the current trades, as in staging.
    )
    INSERT_ONCE = (
        "insert_once"  # Keep the row written by the first job that found trades.
    )


def add_symbols(warehouse: Warehouse, offered: DataFrame, run: Run) -> ChangeSet:
    """Insert the ``offered`` symbols missing from the dimension. Existing rows are unchanged."""
    new_rows = star.build_symbol_dimension_rows(offered, run.at).join(
        warehouse.symbols.read(), "symbol", "left_anti"
    )
    return warehouse.symbols.append(new_rows, step=run.name)


def extend_time_dimension(
    warehouse: Warehouse, buckets: DataFrame, run: Run
) -> ChangeSet:
    """Insert the minutes in ``buckets`` that are missing from the time dimension."""
    new_rows = star.build_time_dimension_rows(buckets).join(
        warehouse.minutes.read(), "ts", "left_anti"
    )
    return warehouse.minutes.append(new_rows, step=run.name)


def upsert_staging(
    warehouse: Warehouse,
    bars: DataFrame,
    run: Run,
    days: DayFilter = None,
    count: int | None = None,
) -> ChangeSet:
    """Insert, update or delete staging bars. Updates preserve the id and ``created_at``."""
    return warehouse.staging.merge(
        bars.withColumn("created_at", time_literal(run.at)),
        on_update=preserve_columns("created_at"),
        delete_if="event_count IS NULL",
        days=days,
        count=count,
        step=run.name,
    )


def load_facts(
    warehouse: Warehouse,
    bars: DataFrame,
    run: Run,
    mode: FactMode,
    days: DayFilter = None,
    count: int | None = None,
) -> ChangeSet:
    """Extend the time dimension, then load bars of listed symbols into the fact table."""
    extend_time_dimension(warehouse, bars.filter("event_count IS NOT NULL"), run)
    is_empty = "trade_count IS NULL"
    facts = (
        star.bars_to_facts(bars)
        .join(warehouse.minutes.read().select("ts", "time_id"), "ts", "left")
        .withColumns(
            {
                "created_at": time_literal(run.at),
                "batch_no": F.lit(run.batch_no).cast("int"),
            }
        )
    )
    if mode is FactMode.INSERT_ONCE:
        non_empty_facts = facts.filter(f"NOT {is_empty}")
        return warehouse.facts.insert_missing(
            non_empty_facts, days=days, count=count, step=run.name
        )
    update_rules = preserve_columns("created_at", "batch_no")
    return warehouse.facts.merge(
        facts,
        on_update=update_rules,
        delete_if=is_empty,
        days=days,
        count=count,
        step=run.name,
    )


def write_bars(
    warehouse: Warehouse,
    bars: DataFrame,
    run: Run,
    mode: FactMode,
    days: DayFilter = None,
    count: int | None = None,
) -> ChangeSet:
    """Write bars to staging and the star schema, and return the fact table's changes."""
    _, fact_changes = run_concurrently(
        warehouse.spark,
        lambda: upsert_staging(warehouse, bars, run, days, count),
        lambda: load_facts(warehouse, bars, run, mode, days, count),
    )
    return fact_changes


def publish_change_notices(
    warehouse: Warehouse, fact_changes: ChangeSet, run: Run
) -> DataFrame:
    """Write and return one change notice for each symbol whose facts changed."""
    changed_symbols = fact_changes.touched.select("symbol").distinct()
    notices = changed_symbols.withColumns(
        {"run": F.lit(run.name), "changed_at": time_literal(run.at)}
    )
    return warehouse.notices.append(notices, step=run.name).added


def check_star_constraints(warehouse: Warehouse) -> None:
    """Raise if staging or the star schema violates a not-null, unique or foreign key constraint."""
    tables = (warehouse.staging, warehouse.minutes, warehouse.facts)
    facts = warehouse.facts.read()
    spec = warehouse.facts.spec
    enforce_constraints(
        *[count_constraint_violations(table.read(), table.spec) for table in tables],
        count_foreign_key_violations(facts, spec, warehouse.symbols.read(), ["symbol"]),
        count_foreign_key_violations(
            facts, spec, warehouse.minutes.read(), ["time_id", "ts"]
        ),
    )
