"""Import external tables into a warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars import schemas
from tradebars.operators.constraints import (
    check_schema,
    enforce_constraints,
    count_constraint_violations,
)
from tradebars.operators.jobs import dead_letters_from_ledger
from tradebars.operators.star import join_time_dimension
from tradebars.plans import serving
from tradebars.plans.run import run_concurrently
from tradebars.schemas import TableSpec
from tradebars.sources.inputs import Inputs
from tradebars.sources.warehouse import Warehouse

STAR_TABLES = (schemas.DIM_SYMBOL, schemas.DIM_TIME, schemas.FACT_MARKET_1M)
BAR_TABLES = (schemas.STG_TRADE_1M, *STAR_TABLES)
ALL_TABLES = (schemas.RAW_TRADE, *BAR_TABLES, schemas.JOB_EXECUTION)


def validate_and_import_tables(
    warehouse: Warehouse, inputs: Inputs, specs: Sequence[TableSpec] = ALL_TABLES
) -> None:
    """Run :func:`import_tables` only if all schema, not-null and key checks pass."""
    for spec in specs:
        check_schema(inputs.read_as_found(spec), spec)
    enforce_constraints(
        *[count_constraint_violations(inputs.read(spec), spec) for spec in specs]
    )
    import_tables(warehouse, inputs, specs)


def import_tables(
    warehouse: Warehouse, inputs: Inputs, specs: Sequence[TableSpec] = ALL_TABLES
) -> None:
    """Overwrite warehouse tables with the input tables of the same names.

    Derived tables are rebuilt too: the serving table from the facts, and the dead-letter table
    from the ledger's failed jobs.
    """
    tables = warehouse.tables
    steps = [
        partial(tables[spec.name].replace, _read_normalized(inputs, spec))
        for spec in specs
    ]
    if schemas.FACT_MARKET_1M in specs:
        steps.append(partial(serving.preload, warehouse, inputs.timed_facts()))
    if schemas.JOB_EXECUTION in specs:
        dead_letters = dead_letters_from_ledger(inputs.read(schemas.JOB_EXECUTION))
        steps.append(partial(warehouse.dead_letters.replace, dead_letters))
    run_concurrently(warehouse.spark, *steps)


def _read_normalized(inputs: Inputs, spec: TableSpec) -> DataFrame:
    df = inputs.read(spec)
    if spec is schemas.RAW_TRADE:
        return df.withColumn("message_id", F.lit(None).cast("bigint"))
    if spec is schemas.FACT_MARKET_1M:
        facts_with_ts = join_time_dimension(df, inputs.read(schemas.DIM_TIME), "left")
        return facts_with_ts.withColumn("batch_no", F.lit(None).cast("int"))
    return df
