"""Scratch copies of the input tables for queries that write."""

from datetime import datetime

from pyspark.sql import DataFrame

from tradebars.operators.bars import build_minute_bars
from tradebars.operators.star import filter_listed_symbols, join_time_dimension
from tradebars.plans.imports import import_tables
from tradebars.schemas import DIM_SYMBOL, RAW_TRADE, TableSpec
from tradebars.scratch import pin, scratch_folder
from tradebars.sources.inputs import Inputs
from tradebars.sources.warehouse import Warehouse

# Fixed run timestamp, so that query results are reproducible.
RUN_TIME = datetime(2026, 1, 3)

# Number of micro-batches used to replay a stored table as a stream.
NUM_DELIVERIES = 3


def create_scratch_warehouse(inputs: Inputs, *specs: TableSpec) -> Warehouse:
    """Create a warehouse in the scratch folder with copies of the given input tables."""
    warehouse = Warehouse(inputs.spark, scratch_folder(inputs.spark, "warehouse"))
    if specs:
        import_tables(warehouse, inputs, specs)
    return warehouse


def build_listed_bars(inputs: Inputs) -> DataFrame:
    """Build bars from the raw trades of listed symbols, materialized for reuse by later writes."""
    return pin(
        filter_listed_symbols(
            build_minute_bars(inputs.read(RAW_TRADE)), inputs.read(DIM_SYMBOL)
        )
    )


def read_warehouse_facts(warehouse: Warehouse) -> DataFrame:
    """Read the facts, resolving ``ts`` through the time dimension as a star schema query would."""
    return join_time_dimension(
        warehouse.facts.read().drop("ts"), warehouse.minutes.read()
    )
