"""Reader for a directory of input tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.functions.times import day_in_range, time_in_range
from tradebars.operators.star import join_time_dimension
from tradebars.schemas import DIM_TIME, FACT_MARKET_1M, TableSpec
from tradebars.sources import files
from tradebars.sources.table import DayFilter, Table
from tradebars.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the tables in ``folder``.

    Each table is a file or directory named ``<name>.parquet``. ``folder`` may also be a warehouse
    root, so reports and audits can run against either live tables or copies.
    """

    spark: SparkSession
    folder: str

    def read(self, spec: TableSpec, day_filter: DayFilter = None) -> DataFrame:
        """Read a table with its declared schema. ``day_filter`` prunes warehouse partitions only."""
        if table := self._in_warehouse(spec):
            return table.read(day_filter).select(*spec.columns)
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def read_as_found(self, spec: TableSpec) -> DataFrame:
        """Read a table with the schema stored in its files, for validation against the declared schema."""
        return self.spark.read.parquet(self.path(spec))

    def timed_facts(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the facts in the given time range, with the start of each fact's minute as ``ts``.

        The bounds are pushed down to the scan: as a date partition filter for a warehouse table,
        otherwise as a ``time_id`` range.
        """
        time_filter = time_in_range("ts", start, end)
        if table := self._in_warehouse(FACT_MARKET_1M):
            facts = table.read(day_in_range(start, end)).filter(time_filter)
        else:
            facts = self.read(FACT_MARKET_1M)
            dim_time = self.read(DIM_TIME).filter(time_filter)
            if start or end:
                min_time_id, max_time_id = dim_time.agg(
                    F.min("time_id"), F.max("time_id")
                ).first()
                facts = facts.filter(F.col("time_id").between(min_time_id, max_time_id))
            facts = join_time_dimension(facts, dim_time)
        return facts.select(*FACT_MARKET_1M.columns, "ts")

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def _in_warehouse(self, spec: TableSpec) -> Table | None:
        table = Warehouse(self.spark, self.folder).tables.get(spec.name)
        return (
            table
            if table and files.exists(self.spark, table.revisions.folder)
            else None
        )
