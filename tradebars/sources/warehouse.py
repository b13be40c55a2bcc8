"""The catalog of warehouse tables."""

from pyspark.sql import SparkSession

from tradebars import schemas
from tradebars.sources.table import Table


class Warehouse:
    """The tables stored under ``root``. A table that has never been written reads as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        self.quarantine = Table(spark, root, schemas.REJECTED_TRADE)
        self.raw = Table(spark, root, schemas.STORED_TRADE)
        self.staging = Table(spark, root, schemas.STG_TRADE_1M)
        self.symbols = Table(spark, root, schemas.DIM_SYMBOL)
        self.minutes = Table(spark, root, schemas.DIM_TIME)
        self.facts = Table(spark, root, schemas.STORED_FACT)

        self.notices = Table(spark, root, schemas.CHANGE_NOTIFICATION)
        self.latest_bars = Table(spark, root, schemas.LATEST_BARS)

        self.queue = Table(spark, root, schemas.JOB_QUEUE)
        self.taken = Table(spark, root, schemas.DEQUEUED_JOB)
        self.builds = Table(spark, root, schemas.BAR_BUILD)
        self.attempts = Table(spark, root, schemas.JOB_ATTEMPT)
        self.ledger = Table(spark, root, schemas.JOB_EXECUTION)
        self.retries = Table(spark, root, schemas.RETRY_MESSAGE)
        self.dead_letters = Table(spark, root, schemas.DEAD_LETTER)

        self.snapshots = Table(spark, root, schemas.MONITOR_SNAPSHOT)

    @property
    def tables(self) -> dict[str, Table]:
        """All tables, keyed by name."""
        return {
            table.spec.name: table
            for table in vars(self).values()
            if isinstance(table, Table)
        }
