"""Shared test helpers."""

import math
import os
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradebars import schemas
from tradebars.session import build_session

INPUT_TABLES = (
    schemas.TRADE_REQUEST,
    schemas.TRADE_MESSAGE,
    schemas.RAW_TRADE,
    schemas.STG_TRADE_1M,
    schemas.FACT_MARKET_1M,
    schemas.DIM_SYMBOL,
    schemas.DIM_TIME,
    schemas.JOB_EXECUTION,
    schemas.JOB_ATTEMPT,
    schemas.REQUEST_LOG,
    schemas.MONITOR_SNAPSHOT,
    schemas.METRIC_LINE,
    schemas.TRADE_REDELIVERY,
    schemas.FEED_BAR,
)

DAY = "2026-04-02"


def create_test_session(warehouse_dir: Path) -> SparkSession:
    jvm_options = "-XX:+UseParallelGC -Xmn384m -XX:MetaspaceSize=400m -XX:ReservedCodeCacheSize=512m"
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": jvm_options,
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def at(time: str) -> datetime:
    """Parse a full ISO timestamp, or a time of day on ``DAY``."""
    return datetime.fromisoformat(time if "T" in time else f"{DAY}T{time}")


def create_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: schemas.TableSpec | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema.schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls last."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def count_exchanged_rows(df: DataFrame) -> Counter:
    """Execute ``df`` and return the ``shuffled`` and ``broadcast`` row counts from its plan."""
    exchange_metrics = {
        "Exchange": ("shuffled", "shuffleRecordsWritten"),
        "BroadcastExchange": ("broadcast", "numOutputRows"),
    }
    execution = df._jdf.queryExecution()
    row_counts = Counter()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    while nodes:
        name = (node := nodes.pop()).nodeName()
        if name in exchange_metrics:
            exchange_type, metric = exchange_metrics[name]
            row_counts[exchange_type] += node.metrics().apply(metric).value()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(n) for n in range(node.children().size())]
    return row_counts


def trade(
    event_id: str, symbol: str, price: str, time: str, volume=100, landed=None
) -> tuple:
    """Build a ``raw_trade`` row."""
    return event_id, symbol, Decimal(price), volume, at(time), at(landed or time)


def message(
    message_id: int,
    event_id: str,
    symbol: str,
    price: str,
    time: str,
    volume=100,
    batch_no=1,
) -> tuple:
    """Build a ``trade_message`` row."""
    published_at = at("12:00") + timedelta(seconds=message_id)
    event_time = time if "-" in time else f"{DAY}T{time}"
    return (
        message_id,
        batch_no,
        published_at,
        event_id,
        symbol,
        Decimal(price),
        volume,
        event_time,
    )


def get_data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(input_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the input tables in ``input_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            path = os.path.join(input_dir, f"{spec.name}.parquet")
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(f"CREATE VIEW {spec.name} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: pa.Table, expected: list[dict]) -> None:
    """Assert rows match on the ``expected`` columns, in any order, with a tolerance for floats."""
    assert actual.num_rows == len(
        expected
    ), f"{actual.num_rows} rows, expected {len(expected)}"
    if not expected:
        return
    float_columns = [
        name
        for name in expected[0]
        if pa.types.is_floating(actual.schema.field(name).type)
    ]
    exact_columns = [name for name in expected[0] if name not in float_columns]

    def row_key(row: dict) -> tuple:
        return tuple(row[name] for name in exact_columns)

    actual_rows = actual.to_pylist()
    actual_counts = Counter(map(row_key, actual_rows))
    expected_counts = Counter(map(row_key, expected))
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected
    ), f"{exact_columns}: unexpected {unexpected}, missing {missing}"
    expected_by_key = {row_key(row): row for row in expected}
    for row in actual_rows:
        for name in float_columns:
            value = row[name]
            expected_value = expected_by_key[row_key(row)][name]
            is_close = None not in (value, expected_value) and math.isclose(
                value, expected_value, abs_tol=1e-9
            )
            assert (
                value == expected_value or is_close
            ), f"{name} of {row_key(row)} is {value}, expected {expected_value}"
