"""JSON serialization for trades, jobs and report rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tradebars.functions.columns import ColumnOrName
from tradebars.functions.times import format_iso_time
from tradebars.schemas import TRADE_MESSAGE_FIELDS

# Mappings from JSON field name to column name, in serialization order.
TRADE_FIELD_MAPPING = {
    "eventId": "event_id",
    "symbol": "symbol",
    "price": "price",
    "volume": "volume",
    "eventTime": "event_time",
}
JOB_FIELD_MAPPING = {
    "jobId": "job_id",
    "type": "job_type",
    "symbol": "symbol",
    "timeBucket": "time_bucket",
}
REPORT_FIELD_MAPPING = {
    "id": "id",
    "symbol": "symbol",
    "timestamp": "ts",
    "avgPrice": "avg_price",
    "maxPrice": "max_price",
    "minPrice": "min_price",
    "openPrice": "open_price",
    "closePrice": "close_price",
    "totalVolume": "total_volume",
    "tradeCount": "trade_count",
}


def trade_struct() -> Column:
    """Build a struct of the five trade columns with their JSON field names, for ``to_json``."""
    return _json_struct(TRADE_FIELD_MAPPING)


def trade_from_json(value: ColumnOrName) -> Column:
    """Deserialize a published trade into a struct of the five trade columns."""
    json_fields = [
        StructField(name, TRADE_MESSAGE_FIELDS[column])
        for name, column in TRADE_FIELD_MAPPING.items()
    ]
    table_fields = [
        StructField(column, TRADE_MESSAGE_FIELDS[column])
        for column in TRADE_FIELD_MAPPING.values()
    ]
    return F.from_json(value, StructType(json_fields)).cast(StructType(table_fields))


def job_json() -> Column:
    """Serialize the job columns as a JSON message."""
    return F.to_json(_json_struct(JOB_FIELD_MAPPING, time_column="time_bucket"))


def report_struct() -> Column:
    """Build a struct of the fact columns with the names report clients expect, for ``to_json``."""
    return _json_struct(REPORT_FIELD_MAPPING, time_column="ts")


def _json_struct(
    field_mapping: Mapping[str, str], time_column: str | None = None
) -> Column:
    return F.struct(
        *[
            (format_iso_time(column) if column == time_column else F.col(column)).alias(
                name
            )
            for name, column in field_mapping.items()
        ]
    )
