"""Explicit schemas and primary keys for all tables. Schemas are never inferred from files."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(18, 4)
MESSAGE_PRICE = DecimalType(38, 18)


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key and storage layout of a table.

    Attributes:
        name: Table name, also used as its directory name.
        types: Data type of each column, in column order.
        key: Primary key columns.
        optional: Nullable columns.
        id_column: Surrogate key column, generated for new rows.
        day_column: Timestamp column whose date is used to partition the table.
        sorted_by: Sort columns within each file, which let filters skip row groups.
    """

    name: str
    types: dict[str, DataType]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    id_column: str | None = None
    day_column: str | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def sql_types(self) -> dict[str, str]:
        return {
            name: data_type.simpleString() for name, data_type in self.types.items()
        }

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.sql_types.items()
        )

    @property
    def schema(self) -> StructType:
        return _struct(**self.types)


def _struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


STAGING_MEASURES = {
    "open_price": PRICE,
    "close_price": PRICE,
    "high_price": PRICE,
    "low_price": PRICE,
    "total_volume": LONG,
    "event_count": INT,
}
BAR_MEASURES = {**STAGING_MEASURES, "avg_price": PRICE}
FACT_MEASURES = {
    "open_price": PRICE,
    "close_price": PRICE,
    "max_price": PRICE,
    "min_price": PRICE,
    "avg_price": PRICE,
    "total_volume": LONG,
    "trade_count": INT,
}
TRADE_MESSAGE_FIELDS = {
    "event_id": TEXT,
    "symbol": TEXT,
    "price": MESSAGE_PRICE,
    "volume": LONG,
    "event_time": TEXT,
}
JOB_FIELDS = {
    "job_id": TEXT,
    "job_type": TEXT,
    "symbol": TEXT,
    "time_bucket": TIMESTAMP,
}

# Trade ingestion.

TRADE_REQUEST = TableSpec(
    "trade_request",
    {"request_id": LONG, "received_at": TIMESTAMP, "payload": TEXT},
    key=("request_id",),
    optional=("payload",),
)
TRADE_MESSAGE = TableSpec(
    "trade_message",
    {
        "message_id": LONG,
        "batch_no": INT,
        "published_at": TIMESTAMP,
        **TRADE_MESSAGE_FIELDS,
    },
    key=("message_id",),
)
TRADE_REDELIVERY = replace(
    TRADE_MESSAGE, name="trade_redelivery", key=("batch_no", "message_id")
)
# IDs are unique only within a source, such as a single file of request payloads.
TOPIC_RECORD = TableSpec(
    "topic_record",
    {
        "source": TEXT,
        "message_id": LONG,
        "published_at": TIMESTAMP,
        "key": TEXT,
        "value": TEXT,
        "partition_no": INT,
    },
    key=("source", "message_id"),
)
REJECTED_TRADE = TableSpec(
    "rejected_trade",
    {
        "source": TEXT,
        "arrival_id": LONG,
        "arrived_at": TIMESTAMP,
        "stage": TEXT,
        "reason": TEXT,
        "errors": MapType(TEXT, TEXT),
        "payload": TEXT,
    },
    key=("source", "arrival_id"),
    optional=("errors", "payload"),
    day_column="arrived_at",
)

# Raw, staging and star schema layers.

RAW_TRADE = TableSpec(
    "raw_trade",
    {
        "event_id": TEXT,
        "symbol": TEXT,
        "price": PRICE,
        "volume": LONG,
        "event_time": TIMESTAMP,
        "created_at": TIMESTAMP,
    },
    key=("event_id",),
    day_column="event_time",
)
STG_TRADE_1M = TableSpec(
    "stg_trade_1m",
    {
        "id": LONG,
        "symbol": TEXT,
        "time_bucket": TIMESTAMP,
        **STAGING_MEASURES,
        "created_at": TIMESTAMP,
    },
    key=("symbol", "time_bucket"),
    id_column="id",
    day_column="time_bucket",
    sorted_by=("symbol",),
)
DIM_SYMBOL = TableSpec(
    "dim_symbol",
    {
        "symbol": TEXT,
        "company_name": TEXT,
        "sector": TEXT,
        "exchange": TEXT,
        "created_at": TIMESTAMP,
    },
    key=("symbol",),
)
DIM_TIME = TableSpec(
    "dim_time",
    {
        "time_id": LONG,
        "ts": TIMESTAMP,
        "minute_of_hour": ByteType(),
        "hour_of_day": ByteType(),
        "day_of_month": ByteType(),
        "month_of_year": ByteType(),
        "year": ShortType(),
    },
    key=("ts",),
    id_column="time_id",
)
FACT_MARKET_1M = TableSpec(
    "fact_market_1m",
    {
        "id": LONG,
        "symbol": TEXT,
        "time_id": LONG,
        **FACT_MEASURES,
        "created_at": TIMESTAMP,
    },
    key=("symbol", "time_id"),
    id_column="id",
)
FEED_BAR = TableSpec(
    "feed_bar",
    {"bar_id": LONG, "symbol": TEXT, "ts": TIMESTAMP, **FACT_MEASURES},
    key=("bar_id",),
)

# Warehouse trades also store their source message ID, so that redelivering an older message
# cannot overwrite a correction.
STORED_TRADE = replace(
    RAW_TRADE, types={**RAW_TRADE.types, "message_id": LONG}, optional=("message_id",)
)
# Warehouse facts also store their minute timestamp, so that reports can prune date partitions
# without a join, and the number of the delivery batch that inserted them.
STORED_FACT = replace(
    FACT_MARKET_1M,
    types={**FACT_MARKET_1M.types, "ts": TIMESTAMP, "batch_no": INT},
    key=("symbol", "ts"),
    optional=("batch_no",),
    day_column="ts",
    sorted_by=("symbol",),
)

# Serving layer.

LATEST_BARS = TableSpec(
    "latest_bars",
    {
        "symbol": TEXT,
        "position": INT,
        "id": LONG,
        "ts": TIMESTAMP,
        **FACT_MEASURES,
        "total_rows": LONG,
    },
    key=("symbol", "position"),
)
CHANGE_NOTIFICATION = TableSpec(
    "change_notice",
    {"run": TEXT, "symbol": TEXT, "changed_at": TIMESTAMP},
    key=("run", "symbol"),
    optional=("symbol",),
    day_column="changed_at",
)

# Job tables. Each job builds the bar for one symbol and minute.

JOB_QUEUE = TableSpec(
    "job_queue",
    {
        "run": TEXT,
        "batch_no": INT,
        **JOB_FIELDS,
        "retry_count": INT,
        "queued_at": TIMESTAMP,
    },
    key=("run", "job_id"),
    optional=("batch_no",),
    day_column="queued_at",
)
# The jobs dequeued by a run. The set is fixed when the run starts.
DEQUEUED_JOB = replace(JOB_QUEUE, name="job_taken")
BAR_BUILD = TableSpec(
    "bar_build",
    {
        "run": TEXT,
        "symbol": TEXT,
        "time_bucket": TIMESTAMP,
        "result": TEXT,
        **BAR_MEASURES,
        "built_at": TIMESTAMP,
    },
    key=("run", "symbol", "time_bucket"),
    optional=tuple(BAR_MEASURES),
    day_column="built_at",
)
JOB_ATTEMPT = TableSpec(
    "job_attempt",
    {
        "attempt_id": LONG,
        **JOB_FIELDS,
        "time_bucket": TEXT,
        "retry_count": INT,
        "queued_at": TIMESTAMP,
        "started_at": TIMESTAMP,
        "finished_at": TIMESTAMP,
        "outcome": TEXT,
        "duration_ms": LONG,
        "error_msg": TEXT,
    },
    key=("attempt_id",),
    optional=(
        "retry_count",
        "started_at",
        "finished_at",
        "outcome",
        "duration_ms",
        "error_msg",
    ),
    id_column="attempt_id",
    day_column="queued_at",
)
JOB_EXECUTION = TableSpec(
    "job_execution",
    {
        "id": LONG,
        **JOB_FIELDS,
        "status": TEXT,
        "retry_count": INT,
        "duration_ms": LONG,
        "error_msg": TEXT,
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    key=("job_id",),
    optional=("duration_ms", "error_msg", "updated_at"),
    id_column="id",
    day_column="time_bucket",
)
RETRY_MESSAGE = TableSpec(
    "retry_message",
    {"attempt_id": LONG, **JOB_FIELDS, "retry_count": INT, "due_at": TIMESTAMP},
    key=("job_id", "attempt_id"),
    optional=("due_at",),
)
DEAD_LETTER = TableSpec(
    "dead_letter",
    {**JOB_FIELDS, "attempt_id": LONG, "retry_count": INT, "error_msg": TEXT},
    key=("job_id", "attempt_id"),
    optional=("error_msg",),
)

# Load test and monitoring logs.

REQUEST_LOG = TableSpec(
    "request_log",
    {
        "call_id": LONG,
        "test_id": LONG,
        "kind": TEXT,
        "workers": INT,
        "sent_at": TIMESTAMP,
        "status": INT,
        "latency_ms": LONG,
        "cache_hit": BOOLEAN,
        "symbol": TEXT,
        "from_ts": TIMESTAMP,
        "to_ts": TIMESTAMP,
        "price_from": PRICE,
        "price_to": PRICE,
        "page_no": INT,
        "page_size": INT,
    },
    key=("call_id",),
    optional=(
        "status",
        "latency_ms",
        "cache_hit",
        "symbol",
        "from_ts",
        "to_ts",
        "price_from",
        "price_to",
        "page_no",
        "page_size",
    ),
)
_SNAPSHOT_METRICS = {
    "queue_ready": LONG,
    "queue_dead": LONG,
    "etl_total": LONG,
    "etl_success": LONG,
    "etl_failed": LONG,
    "raw_rows": LONG,
    "stg_rows": LONG,
    "fact_rows": LONG,
    "offsets": ArrayType(
        _struct(partition_no=INT, current_offset=TEXT, end_offset=TEXT, lag=TEXT)
    ),
}
MONITOR_SNAPSHOT = TableSpec(
    "monitor_snapshot",
    {
        "snapshot_id": LONG,
        "run_id": LONG,
        "taken_at": TIMESTAMP,
        "stage": TEXT,
        "target_rps": INT,
        **_SNAPSHOT_METRICS,
    },
    key=("snapshot_id",),
    optional=tuple(_SNAPSHOT_METRICS),
    id_column="snapshot_id",
)
METRIC_LINE = TableSpec(
    "metric_line",
    {"line_id": LONG, "run_id": LONG, "file_name": TEXT, "line_no": INT, "line": TEXT},
    key=("line_id",),
)

# Streaming state and output tables.

MINUTE_BAR = TableSpec(
    "minute_bar",
    {"symbol": TEXT, "time_bucket": TIMESTAMP, **BAR_MEASURES},
    key=("symbol", "time_bucket"),
    day_column="time_bucket",
)
_TRADE_ORDER = _struct(event_time=TIMESTAMP, event_id=TEXT)
PARTIAL_BAR = TableSpec(
    "partial_bar",
    {
        "symbol": TEXT,
        "time_bucket": TIMESTAMP,
        "first_trade": _TRADE_ORDER,
        "last_trade": _TRADE_ORDER,
        **STAGING_MEASURES,
        "price_sum": DecimalType(28, 4),
    },
    key=("symbol", "time_bucket"),
    day_column="time_bucket",
)
LATEST_PARTIAL_BAR = replace(PARTIAL_BAR, name="latest_partial_bar", day_column=None)
OPEN_BAR = replace(PARTIAL_BAR, name="open_bar", day_column=None)
LATE_TRADE = replace(RAW_TRADE, name="late_trade", day_column="created_at")
LANDING_WATERMARK = TableSpec("landing_clock", {"minute": LONG}, key=("minute",))
SEEN_EVENT = TableSpec("seen_event", {"event_id": TEXT}, key=("event_id",))
SEEN_ATTEMPT = TableSpec("seen_attempt", {"attempt_id": LONG}, key=("attempt_id",))
INGEST_COUNT = TableSpec(
    "ingest_count",
    {
        "minute_start": TIMESTAMP,
        "received": LONG,
        "accepted": LONG,
        "invalid": LONG,
        "malformed": LONG,
    },
    key=("minute_start",),
)
JOB_STATE = TableSpec(
    "job_state",
    {
        "job_id": TEXT,
        "state": TEXT,
        "last_attempt_id": LONG,
        "retry_count": INT,
        "attempts": LONG,
        "failures": LONG,
        "first_queued_at": TIMESTAMP,
    },
    key=("job_id",),
)
BACKLOG_EPISODE = TableSpec(
    "backlog_episode",
    {
        "first_snapshot_id": LONG,
        "run_id": LONG,
        "started_at": TIMESTAMP,
        "cleared_at": TIMESTAMP,
        "snapshots": LONG,
        "peak_ready": LONG,
        "severity": TEXT,
    },
    key=("first_snapshot_id",),
    optional=("cleared_at",),
)
