"""Normalize, validate and deduplicate topic messages into rows of the raw table."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.functions.columns import (
    with_pushdown_barrier,
    first_matching_label,
    get_source_column,
)
from tradebars.functions.times import truncate_to_minute, parse_time
from tradebars.functions.wire import trade_struct
from tradebars.operators.paging import top_n_per_group
from tradebars.schemas import PRICE, REJECTED_TRADE, STORED_TRADE, TRADE_MESSAGE_FIELDS

# Maximum length of the raw table's key column.
MAX_EVENT_ID_LENGTH = 36

VALID_STATUS = "ok"


class OnDuplicate(Enum):
    """Which version of a trade the raw table keeps when an event id is duplicated."""

    LAST = "last"
    FIRST = "first"


def normalize(messages: DataFrame) -> DataFrame:
    """Convert each message to its storage format and add a ``landing`` validation status.

    The symbol is upper-cased. Price and time are rounded half up, to 4 places and to milliseconds.
    ``landing`` is ``ok``, ``bad_time``, ``long_id``, or ``incomplete`` for a record that is missing
    any of the five fields. For invalid messages, ``as_sent`` preserves the original fields.
    """
    event_time = F.col("_time")
    price = F.col("price").try_cast(PRICE)
    required_fields = [price, *map(F.col, TRADE_MESSAGE_FIELDS)]
    rejection_reason = first_matching_label(
        [
            (F.greatest(*[field.isNull() for field in required_fields]), "incomplete"),
            (event_time.isNull(), "bad_time"),
            (F.length("event_id") > MAX_EVENT_ID_LENGTH, "long_id"),
        ]
    )
    normalized_columns = {
        "landing": rejection_reason.otherwise(VALID_STATUS),
        "as_sent": F.when(rejection_reason.isNotNull(), trade_struct()),
        "symbol": F.upper("symbol"),
        "price": price,
        "event_time": event_time,
    }
    parsed = messages.withColumn(
        "_time", with_pushdown_barrier(parse_time("event_time"))
    )
    return parsed.withColumns(normalized_columns).drop("_time")


def landed(normalized: DataFrame) -> DataFrame:
    """Return the valid messages, including all versions and redeliveries."""
    return normalized.filter(F.col("landing") == VALID_STATUS)


def get_rejected_messages(normalized: DataFrame) -> DataFrame:
    """Return the invalid messages, deduplicated, as rows of the quarantine table."""
    payload = (
        F.col("payload") if "payload" in normalized.columns else F.to_json("as_sent")
    )
    rejected = normalized.filter(F.col("landing") != VALID_STATUS).select(
        F.concat(F.lit("message:"), get_source_column(normalized)).alias("source"),
        F.col("message_id").alias("arrival_id"),
        F.col("published_at").alias("arrived_at"),
        F.col("landing").alias("reason"),
        payload.alias("payload"),
    )
    null_errors = F.lit(None).cast(REJECTED_TRADE.types["errors"])
    return rejected.distinct().withColumns(
        {"stage": F.lit("landing"), "errors": null_errors}
    )


def deduplicate_trades(normalized: DataFrame, on_duplicate: OnDuplicate) -> DataFrame:
    """Keep the last or first valid message per event id, according to ``on_duplicate``."""
    order = (
        F.desc("message_id")
        if on_duplicate is OnDuplicate.LAST
        else F.asc("message_id")
    )
    trades = landed(normalized).withColumnRenamed("published_at", "created_at")
    deduplicated = top_n_per_group(
        trades.select(*STORED_TRADE.columns), ["event_id"], [order], 1
    )
    return deduplicated.drop("position")


def describe_upsert(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return each upserted trade with its ``action`` and its previous bucket."""
    values = F.struct(
        F.upper("symbol").alias("symbol"), "price", "volume", "event_time"
    )
    old = F.col("old")
    action = (
        F.when(old.isNull(), "inserted")
        .when(old == values, "unchanged")
        .otherwise("updated")
    )
    return added.join(
        removed.select("event_id", values.alias("old")), "event_id", "left"
    ).select(
        "event_id",
        "message_id",
        action.alias("action"),
        "symbol",
        "price",
        "volume",
        "event_time",
        old["symbol"].alias("old_symbol"),
        truncate_to_minute(old["event_time"]).alias("old_bucket"),
    )
