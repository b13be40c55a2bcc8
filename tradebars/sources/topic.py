"""The trade topic: JSON records keyed by symbol, backed by Kafka or a folder that emulates it."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tradebars.functions.columns import get_source_column
from tradebars.functions.times import instant_to_ntz
from tradebars.functions.wire import trade_from_json, trade_struct
from tradebars.operators.changes import find_new_rows
from tradebars.operators.ordered import split_by_range
from tradebars.schemas import TOPIC_RECORD, TRADE_MESSAGE_FIELDS
from tradebars.sources import files

DEFAULT_PARTITIONS = 3

# Wait for all replicas to acknowledge, and enable idempotence so retries never create duplicates.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.enable.idempotence": "true",
}

_HEADERS = ("message_id", "source")
_SEGMENT_BITS = 32


def encode(messages_df: DataFrame) -> DataFrame:
    """Serialize each message as a ``key``/``value`` record with its source, id and publish time."""
    key = F.col("symbol").alias("key")
    value = F.to_json(trade_struct()).alias("value")
    source = get_source_column(messages_df).alias("source")
    return messages_df.select(source, "message_id", "published_at", key, value)


def decode(records_df: DataFrame) -> DataFrame:
    """Deserialize records, keeping the raw value as ``payload``. Malformed values yield nulls."""
    decoded_df = records_df.withColumn("trade", trade_from_json("value"))
    return decoded_df.select(*records_df.columns, "trade.*").withColumnRenamed(
        "value", "payload"
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as numbered Parquet segment files. Supports one publisher at a time.

    Each file holds a sorted range of message ids, so a hot symbol is spread across all files in a
    batch and is still read back in order. A record's offset combines its file number and row
    index. Offsets increase within a partition, with gaps as in a compacted Kafka topic.
    """

    spark: SparkSession
    folder: str
    partitions: int = DEFAULT_PARTITIONS

    def publish(self, messages_df: DataFrame) -> None:
        """Append the messages (one row per source and id) that are not already in the topic.

        Fails without appending anything if an existing source and id maps to a different trade.
        """
        source = get_source_column(messages_df).alias("source")
        incoming_df = messages_df.select(
            source, "message_id", "published_at", *TRADE_MESSAGE_FIELDS
        )
        min_id, max_id = incoming_df.agg(
            F.min("message_id"), F.max("message_id")
        ).first()
        if min_id is None:
            return
        existing_df = self._records(self.spark.read).filter(
            F.col("message_id").between(min_id, max_id)
        )
        new_df = find_new_rows(
            incoming_df,
            existing_df,
            TOPIC_RECORD.key,
            {"value": F.to_json(trade_struct())},
        )
        # Encode after sorting: a global sort evaluates its input twice, first to sample it.
        records_df = encode(new_df.orderBy("message_id", "source"))
        partitioned_df = records_df.withColumn(
            "partition_no", F.pmod(F.hash("key"), F.lit(self.partitions))
        )
        files.append_segments(partitioned_df, self.folder)

    def read(self) -> DataFrame:
        """Read all messages."""
        return decode(self._records(self.spark.read))

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset, at most ``max_files`` files per micro-batch."""
        limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
        return decode(self._records(self.spark.readStream.options(**limit_options)))

    def _records(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        files.make_folder(self.spark, self.folder)
        segment = F.regexp_extract("_metadata.file_name", "[0-9]+", 0).cast("bigint")
        offset = F.shiftleft(segment, _SEGMENT_BITS) + F.col("_metadata.row_index")
        records_df = reader.schema(TOPIC_RECORD.schema).parquet(self.folder)
        return records_df.withColumn("record_offset", offset)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The Spark session requires the ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    wave_size: int = 2_000_000

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages with at-least-once delivery, ordered by id within each symbol."""
        for chunk_df in split_into_ordered_chunks(messages_df, self.wave_size):
            to_kafka(chunk_df).write.format("kafka").options(
                **self.write_options()
            ).save()

    def stream(self, max_records: int | None = None) -> DataFrame:
        """Stream messages from the earliest offset, at most ``max_records`` per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(max_records)
        )
        return from_kafka(reader.load())

    def write_options(self) -> dict[str, str]:
        return {
            **self._connection(),
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def read_options(self, max_records: int | None = None) -> dict[str, str]:
        base_options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        limit_options = (
            {"maxOffsetsPerTrigger": str(max_records)} if max_records else {}
        )
        return {**self._connection(), **base_options, **limit_options, **self.options}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}


Topic = FolderTopic | KafkaTopic


def split_into_ordered_chunks(
    messages_df: DataFrame, chunk_size: int
) -> list[DataFrame]:
    """Split messages into chunks of about ``chunk_size`` rows, to be published sequentially.

    Each chunk is partitioned by symbol and sorted by id. No task sends more than one chunk's worth
    of rows, however skewed the symbols are.
    """
    chunks = split_by_range(
        messages_df, "message_id", messages_df.count() // chunk_size + 1
    )
    return [
        chunk_df.repartition("symbol").sortWithinPartitions("message_id")
        for chunk_df in chunks
    ]


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Spark's Kafka sink schema, with the id and source as headers."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _HEADERS
    ]
    return encode(messages_df).select(
        "key", "value", F.array(*headers).alias("headers")
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to messages.

    Records from other producers have no id header, so their id is derived from the offset and
    partition. This orders the versions of a trade correctly as long as its symbol does not change.
    """

    def get_header(name: str) -> Column:
        return F.get(F.filter("headers", lambda h: h["key"] == name), 0)["value"].cast(
            "string"
        )

    fallback_id = F.shiftleft("offset", 16) + F.col("partition")
    return decode(
        kafka_df.select(
            F.coalesce(get_header("source"), F.lit("")).alias("source"),
            F.coalesce(get_header("message_id").try_cast("bigint"), fallback_id).alias(
                "message_id"
            ),
            instant_to_ntz("timestamp").alias("published_at"),
            F.col("key").cast("string"),
            F.col("value").cast("string"),
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("record_offset"),
        )
    )
