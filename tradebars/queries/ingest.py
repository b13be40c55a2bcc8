"""Queries that ingest request payloads into the topic and load its messages into the raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.functions.times import format_iso_time, truncate_to_minute
from tradebars.functions.wire import job_json
from tradebars.operators import jobs, landing, validation
from tradebars.operators.landing import OnDuplicate
from tradebars.operators.ordered import split_by_range
from tradebars.plans import consumer
from tradebars.plans.ingest import get_ingest_topic, ingest_files
from tradebars.plans.run import Run
from tradebars.queries.copies import NUM_DELIVERIES, create_scratch_warehouse
from tradebars.schemas import (
    RAW_TRADE,
    REJECTED_TRADE,
    TRADE_MESSAGE,
    TRADE_REQUEST,
    TRADE_MESSAGE_FIELDS,
)
from tradebars.scratch import pin, scratch_folder
from tradebars.sources.inputs import Inputs
from tradebars.sources.revisions import Export
from tradebars.sources.table import Table
from tradebars.sources.topic import DEFAULT_PARTITIONS, FolderTopic
from tradebars.streaming.ingest import ingest_stream
from tradebars.streaming.runner import append_to_parquet, run_available_now, replay


def trade_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish valid requests, quarantine the rest, and return the published messages."""
    output = scratch_folder(spark, "ingest")
    ingest_files(spark, Inputs(spark, folder).path(TRADE_REQUEST), output)
    return _read_published_messages(get_ingest_topic(spark, output))


def stream_trade_ingest(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Publish or quarantine requests as they arrive (streaming version of :func:`trade_ingest`)."""
    output = scratch_folder(spark, "ingest")
    topic = get_ingest_topic(spark, output)
    quarantine = Table(spark, output, REJECTED_TRADE)
    replay(
        split_by_range(
            Inputs(spark, folder).read(TRADE_REQUEST), "request_id", deliveries
        ),
        lambda requests, checkpoint: ingest_stream(
            requests, topic, quarantine, checkpoint
        ),
    )
    return _read_published_messages(topic)


def trade_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's validation result, with the trade fields if it was accepted."""
    validated = validation.validate_requests(Inputs(spark, folder).read(TRADE_REQUEST))
    is_accepted = F.col("verdict") == validation.ACCEPTED
    trade_columns = [
        F.when(is_accepted, F.col(name)).alias(name) for name in TRADE_MESSAGE_FIELDS
    ]
    return validated.select("request_id", "verdict", *trade_columns)


def validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invalid fields of each rejected trade and the rules they violated."""
    requests = Inputs(spark, folder).read(TRADE_REQUEST)
    return validation.get_field_errors(validation.validate_requests(requests))


def malformed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine payloads that are not JSON objects, storing them unmodified."""
    validated = validation.validate_requests(Inputs(spark, folder).read(TRADE_REQUEST))
    malformed = validation.get_rejected_requests(
        validated.filter(F.col("flaw").isNotNull())
    )
    quarantine = Table(spark, scratch_folder(spark, "quarantine"), REJECTED_TRADE)
    quarantine.insert_missing(malformed)
    return quarantine.read().select(
        F.col("arrival_id").alias("request_id"),
        F.col("arrived_at").alias("received_at"),
        "payload",
        "reason",
    )


def trade_topic_roundtrip(
    spark: SparkSession, folder: str, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Publish each distinct message as a keyed JSON record, then read them back as a stream."""
    work_dir = scratch_folder(spark, "topic")
    topic = FolderTopic(spark, f"{work_dir}/topic", partitions)
    topic.publish(Inputs(spark, folder).read(TRADE_MESSAGE).distinct())
    records = topic.stream().selectExpr(
        "message_id",
        "key AS record_key",
        "partition_no",
        "record_offset",
        *TRADE_MESSAGE_FIELDS,
    )
    run_available_now(
        append_to_parquet(records, f"{work_dir}/consumed", f"{work_dir}/checkpoint")
    )
    return spark.read.schema(records.schema).parquet(f"{work_dir}/consumed")


def raw_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each normalized message, with the rejection reason if it cannot be loaded."""
    verdict = F.col("landing").alias("verdict")
    bucket = truncate_to_minute("event_time").alias("time_bucket")
    normalized = _read_normalized_messages(Inputs(spark, folder))
    return (
        normalized.select("message_id", verdict, *TRADE_MESSAGE_FIELDS)
        .distinct()
        .select("*", bucket)
    )


def raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest version of each trade into the raw table and return the changes."""
    inputs = Inputs(spark, folder)
    changes = consumer.land(
        create_scratch_warehouse(inputs, RAW_TRADE),
        _read_normalized_messages(inputs),
        Run(),
    )
    return landing.describe_upsert(changes.added, changes.removed)


def raw_insert_first(spark: SparkSession, folder: str) -> DataFrame:
    """Append only the first version of each new trade, and return the appended trades."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, RAW_TRADE)
    changes = consumer.land(
        warehouse, _read_normalized_messages(inputs), Run(), OnDuplicate.FIRST
    )
    return changes.added.select(*RAW_TRADE.columns)


def dirty_buckets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one JSON job message for each bucket affected by each delivery batch."""
    valid_messages = landing.landed(_read_normalized_messages(Inputs(spark, folder)))
    batch_jobs = pin(jobs.create_jobs_per_batch(valid_messages))
    output = output or scratch_folder(spark, "job-messages")
    Export(spark, output, "text").write(batch_jobs.select(job_json()))
    formatted_bucket = format_iso_time("time_bucket").alias("time_bucket")
    return batch_jobs.select(
        "batch_no", "symbol", formatted_bucket, "job_id", "job_type", "messages"
    )


def _read_published_messages(topic: FolderTopic) -> DataFrame:
    return topic.read().selectExpr(
        "message_id AS request_id", "key AS record_key", *TRADE_MESSAGE_FIELDS
    )


def _read_normalized_messages(inputs: Inputs) -> DataFrame:
    return landing.normalize(inputs.read(TRADE_MESSAGE))
