"""Ingest: validate request payloads, publish the valid ones and quarantine the rest."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.operators import validation
from tradebars.plans.run import run_concurrently
from tradebars.schemas import REJECTED_TRADE, TRADE_REQUEST
from tradebars.scratch import pin
from tradebars.sources.table import Table
from tradebars.sources.topic import FolderTopic, Topic

log = logging.getLogger(__name__)


def read_requests(
    spark: SparkSession, source_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read requests from files with the columns ``request_id``, ``received_at`` and ``payload``."""
    return spark.read.format(file_format).schema(TRADE_REQUEST.schema).load(source_path)


def get_ingest_topic(spark: SparkSession, output_dir: str) -> FolderTopic:
    """Return the topic that :func:`ingest_files` publishes to."""
    return FolderTopic(spark, f"{output_dir}/topic")


def ingest_files(spark: SparkSession, source_path: str, output_dir: str) -> int:
    """Ingest requests from ``source_path`` into a topic and quarantine table in ``output_dir``."""
    quarantine = Table(spark, output_dir, REJECTED_TRADE)
    return ingest(
        read_requests(spark, source_path),
        get_ingest_topic(spark, output_dir),
        quarantine,
    )


def ingest(requests: DataFrame, topic: Topic, quarantine: Table) -> int:
    """Validate each request once, publish or quarantine it, and return the accepted count."""
    rejected_payload = F.when(F.col("verdict") != validation.ACCEPTED, F.col("payload"))
    validated = validation.validate_requests(requests).withColumn(
        "payload", rejected_payload
    )
    return publish_or_quarantine(pin(validated), topic, quarantine)


def publish_or_quarantine(validated: DataFrame, topic: Topic, quarantine: Table) -> int:
    """Publish or quarantine each validated request, never both, and return the accepted count."""
    messages = validation.get_accepted_messages(validated)
    accepted_count, _, _ = run_concurrently(
        validated.sparkSession,
        messages.count,
        lambda: topic.publish(messages),
        lambda: quarantine_rejected_requests(validated, quarantine),
    )
    log.info("accepted %d trades", accepted_count)
    return accepted_count


def quarantine_rejected_requests(
    validated: DataFrame, quarantine: Table, step: str | None = None
) -> None:
    """Quarantine rejected requests idempotently. Fails if a key exists with a different payload."""
    rejected = validation.get_rejected_requests(validated)
    days = quarantine.days_of(rejected)
    quarantine.insert_missing(rejected, days=days, same=["payload"], step=step)
