"""Streaming ingestion of trade requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tradebars.operators.validation import validate_requests
from tradebars.plans.ingest import publish_or_quarantine
from tradebars.sources.table import Table
from tradebars.sources.topic import Topic
from tradebars.streaming.runner import cached, foreach_batch


def ingest_stream(
    requests: DataFrame, topic: Topic, quarantine: Table, checkpoint: str
) -> DataStreamWriter:
    """Validate incoming requests, publishing valid ones and quarantining the rest.

    Both writes are keyed by request id, so a micro-batch retried after a failure creates no
    duplicates in the quarantine table or in a folder topic.
    """
    process_batch = cached(
        lambda validated_df, _: publish_or_quarantine(validated_df, topic, quarantine)
    )
    return foreach_batch(validate_requests(requests), checkpoint, process_batch)
