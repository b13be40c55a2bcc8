"""Shared micro-batch utilities for Structured Streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tradebars.plans.run import Run
from tradebars.scratch import scratch_folder
from tradebars.sources.table import Table

BatchHandler = Callable[[DataFrame, Run], object]

# Builds a stream writer from an input stream and a checkpoint directory.
StreamJob = Callable[[DataFrame, str], DataStreamWriter]


def foreach_batch(
    stream_df: DataFrame, checkpoint_dir: str, handle: BatchHandler
) -> DataStreamWriter:
    """Return a stream writer that calls ``handle`` on each micro-batch.

    The run name combines the query ID and batch ID. Spark stores both in the checkpoint and
    replays the same rows after a restart, so each write takes effect exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(batch_df, Run(f"{query_id}-{batch_id}"))

    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def cached(handle: BatchHandler) -> BatchHandler:
    """Wrap ``handle`` to cache each micro-batch and skip empty ones.

    Use this for handlers that reuse the batch, so the source is read only once.
    """

    def handle_cached(batch_df: DataFrame, run: Run) -> None:
        batch_df.persist()
        try:
            # count() materializes the cache, which gives the optimizer the batch's actual size.
            if batch_df.count():
                handle(batch_df, run)
        finally:
            batch_df.unpersist()

    return handle_cached


def upsert_updates(
    aggregated_df: DataFrame, table: Table, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation into ``table`` after each micro-batch."""
    writer = foreach_batch(
        aggregated_df,
        checkpoint_dir,
        lambda batch_df, run: table.put(batch_df, step=run.name),
    )
    return writer.outputMode("update")


def append_to_parquet(
    stream_df: DataFrame, output_dir: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Append each row exactly once to Parquet files in ``output_dir``."""
    return stream_df.writeStream.format("parquet").options(
        path=output_dir, checkpointLocation=checkpoint_dir
    )


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run the streaming queries on all currently available data, then stop them."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(batches: Sequence[DataFrame], job: StreamJob) -> None:
    """Replay static DataFrames through a streaming job, in order.

    Each DataFrame in ``batches`` is written to an input directory and processed as one
    micro-batch, regardless of its file count. The job stops after each batch and resumes from its
    checkpoint for the next.
    """
    spark = batches[0].sparkSession
    work_dir = scratch_folder(spark, "replay")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(f"{work_dir}/inbox")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            f"{work_dir}/inbox"
        )
        run_available_now(job(stream_df, f"{work_dir}/checkpoint"))
