"""Streaming versions of the consumer and the end-to-end load.

All state lives in the warehouse. A watermark would drop late trades and a streaming aggregation
cannot retract a corrected trade, whereas rebuilding a bar from the raw table handles both cases.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradebars.operators.jobs import MAX_RETRIES
from tradebars.operators.landing import VALID_STATUS, OnDuplicate, normalize
from tradebars.plans import worker
from tradebars.plans.consumer import consume_messages
from tradebars.plans.loads import load_micro_batch
from tradebars.plans.run import Run
from tradebars.plans.star_load import FactMode
from tradebars.plans.worker import Rules
from tradebars.schemas import TRADE_MESSAGE
from tradebars.sources import files
from tradebars.sources.warehouse import Warehouse
from tradebars.streaming.runner import cached, run_available_now, foreach_batch


def consume_stream(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    on_duplicate: OnDuplicate = OnDuplicate.LAST,
) -> DataStreamWriter:
    """Land each micro-batch in the raw table and enqueue its jobs for a separate worker."""

    @cached
    def process_batch(batch_df: DataFrame, run: Run) -> None:
        consume_messages(warehouse, batch_df, run, on_duplicate)

    return foreach_batch(_prepare_for_landing(messages), checkpoint, process_batch)


def load_stream(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    mode: FactMode = FactMode.REFRESH,
    on_duplicate: OnDuplicate = OnDuplicate.LAST,
) -> DataStreamWriter:
    """Load each micro-batch end to end, through to the fact and serving tables.

    Failed jobs are retried with each subsequent batch.

    In ``INSERT_ONCE`` mode, the facts depend on batch boundaries. If the messages have a
    ``batch_no``, those delivery batches are loaded sequentially, whichever micro-batch they are in.
    """
    split_by_batch_no = mode is FactMode.INSERT_ONCE and "batch_no" in messages.columns

    @cached
    def process_batch(batch_df: DataFrame, run: Run) -> None:
        for delivery_df, delivery_run in (
            _split_delivery_batches(batch_df, run)
            if split_by_batch_no
            else [(batch_df, run)]
        ):
            load_micro_batch(warehouse, delivery_df, delivery_run, mode, on_duplicate)

    return foreach_batch(_prepare_for_landing(messages), checkpoint, process_batch)


def load_folder(
    spark: SparkSession,
    source_path: str,
    warehouse_root: str,
    checkpoint: str,
    mode: FactMode = FactMode.REFRESH,
) -> DataStreamWriter:
    """Apply :func:`load_stream` to Parquet message files as they arrive in ``source_path``."""
    messages = spark.readStream.schema(TRADE_MESSAGE.schema).parquet(source_path)
    return load_stream(messages, Warehouse(spark, warehouse_root), checkpoint, mode)


def replay_batches(
    messages: DataFrame,
    warehouse: Warehouse,
    work_dir: str,
    before_batch: Callable[[int], None],
) -> None:
    """Replay stored messages as a stream, one ``batch_no`` at a time, in ``INSERT_ONCE`` mode.

    A batch number with no messages runs only the pending retries, and enough of these follow the
    last batch for every job to finish. ``before_batch`` is called with each batch number before it
    is processed. To resume an interrupted replay, rerun it with the same ``work_dir``.
    """
    spark = warehouse.spark
    mode = FactMode.INSERT_ONCE
    batch_numbers = get_batch_numbers(messages)
    for batch_no in sorted(
        {start + retry for start in batch_numbers for retry in range(MAX_RETRIES + 1)}
    ):
        if files.exists(spark, done_marker := f"{work_dir}/done/{batch_no}"):
            continue
        before_batch(batch_no)
        if batch_no in batch_numbers:
            input_path = f"{work_dir}/inbox/{batch_no}"
            if not files.exists(spark, f"{input_path}/_SUCCESS"):
                messages.filter(F.col("batch_no") == batch_no).write.mode(
                    "append"
                ).parquet(input_path)
            stream_df = spark.readStream.schema(messages.schema).parquet(input_path)
            run_available_now(
                load_stream(
                    stream_df, warehouse, f"{work_dir}/checkpoint/{batch_no}", mode
                )
            )
        else:
            run = Run(f"pause-{batch_no}", batch_no=batch_no)
            config = Rules(mode, drop_empty=True)
            worker.run_jobs_once(
                warehouse, worker.get_pending_retries(warehouse), run, config
            )
        files.make_folder(spark, done_marker)


def get_batch_numbers(messages: DataFrame) -> list[int]:
    """Return the distinct delivery batch numbers in ``messages``, in ascending order."""
    return sorted(
        batch_no for (batch_no,) in messages.select("batch_no").distinct().collect()
    )


def _prepare_for_landing(messages: DataFrame) -> DataFrame:
    """Normalize messages for caching, keeping the payload only for rows to be quarantined."""
    normalized_df = normalize(messages)
    if "payload" not in normalized_df.columns:
        return normalized_df
    return normalized_df.withColumn(
        "payload", F.when(F.col("landing") != VALID_STATUS, F.col("payload"))
    )


def _split_delivery_batches(
    batch_df: DataFrame, run: Run
) -> list[tuple[DataFrame, Run]]:
    return [
        (
            batch_df.filter(F.col("batch_no") == batch_no),
            Run(f"{run.name}-{batch_no}", run.at, batch_no),
        )
        for batch_no in get_batch_numbers(batch_df)
    ]
