"""Streaming queries that replay a stored table in batches, restarting after each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars import schemas
from tradebars.operators import landing
from tradebars.operators.bars import BUCKET_KEY, finalize_bars
from tradebars.operators.ordered import split_by_range
from tradebars.operators.serving import get_latest_bars_per_symbol
from tradebars.plans import worker
from tradebars.plans.imports import BAR_TABLES, import_tables
from tradebars.plans.loads import drain_retries
from tradebars.plans.run import Run, run_concurrently
from tradebars.plans.star_load import FactMode, add_symbols
from tradebars.queries.copies import (
    NUM_DELIVERIES,
    create_scratch_warehouse,
    read_warehouse_facts,
)
from tradebars.schemas import BAR_MEASURES, FACT_MEASURES, RAW_TRADE, TRADE_MESSAGE
from tradebars.scratch import scratch_folder
from tradebars.sources.inputs import Inputs
from tradebars.sources.table import Table
from tradebars.sources.topic import FolderTopic
from tradebars.streaming import bars, loads, monitors
from tradebars.streaming.runner import run_available_now, replay


def stream_raw_ingest(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Stream messages into the raw table, enqueue their jobs, and return the final table."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, RAW_TRADE)
    replay(
        split_by_range(inputs.read(TRADE_MESSAGE), "message_id", deliveries),
        lambda messages, checkpoint: loads.consume_stream(
            messages, warehouse, checkpoint
        ),
    )
    return (
        warehouse.raw.read()
        .withColumn("symbol", F.upper("symbol"))
        .select(*RAW_TRADE.columns)
    )


def stream_warehouse_refresh(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Apply late and corrected trades to an existing warehouse and return its final facts."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, RAW_TRADE, *BAR_TABLES)
    replay(
        split_by_range(inputs.read(TRADE_MESSAGE), "message_id", deliveries),
        lambda messages, checkpoint: loads.load_stream(messages, warehouse, checkpoint),
    )
    drain_retries(warehouse)
    return read_warehouse_facts(warehouse).select("symbol", "ts", *FACT_MEASURES)


def stream_facts_insert_once(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Stream into an empty warehouse in insert-only mode, so later batches never update a fact."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, schemas.DIM_SYMBOL)
    mode = FactMode.INSERT_ONCE
    replay(
        split_by_range(inputs.read(TRADE_MESSAGE), "batch_no", deliveries),
        lambda messages, checkpoint: loads.load_stream(
            messages, warehouse, checkpoint, mode
        ),
    )
    return read_warehouse_facts(warehouse).select(
        "symbol", "ts", "batch_no", *FACT_MEASURES
    )


def queue_work_off(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a topic with a streaming consumer, then drain the job queue with a separate worker."""
    inputs = Inputs(spark, folder)
    work_dir = scratch_folder(spark, "topic")
    warehouse = create_scratch_warehouse(inputs, RAW_TRADE)
    topic = FolderTopic(spark, f"{work_dir}/topic")
    messages = inputs.read(TRADE_MESSAGE).union(inputs.read(schemas.TRADE_REDELIVERY))

    def ingest_topic() -> None:
        for batch_no in loads.get_batch_numbers(messages):
            batch = messages.filter(F.col("batch_no") == batch_no).distinct()
            topic.publish(batch.withColumn("source", F.lit(f"batch-{batch_no}")))
            run_available_now(
                loads.consume_stream(
                    topic.stream(), warehouse, f"{work_dir}/checkpoint"
                )
            )

    # Only the worker needs the bar tables, so import them concurrently with ingestion.
    run_concurrently(
        spark, ingest_topic, lambda: import_tables(warehouse, inputs, BAR_TABLES)
    )
    result = worker.drain_queue(warehouse, Run(), worker.Rules(FactMode.INSERT_ONCE))
    job_counts = result.jobs.groupBy(*BUCKET_KEY).agg(F.count("*").alias("jobs"))
    staging_exprs = ["event_count AS staged_count", "close_price AS staged_close"]
    buckets = job_counts.join(result.per_bucket(), BUCKET_KEY)
    return buckets.selectExpr(
        *BUCKET_KEY, "jobs", "action", *staging_exprs, "fact_count", "fact_avg"
    )


def stream_job_retries(
    spark: SparkSession, folder: str, listed_from: int = 5
) -> DataFrame:
    """Stream batch by batch, retrying failed jobs, and return each job's final status.

    Just before batch ``listed_from``, all symbols traded so far are added to the symbol dimension.
    """
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(inputs, schemas.DIM_SYMBOL)
    messages = inputs.read(TRADE_MESSAGE)
    prior_trades = landing.landed(
        landing.normalize(messages.filter(F.col("batch_no") < listed_from))
    )

    def add_symbols_if_due(batch_no: int) -> None:
        if batch_no >= listed_from:
            add_symbols(warehouse, prior_trades.select("symbol"), Run("listing"))

    loads.replay_batches(
        messages, warehouse, scratch_folder(spark, "replay"), add_symbols_if_due
    )
    return worker.get_job_histories(warehouse).withColumnRenamed(
        "last_batch_no", "last_round"
    )


def stream_ohlcv_1m(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Aggregate streamed messages into bars, keeping only the first message per event ID."""
    seen_events = _create_scratch_table(spark, schemas.SEEN_EVENT)
    partial_bars = _create_scratch_table(spark, schemas.PARTIAL_BAR)
    replay(
        split_by_range(
            Inputs(spark, folder).read(TRADE_MESSAGE), "message_id", deliveries
        ),
        lambda messages, checkpoint: bars.first_version_bars(
            messages, seen_events, partial_bars, checkpoint
        ),
    )
    return finalize_bars(partial_bars.read())


def stream_running_bars(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Aggregate streamed raw trades into running bars, with no cutoff for late data."""
    partial_bars = _create_scratch_table(spark, schemas.PARTIAL_BAR)
    replay(
        split_by_range(Inputs(spark, folder).read(RAW_TRADE), "created_at", deliveries),
        lambda trades, checkpoint: bars.running_bars(trades, partial_bars, checkpoint),
    )
    return finalize_bars(partial_bars.read())


def stream_closed_bars(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Emit each final bar once when its window closes, routing late trades to a side table."""
    tables = bars.ClosedBarTables(spark, scratch_folder(spark, "closed-bars"))
    replay(
        split_by_range(Inputs(spark, folder).read(RAW_TRADE), "created_at", deliveries),
        lambda trades, checkpoint: bars.closed_bars(trades, tables, checkpoint),
    )
    return tables.closed.read()


def stream_latest_bars(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Incrementally maintain each symbol's latest bars from the stream of raw trades."""
    latest_table = _create_scratch_table(spark, schemas.LATEST_PARTIAL_BAR)
    replay(
        split_by_range(Inputs(spark, folder).read(RAW_TRADE), "created_at", deliveries),
        lambda trades, checkpoint: bars.latest_bars(trades, latest_table, checkpoint),
    )
    serving_df = get_latest_bars_per_symbol(
        finalize_bars(latest_table.read()), "time_bucket"
    )
    return serving_df.select("symbol", "position", "time_bucket", *BAR_MEASURES)


def stream_ingest_counts(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Count received, accepted and rejected trades per minute from the request stream."""
    counts = _create_scratch_table(spark, schemas.INGEST_COUNT)
    replay(
        split_by_range(
            Inputs(spark, folder).read(schemas.TRADE_REQUEST), "request_id", deliveries
        ),
        lambda requests, checkpoint: monitors.ingest_counts(
            requests, counts, checkpoint
        ),
    )
    return counts.read()


def stream_job_state(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Track each job's current state and attempt counts from the stream of attempts."""
    seen_attempts = _create_scratch_table(spark, schemas.SEEN_ATTEMPT)
    states = _create_scratch_table(spark, schemas.JOB_STATE)
    replay(
        split_by_range(
            Inputs(spark, folder).read(schemas.JOB_ATTEMPT), "attempt_id", deliveries
        ),
        lambda attempts, checkpoint: monitors.job_states(
            attempts, seen_attempts, states, checkpoint
        ),
    )
    return states.read()


def stream_backlog_episodes(
    spark: SparkSession, folder: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Emit one alert per backlog episode from the stream of queue depth snapshots."""
    episodes = _create_scratch_table(spark, schemas.BACKLOG_EPISODE)
    replay(
        split_by_range(
            Inputs(spark, folder).read(schemas.MONITOR_SNAPSHOT), "taken_at", deliveries
        ),
        lambda snapshots, checkpoint: monitors.backlog_episodes(
            snapshots, episodes, checkpoint
        ),
    )
    return episodes.read()


def _create_scratch_table(spark: SparkSession, spec: schemas.TableSpec) -> Table:
    return Table(spark, scratch_folder(spark, "stream"), spec)
