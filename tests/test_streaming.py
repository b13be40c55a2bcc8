"""Tests for streaming jobs: output after each micro-batch and recovery from checkpoints."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import at, create_df, message, collect_sorted, trade
from tradebars import schemas
from tradebars.operators.bars import finalize_bars
from tradebars.operators.ordered import split_by_range
from tradebars.sources.table import Table
from tradebars.sources.topic import FolderTopic
from tradebars.streaming import bars, ingest, loads, monitors, runner


class StreamHarness:
    """Append batches to an input directory, restarting the job from its checkpoint for each."""

    def __init__(self, spark, folder, spec, job, *sinks):
        self.spark = spark
        self.spec = spec
        self.job = job
        self.targets = sinks
        self.inbox = str(folder / "inbox")
        self.checkpoint = str(folder / "checkpoint")

    def deliver(self, *rows):
        create_df(self.spark, self.spec, rows).write.mode("append").parquet(self.inbox)
        self.resume()

    def resume(self):
        stream_df = self.spark.readStream.schema(self.spec.schema).parquet(self.inbox)
        runner.run_available_now(self.job(stream_df, *self.targets, self.checkpoint))


@pytest.fixture
def feed(spark, tmp_path_factory):
    return lambda *args: StreamHarness(spark, tmp_path_factory.mktemp("feed"), *args)


@pytest.fixture
def table(spark, tmp_path):
    return lambda spec: Table(spark, str(tmp_path), spec)


def fail(*args, **options):
    raise OSError("made-up failure")


def test_ingest_recovers_from_quarantine_write_failure_without_duplicates(
    spark, tmp_path, feed, table
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    quarantine = table(schemas.REJECTED_TRADE)
    harness = feed(schemas.TRADE_REQUEST, ingest.ingest_stream, topic, quarantine)
    # Both payloads are synthetic.
    valid_payload = '{"eventId":"a","symbol":"A","price":1,"volume":1,"eventTime":"x"}'
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(quarantine, "insert_missing", fail)
        harness.deliver(
            (1, at("10:00"), valid_payload), (2, at("10:00"), valid_payload[:-1])
        )
    harness.resume()
    assert collect_sorted(topic.read(), "message_id") == [(1,)]
    assert collect_sorted(quarantine.read(), "arrival_id") == [(2,)]


def test_consumer_recovers_from_enqueue_failure_without_losing_buckets(
    feed, new_warehouse
):
    warehouse = new_warehouse("A")
    harness = feed(schemas.TRADE_MESSAGE, loads.consume_stream, warehouse)
    harness.deliver(message(1, "a", "A", "1", "10:00"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse.queue, "append", fail)
        harness.deliver(message(2, "a", "A", "2", "10:05"))
    harness.resume()
    assert collect_sorted(warehouse.raw.read(), "price") == [(2,)]
    queued_buckets = collect_sorted(warehouse.queue.read(), "time_bucket")
    assert queued_buckets == [(at("10:00"),), (at("10:00"),), (at("10:05"),)]


def test_batches_from_new_checkpoint_are_not_skipped_as_committed(
    spark, tmp_path, new_warehouse
):
    warehouse = new_warehouse("A")
    input_dir = str(tmp_path / "inbox")
    for n in (1, 2):
        rows = [message(n, f"e{n}", "A", "1", "10:00")]
        messages_df = create_df(spark, schemas.TRADE_MESSAGE, rows)
        messages_df.write.mode("append").parquet(input_dir)
        runner.run_available_now(
            loads.load_folder(
                spark, input_dir, warehouse.root, str(tmp_path / f"at{n}")
            )
        )
    assert collect_sorted(warehouse.facts.read(), "trade_count") == [(2,)]


def test_live_bars_deduplicate_trades_across_redelivery_and_restart(feed, table):
    seen_events = table(schemas.SEEN_EVENT)
    live_bars = table(schemas.PARTIAL_BAR)
    harness = feed(
        schemas.TRADE_MESSAGE, bars.first_version_bars, seen_events, live_bars
    )
    harness.deliver(
        message(2, "a", "A", "9", "10:00:30"), message(1, "a", "A", "2", "10:00:30")
    )
    assert collect_sorted(
        finalize_bars(live_bars.read()), "open_price", "event_count"
    ) == [(2, 1)]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live_bars, "swap", fail)
        harness.deliver(
            message(3, "a", "A", "7", "10:00:30"), message(4, "b", "a", "1", "10:00")
        )
    harness.resume()
    assert collect_sorted(
        finalize_bars(live_bars.read()), "open_price", "avg_price"
    ) == [(1, 1.5)]


def test_running_bars_include_arbitrarily_late_trades_without_state_store(feed, table):
    live_bars = table(schemas.PARTIAL_BAR)
    harness = feed(schemas.RAW_TRADE, bars.running_bars, live_bars)
    harness.deliver(
        trade("a", "A", "1", "10:00"), trade("b", "A", "1", "2027-01-01T10:00")
    )
    harness.deliver(trade("c", "A", "1", "10:00"))
    counts = dict(collect_sorted(live_bars.read(), "time_bucket", "event_count"))
    assert counts == {at("10:00"): 2, at("2027-01-01T10:00"): 1}
    assert not Path(harness.checkpoint, "state").exists()


def test_bar_closes_by_ingestion_time_and_is_emitted_once(spark, feed, tmp_path):
    tables = bars.ClosedBarTables(spark, str(tmp_path))
    harness = feed(schemas.RAW_TRADE, bars.closed_bars, tables)

    def deliver_and_collect(*trades):
        harness.deliver(*trades)
        return collect_sorted(tables.closed.read(), "time_bucket", "event_count")

    future_trade = trade("b", "A", "1", "10:09", landed="10:02:59.998")
    assert deliver_and_collect(trade("a", "A", "1", "10:00:05"), future_trade) == []
    assert (
        deliver_and_collect(trade("c", "a", "1", "10:00:06", landed="10:02:59.999"))
        == []
    )
    assert deliver_and_collect(trade("d", "A", "1", "10:00:07", landed="10:03")) == [
        (at("10:00"), 2)
    ]
    assert deliver_and_collect(trade("e", "B", "1", "10:12")) == [
        (at("10:00"), 2),
        (at("10:09"), 1),
    ]
    assert collect_sorted(tables.late.read(), "event_id") == [("d",)]


def test_out_of_order_and_far_future_trades_are_retained_across_restart(
    spark, feed, tmp_path
):
    tables = bars.ClosedBarTables(spark, str(tmp_path))
    harness = feed(schemas.RAW_TRADE, bars.closed_bars, tables)
    far_future_trade = trade("far", "A", "1", "9026-01-01T10:00", landed="10:03")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables.clock, "replace", fail)
        harness.deliver(trade("a", "A", "1", "10:00"), far_future_trade)
    harness.deliver(trade("overtaken", "A", "1", "10:00", landed="10:02:59"))
    assert collect_sorted(tables.closed.read(), "time_bucket", "event_count") == [
        (at("10:00"), 1)
    ]
    assert collect_sorted(tables.late.read(), "event_id") == [("overtaken",)]
    assert collect_sorted(tables.open.read(), "time_bucket") == [
        (at("9026-01-01T10:00"),)
    ]


def test_replay_resumes_with_pending_retries(spark, tmp_path, new_warehouse):
    warehouse = new_warehouse("A")
    messages_df = create_df(
        spark, schemas.TRADE_MESSAGE, [message(1, "z", "Z", "1", "10:00")]
    )
    with pytest.raises(OSError):
        loads.replay_batches(
            messages_df, warehouse, str(tmp_path), lambda n: n == 3 and fail()
        )
    loads.replay_batches(messages_df, warehouse, str(tmp_path), lambda n: None)
    assert collect_sorted(warehouse.attempts.read(), "retry_count") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted(warehouse.dead_letters.read(), "symbol") == [("Z",)]


def test_late_trade_updates_served_bar_without_evicting_others(feed, table):
    latest_bars = table(schemas.LATEST_PARTIAL_BAR)
    harness = feed(schemas.RAW_TRADE, bars.latest_bars, latest_bars)
    harness.deliver(
        *[trade(f"e{minute}", "A", "1", f"10:{minute}") for minute in range(10, 35)]
    )
    harness.deliver(trade("old", "A", "1", "10:14"), trade("late", "A", "1", "10:15"))
    latest_bars.compact()
    served_bars = collect_sorted(latest_bars.read(), "time_bucket", "event_count")
    assert (len(served_bars), served_bars[0]) == (20, (at("10:15"), 2))
    assert len(latest_bars.revisions.current()) == 1


def test_out_of_order_attempt_does_not_overwrite_newer_job_state(feed, table):
    job_states = table(schemas.JOB_STATE)
    harness = feed(
        schemas.JOB_ATTEMPT,
        monitors.job_states,
        table(schemas.SEEN_ATTEMPT),
        job_states,
    )
    job = {"job_id": "j", "queued_at": at("10:00"), "started_at": at("10:01")}
    failed_attempt = job | {"attempt_id": 1, "outcome": "FAILED"}
    successful_attempt = job | {"attempt_id": 2, "outcome": "SUCCESS", "retry_count": 1}
    harness.deliver(successful_attempt)
    harness.deliver(failed_attempt, failed_attempt, successful_attempt)
    assert collect_sorted(job_states.read()) == [("j", "done", 2, 1, 2, 1, at("10:00"))]


def test_backlog_episode_spans_micro_batches_and_null_readings(feed, table):
    episodes = table(schemas.BACKLOG_EPISODE)
    harness = feed(schemas.MONITOR_SNAPSHOT, monitors.backlog_episodes, episodes)
    snapshots = [
        {
            "snapshot_id": n,
            "run_id": 1,
            "taken_at": at(f"10:0{n}"),
            "queue_ready": ready_count,
        }
        for n, ready_count in enumerate([50, 51, None, 201, 60, 0, 70])
    ]
    columns = ("first_snapshot_id", "cleared_at", "snapshots", "peak_ready", "severity")
    harness.deliver(*snapshots[:2])
    harness.deliver(snapshots[2])
    assert collect_sorted(episodes.read(), *columns) == [(1, None, 1, 51, "warning")]
    harness.deliver(*snapshots[3:])
    assert collect_sorted(episodes.read(), *columns) == [
        (1, at("10:05"), 3, 201, "overload"),
        (6, None, 1, 70, "warning"),
    ]


def test_split_by_range_preserves_order_and_all_rows(spark):
    values = [None, *[5] * 40, *range(2**62, 2**62 + 20)]
    df = create_df(spark, "n bigint", [(value,) for value in values])
    chunks = [
        [n for (n,) in collect_sorted(chunk_df) if n]
        for chunk_df in split_by_range(df, "n", 4)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == values[1:]
    assert sum(chunk_df.count() for chunk_df in split_by_range(df, "n", 4)) == len(
        values
    )
