"""Tests for warehouse loads: corrections, late-arriving trades, job failures and crash recovery."""

from dataclasses import replace

import pytest

from tests.support import at, create_df, message, collect_sorted, trade
from tradebars.operators.constraints import ConstraintViolation
from tradebars.operators.landing import OnDuplicate, normalize
from tradebars.operators.serving import latest_bars
from tradebars.plans import job_control, loads, serving, star_load, worker
from tradebars.plans.consumer import consume_messages
from tradebars.plans.run import Run
from tradebars.plans.star_load import FactMode
from tradebars.schemas import RAW_TRADE, TRADE_MESSAGE
from tradebars.sources.revisions import RevisionLog

FIRST_BATCH = [
    message(1, "a", "vcb", "10", "10:00:10"),
    message(2, "b", "VCB", "20", "10:00:20"),
    message(3, "c", "VCB", "30", "10:01:00"),
    message(4, "z", "ZZZ", "5", "10:00:00"),
    message(5, "d", "VCB", "1", "10:00:010"),
]
# A correction, a trade moved to the previous day, a late-arriving trade and a stale redelivery.
SECOND_BATCH = [
    message(6, "b", "VCB", "40", "10:00:20"),
    message(7, "c", "VCB", "30", "2026-04-01T14:00"),
    message(8, "e", "VCB", "1", "10:00:01"),
    FIRST_BATCH[0],
]
BAR_COLUMNS = ("open_price", "close_price", "total_volume")


def load(warehouse, batch, run=None, **kwargs):
    messages_df = create_df(warehouse.spark, TRADE_MESSAGE, batch)
    return loads.load_messages(warehouse, messages_df, run or Run(), **kwargs)


def snapshot_tables(warehouse):
    return {
        name: sorted(map(repr, table.read().collect()))
        for name, table in warehouse.tables.items()
        if table is not warehouse.symbols
    }


def test_refresh_applies_late_corrected_and_moved_trades(new_warehouse):
    warehouse = new_warehouse("VCB")
    load(warehouse, FIRST_BATCH)
    original_fact = collect_sorted(warehouse.facts.read(), "ts", "id", "created_at")[0]
    load(warehouse, SECOND_BATCH)

    expected = [(at("2026-04-01T14:00"), 30, 30, 100), (at("10:00"), 1, 40, 300)]
    assert collect_sorted(warehouse.facts.read(), "ts", *BAR_COLUMNS) == expected
    assert (
        collect_sorted(warehouse.staging.read(), "time_bucket", *BAR_COLUMNS)
        == expected
    )
    assert original_fact in collect_sorted(
        warehouse.facts.read(), "ts", "id", "created_at"
    )
    assert collect_sorted(warehouse.latest_bars.read()) == collect_sorted(
        latest_bars(warehouse.facts.read())
    )
    assert collect_sorted(warehouse.quarantine.read(), "arrival_id", "reason") == [
        (5, "bad_time")
    ]
    star_load.check_star_constraints(warehouse)

    assert not load(
        warehouse, FIRST_BATCH
    ).facts, "old messages must not undo the corrections"
    assert warehouse.quarantine.read().count() == 1


def test_insert_once_updates_staging_but_not_existing_facts(new_warehouse):
    warehouse = new_warehouse("VCB")
    for batch_no, batch in enumerate([FIRST_BATCH, SECOND_BATCH], 1):
        load(warehouse, batch, Run(batch_no=batch_no), mode=FactMode.INSERT_ONCE)
    assert collect_sorted(warehouse.facts.read(), "ts", "batch_no", *BAR_COLUMNS) == [
        (at("2026-04-01T14:00"), 2, 30, 30, 100),
        (at("10:00"), 1, 10, 20, 200),
        (at("10:01"), 1, 30, 30, 100),
    ]
    assert collect_sorted(warehouse.staging.read(), *BAR_COLUMNS) == [
        (1, 40, 300),
        (30, 30, 100),
    ]


def test_immutable_raw_table_ignores_corrections(spark, new_warehouse):
    warehouse = new_warehouse("VCB")
    for batch in (
        FIRST_BATCH,
        SECOND_BATCH + [message(9, "d", "VCB", "2", "10:00:02")],
    ):
        consume_messages(
            warehouse,
            normalize(create_df(spark, TRADE_MESSAGE, batch)),
            Run(),
            OnDuplicate.FIRST,
        )
    expected_prices = {"a": 10, "b": 20, "c": 30, "d": 2, "e": 1, "z": 5}
    assert (
        dict(collect_sorted(warehouse.raw.read(), "event_id", "price"))
        == expected_prices
    )

    assert worker.drain_queue(warehouse, Run()).jobs.count() == 4
    assert collect_sorted(warehouse.facts.read(), *BAR_COLUMNS) == [
        (1, 20, 400),
        (30, 30, 100),
    ]
    assert worker.get_pending_jobs(warehouse).isEmpty()


def test_unlisted_symbol_is_dead_lettered_after_four_attempts_and_loads_once_listed(
    spark, new_warehouse
):
    warehouse = new_warehouse("VCB")
    load(warehouse, [FIRST_BATCH[3], message(9, "y", "YYY", "6", "10:05")])
    attempts_df = warehouse.attempts.read().filter("symbol = 'ZZZ'")
    attempts = collect_sorted(attempts_df, "attempt_id", "retry_count")
    assert [retry_count for _, retry_count in attempts] == [0, 1, 2, 3]
    assert warehouse.builds.read().filter("symbol = 'ZZZ'").count() == 4
    assert attempts_df.select("started_at").distinct().count() == 4
    assert warehouse.retries.read().isEmpty()
    assert (
        collect_sorted(warehouse.ledger.read(), "status", "retry_count")
        == [("FAILED", 3)] * 2
    )
    assert warehouse.raw.read().count() == 2
    assert warehouse.staging.read().isEmpty() and warehouse.minutes.read().isEmpty()

    star_load.add_symbols(
        warehouse, create_df(spark, "symbol string", [("zzz",)]), Run()
    )
    replay_result = job_control.replay_dead_letters(warehouse, Run())
    actions = dict(collect_sorted(replay_result.per_job(), "symbol", "action"))
    assert actions == {"YYY": "dead", "ZZZ": "fact_inserted"}
    ledger_columns = ("symbol", "status", "retry_count", "error_msg")
    ledger_rows = collect_sorted(warehouse.ledger.read(), *ledger_columns)
    assert ledger_rows[1] == ("ZZZ", "SUCCESS", 0, None)
    assert collect_sorted(warehouse.dead_letters.read(), "symbol") == [("YYY",)]

    assert [job_control.purge_dead_letters(warehouse) for _ in range(2)] == [1, 0]
    assert collect_sorted(warehouse.ledger.read(), *ledger_columns) == ledger_rows


def test_replay_adds_no_jobs_and_keeps_bars_of_deleted_trades(spark, new_warehouse):
    warehouse = new_warehouse("VCB")
    load(warehouse, FIRST_BATCH[:3])
    facts = collect_sorted(warehouse.facts.read())
    job_ids = collect_sorted(warehouse.ledger.read(), "job_id")
    warehouse.raw.replace(warehouse.raw.read().filter("event_id = 'a'"))

    requested_df = create_df(spark, "job_id string", [*job_ids, *job_ids, ("unknown",)])
    assert job_control.replay_jobs(warehouse, requested_df, Run()).jobs.count() == 2
    assert collect_sorted(warehouse.staging.read(), *BAR_COLUMNS) == [
        (10, 10, 100),
        (30, 30, 100),
    ]
    assert collect_sorted(warehouse.facts.read()) == facts
    assert collect_sorted(warehouse.ledger.read(), "job_id") == job_ids


def test_retry_succeeds_when_symbol_is_listed_between_attempts(spark, new_warehouse):
    warehouse = new_warehouse("VCB")
    state_columns = ("status", "retry_count", "duration_ms")
    first_df, second_df = (
        normalize(create_df(spark, TRADE_MESSAGE, [FIRST_BATCH[n]])) for n in (3, 0)
    )
    loads.load_micro_batch(warehouse, first_df, Run())
    assert collect_sorted(warehouse.ledger.read(), *state_columns) == [
        ("RUNNING", 0, None)
    ]
    assert collect_sorted(warehouse.retries.read(), "symbol", "retry_count") == [
        ("ZZZ", 1)
    ]

    star_load.add_symbols(
        warehouse, create_df(spark, "symbol string", [("ZZZ",)]), Run()
    )
    loads.load_micro_batch(warehouse, second_df, Run())
    assert collect_sorted(warehouse.ledger.read(), *state_columns) == [
        ("SUCCESS", 0, None),
        ("SUCCESS", 1, None),
    ]
    assert collect_sorted(warehouse.facts.read(), "symbol") == [("VCB",), ("ZZZ",)]
    assert warehouse.attempts.read().count() == 3
    assert (
        warehouse.retries.read().isEmpty() and warehouse.dead_letters.read().isEmpty()
    )


class SimulatedCrash(Exception):
    pass


def test_next_worker_recovers_running_jobs_after_crash(spark, new_warehouse):
    def crash(*args, **kwargs):
        raise SimulatedCrash

    warehouse = new_warehouse("VCB")
    consume_messages(
        warehouse, normalize(create_df(spark, TRADE_MESSAGE, FIRST_BATCH[:1])), Run()
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(warehouse.builds, "append", crash)
        worker.drain_queue(warehouse, Run())
    assert collect_sorted(warehouse.ledger.read(), "status") == [("RUNNING",)]

    worker.drain_queue(warehouse, Run())
    snapshot = snapshot_tables(warehouse)
    assert collect_sorted(warehouse.ledger.read(), "status") == [("SUCCESS",)]
    worker.drain_queue(warehouse, Run())
    assert snapshot_tables(warehouse) == snapshot


def enqueue_messages(warehouse, *messages):
    consume_messages(
        warehouse, normalize(create_df(warehouse.spark, TRADE_MESSAGE, messages)), Run()
    )


def test_worker_reads_only_jobs_queued_since_last_drain(new_warehouse):
    warehouse, run = new_warehouse("A"), Run()
    enqueue_messages(warehouse, message(1, "a", "A", "1", "2020-01-01T10:00"))
    worker.drain_queue(warehouse, run)
    enqueue_messages(warehouse, message(2, "b", "A", "1", "10:00"))
    input_files = worker.get_pending_jobs(warehouse).inputFiles()
    assert input_files and all(
        "job_queue/revision=000000002" in path for path in input_files
    )

    worker.drain_queue(warehouse, run)
    warehouse.queue.compact()
    pending_jobs = collect_sorted(worker.get_pending_jobs(warehouse), "time_bucket")
    assert pending_jobs == [
        (at("10:00"),)
    ], "neither a repeated run nor compaction may hide a job"


def test_retry_rescans_raw_table_only_after_new_trades_land(new_warehouse, monkeypatch):
    def record_builds_with_concurrent_writes(warehouse, bars_df, run):
        scanned_raw.append(any("/raw_trade/" in path for path in bars_df.inputFiles()))
        builds = original_record_builds(warehouse, bars_df, run)
        if len(scanned_raw) == 2:
            enqueue_messages(warehouse, message(2, "b", "ZZZ", "7", "10:00:30"))
        if len(scanned_raw) == 3:
            symbols_df = create_df(warehouse.spark, "symbol string", [("ZZZ",)])
            star_load.add_symbols(warehouse, symbols_df, Run())
        return builds

    warehouse = new_warehouse("A")
    original_record_builds = worker.record_builds
    scanned_raw = []
    monkeypatch.setattr(worker, "record_builds", record_builds_with_concurrent_writes)
    load(warehouse, [message(1, "a", "ZZZ", "5", "10:00")])
    assert scanned_raw == [True, False, True, False]
    assert collect_sorted(warehouse.facts.read(), *BAR_COLUMNS) == [(5, 7, 200)]
    assert collect_sorted(warehouse.ledger.read(), "status", "retry_count") == [
        ("SUCCESS", 3)
    ]
    assert (
        warehouse.retries.read().isEmpty() and warehouse.dead_letters.read().isEmpty()
    )


def test_load_interrupted_at_each_table_matches_uninterrupted_load(
    new_warehouse, monkeypatch
):
    monkeypatch.setattr(worker, "monotonic", lambda: 0.0)
    baseline = new_warehouse("VCB")
    interrupted = new_warehouse("VCB")
    first_run = Run("first", at("12:00"))
    second_run = replace(first_run, name="second")
    batch = [*SECOND_BATCH, message(9, "z", "ZZZ", "6", "10:00")]
    for warehouse in (baseline, interrupted):
        load(warehouse, FIRST_BATCH, first_run)
    load(baseline, batch, second_run)

    crashed_folders = set()
    original_write = RevisionLog.write

    def crash_once_per_table(revision_log, *args, **kwargs):
        if revision_log.folder not in crashed_folders:
            crashed_folders.add(revision_log.folder)
            raise SimulatedCrash
        return original_write(revision_log, *args, **kwargs)

    monkeypatch.setattr(RevisionLog, "write", crash_once_per_table)
    for _ in interrupted.tables:
        try:
            load(interrupted, batch, second_run)
            break
        except SimulatedCrash:
            continue
    assert len(crashed_folders) == 13
    assert snapshot_tables(interrupted) == snapshot_tables(baseline)


def test_backfill_is_idempotent_and_foreign_keys_are_checked(spark, new_warehouse):
    warehouse = new_warehouse("VCB")
    listed = trade("a", "vcb", "1", "10:00")
    unlisted = trade("b", "VCB ", "2", "10:01")
    trades_df = create_df(spark, RAW_TRADE, [listed, unlisted])
    tables = (
        warehouse.staging,
        warehouse.minutes,
        warehouse.facts,
        warehouse.dead_letters,
    )
    loads.backfill(warehouse, Run(), trades_df)
    snapshot = [collect_sorted(table.read()) for table in tables]
    assert [len(rows) for rows in snapshot] == [1, 1, 1, 1]

    loads.backfill(warehouse, Run(), trades_df)
    assert [collect_sorted(table.read()) for table in tables] == snapshot

    warehouse.symbols.replace(warehouse.symbols.read().limit(0))
    with pytest.raises(ConstraintViolation, match="known symbol"):
        star_load.check_star_constraints(warehouse)


def test_serving_refresh_covers_given_symbol_or_all_when_null(spark, new_warehouse):
    warehouse = new_warehouse("A", "B")
    load(
        warehouse,
        [message(1, "a", "A", "1", "10:00"), message(2, "b", "B", "2", "10:00")],
    )
    warehouse.latest_bars.replace(warehouse.latest_bars.read().limit(0))
    for symbol, expected in [("A", [("A",)]), (None, [("A",), ("B",)])]:
        serving.refresh_serving_table(
            warehouse, create_df(spark, "symbol string", [(symbol,)]), Run()
        )
        assert collect_sorted(warehouse.latest_bars.read(), "symbol") == expected


def test_older_bar_replaces_deleted_bar_in_serving_table(new_warehouse):
    warehouse = new_warehouse("A")
    load(warehouse, [message(n, f"e{n}", "A", "1", f"10:{n}") for n in range(10, 35)])
    for batch in (
        [message(50, "e34", "A", "2", "10:33")],
        [message(51, "e9", "A", "3", "10:20")],
    ):
        load(warehouse, batch)
        assert collect_sorted(warehouse.latest_bars.read()) == collect_sorted(
            latest_bars(warehouse.facts.read())
        )
    assert collect_sorted(warehouse.latest_bars.read(), "ts")[0] == (at("10:14"),)


def test_volume_overflow_fails_only_the_affected_job(new_warehouse):
    warehouse = new_warehouse("A", "B")
    load(
        warehouse,
        [message(n, f"e{n}", s, "1", "10:00", 2**63 - 1) for n, s in enumerate("AAB")],
    )
    assert collect_sorted(warehouse.facts.read(), "symbol") == [("B",)]
    dead_letters = collect_sorted(warehouse.dead_letters.read(), "symbol", "error_msg")
    assert dead_letters == [("A", "total volume does not fit 64 bits")]


def test_loads_calendar_boundary_timestamps(new_warehouse):
    warehouse = new_warehouse("A")
    timestamps = ["0000-01-01T00:00", "1582-10-10T10:00", "9999-12-31T23:59:59.9999"]
    load(
        warehouse,
        [message(n, f"e{n}", "A", "1", ts) for n, ts in enumerate(timestamps)],
    )
    assert collect_sorted(warehouse.minutes.read(), "year") == [(0,), (1582,), (10000,)]
    assert warehouse.facts.read().count() == 3
