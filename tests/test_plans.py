"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest

from tests.support import at, get_data_folder, create_df, message, count_exchanged_rows
from tradebars import schemas, scratch
from tradebars.operators.bulk_reports import parse_report_calls
from tradebars.operators.landing import normalize
from tradebars.operators.reports import BarFilter
from tradebars.operators.serving import (
    filter_first_page_calls,
    latest_bars,
    summarize_first_pages,
)
from tradebars.plans import consumer, loads, serving
from tradebars.plans.run import Run
from tradebars.queries import ingest, reports, trades
from tradebars.queries.copies import create_scratch_warehouse
from tradebars.sources import files
from tradebars.sources.inputs import Inputs
from tradebars.sources.revisions import Export
from tradebars.sources.table import Table
from tradebars.sources.topic import FolderTopic

DAY_PARTITION_FILTER = r"PartitionFilters: \[[^\]]*day#\d+ >= "


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, get_data_folder("sf0.001"))


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def no_broadcasts(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def find_table_scans(table_name: str, plan_text: str) -> list[str]:
    return [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and f"/{table_name}" in line
    ]


def test_ohlcv_uses_partial_aggregation_and_one_shuffle(spark, inputs, plan):
    plan_text = plan(trades.ohlcv_1m(spark, inputs.folder))
    assert plan_text.count("Exchange") == 1 and "partial_min_by" in plan_text
    assert "created_at" not in plan_text and "Python" not in plan_text


def test_report_pushes_down_filters_and_uses_top_k_per_minute(spark, inputs, plan):
    plan_text = plan(reports.bars_report(spark, inputs.folder))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[.*?\]", plan_text))
    for predicate in ("EqualTo(symbol,QEMEL)", "OrEqual(avg_price", "OrEqual(ts"):
        assert predicate in pushed_filters
    assert (
        re.search(r"WindowGroupLimit .*Partial", plan_text)
        and "NestedLoop" not in plan_text
    )


def test_latest_bars_applies_group_limit_before_shuffle(inputs, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(latest_bars(inputs.timed_facts()))
    )


def test_body_is_decoded_once_despite_downstream_filters(spark, inputs, plan):
    plan_text = plan(
        ingest.validation_errors(spark, inputs.folder).filter("field = 'price'")
    )
    assert plan_text.count('$1"$2"') == 1


def test_warehouse_report_prunes_day_partitions(inputs, plan):
    warehouse = create_scratch_warehouse(inputs, schemas.FACT_MARKET_1M)
    plan_text = plan(
        serving.report(warehouse, BarFilter(start=datetime(2025, 12, 29, 10)))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*day#\d+ >= 2025-12-29", plan_text)
    assert "dim_time" not in plan_text
    hot_path_plan = plan(serving.report(warehouse, BarFilter("qemel")))
    assert "latest_bars" in hot_path_plan and "fact_market_1m" not in hot_path_plan


def test_time_bounds_are_pushed_down_to_file_and_warehouse_scans(
    spark, inputs, plan, monkeypatch
):
    monkeypatch.setattr(Export, "publish", lambda _, df: df)
    warehouse = create_scratch_warehouse(
        inputs, schemas.FACT_MARKET_1M, schemas.DIM_SYMBOL, schemas.RAW_TRADE
    )
    for query in (reports.bars_report, reports.bars_export):
        for folder, pattern in (
            (inputs.folder, r"OrEqual\(time_id"),
            (warehouse.root, DAY_PARTITION_FILTER),
        ):
            scans = find_table_scans("fact_market_1m", plan(query(spark, folder)))
            assert scans and all(re.search(pattern, scan) for scan in scans)
    assert re.search(
        DAY_PARTITION_FILTER, plan(trades.raw_recent_scan(spark, warehouse.root))
    )


def test_hot_path_skips_fact_table_and_as_of_bounds_scan_log_once(spark, inputs, plan):
    calls_df = filter_first_page_calls(
        parse_report_calls(inputs.read(schemas.REQUEST_LOG))
    ).filter("size <= 20")
    latest_df = create_scratch_warehouse(
        inputs, schemas.FACT_MARKET_1M
    ).latest_bars.read()
    assert "fact_market_1m" not in plan(
        summarize_first_pages(calls_df, latest_df, inputs.timed_facts())
    )
    assert (
        len(
            find_table_scans(
                "request_log", plan(reports.time_asof_bounds(spark, inputs.folder))
            )
        )
        == 1
    )


def test_batch_reads_full_rows_only_from_affected_partitions(
    spark, new_warehouse, plan, monkeypatch
):
    def load(*messages):
        loads.load_messages(
            warehouse, create_df(spark, schemas.TRADE_MESSAGE, messages), Run()
        )

    def spy_scan(table, *args):
        df = original_scan(table, *args)
        if table in (warehouse.raw, warehouse.ledger, warehouse.quarantine):
            old_files_read.extend(
                (table.spec.name, path) for path in df.inputFiles() if "2020-" in path
            )
        return df

    warehouse = new_warehouse("A")
    original_scan = Table.scan
    old_files_read = []
    old_invalid_message = (
        0,
        1,
        at("2020-01-01T10:00"),
        *message(0, "x", "A", "1", "no time")[3:],
    )
    load(old_invalid_message, message(1, "a", "A", "1", "2020-01-01T10:00"))
    load(message(2, "b", "A", "1", "10:00"))
    monkeypatch.setattr(Table, "scan", spy_scan)
    load(message(3, "b", "A", "2", "10:00"), message(4, "y", "A", "1", "no time"))
    assert [name for name, _ in old_files_read] == [
        "raw_trade"
    ], "only the search for ids covers old days"

    lookup_plans = []
    monkeypatch.setattr(
        type(spark.range(0)), "collect", lambda df: lookup_plans.append(plan(df)) or []
    )
    warehouse.raw.days_holding(create_df(spark, "event_id string", [("a",)]))
    assert re.findall(r"ReadSchema: (\S+)", lookup_plans[0]) == [
        "struct<event_id:string>"
    ]


def test_partitions_without_deletes_are_not_shuffled(inputs, plan, no_broadcasts):
    raw_table = create_scratch_warehouse(inputs, schemas.RAW_TRADE).raw
    raw_table.put(raw_table.read(["2025-12-31"]).limit(1))
    join_branch, scan_branch = plan(raw_table.read()).split("\n   +- ")
    assert "SortMergeJoin" in join_branch and "day=2026-01-02" not in join_branch
    assert "day=2026-01-02" in scan_branch and "Exchange" not in scan_branch


def test_large_batch_lookup_does_not_shuffle_table(inputs, plan, no_broadcasts):
    raw_table = create_scratch_warehouse(inputs, schemas.RAW_TRADE).raw
    plan_text = plan(raw_table.read_near(inputs.read(schemas.TRADE_MESSAGE)))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_text) == [
        "_groupingexpression"
    ]


def test_batch_and_failed_jobs_are_not_broadcast(spark, new_warehouse, monkeypatch):
    def make_batch(first_id):
        messages_df = spark.range(batch_size).selectExpr(
            f"id + {first_id} AS message_id",
            "TIMESTAMP_NTZ '2026-04-02 12:00' AS published_at",
            f"string(id + {first_id}) AS event_id",
            "concat('S', id % 40) AS symbol",
            "CAST(1 AS decimal(38,18)) AS price",
            "100L AS volume",
            "printf('2026-04-02T%02d:%02d', id DIV 2400, id DIV 40 % 60) AS event_time",
        )
        return normalize(messages_df)

    def spy_writer(table, changes_df):
        broadcast_counts.append(
            (count_exchanged_rows(changes_df)["broadcast"], table.spec.name)
        )
        return original_writer(table, changes_df)

    batch_size = 40_000
    original_writer = Table._writer
    broadcast_counts = []
    warehouse = new_warehouse(*[f"S{n}" for n in range(38)])
    consumer.land(warehouse, make_batch(0), Run())
    monkeypatch.setattr(Table, "_writer", spy_writer)
    loads.load_micro_batch(warehouse, make_batch(batch_size), Run())
    assert warehouse.retries.read().count() == batch_size // 20
    assert max(broadcast_counts)[0] < batch_size, broadcast_counts


def test_landing_deduplicates_with_a_single_window(
    spark, new_warehouse, plan, monkeypatch
):
    def land(*messages):
        consumer.land(
            warehouse,
            normalize(create_df(spark, schemas.TRADE_MESSAGE, messages)),
            Run(),
        )

    warehouse, plans = new_warehouse("A"), []
    land(message(1, "a", "A", "1", "10:00"))
    original_writer = warehouse.raw._writer
    monkeypatch.setattr(
        warehouse.raw,
        "_writer",
        lambda df: plans.append(plan(df)) or original_writer(df),
    )
    land(message(2, "a", "A", "2", "10:00"), message(3, "a", "A", "3", "10:00"))
    assert [row.message_id for row in warehouse.raw.read().collect()] == [3]
    assert plans[0].count("Window [row_number()") == 1


def test_messages_are_encoded_after_sorting(spark, tmp_path, plan, monkeypatch):
    plans = []
    messages = [message(n, f"e{n}", "A", "1", "10:00") for n in range(3)]
    monkeypatch.setattr(files, "append_segments", lambda df, _: plans.append(plan(df)))
    FolderTopic(spark, str(tmp_path)).publish(
        create_df(spark, schemas.TRADE_MESSAGE, messages)
    )
    after_shuffle, before_shuffle = plans[0].split("Exchange rangepartitioning")
    assert " AS value#" in after_shuffle and " AS value#" not in before_shuffle


def test_scratch_folder_uses_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.scratch_folder(session, "work").startswith(
        "hdfs:///shared/tradebars/work-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))
