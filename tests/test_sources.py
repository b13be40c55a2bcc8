"""Tests for the topic, database and text file sources. Payloads and metric lines are synthetic."""

import json
import os
from datetime import UTC, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    create_arrow_table,
    at,
    create_df,
    message,
    collect_sorted,
    trade,
)
from tradebars import schemas
from tradebars.operators import landing
from tradebars.operators.constraints import ConstraintViolation, SchemaMismatch
from tradebars.plans import consumer, imports, ingest, loads, reviews
from tradebars.plans.run import Run
from tradebars.sources import text_files, topic
from tradebars.sources.inputs import Inputs
from tradebars.sources.table import Table
from tradebars.sources.warehouse import Warehouse
from tradebars.streaming import runner

MESSAGES = [
    message(1, "a", "vcb", "0.000000000000000001", "10:00"),
    message(2, 'q"\n', "É", "9999999.9999", "not-a-time", volume=2**63 - 1),
    message(3, "c", "vcb", "1.5", "10:01"),
]
EXPECTED_MESSAGES = [(message_id, *fields) for message_id, _, _, *fields in MESSAGES]


def test_publish_is_idempotent(spark, tmp_path):
    folder_topic = topic.FolderTopic(spark, str(tmp_path / "topic"), partitions=2)
    folder_topic.publish(create_df(spark, schemas.TRADE_MESSAGE, MESSAGES[:2]))
    folder_topic.publish(create_df(spark, schemas.TRADE_MESSAGE, MESSAGES))
    records_df = folder_topic.read()
    assert (
        collect_sorted(records_df, "message_id", *schemas.TRADE_MESSAGE_FIELDS)
        == EXPECTED_MESSAGES
    )
    assert records_df.select("key", "partition_no").distinct().count() == 2
    payload = json.loads(records_df.filter("message_id = 3").first().payload)
    assert list(payload) == ["eventId", "symbol", "price", "volume", "eventTime"]
    assert (payload["price"], payload["volume"]) == (1.5, 100)


def test_every_request_is_published_or_quarantined_once(spark, tmp_path):
    valid_payload = '{"eventId":"a","symbol":"A","price":1,"volume":1,"eventTime":"x"}'
    payloads = [
        valid_payload,
        valid_payload,
        valid_payload.replace('"A"', '""'),
        "not json",
        None,
    ]
    source = str(tmp_path / "requests")
    output = str(tmp_path / "out")
    requests = [
        (request_id, at("10:00"), payload)
        for request_id, payload in enumerate(payloads)
    ]
    create_df(spark, schemas.TRADE_REQUEST, requests).write.parquet(source)
    assert [ingest.ingest_files(spark, source, output) for _ in range(2)] == [2, 2]
    assert collect_sorted(
        ingest.get_ingest_topic(spark, output).read(), "message_id"
    ) == [(0,), (1,)]
    rejected_df = Table(spark, output, schemas.REJECTED_TRADE).read()
    assert collect_sorted(rejected_df, "arrival_id", "reason", "errors", "payload") == [
        (2, "invalid", {"symbol": "blank"}, payloads[2]),
        (3, "not_json", None, "not json"),
        (4, "empty", None, None),
    ]


def test_ingests_all_lines_from_files_with_same_mtime(spark, tmp_path):
    folder_topic = topic.FolderTopic(spark, str(tmp_path / "topic"))
    quarantine = Table(spark, str(tmp_path), schemas.REJECTED_TRADE)
    for name in ("a", "b"):
        valid_payload = {
            "eventId": name,
            "symbol": "A",
            "price": 1,
            "volume": 1,
            "eventTime": "x",
        }
        (tmp_path / name).write_text(
            f"{json.dumps(valid_payload)}\nnot json\n{json.dumps(valid_payload)}\n"
        )
        os.utime(tmp_path / name, (1_700_000_000, 1_700_000_000))
        requests_df = text_files.read_requests(spark, str(tmp_path / name))
        assert ingest.ingest(requests_df, folder_topic, quarantine) == 2
    assert (folder_topic.read().count(), quarantine.read().count()) == (4, 2)


def test_publish_raises_on_existing_id_with_different_content(spark, tmp_path):
    folder_topic = topic.FolderTopic(spark, str(tmp_path))
    folder_topic.publish(create_df(spark, schemas.TRADE_MESSAGE, MESSAGES[:1]))
    with pytest.raises(PySparkException, match="other content is already stored"):
        folder_topic.publish(
            create_df(
                spark, schemas.TRADE_MESSAGE, [message(1, "b", "A", "1", "10:00")]
            )
        )
    assert collect_sorted(folder_topic.read(), "event_id") == [("a",)]


def test_request_and_message_with_same_id_are_both_quarantined(spark, new_warehouse):
    warehouse = new_warehouse()
    invalid_messages = [message(1, "a", "A", "1", "no time")]
    loads.load_requests(
        warehouse, create_df(spark, schemas.TRADE_REQUEST, [(1, at("10:00"), "{")])
    )
    consumer.land(
        warehouse,
        landing.normalize(create_df(spark, schemas.TRADE_MESSAGE, invalid_messages)),
        Run(),
    )
    assert collect_sorted(warehouse.quarantine.read(), "reason") == [
        ("bad_time",),
        ("not_json",),
    ]


def create_skewed_messages(spark):
    rows = [
        message(n, f"e{n}", "HOT" if n % 5 else "B", "1", "10:00") for n in range(300)
    ]
    return create_df(spark, schemas.TRADE_MESSAGE, rows).repartition(4, "event_id")


def test_replay_in_small_batches_preserves_per_key_order(spark, tmp_path):
    folder_topic = topic.FolderTopic(spark, str(tmp_path / "topic"))
    batches = []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        for predicate in ("message_id < 150", "message_id >= 150"):
            folder_topic.publish(create_skewed_messages(spark).filter(predicate))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stream_args = folder_topic.stream(max_files=1), str(tmp_path / "checkpoint")
    runner.run_available_now(
        runner.foreach_batch(
            *stream_args, lambda batch_df, _: batches.append(batch_df.collect())
        )
    )
    records = sum(batches, [])
    assert len(batches) > 8 and [record.message_id for record in records] == list(
        range(300)
    )
    assert [r.record_offset for r in records] == sorted(
        {r.record_offset for r in records}
    )


def test_kafka_chunks_preserve_per_key_order_and_spread_hot_key_across_tasks(spark):
    hot_key_records = []
    for chunk_index, chunk_df in enumerate(
        topic.split_into_ordered_chunks(create_skewed_messages(spark), 100)
    ):
        rows = chunk_df.select("symbol", "message_id", F.spark_partition_id()).collect()
        hot_key_records += [
            (message_id, (chunk_index, partition_id))
            for key, message_id, partition_id in rows
            if key == "HOT"
        ]
    message_ids, tasks = zip(*hot_key_records)
    assert (
        list(message_ids) == [n for n in range(300) if n % 5] and len(set(tasks)) == 4
    )


def test_kafka_rows_round_trip_and_external_records_are_quarantined(spark):
    encoded_df = topic.to_kafka(create_df(spark, schemas.TRADE_MESSAGE, MESSAGES))
    external_df = spark.sql("SELECT 'k' AS key, 'not json' AS value")
    kafka_df = encoded_df.unionByName(
        external_df, allowMissingColumns=True
    ).withColumns(
        {
            "key": F.col("key").cast("binary"),
            "value": F.col("value").cast("binary"),
            "partition": F.lit(2),
            "offset": F.lit(1).cast("bigint"),
            "timestamp": F.lit(datetime(2026, 4, 2, 3, tzinfo=UTC)),
        }
    )
    decoded_df = topic.from_kafka(kafka_df)
    decoded_rows = collect_sorted(
        decoded_df, "message_id", *schemas.TRADE_MESSAGE_FIELDS
    )
    assert decoded_rows[:3] == EXPECTED_MESSAGES
    rejected_df = landing.get_rejected_messages(landing.normalize(decoded_df))
    assert collect_sorted(rejected_df, "arrival_id", "arrived_at", "reason") == [
        (2, at("03:00"), "bad_time"),
        (2**16 + 2, at("03:00"), "incomplete"),
    ]


def test_kafka_options(spark):
    kafka = topic.KafkaTopic(spark, "broker:9092", "trades", {"kafka.retries": "9"})
    assert {
        "kafka.acks": "all",
        "kafka.retries": "9",
    }.items() <= kafka.write_options().items()
    expected_read_options = {
        "subscribe": "trades",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "200",
    }
    assert expected_read_options.items() <= kafka.read_options(200).items()


def test_import_writes_nothing_when_validation_fails(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    inputs = Inputs(spark, str(tmp_path))
    duplicates = create_arrow_table(
        schemas.RAW_TRADE.schema, [trade("a", "A", "1", "10:00")] * 2
    )
    for arrow_table, expected_error in [
        (duplicates, ConstraintViolation),
        (duplicates.drop(["volume"]), SchemaMismatch),
    ]:
        pq.write_table(arrow_table, inputs.path(schemas.RAW_TRADE))
        with pytest.raises(expected_error):
            imports.validate_and_import_tables(warehouse, inputs, [schemas.RAW_TRADE])
    assert warehouse.raw.revisions.all() == []


def test_read_requests_preserves_line_order(spark, tmp_path):
    (tmp_path / "b.jsonl").write_text("first\n\n")
    initial_rows = collect_sorted(text_files.read_requests(spark, str(tmp_path)))
    (tmp_path / "a.jsonl").write_text("third\n")
    requests_df = text_files.read_requests(spark, str(tmp_path))
    assert [payload for *_, payload in collect_sorted(requests_df)] == [
        "first",
        "",
        "third",
    ]
    assert collect_sorted(requests_df)[:2] == initial_rows
    assert dict(requests_df.dtypes) == schemas.TRADE_REQUEST.sql_types | {
        "source": "string"
    }


def test_metric_files_are_rewritten_as_typed_csv(spark, tmp_path):
    run_dir = tmp_path / "results" / "20260401_2305_queue"
    run_dir.mkdir(parents=True)
    (run_dir / "queue_depth.csv").write_text(
        "time,ready,unacked,total,in_rate,out_rate,dead,notices,success,failed,avg_ms\n"
        "23:05:18,12 3 15 1.005 2 0 0 705,?,6.9\n"
        "\n"
        "23:05:22,14\n"
    )
    lines_df = text_files.read_metric_lines(spark, str(tmp_path / "results"))
    records_df, skipped_count = reviews.clean_queue_files(
        lines_df, str(tmp_path / "clean")
    )
    assert skipped_count == 3
    assert collect_sorted(
        records_df, "run_id", "line_no", "ready", "in_rate", "success", "failed"
    ) == [(202604012305, 2, 12, Decimal("1.01"), 705, None)]
