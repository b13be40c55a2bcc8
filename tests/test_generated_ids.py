"""Tests for generated columns, whose values are implementation-defined and not specified in SQL."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import get_data_folder, collect_sorted
from tradebars.queries import ingest
from tradebars.sources.inputs import Inputs
from tradebars.sources.revisions import Export


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, get_data_folder("sf0.001"))


def is_one_to_one(pairs) -> bool:
    left, right = zip(*pairs)
    return len(set(pairs)) == len(set(left)) == len(set(right))


def test_job_ids_are_short_unique_and_deterministic(spark, inputs):
    job_ids = collect_sorted(ingest.dirty_buckets(spark, inputs.folder), "job_id")
    assert len(set(job_ids)) == len(job_ids) and all(
        len(job_id) <= 36 for (job_id,) in job_ids
    )
    assert job_ids == collect_sorted(
        ingest.dirty_buckets(spark, inputs.folder), "job_id"
    )


def test_writes_one_message_per_job(spark, inputs, tmp_path):
    jobs_df = ingest.dirty_buckets(spark, inputs.folder, str(tmp_path))
    lines_df = Export(spark, str(tmp_path), "text").read("value string")
    messages = [json.loads(line) for (line,) in collect_sorted(lines_df)]
    assert {tuple(message) for message in messages} == {
        ("jobId", "type", "symbol", "timeBucket")
    }
    actual = sorted(tuple(message.values()) for message in messages)
    assert actual == collect_sorted(
        jobs_df, "job_id", "job_type", "symbol", "time_bucket"
    )


def test_records_are_partitioned_by_key_and_preserve_order(spark, inputs):
    records_df = ingest.trade_topic_roundtrip(spark, inputs.folder, partitions=5)
    assert collect_sorted(records_df.select("partition_no").distinct()) == [
        (n,) for n in range(5)
    ]
    partition_counts_df = records_df.groupBy("record_key").agg(
        F.count_distinct("partition_no").alias("partitions")
    )
    assert partition_counts_df.filter("partitions > 1").isEmpty()
    offsets = [
        offset
        for _, offset in collect_sorted(records_df, "message_id", "record_offset")
    ]
    assert offsets == sorted(set(offsets))
