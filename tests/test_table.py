"""Tests for keyed tables and exports."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import at, create_df, collect_sorted
from tradebars.operators.constraints import (
    ConstraintViolation,
    SchemaMismatch,
    enforce_constraints,
    count_foreign_key_violations,
    count_constraint_violations,
)
from tradebars.schemas import INT, LONG, TEXT, TIMESTAMP, TableSpec
from tradebars.sources.revisions import Export
from tradebars.sources.table import Table

NOTES_SPEC = TableSpec(
    "notes",
    {"id": LONG, "name": TEXT, "time": TIMESTAMP, "size": INT},
    key=("name",),
    optional=("size",),
    id_column="id",
    day_column="time",
)
FIRST = at("2026-04-01T23:59")
SECOND = at("2026-04-02T00:00")


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(
        spark, "name string, time timestamp_ntz, size int", rows
    )


@pytest.fixture
def table(spark, tmp_path, notes):
    table = Table(spark, str(tmp_path), NOTES_SPEC)
    table.replace(notes(("a", FIRST, 1), ("b", FIRST, None), ("c", SECOND, 3)))
    return table


def test_unwritten_table_reads_as_empty_with_schema(spark, tmp_path):
    empty_df = Table(spark, str(tmp_path / "nowhere"), NOTES_SPEC).read()
    assert (empty_df.count(), dict(empty_df.dtypes)) == (0, NOTES_SPEC.sql_types)


def test_merge_writes_only_changed_rows_and_preserves_ids(table, notes):
    ids_before = dict(collect_sorted(table.read(), "name", "id"))
    source_df = notes(
        ("a", SECOND, 9), ("b", FIRST, None), ("c", SECOND, 0), ("d", FIRST, 4)
    )
    changes = table.merge(source_df, delete_if="size <=> 0")

    assert collect_sorted(changes.added, "name") == [("a",), ("d",)]
    assert collect_sorted(changes.removed, "name", "size") == [("a", 1), ("c", 3)]
    assert collect_sorted(table.read(), "name", "size") == [
        ("a", 9),
        ("b", None),
        ("d", 4),
    ]
    ids_after = dict(collect_sorted(table.read(), "name", "id"))
    assert ids_after["a"] == ids_before["a"] and ids_after["d"] > max(
        ids_before.values()
    )
    assert not table.merge(source_df, delete_if="size <=> 0")


def test_merge_moves_row_to_new_day_partition(table, notes):
    table.merge(notes(("a", SECOND, 1)))
    assert collect_sorted(table.read([FIRST.date()]), "name") == [("b",)]
    assert collect_sorted(table.read(F.col("day") > FIRST.date()), "name") == [
        ("a",),
        ("c",),
    ]


def test_deleted_key_can_be_reinserted(table, notes):
    table.merge(notes(("a", FIRST, 1)), delete_if="true")
    table.insert_missing(notes(("a", FIRST, 5), ("b", FIRST, 5)))
    assert collect_sorted(table.read(), "name", "size") == [
        ("a", 5),
        ("b", None),
        ("c", 3),
    ]


def test_replace_day_overwrites_only_target_partition(table, notes):
    table.replace_day(FIRST.date(), notes(("z", FIRST, 0)))
    assert collect_sorted(table.read(), "name") == [("c",), ("z",)]
    with pytest.raises(ValueError, match="do not belong"):
        table.replace_day(date(2026, 4, 9), notes(("y", FIRST, 0)))


def test_named_step_is_idempotent(table, notes):
    first_changes = table.append(notes(("d", FIRST, 4)), step="load-1")
    retry_changes = table.append(notes(("d", FIRST, 4)), step="load-1")
    assert collect_sorted(retry_changes.added) == collect_sorted(first_changes.added)
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="step name"):
        table.append(notes(), step="../elsewhere")


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, table, notes
):
    rows_before = collect_sorted(table.read())
    uncommitted_changes = Table(spark, str(tmp_path), NOTES_SPEC).merge(
        notes(("a", FIRST, 7)), step="load-1"
    )
    Path(uncommitted_changes.revision.path, "_SUCCESS").unlink()
    assert collect_sorted(table.read()) == rows_before
    table.merge(notes(("a", FIRST, 8)), step="load-1")
    assert ("a", 8) in collect_sorted(table.read(), "name", "size")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table, notes):
    new_df = notes(("d", FIRST, 4))
    failing_df = new_df.repartition(2).withColumn(
        "size", F.raise_error("name").cast("int")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, step="load-1")
    assert table.read().count() == 3
    assert collect_sorted(table.append(new_df, step="load-1").added, "name") == [("d",)]


def test_read_snapshot_is_isolated_from_later_writes_and_compaction(table, notes):
    snapshot_df = table.read()
    rows_before = collect_sorted(snapshot_df)
    table.merge(notes(("a", FIRST, 7)))
    merged_rows = collect_sorted(table.read())
    table.compact()
    assert collect_sorted(snapshot_df) == rows_before
    assert collect_sorted(table.read()) == merged_rows
    assert len(table.superseded()) == 3


def test_compaction_after_many_batches_skips_unchanged_partitions(table, notes):
    unchanged_files = table.read([SECOND.date()]).inputFiles()
    revision = table.put(table.read([FIRST.date()]).filter("name = 'a'")).revision
    for revision_number in range(revision.number + 1, 210):
        shutil.copytree(
            revision.path,
            f"{table.revisions.folder}/revision={revision_number:09d}.changes",
        )
    table.compact()
    assert table.read([SECOND.date()]).inputFiles() == unchanged_files
    assert len(table.read([FIRST.date()]).inputFiles()) == 1
    assert collect_sorted(table.read(), "name", "size") == [
        ("a", 1),
        ("b", None),
        ("c", 3),
    ]


def test_compaction_preserves_concurrent_writes(
    spark, tmp_path, table, notes, monkeypatch
):
    table.merge(notes(("a", FIRST, 7), ("c", SECOND, 0)), delete_if="size = 0")
    compacting_table = Table(spark, str(tmp_path), NOTES_SPEC)
    original_fold = compacting_table.revisions.fold

    def fold_with_concurrent_write(*args):
        table.merge(notes(("a", FIRST, 8), ("d", FIRST, 4)))
        return original_fold(*args)

    monkeypatch.setattr(compacting_table.revisions, "fold", fold_with_concurrent_write)
    compacting_table.compact()
    assert collect_sorted(table.read(), "name", "size") == [
        ("a", 8),
        ("b", None),
        ("d", 4),
    ]


def test_generated_ids_are_unique_and_deterministic(spark, table):
    keys_df = spark.range(30_000).select(F.col("id").cast("string").alias("name"))
    ids = collect_sorted(table.with_ids(keys_df.repartition(3)))
    assert len({new_id for _, new_id in ids}) == 30_000
    assert ids == collect_sorted(table.with_ids(keys_df.repartition(7)))


def test_append_raises_on_schema_mismatch(table, notes):
    with pytest.raises(SchemaMismatch, match="size is double but should be int"):
        table.append(notes().withColumn("size", F.lit(0.5)))
    with pytest.raises(SchemaMismatch, match="colour is string but should be absent"):
        table.append(notes().withColumn("colour", F.lit("red")))


def test_all_constraint_violations_are_reported(spark):
    df = create_df(
        spark,
        NOTES_SPEC,
        [(1, "a", FIRST, None), (1, "a", None, 2), (2, "b", FIRST, 2)],
    )
    parent_df = create_df(spark, "name string", [("a",)])
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(
            count_constraint_violations(df, NOTES_SPEC),
            count_foreign_key_violations(df, NOTES_SPEC, parent_df, ["name"]),
        )
    rules = ["known name", "required time", "unique id", "unique name"]
    assert str(exc_info.value) == "; ".join(
        f"notes: {rule} (1 violations)" for rule in rules
    )


def test_export_replaces_previous_export_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "readme.txt").write_text("kept")
    export = Export(spark, str(tmp_path), "csv")
    with pytest.raises(FileNotFoundError):
        export.read("id bigint")
    export.write(spark.range(5))
    (latest_file,) = Path(export.write(spark.range(2, numPartitions=1))).glob("*.csv")
    assert latest_file.read_text() == "id\n0\n1\n"
    assert collect_sorted(export.read("id bigint")) == [(0,), (1,)]
    assert (tmp_path / "readme.txt").exists()
