"""Keyed merge-on-read tables on plain Parquet.

Parquet has no ``MERGE``, and rewriting a day of trades for every micro-batch would cost far more
than the batch itself. Each write therefore appends only its added and removed rows. A day partition
without removals is read as a plain scan; otherwise, later removals are applied to its added rows::

    <table>/revision=000000001.full/change=added/day=2026-01-05/part-....parquet
    <table>/revision=000000002.changes.<step>/change=removed/day=2026-01-05/part-....parquet

A write with a ``step`` is idempotent: retrying it returns the changes from the original write.
This lets a job with several writes resume after a failure between any two of them.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from tradebars.operators import changes as diff
from tradebars.operators.changes import ADDED, CHANGE_COLUMN, REMOVED
from tradebars.operators.constraints import check_schema
from tradebars.operators.lookup import (
    RowFilter,
    build_bloom_filter,
    disable_broadcast_if_large,
)
from tradebars.schemas import TableSpec
from tradebars.sources.revisions import Revision, RevisionLog

# Day partitions to read: a collection of dates, a predicate on ``day``, or None for all.
DayFilter = Collection[date | str] | Column | None


class PartitionFolder(NamedTuple):
    """The folder for one revision, change type and day. ``day`` is "" in unpartitioned tables."""

    revision: Revision
    change: str
    day: str

    @property
    def path(self) -> str:
        day_suffix = f"/day={self.day}" if self.day else ""
        return f"{self.revision.path}/{CHANGE_COLUMN}={self.change}{day_suffix}"


@dataclass(frozen=True)
class ChangeSet:
    """The changes from one write, read from its files. An update is a removal plus an addition."""

    table: "Table"
    revision: Revision

    def __bool__(self) -> bool:
        return bool(_list_partition_folders([self.revision], ADDED, REMOVED))

    @property
    def adds_rows(self) -> bool:
        return bool(_list_partition_folders([self.revision], ADDED))

    @property
    def added(self) -> DataFrame:
        return self._rows(ADDED)

    @property
    def removed(self) -> DataFrame:
        return self._rows(REMOVED)

    @property
    def touched(self) -> DataFrame:
        return self._rows(ADDED, REMOVED)

    def _rows(self, *change_types: str) -> DataFrame:
        df = self.table.scan(_list_partition_folders([self.revision], *change_types))
        return df.selectExpr(*self.table.spec.columns)


class Table:
    """A table defined by ``spec`` and stored in ``<root>/<spec.name>``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.revisions = RevisionLog(spark, f"{root.rstrip('/')}/{spec.name}")
        self._highest_seen = self._ids_seen_through = 0

    def read(
        self, days: DayFilter = None, row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        ``row_filter`` is pushed down to the scans, so the rows it drops are never shuffled.
        """
        return self._read(
            _list_active_folders(self.revisions.current()), days, row_filter
        )

    def read_since(self, revision_number: int) -> DataFrame:
        """Read rows written after ``revision_number``, plus older rows compacted with them."""
        active_folders = _list_active_folders(self.revisions.current())
        return self._read(
            [
                folder
                for folder in active_folders
                if folder.revision.number > revision_number
            ]
        )

    def read_near(
        self, df: DataFrame, days: DayFilter = None, count: int | None = None
    ) -> DataFrame:
        """Read all rows that share a key with ``df``, plus a few Bloom filter false positives.

        Passing ``count``, an upper bound on the row count of ``df``, greatly reduces the data sent
        through the driver.
        """
        return disable_broadcast_if_large(
            self.read(days, build_bloom_filter(df, self.spec.key, count)), count
        )

    def days_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct days in ``df``. The list grows with date range, not data volume.

        Days are ISO strings because a producer can send a year outside Python's date range.
        """
        days_df = (
            df.selectExpr(f"string(date({self.spec.day_column}))").dropna().distinct()
        )
        return [day for (day,) in days_df.collect()]

    def days_holding(self, df: DataFrame, count: int | None = None) -> list[str]:
        """Return the days that contain or once contained keys of ``df``. Reads only key columns."""
        if not (folders := _list_active_folders(self.revisions.current())):
            return []
        stored_df = self.scan([folder for folder in folders if folder.change == ADDED])
        key_columns = list(self.spec.key)
        candidates_df = stored_df.transform(build_bloom_filter(df, key_columns, count))
        matched_df = candidates_df.join(
            disable_broadcast_if_large(df, count), key_columns, "left_semi"
        )
        return [
            day for (day,) in matched_df.selectExpr("string(day)").distinct().collect()
        ]

    def scan(
        self, folders: Sequence[PartitionFolder], days: DayFilter = None
    ) -> DataFrame:
        """Read the rows in ``folders`` without applying later removals."""
        if not (folders := _filter_by_days(folders, days)):
            column_types = self.spec.sql_types | {"revision": "string", "day": "date"}
            null_exprs = [
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in column_types.items()
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        schema = f"{self.spec.ddl}, revision string{', day date' if self.spec.day_column else ''}"
        reader = self.spark.read.schema(schema).option(
            "basePath", self.revisions.folder
        )
        df = reader.parquet(*_collapse_paths(folders))
        if days is None:
            return df
        if isinstance(days, Column):
            return df.filter(days)
        date_literals = sorted({f"DATE '{folder.day}'" for folder in folders})
        return df.filter(f"day IN ({', '.join(date_literals)})")

    def replace(self, df: DataFrame, *, step: str | None = None) -> ChangeSet:
        """Overwrite the table with ``df``."""
        return self._write(
            lambda: diff.with_change_type(self.with_ids(df), ADDED), step, full=True
        )

    def replace_day(self, day: date, df: DataFrame) -> ChangeSet:
        """Overwrite one day partition with ``df``. Raises if any row belongs to another day."""
        if not df.filter(
            f"date({self.spec.day_column}) IS DISTINCT FROM DATE '{day}'"
        ).isEmpty():
            raise ValueError(
                f"{self.spec.name}: some of the rows do not belong to {day}"
            )
        matched_df = self.read_near(df).join(df, list(self.spec.key), "left_semi")
        return self.swap(
            self.read([day]).unionByName(matched_df).dropDuplicates(self.spec.key), df
        )

    def append(self, df: DataFrame, *, step: str | None = None) -> ChangeSet:
        """Append rows whose keys are known to be new."""
        return self._write(
            lambda: diff.with_change_type(self.with_ids(df), ADDED), step
        )

    def insert_missing(
        self,
        df: DataFrame,
        *,
        days: DayFilter = None,
        count: int | None = None,
        same: Sequence[str] = (),
        step: str | None = None,
    ) -> ChangeSet:
        """Insert the rows of ``df`` (one per key) whose key does not already exist in ``days``.

        The write fails if an existing row has the same key but differs in the ``same`` columns.
        """
        new_df = diff.find_new_rows(
            df, self.read_near(df, days, count), self.spec.key, same
        )
        return self.append(new_df, step=step)

    def put(self, df: DataFrame, *, step: str | None = None) -> ChangeSet:
        """Upsert complete rows by key without reading the table."""
        changes_df = df.selectExpr(
            "*", f"explode(array('{REMOVED}', '{ADDED}')) AS {CHANGE_COLUMN}"
        )
        return self._write(lambda: changes_df, step)

    def swap(
        self, old_df: DataFrame, new_df: DataFrame, *, step: str | None = None
    ) -> ChangeSet:
        """Atomically remove ``old_df``, which must be read from this table, and add ``new_df``."""
        changes_df = diff.with_change_type(old_df, REMOVED).unionByName(
            diff.with_change_type(self.with_ids(new_df), ADDED)
        )
        return self._write(lambda: changes_df, step)

    def merge(
        self,
        df: DataFrame,
        *,
        on_update: Mapping[str, str] | None = None,
        update_if: str = "true",
        delete_if: str = "false",
        days: DayFilter = None,
        count: int | None = None,
        keys: DataFrame | None = None,
        step: str | None = None,
    ) -> ChangeSet:
        """Insert, update or delete by key, writing only the rows that change.

        Merge rules are SQL expressions in which ``stored.<column>`` refers to the existing row.

        Args:
            df: Source rows, at most one per key. May include extra columns used only by the rules.
            on_update: Per-column expressions that override the source values on update. Surrogate
                ids are always preserved.
            update_if: Condition under which a source row updates the existing row.
            delete_if: Condition under which a source row deletes the existing row.
            days: The day partitions that may contain the keys, if known.
            count: An upper bound on the number of source rows, if known.
            keys: A cheaper DataFrame to compute that has every key in ``df``. May have duplicates.
            step: Idempotency key for the write.
        """
        update_exprs = {
            **(on_update or {}),
            **diff.preserve_columns(*filter(None, [self.spec.id_column])),
        }

        def compute_changes() -> DataFrame:
            source_df = self.with_ids(df)
            stored_df = self.read_near(df if keys is None else keys, days, count)
            return diff.compute_merge_changes(
                source_df, stored_df, self.spec.key, update_exprs, update_if, delete_if
            )

        return self._write(compute_changes, step)

    def compact(self) -> None:
        """Compact each day partition that spans several folders, leaving other days untouched.

        This runs as a separate job and is safe while a stream writes to the table. An unpartitioned
        table is treated as a single partition.
        """
        revisions = self.revisions.current()
        folders = _list_active_folders(revisions)
        folders_per_day = Counter(folder.day for folder in folders)
        fragmented_folders = [
            folder for folder in folders if folders_per_day[folder.day] > 1
        ]
        if not fragmented_folders or revisions[-1].kind != "changes":
            return
        # Rebalancing coalesces a small day into one file while still splitting a large one.
        day_expr = f"date({self.spec.day_column})" if self.spec.day_column else "0"
        df = (
            self._read(fragmented_folders)
            .selectExpr("*", f"{day_expr} AS day")
            .hint("rebalance", "day")
        )
        writer = self._writer(diff.with_change_type(df.drop("day"), ADDED))
        self.revisions.fold(
            writer, revisions[-1], "days" if self.spec.day_column else "full"
        )

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention policy to delete."""
        committed = [revision for revision in self.revisions.all() if revision.finished]
        active_folders = set(_list_active_folders(committed))
        return [
            folder.path
            for folder in _list_partition_folders(committed, ADDED, REMOVED)
            if folder not in active_folders
        ]

    def with_ids(self, df: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
        """Assign unused surrogate ids if the table has an id column and ``df`` lacks it.

        Ids increase with the last ``order`` column within each group of the preceding columns.
        """
        id_column = self.spec.id_column
        if id_column is None or id_column in df.columns:
            return df
        partition_by = order[:-1] if order else self.spec.key
        ids = diff.generate_surrogate_ids(
            self._highest_id(), partition_by, order or self.spec.key
        )
        return df.withColumn(id_column, ids)

    def _read(
        self,
        folders: Sequence[PartitionFolder],
        days: DayFilter = None,
        row_filter: RowFilter = lambda df: df,
    ) -> DataFrame:
        folders, columns = _filter_by_days(folders, days), self.spec.columns
        removals = [folder for folder in folders if folder.change == REMOVED]
        if not removals:
            return row_filter(self.scan(folders, days)).selectExpr(*columns)
        days_with_removals = {folder.day for folder in removals}
        additions = [
            f for f in folders if f.change == ADDED and f.day in days_with_removals
        ]
        added_df, removed_df = (
            row_filter(self.scan(subset, days)) for subset in (additions, removals)
        )
        df = diff.exclude_removed_rows(
            added_df, removed_df, self.spec.key, "revision"
        ).selectExpr(*columns)
        append_only_folders = [
            folder for folder in folders if folder.day not in days_with_removals
        ]
        return (
            df.union(self._read(append_only_folders, days, row_filter))
            if append_only_folders
            else df
        )

    def _highest_id(self) -> int:
        """Return the maximum surrogate id.

        Revisions are immutable, so a long-running stream scans each one only once.
        """
        new_revisions = [
            r for r in self.revisions.current() if r.number > self._ids_seen_through
        ]
        if folders := _list_partition_folders(new_revisions, ADDED):
            (max_id,) = (
                self.scan(folders).selectExpr(f"max({self.spec.id_column})").first()
            )
            self._highest_seen = max(self._highest_seen, max_id)
            self._ids_seen_through = new_revisions[-1].number
        return self._highest_seen

    def _write(
        self,
        compute_changes: Callable[[], DataFrame],
        step: str | None,
        full: bool = False,
    ) -> ChangeSet:
        revision = self.revisions.write(
            lambda: self._writer(compute_changes()), full=full, step=step
        )
        return ChangeSet(self, revision)

    def _writer(self, changes_df: DataFrame) -> DataFrameWriter:
        check_schema(changes_df, self.spec, ignore=CHANGE_COLUMN)
        columns = [*self.spec.columns, CHANGE_COLUMN]
        partition_columns = [CHANGE_COLUMN]
        if self.spec.day_column:
            columns.append(f"date({self.spec.day_column}) AS day")
            partition_columns.append("day")
        df = changes_df.selectExpr(*columns)
        if self.spec.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, *self.spec.sorted_by)
        return df.write.format("parquet").partitionBy(*partition_columns)


def _list_partition_folders(
    revisions: Sequence[Revision], *change_types: str
) -> list[PartitionFolder]:
    folders = []
    for revision in revisions:
        for change_type in change_types:
            entries = [
                e
                for e in revision.entries
                if e.startswith(f"{CHANGE_COLUMN}={change_type}")
            ]
            days = sorted(entry.partition("/day=")[2] for entry in entries)
            folders += [
                PartitionFolder(revision, change_type, day) for day in days[1:] or days
            ]
    return folders


def _list_active_folders(revisions: Sequence[Revision]) -> list[PartitionFolder]:
    """Return the folders of committed ``revisions`` that no later revision has superseded."""
    active_folders = []
    for revision in revisions:
        revision_folders = _list_partition_folders([revision], ADDED, REMOVED)
        if revision.kind != "changes":
            days = {folder.day for folder in revision_folders}
            active_folders = [
                f
                for f in active_folders
                if revision.kind == "days" and f.day not in days
            ]
        active_folders += revision_folders
    return active_folders


def _filter_by_days(
    folders: Sequence[PartitionFolder], days: DayFilter
) -> Sequence[PartitionFolder]:
    if days is None or isinstance(days, Column):
        return folders
    selected_days = set(map(str, days))
    return [folder for folder in folders if folder.day in selected_days]


def _collapse_paths(folders: Sequence[PartitionFolder]) -> list[str]:
    """Return the folder paths, using the parent path when all of its days are selected.

    Spark launches a separate listing job when it is given many paths.
    """
    folders_by_parent, paths = defaultdict(list), []
    for folder in folders:
        folders_by_parent[folder._replace(day="")].append(folder)
    for parent, children in folders_by_parent.items():
        all_selected = len(children) == len(
            _list_partition_folders([parent.revision], parent.change)
        )
        paths += [parent.path] if all_selected else [child.path for child in children]
    return paths
