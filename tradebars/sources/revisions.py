"""Append-only, versioned output folders.

Each write goes to a new numbered subfolder and is committed once Spark creates ``_SUCCESS`` there.
Partial writes are therefore never visible, and a DataFrame keeps reading the same snapshot during
later writes, even when lost tasks are recomputed.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tradebars.sources import files

_STEP_NAME_PATTERN = r"[A-Za-z0-9_-]+"
_REVISION_FOLDER_RE = re.compile(
    rf"/(revision=(\d+)\.(changes|days|full)(?:\.({_STEP_NAME_PATTERN}))?)[,}}]"
)
_REVISION_ENTRY_RE = re.compile(r"/(revision=[\w.-]+)/([\w=/+%-]+)[,}]")
_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Revision:
    """Metadata for a single write.

    Attributes:
        kind: ``changes`` for an incremental write, ``full`` if it supersedes all earlier
            revisions, or ``days`` if it supersedes only the day partitions it contains.
        step: The idempotency key of the write, or an empty string if it has none.
        entries: Its ``_SUCCESS`` marker and its ``change=`` and ``day=`` partition folders.
    """

    path: str
    number: int
    kind: str
    step: str
    entries: frozenset[str]

    @property
    def finished(self) -> bool:
        return "_SUCCESS" in self.entries


class RevisionLog:
    """The log of writes to ``folder``. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._entries: dict[str, set[str]] = defaultdict(set)

    def all(self) -> list[Revision]:
        """Return all revisions, including uncommitted ones, oldest first.

        Committed revisions are immutable, so their entries are cached and never listed again.
        """
        matches = sorted(_REVISION_FOLDER_RE.findall(self._glob("revision=*")))
        uncommitted = [
            name for name, *_ in matches if "_SUCCESS" not in self._entries[name]
        ]
        if uncommitted:
            listing = self._glob(
                f"{{{','.join(uncommitted)}}}/{{_SUCCESS,change=*,change=*/day=*}}"
            )
            for name, entry in _REVISION_ENTRY_RE.findall(listing):
                self._entries[name].add(entry)
        return [
            Revision(
                path=f"{self.folder}/{name}",
                number=int(number),
                kind=kind,
                step=step,
                entries=frozenset(self._entries[name]),
            )
            for name, number, kind, step in matches
        ]

    def current(self) -> list[Revision]:
        """Return the latest committed full revision and all committed revisions after it."""
        committed = [revision for revision in self.all() if revision.finished]
        start = max(
            (i for i, revision in enumerate(committed) if revision.kind == "full"),
            default=0,
        )
        return committed[start:]

    def latest_number(self) -> int:
        """Return the number of the latest committed revision, or 0 if there is none."""
        return max((revision.number for revision in self.current()), default=0)

    def made_by(self, step: str) -> bool:
        """Return whether ``step`` has committed a revision."""
        return any(
            revision.step == step and revision.finished for revision in self.all()
        )

    def write(
        self,
        writer_factory: Callable[[], DataFrameWriter],
        *,
        full: bool,
        step: str | None = None,
    ) -> Revision:
        """Write a new revision, or return the existing one if ``step`` has already committed."""
        if step is not None and not re.fullmatch(_STEP_NAME_PATTERN, step):
            raise ValueError(
                f"a step name takes letters, digits, '_' and '-', not {step!r}"
            )
        existing = self.all()
        for revision in existing:
            if step and revision.step == step and revision.finished:
                return revision
        number = existing[-1].number + 1 if existing else 1
        return self._save(writer_factory(), number, "full" if full else "changes", step)

    def fold(
        self, writer: DataFrameWriter, last_revision: Revision, kind: str
    ) -> Revision:
        """Write a revision that compacts all revisions up to and including ``last_revision``.

        It reuses that revision's number, and its name sorts immediately after it. Compaction can
        therefore run alongside the folder's writer, whose concurrent revisions still sort later.
        """
        return self._save(writer, last_revision.number, kind, uuid.uuid4().hex)

    def _save(
        self, writer: DataFrameWriter, number: int, kind: str, step: str | None
    ) -> Revision:
        path = f"{self.folder}/revision=" + ".".join(
            filter(None, [f"{number:09d}", kind, step])
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return next(revision for revision in self.all() if revision.path == path)

    def _glob(self, pattern: str) -> str:
        return files.glob_as_string(self.spark, f"{self.folder}/{pattern}")


@dataclass(frozen=True)
class Export:
    """File output for downstream tools. Each export atomically supersedes the previous one."""

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def write(self, df: DataFrame, *partition_by: str) -> str:
        """Export ``df`` and return the output path. CSV files include a header."""
        writer = df.write.format(self.file_format).options(**_CSV_OPTIONS)
        revision_log = RevisionLog(self.spark, self.folder)
        return revision_log.write(
            lambda: writer.partitionBy(*partition_by), full=True
        ).path

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest export."""
        revisions = RevisionLog(self.spark, self.folder).current()
        if not revisions:
            raise FileNotFoundError(f"nothing has been exported to {self.folder}")
        reader = self.spark.read.format(self.file_format).options(**_CSV_OPTIONS)
        return reader.schema(schema).load(revisions[-1].path)

    def publish(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Export ``df`` and return a DataFrame that reads the exported files."""
        self.write(df, *partition_by)
        return self.read(df.schema).select(*df.columns)
