"""Read and write deterministic, sharded WARC archives.

Each task writes to a temporary file and renames it on completion. The final name includes a
content digest, so retried or speculative attempts are idempotent. An archive becomes visible only
once Spark commits its manifest, and readers open only the files listed there.
"""

import hashlib
import io
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradebars.llm.frames import (
    text_digest,
    skew_safe_join,
    quoted_col,
    materialize,
    get_shuffle_partitions,
    text_or_empty,
)
from tradebars.llm.warc_records import RECORD_SCHEMA, decode_records, encode_record
from tradebars.sources import files
from tradebars.sources.revisions import Export, RevisionLog

SAMPLES_PER_SHARD = 32
MAX_BOUND_BYTES = 512
BATCH_BYTES = 4 << 20
GZIP_WBITS = 16 + zlib.MAX_WBITS

MANIFEST_SCHEMA = (
    "file string, shard int, part int, records long, bytes long, sha256 string"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, deduplication and metadata settings for an archive.

    Args:
        shards: Number of range partitions. Defaults to ``spark.sql.shuffle.partitions``.
        file_bytes: Compressed size at which a shard rolls over to a new file.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller ones are stored in full.
        date: The ``WARC-Date`` of all records. Set explicitly to keep reruns reproducible.
    """

    shards: int | None = None
    file_bytes: int = 1 << 30
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame,
    archive_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per row to ``archive_dir``, sorted by URL and ID, and return the manifest.

    Payloads are deduplicated: the row with the lowest ID is written as the response and the rest
    as revisits of it. ``archive_dir`` must be accessible to all executors, be on a filesystem that
    pyarrow supports (local, HDFS, S3 or GCS), and not already contain an archive.

    Null HTML is written as an empty payload, and a null or empty URL as ``about:blank``.
    Whitespace, control and non-ASCII characters in URLs are percent-encoded. IDs are integers and
    sort nulls last. If IDs tie, only one row becomes the response, and exact duplicate rows are
    revisits of the first. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    if RevisionLog(spark, _manifest_export(spark, archive_dir).folder).current():
        raise FileExistsError(f"{archive_dir} already holds an archive")
    records = _records(
        pages,
        quoted_col(id_col).cast("long"),
        text_or_empty(url_col),
        text_or_empty(html_col),
    )
    index_df = materialize(
        records.select("sort_key", "identity", "page_id", "content", "size")
    )
    joined_df = skew_safe_join(
        records,
        _find_original_records(index_df, layout),
        "content",
        F.col("identity"),
        "left",
    )
    is_original = F.coalesce(
        F.col("original.identity") == F.col("identity"), F.lit(True)
    )

    num_shards = layout.shards or get_shuffle_partitions(pages)
    bounds_broadcast = spark.sparkContext.broadcast(
        _compute_range_bounds(index_df, num_shards)
    )

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds_broadcast.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    archive_uri = files.qualify_path(spark, archive_dir)
    manifest_schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = list(
                _write_shard(
                    archive_uri, shard, _encode_gzip_members(shard_rows, layout), layout
                )
            )
            yield pa.RecordBatch.from_pylist(entries, manifest_schema)

    sharded_df = (
        joined_df.withColumn("payload", F.when(is_original, F.col("payload")))
        .withColumn("shard", assign_shard("sort_key"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("sort_key", "identity")
        .drop("sort_key", "content")
    )
    return _manifest_export(spark, archive_dir).publish(
        sharded_df.mapInArrow(write_partition, MANIFEST_SCHEMA)
    )


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's manifest, which has one row per file.

    Raises FileNotFoundError if no manifest has been committed.
    """
    return _manifest_export(spark, archive_dir).read(MANIFEST_SCHEMA)


def read_warc(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read an archive's records, along with each record's source ``file``.

    ``payload`` is null for revisits, and for all records if ``payloads`` is false.
    ``payload_bytes`` and ``payload_digest`` always describe the full payload. Files are streamed,
    and the job fails on a digest mismatch or if a file's record count differs from the manifest.
    """
    archive_uri = files.qualify_path(spark, archive_dir)
    schema_ddl = f"{RECORD_SCHEMA}, file string"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for record in _read_file(archive_uri, entry):
                buffer.append(record if payloads else record | {"payload": None})
                buffered_bytes += 512 + len(buffer[-1]["payload"] or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    manifest = read_manifest(spark, archive_dir)
    return manifest.repartition(get_shuffle_partitions(manifest), "file").mapInArrow(
        read_partition, schema_ddl
    )


def _manifest_export(spark: SparkSession, archive_dir: str) -> Export:
    return Export(spark, f"{archive_dir}/manifest", "json")


def _records(pages: DataFrame, page_id: Column, url: Column, html: Column) -> DataFrame:
    """Build records with a sort key, payload hash (``content``) and row hash (``identity``)."""
    df = pages.select(page_id, url.cast("binary"), html.cast("binary"))
    df = df.toDF("page_id", "url", "payload").withColumns(
        {
            "content": text_digest(F.col("payload")),
            "sha1": F.unhex(F.sha1("payload")),
            "size": F.length("payload"),
        }
    )
    # Flip the sign bit and pad to 16 hex digits so lexicographic order matches numeric order.
    sortable_id = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    key_suffix = F.concat(F.lit("\0"), F.coalesce(sortable_id, F.lit("null"))).cast(
        "binary"
    )
    return df.withColumn("sort_key", F.concat("url", key_suffix)).withColumn(
        "identity", text_digest(F.concat("sort_key", "content"))
    )


def _find_original_records(index_df: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the canonical record for each duplicated payload."""
    precedence = F.struct(
        F.col("page_id").isNull().alias("nameless"), "page_id", "identity"
    )
    payload_groups = (
        index_df.where(F.col("size") >= layout.min_revisit_bytes)
        .groupBy("content")
        .agg(F.min(precedence).alias("original"), F.count("*").alias("n"))
    )
    return materialize(payload_groups.where("n > 1").drop("n"))


def _compute_range_bounds(index_df: DataFrame, num_shards: int) -> list[bytes]:
    """Return the lower sort key bound of every shard except the first.

    Spark's range partitioner resamples on every run. Taking the rows with the lowest ``identity``
    hashes instead gives a deterministic, fixed-size sample that depends only on the data.
    """
    sample = index_df.orderBy("identity").select(
        F.substring("sort_key", 1, MAX_BOUND_BYTES)
    )
    keys = sorted(key for (key,) in sample.take(SAMPLES_PER_SHARD * num_shards))
    return [
        bytes(keys[len(keys) * shard // num_shards])
        for shard in range(1, num_shards)
        if keys
    ]


def _encode_gzip_members(
    pages: Iterable[dict], layout: ArchiveLayout
) -> Iterator[bytes]:
    """Compress each record as a separate gzip member so readers can seek to any record."""
    for _, duplicates in groupby(pages, itemgetter("identity")):
        for duplicate_index, page in enumerate(duplicates):
            yield zlib.compress(
                encode_record(page, duplicate_index, layout.date), wbits=GZIP_WBITS
            )


def _open_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), ":/@")
    )


def _write_shard(
    archive_uri: str, shard: int, members: Iterator[bytes], layout: ArchiveLayout
) -> Iterator[dict]:
    fs, archive_dir = _open_filesystem(archive_uri)
    fs.create_dir(archive_dir)
    for part, first_member in enumerate(members):
        temp_path = f"{archive_dir}/_{uuid.uuid4().hex}.open"
        stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
        try:
            with stream:
                record_count, size, sha256 = _write_members(
                    stream, chain([first_member], members), layout.file_bytes
                )
        except BaseException:
            fs.delete_file(temp_path)
            raise
        filename = f"{shard:05d}-{part:05d}-{sha256[:16]}.warc.gz"
        fs.move(temp_path, f"{archive_dir}/{filename}")
        yield dict(
            file=filename,
            shard=shard,
            part=part,
            records=record_count,
            bytes=size,
            sha256=sha256,
        )


def _write_members(
    stream: pa.NativeFile, members: Iterator[bytes], target_bytes: int
) -> tuple[int, int, str]:
    """Write members until ``target_bytes`` is reached, and return their count, size and SHA-256."""
    digest = hashlib.sha256()
    record_count = 0
    size = 0
    for member in members:
        stream.write(member)
        digest.update(member)
        record_count = record_count + 1
        size = size + len(member)
        if size >= target_bytes:
            break
    return record_count, size, digest.hexdigest()


def _read_file(archive_uri: str, entry: dict) -> Iterator[dict]:
    fs, archive_dir = _open_filesystem(archive_uri)
    record_count = 0
    with fs.open_input_stream(
        f"{archive_dir}/{entry['file']}", compression="gzip"
    ) as stream:
        for record_count, record in enumerate(
            decode_records(io.BufferedReader(stream, 1 << 20)), 1
        ):
            yield record | {"file": entry["file"]}
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['file']} has {record_count} records, not {entry['records']}"
        )
