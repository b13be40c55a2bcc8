"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme and authority that Spark resolves."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_as_string(spark: SparkSession, pattern: str) -> str:
    """Return the matching paths as a single ``{a,b}`` string, avoiding several JVM calls per path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    jvm = spark._jvm
    paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)


def append_segments(df: DataFrame, folder: str) -> None:
    """Append the partitions of ``df`` to ``folder`` as sequentially numbered Parquet files.

    Tasks write in parallel to a staging directory that readers ignore. The files are then moved
    into place one at a time with strictly increasing modification times, because a file stream
    source reads files in that order.
    """
    staging_dir = f"{folder}/_incoming-{uuid.uuid4().hex}"
    df.write.parquet(staging_dir)
    fs, staging_path = _resolve_hadoop_path(df.sparkSession, staging_dir)
    target_path = staging_path.getParent()
    segment_no = mtime_ms = 0
    if existing_segments := fs.globStatus(target_path.suffix("/segment-*")):
        last_segment = existing_segments[len(existing_segments) - 1]
        segment_no = int(
            last_segment.getPath()
            .getName()
            .removeprefix("segment-")
            .removesuffix(".parquet")
        )
        mtime_ms = last_segment.getModificationTime()
    for part_file in fs.globStatus(staging_path.suffix("/part-*")):
        segment_no = segment_no + 1
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 10**6)
        fs.setTimes(part_file.getPath(), mtime_ms, -1)
        if not fs.rename(
            part_file.getPath(),
            target_path.suffix(f"/segment-{segment_no:010d}.parquet"),
        ):
            raise OSError(f"could not add segment {segment_no} to {folder}")
    fs.delete(staging_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
