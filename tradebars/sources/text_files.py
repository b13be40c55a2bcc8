"""Readers for plain text inputs: JSON Lines trade files and metric files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradebars.functions.times import instant_to_ntz
from tradebars.operators.ordered import with_position

_LINE_ORDER = ["file_block_start", "read_order"]


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as a request, using the file modification time as ``received_at``.

    A request is keyed by ``source`` (its file path) and ``request_id``. The id is the modification
    time in nanoseconds plus the line number, so ids increase with arrival time and do not depend on
    which files are read together. A hash of the path offsets files modified in the same millisecond.
    """
    base_id = 1000 * F.unix_micros("file_modification_time") + F.pmod(
        F.xxhash64("file_path"), 10**6
    )
    return with_position(_read_lines(spark, path), _LINE_ORDER, ["file_path"]).select(
        (base_id + F.col("position")).alias("request_id"),
        instant_to_ntz("file_modification_time").alias("received_at"),
        F.col("file_path").alias("source"),
        F.col("value").alias("payload"),
    )


def read_metric_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of ``<folder>/<run>/<name>.csv``. The digits in ``<run>`` form ``run_id``."""
    lines_df = with_position(
        _read_lines(spark, f"{folder}/*/*.csv"), _LINE_ORDER, ["file_path"]
    )
    run_folder = F.split_part("file_path", F.lit("/"), F.lit(-2))
    return lines_df.select(
        F.col("read_order").alias("line_id"),
        F.regexp_replace(run_folder, "[^0-9]", "").cast("bigint").alias("run_id"),
        "file_name",
        F.col("position").cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.text(path).select("value", "_metadata.*")
    return lines_df.withColumn("read_order", F.monotonically_increasing_id())
