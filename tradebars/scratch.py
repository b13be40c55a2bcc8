"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder, which goes
    when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tradebars-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tradebars/{purpose}-{uuid.uuid4().hex}"
    )


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and
    gives the optimizer accurate size statistics for choosing between broadcast and shuffle joins.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "pinned")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
