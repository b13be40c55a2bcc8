"""DataFrame helpers shared by the text operators.

Operators pack the input columns into a single struct, ``row``, during processing. This prevents
name collisions between input columns and intermediate columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.operators.lookup import build_bloom_filter
from tradebars.scratch import pin

BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 100_000

STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker hold a few copies of each batch of texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return a 16-byte truncated SHA-256 digest, used to compare texts for equality."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into the ``row`` struct and add the given intermediate columns."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unpack_row(rows: DataFrame, results: dict[str, Column] | None = None) -> DataFrame:
    """Restore the input columns and append ``results``, replacing any column of the same name."""
    results = results or {}
    # Evaluate results first, or they could resolve an intermediate column name to an input column.
    rows = rows.select(
        "row", *(c.alias(f"result_{i}") for i, c in enumerate(results.values()))
    )
    columns = {
        n.lower(): F.col("row")[n].alias(n) for n in rows.schema["row"].dataType.names
    }
    columns.update(
        {n.lower(): F.col(f"result_{i}").alias(n) for i, n in enumerate(results)}
    )
    return rows.select(*columns.values())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch directory and let Spark clean up their shuffle files.

    Later steps read from the written table, even after an executor is lost. A multi-step job then
    needs only enough disk space for its largest step rather than for all steps combined.
    """
    conf = rows.sparkSession.conf
    original_settings = {name: conf.get(name) for name in STEP_SETTINGS}
    try:
        for name, value in STEP_SETTINGS.items():
            conf.set(name, value)
        return pin(rows)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_safe_join(
    rows: DataFrame, table: DataFrame, key: str, spread: Column, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be arbitrarily skewed on ``key``, to a table of narrow rows.

    The table is counted, and broadcast if it has at most ``BROADCAST_ROWS`` rows. Otherwise both
    sides are shuffled, and each hot key is salted in proportion to its row count. ``spread`` is
    hashed to choose the salt and must vary among rows with the same key. For inner and semi joins,
    a bounded-size Bloom filter removes most unmatched rows before the shuffle.
    """
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), key, how)
    # Equal values of different types hash differently, so the Bloom filter would drop matches.
    if (
        how in ("inner", "left_semi")
        and dict(rows.dtypes)[key] == dict(table.dtypes)[key]
    ):
        rows = rows.transform(build_bloom_filter(table, [key]))
    return salted_join(rows, table, key, spread, how)


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread: Column, how: str = "inner"
) -> DataFrame:
    """Shuffle join, salting hot keys so a task gets at most about ``ROWS_PER_SALT`` rows per key."""
    salt_counts = rows.groupBy(key).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("salts")
    )
    hot_keys = (
        salt_counts.filter("salts > 1").orderBy(F.desc("salts"), key).limit(10_000)
    )
    hot_keys_broadcast = F.broadcast(materialize(hot_keys))
    num_salts = F.coalesce("salts", F.lit(1))
    left = rows.join(hot_keys_broadcast, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread), num_salts)
    )
    right = table.join(hot_keys_broadcast, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left.drop("salts").join(right.drop("salts"), [key, "salt"], how).drop("salt")
