"""Join optimizations: Bloom filters for large tables, broadcast control and salting for skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in a Bloom filter, regardless of key count: 16 MB with their
# indexes. The false positive rate is about 1 in 140 for 4 million keys and 1 in 7 for 16 million.
FILTER_WORDS = 2**20
_BITS_PER_KEY = 3

# When the key count is known, the filter is sized for a false positive rate of 1 in 140 or less.
_KEYS_PER_WORD = 4
_FEWEST_WORDS = 2**12

# Batches of up to this many rows may be broadcast, which saves several stages.
SMALL_BATCH = 20_000

# Target number of rows per salt bucket when splitting a skewed key.
LANE_ROWS = 2048

RowFilter = Callable[[DataFrame], DataFrame]


def build_bloom_filter(
    keys_df: DataFrame, key: Sequence[str], count: int | None = None
) -> RowFilter:
    """Return a transform that keeps rows whose ``key`` is in ``keys_df``, plus false positives.

    The Bloom filter can be broadcast even when the key set itself is too large. Applying it before
    an exact join avoids shuffling a large table's unmatched rows. Given the row ``count`` of
    ``keys_df``, it packs several keys into each word, so less data passes through the driver.
    """

    def hash_expr(seed: int, num_buckets: int) -> str:
        return f"pmod(xxhash64({seed}, {', '.join(key)}), {num_buckets})"

    num_words = (
        FILTER_WORDS if count is None else max(count // _KEYS_PER_WORD, _FEWEST_WORDS)
    )
    word_index = hash_expr(0, min(num_words, FILTER_WORDS))
    bit_masks = [
        f"shiftleft(1L, int({hash_expr(seed + 1, 64)}))"
        for seed in range(_BITS_PER_KEY)
    ]
    filter_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({' | '.join(bit_masks)}) AS _bits")
    )
    might_contain = F.expr(
        " AND ".join(
            [f"{word_index} = _word", *[f"_bits & {mask} != 0" for mask in bit_masks]]
        )
    )
    return lambda df: df.join(F.broadcast(filter_df), might_contain, "left_semi")


def shuffled(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that this side is not broadcast."""
    return df.hint("merge")


def disable_broadcast_if_large(df: DataFrame, count: int | None) -> DataFrame:
    """Prevent broadcasting a join side that grows with the batch, if the batch ``count`` is large.

    Broadcasts pass through the driver. A stream runs dozens of joins per batch, so sides that each
    stay under Spark's broadcast threshold still add up to several copies of the whole input there.
    """
    return shuffled(df) if count is not None and count > SMALL_BATCH else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, salting each key to spread it across the shuffle partitions.

    The salt is a hash of the unique column ``id_col``, so it is deterministic across task retries.
    Lookup rows are replicated only for the salts their key uses, so rare keys cost nothing extra.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(id_col), F.lit(num_salts)))
    replicated = salted.select(*key, "_salt").distinct().join(lookup_df, list(key))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def with_salt(df: DataFrame, key: Sequence[str], id_col: str) -> DataFrame:
    """Add a ``_lane`` salt that splits each key into buckets of up to about ``LANE_ROWS`` rows."""
    salt = F.pmod(F.xxhash64(id_col), "_lanes")
    return _with_salt_count(df, df, key).withColumn("_lane", salt).drop("_lanes")


def lane_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    id_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup_df`` to ``df``, replicating each lookup row once per salt bucket of its key.

    The lookup side is never broadcast, because the optimizer's size estimate accounts for neither
    the replication nor array lengths.
    """
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    replicated = shuffled(
        _with_salt_count(lookup_df, df, key).withColumn("_lane", all_salts)
    )
    return (
        with_salt(df, key, id_col)
        .join(replicated, [*key, "_lane"], how)
        .drop("_lane", "_lanes")
    )


def _with_salt_count(
    df: DataFrame, skewed_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``_lanes``, each key's salt count in ``skewed_df``. Only hot keys are broadcast."""
    salt_counts = skewed_df.groupBy(*key).agg(
        F.ceil(F.count("*") / LANE_ROWS).alias("_lanes")
    )
    hot_keys = F.broadcast(salt_counts.filter("_lanes > 1"))
    return df.join(hot_keys, list(key), "left").fillna({"_lanes": 1})
