"""Weighted mixing of data sources, with a cap on the number of epochs per source.

Uses only built-in Spark functions. Texts are read to count their words and are never grouped: the
sampling plan has one row per source, from which each document's copy count is derived.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebars.llm.expressions import WORD_PATTERN
from tradebars.llm.frames import (
    text_digest,
    skew_safe_join,
    quoted_col,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)

SLOT_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Sampling settings for a data mix.

    Args:
        budget: Target size of the mix, as a multiple of the total size of all documents.
        max_epochs: Maximum number of passes over any one source.
        seed: Determines which documents are sampled for a source's final, partial epoch.
    """

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("budget and max_epochs must not be negative")


def allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each row the mix includes.

    ``weights`` has ``source`` and ``weight`` columns. The budget is split across sources by weight.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed until
    no source exceeds its cap. Each document is included once per full epoch of its source. The
    remainder is filled with whole documents in a seeded order, so a source misses its target by at
    most half a document.

    Returns each row's id, ``size`` in words, its source's ``source_size`` and ``target``,
    ``copies``, and ``taken``, the total words in those copies. Other columns are ignored. Null is
    treated as a regular source. A source without a positive weight is not sampled, multiple weights
    for a source are summed, and if every source is capped, the mix is smaller than the budget. A
    text with no words has size 0 and gets no copies. Rows with the same id and text each count and
    are sampled together, as one larger document. A null or NaN weight counts as 0.
    """
    doc_sizes = _compute_document_sizes(documents, config, id_col, text_col, source_col)
    with_plan = skew_safe_join(
        doc_sizes,
        _build_sampling_plan(doc_sizes, weights, config),
        "origin",
        F.col("draw"),
    )
    copies = _copy_count(F.col("size") > 0)
    return with_plan.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate each row according to ``allocate_copies``.

    Copies are numbered from 0 in ``epoch``, which replaces any input column of that name.
    """
    plan = _build_sampling_plan(
        _compute_document_sizes(documents, config, id_col, text_col, source_col),
        weights,
        config,
    )
    rows = pack_row(
        documents,
        origin=_source_key(quoted_col(source_col)),
        draw=_sampling_hash(config, id_col, text_col),
        worded=text_or_empty(text_col).rlike(WORD_PATTERN),
    )
    with_plan = skew_safe_join(rows, plan, "origin", F.col("draw"))
    repeats = F.array_repeat(F.lit(0), _copy_count(F.col("worded")).cast("int"))
    return unpack_row(
        with_plan.select("row", F.posexplode(repeats)), {"epoch": F.col("pos")}
    )


def _source_key(source: Column) -> Column:
    """Return a fixed-length, null-safe join key for a source."""
    return text_digest(
        F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
    )


def _sampling_hash(config: MixConfig, id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.lit(config.seed), quoted_col(id_col), text_or_empty(text_col))


def _copy_count(worded: Column) -> Column:
    extra_copy = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast(
        "long"
    )
    return F.when(worded, F.col("epochs") + extra_copy).otherwise(0)


def _compute_document_sizes(
    documents: DataFrame, config: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    doc_sizes = documents.select(
        quoted_col(id_col).alias("id"),
        _source_key(quoted_col(source_col)).alias("origin"),
        _sampling_hash(config, id_col, text_col).alias("draw"),
        F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
    )
    return materialize(doc_sizes)


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's size, ``target``, full ``epochs`` and partial-epoch cutoff ``last_draw``."""
    source_weights = weights.groupBy(_source_key(F.col("source")).alias("origin")).agg(
        F.sum(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))).alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    size = F.col("source_size")
    target = _water_fill_targets(sources, config)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    targets = sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": target - epochs * size}
    )
    return materialize(
        targets.join(_find_sampling_cutoffs(doc_sizes, targets), "origin", "left")
    )


def _water_fill_targets(sources: DataFrame, config: MixConfig) -> Column:
    """Compute source targets by water-filling, iterating until no further source hits its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level > cap
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            # Decimal sums are order-independent, so reruns give bit-identical results.
            F.sum(F.when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return F.least(cap, weight * level)
        remaining_budget = config.budget * total_size - config.max_epochs * capped_size
        level = max(level, remaining_budget / float(uncapped_weight))
        prev_num_capped = num_capped


def _find_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the sampling hash at which each source's cumulative size is closest to its remainder.

    A window partitioned by source would send all of its documents to one task. Instead, sizes are
    pre-aggregated into hash-range buckets, and only the bucket containing the cutoff is sorted.
    """
    bucket = F.shiftright("draw", 64 - SLOT_BITS)
    bucket_key = F.struct("origin", bucket.alias("slot")).alias("cell")
    bucket_sizes = (
        doc_sizes.groupBy(bucket_key)
        .agg(F.sum("size").alias("size"))
        .select("*", "cell.origin")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy("cell.slot")
    ) - F.col("size")
    cutoff_buckets = materialize(
        bucket_sizes.join(targets.select("origin", "remainder"), "origin")
        .withColumn("wanted", F.col("remainder") - preceding_size)
        .filter("wanted > 0 AND wanted <= size")
        .select("cell", "wanted")
    )
    bucket_docs = skew_safe_join(
        doc_sizes.select(bucket_key, "draw", "size"),
        cutoff_buckets,
        "cell",
        F.col("draw"),
    )
    sizes_by_hash = bucket_docs.groupBy("cell.origin", "wanted", "draw").agg(
        F.sum("size").alias("size")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("origin").orderBy("draw"))
    cutoff_rows = sizes_by_hash.withColumn(
        "excess", cumulative_size - F.col("wanted")
    ).filter("excess >= 0 AND excess < size")
    exclude_last = (2 * F.col("excess") > F.col("size")).cast("long")
    return cutoff_rows.select(
        "origin", F.try_subtract("draw", exclude_last).alias("last_draw")
    )
