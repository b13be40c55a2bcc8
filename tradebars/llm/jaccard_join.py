"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Identical texts are deduplicated into one *node*, so exact duplicates add no comparisons.
2. Nodes that match in a MinHash LSH band are candidates. A large bucket is split into blocks,
   and each pair of blocks forms a *tile* that can be processed by a separate task.
3. Within a tile, a candidate pair's signatures are compared incrementally. The pair is pruned once
   the posterior probability of reaching the threshold is below the tolerance (BayesLSH-Lite,
   Satuluri and Parthasarathy, 2012). Each pair is evaluated once, in its first matching band.
4. The texts of the remaining candidates are fetched and verified with exact Jaccard similarity.

Pairs are never materialized as rows. A tile emits one row per member, with its candidates encoded
as a bitset, and verification emits each member's link count and one edge to preserve connectivity.
Bucket sizes are not capped. Counting links requires every tile; computing only the clusters skips
tiles whose members are already known to be connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.llm import arrays, minhash
from tradebars.llm.components import connected_components
from tradebars.llm.frames import (
    text_digest,
    skew_safe_join,
    quoted_col,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tradebars.llm.minhash import SimilarityConfig
from tradebars.llm.texts import map_text_blocks, extract_byte_ranges, to_text_buffer

SHINGLES_PER_BLOCK = 250_000
MEMBERS_PER_BATCH = 1024
PAIRS_PER_SLICE = 20_000

SURVIVORS = "tile long, cluster long, slot long, node long, partners binary"


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``class_id`` and ``n_links`` of every row. Other columns are ignored.

    Two rows are linked if their texts meet the similarity threshold; words are split on ASCII
    whitespace and compared exactly. ``n_links`` counts a row's links, including exact duplicates.
    A cluster is a connected component of linked rows, and ``class_id`` is its minimum id. There are
    no false positives, and with the defaults a pair exactly at the threshold is missed with
    probability below 1e-8. ``block_texts`` limits the tile size and does not affect the result.

    A null text or one with no words matches nothing: it has no links and its own id as ``class_id``.
    Repeated rows count as exact duplicates. Rows with null or duplicate ids are linked by text as
    usual, and a cluster whose ids are all null has a null ``class_id``.
    """
    search = _Search.of(documents, similarity, id_col, text_col)
    links = search.links(
        search.buckets(block_texts).withColumn("leading", F.col("blocks"))
    )
    clusters = _summarize_clusters(search.nodes, links, _find_components(links))
    joined = skew_safe_join(search.members, clusters, "digest", F.col("id"), "left")
    return joined.select(
        F.col("id").alias(id_col),
        F.nvl2("n_links", "class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def deduplicate_by_similarity(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the minimum-id row of each cluster from ``cluster_near_duplicates``, unchanged.

    If several rows in a cluster share that id, exactly one is kept, chosen deterministically. Rows
    without links are always kept.

    The clusters are the same, but a large group of near-duplicates takes only linear work. Each
    bucket is first compared against one of its blocks, which connects such a group. Only members
    still outside the bucket's largest cluster are then compared against all the others.
    """
    search = _Search.of(documents, similarity, id_col, text_col)
    buckets = search.buckets(block_texts)
    links = search.links(buckets.withColumn("leading", F.lit(1)))
    components = _find_components(links)
    if not (unresolved_buckets := _select_probe_members(buckets, components)).isEmpty():
        if not (extra_links := search.links(unresolved_buckets)).isEmpty():
            links = links.union(extra_links)
            components = _find_components(links)
    clusters = materialize(
        _summarize_clusters(search.nodes, links, components).drop("n_links")
    )
    rows = pack_row(
        documents, id=quoted_col(id_col), digest=text_digest(text_or_empty(text_col))
    )
    return unpack_row(_select_representatives(rows, search.members, clusters))


@dataclass(frozen=True)
class _Search:
    """A corpus with MinHash signatures, prepared for similarity search.

    ``rows`` has ``id``, ``digest`` and ``text``; ``members`` has only ``id`` and ``digest``.
    ``nodes`` has one row per distinct text that contains at least one word.
    """

    similarity: SimilarityConfig
    rows: DataFrame
    members: DataFrame
    nodes: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
    ) -> "_Search":
        @F.arrow_udf("size long, signature binary")
        def sketch_udf(column: pa.Array) -> pa.Array:
            return map_text_blocks(
                partial(minhash.sketch, similarity=similarity), column
            )

        text = text_or_empty(text_col)
        rows = df.select(quoted_col(id_col), text_digest(text), text).toDF(
            "id", "digest", "text"
        )
        sketched = rows.withColumn("sketch", sketch_udf("text"))
        members = materialize(sketched.select("id", "digest", "sketch.*"))
        distinct_texts = (
            members.filter("size > 0")
            .groupBy("digest", "size", "signature")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        )
        nodes = materialize(
            distinct_texts.withColumn("node", F.monotonically_increasing_id())
        )
        return cls(similarity, rows, members.select("id", "digest"), nodes)

    def buckets(self, block_texts: int) -> DataFrame:
        """Return the nodes of each multi-node LSH bucket, assigned to a ``block`` out of ``blocks``."""
        band_bytes = minhash.SIGNATURE_VALUE_BYTES * self.similarity.band_values
        bucket_keys = [
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self.similarity.bands)
        ]
        banded = self.nodes.select(
            "*", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
        )
        n = F.count("*")
        blocks = F.least(
            n, F.ceil(F.greatest(n / block_texts, F.sum("size") / SHINGLES_PER_BLOCK))
        )
        bucket_sizes = banded.groupBy("bucket").agg(
            n.alias("n"), blocks.alias("blocks")
        )
        candidate_buckets = materialize(bucket_sizes.filter("n > 1").drop("n"))
        bucketed = skew_safe_join(
            banded.select("bucket", "band", "node"),
            candidate_buckets,
            "bucket",
            F.col("node"),
        )
        return bucketed.withColumn("block", _assign_block(F.col("blocks")))

    def links(self, buckets: DataFrame) -> DataFrame:
        """Return the links with an endpoint in the first ``leading`` blocks of their bucket."""
        tiles = _tiles(buckets.join(self.nodes.select("node", "signature"), "node"))
        partitioned = tiles.repartition("tile").sortWithinPartitions("tile", "side")
        candidates = materialize(
            partitioned.mapInArrow(
                partial(_prune_candidates, similarity=self.similarity), SURVIVORS
            )
        )
        return materialize(
            _verify_candidates(candidates, self.nodes, self.rows, self.similarity)
        )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _select_probe_members(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Reassign blocks in the multi-block buckets that still span several components.

    Nodes outside a bucket's largest component are placed in its ``leading`` blocks.
    """
    large_buckets = buckets.filter("blocks > 1").join(components, "node", "left")
    labelled = materialize(
        large_buckets.withColumn("component", F.coalesce("component", "node"))
    )
    bucket_stats = (
        labelled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            (1 - F.max("count") / F.sum("count")).alias("outside"),
        )
    )
    blocks = F.col("blocks")
    leading = F.ceil(F.col("blocks") * F.col("outside"))
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, leading + _assign_block(blocks)).otherwise(
        _assign_block(leading)
    )
    unresolved = skew_safe_join(
        labelled,
        materialize(bucket_stats.filter("outside > 0")),
        "bucket",
        F.col("node"),
    )
    return unresolved.withColumns(
        {"leading": leading, "block": block, "blocks": leading + blocks}
    )


def _tiles(buckets: DataFrame) -> DataFrame:
    """Return one row per tile member. ``side`` is 0 or 1 across two blocks, and 2 within a block."""
    block = F.col("block")
    other_block = F.col("other")
    leading = F.col("leading")
    num_tiles = F.when(block < leading, F.col("blocks")).otherwise(leading)
    return buckets.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).select(
        F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.when(block == other_block, 2)
        .otherwise((block > other_block).cast("int"))
        .alias("side"),
        "band",
        "node",
        "signature",
    )


def _prune_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for members in arrays.rebatch_by_group(batches, "tile", MEMBERS_PER_BATCH):
        signatures = (
            to_text_buffer(members["signature"])
            .data.view(np.uint16)
            .reshape(len(members), -1)
        )
        band = members["band"].to_numpy()
        retained_pairs = [np.empty((2, 0), np.int64)]
        for left, right in _generate_candidate_pairs(
            members["tile"].to_numpy(), members["side"].to_numpy()
        ):
            first_band = minhash.first_shared_band(
                signatures[left], signatures[right], similarity.band_values
            )
            pairs = np.stack((left, right))[:, first_band == band[left]]
            retained_pairs.append(
                pairs[:, minhash.filter_by_signature(signatures, *pairs, similarity)]
            )
        yield _cluster_pairs(members, *np.concatenate(retained_pairs, axis=1))


def _generate_candidate_pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare in each tile, in chunks. Rows pair only with later rows."""
    rows = np.arange(len(tile))
    is_tile_start = arrays.run_start_mask(tile)
    tile_index = np.cumsum(is_tile_start) - 1
    tile_end = np.append(np.flatnonzero(is_tile_start)[1:], len(tile))[tile_index]
    right_counts = np.bincount(tile_index[side == 1], minlength=len(tile))[tile_index]
    pair_counts = np.select([side == 0, side == 2], [right_counts, tile_end - rows - 1])
    for chunk in arrays.slice_by_weight(pair_counts, PAIRS_PER_SLICE):
        left, offset = arrays.expand_ranges(pair_counts[chunk])
        if len(left):
            yield rows[chunk][left], tile_end[chunk][left] - 1 - offset


def _cluster_pairs(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Group candidate pairs into connected clusters, with a bitset of partner slots for each row."""
    root = arrays.find_component_roots(len(members), left, right)
    cluster_sizes = np.bincount(root)[root]
    rows = np.flatnonzero(cluster_sizes > 1)
    rows = rows[np.argsort(root[rows], kind="stable")]
    byte_offsets = arrays.counts_to_offsets((cluster_sizes[rows] + 7) // 8)
    slot, bit_offsets = np.zeros((2, len(members)), np.int64)
    slot[rows] = np.arange(len(rows)) - arrays.run_start_indices(
        arrays.run_start_mask(root[rows])
    )
    bit_offsets[rows] = 8 * byte_offsets[:-1]
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[bit_offsets[left] + slot[right]] = True
    return pa.record_batch(
        {
            "tile": members["tile"].take(rows),
            "cluster": members["node"].take(root[rows]),
            "slot": slot[rows],
            "node": members["node"].take(rows),
            "partners": extract_byte_ranges(
                np.packbits(bits), byte_offsets[:-1], byte_offsets[1:]
            ),
        }
    )


def _verify_candidates(
    candidates: DataFrame,
    nodes: DataFrame,
    rows: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the count of verified ``links`` and the component ``root`` per cluster and node."""

    def verify_cluster(cluster: pa.Table) -> pa.Table:
        (cluster,) = cluster.sort_by("slot").combine_chunks().to_batches()
        n, node = len(cluster), cluster["node"].to_numpy()
        candidate_mask = np.unpackbits(
            to_text_buffer(cluster["partners"]).data.reshape(n, -1), axis=1, count=n
        )
        jaccard = minhash.exact_jaccard(
            to_text_buffer(cluster["text"]), similarity.shingle_words
        )
        adjacency = (candidate_mask == 1) & (jaccard >= similarity.threshold)
        link_counts = (adjacency | adjacency.T) @ cluster["copies"].to_numpy()
        root = node[arrays.find_component_roots(n, *np.nonzero(adjacency))]
        return pa.table({"node": node, "root": root, "links": link_counts}).filter(
            link_counts > 0
        )

    candidate_nodes = nodes.join(candidates.select("node").distinct(), "node")
    candidate_nodes = materialize(
        candidate_nodes.select("digest", "first_id", "node", "copies")
    )
    texts = skew_safe_join(rows, candidate_nodes, "digest", F.col("id")).filter(
        "id <=> first_id"
    )
    texts = texts.select("node", "copies", "text").dropDuplicates(["node"])
    clusters = candidates.join(texts, "node").groupBy("tile", "cluster")
    return clusters.applyInArrow(verify_cluster, "node long, root long, links long")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.select("node", "root").toDF("a", "b"))


def _summarize_clusters(
    nodes: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``digest``, ``n_links``, ``class_id`` and ``leads`` for each text with links.

    ``leads`` is true for the representative text of each cluster.
    """
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    linked_nodes = nodes.join(link_counts, "node", "left").select(
        "digest",
        "first_id",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    linked_nodes = materialize(linked_nodes.filter("n_links > 0"))
    representatives = linked_nodes.groupBy("component").agg(
        F.min(_representative_sort_key()).alias("leader")
    )
    return skew_safe_join(
        linked_nodes, representatives, "component", F.col("digest")
    ).select(
        "digest",
        "n_links",
        F.col("leader.first_id").alias("class_id"),
        (F.col("leader.digest") == F.col("digest")).alias("leads"),
    )


def _select_representatives(
    rows: DataFrame, members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the packed ``row`` of every unclustered row and of each cluster's representative.

    A single join resolves nearly all rows. Ties for representative are detected on the narrow
    ``members`` DataFrame, so the texts are read again only if there is a tie to break.
    """
    is_representative = F.expr("leads AND id <=> class_id")
    salt = F.col("id")
    representatives = skew_safe_join(
        members, clusters.filter("leads"), "digest", salt
    ).filter(is_representative)
    ties = materialize(
        representatives.groupBy(*clusters.columns).count().filter("count > 1")
    )
    with_tie_counts = clusters.join(ties.select("digest", "count"), "digest", "left")
    untied = with_tie_counts.selectExpr(
        "digest", "class_id", "leads AND count IS NULL AS leads"
    )
    flagged = skew_safe_join(rows, untied, "digest", salt, "left")
    deduplicated = flagged.filter(F.col("leads").isNull() | is_representative).select(
        "row"
    )
    if ties.isEmpty():
        return deduplicated
    tied_groups = (
        skew_safe_join(rows, ties, "digest", salt)
        .filter(is_representative)
        .groupBy("digest")
    )
    selected_row = F.min_by("row", text_digest(F.col("row").cast("string")))
    return deduplicated.union(tied_groups.agg(selected_row.alias("row")).select("row"))


def _representative_sort_key() -> Column:
    return F.struct(F.col("first_id").isNull().alias("nameless"), "first_id", "digest")
