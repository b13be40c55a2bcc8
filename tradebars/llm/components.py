"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.llm.frames import skew_safe_join, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` with a neighbour in the edge list ``a``, ``b``.

    A component is labelled with one of its nodes. Each iteration relabels every node with the
    minimum-hash node among itself and its neighbours, then merges nodes that share a label.
    Reseeding the hash each time contracts chains as fast as clusters, so the iteration count is
    logarithmic in the size of the largest component
    (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration is materialized.
    """
    label_maps = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        endpoints = F.array("a", "b")
        neighbours = edges.select(
            F.explode(endpoints).alias("node"), F.explode(endpoints).alias("near")
        )
        rank = F.xxhash64("near", F.lit(len(label_maps)))
        label_map = materialize(
            neighbours.groupBy("node").agg(F.min_by("near", rank).alias("component"))
        )
        label_maps.append(label_map)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", label_map), "b", label_map)
        )

    labels = label_maps.pop() if label_maps else edges.toDF("node", "component")
    while label_maps:
        labels = materialize(_relabel_nodes(label_maps.pop(), "component", labels))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter("a < b").distinct())


def _relabel_nodes(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        df, label_map.toDF(column, "renamed"), column, F.struct(*df.columns), "left"
    )
    return joined.withColumn(column, F.coalesce("renamed", column)).select(*df.columns)
