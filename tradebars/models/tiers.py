"""Cluster symbols into monitoring tiers by trading activity, trade size and price range."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.scratch import pin
from tradebars.sources.revisions import Export

FEATURES = ("activity", "size", "spread")
TIERS = 4

SCALING_SCHEMA = "feature string, mean double, deviation double"
CENTRES_SCHEMA = "cluster int, activity double, size double, spread double"

_TASKS = 4
_MAX_ITERATIONS = 300
_SEEDS = range(10)
# Round the scaling statistics so results do not depend on task completion order.
_PLACES = 12


def build_symbol_features(facts: DataFrame) -> DataFrame:
    """Compute each symbol's log trade count, log mean trade size and mean relative bar range."""
    trade_count = F.sum("trade_count")
    relative_range = F.try_divide(F.col("max_price") - F.col("min_price"), "max_price")
    return facts.groupBy("symbol").agg(
        F.log1p(trade_count).alias("activity"),
        F.log1p(F.zeroifnull(F.try_divide(F.sum("total_volume"), trade_count))).alias(
            "size"
        ),
        F.avg(F.coalesce(relative_range, F.lit(0)).cast("decimal(24,15)"))
        .cast("double")
        .alias("spread"),
    )


def cluster_symbols(
    facts: DataFrame, model_dir: str, num_tiers: int = TIERS
) -> DataFrame:
    """Run k-means on the standardized features and assign each symbol a ``cluster``.

    Clusters are numbered from least to most active. The scaling statistics and centroids are saved
    under ``model_dir``.
    """
    spark = facts.sparkSession
    features_df = pin(build_symbol_features(facts))
    stats_df = features_df.agg(
        F.count_distinct(*FEATURES),
        *[
            F.array(F.round(F.avg(c), _PLACES), F.round(F.stddev_pop(c), _PLACES))
            for c in FEATURES
        ],
    )
    num_distinct, *moments = stats_df.first()
    scaling_stats = [
        (name, mean, stddev) for name, (mean, stddev) in zip(FEATURES, moments)
    ]

    if num_distinct < 2:
        centroids = [[0.0] * len(FEATURES)] * num_distinct
        clustered_df = features_df.withColumn("cluster", F.lit(0))
    else:
        scaled_cols = [
            (F.col(c) - mean) / stddev if stddev else F.lit(0.0)
            for c, mean, stddev in scaling_stats
        ]
        # Initial centroids are sampled per partition, so partitioning and row order must be stable.
        training_df = (
            features_df.repartition(_TASKS, "symbol")
            .sortWithinPartitions("symbol")
            .withColumn("features", array_to_vector(F.array(*scaled_cols)))
        )
        model = _fit_kmeans(training_df, min(num_tiers, num_distinct))
        unsorted_centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        centroids = sorted(unsorted_centroids)
        tier = F.get(
            F.lit([centroids.index(centroid) for centroid in unsorted_centroids]),
            F.col("prediction"),
        )
        clustered_df = model.transform(training_df).select(
            *features_df.columns, tier.alias("cluster")
        )

    centroid_rows = [
        (cluster_id, *centroid) for cluster_id, centroid in enumerate(centroids)
    ]
    Export(spark, f"{model_dir}/scaling").write(
        spark.createDataFrame(scaling_stats, SCALING_SCHEMA)
    )
    Export(spark, f"{model_dir}/centres").write(
        spark.createDataFrame(centroid_rows, CENTRES_SCHEMA)
    )
    return clustered_df


def _fit_kmeans(training_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a different seed in the rare case of an empty cluster."""
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS).fit(
            training_df
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"each of {len(_SEEDS)} seeds left one of {num_clusters} clusters empty"
    )
