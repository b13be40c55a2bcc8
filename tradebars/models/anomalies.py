"""Detect feed errors by scoring each bar against its symbol's baseline profile.

A profile holds the median and spread of three signals. Both are quantile-based, so outliers do not
inflate the baseline and mask the anomalies being detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebars.functions.times import truncate_to_day
from tradebars.scratch import pin
from tradebars.sources.revisions import Export

# Minimum spread for each signal. The floor prevents a symbol with a nearly constant price from
# being flagged on a one-tick move.
MIN_SPREADS = {"move": 0.002, "range": 0.002, "volume": 0.5}

# Number of bars on each side that a close is compared with, including across day boundaries.
NEIGHBOURS = 4

# A bar is flagged as suspect when a signal is at least this many spreads from its median.
ANOMALY_THRESHOLD = 6.0

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_SKETCH_ACCURACY = 2000


def compute_signals(facts: DataFrame) -> DataFrame:
    """Compute the log-scale ``move``, ``range`` and ``volume`` signals for each bar.

    ``move`` compares the close with a centered rolling median that includes the bar itself. The
    median is robust to one or two outliers, so adjacent bars are not flagged, and it follows
    permanent shifts in the price level.
    """
    sorted_closes = F.sort_array(F.array_compact("closes"))
    median_close = F.get(sorted_closes, F.shiftright(F.size(sorted_closes), 1))
    return _with_nearby_closes(facts).select(
        "id",
        "symbol",
        "ts",
        _log_ratio(F.col("close_price"), median_close).alias("move"),
        _log_ratio(F.col("max_price"), F.col("min_price")).alias("range"),
        F.log1p("total_volume").alias("volume"),
    )


def fit_profiles(bar_signals: DataFrame) -> DataFrame:
    """Compute the median and spread of each signal per symbol."""
    agg_exprs = []
    for name, min_spread in MIN_SPREADS.items():
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75], _SKETCH_ACCURACY)
        spread = F.greatest(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(min_spread)
        )
        agg_exprs += [
            quartiles[1].alias(f"{name}_median"),
            spread.alias(f"{name}_spread"),
        ]
    return bar_signals.groupBy("symbol").agg(*agg_exprs)


def score(bar_signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each bar's robust z-score for every signal.

    ``score`` is the largest absolute z-score, and ``signal`` names the signal that produced it.
    """
    z_scores = {
        name: (F.col(name) - F.col(f"{name}_median")) / F.col(f"{name}_spread")
        for name in MIN_SPREADS
    }
    top_signal = F.greatest(
        *[
            F.struct(F.abs(z_score).alias("score"), F.lit(name).alias("signal"))
            for name, z_score in z_scores.items()
        ]
    )
    return bar_signals.join(profiles, "symbol").select(
        "id",
        "symbol",
        "ts",
        *[z_score.alias(f"{name}_score") for name, z_score in z_scores.items()],
        top_signal["score"].alias("score"),
        top_signal["signal"].alias("signal"),
        (top_signal["score"] >= ANOMALY_THRESHOLD).alias("suspect"),
    )


def fit_and_score(facts: DataFrame, model_dir: str) -> DataFrame:
    """Fit profiles on ``facts``, save them, and score the same facts."""
    bar_signals = pin(compute_signals(facts))
    profiles = Export(facts.sparkSession, model_dir).publish(fit_profiles(bar_signals))
    return score(bar_signals, profiles)


def score_feed(feed: DataFrame, facts: DataFrame, model_dir: str) -> DataFrame:
    """Score a feed's bars before they are stored.

    Profiles are fitted on the facts and the feed combined, so new symbols also get a profile.
    """
    incoming_df = feed.withColumns({"id": F.col("bar_id"), "symbol": F.upper("symbol")})
    existing_df = facts.join(incoming_df, ["symbol", "ts"], "left_anti")
    scored_df = fit_and_score(
        existing_df.unionByName(incoming_df, allowMissingColumns=True), model_dir
    )
    feed_scores = scored_df.join(incoming_df, ["symbol", "ts"], "left_semi").select(
        *scored_df.columns
    )
    return feed_scores.withColumnRenamed("id", "bar_id")


def _with_nearby_closes(facts: DataFrame) -> DataFrame:
    """Add ``closes``, an array of the close prices of each bar and its available neighbours.

    The window is partitioned by symbol and day rather than spanning a symbol's full history. A
    second pass over only the bars near day boundaries fills in their missing neighbours.
    """

    def collect_closes(*partition_cols: Column | str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("ts")
        offsets = range(-NEIGHBOURS, NEIGHBOURS + 1)
        return F.array(
            *[F.lag("close_price", offset).over(window) for offset in offsets]
        )

    intraday_df = facts.withColumn(
        "closes", collect_closes("symbol", truncate_to_day("ts"))
    )
    is_boundary = F.exists("closes", lambda close: close.isNull())
    boundary_df = intraday_df.filter(is_boundary).withColumn(
        "across", collect_closes("symbol")
    )
    filled_closes = F.zip_with(
        "closes", "across", lambda same_day, cross_day: F.coalesce(same_day, cross_day)
    )
    return intraday_df.filter(~is_boundary).unionByName(
        boundary_df.withColumn("closes", filled_closes).drop("across")
    )


def _log_ratio(price: Column, base_price: Column) -> Column:
    """Return the log price ratio, adding one tick to both prices so 0 does not produce null."""
    tick = 0.0001
    return F.log((price.cast("double") + tick) / (base_price.cast("double") + tick))
