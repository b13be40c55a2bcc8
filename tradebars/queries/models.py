"""Queries that train models on warehouse data and save them to the scratch folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradebars.models import anomalies, capacity, tiers, volume
from tradebars.operators.jobs import normalize_attempts
from tradebars.schemas import FACT_MARKET_1M, FEED_BAR, JOB_ATTEMPT, RAW_TRADE
from tradebars.scratch import scratch_folder
from tradebars.sources.inputs import Inputs
from tradebars.sources.revisions import Export

FORECAST_FROM = datetime(2025, 12, 29)


def job_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of job duration on the number of trades in the job's bucket."""
    inputs = Inputs(spark, folder)
    attempts = normalize_attempts(inputs.read(JOB_ATTEMPT))
    model_df = capacity.fit_duration_model(
        capacity.get_attempts_with_size(attempts, inputs.read(RAW_TRADE))
    )
    return Export(spark, scratch_folder(spark, "duration-model")).publish(model_df)


def volume_forecast(
    spark: SparkSession, folder: str, split: datetime = FORECAST_FROM
) -> DataFrame:
    """Train on the facts before ``split`` and forecast log volume for the remaining facts."""
    facts = Inputs(spark, folder).timed_facts()
    return volume.train_and_forecast(
        facts, split, scratch_folder(spark, "volume-model")
    )


def symbol_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster symbols into monitoring tiers."""
    facts = Inputs(spark, folder).read(FACT_MARKET_1M)
    return tiers.cluster_symbols(facts, scratch_folder(spark, "tier-model"))


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each bar's price change, range and volume against its symbol's baseline."""
    facts = Inputs(spark, folder).timed_facts()
    return anomalies.fit_and_score(facts, scratch_folder(spark, "anomaly-model"))


def feed_bar_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Score unscreened feed bars so that anomalous ones can be excluded from the fact table."""
    inputs = Inputs(spark, folder)
    model_path = scratch_folder(spark, "anomaly-model")
    return anomalies.score_feed(inputs.read(FEED_BAR), inputs.timed_facts(), model_path)
