"""Tests that validate models and approximations against held-out data and exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.support import at, get_data_folder, create_df, collect_sorted, run_sql
from tradebars.models import anomalies, capacity, tiers, volume
from tradebars.queries import models, telemetry
from tradebars.schemas import FACT_MARKET_1M, FACT_MEASURES, FEED_BAR, STORED_FACT
from tradebars.sources.inputs import Inputs
from tradebars.sources.revisions import Export


def fact(
    fact_id: int, symbol: str, price: str = "50", total_volume: int = 1000
) -> dict:
    return dict.fromkeys(FACT_MEASURES, Decimal(price)) | {
        "id": fact_id,
        "symbol": symbol,
        "ts": at("09:00") + timedelta(minutes=fact_id),
        "total_volume": total_volume,
        "trade_count": 2,
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_mean_baseline_on_held_out_days(spark, scale):
    folder = get_data_folder(scale)
    train_df = (
        Inputs(spark, folder).timed_facts().filter(f"ts < '{models.FORECAST_FROM}'")
    )
    (mean,) = train_df.agg(F.avg(F.log1p("total_volume"))).first()
    forecasts_df = models.volume_forecast(spark, folder)
    actual, predicted = np.array(collect_sorted(forecasts_df, "actual", "predicted")).T
    assert np.mean((actual - predicted) ** 2) < 0.5 * np.mean((actual - mean) ** 2)


def test_forecast_has_no_leakage_from_current_or_future_bars(spark, tmp_path):
    facts = [
        fact(n, "AB"[n % 2], total_volume=100 * (1 + n % 7) * 9 ** (n % 2))
        for n in range(60)
    ]
    facts.append(fact(60, "NEW"))
    perturbed_facts = [
        row | {"total_volume": 10**9} if row["id"] >= 50 else row for row in facts
    ]

    def run_forecast(rows, num_partitions):
        facts_df = create_df(spark, STORED_FACT, rows).repartition(num_partitions)
        forecasts_df = volume.train_and_forecast(facts_df, at("09:40"), str(tmp_path))
        return dict(collect_sorted(forecasts_df, "id", "predicted"))

    baseline = run_forecast(facts, 1)
    perturbed = run_forecast(perturbed_facts, 5)
    assert [n for n in baseline if baseline[n] != perturbed[n]] == list(range(52, 60))
    assert np.isfinite(baseline[60])
    saved_model = volume.VolumeModel.load(spark, str(tmp_path))
    features_df = volume.with_history_features(
        create_df(spark, STORED_FACT, facts)
    ).filter("id >= 40")
    assert (
        dict(collect_sorted(saved_model.predict(features_df), "id", "predicted"))
        == baseline
    )


def test_clustering_is_deterministic_and_assigns_nearest_centroid(spark, tmp_path):
    facts_df = Inputs(spark, get_data_folder("sf0.01")).read(FACT_MARKET_1M)
    rows = collect_sorted(tiers.cluster_symbols(facts_df, str(tmp_path)))
    assert rows == collect_sorted(
        tiers.cluster_symbols(facts_df.repartition(5), str(tmp_path))
    )

    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    means = np.array(
        [points[labels == tier].mean(axis=0) for tier in range(tiers.TIERS)]
    )
    assert (
        np.linalg.norm(points[:, None] - means, axis=2).argmin(axis=1) == labels
    ).all()
    centroids_df = Export(spark, f"{tmp_path}/centres").read(tiers.CENTRES_SCHEMA)
    assert np.allclose(np.array(collect_sorted(centroids_df))[:, 1:], means)


@pytest.mark.parametrize(
    ("volumes", "clusters"), [([5, 5, 5], [0, 0, 0]), ([5, 9, 5], [0, 1, 0])]
)
def test_tier_count_is_capped_by_distinct_feature_vectors(
    spark, tmp_path, volumes, clusters
):
    facts = [
        fact(n, f"S{n}", price="0", total_volume=size) for n, size in enumerate(volumes)
    ]
    clustered_df = tiers.cluster_symbols(
        create_df(spark, STORED_FACT, facts), str(tmp_path)
    )
    assert [
        cluster for _, cluster in collect_sorted(clustered_df, "symbol", "cluster")
    ] == clusters


def test_flags_only_injected_anomalies(spark, tmp_path):
    facts = [fact(n, "A", f"50.0{n % 7}", 900 + 50 * (n % 5)) for n in range(120)]
    facts[30] |= {"min_price": Decimal(0)}
    facts[60] |= {"total_volume": 5_000_000}
    facts[119] = fact(119, "A", "500")
    scored_df = anomalies.fit_and_score(
        create_df(spark, STORED_FACT, facts), str(tmp_path)
    )
    assert scored_df.count() == 120
    suspects = collect_sorted(scored_df.filter("suspect"), "id", "signal")
    assert suspects == [(30, "range"), (60, "volume"), (119, "move")]


def test_price_spike_flags_only_its_own_bar_at_any_time_of_day(spark, tmp_path):
    spike_ids = [0, 40, 60, 61, 79, 80, 159]
    facts = []
    for n in range(160):
        # The price legitimately halves on the last of the four days, which must not be flagged.
        price = (
            Decimal(f"50.0{n % 7}")
            / (2 if n >= 120 else 1)
            * (10 if n in spike_ids else 1)
        )
        ts = at("09:00") + timedelta(days=n // 40, minutes=n % 40)
        facts.append(fact(n, "A", str(price)) | {"ts": ts})
    scored_df = anomalies.fit_and_score(
        create_df(spark, STORED_FACT, facts), str(tmp_path)
    )
    assert collect_sorted(scored_df.filter("suspect"), "id") == [
        (n,) for n in spike_ids
    ]


def test_feed_is_scored_against_stored_facts(spark, tmp_path):
    facts_df = create_df(spark, STORED_FACT, [fact(n, "A") for n in range(30)])
    bars = [fact(30, "a", "5"), fact(31, "a"), fact(32, "new")]
    feed_df = create_df(
        spark, FEED_BAR, [bar | {"bar_id": n} for n, bar in enumerate(bars)]
    )
    scored_df = anomalies.score_feed(feed_df, facts_df, str(tmp_path))
    assert collect_sorted(scored_df, "bar_id", "suspect") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_kmeans_raises_when_a_cluster_stays_empty(spark, monkeypatch):
    monkeypatch.setattr(tiers, "_SEEDS", range(1))
    identical_points_df = spark.range(3).select(
        array_to_vector(F.array(F.lit(1.0))).alias("features")
    )
    with pytest.raises(RuntimeError, match="empty"):
        tiers._fit_kmeans(identical_points_df, 2)


def test_duration_model_requires_two_distinct_sizes(spark):
    def fit(*samples):
        samples_df = create_df(spark, "size int, duration_ms int", samples)
        return tuple(capacity.fit_duration_model(samples_df).first())

    assert fit((3, 10), (3, 12)) == (2, None, None, None)
    assert fit((1, 6), (1, 8), (3, 11), (3, 11)) == pytest.approx((4, 5, 2, 0.5**0.5))


def test_approx_percentiles_are_within_rank_error_tolerance(spark):
    folder = get_data_folder("sf0.1")
    sql = """SELECT kind, workers, list(latency_ms ORDER BY latency_ms) AS latencies
             FROM request_log WHERE latency_ms IS NOT NULL GROUP BY kind, workers"""
    exact = {
        (row["kind"], row["workers"]): row["latencies"] for row in run_sql(folder, sql)
    }
    estimates = collect_sorted(telemetry.approx_latency_percentiles(spark, folder))
    assert len(estimates) == 3 * len(exact)
    for kind, workers, percent, n, latency in estimates:
        latencies = exact[kind, workers]
        tolerance = 0.001 * n + 1
        min_rank = bisect_left(latencies, latency) + 1
        max_rank = bisect_right(latencies, latency)
        assert n == len(latencies) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percent / 100 <= max_rank + tolerance
