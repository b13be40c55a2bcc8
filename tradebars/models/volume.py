"""Forecast a bar's log volume from the same symbol's earlier bars.

The model is a linear regression on two features: the symbol's expanding mean over all earlier bars
and its rolling mean over recent bars of the same day. Symbols with no history fall back to the
training mean.
"""

from dataclasses import astuple, dataclass, fields
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradebars.functions.times import truncate_to_day, time_literal
from tradebars.operators.ordered import scan, total
from tradebars.scratch import pin
from tradebars.sources.revisions import Export

RECENT_BARS = 10

# Log volumes are summed as fixed-point integers and coefficients are rounded to the same
# precision, so forecasts do not depend on task completion order.
_DECIMAL_PLACES = 6
_SCALE_FACTOR = 10**_DECIMAL_PLACES


@dataclass(frozen=True)
class VolumeModel:
    """Fitted model parameters. Without training data, the defaults forecast the symbol's mean."""

    prior: float = 0.0
    intercept: float = 0.0
    usual_weight: float = 1.0
    recent_weight: float = 0.0

    @classmethod
    def fit(cls, history_df: DataFrame) -> "VolumeModel":
        """Fit the model on the output of :func:`with_history_features`."""
        scaled_sum, row_count = history_df.agg(F.sum("units"), F.count("*")).first()
        if not row_count:
            return cls()
        prior = scaled_sum / row_count / _SCALE_FACTOR
        features = _build_features(prior)
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        # Light regularization keeps the fit well-defined when the two features are identical.
        regression = LinearRegression(labelCol="actual", solver="normal", regParam=1e-4)
        model = regression.fit(assembler.transform(history_df.withColumns(features)))
        return cls(
            prior,
            *[
                round(float(x), _DECIMAL_PLACES)
                for x in (model.intercept, *model.coefficients)
            ],
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "VolumeModel":
        schema = ", ".join(f"{field.name} double" for field in fields(cls))
        return cls(*Export(spark, model_dir, "json").read(schema).first())

    def save(self, spark: SparkSession, model_dir: str) -> None:
        param_cols = [
            F.lit(value).alias(f.name) for f, value in zip(fields(self), astuple(self))
        ]
        Export(spark, model_dir, "json").write(
            spark.range(1, numPartitions=1).select(*param_cols)
        )

    def predict(self, history_df: DataFrame) -> DataFrame:
        """Return ``actual`` and ``predicted`` log volume for :func:`with_history_features` rows."""
        expanding_mean, rolling_mean = _build_features(self.prior).values()
        predicted = (
            self.intercept
            + self.usual_weight * expanding_mean
            + self.recent_weight * rolling_mean
        )
        return history_df.select(
            "id", "symbol", "ts", "actual", predicted.alias("predicted")
        )


def with_history_features(facts: DataFrame) -> DataFrame:
    """Compute each fact's label ``actual``, ln(1 + volume), and point-in-time symbol features."""
    log_volume = F.log1p("total_volume")
    bars = facts.select(
        "id",
        "symbol",
        "ts",
        truncate_to_day("ts").alias("day"),
        log_volume.alias("actual"),
        (log_volume * _SCALE_FACTOR).cast("bigint").alias("units"),
    )
    cumulative_df = scan(
        bars,
        group=["symbol"],
        order=["ts"],
        block=F.col("day"),
        preceding={"earlier_units": total("units"), "earlier_bars": total(F.lit(1))},
    )
    rolling_window = (
        Window.partitionBy("symbol", "day").orderBy("ts").rowsBetween(-RECENT_BARS, -1)
    )
    return cumulative_df.withColumn("recent_units", F.avg("units").over(rolling_window))


def train_and_forecast(
    facts: DataFrame, split_time: datetime, model_dir: str
) -> DataFrame:
    """Train on the facts before ``split_time``, save the model, and forecast the rest."""
    history_df = pin(with_history_features(facts))
    is_training = F.col("ts") < time_literal(split_time)
    model = VolumeModel.fit(history_df.filter(is_training))
    model.save(facts.sparkSession, model_dir)
    return model.predict(history_df.filter(~is_training))


def _build_features(prior: float) -> dict[str, Column]:
    expanding_mean = (F.zeroifnull("earlier_units") / _SCALE_FACTOR + prior) / (
        F.zeroifnull("earlier_bars") + 1
    )
    return {
        "usual": expanding_mean,
        "recent": F.coalesce(F.col("recent_units") / _SCALE_FACTOR, expanding_mean),
    }
