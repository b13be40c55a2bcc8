"""Model job duration as a function of the number of trades in the job's bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.operators.bars import BUCKET_KEY, make_bucket_prefilter
from tradebars.operators.jobs import SUCCESS
from tradebars.operators.ordered import aggregate_as_of, total


def get_attempts_with_size(attempts: DataFrame, trades: DataFrame) -> DataFrame:
    """Return successful, timed attempts with ``size``, the bucket's trade count at start time."""
    timed_attempts = (
        attempts.filter(F.col("outcome") == SUCCESS)
        .select(
            "attempt_id",
            *BUCKET_KEY,
            F.col("started_at").alias("instant"),
            "duration_ms",
        )
        .dropna()
        .distinct()
    )
    trade_arrivals = trades.transform(
        make_bucket_prefilter(timed_attempts)
    ).withColumnRenamed("created_at", "instant")
    bucket_sizes = aggregate_as_of(
        timed_attempts, trade_arrivals, total(F.lit(1)), group=BUCKET_KEY
    ).filter(F.col("found") > 0)
    return timed_attempts.join(bucket_sizes, [*BUCKET_KEY, "instant"]).select(
        "attempt_id", F.col("found").alias("size"), "duration_ms"
    )


def fit_duration_model(training_df: DataFrame) -> DataFrame:
    """Fit ``duration_ms = base_ms + ms_per_trade * size`` by least squares, returning one row.

    With fewer than two distinct sizes the fit is undefined, and all columns except ``examples``
    are null.
    """
    regr_cols = ("duration_ms", "size")
    slope = F.regr_slope(*regr_cols)
    sum_squared_error = F.greatest(
        F.regr_syy(*regr_cols) - slope * F.regr_sxy(*regr_cols), F.lit(0.0)
    )
    fit_exprs = {
        "base_ms": F.regr_intercept(*regr_cols),
        "ms_per_trade": slope,
        "rmse_ms": F.sqrt(F.try_divide(sum_squared_error, F.count("*"))),
    }
    has_distinct_sizes = F.min("size") < F.max("size")
    return training_df.agg(
        F.count("*").alias("examples"),
        *[
            F.when(has_distinct_sizes, expr).alias(name)
            for name, expr in fit_exprs.items()
        ],
    )
