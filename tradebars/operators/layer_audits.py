"""Reconciliation checks for the raw, staging and fact layers.

Fact inputs must include their minute timestamp as ``ts``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradebars import schemas
from tradebars.functions.times import truncate_to_day
from tradebars.operators.jobs import FAILED, SUCCESS
from tradebars.operators.star import FACT_COLUMN_MAPPING, bars_to_facts
from tradebars.operators.summaries import combine_summaries
from tradebars.schemas import FACT_MEASURES, PRICE, STAGING_MEASURES

_FACT_KEY = ["symbol", "ts"]


def count_layer_rows(
    raw: DataFrame, staging: DataFrame, facts: DataFrame, job_executions: DataFrame
) -> DataFrame:
    """Return one row per layer with its ``row_count`` and a short ``note``."""

    def summarize_layer(
        df: DataFrame, spec: schemas.TableSpec, note: Column
    ) -> DataFrame:
        return df.agg(
            F.lit(spec.name).alias("layer"),
            F.count("*").alias("row_count"),
            note.alias("note"),
        )

    symbol_note = F.concat(F.count_distinct("symbol"), F.lit(" symbols"))
    success_note = F.concat(
        F.count_if(F.col("status") == SUCCESS),
        F.lit("/"),
        F.count("*"),
        F.lit(" success"),
    )
    layer_counts = [
        summarize_layer(raw, schemas.RAW_TRADE, F.lit("-")),
        summarize_layer(staging, schemas.STG_TRADE_1M, symbol_note),
        summarize_layer(facts, schemas.FACT_MARKET_1M, symbol_note),
        summarize_layer(job_executions, schemas.JOB_EXECUTION, success_note),
    ]
    return reduce(DataFrame.unionByName, layer_counts)


def build_status_dashboard(
    raw: DataFrame,
    staging: DataFrame,
    facts: DataFrame,
    pending_jobs: DataFrame,
    job_executions: DataFrame,
) -> DataFrame:
    """Return a single row with layer sizes and freshness, plus pending and failed job counts."""
    return combine_summaries(
        raw.agg(
            F.count("*").alias("raw_rows"), F.max("event_time").alias("newest_trade")
        ),
        staging.agg(F.count("*").alias("stg_rows")),
        facts.agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("symbol").alias("served_symbols"),
            F.max("ts").alias("newest_bar"),
        ),
        pending_jobs.agg(F.count_distinct("job_id").alias("waiting_jobs")),
        job_executions.agg(F.count_if(F.col("status") == FAILED).alias("dead_jobs")),
    ).select(
        "raw_rows",
        "stg_rows",
        "fact_rows",
        "served_symbols",
        "newest_trade",
        "newest_bar",
        "waiting_jobs",
        "dead_jobs",
    )


def reconcile_layers(staging: DataFrame, facts: DataFrame) -> DataFrame:
    """Count missing and mismatched bars between staging and facts, per symbol and day."""
    measures = F.struct(
        *[FACT_COLUMN_MAPPING.get(name, name) for name in STAGING_MEASURES]
    )
    joined = (
        staging.withColumnsRenamed(FACT_COLUMN_MAPPING)
        .select(*_FACT_KEY, measures.alias("staged"))
        .join(facts.select(*_FACT_KEY, measures.alias("fact")), _FACT_KEY, "full")
    )
    staged, fact = F.col("staged"), F.col("fact")
    volume_diff = F.zeroifnull(staged["total_volume"]) - F.zeroifnull(
        fact["total_volume"]
    )
    return joined.groupBy("symbol", truncate_to_day("ts").alias("day")).agg(
        F.count(staged).alias("stg_rows"),
        F.count(fact).alias("fact_rows"),
        F.count_if(fact.isNull()).alias("stg_only"),
        F.count_if(staged.isNull()).alias("fact_only"),
        F.count_if(staged != fact).alias("differing"),
        F.sum(volume_diff).alias("volume_gap"),
        F.bool_and(staged.eqNullSafe(fact)).alias("in_sync"),
    )


def compute_fact_drift(facts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return recomputed minus stored measures for each fact with a matching recomputed bar."""
    measures = F.struct(*FACT_MEASURES)
    recomputed = bars_to_facts(bars).select(*_FACT_KEY, measures.alias("fresh"))

    def drift(name: str) -> Column:
        return F.col("fresh")[name] - F.col(name)

    return facts.join(recomputed, _FACT_KEY).select(
        "id",
        *_FACT_KEY,
        (F.col("fresh") != measures).alias("stale"),
        drift("trade_count").cast("bigint").alias("missing_trades"),
        drift("total_volume").alias("missing_volume"),
        drift("close_price").cast(PRICE).alias("close_drift"),
        drift("avg_price").cast(PRICE).alias("avg_drift"),
    )


def find_bar_gaps(
    facts: DataFrame, minutes: DataFrame, staging: DataFrame
) -> DataFrame:
    """Find ranges of known minutes missing between consecutive facts of the same symbol and day.

    ``staged_minutes`` counts the missing minutes that have a staging bar. Every window partition
    covers one day, so it holds at most two rows for each of 1,440 minutes.
    """
    calendar_window = Window.partitionBy(truncate_to_day("ts")).orderBy("ts")
    calendar = minutes.select(
        "ts",
        truncate_to_day("ts").alias("day"),
        F.row_number().over(calendar_window).alias("minute_no"),
        F.lag("ts").over(calendar_window).alias("minute_before"),
        F.lead("ts").over(calendar_window).alias("minute_after"),
    )
    staged = staging.withColumnsRenamed(FACT_COLUMN_MAPPING).select(
        *_FACT_KEY, F.lit(1).alias("staged")
    )
    bars = (
        facts.select(*_FACT_KEY, F.lit(0).alias("staged"))
        .unionByName(staged)
        .join(calendar, "ts")
    )

    day_window = Window.partitionBy("symbol", "day").orderBy("minute_no")
    preceding_window = day_window.rangeBetween(Window.unboundedPreceding, -1)
    running_counts = bars.withColumns(
        {
            "staged_before": F.sum("staged").over(preceding_window),
            "staged_so_far": F.sum("staged").over(day_window),
        }
    )
    intervals = running_counts.filter(F.col("staged") == 0).select(
        "symbol",
        F.lag("minute_after").over(day_window).alias("gap_start"),
        F.col("minute_before").alias("gap_end"),
        (F.col("minute_no") - F.lag("minute_no").over(day_window) - 1)
        .cast("bigint")
        .alias("missing_minutes"),
        (F.col("staged_before") - F.lag("staged_so_far").over(day_window)).alias(
            "staged_minutes"
        ),
    )
    return intervals.filter(F.col("missing_minutes") > 0)
