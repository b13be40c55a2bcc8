"""Build rows for the star schema: the symbol and time dimensions and the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebars.functions.times import calendar_parts, time_literal
from tradebars.schemas import FACT_MEASURES

# Default values for missing symbol attributes.
SYMBOL_DEFAULTS = {"company_name": "", "sector": "", "exchange": "HOSE"}

# Seed data for a new warehouse: (symbol, company name, sector).
SEED_SYMBOLS = [
    ("VCB", "Vietcombank", "Banking"),
    ("VNM", "Vinamilk", "Consumer"),
    ("HPG", "Hoa Phat Group", "Steel"),
    ("FPT", "FPT Corporation", "Technology"),
    ("MSN", "Masan Group", "Consumer"),
    ("TCB", "Techcombank", "Banking"),
    ("BID", "BIDV", "Banking"),
    ("CTG", "VietinBank", "Banking"),
    ("VIC", "Vingroup", "Real Estate"),
    ("GAS", "PetroVietnam Gas", "Energy"),
]

# Maps bar column names to fact column names where they differ.
FACT_COLUMN_MAPPING = {
    "time_bucket": "ts",
    "high_price": "max_price",
    "low_price": "min_price",
    "event_count": "trade_count",
}


def join_time_dimension(
    facts: DataFrame, dim_time: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``ts``, the start of each fact's minute. ``time_id`` does not imply time order."""
    return facts.join(dim_time.select("time_id", "ts"), "time_id", how)


def with_listed_flag(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add a ``listed`` flag indicating whether the row's symbol is in the symbol dimension."""
    listed_symbols = symbols.select("symbol", F.lit(True).alias("listed"))
    return df.join(listed_symbols, "symbol", "left").fillna({"listed": False})


def filter_listed_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the rows whose symbol is in the symbol dimension."""
    return df.join(symbols, "symbol", "left_semi")


def build_symbol_dimension_rows(listings: DataFrame, created_at: datetime) -> DataFrame:
    """Build one row per upper-cased ``symbol``, with defaults for missing or null attributes."""
    present_columns = [name for name in SYMBOL_DEFAULTS if name in listings.columns]
    symbols = listings.groupBy(F.upper("symbol").alias("symbol")).agg(
        time_literal(created_at).alias("created_at"),
        *[F.max(name).alias(name) for name in present_columns]
    )
    missing_columns = {
        name: F.lit(value)
        for name, value in SYMBOL_DEFAULTS.items()
        if name not in present_columns
    }
    return symbols.withColumns(missing_columns).fillna(SYMBOL_DEFAULTS)


def build_time_dimension_rows(buckets: DataFrame) -> DataFrame:
    """Build one time dimension row per distinct ``time_bucket``, without a surrogate key."""
    minutes = buckets.select(F.col("time_bucket").alias("ts")).distinct()
    return minutes.select("ts", *calendar_parts("ts"))


def bars_to_facts(bars: DataFrame) -> DataFrame:
    """Rename and select bar columns to match the fact table."""
    return bars.withColumnsRenamed(FACT_COLUMN_MAPPING).select(
        "symbol", "ts", *FACT_MEASURES
    )


def find_orphan_bars(
    bars: DataFrame, symbols: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Return bars that cannot be loaded as facts yet, flagging which dimension row is missing."""
    joined = with_listed_flag(bars_to_facts(bars), symbols).join(dim_time, "ts", "left")
    return joined.select(
        "symbol",
        "ts",
        (~F.col("listed")).alias("missing_symbol"),
        F.col("time_id").isNull().alias("missing_time"),
        "trade_count",
        "total_volume",
    ).filter(F.col("missing_symbol") | F.col("missing_time"))
