"""DuckDB reference SQL for the queries in :mod:`tradebars.queries.warehouse`."""

from tradebars.queries.shared_sql import (
    BAR_AS_FACT,
    FACT_MEASURES,
    IS_LISTED,
    VALIDATED_REQUESTS,
    LISTED_BARS,
    RUN_TIME,
    STAGING_MEASURES,
    FACTS_WITH_TS,
    TRADES,
    aggregate_minute_bars,
    deduplicate_by_event_id,
)

_CALENDAR_COLUMNS = """minute(ts)::TINYINT AS minute_of_hour, hour(ts)::TINYINT AS hour_of_day,
    day(ts)::TINYINT AS day_of_month, month(ts)::TINYINT AS month_of_year,
    year(ts)::SMALLINT AS year"""
_ACCEPTED_MESSAGES = f"""(
    SELECT request_id AS message_id, received_at AS published_at,
           event_id, symbol, price, volume, event_time
    FROM {VALIDATED_REQUESTS} WHERE verdict = 'accepted')"""
_RECOMPUTED_FACTS = (
    f"(SELECT symbol, time_bucket AS ts, {BAR_AS_FACT} FROM {LISTED_BARS})"
)


def _build_upsert_sql(target: str, source: str, time_col: str, measures: str) -> str:
    return f"""
WITH stored AS (SELECT symbol, {time_col}, created_at, struct_pack({measures}) AS was FROM {target}),
     fresh AS (SELECT symbol, {time_col}, struct_pack({measures}) AS bar FROM {source})
SELECT symbol, {time_col},
       CASE WHEN was IS NULL THEN 'inserted' WHEN bar <> was THEN 'updated' ELSE 'kept' END
           AS action,
       unnest(coalesce(bar, was)), coalesce(created_at, {RUN_TIME}) AS created_at
FROM stored FULL JOIN fresh USING (symbol, {time_col})
"""


TRADES_TO_WAREHOUSE = f"""
SELECT symbol, time_bucket AS ts, {BAR_AS_FACT}
FROM {aggregate_minute_bars(deduplicate_by_event_id(_ACCEPTED_MESSAGES, "DESC"))} WHERE {IS_LISTED}
"""

WAREHOUSE_BACKFILL = (
    f"SELECT symbol, ts, {_CALENDAR_COLUMNS}, {FACT_MEASURES} FROM {_RECOMPUTED_FACTS}"
)

STAGING_UPSERT = _build_upsert_sql(
    "stg_trade_1m", LISTED_BARS, "time_bucket", STAGING_MEASURES
)

DIM_TIME_LOAD = f"""
SELECT ts, false AS is_new, minute_of_hour, hour_of_day, day_of_month, month_of_year, year
FROM dim_time
UNION ALL
SELECT ts, true, {_CALENDAR_COLUMNS} FROM (SELECT ts FROM {_RECOMPUTED_FACTS} EXCEPT SELECT ts FROM dim_time)
"""

DIM_SYMBOL_LOAD = f"""
SELECT symbol, company_name, sector, exchange, created_at, false AS is_new FROM dim_symbol
UNION ALL
SELECT DISTINCT symbol, '', '', 'HOSE', {RUN_TIME}, true FROM {TRADES} WHERE NOT {IS_LISTED}
"""

FACT_LOAD = (
    f"SELECT * FROM {_RECOMPUTED_FACTS} ANTI JOIN {FACTS_WITH_TS} USING (symbol, ts)"
)

FACT_REFRESH = _build_upsert_sql(FACTS_WITH_TS, _RECOMPUTED_FACTS, "ts", FACT_MEASURES)

FACT_FK_CHECK = f"""
SELECT symbol, time_bucket AS ts, NOT {IS_LISTED} AS missing_symbol,
       time_bucket NOT IN (SELECT ts FROM dim_time) AS missing_time,
       event_count AS trade_count, total_volume
FROM {aggregate_minute_bars(TRADES)} WHERE missing_symbol OR missing_time
"""

WAREHOUSE_TABLE_IO = f"""
SELECT table_name, day, count(*) AS row_count, sum(volume)::BIGINT AS volume_sum,
       sum(price)::DECIMAL(38, 4) AS price_sum
FROM (
    SELECT 'raw_trade' AS table_name, event_time::DATE::VARCHAR AS day, volume, price FROM raw_trade
    UNION ALL
    SELECT 'stg_trade_1m', time_bucket::DATE::VARCHAR, total_volume, close_price FROM stg_trade_1m
    UNION ALL
    SELECT 'fact_market_1m', ts::DATE::VARCHAR, total_volume, close_price FROM {FACTS_WITH_TS}
    UNION ALL SELECT 'dim_symbol', 'all', NULL, NULL FROM dim_symbol
    UNION ALL SELECT 'dim_time', 'all', NULL, NULL FROM dim_time
    UNION ALL SELECT 'job_execution', time_bucket::DATE::VARCHAR, NULL, NULL FROM job_execution)
GROUP BY table_name, day
"""

WAREHOUSE_DATABASE_COPY = f"""
SELECT id, symbol, company_name, ts, {FACT_MEASURES}
FROM {FACTS_WITH_TS} JOIN dim_symbol USING (symbol)
"""

WAREHOUSE_DATABASE_SYNC = f"""
SELECT table_name, upper(symbol) AS symbol, time::DATE AS day, count(*) AS row_count,
       count(*) FILTER (action = 'inserted') AS inserted,
       count(*) FILTER (action = 'updated') AS updated, sum(volume)::BIGINT AS volume_sum,
       sum(price)::DECIMAL(38, 4) AS price_sum, sum(duration_ms)::BIGINT AS duration_sum
FROM (
    SELECT 'raw_trade' AS table_name, symbol, event_time AS time, volume, price FROM raw_trade
    UNION ALL BY NAME
    SELECT 'stg_trade_1m' AS table_name, symbol, time_bucket AS time, total_volume AS volume,
           close_price AS price, action
    FROM ({STAGING_UPSERT})
    UNION ALL BY NAME
    SELECT 'fact_market_1m' AS table_name, symbol, ts AS time, total_volume AS volume,
           close_price AS price, action
    FROM ({FACT_REFRESH})
    UNION ALL BY NAME
    SELECT 'job_execution' AS table_name, symbol, time_bucket AS time, duration_ms
    FROM job_execution)
GROUP BY 1, 2, 3
"""
