"""DuckDB SQL reference implementations of the queries in :mod:`tradebars.queries.audits`."""

from tradebars.queries.shared_sql import (
    ATTEMPTS,
    VALIDATED_REQUESTS,
    FACTS_WITH_TS,
    TRADES,
    aggregate_minute_bars,
    parse_local_timestamp,
)

STATUS_DASHBOARD = f"""
SELECT (SELECT count(*) FROM raw_trade) AS raw_rows,
       (SELECT count(*) FROM stg_trade_1m) AS stg_rows,
       (SELECT count(*) FROM fact_market_1m) AS fact_rows,
       (SELECT count(DISTINCT symbol) FROM fact_market_1m) AS served_symbols,
       (SELECT max(event_time) FROM raw_trade) AS newest_trade,
       (SELECT max(ts) FROM {FACTS_WITH_TS}) AS newest_bar,
       (SELECT count(DISTINCT job_id) FROM job_attempt WHERE started_at IS NULL) AS waiting_jobs,
       (SELECT count(*) FROM job_execution WHERE status = 'FAILED') AS dead_jobs
"""

LAYER_AUDIT = """
SELECT 'raw_trade' AS layer, count(*) AS row_count, '-' AS note FROM raw_trade
UNION ALL SELECT 'stg_trade_1m', count(*), count(DISTINCT symbol) || ' symbols' FROM stg_trade_1m
UNION ALL
SELECT 'fact_market_1m', count(*), count(DISTINCT symbol) || ' symbols' FROM fact_market_1m
UNION ALL
SELECT 'job_execution', count(*),
       count(*) FILTER (status = 'SUCCESS') || '/' || count(*) || ' success'
FROM job_execution
"""

LAYER_RECONCILE = f"""
SELECT coalesce(s.symbol, f.symbol) AS symbol, coalesce(time_bucket, ts)::DATE AS day,
       count(s.id) AS stg_rows, count(f.id) AS fact_rows,
       count(*) - fact_rows AS stg_only, count(*) - stg_rows AS fact_only,
       count(*) FILTER (s.open_price <> f.open_price OR s.close_price <> f.close_price
           OR high_price <> max_price OR low_price <> min_price
           OR s.total_volume <> f.total_volume OR event_count <> trade_count) AS differing,
       (coalesce(sum(s.total_volume), 0) - coalesce(sum(f.total_volume), 0))::BIGINT AS volume_gap,
       stg_only + fact_only + differing = 0 AS in_sync
FROM stg_trade_1m s FULL JOIN {FACTS_WITH_TS} f ON s.symbol = f.symbol AND time_bucket = ts
GROUP BY 1, 2
"""

FACT_DRIFT_AUDIT = f"""
SELECT id, f.symbol, ts,
       (b.open_price, b.close_price, high_price, low_price, b.avg_price, b.total_volume,
        event_count)
       <> (f.open_price, f.close_price, max_price, min_price, f.avg_price, f.total_volume,
           trade_count) AS stale,
       (event_count - trade_count)::BIGINT AS missing_trades,
       b.total_volume - f.total_volume AS missing_volume,
       (b.close_price - f.close_price)::DECIMAL(18, 4) AS close_drift,
       (b.avg_price - f.avg_price)::DECIMAL(18, 4) AS avg_drift
FROM {FACTS_WITH_TS} f JOIN {aggregate_minute_bars(TRADES)} b ON b.symbol = f.symbol AND time_bucket = ts
"""

BAR_GAPS = f"""
WITH pairs AS (
    SELECT symbol, ts AS earlier, lead(ts) OVER (PARTITION BY symbol, ts::DATE ORDER BY ts) AS later
    FROM {FACTS_WITH_TS})
SELECT p.symbol, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS missing_minutes,
       count(s.id) AS staged_minutes
FROM pairs p
JOIN dim_time ON ts > earlier AND ts < later
LEFT JOIN stg_trade_1m s ON s.symbol = p.symbol AND time_bucket = ts
GROUP BY p.symbol, earlier
"""

INGEST_FUNNEL = f"""
WITH stopped AS (
    SELECT *, CASE WHEN verdict <> 'accepted' THEN verdict
                   WHEN {parse_local_timestamp("event_time")} IS NULL THEN 'bad_time'
                   WHEN length(event_id) > 36 THEN 'long_id' END AS stop
    FROM {VALIDATED_REQUESTS}),
fates AS (
    SELECT *, CASE WHEN stop IS NOT NULL THEN stop
                   WHEN request_id < max(request_id) OVER (PARTITION BY event_id, stop)
                        THEN 'superseded'
                   WHEN upper(symbol) IN (SELECT symbol FROM dim_symbol) THEN 'loaded'
                   ELSE 'unlisted' END AS fate
    FROM stopped)
SELECT date_trunc('hour', received_at) AS hour_start, fate, count(*) AS requests,
       min(request_id) AS first_request_id
FROM fates GROUP BY 1, 2
"""

DUPLICATE_EVENT_AUDIT = """
SELECT event_id, event_id IN (SELECT event_id FROM raw_trade) AS stored,
       deliveries, messages, versions,
       CASE WHEN versions > 1 THEN 'conflict' WHEN messages > 1 THEN 'resend'
            WHEN deliveries > 1 THEN 'redelivery' ELSE 'stored_only' END AS kind,
       first_published, last_published
FROM (SELECT event_id, count(*) AS deliveries, count(DISTINCT message_id) AS messages,
             count(DISTINCT (upper(symbol), price, volume, event_time)) AS versions,
             min(published_at) AS first_published, max(published_at) AS last_published
      FROM trade_message GROUP BY event_id)
WHERE stored OR deliveries > 1
"""

TRADE_FRESHNESS = f"""
WITH delays AS (
    SELECT event_id, t.symbol, event_time::DATE AS day,
           min(date_diff('millisecond', created_at, finished_at)) AS ms
    FROM {TRADES} t
    LEFT JOIN (SELECT * FROM {ATTEMPTS} WHERE outcome = 'SUCCESS') a
      ON a.symbol = t.symbol AND a.time_bucket = t.time_bucket AND started_at >= created_at
    GROUP BY 1, 2, 3)
SELECT symbol, day, count(ms) AS covered, count(*) - count(ms) AS missed, min(ms) AS min_ms,
       avg(ms) AS avg_ms, list(ms ORDER BY ms NULLS LAST)[count(ms) * 95 // 100 + 1] AS p95_ms,
       max(ms) AS max_ms
FROM delays GROUP BY symbol, day
"""

TRADE_LATENESS = f"""
SELECT symbol, event_time::DATE AS day, count(*) AS trades, count(*) FILTER (is_late) AS late,
       count(DISTINCT time_bucket) FILTER (is_late) AS late_buckets,
       count(*) FILTER (created_at < event_time) AS early,
       count(*) FILTER (newest_seen > event_time) AS out_of_order,
       max(date_diff('millisecond', event_time, created_at)) AS max_delay_ms
FROM (SELECT *, created_at >= time_bucket + INTERVAL 1 MINUTE AS is_late,
             max(event_time) OVER (PARTITION BY symbol ORDER BY epoch_us(created_at)
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
      FROM {TRADES})
GROUP BY 1, 2
"""

APPROX_HOT_SYMBOLS = f"""
SELECT *, sum(trades) OVER (PARTITION BY day)::BIGINT AS day_trades
FROM (SELECT event_time::DATE AS day, symbol, count(*) AS trades FROM {TRADES} GROUP BY 1, 2)
QUALIFY 100 * trades >= 3 * day_trades
"""
