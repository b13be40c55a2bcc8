"""DuckDB reference SQL for the queries in :mod:`tradebars.queries.trades`."""

from tradebars.queries.shared_sql import (
    ATTEMPTS,
    LAST_VERSIONS,
    MERGED_TRADES,
    TRADES,
    aggregate_minute_bars,
)

OHLCV_1M = f"SELECT * FROM {aggregate_minute_bars(TRADES)}"

LATE_TRADE_RECOMPUTE = f"""
WITH touched AS (
    SELECT symbol, time_bucket FROM {LAST_VERSIONS}
    UNION
    SELECT symbol, time_bucket FROM {TRADES} SEMI JOIN {LAST_VERSIONS} USING (event_id))
SELECT symbol, time_bucket, was.event_count AS old_count, was.total_volume AS old_volume,
       bar.open_price, bar.close_price, bar.high_price, bar.low_price,
       coalesce(bar.total_volume, 0) AS total_volume, coalesce(bar.event_count, 0) AS event_count,
       bar.avg_price
FROM touched
JOIN {aggregate_minute_bars(TRADES)} was USING (symbol, time_bucket)
LEFT JOIN {aggregate_minute_bars(MERGED_TRADES)} bar USING (symbol, time_bucket)
"""

DIRTY_BUCKET_TRADES = f"""
SELECT event_id, symbol, time_bucket,
       row_number() OVER (PARTITION BY symbol, time_bucket ORDER BY event_time, event_id)
           AS position,
       price, volume, event_time
FROM {TRADES}
SEMI JOIN (SELECT * FROM {ATTEMPTS} WHERE started_at IS NULL) USING (symbol, time_bucket)
"""

RAW_BUCKET_SCAN = f"""
SELECT event_id, row_number() OVER (ORDER BY event_time, event_id) AS position,
       symbol, price, volume, event_time, created_at
FROM {TRADES}
WHERE symbol = 'QEMEL'
  AND event_time >= '2025-12-31 09:01:00' AND event_time < '2025-12-31 09:02:00'
"""

RAW_RECENT_SCAN = f"""
SELECT event_id, row_number() OVER (ORDER BY event_time DESC, event_id DESC)::INT AS position,
       symbol, price, volume, event_time, created_at
FROM {TRADES}
WHERE symbol = 'QEMEL' AND event_time > '2026-01-02 14:00:00'
QUALIFY position <= 200
"""

RAW_RECENT_COUNT = f"""
SELECT symbol, count(*) FILTER (event_time > '2026-01-02 14:00:00') AS recent_trades
FROM {TRADES} GROUP BY symbol
"""

LATEST_TRADES = f"""
SELECT row_number() OVER (ORDER BY event_time DESC, event_id DESC)::INT AS position,
       event_id, symbol, price, volume, event_time
FROM {TRADES} QUALIFY position <= 5
"""

RECENT_BUCKETS = f"""
SELECT row_number() OVER (ORDER BY bucket DESC, symbol)::INT AS position,
       symbol, strftime(bucket, '%Y-%m-%dT%H:%M:00') AS time_bucket
FROM (SELECT DISTINCT symbol, time_bucket AS bucket FROM {TRADES}) QUALIFY position <= 30
"""

_CLIPPING_PASS_TEMPLATE = """
kept_{next} AS MATERIALIZED (
    SELECT symbol, day, price, p FROM (
        SELECT *, count(*) OVER w AS n, sum(p) OVER w AS s, sum(p * p) OVER w AS q
        FROM kept_{last} WINDOW w AS (PARTITION BY symbol, day))
    WHERE 4 * (n * p - s) * (n * p - s) <= 49 * (n * q - s * s))"""
_REMAINING_STATS_TEMPLATE = """
    SELECT symbol, day, count(*) AS n, min(price) AS low, max(price) AS high
    FROM kept_{} GROUP BY symbol, day"""

BAD_TICK_CLIPPING = f"""
WITH kept_0 AS MATERIALIZED (
    SELECT symbol, event_time::DATE AS day, price, (price * 10000)::HUGEINT AS p FROM {TRADES}),
{",".join(_CLIPPING_PASS_TEMPLATE.format(last=i, next=i + 1) for i in range(10))}
SELECT symbol, day, max(n) AS trades, max(n) - min(n) AS removed,
       (count(DISTINCT n) - 1)::INT AS rounds, max(low) AS low_price, min(high) AS high_price
FROM ({" UNION ALL ".join(_REMAINING_STATS_TEMPLATE.format(i) for i in range(11))})
GROUP BY symbol, day
"""
