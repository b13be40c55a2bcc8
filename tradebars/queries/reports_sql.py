"""DuckDB reference SQL for the queries in :mod:`tradebars.queries.reports`."""

from tradebars.queries.shared_sql import (
    BAR_AS_FACT,
    FACT_MEASURES,
    LISTED_BARS,
    FACTS_WITH_TS,
    divide_half_up,
)

_REPORT_CALLS = """(
    SELECT call_id, upper(symbol) AS asked, from_ts, to_ts, price_from, price_to,
           if(page_no > 0, page_no, 0)::BIGINT AS page, if(page_size >= 1, page_size, 20) AS size
    FROM request_log WHERE kind IN ('simple', 'filtered'))"""
_IN_BOUNDS = """ts BETWEEN coalesce(from_ts, ts) AND coalesce(to_ts, ts)
    AND avg_price BETWEEN coalesce(price_from, avg_price) AND coalesce(price_to, avg_price)"""
_MATCHING_BARS = f"""(
    SELECT * FROM {_REPORT_CALLS} JOIN {FACTS_WITH_TS} ON asked = symbol AND {_IN_BOUNDS}
    UNION ALL
    SELECT * FROM {_REPORT_CALLS} JOIN {FACTS_WITH_TS} ON asked IS NULL AND {_IN_BOUNDS})"""
_RECENCY_RANK = "row_number() OVER (PARTITION BY symbol ORDER BY ts DESC)::INT"
_RANKED_FACTS = f"(SELECT *, {_RECENCY_RANK} AS position FROM {FACTS_WITH_TS})"

BARS_REPORT = f"""
SELECT id, row_number() OVER (ORDER BY ts DESC, id) AS position, symbol, ts, {FACT_MEASURES},
       count(*) OVER () AS total_rows, (count(*) OVER () + 19) // 20 AS total_pages
FROM {FACTS_WITH_TS}
WHERE symbol = 'QEMEL' AND ts BETWEEN '2025-12-26 09:00:30' AND '2025-12-29 14:58:00'
  AND avg_price BETWEEN 63.70 AND 64.25
QUALIFY position <= 20
"""

BARS_SORTED = f"""
SELECT row_number() OVER (ORDER BY ts DESC, total_volume DESC, id) AS position,
       id, symbol, ts, {FACT_MEASURES}
FROM {FACTS_WITH_TS} QUALIFY position BETWEEN 21 AND 40
"""

BARS_EXPORT = f"""
SELECT id, symbol, company_name, sector, exchange, ts, {FACT_MEASURES}
FROM {FACTS_WITH_TS} JOIN dim_symbol USING (symbol)
WHERE ts BETWEEN '2025-12-24 09:01:00' AND '2025-12-29 14:58:30' AND avg_price >= 20
"""

SYMBOLS_LIST = """
SELECT symbol, row_number() OVER (ORDER BY symbol) AS position FROM fact_market_1m GROUP BY symbol
"""

REPORT_REQUESTS_ANSWER = f"""
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY ts DESC, id) AS position,
       id, symbol, ts, {FACT_MEASURES}
FROM {_MATCHING_BARS} QUALIFY (position - 1) // size = page
"""

PAGE_TOTALS = f"""
SELECT call_id, count(id) AS total_rows, (count(id) + c.size - 1) // c.size AS total_pages
FROM {_REPORT_CALLS} c LEFT JOIN {_MATCHING_BARS} USING (call_id) GROUP BY call_id, c.size
"""

TIME_ASOF_BOUNDS = """
SELECT call_id, f.ts AS first_ts, f.time_id AS first_time_id,
       l.ts AS last_ts, l.time_id AS last_time_id
FROM request_log
ASOF LEFT JOIN dim_time f ON from_ts <= f.ts
ASOF LEFT JOIN dim_time l ON to_ts >= l.ts
WHERE from_ts IS NOT NULL OR to_ts IS NOT NULL
"""

LATEST_BARS_PER_SYMBOL = f"""
SELECT symbol, position, id, ts, {FACT_MEASURES} FROM {_RANKED_FACTS} WHERE position <= 20
"""

LATEST_BARS_REFRESH = f"""
WITH inserted AS (
    SELECT * FROM (SELECT symbol, time_bucket AS ts, {BAR_AS_FACT} FROM {LISTED_BARS})
    ANTI JOIN {FACTS_WITH_TS} USING (symbol, ts))
SELECT symbol, {_RECENCY_RANK} AS position, ts,
       symbol IN (SELECT symbol FROM inserted) AS changed, {FACT_MEASURES}
FROM (SELECT * FROM inserted UNION ALL SELECT symbol, ts, {FACT_MEASURES} FROM {FACTS_WITH_TS})
QUALIFY position <= 20
"""

LATEST_BARS_SERVE = f"""
SELECT call_id, if(size <= 20 AND count(id) > 0, 'hot', 'fact') AS source,
       count(id) FILTER (position <= size)::INT AS page_rows,
       coalesce(sum(total_volume) FILTER (position <= size), 0)::BIGINT AS page_volume,
       max(ts) AS newest_ts, min(ts) FILTER (position <= size) AS oldest_ts, count(id) AS total_rows
FROM {_REPORT_CALLS} LEFT JOIN {_RANKED_FACTS} ON asked = symbol
WHERE asked IS NOT NULL AND page = 0
  AND coalesce(from_ts, to_ts) IS NULL AND coalesce(price_from, price_to) IS NULL
GROUP BY call_id, size
"""

SERVING_JSON = f"""
SELECT 'stock:' || symbol || ':1m' AS cache_key, count(*)::INT AS bars,
       '[' || string_agg(concat(
           '{{"id":', id, ',"symbol":', to_json(symbol)::VARCHAR,
           ',"timestamp":"', strftime(ts, '%Y-%m-%dT%H:%M:%S'), '","avgPrice":', avg_price,
           ',"maxPrice":', max_price, ',"minPrice":', min_price, ',"openPrice":', open_price,
           ',"closePrice":', close_price, ',"totalVolume":', total_volume,
           ',"tradeCount":', trade_count, '}}'), ',' ORDER BY position) || ']' AS document
FROM {_RANKED_FACTS} WHERE position <= 20 GROUP BY symbol
"""

BARS_ROLLUP = f"""
SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), ts) AS period_start,
       count(*) AS bars, arg_min(open_price, ts) AS open_price,
       arg_max(close_price, ts) AS close_price,
       max(max_price) AS max_price, min(min_price) AS min_price,
       {divide_half_up("sum(avg_price::DECIMAL(28, 4) * trade_count)", "sum(trade_count)", 4)}
           AS avg_price,
       sum(total_volume)::BIGINT AS total_volume, sum(trade_count)::BIGINT AS trade_count
FROM (SELECT *, unnest([5, 60, 1440]) AS width_minutes FROM {FACTS_WITH_TS}) GROUP BY 1, 2, 3
"""

SECTOR_ROLLUP = f"""
SELECT day, CASE grouping(exchange, sector) WHEN 0 THEN 'sector' WHEN 1 THEN 'exchange'
                 ELSE 'day' END AS level,
       coalesce(exchange, '*') AS exchange, coalesce(sector, '*') AS sector,
       count(DISTINCT symbol) AS symbols, sum(trade_count)::BIGINT AS trade_count,
       sum(total_volume)::BIGINT AS total_volume,
       sum(avg_price::DECIMAL(38, 4) * total_volume) AS turnover
FROM (SELECT *, ts::DATE AS day FROM {FACTS_WITH_TS}) JOIN dim_symbol USING (symbol)
GROUP BY day, ROLLUP (exchange, sector)
"""

DAILY_MOVERS = f"""
WITH closes AS (
    SELECT ts::DATE AS day, symbol, arg_max(close_price, ts) AS close_price,
           sum(total_volume)::BIGINT AS total_volume
    FROM {FACTS_WITH_TS} GROUP BY 1, 2),
moves AS (
    SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY day) AS previous_close
    FROM closes QUALIFY previous_close <> 0)
SELECT day,
       row_number() OVER (PARTITION BY day ORDER BY
           (abs(close_price - previous_close) * 10000)::HUGEINT * {10**24}
               // (previous_close * 10000)::HUGEINT DESC, symbol)::INT AS position,
       symbol, close_price, previous_close,
       100 * (close_price - previous_close) / previous_close AS change_pct, total_volume
FROM moves QUALIFY position <= 10
"""
