"""DuckDB reference SQL for the only closed-form model in :mod:`tradebars.queries.models`."""

from tradebars.queries.shared_sql import ATTEMPTS, TRADES

JOB_DURATION_MODEL = f"""
WITH examples AS (
    SELECT attempt_id, duration_ms, count(*) AS size
    FROM {ATTEMPTS} JOIN {TRADES} USING (symbol, time_bucket)
    WHERE outcome = 'SUCCESS' AND duration_ms IS NOT NULL AND created_at <= started_at
    GROUP BY 1, 2),
fitted AS (
    SELECT *, min(size) OVER () < max(size) OVER () AS has_line,
           regr_intercept(duration_ms, size) OVER () AS base,
           regr_slope(duration_ms, size) OVER () AS slope
    FROM examples)
SELECT count(*) AS examples, max(base) FILTER (has_line) AS base_ms,
       max(slope) FILTER (has_line) AS ms_per_trade,
       sqrt(avg(pow(duration_ms - base - slope * size, 2)) FILTER (has_line)) AS rmse_ms
FROM fitted
"""
