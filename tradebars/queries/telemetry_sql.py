"""DuckDB reference SQL for the queries in :mod:`tradebars.queries.telemetry`."""

from tradebars.queries.shared_sql import divide_truncated, parse_digits


def _extract_offsets(field: str) -> str:
    """Build a SQL expression that lists a snapshot's parseable values for one offset field."""
    values = f"list_transform(coalesce(offsets, []), lambda entry: {parse_digits(f'entry.{field}')})"
    return f"list_filter({values}, lambda number: number IS NOT NULL)"


def _sum_offsets(field: str) -> str:
    return f"coalesce(list_sum({_extract_offsets(field)}), 0)::BIGINT"


def _split_metric_lines(file_name: str, num_fields: int) -> str:
    return f"""(
    SELECT run_id, line_no, string_split(replace(line, ' ', ','), ',') AS f
    FROM metric_line WHERE file_name = '{file_name}' AND len(f) = {num_fields})"""


def _parse_decimal(expr: str) -> str:
    decimal_expr = f"round(TRY_CAST({expr} AS DECIMAL(38, 18)), 2)::DECIMAL(18, 2)"
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d+(\.\d+)?') THEN {decimal_expr} END"
    )


def _rate_per_second(delta: str, start: str, end: str) -> str:
    return divide_truncated(delta, f"date_diff('second', {start}, {end})", 1)


_LEVEL_MEASURES = (
    "total, ok, errors, error_pct, rps, min_ms, avg_ms, p95_ms, p99_ms, max_ms"
)
_LEVEL_STATS = f"""(
    SELECT *, total - ok AS errors,
           {divide_truncated("100 * (total - ok)", "total", 2)}::DECIMAL(5, 2) AS error_pct,
           {divide_truncated("total", "20", 1)} AS rps,
           sorted[1] AS min_ms, round_even(mean, 0)::BIGINT AS avg_ms,
           sorted[greatest(1, n * 95 // 100)] AS p95_ms,
           sorted[greatest(1, n * 99 // 100)] AS p99_ms, sorted[-1] AS max_ms
    FROM (SELECT test_id, kind, workers, count(*) AS total,
                 count(*) FILTER (status = if(kind = 'ingest', 202, 200)) AS ok,
                 count(latency_ms) AS n, avg(latency_ms) AS mean, sum(latency_ms) AS waited,
                 list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS sorted
          FROM request_log GROUP BY 1, 2, 3))"""
_PROBES = f"""(
    SELECT run_id, f[2] AS stage, f[5] = 'false' AS missed,
           CASE WHEN f[5] = 'true' THEN {parse_digits("f[4]")} END AS ms
    FROM {_split_metric_lines("e2e_latency.csv", 5)} WHERE f[5] IN ('true', 'false'))"""

INGEST_LOAD_REPORT = f"""
SELECT test_id, workers, {_LEVEL_MEASURES},
       CASE WHEN error_pct > 5 OR p99_ms > 1000 THEN 'break'
            WHEN error_pct > 1 OR p99_ms > 500 THEN 'warn' ELSE 'ok' END AS grade
FROM {_LEVEL_STATS} WHERE kind = 'ingest'
"""

REPORT_LOAD_REPORT = f"""
SELECT *, ['ok', 'warn', 'break'][1 + sum(degraded::INT) OVER (PARTITION BY test_id, workers)::INT]
           AS level_grade
FROM (SELECT test_id, workers, kind, {_LEVEL_MEASURES},
             coalesce(error_pct > 1 OR p99_ms > if(kind = 'simple', 200, 1000), false) AS degraded
      FROM {_LEVEL_STATS} WHERE kind IN ('simple', 'filtered'))
"""

LATENCY_PERCENTILES = f"""
SELECT test_id, kind, workers, p AS "percent", n, sorted[greatest(1, n * p // 100)] AS floor_ms,
       sorted[(n * p + 99) // 100] AS ceil_ms, sorted[n * p // 100 + 1] AS next_ms
FROM (SELECT *, unnest([50, 95, 99]) AS p FROM {_LEVEL_STATS} WHERE n > 0)
"""

SATURATION_POINT = f"""
SELECT test_id, kind,
       min(workers) FILTER (error_pct > 1 OR p99_ms > 500) AS warn_workers,
       min(workers) FILTER (error_pct > 5 OR p99_ms > 1000) AS break_workers,
       min(workers) FILTER (slow) AS slow_workers,
       first(workers ORDER BY total DESC, workers) AS peak_workers, max(rps) AS peak_rps
FROM (SELECT *, row_number() OVER w > 1
                AND waited * first(n) OVER w > 3 * n * first(waited) OVER w AS slow
      FROM {_LEVEL_STATS} WINDOW w AS (PARTITION BY test_id, kind ORDER BY workers))
GROUP BY test_id, kind
"""

HIT_RATIO = """
SELECT test_id, count(*) FILTER (cache_hit) AS hits, count(*) FILTER (NOT cache_hit) AS misses,
       coalesce(100 * hits / nullif(hits + misses, 0), 0) AS hit_pct,
       avg(latency_ms) FILTER (cache_hit) AS hit_avg_ms,
       avg(latency_ms) FILTER (NOT cache_hit) AS miss_avg_ms,
       miss_avg_ms / nullif(hit_avg_ms, 0) AS speedup
FROM request_log GROUP BY test_id
"""

TOPIC_THROUGHPUT_REPORT = f"""
WITH readings AS (
    SELECT run_id, stage,
           struct_pack(taken_at, snapshot_id, read := {_sum_offsets("current_offset")},
                       written := {_sum_offsets("end_offset")},
                       behind := {_sum_offsets("lag")}) AS reading
    FROM monitor_snapshot
    WHERE len(offsets) > 0 AND 3 * len(offsets)
        = len({_extract_offsets("current_offset")} || {_extract_offsets("end_offset")} || {_extract_offsets("lag")}))
SELECT run_id, stage, date_diff('second', a.taken_at, z.taken_at) AS seconds,
       greatest(z.written - a.written, 0) AS produced, greatest(z.read - a.read, 0) AS consumed,
       {divide_truncated("produced", "seconds", 1)} AS produce_rps,
       {divide_truncated("consumed", "seconds", 1)} AS consume_rps,
       z.behind AS final_lag, z.behind - a.behind AS lag_change,
       CASE WHEN lag_change > 500 THEN 'critical' WHEN lag_change > 50 THEN 'growing'
            WHEN lag_change < -50 THEN 'shrinking' ELSE 'stable' END AS trend
FROM (SELECT run_id, stage, min(reading) AS a, max(reading) AS z FROM readings GROUP BY 1, 2)
"""

STAGE_LOAD_REPORT = f"""
WITH stages AS (
    SELECT run_id, stage, max(target_rps) AS target_rps, max({_sum_offsets("lag")}) AS peak_lag,
           max(queue_ready) AS peak_ready, max(queue_dead) AS peak_dead,
           min(struct_pack(taken_at, snapshot_id, raw_rows)) FILTER (raw_rows IS NOT NULL) AS a,
           max(struct_pack(taken_at, snapshot_id, raw_rows)) FILTER (raw_rows IS NOT NULL) AS z
    FROM monitor_snapshot GROUP BY 1, 2),
delays AS (
    SELECT run_id, stage, count(ms) AS found, count(*) FILTER (missed) AS missed,
           avg(ms) AS avg_e2e_ms
    FROM {_PROBES} GROUP BY 1, 2)
SELECT run_id, stage, target_rps,
       {_rate_per_second("z.raw_rows - a.raw_rows", "a.taken_at", "z.taken_at")} AS actual_rps,
       peak_lag, peak_ready, peak_dead, coalesce(found, 0) AS found, coalesce(missed, 0) AS missed,
       avg_e2e_ms
FROM stages LEFT JOIN delays USING (run_id, stage)
"""

CONSUMER_LAG = f"""
SELECT snapshot_id, run_id, taken_at, coalesce(len(offsets), 0)::INT AS partitions,
       (partitions - len({_extract_offsets("lag")}))::INT AS unknown_lags,
       {_sum_offsets("lag")} AS total_lag, {_sum_offsets("end_offset")} AS end_offsets,
       {_sum_offsets("current_offset")} AS current_offsets
FROM monitor_snapshot
"""

COUNTER_RATES = f"""
WITH readings AS (
    SELECT snapshot_id, run_id, stage, taken_at,
           unnest(['raw_rows', 'fact_rows', 'etl_total']) AS counter,
           unnest([raw_rows, fact_rows, etl_total]) AS value
    FROM monitor_snapshot),
rates AS (
    SELECT snapshot_id, counter, run_id, stage, value,
           {_rate_per_second("value - lag(value) OVER r", "lag(taken_at) OVER r", "taken_at")} AS step_rate,
           {_rate_per_second("value - first(value) OVER s", "first(taken_at) OVER s", "taken_at")}
               AS stage_rate
    FROM readings WHERE value IS NOT NULL
    WINDOW r AS (PARTITION BY run_id, counter ORDER BY taken_at, snapshot_id),
           s AS (PARTITION BY run_id, counter, stage ORDER BY taken_at, snapshot_id))
SELECT *, max(step_rate) OVER (PARTITION BY run_id, counter) AS peak_rate FROM rates
"""

BACKLOG_ALERTS = f"""
SELECT snapshot_id, 'queue' AS signal, run_id, taken_at, queue_ready AS value,
       if(value > 200, 'overload', 'warning') AS severity
FROM monitor_snapshot WHERE value > 50
UNION ALL
SELECT snapshot_id, 'lag', run_id, taken_at, {_sum_offsets("lag")} AS value,
       if(value > 5000, 'overwhelmed', 'behind')
FROM monitor_snapshot WHERE value > 500
UNION ALL
SELECT snapshot_id, 'dead', run_id, taken_at, queue_dead, 'failing'
FROM monitor_snapshot WHERE queue_dead > 0
"""

QUEUE_DEPTH_REPORT = f"""
SELECT run_id, count(*) AS samples, max(ready) AS peak_ready,
       count(*) FILTER (ready > 50 AND ready <= 200) AS warning_samples,
       count(*) FILTER (ready > 200) AS overload_samples,
       count(*) FILTER (dead > 0) AS dead_samples,
       arg_max(success, line_no) - arg_min(success, line_no) AS jobs_completed
FROM (SELECT run_id, line_no, {parse_digits("f[2]")} AS ready, {parse_digits("f[7]")} AS dead,
             {parse_digits("f[9]")} AS success
      FROM {_split_metric_lines("queue_depth.csv", 11)})
WHERE ready IS NOT NULL AND dead IS NOT NULL AND success IS NOT NULL
GROUP BY run_id
"""

FRESHNESS_BY_STAGE = f"""
SELECT run_id, stage, count(ms) AS n, count(*) FILTER (missed) AS missed, min(ms) AS min_ms,
       round_even(avg(ms), 0)::BIGINT AS avg_ms,
       list(ms ORDER BY ms NULLS LAST)[count(ms) * 95 // 100 + 1] AS p95_ms, max(ms) AS max_ms
FROM {_PROBES} WHERE stage IN ('LOW', 'MID', 'HIGH') GROUP BY run_id, stage
"""

METRICS_CSV_IO = rf"""
SELECT run_id, line_no, f[1] AS clock, {parse_digits("f[2]")} AS ready, {parse_digits("f[3]")} AS unacked,
       {parse_digits("f[4]")} AS total, {_parse_decimal("f[5]")} AS in_rate, {_parse_decimal("f[6]")} AS out_rate,
       {parse_digits("f[7]")} AS dead, {parse_digits("f[8]")} AS notices, {parse_digits("f[9]")} AS success,
       {parse_digits("f[10]")} AS failed, {_parse_decimal("f[11]")} AS avg_ms
FROM {_split_metric_lines("queue_depth.csv", 11)} WHERE regexp_full_match(f[1], '\d\d:\d\d:\d\d')
"""
