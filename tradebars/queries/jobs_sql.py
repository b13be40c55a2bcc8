"""DuckDB reference SQL for the queries in :mod:`tradebars.queries.jobs`."""

from tradebars.queries.shared_sql import (
    ATTEMPTS,
    IS_LISTED,
    JOB_STATE,
    STAGING_MEASURES,
    FACTS_WITH_TS,
    TRADES,
    aggregate_minute_bars,
    divide_half_up,
)

_LEDGER_COLUMNS = """job_id, job_type, symbol, time_bucket, status, retry_count, duration_ms, error_msg,
    created_at, updated_at"""
_IS_LATEST_ATTEMPT = (
    "row_number() OVER (PARTITION BY job_id ORDER BY attempt_id DESC) = 1"
)


def build_job_outcome_sql(jobs: str, trades: str = TRADES) -> str:
    """Build SQL that adds each job's action and resulting staging and fact values to ``jobs``."""
    return f"""(
    WITH bars AS (
        SELECT symbol, time_bucket, avg_price, struct_pack({STAGING_MEASURES}) AS bar
        FROM {aggregate_minute_bars(trades)}),
    staged AS (
        SELECT symbol, time_bucket, struct_pack({STAGING_MEASURES}) AS was FROM stg_trade_1m),
    facts AS (
        SELECT symbol, ts AS time_bucket, trade_count, avg_price AS stored_avg FROM {FACTS_WITH_TS})
    SELECT j.*,
           CASE WHEN bar IS NULL THEN 'empty' WHEN NOT listed THEN 'dead'
                WHEN trade_count IS NOT NULL THEN 'fact_kept' ELSE 'fact_inserted' END AS action,
           CASE WHEN action LIKE 'fact%' THEN bar ELSE was END AS staged,
           if(action = 'fact_inserted', bar.event_count, trade_count) AS fact_count,
           if(action = 'fact_inserted', avg_price, stored_avg) AS fact_avg
    FROM (SELECT *, {IS_LISTED} AS listed FROM {jobs}) j
    LEFT JOIN bars USING (symbol, time_bucket)
    LEFT JOIN staged USING (symbol, time_bucket)
    LEFT JOIN facts USING (symbol, time_bucket))"""


_PENDING_JOBS = (
    f"(SELECT * FROM {ATTEMPTS} WHERE started_at IS NULL QUALIFY {_IS_LATEST_ATTEMPT})"
)
_DEAD_JOBS = """(
    SELECT job_id, upper(symbol) AS symbol, time_bucket
    FROM job_execution WHERE status = 'FAILED')"""
_SUCCEEDED_BUCKETS = """(
    SELECT upper(symbol) AS symbol, time_bucket, count(*) AS jobs
    FROM job_execution WHERE status = 'SUCCESS' GROUP BY 1, 2)"""

STAGING_JOB_RUN = f"""
SELECT job_id, symbol, time_bucket, action, if(action = 'dead', 'FAILED', 'SUCCESS') AS status,
       if(action = 'dead', 3, retry_count) AS retry_count, staged.event_count AS staged_count,
       staged.close_price AS staged_close, fact_count, fact_avg
FROM {build_job_outcome_sql(_PENDING_JOBS)}
"""

DEAD_LETTER_REPLAY = f"""
SELECT job_id, symbol, time_bucket, action, if(action = 'dead', 'FAILED', 'SUCCESS') AS status,
       if(action = 'dead', 3, 0) AS retry_count, staged.event_count AS staged_count,
       fact_count, fact_avg
FROM {build_job_outcome_sql(_DEAD_JOBS)}
"""

JOB_REPLAY = f"""
SELECT symbol, time_bucket, jobs, action LIKE 'fact%' AS rebuilt, unnest(staged), fact_count,
       action = 'fact_inserted' AS fact_inserted
FROM {build_job_outcome_sql(_SUCCEEDED_BUCKETS)}
"""

DEAD_LETTER_PURGE = """
SELECT count(*) FILTER (status = 'FAILED') AS cleared, 0::BIGINT AS remaining,
       0::BIGINT AS cleared_again, count(*) AS ledger_rows, cleared AS ledger_failed
FROM job_execution
"""

JOB_LEDGER = f"""
WITH steps AS (
    SELECT job_id, job_type, upper(symbol) AS symbol, time_bucket, status, retry_count, duration_ms,
           error_msg, created_at, updated_at, NULL::BIGINT AS step, true AS succeeds, true AS ends
    FROM job_execution
    UNION ALL
    SELECT job_id, job_type, symbol, time_bucket, if(ends, outcome, 'RUNNING'), retry_count,
           duration_ms, if(succeeds, NULL, left(error_msg, 500)), started_at,
           if(ends, finished_at, started_at), attempt_id, succeeds, ends
    FROM (SELECT *, outcome = 'SUCCESS' AS succeeds,
                 succeeds OR (outcome = 'FAILED' AND retry_count >= 3) AS ends
          FROM {ATTEMPTS} WHERE started_at IS NOT NULL))
SELECT job_id,
       first(job_type ORDER BY step NULLS FIRST) AS job_type,
       first(symbol ORDER BY step NULLS FIRST) AS symbol,
       first(time_bucket ORDER BY step NULLS FIRST) AS time_bucket,
       last(status ORDER BY step NULLS FIRST) AS status,
       last(retry_count ORDER BY step NULLS FIRST) AS retry_count,
       (list(duration_ms ORDER BY step NULLS FIRST) FILTER (succeeds))[-1] AS duration_ms,
       (list(error_msg ORDER BY step NULLS FIRST) FILTER (ends))[-1] AS error_msg,
       first(created_at ORDER BY step NULLS FIRST) AS created_at,
       list(updated_at ORDER BY step NULLS FIRST)[-1] AS updated_at
FROM steps GROUP BY job_id
"""

RETRY_ROUTING = f"""
SELECT attempt_id, job_id, retry_count,
       CASE WHEN outcome = 'SUCCESS' THEN 'done' WHEN retry_count < 3 THEN 'retry' ELSE 'dead' END
           AS route,
       CASE WHEN route = 'retry' THEN retry_count + 1 END AS next_retry_count,
       CASE WHEN route = 'retry' THEN finished_at + INTERVAL 10 SECOND END AS due_at,
       CASE WHEN route = 'dead' THEN left(error_msg, 500) END AS error_msg
FROM {ATTEMPTS} WHERE outcome IN ('SUCCESS', 'FAILED')
"""

JOB_BACKLOG = f"""
SELECT state, count(job_id) AS jobs,
       count(DISTINCT (symbol, time_bucket)) FILTER (job_id IS NOT NULL) AS buckets,
       min(queued_at) AS oldest_queued_at
FROM (SELECT unnest(['pending', 'retrying', 'running', 'dead']) AS state)
LEFT JOIN (SELECT *, {JOB_STATE} AS state FROM {ATTEMPTS} QUALIFY {_IS_LATEST_ATTEMPT}) USING (state)
GROUP BY state
"""

JOB_STATS = f"""
SELECT count(*) AS total, count(*) FILTER (status = 'SUCCESS') AS success,
       count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'RUNNING') AS running,
       avg(duration_ms) FILTER (status = 'SUCCESS') AS ledger_avg_ms,
       (SELECT coalesce(100 * avg((outcome = 'SUCCESS')::INT), 0)
        FROM {ATTEMPTS} WHERE outcome IN ('SUCCESS', 'FAILED')) AS success_pct,
       (SELECT coalesce(avg(duration_ms), 0) FROM {ATTEMPTS} WHERE outcome = 'SUCCESS')
           AS attempt_avg_ms,
       (SELECT count(*) FROM (SELECT * FROM {ATTEMPTS} QUALIFY {_IS_LATEST_ATTEMPT})
        WHERE outcome = 'FAILED' AND retry_count >= 3) AS dead_letters
FROM job_execution
"""

JOB_STATUS_SUMMARY = f"""
SELECT status, count(*) AS jobs, {divide_half_up("sum(duration_ms)", "count(duration_ms)", 1)} AS avg_ms
FROM job_execution GROUP BY status
"""

ATTEMPT_METRICS = f"""
SELECT total, successes, total - successes AS failures,
       coalesce({divide_half_up("100 * successes", "total", 2)}, 0) || '%' AS success_rate,
       coalesce({divide_half_up("busy_ms", "timed", 2)}, 0) || 'ms' AS avg_duration
FROM (SELECT count(*) AS total, count(*) FILTER (outcome = 'SUCCESS') AS successes,
             sum(duration_ms) FILTER (outcome = 'SUCCESS') AS busy_ms,
             count(duration_ms) FILTER (outcome = 'SUCCESS') AS timed
      FROM {ATTEMPTS} WHERE outcome IN ('SUCCESS', 'FAILED'))
"""

JOBS_PAGE = f"""
SELECT {_LEDGER_COLUMNS}, row_number() OVER (ORDER BY created_at DESC, job_id) AS position,
       count(*) OVER () AS total_rows
FROM job_execution WHERE status = 'FAILED' QUALIFY position <= 20
"""

JOB_LOOKUP = f"SELECT {_LEDGER_COLUMNS}, id FROM job_execution SEMI JOIN job_attempt USING (job_id)"

REPLAY_CANDIDATES = """
SELECT job_id, row_number() OVER (ORDER BY created_at DESC, job_id)::INT AS position,
       upper(symbol) AS symbol, time_bucket
FROM job_execution WHERE status = 'SUCCESS' QUALIFY position <= 100
"""

JOB_FAILURE_CAUSES = f"""
WITH failed AS (
    SELECT *, coalesce(nullif(regexp_replace(
                  trim(lower(split_part(error_msg, chr(10), 1)), ' '), '[0-9]+', '#', 'g'), ''),
              'unknown') AS cause
    FROM {ATTEMPTS} WHERE outcome = 'FAILED'),
judged AS (
    SELECT *, max(attempt_id) OVER (PARTITION BY cause, job_id) < last_success AS recovered
    FROM failed LEFT JOIN (
        SELECT job_id, max(attempt_id) AS last_success
        FROM job_attempt WHERE outcome = 'SUCCESS' GROUP BY job_id) USING (job_id))
SELECT cause, count(*) AS failures, count(DISTINCT job_id) AS jobs,
       count(*) FILTER (retry_count >= 3) AS fatal,
       count(DISTINCT job_id) FILTER (recovered) AS recovered_jobs
FROM judged GROUP BY cause
"""

JOB_REDUNDANCY = f"""
WITH runs AS (
    SELECT upper(symbol) AS symbol, time_bucket, 0 AS origin, id, duration_ms,
           coalesce(updated_at - to_milliseconds(duration_ms), created_at) AS started_at
    FROM job_execution WHERE status = 'SUCCESS'
    UNION ALL
    SELECT symbol, time_bucket, 1, attempt_id, duration_ms, started_at
    FROM {ATTEMPTS} WHERE outcome = 'SUCCESS' AND started_at IS NOT NULL),
landings AS (SELECT symbol, time_bucket, list(created_at) AS landed FROM {TRADES} GROUP BY 1, 2),
paired AS (
    SELECT *, lag(started_at) OVER (
        PARTITION BY symbol, time_bucket ORDER BY started_at, origin, id) AS previous
    FROM runs),
judged AS (
    SELECT *, previous IS NOT NULL
        AND len([t FOR t IN landed IF t > previous AND t <= started_at]) = 0 AS is_redundant
    FROM paired LEFT JOIN landings USING (symbol, time_bucket))
SELECT symbol, time_bucket::DATE AS day, count(DISTINCT time_bucket) AS buckets, count(*) AS runs,
       count(*) FILTER (landed IS NULL) AS unjudged, count(*) FILTER (is_redundant) AS redundant,
       coalesce(sum(duration_ms) FILTER (is_redundant), 0)::BIGINT AS wasted_ms
FROM judged GROUP BY 1, 2
"""
