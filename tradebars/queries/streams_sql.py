"""DuckDB reference SQL for the final results of the queries in :mod:`tradebars.queries.streams`."""

from tradebars.queries.jobs_sql import build_job_outcome_sql
from tradebars.queries.shared_sql import (
    ATTEMPTS,
    BAR_AS_FACT,
    FACT_MEASURES,
    FIRST_VERSIONS,
    IS_LISTED,
    JOB_STATE,
    VALIDATED_REQUESTS,
    LAST_VERSIONS,
    MERGED_TRADES,
    FACTS_WITH_TS,
    TRADES,
    aggregate_minute_bars,
    divide_half_up,
    landed,
)

_ON_TIME_TRADES = (
    f"(SELECT * FROM {TRADES} WHERE created_at < time_bucket + INTERVAL 3 MINUTE)"
)

STREAM_RAW_INGEST = f"SELECT * FROM {MERGED_TRADES}"

STREAM_WAREHOUSE_REFRESH = f"""
WITH touched AS (
    SELECT symbol, time_bucket AS ts FROM {landed("trade_message")}
    UNION
    SELECT symbol, time_bucket FROM {TRADES} SEMI JOIN {LAST_VERSIONS} USING (event_id))
SELECT symbol, ts, {FACT_MEASURES} FROM {FACTS_WITH_TS} ANTI JOIN touched USING (symbol, ts)
UNION ALL
SELECT * FROM (SELECT symbol, time_bucket AS ts, {BAR_AS_FACT} FROM {aggregate_minute_bars(MERGED_TRADES)})
SEMI JOIN touched USING (symbol, ts) WHERE {IS_LISTED}
"""

STREAM_FACTS_INSERT_ONCE = f"""
WITH held AS (
    SELECT b.batch_no, m.* EXCLUDE (batch_no)
    FROM (SELECT DISTINCT batch_no FROM trade_message) b
    JOIN {landed("trade_message")} m ON m.batch_no <= b.batch_no
    QUALIFY row_number() OVER (PARTITION BY b.batch_no, event_id ORDER BY message_id DESC) = 1)
SELECT symbol, time_bucket AS ts, batch_no,
       first(price ORDER BY event_time, event_id) AS open_price,
       last(price ORDER BY event_time, event_id) AS close_price,
       max(price) AS max_price, min(price) AS min_price,
       {divide_half_up("sum(price)", "count(*)", 4)} AS avg_price,
       sum(volume)::BIGINT AS total_volume, count(*)::INT AS trade_count
FROM held WHERE {IS_LISTED} GROUP BY symbol, time_bucket, batch_no
QUALIFY row_number() OVER (PARTITION BY symbol, time_bucket ORDER BY batch_no) = 1
"""

STREAM_OHLCV_1M = f"SELECT * FROM {aggregate_minute_bars(FIRST_VERSIONS)}"

STREAM_RUNNING_BARS = f"SELECT * FROM {aggregate_minute_bars(TRADES)}"

STREAM_CLOSED_BARS = f"""
SELECT * FROM {aggregate_minute_bars(_ON_TIME_TRADES)}
WHERE time_bucket + INTERVAL 3 MINUTE <= (SELECT max(created_at) FROM raw_trade)
"""

STREAM_LATEST_BARS = f"""
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY time_bucket DESC)::INT AS position,
       * EXCLUDE (symbol)
FROM {aggregate_minute_bars(TRADES)} QUALIFY position <= 20
"""

STREAM_INGEST_COUNTS = f"""
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS received,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'invalid') AS invalid,
       count(*) FILTER (verdict = 'malformed') AS malformed
FROM {VALIDATED_REQUESTS} GROUP BY 1
"""

STREAM_JOB_STATE = f"""
SELECT job_id, arg_max({JOB_STATE}, attempt_id) AS state, max(attempt_id) AS last_attempt_id,
       arg_max(retry_count, attempt_id) AS retry_count, count(started_at) AS attempts,
       count(*) FILTER (outcome = 'FAILED') AS failures, min(queued_at) AS first_queued_at
FROM {ATTEMPTS} GROUP BY job_id
"""

STREAM_BACKLOG_EPISODES = """
WITH numbered AS (
    SELECT *, count(*) FILTER (queue_ready <= 50) OVER w AS calm_so_far,
           lead(taken_at) OVER w AS next_taken_at
    FROM monitor_snapshot WHERE queue_ready IS NOT NULL
    WINDOW w AS (PARTITION BY run_id ORDER BY taken_at, snapshot_id))
SELECT first(snapshot_id ORDER BY taken_at, snapshot_id) AS first_snapshot_id, run_id,
       min(taken_at) AS started_at,
       list(next_taken_at ORDER BY taken_at, snapshot_id)[-1] AS cleared_at,
       count(*) AS snapshots, max(queue_ready) AS peak_ready,
       if(peak_ready > 200, 'overload', 'warning') AS severity
FROM numbered WHERE queue_ready > 50 GROUP BY run_id, calm_so_far
"""


def _select_queued_buckets(messages: str, existing_trades: str) -> str:
    """Build SQL for the buckets of each batch's valid messages and of the trades they replace."""
    return f"""(
    WITH versions AS (
        SELECT batch_no, message_id, event_id, symbol, time_bucket FROM {landed(messages)}),
    earlier AS (
        FROM versions UNION ALL SELECT NULL, NULL, event_id, symbol, time_bucket FROM {existing_trades}),
    newest AS (SELECT batch_no, event_id, max(message_id) AS offered FROM versions GROUP BY 1, 2),
    held AS (
        SELECT n.batch_no, symbol, time_bucket, coalesce(offered > message_id, true) AS replaced
        FROM newest n JOIN earlier e
          ON n.event_id = e.event_id AND coalesce(e.batch_no < n.batch_no, true)
        QUALIFY row_number() OVER (
            PARTITION BY n.batch_no, n.event_id ORDER BY message_id DESC NULLS LAST) = 1)
    SELECT batch_no, symbol, time_bucket FROM versions
    UNION SELECT batch_no, symbol, time_bucket FROM held WHERE replaced)"""


_QUEUED_BUCKETS = f"""(
    SELECT symbol, time_bucket, count(*) AS jobs
    FROM {_select_queued_buckets("(FROM trade_message UNION ALL BY NAME FROM trade_redelivery)", TRADES)}
    GROUP BY 1, 2)"""

QUEUE_WORK_OFF = f"""
SELECT symbol, time_bucket, jobs, action, staged.event_count AS staged_count,
       staged.close_price AS staged_close, fact_count, fact_avg
FROM {build_job_outcome_sql(_QUEUED_BUCKETS, MERGED_TRADES)}
"""

STREAM_JOB_RETRIES = f"""
WITH messages AS {landed("trade_message")},
tries AS (
    SELECT *, batch_no + retry_count AS last_round
    FROM {_select_queued_buckets("trade_message", f"(FROM {TRADES} LIMIT 0)")}, range(4) AS r(retry_count)),
held AS (
    SELECT last_round, symbol, time_bucket
    FROM (SELECT DISTINCT last_round FROM tries) JOIN messages ON batch_no <= last_round
    QUALIFY row_number() OVER (PARTITION BY last_round, event_id ORDER BY message_id DESC) = 1),
outcomes AS (
    SELECT *, trades IS NULL OR {IS_LISTED}
        OR last_round >= 5 AND symbol IN (SELECT symbol FROM messages WHERE batch_no < 5)
        AS succeeds
    FROM tries LEFT JOIN (SELECT *, count(*) AS trades FROM held GROUP BY ALL)
    USING (last_round, symbol, time_bucket))
SELECT batch_no, symbol, time_bucket, if(succeeds, 'SUCCESS', 'FAILED') AS status,
       retry_count::INT AS retry_count, last_round::INT AS last_round, coalesce(trades, 0) AS trades
FROM outcomes WHERE succeeds OR retry_count = 3
QUALIFY row_number() OVER (PARTITION BY batch_no, symbol, time_bucket ORDER BY retry_count) = 1
"""
