"""DuckDB SQL reference implementations of the queries in :mod:`tradebars.queries.ingest`.

Columns with implementation-defined values, such as generated ids, are omitted here and in the other
``*_sql`` modules.
"""

from tradebars.queries.shared_sql import (
    FIRST_VERSIONS,
    VALIDATED_REQUESTS,
    LAST_VERSIONS,
    TRADES,
    landed,
    parse_local_timestamp,
)

TRADE_INGEST = f"""
SELECT request_id, symbol AS record_key, event_id, symbol, price, volume, event_time
FROM {VALIDATED_REQUESTS} WHERE verdict = 'accepted'
"""

STREAM_TRADE_INGEST = TRADE_INGEST

TRADE_VALIDATE = f"""
SELECT request_id, j.verdict, t.event_id, t.symbol, t.price, t.volume, t.event_time
FROM {VALIDATED_REQUESTS} j LEFT JOIN ({TRADE_INGEST}) t USING (request_id)
"""

VALIDATION_ERRORS = f"""
SELECT * FROM (
    SELECT request_id,
           unnest(['eventId', 'symbol', 'price', 'volume', 'eventTime']) AS field,
           unnest([id_rule, symbol_rule, price_rule, volume_rule, time_rule]) AS rule
    FROM {VALIDATED_REQUESTS} WHERE verdict = 'invalid')
WHERE rule IS NOT NULL
"""

MALFORMED_QUARANTINE = rf"""
SELECT request_id, received_at, payload,
       CASE WHEN NOT regexp_matches(coalesce(payload, ''), '[^\x00-\x20]') THEN 'empty'
            WHEN kind IS NOT NULL THEN 'not_object'
            ELSE 'not_json' END AS reason
FROM {VALIDATED_REQUESTS} WHERE verdict = 'malformed'
"""

TRADE_TOPIC_ROUNDTRIP = """
SELECT DISTINCT message_id, symbol AS record_key, event_id, symbol, price, volume, event_time
FROM trade_message
"""

RAW_NORMALIZE = f"""
SELECT message_id,
       CASE WHEN parsed IS NULL THEN 'bad_time'
            WHEN length(event_id) > 36 THEN 'long_id'
            ELSE 'ok' END AS verdict,
       event_id, upper(symbol) AS symbol, round(price, 4)::DECIMAL(18, 4) AS price, volume,
       parsed AS event_time, date_trunc('minute', parsed) AS time_bucket
FROM (SELECT DISTINCT *, {parse_local_timestamp("event_time")} AS parsed FROM trade_message)
"""

RAW_UPSERT = f"""
SELECT event_id, w.message_id,
       CASE WHEN t.symbol IS NULL THEN 'inserted'
            WHEN (t.symbol, t.price, t.volume, t.event_time)
               = (w.symbol, w.price, w.volume, w.event_time) THEN 'unchanged'
            ELSE 'updated' END AS action,
       w.symbol, w.price, w.volume, w.event_time,
       t.symbol AS old_symbol, t.time_bucket AS old_bucket
FROM {LAST_VERSIONS} w LEFT JOIN {TRADES} t USING (event_id)
"""

RAW_INSERT_FIRST = f"""
SELECT event_id, symbol, price, volume, event_time, created_at
FROM {FIRST_VERSIONS} ANTI JOIN raw_trade USING (event_id)
"""

DIRTY_BUCKETS = f"""
SELECT batch_no, symbol, strftime(time_bucket, '%Y-%m-%dT%H:%M:00') AS time_bucket,
       'BUILD_STAGING_1M' AS job_type, count(*) AS messages
FROM {landed("trade_message")} GROUP BY 1, 2, 3
"""
