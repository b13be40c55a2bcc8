"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

FACT_MEASURES = """open_price, close_price, max_price, min_price, avg_price, total_volume,
    trade_count"""
STAGING_MEASURES = (
    "open_price, close_price, high_price, low_price, total_volume, event_count"
)
BAR_AS_FACT = """open_price, close_price, high_price AS max_price, low_price AS min_price,
    avg_price, total_volume, event_count AS trade_count"""

RUN_TIME = "TIMESTAMP '2026-01-03 00:00:00'"
IS_LISTED = "symbol IN (SELECT symbol FROM dim_symbol)"

FACTS_WITH_TS = (
    "(SELECT f.*, d.ts FROM fact_market_1m f JOIN dim_time d USING (time_id))"
)

TRADES = """(
    SELECT event_id, upper(symbol) AS symbol, price, volume, event_time, created_at,
           date_trunc('minute', event_time) AS time_bucket
    FROM raw_trade)"""

ATTEMPTS = """(
    SELECT DISTINCT * REPLACE (
        upper(symbol) AS symbol,
        strptime(left(time_bucket, 16), '%Y-%m-%dT%H:%M') AS time_bucket,
        coalesce(retry_count, 0) AS retry_count)
    FROM job_attempt)"""

JOB_STATE = """CASE
    WHEN started_at IS NULL THEN if(retry_count = 0, 'pending', 'retrying')
    WHEN outcome IS NULL THEN 'running'
    WHEN outcome = 'SUCCESS' THEN 'done'
    WHEN retry_count < 3 THEN 'retrying'
    ELSE 'dead' END"""


def divide_half_up(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for a non-negative quotient, rounded half up once to ``scale`` decimal places."""
    unscaled = f"(({dividend}) * {10**scale})::HUGEINT"
    return _unscaled_to_decimal(
        f"(2 * {unscaled} + ({divisor})) // nullif(2 * ({divisor}), 0)", scale
    )


def divide_truncated(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL that divides integers, truncating toward zero at ``scale`` decimal places."""
    return _unscaled_to_decimal(
        f"(({dividend})::HUGEINT * {10**scale}) // nullif({divisor}, 0)", scale
    )


def parse_digits(expr: str) -> str:
    """Build SQL that casts a digits-only string to BIGINT, or returns null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def aggregate_minute_bars(trades: str) -> str:
    """Build SQL that aggregates trades into one-minute bars. Symbols must already be uppercase."""
    return f"""(
    SELECT symbol, date_trunc('minute', event_time) AS time_bucket,
           first(price ORDER BY event_time, event_id) AS open_price,
           last(price ORDER BY event_time, event_id) AS close_price,
           max(price) AS high_price, min(price) AS low_price,
           sum(volume)::BIGINT AS total_volume, count(*)::INT AS event_count,
           {divide_half_up("sum(price)", "count(*)", 4)} AS avg_price
    FROM {trades} GROUP BY 1, 2)"""


def parse_local_timestamp(expr: str) -> str:
    """Build SQL that parses a strict ISO local timestamp, or returns null if invalid.

    Fractional seconds are rounded half up to milliseconds.
    """
    pattern = r"\d{4}-\d\d-\d\d[Tt]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?"
    truncated_ts = f"TRY_CAST(left(upper({expr}) || ':00', 19) AS TIMESTAMP)"
    nanos = f"TRY_CAST(rpad(substr({expr}, 21), 9, '0') AS BIGINT)"
    rounded_ts = f"{truncated_ts} + to_milliseconds(({nanos} + 500000) // 1000000)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {rounded_ts} END"


def landed(messages: str) -> str:
    """Build SQL that selects the distinct valid messages, normalized to their storage format."""
    return f"""(
    SELECT *, date_trunc('minute', event_time) AS time_bucket, published_at AS created_at
    FROM (SELECT DISTINCT * REPLACE (
              upper(symbol) AS symbol,
              round(price, 4)::DECIMAL(18, 4) AS price,
              {parse_local_timestamp("event_time")} AS event_time)
          FROM {messages})
    WHERE event_time IS NOT NULL AND length(event_id) <= 36)"""


def deduplicate_by_event_id(messages: str, sort_order: str) -> str:
    """Build SQL that keeps the first (``ASC``) or last (``DESC``) valid message per event ID."""
    is_first_row = f"row_number() OVER (PARTITION BY event_id ORDER BY message_id {sort_order}) = 1"
    return f"(SELECT * FROM {landed(messages)} QUALIFY {is_first_row})"


def _unscaled_to_decimal(unscaled: str, scale: int) -> str:
    return (
        f"(({unscaled})::DECIMAL(18, 0) * {10**-scale:.{scale}f})::DECIMAL(18, {scale})"
    )


LISTED_BARS = f"(SELECT * FROM {aggregate_minute_bars(TRADES)} WHERE {IS_LISTED})"

LAST_VERSIONS = deduplicate_by_event_id("trade_message", "DESC")
FIRST_VERSIONS = deduplicate_by_event_id("trade_message", "ASC")

MERGED_TRADES = f"""(
    SELECT event_id, symbol, price, volume, event_time, created_at FROM {LAST_VERSIONS}
    UNION ALL
    SELECT event_id, symbol, price, volume, event_time, created_at
    FROM {TRADES} ANTI JOIN {LAST_VERSIONS} USING (event_id))"""

# DuckDB parses fractional JSON numbers as doubles and keeps the first of any duplicate keys, so
# this is exact only for payloads with prices of up to 15 digits and no duplicate keys.
VALIDATED_REQUESTS = rf"""(
    WITH typed AS (
        SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) END AS kind,
               CASE WHEN kind = 'OBJECT' THEN payload END AS body
        FROM trade_request),
    decoded AS (
        SELECT request_id, received_at, payload, kind,
               body ->> 'eventId' AS event_id, body ->> 'symbol' AS symbol,
               body ->> 'price' AS price_text, body ->> 'volume' AS volume_text,
               body ->> 'eventTime' AS event_time
        FROM typed),
    checked AS (
        SELECT *, TRY_CAST(price_text AS DECIMAL(38, 18)) AS price,
               CASE WHEN regexp_full_match(volume_text, '[+-]?\d+')
                    THEN TRY_CAST(volume_text AS BIGINT) END AS volume,
               CASE WHEN NOT regexp_matches(coalesce(event_id, ''), '[^\x00-\x20]')
                    THEN 'blank' END AS id_rule,
               CASE WHEN NOT regexp_matches(coalesce(symbol, ''), '[^\x00-\x20]') THEN 'blank'
                    WHEN length(symbol) > 10 THEN 'too_long' END AS symbol_rule,
               CASE WHEN price_text IS NULL THEN 'missing'
                    WHEN NOT regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         THEN 'not_number'
                    WHEN TRY_CAST(price_text AS DOUBLE) <= 0 THEN 'not_positive'
                    WHEN price IS NULL OR price > 9999999.9999 THEN 'too_large' END AS price_rule,
               CASE WHEN volume_text IS NULL THEN 'missing'
                    WHEN volume IS NULL THEN 'not_integer'
                    WHEN volume <= 0 THEN 'not_positive' END AS volume_rule,
               CASE WHEN event_time IS NULL THEN 'missing' END AS time_rule
        FROM decoded)
    SELECT *, CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN coalesce(id_rule, symbol_rule, price_rule, volume_rule, time_rule) IS NULL
                        THEN 'accepted'
                   ELSE 'invalid' END AS verdict
    FROM checked)"""
