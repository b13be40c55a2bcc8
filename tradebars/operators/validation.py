"""Validate request payloads as trades and record the reason for each rejection."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.functions.arrays import let, running_sum
from tradebars.functions.columns import (
    with_pushdown_barrier,
    first_matching_label,
    get_source_column,
)
from tradebars.functions.times import truncate_to_minute
from tradebars.functions.wire import TRADE_FIELD_MAPPING
from tradebars.schemas import MESSAGE_PRICE

# Limits enforced by the ingest endpoint.
MAX_SYMBOL_LENGTH = 10
MAX_PRICE = Decimal("9999999.9999")

ACCEPTED = "accepted"
INVALID = "invalid"
MALFORMED = "malformed"

_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_POSITIVE_PATTERN = r"\A\+?[0.]*+[1-9]"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_BODY_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in TRADE_FIELD_MAPPING)}>"

# Match a trade field's key up to its value. Any character of the name may be Unicode-escaped.
_FIELD_NAME_PATTERNS = [
    "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name)
    for name in TRADE_FIELD_MAPPING
]
_FIELD_KEY_PATTERN = rf'("(?:{"|".join(_FIELD_NAME_PATTERNS)})"\s*+:\s*+)'
_JSON_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])"
)
_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++'


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate the ``payload`` of each request. Bad payloads never fail the job.

    Adds the five trade columns, which hold the submitted values and are complete only for accepted
    requests, and:

    - ``verdict``: accepted, invalid, or malformed if the body is not a single strict JSON object;
    - ``flaw``: for a malformed body, ``empty``, ``not_object`` or ``not_json``;
    - ``errors``: for an invalid body, a map from each failing field to the first rule it violates.
    """
    payload = F.col("payload")
    parsed = requests.withColumn(
        "_read",
        with_pushdown_barrier(
            _parse_with_sentinel(_quote_trade_fields(payload), _BODY_SCHEMA)
        ),
    )
    body = F.get("_read.values", 0)
    trailing_value = F.get("_read.values", 1)
    is_object = (
        F.col("_read.unreadable").isNull()
        & body.isNotNull()
        & trailing_value["eventId"].eqNullSafe(_sentinel())
    )
    decoded = parsed.withColumns(
        {
            "flaw": F.when(~is_object, _malformed_reason(payload)),
            "event_id": body["eventId"],
            "symbol": body["symbol"],
            "price": _parse_price(body["price"]),
            "volume": F.when(
                body["volume"].rlike(_INTEGER_PATTERN),
                body["volume"].try_cast("bigint"),
            ),
            "event_time": body["eventTime"],
        }
    )
    violations = {name: F.col("_broken")[name] for name in TRADE_FIELD_MAPPING}
    status = (
        F.when(F.col("flaw").isNotNull(), MALFORMED)
        .when(F.coalesce(*violations.values()).isNotNull(), INVALID)
        .otherwise(ACCEPTED)
    )
    violation_map = F.map_from_arrays(
        F.lit(list(violations)), F.array(*violations.values())
    )
    errors = F.map_filter(violation_map, lambda _, rule: rule.isNotNull())
    return (
        decoded.withColumn(
            "_broken", with_pushdown_barrier(_first_violation_per_field(body))
        )
        .withColumn("verdict", status)
        .withColumn("errors", F.when(F.col("verdict") == INVALID, errors))
        .drop("_read", "_broken")
    )


def get_accepted_messages(validated: DataFrame) -> DataFrame:
    """Return accepted requests as messages, reusing each request's id and timestamp."""
    column_mapping = {"request_id": "message_id", "received_at": "published_at"}
    return validated.filter(F.col("verdict") == ACCEPTED).withColumnsRenamed(
        column_mapping
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return invalid and malformed requests as rows of the quarantine table."""
    is_malformed = F.col("verdict") == MALFORMED
    return validated.filter(F.col("verdict") != ACCEPTED).select(
        F.concat(F.lit("request:"), get_source_column(validated)).alias("source"),
        F.col("request_id").alias("arrival_id"),
        F.col("received_at").alias("arrived_at"),
        F.when(is_malformed, "decoding").otherwise("validation").alias("stage"),
        F.coalesce("flaw", "verdict").alias("reason"),
        "errors",
        "payload",
    )


def get_field_errors(validated: DataFrame) -> DataFrame:
    """Return one row per request and failing ``field``, with the ``rule`` it violates."""
    return validated.select("request_id", F.explode("errors").alias("field", "rule"))


def count_requests_per_minute(validated: DataFrame) -> DataFrame:
    """Count requests per minute, in total and by ``verdict``. Supports streaming DataFrames."""
    return validated.groupBy(
        truncate_to_minute("received_at").alias("minute_start")
    ).agg(
        F.count("*").alias("received"),
        *[
            F.count_if(F.col("verdict") == status).alias(status)
            for status in (ACCEPTED, INVALID, MALFORMED)
        ],
    )


def _parse_with_sentinel(text: Column, value_type: str) -> Column:
    """Parse a body and a trailing sentinel into ``values``; ``unreadable`` is set on a parse error.

    ``from_json`` stops after the first value and ignores the rest. A body is exactly one value
    only if the sentinel is parsed as the second element. The sentinel is a hash of the payload, so
    the payload cannot spoof it.
    """
    wrapped_json = F.concat(
        F.lit('{"values":['), text, F.lit(","), _sentinel_json(), F.lit("]}")
    )
    return F.from_json(
        wrapped_json,
        f"values array<{value_type}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def _sentinel() -> Column:
    return F.xxhash64("payload").cast("string")


def _sentinel_json() -> Column:
    return F.concat(F.lit('{"eventId":"'), _sentinel(), F.lit('"}'))


def _is_json(payload: Column) -> Column:
    parsed = _parse_with_sentinel(payload, "string")
    return parsed["unreadable"].isNull() & (
        F.get(parsed["values"], 1) == _sentinel_json()
    )


def _malformed_reason(payload: Column) -> Column:
    cases = [(_is_blank(payload), "empty"), (_is_json(payload), "not_object")]
    return first_matching_label(cases).otherwise("not_json")


def _quote_trade_fields(payload: Column) -> Column:
    """Convert numbers, objects and arrays in the payload's trade fields to JSON strings.

    Spark would otherwise parse decimals as doubles and re-serialize nested values. Quoting
    preserves the original text exactly.
    """
    has_nested_value = payload.rlike(_FIELD_KEY_PATTERN + r"[\[{]") & _is_json(payload)
    flat_payload = F.when(has_nested_value, _quote_nested(payload)).otherwise(payload)
    return F.regexp_replace(
        flat_payload, _FIELD_KEY_PATTERN + _JSON_NUMBER_PATTERN, '$1"$2"'
    )


def _quote_nested(json_text: Column) -> Column:
    """Replace each nested object or array in valid JSON with a string of its original text."""

    def depth_delta(token: Column) -> Column:
        return token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")

    def rewrite_token(token: Column, depth: Column) -> Column:
        escaped = F.regexp_replace(F.to_json(F.array(token)), r'\A\["|"\]\z', "")
        return (
            F.when((depth == 2) & (depth_delta(token) > 0), F.concat(F.lit('"'), token))
            .when((depth == 1) & (depth_delta(token) < 0), F.concat(token, F.lit('"')))
            .when(depth >= 2, escaped)
            .otherwise(token)
        )

    def rewrite_tokens(tokens: Column) -> Column:
        return F.array_join(
            F.zip_with(
                tokens, running_sum(F.transform(tokens, depth_delta)), rewrite_token
            ),
            "",
        )

    return let(
        F.regexp_extract_all(json_text, F.lit(_JSON_TOKEN_PATTERN), 0), rewrite_tokens
    )


def _is_blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(_NON_BLANK_PATTERN)


def _parse_price(text: Column) -> Column:
    """Parse a price to 18 decimal places; return null if it is non-numeric or overflows.

    The magnitude is checked as a double first because a decimal cast of ``1e-999999999`` would hang.
    """
    magnitude = F.abs(F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double")))
    return F.when(magnitude < 1e-19, F.lit(0).cast(MESSAGE_PRICE)).when(
        magnitude < 1e19, text.try_cast(MESSAGE_PRICE)
    )


def _exceeds_max_price(text: Column) -> Column:
    """Check the unrounded price against ``MAX_PRICE``; digits past 18 decimal places break ties."""
    price = F.col("price")
    digits = F.btrim(F.regexp_replace(text, r"[eE].*|[+.]", ""), F.lit("0"))
    exceeds_before_rounding = (price == MAX_PRICE) & (
        digits > str(MAX_PRICE).replace(".", "")
    )
    return price.isNull() | (price > MAX_PRICE) | exceeds_before_rounding


def _first_violation_per_field(body: Column) -> Column:
    rules = {
        "eventId": [(_is_blank(body["eventId"]), "blank")],
        "symbol": [
            (_is_blank(body["symbol"]), "blank"),
            (F.length(body["symbol"]) > MAX_SYMBOL_LENGTH, "too_long"),
        ],
        "price": [
            (body["price"].isNull(), "missing"),
            (~body["price"].rlike(_DECIMAL_PATTERN), "not_number"),
            (~body["price"].rlike(_POSITIVE_PATTERN), "not_positive"),
            (_exceeds_max_price(body["price"]), "too_large"),
        ],
        "volume": [
            (body["volume"].isNull(), "missing"),
            (F.col("volume").isNull(), "not_integer"),
            (F.col("volume") <= 0, "not_positive"),
        ],
        "eventTime": [(body["eventTime"].isNull(), "missing")],
    }
    return F.struct(
        *[first_matching_label(cases).alias(name) for name, cases in rules.items()]
    )
