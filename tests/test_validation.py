"""Tests for request validation. All payloads, including the malformed ones, are synthetic."""

import json
import random
import re
from decimal import Decimal

import pytest

from tests.support import at, create_df
from tradebars.operators import validation
from tradebars.schemas import TRADE_REQUEST

VALID_FIELDS = {
    "eventId": '"e-1"',
    "symbol": '"VCB"',
    "price": "85.50",
    "volume": "1000",
    "eventTime": '"2026-04-02T10:00:00"',
}


def build_body(**overrides: str | None) -> str:
    fields = {
        name: raw_value
        for name, raw_value in (VALID_FIELDS | overrides).items()
        if raw_value is not None
    }
    return (
        "{"
        + ",".join(f'"{name}":{raw_value}' for name, raw_value in fields.items())
        + "}"
    )


def validate_payloads(spark, payloads):
    rows = [
        (request_id, at("10:00"), payload)
        for request_id, payload in enumerate(payloads)
    ]
    validated_df = validation.validate_requests(create_df(spark, TRADE_REQUEST, rows))
    return {row.payload: row for row in validated_df.collect()}


FIELD_ERROR_CASES = {
    build_body(): {},
    build_body(eventId='""'): {"eventId": "blank"},
    build_body(eventId='"\\t"'): {"eventId": "blank"},
    build_body(eventId=None): {"eventId": "blank"},
    build_body(symbol='"\u00a0"'): {},
    build_body(symbol='"TOOLONGSYMBOL"'): {"symbol": "too_long"},
    build_body(symbol='"' + " " * 12 + '"'): {"symbol": "blank"},
    build_body(price=None): {"price": "missing"},
    build_body(price="null"): {"price": "missing"},
    build_body(price="true"): {"price": "not_number"},
    build_body(price='"NaN"'): {"price": "not_number"},
    build_body(price='"41,75"'): {"price": "not_number"},
    build_body(price="[1]"): {"price": "not_number"},
    build_body(price="-10.00"): {"price": "not_positive"},
    build_body(price="0e5"): {"price": "not_positive"},
    build_body(price="-1e400"): {"price": "not_positive"},
    build_body(price="1e-999999999"): {},
    build_body(price="9999999.9999"): {},
    build_body(price="9.99999999990000e6"): {},
    build_body(price="9999999.99989999999999999999999"): {},
    build_body(price="9999999.99994"): {"price": "too_large"},
    build_body(price="9999999.99990000000000000000001"): {"price": "too_large"},
    build_body(price="1e400"): {"price": "too_large"},
    build_body(price='"85.5"', volume='"7"'): {},
    build_body(volume="0"): {"volume": "not_positive"},
    build_body(volume="100.0"): {"volume": "not_integer"},
    build_body(volume="1e2"): {"volume": "not_integer"},
    build_body(volume=str(2**63 - 1)): {},
    build_body(volume=str(2**63)): {"volume": "not_integer"},
    build_body(eventTime='"yesterday"'): {},
    build_body(eventTime="null"): {"eventTime": "missing"},
    build_body(eventId=None, eventid='"e-1"'): {"eventId": "blank"},
    build_body(venue='{"symbol":"","price":-1.5}'): {},
    build_body()[:-1] + ',"price":-1}': {"price": "not_positive"},
    build_body(price="-1")[:-1] + ',"price":1}': {},
    f" \n{build_body()}\r\n": {},
    "{}": dict.fromkeys(VALID_FIELDS, "missing")
    | {"eventId": "blank", "symbol": "blank"},
}
MALFORMED_BODY_CASES = {
    None: "empty",
    "": "empty",
    " \n\x01": "empty",
    "null": "not_object",
    "300": "not_object",
    '"text"': "not_object",
    f"[{build_body()}]": "not_object",
    "plain text": "not_json",
    build_body()[:-1]: "not_json",
    build_body().replace('"', "'"): "not_json",
    build_body(price="NaN"): "not_json",
    build_body(price="01.5"): "not_json",
    build_body()[:-1] + ",}": "not_json",
    build_body(symbol='"VCB\n'): "not_json",
    build_body() + " tail": "not_json",
    build_body() + "]": "not_json",
    f"{build_body()},{build_body()}": "not_json",
    f"{build_body()},{build_body()}]": "not_json",
    build_body() + build_body(): "not_json",
}


@pytest.fixture(scope="module")
def judged(spark):
    return validate_payloads(spark, [*FIELD_ERROR_CASES, *MALFORMED_BODY_CASES])


@pytest.mark.parametrize("payload", FIELD_ERROR_CASES)
def test_reports_first_failed_rule_per_field(judged, payload):
    assert judged[payload].errors == (FIELD_ERROR_CASES[payload] or None)
    assert judged[payload].verdict == (
        "invalid" if FIELD_ERROR_CASES[payload] else "accepted"
    )


@pytest.mark.parametrize("payload", MALFORMED_BODY_CASES)
def test_payload_is_malformed_unless_single_json_object(judged, payload):
    assert (judged[payload].verdict, judged[payload].flaw) == (
        "malformed",
        MALFORMED_BODY_CASES[payload],
    )


def test_preserves_scalar_values_and_decimal_precision(spark):
    payload = build_body(
        eventId="1.50", symbol='"\\u0076cb "', price="1234567.123456789012345678"
    )
    row = validate_payloads(spark, [payload])[payload]
    assert (row.event_id, row.symbol) == ("1.50", "vcb ")
    assert row.price == Decimal("1234567.123456789012345678")


def reference_validation_status(payload: str) -> str:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "malformed"
    if any(parsed.get(name) is None for name in VALID_FIELDS):
        return "invalid"
    event_id, symbol, price, volume = (
        str(parsed[name]) for name in list(VALID_FIELDS)[:4]
    )
    is_valid = (
        max(event_id, default=" ") > " "
        and max(symbol, default=" ") > " "
        and len(symbol) <= 10
        and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", price)
        and 0 < Decimal(price) <= validation.MAX_PRICE
        and re.fullmatch(r"[+-]?\d+", volume)
        and 0 < int(volume) < 2**63
    )
    return "accepted" if is_valid else "invalid"


def test_fuzzed_payloads_match_python_reference_validator(spark):
    rng = random.Random(7)
    payloads = set()
    while len(payloads) < 4000:
        text = build_body()
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            replacement = rng.choice(["", *'{}[]",:.-+eE019 \n\\'])
            text = text[:position] + replacement + text[position + rng.randint(0, 2) :]
        payloads.add(text)
    statuses = {
        payload: row.verdict
        for payload, row in validate_payloads(spark, payloads).items()
    }
    assert statuses == {
        payload: reference_validation_status(payload) for payload in payloads
    }
    assert set(statuses.values()) == {"accepted", "invalid", "malformed"}


def test_preserves_raw_values_with_nested_json_and_escaped_keys(spark):
    nested_json = '{ "price" : 1.50, "x":["]\\"", {}]\n}'
    escaped_key = '"pri\\u0063e"'
    payloads = [
        build_body(eventId=nested_json, symbol="[1e6]", eventTime="-0"),
        build_body(symbol="[1.000000000]"),
        build_body(price="9999999.99990000001").replace('"price"', escaped_key),
        build_body(price="1.123456789012345678").replace('"price"', escaped_key),
        build_body(eventId="[1,,2]"),
    ]
    rows = list(map(validate_payloads(spark, payloads).get, payloads))
    assert (rows[0].event_id, rows[0].symbol, rows[0].event_time) == (
        nested_json,
        "[1e6]",
        "-0",
    )
    assert (rows[0].verdict, rows[0].price) == ("accepted", Decimal("85.5"))
    assert (rows[1].errors, rows[2].errors) == (
        {"symbol": "too_long"},
        {"price": "too_large"},
    )
    assert (rows[3].price, rows[4].flaw) == (
        Decimal("1.123456789012345678"),
        "not_json",
    )
