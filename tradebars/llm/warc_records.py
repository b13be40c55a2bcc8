"""Encode and decode WARC 1.1 response and revisit records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
# Standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "refers_to_record string, payload_bytes long, payload_digest string, payload binary"
)


def encode_record(page: dict, duplicate_index: int, date: str) -> bytes:
    """Serialize a page as a WARC record.

    ``duplicate_index`` is the number of identical rows preceding this one. Revisit records include
    the HTTP headers but omit the payload. Page IDs are stored in two extension headers.
    """
    original = page["original"]
    is_revisit = original is not None and (
        original["identity"] != page["identity"] or duplicate_index > 0
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = (
        b"HTTP/1.1 200 OK\r\n"
        + _encode_headers(http_headers)
        + (b"" if is_revisit else page["payload"])
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["identity"], duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation) or "about:blank",
        "WARC-Payload-Digest": _format_digest(page["sha1"]),
        "WARC-Block-Digest": _compute_digest(block),
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        warc_headers["WARC-Refers-To"] = _record_id(original["identity"], 0)
        warc_headers["WARC-Refers-To-Date"] = date
        warc_headers["Refers-To-Page-ID"] = original["page_id"]
    warc_headers["Content-Type"] = "application/http; msgtype=response"
    warc_headers["Content-Length"] = len(block)
    return VERSION_LINE + _encode_headers(warc_headers) + block + BLANK_LINE


def decode_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse responses and revisits from an uncompressed stream into ``RECORD_SCHEMA`` rows.

    Raises ValueError if a record is truncated or fails digest validation.
    """
    while line := stream.readline():
        if line != VERSION_LINE:
            raise ValueError(f"expected a WARC 1.1 record, found {line[:40]!r}")
        warc_headers = _parse_headers(iter(lambda: stream.readline().rstrip(), b""))
        record_id = warc_headers["WARC-Record-ID"]
        record_type = warc_headers["WARC-Type"]
        block = stream.read(int(warc_headers["Content-Length"]))
        http_head, _, payload = block.partition(BLANK_LINE)
        if (
            stream.read(4) != BLANK_LINE
            or _compute_digest(block) != warc_headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"the block of {record_id} is damaged")
        if (
            record_type == "response"
            and _compute_digest(payload) != warc_headers["WARC-Payload-Digest"]
        ):
            raise ValueError(f"the payload of {record_id} does not match its digest")
        yield {
            "page_id": _parse_optional_int(warc_headers.get("Page-ID")),
            "url": warc_headers["WARC-Target-URI"],
            "record_id": record_id,
            "record_type": record_type,
            "refers_to": _parse_optional_int(warc_headers.get("Refers-To-Page-ID")),
            "refers_to_record": warc_headers.get("WARC-Refers-To"),
            "payload_bytes": int(
                _parse_headers(http_head.splitlines()[1:])["Content-Length"]
            ),
            "payload_digest": warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": payload if record_type == "response" else None,
        }


def _encode_headers(headers: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return "".join(lines).encode() + b"\r\n"


def _parse_headers(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _record_id(row_hash: bytes, duplicate_index: int) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{row_hash.hex()}/{duplicate_index}').urn}>"
    )


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _compute_digest(content: bytes) -> str:
    return _format_digest(hashlib.sha1(content).digest())


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
