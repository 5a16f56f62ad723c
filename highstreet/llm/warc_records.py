"""Serialise and parse WARC 1.1 (ISO 28500) records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1"
_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
# Standard profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"


class Capture(NamedTuple):
    """Identifiers for a record: a unique `name`, the page ID and the URL."""

    name: str
    page_id: int | None
    url: str | None


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a gzip member containing a response, or a revisit of `original` without the payload."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture.name, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(capture.url),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": _digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original.name, date),
        "WARC-Refers-To-Target-URI": _escape_uri(original.url),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record that starts each file, as one gzip member."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: highstreet\r\nformat: WARC File Format 1.1\r\n"
    )


def read_pages(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield responses and revisits from an uncompressed stream. Raise ValueError on digest mismatch."""
    while version := stream.readline():
        if version.rstrip() != _VERSION:
            raise ValueError(f"Not the start of a WARC record: {version[:40]!r}")
        headers = _fields(iter(lambda: stream.readline().rstrip(), b""))
        block = stream.read(int(headers["Content-Length"]))
        stream.read(len(_BLANK_LINE))
        _verify_digest(headers, "WARC-Block-Digest", block)
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["WARC-Type"] == "response"
    if is_response:
        _verify_digest(headers, "WARC-Payload-Digest", payload)

    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    return {
        "page_id": get_int_header("WARC-Page-ID"),
        "url": headers["WARC-Target-URI"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "payload_bytes": int(
            _fields(iter(http_headers.split(_LINE_END)[1:]))["Content-Length"]
        ),
        "payload_digest": headers["WARC-Payload-Digest"],
        "refers_to": get_int_header("WARC-Refers-To-Page-ID"),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": payload if is_response else None,
    }


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in headers.items()
        if value is not None
    ]
    record = _LINE_END.join([_VERSION, *lines]) + _BLANK_LINE + block + _BLANK_LINE
    return gzip.compress(record, compresslevel=6, mtime=0)


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name: value.strip() for name, _, value in pairs}


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    if headers[header_name] != _digest(content):
        raise ValueError(
            f"Wrong {header_name} in the record {headers['WARC-Record-ID']}"
        )


def _digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _record_id(name: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{name}').urn}>"


def _escape_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so the URL cannot break a header."""
    return quote(url or _NO_URL, safe=string.punctuation)
