"""The subset of the WARC 1.1 record format (ISO 28500) needed to archive web pages."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_WARC_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNKNOWN_URL = "urn:x-page:unknown"
_COMPRESSION_LEVEL = 6
_GZIP_WRAPPER = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when an archive file fails validation against its record headers or the manifest."""


class Capture(NamedTuple):
    """Identifies a page in an archive. ``key`` is its content hash, and ``copy`` is its index among duplicate rows."""

    id: int | None
    key: int
    url: str | None
    copy: int = 0


def _compute_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _build_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else _UNKNOWN_URL
    )


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so that a reader can start at any record."""
    headers = {
        **headers,
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join(
        [_WARC_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WRAPPER)


def build_warcinfo_record(shard: int, file_number: int, date: str) -> bytes:
    """Build the compressed ``warcinfo`` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _build_record_id("warcinfo", shard, file_number, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: coppice\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page: Capture, payload: bytes, original: Capture | None, date: str
) -> bytes:
    """Build a page's compressed ``response`` record, or a ``revisit`` without the payload if ``original`` is given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page.id, page.key, page.copy, date),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page.url),
        "WARC-Payload-Digest": _compute_digest(payload),
        "Page-ID": page.id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if not original:
        return _build_gzip_member(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _build_record_id(
            original.id, original.key, original.copy, date
        ),
        "WARC-Refers-To-Target-URI": _format_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.id,
    }
    return _build_gzip_member(headers | revisit_headers, http_header)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers.get("Content-Length", 0)))
        if (version, _compute_digest(block), stream.read(4)) != (
            _WARC_VERSION,
            headers.get("WARC-Block-Digest"),
            _BLANK_LINE,
        ):
            raise CorruptArchiveError(
                f"record {headers.get('WARC-Record-ID')} is damaged"
            )
        yield headers, block


PAGE_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "payload binary, payload_bytes long, payload_digest string"
)


def read_pages(stream: BinaryIO) -> Iterator[tuple]:
    """Yield the page records of a decompressed file as ``PAGE_SCHEMA`` rows, verifying each record's digests."""
    for headers, block in _iter_records(stream):
        record_type = headers["WARC-Type"]
        url = headers.get("WARC-Target-URI")
        if record_type == "warcinfo":
            continue
        http_header, _, payload = block.partition(_BLANK_LINE)
        size = int(re.search(rb"Content-Length: (\d+)", http_header)[1])
        digest = headers["WARC-Payload-Digest"]
        if record_type == "response" and (size, digest) != (
            len(payload),
            _compute_digest(payload),
        ):
            raise CorruptArchiveError(
                f"the payload of record {headers['WARC-Record-ID']} is damaged"
            )
        page_id, refers_to = (
            value and int(value)
            for value in map(headers.get, ("Page-ID", "Refers-To-Page-ID"))
        )
        stored_payload = payload if record_type == "response" else None
        url = None if url == _UNKNOWN_URL else url
        yield page_id, url, headers[
            "WARC-Record-ID"
        ], record_type, refers_to, stored_payload, size, digest.removeprefix("sha256:")
