"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION_LINE = b"WARC/1.1\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed in a URI in addition to letters, digits and "_.-~" (RFC 3986).
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


class Capture(NamedTuple):
    """Metadata for a single fetch of a page, uniquely identified by `key`."""

    key: str
    page_id: int | None
    url: str | None
    date: str

    @property
    def uri(self) -> str:
        """The URL, percent-encoded to prevent header injection."""
        return quote(self.url, safe=_URI_SAFE_CHARS) if self.url else "about:blank"


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of `data` in WARC header format (`sha1:<base32>`)."""
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    )


def _make_record_id(key: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>"


def _encode_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    headers |= {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"".join([_VERSION_LINE, lines.encode(), b"\r\n", block, b"\r\n\r\n"]),
        6,
        mtime=0,
    )


def build_warcinfo_record(file_name: str, first_capture: Capture) -> bytes:
    """Build the `warcinfo` record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name} {first_capture.key}"),
        "WARC-Date": first_capture.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        headers, b"software: gridloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, content_type: str, original: Capture | None
) -> bytes:
    """Build a `response` record, or a `revisit` record that omits the payload if `original` already stores it."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture.key),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.uri,
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _encode_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original.key),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": original.date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _encode_gzip_member(headers | revisit_headers, http_headers)


def parse_headers(lines: list[bytes]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lowercase header name."""
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def read_records(compressed_stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record, raising an error if a record is corrupt."""
    with gzip.open(compressed_stream) as stream:
        while version := stream.readline():
            lines = []
            while line := stream.readline().rstrip(b"\r\n"):
                lines.append(line)
            headers = parse_headers(lines)
            block, terminator = stream.read(
                int(headers["content-length"])
            ), stream.read(4)
            if (version, format_sha1_digest(block), terminator) != (
                _VERSION_LINE,
                headers["warc-block-digest"],
                b"\r\n\r\n",
            ):
                raise ValueError(
                    f"WARC record {headers.get('warc-record-id')} is damaged"
                )
            yield headers, block
