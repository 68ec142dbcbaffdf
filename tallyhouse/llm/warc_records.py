"""Serialization and parsing of WARC 1.1 ``response`` and ``revisit`` records (ISO 28500) for HTML pages."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote

VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Placeholder for pages without a URL, since WARC requires a target URI.
UNKNOWN_URI = "about:invalid"

_BLANK_LINE = b"\r\n\r\n"


class Page(NamedTuple):
    page_id: int | None
    url: str | None

    def uri(self) -> str:
        """Return the URL with whitespace, control and non-ASCII characters percent-encoded for safe use in a header."""
        return quote(self.url, safe=string.punctuation) if self.url else UNKNOWN_URI

    def record_id(self, digest: bytes) -> str:
        """Return a deterministic record id, so that any task can write a revisit without waiting for its response."""
        return uuid.uuid5(
            uuid.NAMESPACE_URL, f"{self.uri()} {self.page_id} {digest.hex()}"
        ).urn


def format_record(
    page: Page, payload: bytes, original: Page | None, date: str
) -> tuple[str, bytes]:
    """Return the page's record id and serialized record: a revisit if ``original`` is given, otherwise a response."""
    digest = hashlib.sha1(payload).digest()
    record_id = page.record_id(digest)
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": page.uri(),
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": f"<{original.record_id(digest)}>",
            "WARC-Refers-To-Target-URI": original.uri(),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_header(VERSION, fields) + block + _BLANK_LINE


def parse_records(content: bytes) -> Iterator[dict]:
    """Parse concatenated records written by ``format_record``. Raise on a truncated record or a digest mismatch."""
    position = 0
    while position < len(content):
        version, fields, start = _parse_header(content, position)
        end = start + int(fields["Content-Length"])
        position = end + len(_BLANK_LINE)
        if version != VERSION or content[end:position] != _BLANK_LINE:
            raise ValueError(f"malformed record {fields.get('WARC-Record-ID')}")
        yield _record_to_row(fields, content[start:end])


def _record_to_row(fields: Mapping[str, str], block: bytes) -> dict:
    _, http_fields, start = _parse_header(block, 0)
    payload = block[start:] if fields["WARC-Type"] == "response" else None
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if payload is not None and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(page_id) if page_id else None,
        "url": (
            None
            if fields["WARC-Target-URI"] == UNKNOWN_URI
            else fields["WARC-Target-URI"]
        ),
        "payload": payload,
        "payload_bytes": (
            int(http_fields["Content-Length"]) if payload is None else len(payload)
        ),
        "payload_digest": digest.hex(),
        "refers_to": int(refers_to) if refers_to else None,
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
    }


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(content: bytes, start: int) -> tuple[str, dict[str, str], int]:
    """Parse the header at ``start`` and return its first line, its fields and the offset of the body."""
    end = content.index(_BLANK_LINE, start)
    first_line, *lines = content[start:end].decode().split("\r\n")
    return (
        first_line,
        dict(line.split(": ", 1) for line in lines),
        end + len(_BLANK_LINE),
    )
