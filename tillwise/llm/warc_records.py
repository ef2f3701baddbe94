"""Encode and decode WARC 1.1 (ISO 28500) response and revisit records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO
from urllib.parse import quote

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31


class CorruptArchiveError(ValueError):
    """Raised when a record or file does not match its digests, lengths or manifest entry."""


def digest(data: bytes) -> str:
    """Return the SHA-1 digest as uppercase base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page: Mapping[str, Any], copy_idx: int, date: str) -> bytes:
    """Encode a ``(page_id, url, payload)`` page as a response record, or as a revisit if ``original`` is set.

    Revisits need no payload because ``original`` provides the ``sha1`` and ``size``. All headers are derived
    deterministically from the arguments. ``copy_idx`` gives each duplicate row a unique record ID.
    """
    payload = page["payload"]
    original = page["original"]
    uri = _target_uri(page)
    payload_digest = (
        base64.b32encode(original["sha1"]).decode() if original else digest(payload)
    )
    size = original["size"] if original else len(payload)
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    block = http_header if original else http_header + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], uri, payload_digest, copy_idx),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _record_id(
                original["page_id"], _target_uri(original), payload_digest, 0
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return zlib.compress(
        _encode_header(VERSION, fields) + block + BLANK_LINE, wbits=GZIP_WBITS
    )


def decode_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield records from an uncompressed WARC stream, verifying their digests."""
    while first_line := stream.readline():
        if first_line.rstrip() != VERSION.encode():
            raise CorruptArchiveError(f"a record starts with {first_line[:40]!r}")
        fields = _parse_header_fields(
            list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        )
        block = stream.read(int(fields["Content-Length"]))
        if (
            stream.read(len(BLANK_LINE)) != BLANK_LINE
            or fields["WARC-Block-Digest"] != f"sha1:{digest(block)}"
        ):
            raise CorruptArchiveError(
                f"the block of {fields['WARC-Record-ID']} does not match its digest or length"
            )
        http_header, _, payload = block.partition(BLANK_LINE)
        is_response = fields["WARC-Type"] == "response"
        payload_digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if is_response and payload_digest != digest(payload):
            raise CorruptArchiveError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        yield {
            "page_id": _parse_optional_int(fields.get("Page-ID")),
            "url": fields["WARC-Target-URI"],
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "payload": payload if is_response else None,
            "payload_bytes": int(
                _parse_header_fields(http_header.split(b"\r\n")[1:])["Content-Length"]
            ),
            "payload_digest": payload_digest,
            "refers_to": _parse_optional_int(fields.get("Refers-To-Page-ID")),
            "refers_to_record": fields.get("WARC-Refers-To"),
        }


def _target_uri(page: Mapping[str, Any]) -> str:
    """Percent-encode spaces, control and non-ASCII characters in the page URL so it is safe to use in a header."""
    return quote(page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation)


def _record_id(
    page_id: int | None, uri: str, payload_digest: str, copy_idx: int
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {payload_digest} {copy_idx}').urn}>"


def _encode_header(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
