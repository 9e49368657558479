"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

# An extension field, which other readers ignore.
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"


def format_record(capture: dict, collection: str) -> bytes:
    """Serialize a capture as a response record, or as a revisit record if it has an ``original``.

    Record ids are derived from ``collection`` and the page id, so a revisit's response id needs no lookup.
    """

    def make_record_id(page: dict) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{collection}#{page['page_id']}').urn}>"
        )

    def format_target_uri(page: dict) -> str:
        return re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or UNKNOWN_URL,
        )

    original = capture["original"]
    block = (
        capture["http_head"] + _BLANK_LINE + (b"" if original else capture["payload"])
    )
    digest = (
        bytes.fromhex(original["payload_digest"])
        if original
        else hashlib.sha1(capture["payload"]).digest()
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(capture),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": format_target_uri(capture),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        PAGE_ID_FIELD: capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": format_target_uri(original),
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_archive(content: bytes, name: str) -> Iterator[dict]:
    """Yield the response and revisit records of a plain or gzipped archive. Corrupt records raise an error."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version in filter(bytes.strip, iter(stream.readline, b"")):
            if not version.startswith(b"WARC/"):
                raise ValueError("a record doesn't start with its version")
            fields = {}
            while line := stream.readline().strip():
                field, _, value = line.partition(b":")
                fields[field.decode().lower()] = value.strip().decode(errors="replace")
            block = stream.read(size := int(fields["content-length"]))
            if len(block) < size:
                raise ValueError("a record is cut off")
            if fields.get("warc-type") in ("response", "revisit"):
                yield _parse_capture(fields, block)
    except (ValueError, KeyError, EOFError, OSError) as error:
        raise ValueError(f"The archive {name} is damaged: {error}") from error


def _parse_capture(fields: dict[str, str], block: bytes) -> dict:
    http_head, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["warc-type"] == "response"
    page_id = fields.get(PAGE_ID_FIELD.lower())
    header_digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    header_digest = (
        base64.b32decode(header_digest, casefold=True).hex()
        if len(header_digest) == 32
        else header_digest.lower()
    )
    return {
        "page_id": page_id and int(page_id),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": (
            hashlib.sha1(payload).hexdigest() if is_response else header_digest
        ),
        "payload_bytes": len(payload) if is_response else None,
        "http_head": http_head,
        "payload": payload if is_response else None,
    }
