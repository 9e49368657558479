"""WARC archives deduplicate repeated payloads and round-trip every page losslessly."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest

from modelkeel.errors import InputError
from modelkeel.llm import warc
from modelkeel.llm.corpus import SCHEMAS
from modelkeel.llm.warc_records import parse_archive
from modelkeel.session import create_local_df
from tests.helpers import collect_by_key, records

# Synthetic pages, including a body that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    *((page_id, f"https://example.org/{page_id}", "é" * 500) for page_id in range(600)),
    (700, "https://example.org/a", "x" * 999),
    (701, "https://example.org/b", "x" * 999),
    (702, None, None),
    (703, "https://example.org/\r\nWARC-Type: revisit", ""),
    (704, "https://example.org/c", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0\0"),
    (705, "https://example.org/huge", "long " * 4_000_000),
]


def _make_captures(spark, pages):
    pages_df = create_local_df(
        spark,
        (dict(zip(["page_id", "url", "html"], page)) for page in pages),
        SCHEMAS["pages"],
    )
    return warc.pages_to_captures(
        pages_df.selectExpr("*", "1 AS payload", "2 AS original"),
        datetime(2025, 3, 4, tzinfo=UTC),
    )


def _make_third_party_record(record_type, record_id, payload):
    """Build a third-party-style WARC record, where revisits reference the original by digest only."""
    block = b"HTTP/1.1 404 Not Found\r\n\r\n" + (
        payload if record_type == "response" else b""
    )
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_edge_case_pages_round_trip(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        _make_captures(
            spark, [*PAGES, PAGES[0], (None, "https://example.org", "no id")]
        ),
        str(archive_dir),
    )
    actual = collect_by_key(
        warc.resolve_revisits(warc.read_archives(spark, str(archive_dir))), "page_id"
    )
    assert (
        len(actual) == len({row["record_id"] for row in actual.values()}) == len(PAGES)
    )
    for page_id, _, html in PAGES:
        row, payload = actual[page_id], (html or "").encode()
        assert (row["payload"], row["payload_bytes"]) == (payload, len(payload))
        assert (row["payload_digest"], row["date"]) == (
            hashlib.sha1(payload).hexdigest(),
            "2025-03-04T00:00:00Z",
        )
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", 599) if page_id < 599 else ("response", None)
        )
    assert (actual[702]["url"], actual[703]["url"]) == (
        "about:blank",
        "https://example.org/%0D%0AWARC-Type:%20revisit",
    )

    members = []
    remaining = b"".join(file.read_bytes() for file in archive_dir.glob("*.warc.gz"))
    while remaining:
        members.append((decompressor := zlib.decompressobj(31)).decompress(remaining))
        remaining = decompressor.unused_data
    # Each record is a separate gzip member, and an empty member follows the oversized page.
    assert sorted(member[:10] for member in members) == [
        b"",
        *[b"WARC/1.1\r\n"] * len(PAGES),
    ]
    assert sum("éé".encode() in member for member in members) == 1


def test_only_single_record_archives_exceed_size_limit(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    sizes = [200_000, *range(0, 30_000, 500), 200_000]
    # Use random hex digits so that the pages compress poorly.
    pages = [
        (page_id, None, random.Random(page_id).randbytes(size).hex())
        for page_id, size in enumerate(sizes)
    ]
    warc.write_archives(
        _make_captures(spark, pages).coalesce(1),
        str(archive_dir),
        archive_bytes=100_000,
    )
    files = [file.read_bytes() for file in archive_dir.glob("*.warc.gz")]
    assert [
        len(list(parse_archive(file, "large"))) for file in files if len(file) > 100_000
    ] == [1, 1]
    assert len(files) < len(pages) / 3
    actual_df = warc.read_archives(spark, str(archive_dir)).selectExpr(
        "page_id", "string(payload)"
    )
    assert sorted(actual_df.collect()) == [
        (page_id, html) for page_id, _, html in pages
    ]


def test_third_party_archives_are_rewritten_with_new_headers(spark, tmp_path):
    (source := tmp_path / "source").mkdir()
    payload = b"p" * 2000
    (source / "a.warc").write_bytes(
        _make_third_party_record("warcinfo", 0, b"")
        + _make_third_party_record("revisit", 1, payload)
    )
    with pytest.raises(InputError, match="aren't there"):
        warc.deduplicate_archives(spark, str(source), f"{tmp_path}/target")
    (source / "b.warc.gz").write_bytes(
        gzip.compress(
            b"".join(_make_third_party_record("response", n, payload) for n in (2, 3))
        )
    )
    warc.deduplicate_archives(spark, str(source), f"{tmp_path}/target")
    actual = records(
        warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/target"))
    )
    assert sorted(row["record_type"] for row in actual) == [
        "response",
        "revisit",
        "revisit",
    ]
    assert {
        (row["payload"], row["http_head"], row["record_id"][:9]) for row in actual
    } == {(payload, b"HTTP/1.1 404 Not Found", "<urn:uuid")}


@pytest.mark.parametrize(
    "content", [b"no archive", _make_third_party_record("response", 1, b"payload")[:-8]]
)
def test_corrupt_archive_raises(content):
    with pytest.raises(ValueError, match="some.warc is damaged"):
        list(parse_archive(content, "some.warc"))


def test_empty_input_round_trips(spark, tmp_path):
    warc.write_archives(_make_captures(spark, []), f"{tmp_path}/none")
    assert (
        records(warc.resolve_revisits(warc.read_archives(spark, f"{tmp_path}/none")))
        == []
    )
