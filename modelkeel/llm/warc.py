"""Read and write web archives (WARC) with deduplicated payloads.

To find the original of each payload, only headers are shuffled, keyed by payload digest. The other
captures become revisit records that reference it, and are joined back to their responses on read. File
I/O uses Spark's built-in writer and reader, so any file system Spark supports works and task retries
leave no orphaned files.

A *capture* is a row of ``page_id``, ``url``, ``date``, ``http_head`` and ``payload``.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelkeel.errors import InputError
from modelkeel.llm.arrays import rebatch_by_bytes
from modelkeel.llm.corpus import deduplicate_by_id, text_or_empty
from modelkeel.llm.execution import salted_join, stored
from modelkeel.llm.warc_records import format_record, parse_archive
from modelkeel.sources.folders import Location

# Below this size, a payload takes less space than the revisit headers that would reference it.
MIN_REVISIT_BYTES = 1000
# File size is capped because a task holds a whole file in memory when reading or writing it.
ARCHIVE_BYTES = 16 << 20

_HEADERS_SCHEMA = (
    "page_id long, record_id string, record_type string, url string, date string, refers_to_record string, "
    "payload_digest string, payload_bytes long"
)
_CAPTURE_COLUMNS = ("page_id", "url", "date", "http_head", "payload")


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages to HTTP 200 captures dated ``captured_at`` (default: now).

    The payload is ``html`` encoded as UTF-8, or empty if it is null.
    """
    payload = text_or_empty("html").cast("binary")
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    http_head = F.concat(F.lit(header_prefix), F.length(payload)).cast("binary")
    return pages.select(
        F.col("page_id").cast("long"), "url", F.lit(date), http_head, payload
    ).toDF(*_CAPTURE_COLUMNS)


def write_archives(
    captures: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per capture, with newly generated headers, to ``*.warc.gz`` files in the new ``folder``.

    Among identical payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id`` becomes
    the response and the rest become revisits. Rows with a null id are dropped and ids are deduplicated.
    A null URL is written as ``about:blank``, and control characters in URLs are escaped. A file exceeds
    ``archive_bytes`` only if it holds a single oversized record.
    """
    captures = deduplicate_by_id(
        captures.select(*_CAPTURE_COLUMNS), "page_id", "payload"
    )
    records = captures.join(
        _find_revisit_originals(captures, min_revisit_bytes), "page_id", "left"
    )
    records = records.withColumn(
        "payload", F.when(F.isnull("original"), F.col("payload")).otherwise(F.lit(b""))
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            capture
            for block in rebatch_by_bytes(batches, "payload")
            for capture in block.to_pylist()
        )
        for archive in _pack_archives(
            (_to_gzip_member(format_record(capture, folder)) for capture in rows),
            archive_bytes,
        ):
            # Strip the trailing zero byte; the text writer adds it back as the line separator.
            yield pa.record_batch(
                {"archive": pa.array([memoryview(archive)[:-1]], pa.binary())}
            )

    lines = records.mapInArrow(compress, "archive binary").select(
        F.col("archive").cast("string")
    )
    with Location(
        captures.sparkSession, folder
    ).publishing() as staging, ThreadPoolExecutor(16) as pool:
        lines.write.option("maxRecordsPerFile", 1).text(
            staging.path, "none", lineSep="\0"
        )
        list(
            pool.map(
                lambda name: (staging / name).move_to(
                    staging / name.replace(".txt", ".warc.gz")
                ),
                staging.names(),
            )
        )


def read_archives(
    spark: SparkSession, folder: str, with_content: bool = True
) -> DataFrame:
    """Read the response and revisit records from all ``*.warc`` and ``*.warc.gz`` files.

    Each file must fit in a task's memory. A response's ``payload_digest`` (hex SHA-1) and ``payload_bytes``
    are computed from the payload rather than taken from its headers. Records written by other tools get
    a hash of their record id as ``page_id``.
    """
    schema = StructType.fromDDL(
        _HEADERS_SCHEMA + (", http_head binary, payload binary" if with_content else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                for records in batched(
                    parse_archive(content.as_py(), path.as_py()), 500
                ):
                    yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    records = files.select("path", "content").mapInArrow(parse, schema)
    return records.withColumn("page_id", F.coalesce("page_id", F.xxhash64("record_id")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response's payload, payload size and ``page_id`` (as ``refers_to``).

    The join key is the referenced record id, falling back to the payload digest. ``refers_to`` is
    null for responses and for revisits with no matching response in ``records``.
    """
    records = stored(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_columns)
    revisits = revisits.withColumn(
        "target", F.coalesce("refers_to_record", "payload_digest")
    )
    response_keys = responses.select(
        F.explode(F.array("record_id", "payload_digest")).alias("target"), "page_id"
    )
    revisit_counts = revisits.groupBy("target").count()
    targets = (
        response_keys.groupBy("target")
        .agg(F.max("page_id").alias("page_id"))
        .join(revisit_counts, "target")
    )
    originals = (
        responses.select("page_id", *payload_columns)
        .join(stored(targets), "page_id")
        .dropDuplicates(["target"])
    )
    originals = stored(originals.withColumnRenamed("page_id", "refers_to"))
    resolved = salted_join(
        revisits, originals, "target", uses="count", by="page_id", how="left"
    )
    return responses.unionByName(
        resolved.drop("target", "count"), allowMissingColumns=True
    )


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Rewrite the archives in ``source`` to ``target``, deduplicating payloads across all files."""
    captures = resolve_revisits(read_archives(spark, source))
    if not captures.where("payload_bytes IS NULL").isEmpty():
        raise InputError(
            f"Some revisit records in {source} refer to responses that aren't there."
        )
    write_archives(captures, target, min_revisit_bytes)


def _find_revisit_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``page_id`` of each capture to write as a revisit, with the headers of its ``original``."""
    # SHA-1 collisions can be crafted, so a second hash must match too.
    digests = F.struct(
        F.sha1("payload").alias("sha1"), F.xxhash64("payload").alias("check")
    ).alias("digests")
    headers = stored(
        captures.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "url", "date", digests
        )
    )
    original = F.max(
        F.struct(
            "page_id", "url", "date", F.col("digests.sha1").alias("payload_digest")
        )
    ).alias("original")
    duplicate_groups = stored(
        headers.groupBy("digests").agg(original, F.count("*").alias("n")).where("n > 1")
    )
    joined = salted_join(
        headers.select("page_id", "digests"),
        duplicate_groups,
        "digests",
        uses="n",
        by="page_id",
    )
    return stored(
        joined.where("page_id != original.page_id").select("page_id", "original")
    )


def _to_gzip_member(record: bytes) -> bytes:
    """Compress a record into a gzip member, ensuring the output ends in a zero byte.

    A member ends with the most significant byte of the uncompressed length. For records of 16 MiB or
    more that byte is nonzero, so an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)


def _pack_archives(members: Iterable[bytes], max_bytes: int) -> Iterator[bytearray]:
    """Concatenate gzip members into files of at most ``max_bytes``. An oversized member gets its own file."""
    archive = bytearray()
    for member in members:
        if archive and len(archive) + len(member) > max_bytes:
            yield archive
            archive = bytearray()
        archive += member
    if archive:
        yield archive
