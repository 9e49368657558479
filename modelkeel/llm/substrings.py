"""Remove substrings that already occur in an earlier document, using a distributed sparse suffix array.

1. Suffixes starting at anchors (see ``anchors``) are range-partitioned by prefix, using splitters drawn
   from a sample. Each suffix is shuffled with only the bytes of the windows that selected its anchor.
2. Each bucket sorts its suffixes with multikey quicksort. Only prefixes that occur in multiple documents
   are sorted further: first by whole segment, then by individual window for the segments that differ.
3. The full sort key is (prefix, window, ``doc_id``), so even a very frequent substring is spread over as
   many buckets as needed. A splitter is an actual window and the last entry of its bucket; the next
   bucket compares its own entries with it, which detects duplicate windows across the boundary.
   Duplicates of such a substring within one block of documents are resolved map-side, before the shuffle.

The result is exact: comparisons use bytes rather than hashes, and sampling only affects bucket balance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import SettingsError
from modelkeel.llm.anchors import MAX_WINDOW, MIN_WINDOW, SEGMENT_TYPES, Segments
from modelkeel.llm.arrays import (
    binary_column,
    rebatch_by_bytes,
    eight_byte_words,
    flat_bytes,
    splitmix64,
    sizes_to_offsets,
    iter_row_slices,
    concat_ranges,
    run_offsets,
)
from modelkeel.llm.corpus import deduplicate_by_id, text_or_empty
from modelkeel.llm.execution import choose_group_count, stored, stores_only_its_result
from modelkeel.llm.multikey import sort_strings
from modelkeel.llm.parcels import (
    PAYLOAD_SCHEMA,
    choose_bucket_size,
    group_by_bucket,
    partition_into_payloads,
    serialize_arrays,
    deserialize_arrays,
)

MIN_REPEAT_BYTES = 50
# Bytes of input text per bucket. Sorting its suffixes takes about 20x as much memory.
BUCKET_BYTES = 6 << 20
# Caps the number of splitters, which are collected and broadcast. Past this limit, buckets grow instead.
MAX_BUCKETS = 1 << 20
SAMPLES_PER_BUCKET = 64

_TEXT_BYTES_PER_PARCEL = 256
# Size of a window shuffled individually, relative to one shuffled as part of a segment.
_SINGLE_WINDOW_COST = 12
# Sentinel anchor for a segment that is already known to be a duplicate.
_RESOLVED = -1
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    whole_characters: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
    n_passes: int = 2,
) -> DataFrame:
    """Remove from ``text`` all substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matches are computed on the original input and never cross documents; repeats within a single document
    are kept. Adds ``spans``, the maximal duplicate byte ranges, and preserves the other columns. A character
    partly covered by a span is removed entirely; if ``whole_characters`` is false, removal is byte-exact and
    ``text`` is binary. Null text becomes empty. Rows with a null id are dropped and ids are deduplicated.

    The suffixes take about twice the space of the raw text. Each of the ``n_passes`` passes reads all texts
    and shuffles only its share of the buckets, so more passes use less disk.
    """
    if not MIN_WINDOW <= min_bytes <= MAX_WINDOW or n_passes < 1:
        raise SettingsError(
            f"min_bytes must be from {MIN_WINDOW} to {MAX_WINDOW}, and n_passes at least 1."
        )
    docs = (
        deduplicate_by_id(docs)
        .drop("spans")
        .withColumn("text", text_or_empty().cast("binary"))
    )
    spans = _find_duplicate_spans(
        docs.select(F.col("doc_id").cast("long"), "text"),
        min_bytes,
        bucket_bytes,
        n_passes,
    )
    with_spans = docs.join(spans.hint("shuffle_hash"), "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return with_spans.withColumn("text", _remove_spans(whole_characters))


@stores_only_its_result
def _find_duplicate_spans(
    texts: DataFrame, window: int, bucket_bytes: int, n_passes: int
) -> DataFrame:
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    bucket_bytes = choose_bucket_size(n_bytes, bucket_bytes, _TEXT_BYTES_PER_PARCEL)
    n_buckets = min(choose_group_count(spark, n_bytes, bucket_bytes), MAX_BUCKETS)
    stride = max(1, n_bytes // (n_buckets * SAMPLES_PER_BUCKET))
    splitters = spark.sparkContext.broadcast(_sample_splitters(texts, window, stride))

    def find_bucket_duplicates(bucket: int, table: pa.Table) -> pa.Table:
        boundary = _decode_sort_keys(
            splitters.value[max(bucket - 1, 0) : bucket], window
        )
        columns = deserialize_arrays(
            [serialize_arrays(boundary.columns()), *table["parcel"].to_pylist()],
            SEGMENT_TYPES,
        )
        span_batches = [
            _merge_spans(*spans)
            for spans in _find_duplicate_windows(Segments.of_columns(columns, window))
        ]
        spans = [np.concatenate(parts) for parts in zip(*span_batches, strict=True)]
        by_document = partition_into_payloads(
            splitmix64(spans[0].view(np.uint64)) % n_buckets,
            lambda rows: [column[rows] for column in spans],
        )
        return pa.Table.from_batches([by_document])

    def run_pass(turn: int) -> DataFrame:
        payloads = texts.mapInArrow(
            partial(
                _partition_suffixes, splitters, window, bucket_bytes, turn, n_passes
            ),
            PAYLOAD_SCHEMA,
        )
        grouped = group_by_bucket(payloads, len(splitters.value) // n_passes + 1)
        return stored(
            grouped.applyInArrow(
                lambda key, rows: find_bucket_duplicates(
                    key[0].as_py() * n_passes + turn, rows
                ),
                PAYLOAD_SCHEMA,
            )
        )

    span_payloads = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    return span_payloads.groupBy("bucket").applyInArrow(
        _spans_by_document, _SPANS_SCHEMA
    )


def _sort_keys(windows: Segments) -> np.ndarray:
    """Encode each window as a row of bytes that sorts in suffix array order: prefix, window, ``doc_id``."""
    doc_ids = (
        (windows.doc_id.view(np.uint64) ^ (1 << 63))
        .astype(">u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    prefixes = windows.bytes_from(windows.anchor, windows.leading_bytes)
    return np.hstack([prefixes, windows.bytes_from(0, windows.window), doc_ids])


def _decode_sort_keys(keys: np.ndarray, window: int) -> Segments:
    """Decode sort keys back into windows."""
    doc_ids = (keys[:, -8:].copy().view(">u8").ravel() ^ (1 << 63)).astype(np.int64)
    texts = binary_column(
        keys[:, -8 - window : -8].flatten(), window * np.arange(len(keys) + 1)
    )
    return Segments.of_texts(pa.array(doc_ids), texts, window)


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _sample_splitters(texts: DataFrame, window: int, stride: int) -> np.ndarray:
    """Sample one in ``stride`` windows, sort them on the cluster and return keys that split the work evenly."""
    key_width = _sort_keys(
        Segments.of_texts(pa.array([0]), pa.array([b""]), window)
    ).shape[1]

    def encode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _sort_keys(Segments.of_texts(batch["doc_id"], batch["text"], window))
            yield pa.record_batch(
                {
                    "key": binary_column(
                        keys.ravel(), key_width * np.arange(len(keys) + 1)
                    )
                }
            )

    def select_splitters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = flat_bytes(batch["key"])[0].reshape(-1, key_width)
            # Distinct windows that share a prefix will be shuffled individually, so they need smaller buckets.
            matches_previous = keys[1:] == keys[:-1]
            is_single = matches_previous[:, : -8 - window].all(
                axis=1
            ) & ~matches_previous[:, :-8].all(axis=1)
            cumulative_cost = sizes_to_offsets(
                np.where(is_single, _SINGLE_WINDOW_COST, 1)
            )
            yield batch.take(run_offsets(cumulative_cost // SAMPLES_PER_BUCKET)[:-1])

    first = 1 + F.pmod(F.xxhash64("doc_id"), F.lit(stride))
    last = F.length("text") - window + 1
    position = F.explode(
        F.when(
            first <= last,
            F.sequence(first, last.cast("long"), F.lit(stride).cast("long")),
        )
    )
    window_text = F.substring("text", F.col("place").cast("int"), window).alias("text")
    sample = (
        texts.withColumn("place", position)
        .select("doc_id", window_text)
        .mapInArrow(encode_keys, "key binary")
    )
    splitters = stored(
        sample.distinct().orderBy("key").mapInArrow(select_splitters, "key binary")
    )
    splitters = splitters.filter(
        F.pmod(F.xxhash64("key"), F.lit(splitters.count() // MAX_BUCKETS + 1)) == 0
    )
    return np.frombuffer(
        b"".join(sorted(splitters.toArrow()["key"].to_pylist())), np.uint8
    ).reshape(-1, key_width)


def _partition_suffixes(
    splitters: Broadcast,
    window: int,
    block_bytes: int,
    turn: int,
    n_passes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign segments to buckets. A segment that shares its prefix with a splitter is partitioned per window."""

    def to_payloads(segments: Segments, buckets: np.ndarray) -> pa.RecordBatch:
        pass_rows = np.flatnonzero(buckets % n_passes == turn)
        return partition_into_payloads(
            buckets[pass_rows] // n_passes,
            lambda rows: segments[pass_rows[rows]].columns(),
        )

    for block in rebatch_by_bytes(batches, "text", block_bytes):
        block_segments = Segments.of_texts(block["doc_id"], block["text"], window)
        words = eight_byte_words(block_segments.data, ">u8")
        splitter_prefixes = _as_strings(
            splitters.value[:, : block_segments.leading_bytes]
        )
        for rows in iter_row_slices(
            sizes_to_offsets(block_segments.lengths), 5 * block_bytes
        ):
            segments = block_segments[rows]
            prefixes = _as_strings(
                segments.bytes_from(segments.anchor, segments.leading_bytes)
            )
            buckets = np.searchsorted(splitter_prefixes, prefixes)
            on_boundary = (
                splitter_prefixes.take(buckets, mode="clip") == prefixes
                if len(splitter_prefixes)
                else np.zeros(len(segments), bool)
            )
            yield to_payloads(segments[~on_boundary], buckets[~on_boundary])
            boundary_segments, is_duplicate = _find_duplicate_segments(
                segments[on_boundary], words, np.array([0, on_boundary.sum()])
            )
            resolved = replace(
                boundary_segments[is_duplicate],
                anchor=np.full(is_duplicate.sum(), _RESOLVED),
            )
            boundary_segments = boundary_segments[~is_duplicate]
            yield to_payloads(
                resolved,
                splitmix64(resolved.doc_id.view(np.uint64))
                % (len(splitter_prefixes) + 1),
            )
            for chunk in iter_row_slices(
                sizes_to_offsets(boundary_segments.n_windows), block_bytes // window
            ):
                windows = boundary_segments[chunk].single_windows()
                yield to_payloads(
                    windows,
                    np.searchsorted(
                        _as_strings(splitters.value), _as_strings(_sort_keys(windows))
                    ),
                )


def _exceeds_min_doc_id(sorted_segments: Segments, runs: np.ndarray) -> np.ndarray:
    return sorted_segments.doc_id > np.repeat(
        np.minimum.reduceat(sorted_segments.doc_id, runs[:-1]), np.diff(runs)
    )


def _find_duplicate_segments(
    segments: Segments, words: np.ndarray, groups: np.ndarray
) -> tuple[Segments, np.ndarray]:
    """Return the segments sorted within each group, and a mask of those duplicated in a document with a smaller id."""
    order, runs = sort_strings(words, segments.at, segments.lengths, groups)
    sorted_segments = segments[order]
    return sorted_segments, _exceeds_min_doc_id(sorted_segments, runs)


def _find_duplicate_windows(
    segments: Segments,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sort a bucket and yield (doc_id, start, end) for windows that also occur in a document with a smaller id."""
    words = eight_byte_words(segments.data, ">u8")

    def keep_multi_doc_groups(
        sorted_segments: Segments, groups: np.ndarray
    ) -> tuple[Segments, np.ndarray]:
        selected = np.flatnonzero(
            np.logical_or.reduceat(
                _exceeds_min_doc_id(sorted_segments, groups), groups[:-1]
            )
        )
        sizes = np.diff(groups)[selected]
        return sorted_segments[
            concat_ranges(groups[selected], sizes)
        ], sizes_to_offsets(sizes)

    def to_spans(duplicates: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            duplicates.doc_id,
            duplicates.start,
            duplicates.start + duplicates.lengths,
        )

    yield to_spans(segments[segments.anchor == _RESOLVED])
    segments = segments[segments.anchor != _RESOLVED]
    single_group = np.array([0, len(segments)])
    order, groups = sort_strings(
        words, segments.at + segments.anchor, segments.leading_bytes, single_group
    )
    segments, groups = keep_multi_doc_groups(segments[order], groups)

    segments, is_duplicate = _find_duplicate_segments(segments, words, groups)
    yield to_spans(segments[is_duplicate])
    segments, groups = keep_multi_doc_groups(
        segments[~is_duplicate], sizes_to_offsets(~is_duplicate)[groups]
    )

    window_groups = sizes_to_offsets(segments.n_windows)[groups]
    for chunk in iter_row_slices(window_groups, 1 << 17):
        windows = segments[groups[chunk.start] : groups[chunk.stop]].single_windows()
        offsets = (
            window_groups[chunk.start : chunk.stop + 1] - window_groups[chunk.start]
        )
        windows, is_duplicate = _find_duplicate_segments(windows, words, offsets)
        yield to_spans(windows[is_duplicate])


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each document's overlapping or adjacent spans and return them in sorted order."""
    distinct_ids, doc_index = np.unique(doc_ids, return_inverse=True)
    starts = np.sort(doc_index << 32 | starts)
    ends = np.sort(doc_index << 32 | ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_run_start]
    ends = ends[np.roll(is_run_start, -1)]
    return distinct_ids[starts >> 32], starts.astype(np.int32), ends.astype(np.int32)


def _spans_by_document(table: pa.Table) -> pa.Table:
    doc_ids, starts, ends = _merge_spans(
        *deserialize_arrays(table["parcel"].to_pylist(), [np.int64, np.int32, np.int32])
    )
    offsets = run_offsets(doc_ids)
    spans = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return pa.table({"doc_id": doc_ids[offsets[:-1]], "spans": spans})


def _remove_spans(whole_characters: bool) -> Column:
    """Remove ``spans`` from the binary ``text`` in a UDF. Spark's ``substring`` would copy the whole text per span."""

    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        offsets = [
            0,
            *(offset for span in spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        pieces = (text[start:end] for start, end in batched(offsets, 2))
        if whole_characters and spans:
            pieces = (piece.decode(errors="ignore").encode() for piece in pieces)
        return b"".join(pieces)

    @F.arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(strip_spans, (text.as_py() for text in texts), spans.to_pylist()),
            pa.binary(),
        )

    return strip_spans_udf("text", "spans").cast(
        "string" if whole_characters else "binary"
    )
