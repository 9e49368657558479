"""Adaptive prefix filtering: sort shingle sets by ascending document frequency and size prefixes by estimated cost.

If two ordered sets share ``o`` elements, their first ``size - o + m`` elements share at least ``m``. A longer
prefix matches more prefixes, but the additional required matches leave fewer candidate pairs to verify
(Wang, Li and Feng, 2012). Shingles unique to one document sort first and can never match, so they are
only counted. A document with too many of them cannot reach the similarity threshold and is pruned here.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.llm.arrays import (
    BLOCK_BYTES,
    rebatch_by_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from modelkeel.llm.execution import ROWS_PER_SALT, choose_group_count, stored
from modelkeel.llm.parcels import (
    PAYLOAD_SCHEMA,
    choose_bucket_size,
    group_by_bucket,
    partition_into_payloads,
    deserialize_arrays,
)
from modelkeel.llm.shingles import shingle_sets

MAX_MATCHES = 6
# Cost of one prefix match, measured in shingle comparisons.
SHINGLES_PER_MATCH = 8
BUCKET_SHINGLES = 1 << 20
# Caps the broadcast table of very common shingles, whose occurrences are spread over all buckets to avoid skew.
MAX_COMMON_SHINGLES = 200_000

_SHINGLES_PER_PAYLOAD = 64
_MIN_BLOCK_COUNT = 3
_SETS_SCHEMA = "doc_id long, size long, n_shared long, matches long, digest binary, prefix array<long>, shared array<long>"


def rank_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` per document and the ordered sets of documents that could reach similarity ``threshold``.

    Each set has its ``size``, the ``n_shared`` shingles also found in other documents (``shared``), their ``prefix``,
    the number of ``matches`` required with a smaller set's prefix, and a ``digest`` of its size and shared shingles.
    """
    spark = texts.sparkSession
    counts = stored(
        texts.mapInArrow(
            partial(_count_shingles, width), "doc_id long, shingle long, n long"
        )
    )
    sizes = counts.filter("doc_id IS NOT NULL").select(
        "doc_id", F.col("n").alias("n_shingles")
    )
    total_shingles = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    bucket_size = choose_bucket_size(
        total_shingles, BUCKET_SHINGLES, _SHINGLES_PER_PAYLOAD
    )
    n_buckets = choose_group_count(spark, total_shingles, bucket_size)
    shingle_counts = (
        counts.filter("doc_id IS NULL").groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    common_shingles = (
        shingle_counts.filter(F.col("n") > ROWS_PER_SALT)
        .orderBy(F.desc("n"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    common_broadcast = spark.sparkContext.broadcast(common_shingles.toArrow())

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(
            batches, "text", max(BLOCK_BYTES, 4 * bucket_size)
        ):
            yield _partition_by_shingle(batch, width, common_broadcast.value, n_buckets)

    def count_bucket_shingles(payloads: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_partition_shared_by_document(payloads, common_broadcast.value, n_buckets)]
        )

    def build_bucket_sets(payloads: pa.Table, set_sizes: pa.Table) -> pa.Table:
        return _build_ordered_sets(payloads, set_sizes.sort_by("doc_id"), threshold)

    shared_shingles = group_by_bucket(
        texts.mapInArrow(partition_shingles, PAYLOAD_SCHEMA), n_buckets
    ).applyInArrow(count_bucket_shingles, PAYLOAD_SCHEMA)
    bucketed_sizes = sizes.withColumn(
        "bucket", _document_bucket(F.col("doc_id"), n_buckets).cast("int")
    )
    return sizes, stored(
        shared_shingles.groupBy("bucket")
        .cogroup(bucketed_sizes.groupBy("bucket"))
        .applyInArrow(build_bucket_sets, _SETS_SCHEMA)
    )


def choose_match_counts(
    frequencies: np.ndarray, offsets: np.ndarray, overlap: np.ndarray
) -> np.ndarray:
    """Choose the match count with the lowest estimated cost for each ordered set that must share ``overlap`` shingles.

    Each prefix shingle produces one hit per other document that contains it. A candidate needs ``m`` hits,
    at least one of them in the shortest prefix, which bounds the number of candidates to verify.
    """
    n_shared = np.diff(offsets)
    cumulative_hits = sizes_to_offsets(frequencies - 1)
    matches = np.minimum(np.arange(1, MAX_MATCHES + 1)[:, None], overlap)
    prefix_hits = (
        cumulative_hits[offsets[1:] - overlap + matches] - cumulative_hits[offsets[:-1]]
    )
    cost = (
        prefix_hits
        + np.minimum(prefix_hits[0], prefix_hits / matches)
        * n_shared
        / SHINGLES_PER_MATCH
    )
    return 1 + cost.argmin(axis=0)


def _document_bucket(doc_id, n_buckets: int):
    """Bucket ``doc_id`` with a multiplicative hash that gives identical results for Spark columns and NumPy arrays."""
    prime = 2**31 - 1
    return (doc_id % prime + prime) * 48271 % prime % n_buckets


def _count_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set size, and per-batch shingle document frequencies of at least ``_MIN_BLOCK_COUNT``."""
    for batch in rebatch_by_bytes(batches, "text"):
        shingles, offsets = shingle_sets(batch["text"], width)
        null_shingles = pa.nulls(len(batch), pa.int64())
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "shingle": null_shingles, "n": np.diff(offsets)}
        )
        distinct, counts = np.unique(shingles.view(np.int64), return_counts=True)
        frequent_indices = np.flatnonzero(counts >= _MIN_BLOCK_COUNT)
        null_doc_ids = pa.nulls(len(frequent_indices), pa.int64())
        yield pa.record_batch(
            {
                "doc_id": null_doc_ids,
                "shingle": distinct[frequent_indices],
                "n": counts[frequent_indices],
            }
        )


def _lookup_common_counts(
    shingles: np.ndarray, common_shingles: pa.Table
) -> np.ndarray:
    """Look up each shingle's precomputed count in ``common_shingles``, defaulting to 0."""
    return (
        common_shingles["n"]
        .take(pc.index_in(shingles, common_shingles["shingle"]))
        .fill_null(0)
        .to_numpy()
    )


def _partition_by_shingle(
    batch: pa.RecordBatch, width: int, common_shingles: pa.Table, n_buckets: int
) -> pa.RecordBatch:
    hashes, offsets = shingle_sets(batch["text"], width)
    shingles = hashes.view(np.int64)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    buckets = ((hashes >> 32) * n_buckets >> 32).view(np.int64)
    is_common = _lookup_common_counts(shingles, common_shingles) > 0
    buckets[is_common] = _document_bucket(doc_ids[is_common], n_buckets)
    return partition_into_payloads(
        buckets, lambda indices: (shingles[indices], doc_ids[indices])
    )


def _partition_shared_by_document(
    payloads: pa.Table, common_shingles: pa.Table, n_buckets: int
) -> pa.RecordBatch:
    """Compute document frequencies, then partition shared shingles and their frequencies by document."""
    shingles, doc_ids = deserialize_arrays(
        payloads["parcel"].to_pylist(), [np.int64] * 2
    )
    order = np.argsort(shingles)
    shingles, doc_ids = shingles[order], doc_ids[order]
    offsets = run_offsets(shingles)
    common_counts = _lookup_common_counts(shingles[offsets[:-1]], common_shingles)
    frequencies = np.repeat(
        np.where(common_counts > 0, common_counts, np.diff(offsets)), np.diff(offsets)
    )
    columns = [column[frequencies > 1] for column in (shingles, frequencies, doc_ids)]
    return partition_into_payloads(
        _document_bucket(columns[-1], n_buckets),
        lambda indices: [column[indices] for column in columns],
    )


def _build_ordered_sets(
    payloads: pa.Table, set_sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    shingles, frequencies, shingle_doc_ids = deserialize_arrays(
        payloads["parcel"].to_pylist(), [np.int64] * 3
    )
    doc_ids, sizes = set_sizes["doc_id"].to_numpy(), set_sizes["n_shingles"].to_numpy()
    doc_indices = np.searchsorted(doc_ids, shingle_doc_ids)
    n_shared = np.bincount(doc_indices, minlength=len(doc_ids))
    is_candidate = (sizes > 0) & (n_shared >= _ceil_fraction(sizes, threshold))
    indices = np.flatnonzero(is_candidate[doc_indices])
    indices = indices[
        np.lexsort((shingles[indices], frequencies[indices], doc_indices[indices]))
    ]
    shingles, doc_ids, sizes, n_shared = (
        shingles[indices],
        doc_ids[is_candidate],
        sizes[is_candidate],
        n_shared[is_candidate],
    )
    offsets = sizes_to_offsets(n_shared)

    overlap_with_smaller = _ceil_fraction(sizes, threshold)
    overlap_with_larger = _ceil_fraction(sizes, 2 * threshold / (1 + threshold))
    matches = choose_match_counts(frequencies[indices], offsets, overlap_with_smaller)
    # The larger set in a pair determines the required match count, so each prefix must also support up to MAX_MATCHES.
    prefix_lengths = n_shared - np.maximum(
        np.minimum(overlap_with_smaller - matches, overlap_with_larger - MAX_MATCHES), 0
    )
    prefixes = pa.ListArray.from_arrays(
        sizes_to_offsets(prefix_lengths),
        shingles[concat_ranges(offsets[:-1], prefix_lengths)],
    )
    contents = (
        n.tobytes() + shingles[start:end].tobytes()
        for n, (start, end) in zip(sizes, pairwise(offsets))
    )
    digests = pa.array(
        (hashlib.sha256(content).digest() for content in contents), pa.binary()
    )
    columns = [
        doc_ids,
        sizes,
        n_shared,
        matches,
        digests,
        prefixes,
        pa.ListArray.from_arrays(offsets, shingles),
    ]
    return pa.table(
        columns, ["doc_id", "size", "n_shared", "matches", "digest", "prefix", "shared"]
    )


def _ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Return ``ceil(sizes * fraction)`` using integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)
