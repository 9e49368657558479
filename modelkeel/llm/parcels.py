"""Shuffle large numbers of small records as one compressed payload row per input batch and target bucket.

Shuffling records of a few bytes as individual rows would take several times their size and be far slower.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from modelkeel.llm.arrays import sizes_to_offsets, run_offsets

PAYLOAD_SCHEMA = "bucket int, parcel binary"


def choose_bucket_size(total_size: int, min_size: int, payload_size: int) -> int:
    """Return a bucket size large enough that a batch of the same size sends ``payload_size`` to each bucket."""
    return max(min_size, isqrt(total_size * payload_size))


def serialize_arrays(columns: Sequence[np.ndarray]) -> bytes:
    """Serialise arrays, which may differ in length, into one compressed payload."""
    sizes = np.array([column.nbytes for column in columns], np.int64)
    return zstandard.compress(b"".join([sizes, *map(np.ascontiguousarray, columns)]), 1)


def deserialize_arrays(
    payloads: Sequence[bytes], dtypes: Sequence[type]
) -> list[np.ndarray]:
    """Deserialise one or more payloads and concatenate each column across them."""
    columns = [bytearray() for _ in dtypes]
    for payload in payloads:
        content = memoryview(zstandard.decompress(payload))
        offsets = 8 * len(dtypes) + sizes_to_offsets(
            np.frombuffer(content, np.int64, len(dtypes))
        )
        for column, (start, end) in zip(columns, pairwise(offsets), strict=True):
            column += content[start:end]
    return [
        np.frombuffer(column, dtype)
        for column, dtype in zip(columns, dtypes, strict=True)
    ]


def partition_into_payloads(
    buckets: np.ndarray, get_columns: Callable[[np.ndarray], Sequence[np.ndarray]]
) -> pa.RecordBatch:
    """Build one payload per bucket. ``get_columns`` returns the column arrays for the given row indices."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    payloads = pa.array(
        (
            serialize_arrays(get_columns(order[start:end]))
            for start, end in pairwise(offsets)
        ),
        pa.binary(),
    )
    return pa.record_batch(
        {"bucket": buckets[order[offsets[:-1]]].astype(np.int32), "parcel": payloads}
    )


def group_by_bucket(payloads: DataFrame, n_buckets: int) -> GroupedData:
    """Group payloads with one partition per bucket, regardless of the session's shuffle partition count."""
    return payloads.repartitionById(n_buckets, "bucket").groupBy("bucket")
