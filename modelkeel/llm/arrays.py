"""Helpers for NumPy views of Arrow columns and for ragged arrays (flat values plus row offsets)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column by splitting ``data`` at the given row offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_values`` values each. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of ``column`` each, to bound the size of derived arrays."""
    for batch in batches:
        for row_slice in iter_row_slices(flat_bytes(batch[column])[1], max_bytes):
            yield batch[row_slice]


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap an Arrow batch task to release unused worker memory to the OS before and after it runs.

    Workers are reused, and Arrow's and NumPy's allocators each retain freed memory that the other and the JVM can't use.
    """

    def release_memory() -> None:
        # PyArrow only releases the active pool. The system pool is the heap shared with NumPy.
        for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
            pa.set_memory_pool(pool)
            pool.release_unused()

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper


def eight_byte_words(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 64-bit word starting at each byte offset of ``data``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``. Slices must be non-empty."""
    n_words = (sizes + 7) >> 3
    word_offsets = sizes_to_offsets(n_words)
    remaining = np.repeat(sizes + 8 * word_offsets[:-1], n_words) - np.arange(
        0, 8 * word_offsets[-1], 8
    )
    words = eight_byte_words(data)[np.repeat(starts + sizes, n_words) - remaining]
    words <<= (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    return np.add.reduceat(
        splitmix64(words + remaining.view(np.uint64) * 0x9E3779B97F4A7C15),
        word_offsets[:-1],
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
