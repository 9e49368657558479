"""Anchor sampling: select a subset of a text's suffixes that covers every repeated substring of a given length.

Each window of that length selects an anchor position based only on its own bytes (the mod-minimizer
of Groot Koerkamp and Pibiri, 2024), so identical windows select suffixes with a common prefix.
Adjacent windows usually share an anchor, and such a run of windows is called a segment. With 50-byte
windows, there is roughly one segment per 15 bytes of text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from modelkeel.llm.arrays import (
    eight_byte_words,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
)

MIN_WINDOW, MAX_WINDOW = 8, 1000
# Dtypes of the arrays returned by ``Segments.columns``.
SEGMENT_TYPES = (np.int64, np.int32, np.int16, np.int16, np.uint8)

_CHUNK_SIZE = 1 << 15
_NO_WINDOW = -2


@dataclass(frozen=True)
class Segments:
    """Runs of ``n_windows`` consecutive windows, at offset ``at`` in ``data`` and ``start`` in their document.

    All windows in a run share the anchor suffix, which begins ``anchor`` bytes after the start of the run.
    """

    window: int
    data: np.ndarray
    at: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of_texts(cls, doc_ids: pa.Array, texts: pa.Array, window: int) -> Segments:
        """Build segments that cover each window of the given texts exactly once."""
        data, offsets = flat_bytes(texts)
        anchors = _anchor_offsets(data, window)
        tail_sizes = np.minimum(np.diff(offsets), window - 1)
        anchors[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = _NO_WINDOW
        bounds = np.flatnonzero(np.diff(anchors, prepend=np.int16(_NO_WINDOW)) != -1)
        runs = np.flatnonzero(anchors[bounds] != _NO_WINDOW)
        at = bounds[runs]
        doc = np.searchsorted(offsets, at, "right") - 1
        padded = np.pad(data, (0, 2 * window))
        return cls(
            window,
            padded,
            at,
            doc_ids.to_numpy()[doc],
            at - offsets[doc],
            bounds[runs + 1] - at,
            anchors[at],
        )

    @classmethod
    def of_columns(cls, columns: list[np.ndarray], window: int) -> Segments:
        """Deserialize segments from the output of ``columns``."""
        doc_id, start, n_windows, anchor, data = columns
        return cls(
            window,
            data,
            sizes_to_offsets(n_windows + window - 1)[:-1],
            doc_id,
            start,
            n_windows,
            anchor,
        )

    def columns(self) -> list[np.ndarray]:
        """Serialize the segments to arrays for transfer, including only the bytes they cover."""
        lengths = self.lengths.astype(np.int16)
        max_length = int(lengths.max(initial=1))
        text = self.bytes_from(0, max_length)[
            np.arange(max_length, dtype=np.int16) < lengths[:, None]
        ]
        columns = (self.doc_id, self.start, self.n_windows, self.anchor, text)
        return [
            column.astype(dtype, copy=False)
            for column, dtype in zip(columns, SEGMENT_TYPES, strict=True)
        ]

    def __len__(self) -> int:
        return len(self.at)

    def __getitem__(self, rows: np.ndarray | slice) -> Segments:
        columns = (self.at, self.doc_id, self.start, self.n_windows, self.anchor)
        return Segments(self.window, self.data, *(column[rows] for column in columns))

    @property
    def lengths(self) -> np.ndarray:
        """Length of each segment in bytes."""
        return self.n_windows + (self.window - 1)

    @property
    def leading_bytes(self) -> int:
        """Number of bytes of an anchor suffix guaranteed to fall inside every window that selected it."""
        return self.window - _anchor_period(self.window) + 1

    def bytes_from(self, offsets: np.ndarray | int, width: int) -> np.ndarray:
        """Return a matrix of ``width`` bytes per segment, starting at the given offsets within each segment."""
        return sliding_window_view(self.data, width)[self.at + offsets]

    def single_windows(self) -> Segments:
        """Explode into one segment per window, preserving order."""
        rows = self[np.repeat(np.arange(len(self)), self.n_windows)]
        shift = concat_ranges(np.zeros(len(self), np.int64), self.n_windows)
        ones = np.ones_like(rows.n_windows)
        return replace(
            rows,
            at=rows.at + shift,
            start=rows.start + shift,
            n_windows=ones,
            anchor=rows.anchor - shift,
        )


def _anchor_period(window: int) -> int:
    """Return the exclusive upper bound on anchor offsets. A window holds twice this many probes of 7 or 8 bytes."""
    return (window - 6) // 2


def _anchor_offsets(data: np.ndarray, window: int) -> np.ndarray:
    """Return the offset of the leftmost minimum-hash probe in each window, modulo the period."""
    period = _anchor_period(window)
    n_probes = 2 * period
    unused_bits = 8 * (8 - (window + 1 - n_probes))
    offsets = np.full(len(data), _NO_WINDOW, np.int16)
    positions = np.arange(_CHUNK_SIZE + n_probes, dtype=np.uint32)
    for start in range(0, len(data) - window + 1, _CHUNK_SIZE):
        chunk = data[start : start + _CHUNK_SIZE + window - 1]
        n_windows = len(chunk) - window + 1
        probes = eight_byte_words(chunk)[: n_windows + n_probes - 1] << unused_bits
        # Pack the hash into the high bits and the position into the low bits so a single minimum yields both.
        minima = ((probes * 0x9E3779B97F4A7C15) >> 48).astype(
            np.uint32
        ) << 16 | positions[: len(probes)]
        covered = 1
        while covered < n_probes:
            step = min(covered, n_probes - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        probe_offsets = (minima - positions[:n_windows]).astype(np.uint16)
        offsets[start : start + n_windows] = np.minimum(
            probe_offsets, probe_offsets - np.uint16(period)
        )
    return offsets
