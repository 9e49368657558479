"""Multikey quicksort (Bentley and Sedgewick, 1997) for strings stored in a single buffer.

Strings are compared in eight-byte tokens. Each range is partitioned three ways around a pivot token.
The less-than and greater-than partitions are split again on the same token, while the equal partition
advances to the next token. Each step is vectorized across all ranges with NumPy.
"""

from __future__ import annotations

import numpy as np

from modelkeel.llm.arrays import sizes_to_offsets, concat_ranges


def sort_strings(
    words: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    group_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort strings of at least eight bytes within each group, by length and then by content.

    ``words`` holds the big-endian token at every buffer position, and ``group_offsets`` indexes into
    ``starts``. Returns the sort permutation and the offsets of runs of equal strings within it.
    """
    order = np.arange(len(starts))
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[group_offsets] = True
    rng = np.random.default_rng(0)
    is_ragged = isinstance(lengths, np.ndarray)
    for depth in range(-8 if is_ragged else 0, int(np.max(lengths, initial=0)), 8):
        boundaries = np.flatnonzero(is_boundary)
        tied_runs = np.flatnonzero(np.diff(boundaries) > 1)
        out_starts, sizes = (
            boundaries[tied_runs],
            boundaries[tied_runs + 1] - boundaries[tied_runs],
        )
        indices = order[concat_ranges(out_starts, sizes)]
        length = lengths[indices] if is_ragged else lengths
        tokens = (
            length
            if depth < 0
            else words[starts[indices] + np.minimum(depth, length - 8)].astype(
                np.uint64
            )
        )
        while len(indices):
            offsets = sizes_to_offsets(sizes)[:-1]
            a, b, c = (
                tokens[offsets + (sizes * fraction).astype(np.int64)]
                for fraction in rng.random(3)
            )
            pivots = np.repeat(
                np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
            )
            is_less, is_greater = tokens < pivots, tokens > pivots
            n_less, n_greater = (
                np.add.reduceat(mask, offsets, dtype=np.int32)
                for mask in (is_less, is_greater)
            )
            order[concat_ranges(out_starts + n_less, sizes - n_less - n_greater)] = (
                indices[np.flatnonzero(tokens == pivots)]
            )
            is_boundary[out_starts + n_less] = True
            # Each range tracks its output offset, so all less-than partitions can precede the greater-than ones.
            remaining = np.concatenate(
                [np.flatnonzero(is_less), np.flatnonzero(is_greater)]
            )
            out_starts, sizes = np.concatenate(
                [out_starts, out_starts + sizes - n_greater]
            ), np.concatenate([n_less, n_greater])
            nonempty = np.flatnonzero(sizes)
            indices, tokens, out_starts, sizes = (
                indices[remaining],
                tokens[remaining],
                out_starts[nonempty],
                sizes[nonempty],
            )
    return order, np.flatnonzero(is_boundary)
