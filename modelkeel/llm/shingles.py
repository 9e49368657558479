"""Extract words and word shingles from a batch of texts as ragged arrays of 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from modelkeel.llm.arrays import (
    flat_bytes,
    hash_slices,
    is_white_space,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
)


def find_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word starts, word sizes in bytes, and each text's offsets into those arrays."""
    in_word = ~is_white_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    return starts, inclusive_ends + 1 - starts, np.searchsorted(starts, offsets)


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of ``width`` words. A shorter text with at least one word yields a single shingle."""
    n_words = np.diff(offsets)
    pad_lengths = np.maximum(width - n_words, 0)
    word_hashes = np.insert(word_hashes, np.repeat(offsets[1:], pad_lengths), 0)
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        hashes *= 0x9E3779B97F4A7C15
        hashes += word_hashes[position : position + len(hashes)]
    n_shingles = np.where(n_words > 0, n_words + pad_lengths - width + 1, 0)
    return splitmix64(
        hashes[concat_ranges(sizes_to_offsets(n_words + pad_lengths)[:-1], n_shingles)]
    ), sizes_to_offsets(n_shingles)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    distinct_indices = np.flatnonzero(is_first_occurrence[:-1])
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, after lowercasing ASCII letters."""
    data, offsets = flat_bytes(texts)
    starts, sizes, word_offsets = find_words(data, offsets)
    lowercased = data | (data - ord("A") < 26).view(np.uint8) * np.uint8(0x20)
    return distinct_per_row(
        *shingle_hashes(hash_slices(lowercased, starts, sizes), word_offsets, width)
    )
