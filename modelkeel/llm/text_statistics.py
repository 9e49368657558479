"""Document-level statistics that separate prose from low-quality text in any space-delimited language."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from modelkeel.llm.arrays import (
    BLOCK_BYTES,
    flat_bytes,
    hash_slices,
    sizes_to_offsets,
    iter_row_slices,
)
from modelkeel.llm.shingles import distinct_per_row, find_words, shingle_hashes

# Any byte not listed here is classified as a symbol.
_BYTE_CLASSES = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "punctuation": b".,;:?'\"()-",
    "space": b" \t\v\f\r",
    "line_feed": b"\n",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASSES["symbol"] = bytes(set(range(256)).difference(*_BYTE_CLASSES.values()))
_BYTE_CLASS_MASKS = {
    name: np.isin(np.arange(256), list(members))
    for name, members in _BYTE_CLASSES.items()
}

STATISTICS = (
    *(f"{byte_class}_bytes" for byte_class in _BYTE_CLASSES),
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "capitalised_words",
    "words_starting_in_symbol",
    "words_ending_in_symbol",
    "words_ending_in_punctuation",
    "words_said_again",
    "repeated_words",
    "repeated_trigrams",
)


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. An empty text gets all zeros.

    Ratios are square-root transformed to better separate partly low-quality texts from clean ones.
    """
    parts = [
        _compute_block_statistics(texts[rows])
        for rows in iter_row_slices(flat_bytes(texts)[1], BLOCK_BYTES)
    ]
    return np.vstack([np.empty((0, len(STATISTICS))), *parts])


def _compute_block_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = flat_bytes(texts)
    histograms = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    class_counts = {
        byte_class: histograms[:, mask].sum(axis=1)
        for byte_class, mask in _BYTE_CLASS_MASKS.items()
    }
    starts, sizes, word_offsets = find_words(data, offsets)
    word_hashes = hash_slices(data, starts, sizes)
    n_words = np.diff(word_offsets)
    first_bytes = data[starts]
    last_bytes = data[starts + sizes - 1]
    repeats_previous = np.zeros(len(word_hashes) + 1, bool)
    repeats_previous[1:-1] = word_hashes[1:] == word_hashes[:-1]
    repeats_previous[word_offsets] = False

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[word_offsets]) / np.maximum(n_words, 1)

    def duplicate_ratio(values: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        return (
            np.diff(row_offsets) - np.diff(distinct_per_row(values, row_offsets)[1])
        ) / np.maximum(np.diff(row_offsets), 1)

    ratios = {
        f"{byte_class}_bytes": n / np.maximum(np.diff(offsets), 1)
        for byte_class, n in class_counts.items()
    } | {
        "short_words": mean_per_word(sizes <= 3),
        "capitalised_words": mean_per_word(
            _BYTE_CLASS_MASKS["upper_case"][first_bytes]
        ),
        "words_starting_in_symbol": mean_per_word(
            _BYTE_CLASS_MASKS["symbol"][first_bytes]
        ),
        "words_ending_in_symbol": mean_per_word(
            _BYTE_CLASS_MASKS["symbol"][last_bytes]
        ),
        "words_ending_in_punctuation": mean_per_word(
            _BYTE_CLASS_MASKS["punctuation"][last_bytes]
        ),
        "words_said_again": mean_per_word(repeats_previous[:-1]),
        "repeated_words": duplicate_ratio(word_hashes, word_offsets),
        "repeated_trigrams": duplicate_ratio(
            *shingle_hashes(word_hashes, word_offsets, 3)
        ),
    }
    stats = {name: np.sqrt(ratio) for name, ratio in ratios.items()} | {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(mean_per_word(sizes)),
        "log_words_per_line": np.log1p(n_words / (class_counts["line_feed"] + 1)),
    }
    return np.column_stack([stats[name] for name in STATISTICS])
