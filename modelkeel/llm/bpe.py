"""Byte-level BPE encoding and decoding, without a shuffle.

Text is split into pre-tokens, which are encoded in two tiers. A minimal perfect hash function
resolves pre-tokens that are already in the vocabulary. The rest go through BPE merging, using a
linked list of parts and a min-heap of pairs ordered by rank, which takes O(n log n) for n bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.llm.arrays import (
    binary_column,
    rebatch_by_bytes,
    flat_bytes,
    hash_slices,
    sizes_to_offsets,
)
from modelkeel.llm.corpus import text_or_empty
from modelkeel.llm.perfect_hash import find_seeds, lookup_slots
from modelkeel.llm.token_ids import (
    ENCODING_BLOCK_BYTES,
    TOKEN_ID_DTYPE,
    WordwiseEncoder,
)

# Pre-tokenization regex for GPT-2 family vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> list[bytes]:
    """Read a rank file (one Base64 token and its rank per line) and return the tokens in rank order."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if set(by_rank) != set(range(len(by_rank))) or not {
        bytes([byte]) for byte in range(256)
    } <= set(by_rank.values()):
        raise InputError(
            f"{path} must rank its tokens from 0 without gaps and hold all 256 single bytes."
        )
    return [by_rank[rank] for rank in range(len(by_rank))]


def encode(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Tokenize each row's full text without special tokens, returning ``doc_id`` and ``ids``.

    Null or empty text yields no token IDs. Rows with a null or duplicate ``doc_id`` are still encoded.
    """
    ranks = np.flatnonzero([len(token) for token in tokens])
    token_hashes = _hash_pieces(pa.array(tokens).take(ranks))
    seeds = find_seeds(token_hashes)
    rank_in_slot = ranks[np.argsort(lookup_slots(token_hashes, seeds))]
    # Workers retain broadcast values, so the initially empty word cache is reused across tasks.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokens, seeds, rank_in_slot, {})
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *tables, cache = broadcast.value
        encoder = WordwiseEncoder(
            _find_pre_token_boundaries, _Vocabulary(*tables).encode_words, cache
        )
        for batch in rebatch_by_bytes(batches, "text", ENCODING_BLOCK_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": binary_column(*encoder.encode(batch["text"])),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_batches, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Decode each row's token IDs to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    Null ``ids`` are treated as empty, and out-of-vocabulary IDs decode to the replacement character.
    """
    vocab = encoded.sparkSession.sparkContext.broadcast(
        pa.array([*tokens, "�".encode()], pa.large_binary())
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "ids"):
            ids, offsets = flat_bytes(batch["ids"])
            data, bounds = flat_bytes(
                vocab.value.take(
                    np.minimum(ids.view(TOKEN_ID_DTYPE), len(vocab.value) - 1)
                )
            )
            yield batch.append_column(
                "decoded",
                binary_column(data, bounds[offsets // TOKEN_ID_DTYPE.itemsize]),
            )

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, ids binary, decoded binary")


def byte_pair_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties."""
    size, get_rank = len(piece), ranks.get
    # Parts are indexed by start offset. ``next_pos`` points to the next part, or is -1 for a part removed by a merge.
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_pos[start] != middle or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, -1, start
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_pos[start], start, end))
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, next_pos[end]))
    return [
        ranks[piece[start : next_pos[start]]]
        for start in range(size)
        if next_pos[start] >= 0
    ]


@dataclass
class _Vocabulary:
    tokens: list[bytes]
    seeds: np.ndarray
    rank_in_slot: np.ndarray

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def _token_column(self) -> pa.Array:
        return pa.array(self.tokens)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the packed token IDs of each word. A word may contain multiple pre-tokens."""
        pre_tokens = list(map(regex.compile(SPLIT_PATTERN).findall, words))
        pieces = pa.array(chain.from_iterable(pre_tokens), pa.string()).cast(
            pa.binary()
        )
        candidate_ids = self.rank_in_slot[
            lookup_slots(_hash_pieces(pieces), self.seeds)
        ]
        misses = np.flatnonzero(
            pc.not_equal(self._token_column.take(candidate_ids), pieces)
        )
        ids = candidate_ids[:, None].tolist()
        for index, piece in zip(
            misses.tolist(),
            pieces.take(misses).to_numpy(zero_copy_only=False),
            strict=True,
        ):
            ids[index] = byte_pair_encode(piece, self._ranks)
        word_offsets = sizes_to_offsets(list(map(len, ids)))[
            sizes_to_offsets(list(map(len, pre_tokens)))
        ]
        return binary_column(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), word_offsets
        ).to_pylist()


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = flat_bytes(pieces)
    return hash_slices(data, offsets[:-1], np.diff(offsets))


def _find_pre_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Find spaces adjacent to a visible ASCII character, which start a pre-token regardless of context."""
    is_visible = (data > 0x20) & (data < 0x7F)
    return 1 + np.flatnonzero((data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:]))
