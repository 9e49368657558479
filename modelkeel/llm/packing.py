"""Pack tokenised documents into fixed-capacity sequences using shortest-pack-first histogram packing.

The packing plan (based on Krell et al., 2021) is built from the chunk length histogram alone, so its size
depends on the capacity rather than the corpus size. It gives the number of sequences for each pattern of
lengths. Chunks are then ranked within each length, and the rank determines a chunk's slot in the plan.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from modelkeel.errors import InputError
from modelkeel.llm.arrays import (
    binary_column,
    rebatch_by_bytes,
    flat_bytes,
    is_white_space,
    sizes_to_offsets,
    concat_ranges,
    releasing_memory,
)
from modelkeel.llm.corpus import select_document_texts
from modelkeel.llm.execution import choose_salt_count, stored
from modelkeel.llm.token_ids import (
    ENCODING_BLOCK_BYTES,
    TOKEN_ID_DTYPE,
    WordwiseEncoder,
)
from modelkeel.session import create_local_df

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2

# The chunk layout of a sequence, as ordered (chunk length, chunk count) pairs.
PackingPattern = tuple[tuple[int, int], ...]

_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"
# Sentinel word that rarely occurs in text, used to delimit the token ids of words encoded together.
_WORD_SEPARATOR = " \x01 "
_WORDS_PER_BATCH = 200


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, and split documents that exceed ``capacity`` into chunks.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids``. A null or empty text yields one chunk containing only ``eos_id``. Rows with a null ``doc_id``
    are dropped and the rest are deduplicated by ``doc_id``. Any ``tokenizers`` library file is supported; its
    truncation and padding settings are ignored. Tokenizers that discard whitespace are much faster, because
    each distinct word only needs to be encoded once.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    can_encode_by_word = _drops_white_space(_load_tokenizer(tokenizer_json))
    # Workers reuse broadcast values across tasks, so words added to the initially empty cache persist too.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))

    @releasing_memory
    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(tokenizer_broadcast.value[0])
        cache = tokenizer_broadcast.value[1]
        encode = (
            partial(_encode_by_word, tokenizer, cache)
            if can_encode_by_word
            else partial(_encode_texts, tokenizer)
        )
        for batch in rebatch_by_bytes(batches, "text", ENCODING_BLOCK_BYTES):
            ids, offsets = encode(batch["text"])
            doc_tokens = np.diff(offsets) + 1
            n_chunks = -(-doc_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_chunks)
            starts = capacity * concat_ranges(np.zeros_like(n_chunks), n_chunks)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            chunk_token_ids = binary_column(
                np.insert(ids, offsets[1:], eos_id), sizes_to_offsets(lengths)
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                chunk_token_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_document_texts(docs).mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return (packing pattern, sequence count) pairs that cover every chunk in the histogram.

    Lengths are processed in descending order. Chunks are added to the shortest packs while they fit, and
    the remainder go into new packs. Each length adds at most two patterns.
    """
    pack_heap: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= capacity:
            used_tokens, pattern, n_packs = heapq.heappop(pack_heap)
            if n_packs > remaining:
                heapq.heappush(pack_heap, (used_tokens, pattern, n_packs - remaining))
            last_length, n_chunks = pattern[-1]
            extended_pattern = (
                (*pattern[:-1], (length, n_chunks + 1))
                if last_length == length
                else (*pattern, (length, 1))
            )
            heapq.heappush(
                pack_heap,
                (used_tokens + length, extended_pattern, min(n_packs, remaining)),
            )
            remaining -= min(n_packs, remaining)
        chunks_per_pack = capacity // length
        for n_chunks, n_packs in (
            (chunks_per_pack, remaining // chunks_per_pack),
            (remaining % chunks_per_pack, 1),
        ):
            if n_chunks and n_packs:
                heapq.heappush(
                    pack_heap, (n_chunks * length, ((length, n_chunks),), n_packs)
                )
    return sorted(
        ((pattern, n_packs) for _, pattern, n_packs in pack_heap), reverse=True
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to chunks keyed by ``doc_id`` and ``start``.

    Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Chunks of equal
    length are ranked by key, so the assignment is deterministic across reruns and task retries.
    """
    spark = chunks.sparkSession
    chunks = stored(chunks.drop("sequence_id", "offset"))
    if not chunks.filter(
        F.isnull("length") | ~F.col("length").between(1, capacity)
    ).isEmpty():
        raise InputError(f"Every piece must hold 1 to {capacity} tokens.")
    histogram = dict(chunks.groupBy("length").count().collect())
    slots = create_local_df(
        spark, _iter_pattern_slots(plan_patterns(histogram, capacity)), _SLOTS_SCHEMA
    )
    candidate_slots = _rank_within_length(chunks, histogram).join(
        F.broadcast(slots), "length"
    )
    return candidate_slots.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, the ordered ``pieces`` (for attention masks) and ``ids``.

    Token ids are padded to ``capacity`` unless the token count is a power of two, which can be batched as is.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()),
            pad_length.cast("int"),
        )
    )
    ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    chunk_metadata = F.transform("parts", lambda chunk: chunk.dropFields("ids"))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        chunk_metadata.alias("pieces"),
        F.concat(ids, padding).alias("ids"),
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and each text's offsets into them."""
    ids = [_encode_text(tokenizer, text) for text in texts.to_pylist()]
    return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts with a per-word cache. Equivalent to ``_encode_texts`` if the tokenizer discards whitespace."""
    encoder = WordwiseEncoder(
        lambda data: np.flatnonzero(data == 0x20),
        partial(_encode_words, tokenizer),
        cache,
    )
    data, offsets = flat_bytes(texts)
    return encoder.encode(
        binary_column(np.where(is_white_space(data), 0x20, data), offsets)
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Yield each word's token ids. Batch to amortise call overhead, or encode individually on a separator mismatch."""
    separator_ids = _encode_text(tokenizer, _WORD_SEPARATOR)
    for word_batch in batched(words, _WORDS_PER_BATCH):
        ids = _encode_text(tokenizer, _WORD_SEPARATOR.join([*word_batch, ""]))
        word_ends = (
            np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else []
        )
        if len(word_ends) == len(word_batch):
            yield from binary_column(
                np.delete(ids, word_ends),
                np.append(0, word_ends - np.arange(len(word_ends))),
            ).to_pylist()
        else:
            yield from (_encode_text(tokenizer, word).tobytes() for word in word_batch)


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether whole-text and word-by-word encoding agree on a sample text and on the added tokens."""
    texts = [
        "One,\n two\t3\v4\f5\r6",
        *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
    ]
    return all(
        _encode_text(tokenizer, text).tobytes()
        == b"".join(_encode_text(tokenizer, word).tobytes() for word in text.split())
        for text in texts
    )


def _iter_pattern_slots(patterns: list[tuple[PackingPattern, int]]) -> Iterator[dict]:
    """Yield the chunk rank range, first sequence id and first offset for each length in each pattern."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern, n_packs in patterns:
        offset = 0
        for length, n_chunks in pattern:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + n_chunks * n_packs
            rank_range = {
                "length": length,
                "first_rank": first_rank,
                "end_rank": next_rank[length],
                "copies": n_chunks,
            }
            yield rank_range | {"first_sequence": sequence_id, "first_offset": offset}
            offset += n_chunks * length
        sequence_id += n_packs


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign each chunk (``piece``) a zero-based ``rank`` within its ``length``, salting common lengths to avoid skew."""
    spark = chunks.sparkSession
    length_counts = create_local_df(
        spark,
        ({"length": length, "n": n} for length, n in histogram.items()),
        "length long, n long",
    )
    salted = (
        chunks.select("length", F.struct("*").alias("piece"))
        .join(F.broadcast(length_counts), "length")
        .select(
            "length",
            "piece",
            F.pmod(
                F.hash("piece.doc_id", "piece.start"), choose_salt_count(spark, "n")
            ).alias("salt"),
        )
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", rank_offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("piece.doc_id", "piece.start")
    )
    ranked = salted.withColumn("within", local_rank).join(
        salt_offsets.hint("shuffle_hash"), ["length", "salt"]
    )
    return ranked.selectExpr("length", "piece", "before + within - 1 AS rank")
