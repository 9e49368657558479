"""Tests that sequence packing preserves every token, places chunks contiguously and needs little padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from modelkeel.errors import InputError
from modelkeel.llm import packing, queries
from modelkeel.llm.token_ids import TOKEN_ID_DTYPE, tokenizer_file
from tests.helpers import records
from tests.llm.corpora import make_edge_case_rows, deduplicate_by_id, documents


@pytest.fixture(scope="module")
def tokenizer_path():
    return tokenizer_file(queries.WORD_TOKENIZER_FILE)


def _reference_pack_sizes(lengths, capacity):
    """Return the sorted pack sizes produced by worst-fit decreasing bin packing."""
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        if pack_sizes and min(pack_sizes) + length <= capacity:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    return sorted(pack_sizes)


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), 1 + 3 * seed), k=400)
    patterns = packing.plan_patterns(Counter(lengths), 64)
    packs = [
        [length for length, count in pattern for _ in range(count)]
        for pattern, n in patterns
        for _ in range(n)
    ]
    assert Counter(length for pack in packs for length in pack) == Counter(lengths)
    assert sorted(map(sum, packs)) == _reference_pack_sizes(lengths, 64)
    assert len(patterns) <= 2 * len(set(lengths))


def test_plan_size_is_independent_of_corpus_size():
    assert packing.plan_patterns({3000: 10**12, 500: 2 * 10**12}, 4096) == [
        (((3000, 1), (500, 2)), 10**12)
    ]


def test_edge_cases_round_trip_through_packed_sequences(spark, tokenizer_path):
    assigned_df = packing.assign_chunks_to_sequences(
        packing.tokenize_and_chunk(
            documents(spark, make_edge_case_rows()), tokenizer_path, 300
        ),
        300,
    )
    sequences = records(packing.assemble_sequences(assigned_df, 300, pad_id=7))
    chunks_by_doc = defaultdict(list)
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence["ids"], TOKEN_ID_DTYPE).tolist(), 0
        for chunk in sequence["pieces"]:
            assert chunk["offset"] == n_tokens
            n_tokens += chunk["length"]
            chunks_by_doc[chunk["doc_id"]].append(
                (chunk["start"], ids[chunk["offset"] : n_tokens])
            )
        assert n_tokens == sequence["n_tokens"] <= 300
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (300 - n_tokens)
        )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert {
        doc_id: [token_id for _, ids in sorted(chunks) for token_id in ids]
        for doc_id, chunks in chunks_by_doc.items()
    } == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in deduplicate_by_id(make_edge_case_rows()).items()
    }
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )


def test_skewed_length_assignment_is_independent_of_partitioning(spark):
    columns = [
        "id AS doc_id",
        "0L AS start",
        "if(id < 3000, 10L, 60L) AS length",
        "-1 AS rank",
        "'old' AS offset",
    ]
    assignments = [
        records(
            packing.assign_chunks_to_sequences(
                spark.range(0, 3100, 1, n).selectExpr(*columns), 100
            )
        )
        for n in (1, 5)
    ]
    assert sorted(assignments[0], key=str) == sorted(assignments[1], key=str)
    positions = {
        (row["sequence_id"], row["offset"] + i)
        for row in assignments[0]
        for i in range(row["length"])
    }
    assert positions == {
        (sequence_id, offset) for sequence_id in range(360) for offset in range(100)
    }
    assert {row["rank"] for row in assignments[0]} == {-1}


def test_handles_empty_input(spark, tokenizer_path):
    assigned_df = packing.assign_chunks_to_sequences(
        packing.tokenize_and_chunk(documents(spark, []), tokenizer_path)
    )
    assert records(packing.assemble_sequences(assigned_df)) == []


@pytest.mark.parametrize(
    "file, added",
    [
        ("byte_bpe_50k.json", []),
        (queries.WORD_TOKENIZER_FILE, []),
        (queries.WORD_TOKENIZER_FILE, ["again again"]),
    ],
)
def test_tokenizes_full_text_ignoring_truncation_and_padding_settings(
    spark, tmp_path, file, added
):
    tokenizer = Tokenizer.from_file(tokenizer_file(file))
    path = str(tmp_path / "tokenizer.json")
    tokenizer.add_tokens(added)
    texts = deduplicate_by_id(make_edge_case_rows())
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    tokenizer.enable_truncation(16)
    tokenizer.enable_padding(length=16)
    tokenizer.save(path)
    actual = defaultdict(list)
    for chunk in sorted(
        packing.tokenize_and_chunk(
            documents(spark, make_edge_case_rows()), path
        ).collect()
    ):
        actual[chunk.doc_id] += np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
    assert actual == expected


def test_rejects_chunks_exceeding_capacity(spark):
    with pytest.raises(InputError, match="1 to 8 tokens"):
        packing.assign_chunks_to_sequences(
            spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), 8
        )


def test_packs_corpus_with_under_one_percent_padding(spark, data_dir):
    chunks = records(queries.packed_pieces(spark, data_dir))
    n_tokens = sum(chunk["length"] for chunk in chunks)
    assert n_tokens == sum(
        chunk["doc_tokens"] for chunk in chunks if chunk["start"] == 0
    )
    assert n_tokens > 0.99 * 4096 * len({chunk["sequence_id"] for chunk in chunks})
