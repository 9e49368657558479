"""Tests that byte-level BPE produces the same token IDs as tiktoken and decodes back to the original text."""

import random

import numpy as np
import pytest
import tiktoken

from modelkeel.errors import InputError
from modelkeel.llm import bpe, queries, token_ids
from modelkeel.llm.corpus import read_corpus
from modelkeel.llm.perfect_hash import find_seeds, lookup_slots
from modelkeel.llm.token_ids import TOKEN_ID_DTYPE, tokenizer_file
from modelkeel.session import create_local_df
from tests.helpers import collect_by_key, physical_plan, records
from tests.llm.corpora import make_edge_case_rows, documents, sha256


def _make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), TOKEN_ID_DTYPE
    ).tobytes()


@pytest.fixture(scope="module")
def tokens():
    return bpe.read_ranks(tokenizer_file(queries.BYTE_RANKS_FILE))


@pytest.mark.parametrize("n_keys", [1, 2, 3, 5000])
def test_perfect_hash_is_minimal(n_keys):
    keys = np.random.default_rng(n_keys).integers(2**64, size=n_keys, dtype=np.uint64)
    assert sorted(lookup_slots(keys, find_seeds(keys))) == list(range(n_keys))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3}
    assert bpe.byte_pair_encode(b"aab", ranks) == [0, 2]
    assert bpe.byte_pair_encode(b"aaa", ranks) == [3, 0]


@pytest.mark.parametrize(
    "file", [queries.BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, monkeypatch, file):
    monkeypatch.setattr(token_ids, "MAX_CACHED_WORDS", 100)
    monkeypatch.setattr(bpe, "ENCODING_BLOCK_BYTES", 3000)
    tokens = bpe.read_ranks(tokenizer_file(file))
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("   \n\t \x1c\x85'sl1é.漢", k=30)) for _ in range(500)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(random_texts, 1000),
        (2000, "ab" * 50_000),
    ]
    result_df = bpe.decode(bpe.encode(documents(spark, rows), tokens), tokens)
    reference_encode = _make_reference_encoder(tokens)
    expected = [
        {
            "doc_id": doc_id,
            "ids": reference_encode(text),
            "decoded": (text or "").encode(),
        }
        for doc_id, text in rows
    ]
    assert records(result_df) == expected
    assert "Exchange" not in physical_plan(result_df)


def test_trailing_whitespace_encoding_is_independent_of_next_row(spark):
    tokens = [*(bytes([byte]) for byte in range(256)), b"  ", b"\n "]
    rows = list(enumerate(["a  ", "b\n ", "", "c  ", " ", "d  "]))
    actual = records(bpe.encode(documents(spark, rows).coalesce(1), tokens))
    assert actual == [
        {"doc_id": doc_id, "ids": _make_reference_encoder(tokens)(text)}
        for doc_id, text in rows
    ]


def test_decode_handles_null_and_unknown_ids(spark, tokens):
    rows = [
        {"doc_id": 1},
        {
            "doc_id": 2,
            "ids": np.array([tokens.index(b"a"), 2**31], TOKEN_ID_DTYPE).tobytes(),
        },
    ]
    decoded_df = bpe.decode(
        create_local_df(spark, rows, "doc_id long, ids binary"), tokens
    )
    assert [row["decoded"].decode() for row in records(decoded_df)] == ["", "a�"]


def test_handles_empty_input(spark, tokens):
    assert records(bpe.decode(bpe.encode(documents(spark, []), tokens), tokens)) == []


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(InputError, match="256 single bytes"):
        bpe.read_ranks(str(tmp_path / "ranks"))


def test_bpe_round_trip_query_matches_tiktoken(spark, tiny_dir, tokens):
    actual = collect_by_key(queries.bpe_round_trip(spark, tiny_dir), "doc_id")
    reference_encode = _make_reference_encoder(tokens)
    for doc in records(read_corpus(spark, tiny_dir)):
        ids = reference_encode(doc["text"])
        assert [*actual.pop(doc["doc_id"]).values()][1:] == [
            len(ids) // 4,
            sha256(ids),
            sha256(doc["text"]),
        ]
    assert not actual
