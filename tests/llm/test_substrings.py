"""Tests that sparse suffix array deduplication removes the same bytes as a brute-force comparison of all windows."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from modelkeel.llm import queries, substrings
from modelkeel.llm.anchors import Segments
from modelkeel.llm.arrays import eight_byte_words
from modelkeel.llm.corpus import read_corpus
from modelkeel.llm.multikey import sort_strings
from tests.helpers import collect_by_key, records
from tests.llm.brute_force import split_around_spans, find_duplicate_spans
from tests.llm.corpora import (
    make_edge_case_rows,
    deduplicate_by_id,
    documents,
    generate_prose,
    sha256,
)


def test_multikey_quicksort_orders_strings_within_groups():
    rng = np.random.default_rng(0)
    data = rng.choice(np.array([0, 255], np.uint8), 3000, p=[0.9, 0.1])
    starts = rng.integers(2900, size=2000)
    lengths = rng.choice([8, 13, 30], 2000)
    order, run_offsets = sort_strings(
        eight_byte_words(data, ">u8"), starts, lengths, np.array([0, 700, 2000])
    )
    keys = [
        (i >= 700, n, data[start : start + n].tobytes())
        for i, (start, n) in enumerate(zip(starts, lengths))
    ]
    assert [keys[i] for i in order] == sorted(keys)
    assert np.diff(run_offsets).tolist() == [
        len(list(run)) for _, run in groupby(sorted(keys))
    ]


@pytest.mark.parametrize("window", [8, 9, 21, 50])
def test_identical_windows_have_same_anchor_regardless_of_position(window):
    text = generate_prose(0, 300).encode()
    texts = [b"", text, b"short", b"q" * 40_000 + text, text[7:] * 30]
    windows = Segments.of_texts(
        pa.array(range(5)), pa.array(texts), window
    ).single_windows()
    positions = list(zip(windows.doc_id.tolist(), windows.start.tolist(), strict=True))
    assert positions == [
        (doc_id, start)
        for doc_id, doc_text in enumerate(texts)
        for start in range(len(doc_text) - window + 1)
    ]
    anchor_by_window = {}
    for (doc_id, start), anchor in zip(positions, windows.anchor.tolist(), strict=True):
        assert (
            anchor_by_window.setdefault(texts[doc_id][start : start + window], anchor)
            == anchor
        )
    assert (
        0 <= min(anchor_by_window.values())
        and max(anchor_by_window.values()) + windows.leading_bytes <= window
    )


@pytest.mark.parametrize(
    "window, bucket_bytes", [(50, substrings.BUCKET_BYTES), (50, 1), (13, 1)]
)
def test_deduplicates_edge_cases_and_frequent_passage_spanning_many_buckets(
    spark, monkeypatch, window, bucket_bytes
):
    monkeypatch.setattr(substrings, "_TEXT_BYTES_PER_PARCEL", 16)
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, generate_prose(7, 20)[:55] + str(doc_id % 3))
            for doc_id in range(1000, 4000)
        ),
    ]
    rows += [
        (doc_id, "".join(rng.choices("a\0", [30, 1], k=400)))
        for doc_id in range(5000, 5060)
    ]
    texts = deduplicate_by_id(rows)
    result_df = substrings.remove_duplicate_substrings(
        documents(spark, rows),
        window,
        whole_characters=False,
        bucket_bytes=bucket_bytes,
    )
    actual = collect_by_key(result_df, "doc_id")
    expected = find_duplicate_spans(texts, window)
    assert {
        key: [tuple(span.values()) for span in row["spans"]]
        for key, row in actual.items()
    } == expected
    assert all(
        row["text"] == b"".join(split_around_spans(texts[key], expected[key]))
        for key, row in actual.items()
    )
    assert {row["start"] for row in actual.values()} == {"extra"}


def test_partially_matched_multibyte_character_is_removed_entirely(spark):
    shared = generate_prose(4, 30)
    actual = collect_by_key(
        substrings.remove_duplicate_substrings(
            documents(spark, [(1, f"é{shared}漢"), (2, f"<©{shared}漣>")])
        ),
        "doc_id",
    )
    assert (actual[1]["text"], actual[2]["text"]) == (f"é{shared}漢", "<>")


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    result_df = substrings.remove_duplicate_substrings(documents(spark, rows))
    assert {
        row["doc_id"]: row["text"] for row in records(result_df)
    } == deduplicate_by_id(rows)


def test_repeated_passages_query_matches_brute_force(spark, tiny_dir):
    texts = deduplicate_by_id(
        read_corpus(spark, tiny_dir).select("doc_id", "text").collect()
    )
    actual = collect_by_key(queries.repeated_passages(spark, tiny_dir), "doc_id")
    for doc_id, spans in find_duplicate_spans(texts).items():
        n_bytes = len(texts[doc_id].encode())
        deduplicated = b"".join(split_around_spans(texts[doc_id], spans))
        assert [*actual.pop(doc_id).values()][1:] == [
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        ]
    assert not actual
