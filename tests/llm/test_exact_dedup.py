"""Tests that chunk-based deduplication groups documents if and only if their normalised texts are equal."""

import re
from collections import defaultdict

import pytest

from modelkeel.llm.exact_dedup import chunk_texts, find_copies
from tests.helpers import collect_by_key, physical_plan, records
from tests.llm.corpora import (
    make_edge_case_rows,
    deduplicate_by_id,
    documents,
    generate_prose,
    sha256,
)


def _brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in deduplicate_by_id(rows).items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return {
        (member_id, ids[0], len(ids), member_id == ids[0], sha256(text))
        for text, ids in groups.items()
        for member_id in ids
    }


@pytest.mark.parametrize(
    "chunk_words, fingerprint_bits", [(128, 64), (3, 64), (4, 12), (1000, 1)]
)
def test_groups_edge_cases_by_text_despite_fingerprint_collisions(
    spark, chunk_words, fingerprint_bits
):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, "One of many\ncopies") for doc_id in range(1000, 1900)),
    ]
    actual = records(find_copies(documents(spark, rows), chunk_words, fingerprint_bits))
    assert sorted(tuple(row.values()) for row in actual) == sorted(
        _brute_force_exact_dedup(rows)
    )


def test_insertion_changes_only_enclosing_chunk(spark):
    text = generate_prose(5, 2000).replace("\n", " ")
    chunked_df = chunk_texts(
        documents(spark, [(1, text), (2, f"New start {text}")]), chunk_words=32
    )
    original_chunks, edited_chunks = (
        collect_by_key(chunked_df, "doc_id")[doc_id]["chunks"] for doc_id in (1, 2)
    )
    assert " ".join(original_chunks) == text and len(original_chunks) > 30
    assert len(set(original_chunks) - set(edited_chunks)) <= 1
    assert not re.search("Python|Arrow|Pandas", physical_plan(chunked_df))


def test_handles_empty_input(spark):
    assert records(find_copies(documents(spark, []))) == []
