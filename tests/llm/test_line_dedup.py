"""Tests that line deduplication matches the reference implementation, including after inserts and deletes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkeel.llm.cuckoo import CuckooFilter
from modelkeel.llm.line_dedup import LineIndex, drop_duplicate_lines
from tests.helpers import collect_by_key, records
from tests.llm.brute_force import deduplicate_lines
from tests.llm.corpora import (
    make_edge_case_rows,
    deduplicate_by_id,
    documents,
    generate_prose,
)


def _collect_texts(docs_df):
    return {
        doc_id: row["text"] for doc_id, row in collect_by_key(docs_df, "doc_id").items()
    }


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletes():
    initial_keys, added_keys, absent_keys = np.random.default_rng(0).integers(
        -(2**63), 2**63, size=(3, 15_000)
    )
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(initial_keys).to_bytes())
    assert cuckoo.insert(added_keys) and np.mean(cuckoo.slots > 0) > 0.9
    assert (
        cuckoo.contains(initial_keys).all()
        and cuckoo.contains(added_keys).all()
        and cuckoo.contains(absent_keys).mean() < 0.001
    )
    cuckoo.delete(initial_keys)
    assert (
        cuckoo.contains(added_keys).all()
        and cuckoo.contains(initial_keys).mean() < 0.001
    )
    cuckoo.delete(added_keys)
    assert not cuckoo.slots.any()
    with pytest.raises(KeyError):
        cuckoo.delete(absent_keys)
    assert not CuckooFilter.holding(initial_keys[:10]).insert(absent_keys)


def test_deduplicates_edge_cases_and_line_shared_by_most_documents(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, f"Subscribe to our news\nown line {doc_id}")
            for doc_id in range(1000, 1900)
        ),
    ]
    rows += [
        (
            3000,
            "ÉCOLE NORMALE\nnine char\nten chars!\nééééééééé\nsaid twice in one\nsaid twice in one",
        ),
        (
            3001,
            "école normale\nnine char\n \tTEN chars!\r\nééééééééé\n\nÉcole Normale\nten chars!",
        ),
    ]
    texts = deduplicate_by_id(rows)
    actual = collect_by_key(drop_duplicate_lines(documents(spark, rows)), "doc_id")
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == deduplicate_lines(
        texts
    )
    assert actual[3001]["dropped_lines"] == [2, 5, 6]
    assert all(
        row["n_lines"] == texts[key].count("\n") + 1 and row["key"] == "extra"
        for key, row in actual.items()
    )


def test_incremental_upserts_and_deletes_match_full_recompute(spark, tmp_path):
    footer = "A footer that many share"
    long_text = generate_prose(6, 900, line_words=4)
    first_batch = {
        5: f"{footer}\nonly in five and two",
        7: footer,
        8: "soon to be replaced",
        9: "soon to be replaced",
    }
    second_batch = {
        2: f"only in five and two\n{footer}",
        8: "something new",
        20: long_text,
        21: long_text,
    }
    index = (
        LineIndex.empty(spark, n_shards=2)
        .insert(documents(spark, first_batch.items()))
        .save(f"{tmp_path}/1")
    )
    # The second batch's duplicate lines far exceed the capacity of the filters built for the first batch.
    index = index.insert(documents(spark, second_batch.items())).save(f"{tmp_path}/2")
    all_texts = dict(sorted((first_batch | second_batch).items()))
    assert _collect_texts(
        index.apply(documents(spark, all_texts.items()))
    ) == deduplicate_lines(all_texts)

    index = LineIndex.load(spark, f"{tmp_path}/2").delete(
        documents(spark, [(2, None), (20, None), (404, None)])
    )
    remaining = {
        doc_id: text for doc_id, text in all_texts.items() if doc_id not in (2, 20)
    }
    assert (
        _collect_texts(index.apply(documents(spark, remaining.items())))
        == deduplicate_lines(remaining)
        == remaining | {7: ""}
    )
    assert (
        sum(
            np.count_nonzero(CuckooFilter.from_bytes(row["slots"]).slots)
            for row in records(index.filters)
        )
        == 1
    )


def test_exact_counts_reject_filter_false_positives(spark):
    docs_df = documents(
        spark, [(1, "a line of some length"), (2, "a line of some length")]
    )
    index = LineIndex.empty(spark, n_shards=1).insert(docs_df)
    false_positive_index = LineIndex(
        index.references,
        index.counts.withColumn("n_docs", F.lit(1)),
        index.filters,
        1,
        10,
    )
    assert set(_collect_texts(false_positive_index.apply(docs_df)).values()) == {
        "a line of some length"
    }


def test_handles_empty_input(spark):
    assert records(drop_duplicate_lines(documents(spark, []))) == []
