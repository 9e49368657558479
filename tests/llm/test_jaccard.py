"""Tests that the prefix-filtered Jaccard join finds the same edges and components as an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest

from modelkeel.llm import jaccard, queries
from modelkeel.llm.components import connected_components
from modelkeel.llm.corpus import read_corpus
from modelkeel.llm.prefixes import MAX_MATCHES, choose_match_counts
from tests.helpers import collect_by_key, records
from tests.llm.brute_force import (
    least_reachable,
    near_duplicate_components,
    shingle_set,
    similar_pairs,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    deduplicate_by_id,
    documents,
    replace_random_words,
    generate_prose,
)


def _assert_matches_brute_force(result_df, texts, shingle_size, threshold):
    expected = near_duplicate_components(texts, shingle_size, threshold)
    actual = {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in collect_by_key(result_df, "doc_id").items()
    }
    assert actual == {
        doc_id: (len(shingle_set(text, shingle_size)), expected[doc_id])
        for doc_id, text in texts.items()
    }


def _make_overlapping_texts(seed):
    rng, texts = random.Random(seed), []
    for _ in range(150):
        words = rng.sample(range(90), rng.randint(1, 45))
        texts += [
            words[rng.randint(0, 3) :] + rng.sample(range(120), rng.randint(0, 3))
            for _ in range(3)
        ]
    return [" ".join(map(str, words)) for words in rng.sample(texts, len(texts))]


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(0).sample(range(30), 30)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 700)),
        (50, 50),
        (51, 52),
        (52, 51),
    ]
    expected = least_reachable({endpoint for edge in edges for endpoint in edge}, edges)
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(components_df.collect()) == {
        node: min_id for node, min_id in expected.items() if node != min_id
    }


def test_extends_prefix_only_when_estimated_cost_is_lower():
    uniform_frequencies = np.full(100, 50)
    skewed_frequencies = np.array([2] * 16 + [10_000] * 84)
    frequencies = np.concatenate([uniform_frequencies, skewed_frequencies, [5]])
    match_counts = choose_match_counts(
        frequencies, offsets=np.array([0, 100, 200, 201]), overlap=np.array([85, 85, 1])
    )
    assert match_counts.tolist() == [MAX_MATCHES, 1, 1]


def test_edge_cases_and_large_clusters_avoid_quadratic_candidate_pairs(
    spark, monkeypatch
):
    original_with_sets = jaccard._with_sets
    pair_counts = []
    monkeypatch.setattr(
        jaccard,
        "_with_sets",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_with_sets(pairs_df, *args),
    )
    near_duplicates = [
        replace_random_words(generate_prose(8, 130), seed, seed % 4)
        for seed in range(600)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*near_duplicates, "Two words", "two\tWORDS ", "two words more"], 1000
        ),
    ]
    _assert_matches_brute_force(
        jaccard.find_near_copies(documents(spark, rows)),
        deduplicate_by_id(rows),
        5,
        "0.8",
    )
    assert sum(pair_counts) < 10 * len(rows)


@pytest.mark.parametrize(
    "similarity, n_leaders", [("0.75", 0), ("0.85", 0), ("0.75", 2)]
)
def test_small_overlapping_sets_near_threshold_with_and_without_leaders(
    spark, monkeypatch, similarity, n_leaders
):
    monkeypatch.setattr(jaccard, "LEADERS_PER_DOCUMENT", n_leaders)
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 7)
    monkeypatch.setattr(jaccard, "PAIRS_PER_ENTRY", 1 if n_leaders else 10**6)
    rows = list(enumerate(_make_overlapping_texts(similarity)))
    result_df = jaccard.find_near_copies(documents(spark, rows), 1, float(similarity))
    _assert_matches_brute_force(result_df, dict(rows), 1, similarity)


def test_join_returns_all_edges_between_distinct_sets_and_counts_duplicates_without_pairing(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 7)
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            [*_make_overlapping_texts(0), *[generate_prose(1, 150)] * 300], 1000
        ),
    ]
    texts = deduplicate_by_id(rows)
    pairs = similar_pairs(texts, 1, "0.75")
    canonical_ids = least_reachable(
        texts, (pair for pair, similarity in pairs.items() if similarity == 1)
    )
    degrees = Counter(endpoint for pair in pairs for endpoint in pair)

    members_df, edges_df = jaccard.join_similar(documents(spark, rows), 1, 0.75)
    expected_members = [
        (doc_id, len(shingle_set(text, 1)), canonical_ids[doc_id], degrees[doc_id])
        for doc_id, text in texts.items()
    ]
    assert sorted(members_df.collect()) == expected_members
    expected_edges = [
        (*pair, pairs[pair])
        for pair in pairs
        if all(canonical_ids[endpoint] == endpoint for endpoint in pair)
    ]
    assert sorted(edges_df.collect()) == expected_edges
    assert 0.75 in pairs.values() and 100 < len(expected_edges) < len(pairs) / 10


def test_handles_empty_input(spark):
    assert records(jaccard.find_near_copies(documents(spark, []))) == []
    assert list(map(records, jaccard.join_similar(documents(spark, [])))) == [[], []]


def test_near_copies_query_matches_brute_force(spark, tiny_dir):
    texts = deduplicate_by_id(
        read_corpus(spark, tiny_dir).select("doc_id", "text").collect()
    )
    _assert_matches_brute_force(queries.near_copies(spark, tiny_dir), texts, 4, "0.85")
