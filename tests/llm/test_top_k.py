"""Tests that threshold-based top-k search matches brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from modelkeel.llm import queries, top_k
from modelkeel.llm.corpus import SCHEMAS, read_corpus
from modelkeel.session import create_local_df


def _brute_force_top_k(rows, query_stride, k):
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and abs(x) < 1e9 for x in row[1])
    )
    vectors = dict(
        sorted(
            (vec_id, [math.floor(1024 * x) for x in vector])
            for vec_id, vector in valid_rows
        )
    )
    neighbors = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors.items() if vec_id != query_id
        )
        ranked = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in candidates
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


def _search(spark, rows, query_stride, **kwargs):
    embeddings_df = create_local_df(
        spark,
        (dict(zip(["vec_id", "embedding"], row)) for row in rows),
        SCHEMAS["embeddings"],
    )
    vectors_df = top_k.quantize(
        embeddings_df.selectExpr("*", "'extra' AS vector", "'extra' AS score")
    )
    return sorted(
        map(
            tuple,
            top_k.top_k(
                vectors_df.filter(f"vec_id % {query_stride} = 0"), vectors_df, **kwargs
            ).collect(),
        )
    )


@pytest.mark.parametrize("n_lists, block_rows", [(2, 8192), (5, 70), (1, 300)])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, n_lists, block_rows):
    rng = np.random.default_rng(n_lists)
    vectors = [
        *(rng.integers(-2, 3, (200, 6)) / 4),
        *rng.normal(size=(150, 6)).astype(np.float32),
    ]
    vectors = [vector.tolist() for vector in vectors] + [[1.0] * 6] * 170
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [math.nan] * 6,
        [-math.inf],
        [2.0**100],
        [3.0],
        [-1.0] * 9,
        [2.0**19] * 2,
    ]
    rows += [
        *zip(range(-5, -100, -5), edge_cases),
        (None, [1.0] * 6),
        rows[0],
        (rows[1][0], [9.0]),
    ]
    assert _search(
        spark, rows, 5, k=4, n_lists=n_lists, block_rows=block_rows
    ) == _brute_force_top_k(rows, 5, 4)


def test_handles_all_negative_scores(spark):
    rows = [
        (0, [-1.0, -2.0, -0.5]),
        *enumerate((np.random.default_rng(0).integers(1, 64, (99, 3)) / 8).tolist(), 1),
    ]
    assert _search(spark, rows, 100) == _brute_force_top_k(rows, 100, 10)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0, 2.0]), (1, [-1.0, 0.25]), (2, [0.5, 0.5])]]
)
def test_handles_fewer_candidates_than_k(spark, rows):
    assert _search(spark, rows, 2) == _brute_force_top_k(rows, 2, 10)


def test_nearest_embeddings_query_matches_brute_force(spark, large_dir):
    rows = [tuple(row) for row in read_corpus(spark, large_dir, "embeddings").collect()]
    assert sorted(
        map(tuple, queries.nearest_embeddings(spark, large_dir).collect())
    ) == _brute_force_top_k(rows, 100, 10)
