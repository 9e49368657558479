"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

Dimensions are split round-robin into ``n_lists`` slices, so a score is the sum of one partial score per list.
Work is done in tiles: one block of queries against one block of candidates.

1. Each tile takes the top entries of each of its lists. The k-th highest total across all tiles is a
   safe cutoff, since k candidates are known to reach it.
2. The cutoff is sent to every tile. Each list reports its entries at or above a uniform threshold,
   chosen so that a candidate below it in every list can't reach the cutoff. An unreported partial score
   is below the threshold, which gives an upper bound on a candidate's total. Candidates that could still
   reach the cutoff are kept, a small multiple of k per query.
3. Candidates with an unreported partial score are joined to their vectors and scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from modelkeel.errors import SettingsError
from modelkeel.llm.arrays import concat_ranges, run_offsets
from modelkeel.llm.corpus import deduplicate_by_id
from modelkeel.llm.execution import choose_group_count, salted_join, stored

BLOCK_ROWS = 8192
# Below this squared norm, all scores and score bounds fit in 64 bits.
MAX_SQUARED_LENGTH = 2.0**61

_SCORES_PER_STEP = 1 << 20
_NO_CUTOFF = -(2**62)
_ENTRY_COLUMNS = ["query_id", "vec_id", "score", "n_unreported"]


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component of ``embedding``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough
    for scores to overflow 64 bits. Rows are deduplicated by id.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_length = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(squared_length < MAX_SQUARED_LENGTH)
    vectors = valid_embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )
    return deduplicate_by_id(stored(vectors), "vec_id", "vector")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    n_lists: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must be outputs of ``quantize``. A candidate with the query's id is excluded, ties are broken
    by the smaller ``vec_id``, and shorter vectors are zero-padded.
    """
    if k < 1 or n_lists < 1:
        raise SettingsError("k and n_lists must be at least 1.")
    queries = queries.select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query")
    )
    candidates = candidates.select("vec_id", "vector")
    n_blocks = {
        "query_id": max(1, -(-queries.count() // block_rows)),
        "vec_id": choose_group_count(
            candidates.sparkSession, candidates.count(), block_rows
        ),
    }

    def group_by_tile(
        df: DataFrame, id_column: str, other_id_column: str
    ) -> GroupedData:
        df = df.withColumn(
            f"{id_column}_block", F.pmod(F.hash(id_column), F.lit(n_blocks[id_column]))
        )
        df = df.withColumn(
            f"{other_id_column}_block",
            F.explode(F.sequence(F.lit(0), F.lit(n_blocks[other_id_column] - 1))),
        )
        return df.groupBy("query_id_block", "vec_id_block")

    def run_phase(phase_queries: DataFrame, phase: Callable) -> DataFrame:
        def scan(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            results = _scan_tile(query_block, candidate_block, phase, k, n_lists)
            return pa.table(
                list(
                    np.hstack([np.zeros((len(_ENTRY_COLUMNS), 0), np.int64), *results])
                ),
                _ENTRY_COLUMNS,
            )

        tiles = group_by_tile(phase_queries, "query_id", "vec_id").cogroup(
            group_by_tile(candidates, "vec_id", "query_id")
        )
        return tiles.applyInArrow(
            scan, ", ".join(f"{name} long" for name in _ENTRY_COLUMNS)
        )

    kth_best = _top_k_per_query(run_phase(queries, _top_k_from_list_heads), k).filter(
        F.col("rank") == k
    )
    cutoffs = stored(
        kth_best.selectExpr("query_id", "score AS cutoff", "vec_id AS cutoff_id")
    )
    defaults = {
        "cutoff": F.coalesce("cutoff", F.lit(_NO_CUTOFF)),
        "cutoff_id": F.coalesce("cutoff_id", F.lit(0)),
    }
    entries = stored(
        run_phase(
            queries.join(cutoffs, "query_id", "left").withColumns(defaults),
            _above_threshold,
        )
    )
    rescored = _exact_scores(entries.filter("n_unreported > 0"), queries, candidates)
    return _top_k_per_query(
        entries.filter("n_unreported = 0").drop("n_unreported").unionByName(rescored), k
    )


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Keep the top k rows per query. Spark applies the limit within each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _exact_scores(
    pairs: DataFrame, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    referenced_vectors = stored(
        candidates.join(pairs.groupBy("vec_id").count(), "vec_id")
    )
    joined = salted_join(
        pairs, referenced_vectors, "vec_id", uses="count", by="query_id"
    ).join(queries, "query_id")
    products = F.zip_with("query", "vector", lambda x, y: F.coalesce(x * y, F.lit(0)))
    score = F.aggregate(
        products, F.lit(0).cast("long"), lambda acc, product: acc + product
    )
    return joined.select("query_id", "vec_id", score.alias("score"))


def _scan_tile(
    queries: pa.Table, candidates: pa.Table, phase: Callable, k: int, n_lists: int
) -> Iterator[np.ndarray]:
    """Run ``phase`` on the partial scores of each batch of queries, indexed by (list, query, candidate)."""
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    query_matrix, candidate_matrix = _to_matrices(
        queries["query"], candidates["vector"]
    )
    # Only the first k of a set of identical vectors can rank; keep one extra in case one is the query itself.
    group_ids = np.unique(candidate_matrix, axis=0, return_inverse=True)[1].ravel()
    order = np.argsort(group_ids, kind="stable")
    keep_indices = np.sort(order[_position_in_run(group_ids[order]) <= k])
    vec_ids, candidate_matrix = (
        candidates["vec_id"].to_numpy()[keep_indices],
        candidate_matrix[keep_indices],
    )
    slices = [
        (
            query_matrix[:, start::n_lists].copy(),
            candidate_matrix[:, start::n_lists].T.copy(),
        )
        for start in range(n_lists)
    ]
    batch_size = max(1, _SCORES_PER_STEP // (n_lists * len(vec_ids)))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        partial = np.array(
            [
                query_slice[start : start + batch_size] @ candidate_slice
                for query_slice, candidate_slice in slices
            ],
            np.int64,
        )
        query_ids = batch["query_id"].to_numpy()
        rows, columns, *score_fields = phase(
            partial, query_ids[:, None] != vec_ids, batch, vec_ids, k
        )
        yield np.array([query_ids[rows], vec_ids[columns], *score_fields], np.int64)


def _top_k_from_list_heads(
    partial: np.ndarray,
    is_other: np.ndarray,
    queries: pa.Table,
    vec_ids: np.ndarray,
    k: int,
) -> tuple:
    """Return each query's k highest total scores among the top entries of each list."""
    head_size = min(k + 1, len(vec_ids))
    min_head_score = np.partition(partial, -head_size, axis=2)[:, :, -head_size, None]
    rows, columns = np.nonzero((partial >= min_head_score).any(axis=0) & is_other)
    totals = partial[:, rows, columns].sum(axis=0)
    order = np.lexsort((-totals, rows))
    top_indices = order[_position_in_run(rows[order]) < k]
    return (
        rows[top_indices],
        columns[top_indices],
        totals[top_indices],
        np.zeros_like(top_indices),
    )


def _above_threshold(
    partial: np.ndarray,
    is_other: np.ndarray,
    queries: pa.Table,
    vec_ids: np.ndarray,
    k: int,
) -> tuple:
    """Return the candidates whose upper bound reaches the cutoff, with their number of unreported partial scores."""
    cutoff, cutoff_id = (
        queries[name].to_numpy()[:, None] for name in ("cutoff", "cutoff_id")
    )
    # A threshold of cutoff / n_lists would be safe; halving it makes the bounds tight enough to prune.
    threshold = np.minimum(cutoff // len(partial), cutoff // (2 * len(partial)))
    upper_bound = np.maximum(partial, threshold - 1).sum(axis=0)
    rows, columns = np.nonzero(
        (upper_bound >= cutoff + (vec_ids > cutoff_id)) & is_other
    )
    return (
        rows,
        columns,
        upper_bound[rows, columns],
        (partial[:, rows, columns] < threshold[rows, 0]).sum(axis=0),
    )


def _position_in_run(values: np.ndarray) -> np.ndarray:
    sizes = np.diff(run_offsets(values))
    return concat_ranges(np.zeros_like(sizes), sizes)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices, using float64 for faster multiplication when it is exact."""
    columns = [column.combine_chunks() for column in columns]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < row_lengths[:, None]] = column.flatten().to_numpy()
    max_abs = max(int(np.abs(matrix).max()) for matrix in matrices)
    return (
        [matrix.astype(np.float64) for matrix in matrices]
        if width * max_abs**2 < 2**53
        else matrices
    )
