"""Tests that queries match their reference SQL, even with many duplicates and nulls, and recover from executor loss."""

from pathlib import Path

import duckdb
import pytest

from modelkeel.llm import queries, queries_sql
from tests.comparison import assert_tables_equal
from tests.helpers import simulate_executor_loss, run_and_count_stages

REFERENCE_SQL = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.exact_copies: queries_sql.EXACT_COPIES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.repeated_lines: queries_sql.REPEATED_LINES,
}
_KEY_AND_CONTENT = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "html"),
    "embeddings": ("vec_id", "embedding"),
}


@pytest.fixture(scope="module")
def skewed_dir(data_dir, tmp_path_factory):
    """Write a copy of the corpus where a third of the rows have identical content and some others have null content."""
    output_dir = tmp_path_factory.mktemp("skewed")
    for name, (key_col, content_col) in _KEY_AND_CONTENT.items():
        hot_value_expr = f"first({content_col}) OVER (ORDER BY {key_col})"
        skewed_expr = f"CASE WHEN {key_col} % 3 = 0 THEN {hot_value_expr} WHEN {key_col} % 25 > 0 THEN {content_col} END AS {content_col}"
        relation = duckdb.sql(
            f"SELECT * REPLACE ({skewed_expr}) FROM '{Path(data_dir, name)}.parquet'"
        )
        relation.write_parquet(f"{output_dir / name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("tables", ["data_dir", "skewed_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    input_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in _KEY_AND_CONTENT:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(input_dir, name)}.parquet'"
            )
        assert_tables_equal(
            query(spark, input_dir),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )


@pytest.mark.parametrize(
    "query", [queries.packed_pieces, queries.repeated_passages, queries.repeated_lines]
)
def test_recomputes_lost_shuffle_files_deterministically(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir).repartition(3, "doc_id")
    before = result_df.toArrow()
    simulate_executor_loss(spark)
    after, n_stages = run_and_count_stages(spark, query.__name__, result_df.toArrow)
    assert n_stages > 1
    assert_tables_equal(after, before)
