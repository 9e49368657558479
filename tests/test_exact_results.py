"""Exact queries match their reference SQL and use no Cartesian products, nested loop joins or row-wise Python UDFs."""

import re

import pytest

from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import physical_plan
from tests.statements import REFERENCE_SQL

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


def _assert_matches_reference_sql(spark, query, data_dir):
    result = query(spark, data_dir)
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(result, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )


@parametrize_queries
def test_matches_sql_on_platform_tables(spark, data_dir, query):
    _assert_matches_reference_sql(spark, query, data_dir)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_case_tables_with_large_groups_split(
    spark, awkward_dir, query
):
    _assert_matches_reference_sql(spark, query, awkward_dir)
