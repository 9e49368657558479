"""Tests for salted joins, materialised intermediate results and deduplication by ID."""

import re

import pytest
from pyspark.sql import functions as F

from modelkeel.llm.corpus import deduplicate_by_id
from modelkeel.llm.execution import (
    MAX_SALTED_KEYS,
    salted_join,
    stored,
    stores_only_its_result,
)
from modelkeel.llm.parcels import group_by_bucket
from modelkeel.sources.folders import Location
from tests.helpers import collect_by_key, physical_plan
from tests.llm.corpora import documents


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so tests can inspect a join's partitioning."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.usefixtures("plain_shuffles")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id % 500) AS key")
    counts_df = stored(df.groupBy("key").count().filter("key != 7"))
    joined_df = salted_join(df, counts_df, "key", uses="count", by="id", how="left")
    actual = collect_by_key(
        joined_df.withColumn("task", F.spark_partition_id()), "id"
    ).values()
    assert len(actual) == 9000 and all(
        row["count"] == {-1: 3000, 7: None}.get(row["key"], 12) for row in actual
    )
    assert len({row["task"] for row in actual if row["key"] == -1}) >= 4


@pytest.mark.usefixtures("plain_shuffles")
@pytest.mark.parametrize("n_keys", [100, MAX_SALTED_KEYS + 1000])
def test_salted_join_uses_single_join_regardless_of_hot_key_count(spark, n_keys):
    df = spark.range(3 * n_keys).selectExpr("id", "nullif(id div 3, 0) AS key")
    counts_df = stored(spark.range(n_keys).selectExpr("id AS key", "id AS count"))
    joined_df = salted_join(df, counts_df, "key", uses="count", by="id", how="left")
    assert (
        len(re.findall(r"^\(\d+\) \w*Join", physical_plan(joined_df), re.MULTILINE))
        == 1
    )
    assert sorted(joined_df.select("id", "count").collect()) == [
        (i, i // 3 or None) for i in range(3 * n_keys)
    ]


@pytest.mark.usefixtures("plain_shuffles")
def test_each_bucket_gets_own_partition_in_single_shuffle(spark):
    grouped = group_by_bucket(spark.range(100).selectExpr("int(id % 20) AS bucket"), 20)
    result_df = grouped.applyInArrow(lambda table: table[:1], "bucket int").withColumn(
        "task", F.spark_partition_id()
    )
    assert sorted(result_df.collect()) == [(bucket, bucket) for bucket in range(20)]
    assert physical_plan(result_df).count(") Exchange") == 1


def test_deletes_intermediate_files_after_result_is_written(spark):
    intermediate_dfs = []

    @stores_only_its_result
    def double_ids(df):
        intermediate_dfs.append(stored(df))
        return intermediate_dfs[0].selectExpr("2 * id AS id")

    assert sorted(row.id for row in double_ids(spark.range(3)).collect()) == [0, 2, 4]
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()


def test_deduplicate_by_id_keeps_max_text(spark):
    docs_df = documents(
        spark, [(1, None), (1, "b"), (1, "a"), (None, "no id"), (2, None), (2, None)]
    )
    deduplicated_df = deduplicate_by_id(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]
