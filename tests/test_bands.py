"""Bin counts match a row-by-row count, even though each block emits only aggregated counts."""

import math
from bisect import bisect_left
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkeel.operators import bands, distributions
from modelkeel.session import materialize
from tests.helpers import physical_plan

CUT_POINTS = [np.array([-1.0, 0.0, 0.5]), np.array([]), np.array([3.0])]


@pytest.mark.parametrize(
    "name", ["string(lot)", "timestamp_micros(lot)", "nvl2(lot, struct(lot), NULL)"]
)
@pytest.mark.parametrize("block_bytes", [1, bands.BLOCK_BYTES])
def test_bin_counts_match_brute_force(spark, monkeypatch, name, block_bytes):
    monkeypatch.setattr(bands, "BLOCK_BYTES", block_bytes)
    value_pool = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        *(i / 4 for i in range(-8, 9)),
    ]
    sampled_value = F.get(
        F.lit(Random(1).choices(value_pool, k=101)), (F.col("id") % 101).cast("int")
    )
    base_df = spark.range(0, 21_000, 1, 2).withColumns(
        {"lot": F.expr("nullif(id % 3, 0)"), "x": sampled_value}
    )
    df = base_df.selectExpr(
        f"{name} AS batch", "x", "int(id % 7) AS whole", "double(NULL) AS empty"
    )
    sizes, frequencies = Counter(), Counter()
    for batch, *values in df.collect():
        for feature_index, value in enumerate(values):
            sizes[batch, feature_index, 0] += 0
            if value is not None and math.isfinite(value):
                bin_index = bisect_left(CUT_POINTS[feature_index], value)
                sizes[batch, feature_index, bin_index] += 1
                frequencies[batch, feature_index, bin_index, value] += bin_index in (
                    0,
                    1,
                )

    bins = bands.FeatureBins(df, "batch", df.columns[1:], CUT_POINTS)
    keys = ["batch", "feature_no", "band"]
    assert {
        row[:3]: row.n for row in bins.sizes().select(*keys, "n").collect()
    } == dict(sizes)
    frequencies_df = bins.frequencies(
        bins.sizes().filter("band < 2 AND batch IS NOT NULL")
    )
    assert {
        row[:4]: row.n for row in frequencies_df.select(*keys, "value", "n").collect()
    } == dict(+frequencies)


@pytest.mark.usefixtures("as_if_large")
def test_ks_statistics_does_not_unpivot_large_table(spark, monkeypatch):
    plans = []

    def spy_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(distributions, "materialize", spy_materialize)
    reference = spark.range(1000).selectExpr("id AS x", "id AS y")
    batch = reference.selectExpr("1 AS batch", "x + 137 AS x", "y")
    actual_df = distributions.ks_statistics(reference, batch, "batch", ["x", "y"])
    assert [
        row.ks for row in actual_df.orderBy("feature_no").collect()
    ] == pytest.approx([0.137, 0])
    assert plans and "posexplode" not in "".join([*plans, physical_plan(actual_df)])
