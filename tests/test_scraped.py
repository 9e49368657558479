"""Counter increases are exact and task sizes are bounded for histogram series of any size."""

import math
import re

import pytest
from pyspark.sql import functions as F

from modelkeel.operators import scraped
from modelkeel.session import materialize
from tests.helpers import at, collect_by_key, physical_plan, create_table_df


def test_counter_increases_handle_null_labels_duplicates_and_empty_input(
    spark, either_size
):
    readings = [
        (None, 2.0),
        (None, 1.0),
        (0, 5.0),
        (10, 7.0),
        (10, 9.0),
        (10, 9.0),
        (20, None),
        (30, 3.0),
        (30, 1.0),
    ]
    series = [
        (replica, route, le)
        for replica in (None, "a")
        for route in (None, "none")
        for le in (5.0, math.inf)
    ]
    rows = (
        {
            "metric": scraped.LATENCY_BUCKETS,
            "replica": replica,
            "route": route,
            "le": le,
        }
        | {"ts": None if second is None else at(seconds=second), "sample_value": value}
        for second, value in readings
        for replica, route, le in series
    )
    buckets = scraped.filter_latency_buckets(
        create_table_df(spark, "metric_samples", rows)
    )
    actual = collect_by_key(
        scraped.compute_counter_increases(buckets), "replica", "route", "le", "ts"
    )
    increases = {0: (3.0, False), 10: (4.0, False), 30: (3.0, True)}
    expected = {
        (*labels, at(seconds=second)): increase
        for labels in series
        for second, increase in increases.items()
    }
    assert {
        key: (row["increase"], row["reset"]) for key, row in actual.items()
    } == expected
    assert scraped.compute_histogram_latency(buckets.limit(0)).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_increases_are_counted_once_for_any_metric_family_size_or_series_length(spark):
    shapes = {"small": (2, 3), "wide": (400, 20), "long": (1, 8000)}
    samples = materialize(
        spark.createDataFrame(
            [(name, *shape) for name, shape in shapes.items()],
            "replica string, n_le int, n_ts int",
        )
        .selectExpr(
            "*",
            "explode(sequence(1, n_le)) AS bound",
            "explode(sequence(2, 2 * n_ts + 1)) AS reading",
        )
        .selectExpr(
            "replica",
            "double(bound) AS le",
            "timestamp_seconds(reading div 2) AS ts",
            "reading",
        )
        .withColumns(
            {
                "model_id": F.lit(1),
                "metric": F.lit("m"),
                "sample_value": F.col("reading").cast("double"),
            }
        )
        .withColumns(
            dict.fromkeys(["route", "status", "stage"], F.lit(None).cast("string"))
        )
    )
    increases = scraped.compute_counter_increases(samples)
    assert "_slice" in physical_plan(increases)
    expected = [(name, 2.0, n_le * (n_ts - 1)) for name, (n_le, n_ts) in shapes.items()]
    assert sorted(increases.groupBy("replica", "increase").count().collect()) == sorted(
        expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_repeated_samples_are_deduplicated_before_shuffle(spark):
    labels = {"model_id": 1, "replica": "a", "metric": scraped.REQUEST_COUNTER}
    readings = [(0, 1.0), *[(10, 3.0)] * 1000, (10, 4.0), (20, 6.0)]
    samples = create_table_df(
        spark,
        "metric_samples",
        (labels | {"ts": at(seconds=s), "sample_value": v} for s, v in readings),
    )
    increases = scraped.compute_counter_increases(samples)
    assert not re.search(
        r"hashpartitioning.*ts#.*REPARTITION", physical_plan(increases)
    )
    assert sorted(row.increase for row in increases.collect()) == [2.0, 3.0]
