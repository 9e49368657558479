"""Test that sliding-window rates stay exact and partition sizes stay bounded as the request log grows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from modelkeel import session
from modelkeel.operators import telemetry
from tests.helpers import at, collect_by_key, create_table_df


def _make_request_log(spark, n_requests):
    """Build a single-series log starting before the epoch, with a request every seven seconds, each logged twice."""
    requests_df = spark.range(2 * n_requests).selectExpr("id div 2 AS request_id")
    ts = "timestamp_seconds(7 * request_id - 1000) AS ts"
    return session.materialize(
        requests_df.selectExpr(
            "*", ts, "1L AS model_id", "'canary' AS route", "'200' AS status"
        )
    )


@pytest.mark.parametrize(
    ("measure", "rows_per_request"),
    [
        (telemetry.distinct_requests, 1),
        (telemetry.request_rate, 7 / 10),
        (telemetry.error_rate, 7 / 60),
    ],
)
def test_partition_sizes_stay_bounded_as_log_grows(
    spark, monkeypatch, measure, rows_per_request
):
    rows_per_task = 2000
    n_tasks = 4 * max(spark.sparkContext.defaultParallelism, 8)
    monkeypatch.setitem(vars(session), "GROUPING_TASK_ROWS", rows_per_task)
    partition_sizes = (
        measure(_make_request_log(spark, n_tasks * rows_per_task))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in partition_sizes)
        < 3 * rows_per_task * rows_per_request
    )


@pytest.mark.parametrize(
    ("measure", "counted", "length", "slide"),
    [
        (telemetry.request_rate, "n_requests", 60, 10),
        (telemetry.error_rate, "n_ok", 300, 60),
    ],
)
def test_window_counts_are_exact_across_time_buckets(
    spark, measure, counted, length, slide
):
    pane_starts = [
        (7 * request_id - 1000) // slide * slide for request_id in range(1000)
    ]
    expected = Counter(
        start - offset for start in pane_starts for offset in range(0, length, slide)
    )
    result_df = measure(_make_request_log(spark, 1000)).select(
        F.unix_seconds("window_start"), counted
    )
    assert sorted(result_df.collect()) == sorted(expected.items())


def test_skewed_traffic_is_spread_across_partitions_with_exact_window_counts(
    spark, monkeypatch
):
    distinct_requests = telemetry.distinct_requests
    partition_sizes = []
    n_baseline = 1000
    n_burst = 100_000

    def spy_distinct_requests(*args, **kwargs):
        requests_df = distinct_requests(*args, **kwargs)
        partition_sizes.extend(
            row["count"]
            for row in requests_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return requests_df

    monkeypatch.setattr(telemetry, "distinct_requests", spy_distinct_requests)
    monkeypatch.setitem(vars(session), "GROUPING_TASK_ROWS", n_burst // 10)
    ts = F.when(F.col("request_id") < n_baseline, F.col("ts")).otherwise(
        F.timestamp_seconds(F.lit(0))
    )
    rates_df = telemetry.request_rate(
        _make_request_log(spark, n_baseline + n_burst).withColumn("ts", ts)
    )
    pane_starts = [
        (7 * request_id - 1000) // 10 * 10 for request_id in range(n_baseline)
    ] + [0] * n_burst
    expected = Counter(
        start - offset for start in pane_starts for offset in range(0, 60, 10)
    )
    assert sorted(
        rates_df.select(F.unix_seconds("window_start"), "n_requests").collect()
    ) == sorted(expected.items())
    assert max(partition_sizes) < n_burst / 4


def test_request_rate_handles_duplicate_ids_null_labels_and_empty_log(
    spark, either_size
):
    defaults = {"ts": at(), "model_id": 1, "status": "200"}
    requests = [
        *(
            defaults | {"request_id": request_id, "route": route}
            for request_id in (None, 1, 2)
            for route in (None, "none")
        ),
        defaults | {"request_id": 1, "route": ""},
        defaults | {"request_id": 1, "ts": at(seconds=10)},
        *({"request_id": request_id, "ts": at()} for request_id in range(20)),
    ]
    log_df = create_table_df(spark, "request_log", requests * 2)
    rates = collect_by_key(
        telemetry.request_rate(log_df), "window_start", "model_id", "route", "status"
    )
    counts = {
        key[1:]: row["n_requests"] for key, row in rates.items() if key[0] == at()
    }
    assert counts == {
        (1, "none", "200"): 4,
        (1, "", "200"): 1,
        (None, "none", None): 20,
    }
    assert sum(row["n_requests"] for row in rates.values()) == 6 * 25
    assert telemetry.request_rate(log_df.limit(0)).isEmpty()
