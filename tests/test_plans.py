"""Physical plan checks for scalability: column pruning, predicate pushdown and shuffle counts."""

import re

import pytest
from pyspark.sql import functions as F

from modelkeel.operators import gates
from modelkeel.operators.csv_checks import check_lines
from modelkeel.operators.requests import Release, serve_requests
from modelkeel.plans import evaluation, preparation, registry, runs, scoring, telemetry
from modelkeel.session import repartition_across_cores
from modelkeel.sources.models import load_served_models
from modelkeel.sources.tables import read_table, read_tables
from tests.helpers import at, physical_plan


def _count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


def _get_plan_lines(df, prefix):
    return " ".join(
        line for line in physical_plan(df).splitlines() if line.startswith(prefix)
    )


@pytest.mark.parametrize(
    ("query", "most"),
    [
        (preparation.scale_apply, 0),
        (preparation.assemble_vectors, 0),
        (preparation.unpivot_features, 0),
        (scoring.score_parse, 1),
        (runs.experiment_report_job, 1),
        (runs.retrain_lineage, 1),
        (telemetry.gauge_latest, 1),
        (telemetry.latency_bucket_quantiles, 2),
        (telemetry.request_rate, 2),
        (telemetry.counter_rate, 2),
        (telemetry.scraped_latency_quantiles, 3),
        (registry.stage_history, 2),
        (evaluation.eval_roc_curve, 3),
    ],
)
def test_query_has_expected_shuffle_count(spark, tiny_dir, query, most):
    assert _count_shuffles(query(spark, tiny_dir)) == most


def test_csv_validation_and_request_serving_do_not_shuffle(spark, tiny_dir):
    lines, requests, served_models = read_tables(
        spark, tiny_dir, "csv_lines", "score_requests", "served_models"
    )
    releases = [
        Release(route, model)
        for route, model in load_served_models(served_models).items()
    ]
    responses = serve_requests(requests, releases, F.lit(10)).filter("status = '200'")
    assert _count_shuffles(check_lines(lines)) == _count_shuffles(responses) == 0
    assert physical_plan(responses).count("from_json") == 1


def test_only_mid_sized_tables_are_repartitioned_across_cores(spark):
    df = spark.range(10)
    assert [
        _count_shuffles(repartition_across_cores(df, n_rows))
        for n_rows in (10**3, 10**5, 10**10)
    ] == [0, 1, 0]


def test_scans_prune_columns_and_push_down_filters(spark, tiny_dir):
    traffic_share = telemetry.traffic_share(spark, tiny_dir)
    assert "EqualNullSafe(status,200)" in _get_plan_lines(
        traffic_share, "PushedFilters"
    )
    assert not re.search(
        "latency_ms|batch_size|logged_at", _get_plan_lines(traffic_share, "ReadSchema")
    )
    assert "EqualTo(metric,requests_total)" in _get_plan_lines(
        telemetry.counter_rate(spark, tiny_dir), "PushedFilters"
    )


def test_gate_pushes_down_time_window_filter(spark, tiny_dir):
    log = read_table(spark, tiny_dir, "request_log")
    recent_metrics = gates.measure_recent(
        read_table(spark, tiny_dir, "deployments"), log, at()
    )
    assert "GreaterThan(ts," in _get_plan_lines(recent_metrics, "PushedFilters")


def test_latest_runs_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert "50, Partial" in physical_plan(runs.experiment_report_job(spark, tiny_dir))
