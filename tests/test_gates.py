"""Hand-computed cases for the telemetry metrics and for each gate rule at and around its thresholds."""

import math

from modelkeel.operators import gates, rollout, scraped, telemetry
from modelkeel.session import create_local_df
from tests.helpers import at, collect_by_key, records, create_table_df

HEALTHY_METRICS = {
    "auc_delta": 0.0,
    "canary_rps": 1.0,
    "primary_p90": 100.0,
    "canary_p90": 100.0,
    "primary_error": 0.01,
    "canary_error": 0.0,
}


def _evaluate_cases(spark, gate_fn, decision_col, cases):
    schema = ", ".join(f"{name} double" for name in HEALTHY_METRICS)
    decisions_df = gate_fn(
        create_local_df(
            spark, (HEALTHY_METRICS | overrides for overrides, _ in cases), schema
        )
    )
    return [
        (overrides, row[decision_col])
        for (overrides, _), row in zip(cases, decisions_df.collect(), strict=True)
    ]


def _make_request_log(spark, requests):
    defaults = {"model_id": 1, "ts": at(), "route": "canary", "status": "200"}
    return create_table_df(
        spark,
        "request_log",
        (defaults | {"request_id": i} | row for i, row in enumerate(requests)),
    )


def test_promotion_rule_thresholds(spark):
    cases = [
        ({}, True),
        ({"auc_delta": 0.795 - 0.8}, True),
        ({"auc_delta": -0.00501}, False),
        ({"auc_delta": None}, True),
        ({"auc_delta": math.nan}, False),
        ({"canary_rps": 6 / 300}, True),
        ({"canary_rps": 5 / 300}, False),
        ({"canary_p90": 110.0}, True),
        ({"canary_p90": 110.001}, False),
        ({"canary_p90": 999.0, "primary_p90": None}, True),
        ({"primary_p90": math.nan}, False),
        ({"canary_error": 0.01}, True),
        ({"canary_error": 0.0101, "primary_error": 0.5}, False),
        ({"canary_error": 0.006, "primary_error": 0.005}, True),
        ({"canary_error": 0.001, "primary_error": 0.0}, False),
    ]
    assert _evaluate_cases(spark, gates.judge_promotion, "promote", cases) == cases


def test_rollback_rule_thresholds(spark):
    cases = [
        ({}, False),
        ({"primary_p90": 130.0}, False),
        ({"primary_p90": 130.001}, True),
        ({"primary_p90": 999.0, "canary_p90": None}, False),
        ({"primary_p90": math.nan}, False),
        ({"primary_error": 0.05}, False),
        ({"primary_error": 0.0501}, True),
    ]
    assert _evaluate_cases(spark, gates.judge_rollback, "roll_back", cases) == cases


def test_bucketed_percentiles_interpolate_and_clamp_to_last_bound(spark):
    latencies = {1: [-1, 5, 6, 7, 10, 11, 12, 25, 25, 900], 2: [3, 5000]}
    log = _make_request_log(
        spark,
        (
            {"model_id": model, "latency_ms": ms}
            for model in latencies
            for ms in latencies[model]
        ),
    )
    actual_df = telemetry.compute_bucketed_latency(log).select(
        "model_id", "p50_ms", "p90_ms"
    )
    assert sorted(actual_df.collect()) == [(1, 10.0, 25.0), (2, 5.0, 1000.0)]


def test_each_request_falls_in_six_sliding_windows(spark):
    rates = records(
        telemetry.request_rate(_make_request_log(spark, [{"ts": at(seconds=10)}]))
    )
    assert sorted(row["window_start"] for row in rates) == [
        at(seconds=second) for second in range(-40, 11, 10)
    ]


def test_counter_increase_resumes_from_zero_after_reset(spark):
    series = {"model_id": 1, "replica": "a", "metric": "requests_total"}
    values = [
        (0, 500.0),
        (10, 510.0),
        (10, 507.0),
        (20, math.nan),
        (30, 3.0),
        (40, 3.0),
        (50, 7.0),
    ]
    samples = create_table_df(
        spark,
        "metric_samples",
        (series | {"ts": at(seconds=s), "sample_value": v} for s, v in values),
    )
    assert scraped.compute_counter_rate(samples).select(
        "route", "increase", "n_resets"
    ).collect() == [("none", 17.0, 1)]


def test_rollout_step_times_out_after_thirty_minutes(spark):
    # A burst of 18 successful requests marks a canary as stable for the 15 checks after that minute.
    bursts = {1: [0], 2: [29], 3: [30], 4: [-14, 31], 5: [-14, 32], 6: [0]}
    requests = [
        {"model_id": model, "ts": at(minutes=minute)}
        for model in bursts
        for minute in bursts[model]
    ] * 18
    log = _make_request_log(spark, [*requests, {"model_id": 6, "status": "500"}])
    deployments = create_table_df(
        spark, "deployments", [{"model_id": 1, "promote_approved": "True"}]
    )
    rollouts = collect_by_key(
        rollout.advance_rollouts(
            rollout.get_hourly_rollout_starts(log), log, deployments
        ),
        "model_id",
        "started_at",
    )
    expected = {
        1: ("promote", [1, 2, 3, 4]),
        2: ("not_approved", [30, 31, 32, 33]),
        3: ("timed_out", []),
        4: ("not_approved", [0, 1, 32, 33]),
        5: ("timed_out", [0, 1]),
        6: ("timed_out", []),
    }
    for model, (outcome, minutes) in expected.items():
        steps = [
            {"canary_percent": percent, "ts": at(minutes=m)}
            for percent, m in zip((10, 25, 50, 100), minutes)
        ]
        assert (rollouts[model, at()]["outcome"], rollouts[model, at()]["steps"]) == (
            outcome,
            steps,
        )
