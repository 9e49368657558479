"""Tests for promotions, rollbacks, rollouts and the hourly pipeline, including recovery from interruptions."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.jobs import lifecycle, releases
from modelkeel.jobs.state_tables import configure_traffic
from modelkeel.operators.registry import get_current_versions
from modelkeel.settings import Settings, Tracking, TrainingSettings
from modelkeel.sources.tables import read_table
from tests.helpers import at, collect_by_key, stopped_at, create_table_df


@pytest.fixture
def deployments(spark):
    """Five deployments that are identical except that model 3 has no canary and model 4 is not approved."""
    defaults = {
        "model_name": "model",
        "promote_approved": "true",
        "canary_dirs": ["2", "tmp"],
        "prod_dirs": ["1", "2"],
    }
    overrides = {
        3: {"canary_dirs": None, "prod_dirs": ["1"]},
        4: {"promote_approved": "yes"},
    }
    return create_table_df(
        spark,
        "deployments",
        (
            {"model_id": model} | defaults | overrides.get(model, {})
            for model in range(1, 6)
        ),
    )


@pytest.fixture
def events(spark):
    """Model 1 has version 1 in Production and version 2 in Staging."""
    stages = {1: "Production", 2: "Staging"}
    rows = (
        {
            "event_id": n,
            "ts": at(),
            "model_id": 1,
            "model_version": n,
            "stage": stages[n],
        }
        for n in stages
    )
    return create_table_df(spark, "stage_events", rows)


def _make_traffic(spark, should_fail, minutes=range(-20, 15)):
    """Build a log of two requests per model, route and minute, with status 500 where ``should_fail`` is true."""
    keys = [
        (model, route, minute)
        for model in range(1, 6)
        for route in ("primary", "canary")
        for minute in minutes
    ]
    rows = (
        {
            "request_id": request_id,
            "model_id": model,
            "route": route,
            "ts": at(minutes=minute),
            "latency_ms": 7.0,
        }
        | {"status": "500" if should_fail(model, route, minute) else "200"}
        for request_id, (model, route, minute) in enumerate(keys * 2)
    )
    return create_table_df(spark, "request_log", rows)


def _get_production_dirs(workspace):
    return {
        model: row["prod_dirs"]
        for model, row in collect_by_key(
            workspace.deployments.read(), "model_id"
        ).items()
    }


def _get_deployment_state(workspace, model):
    return list(
        json.loads(
            collect_by_key(workspace.deployments.read(), "model_id")[model][
                "state_json"
            ]
        ).values()
    )


def test_restarted_promotion_is_idempotent_and_can_be_rolled_back(
    workspace, deployments, events
):
    with stopped_at("stage_log"):
        releases.promote(deployments, events, workspace, "slot")
    plan = releases.promote(deployments, events, workspace, "slot")
    assert collect_by_key(plan, "model_id")[3]["outcome"] == "no_canary"
    assert _get_production_dirs(workspace) == dict.fromkeys(
        [1, 2, 4, 5], ["1", "2", "3"]
    )
    assert _get_deployment_state(workspace, 1) == [2, 3, 2]
    stages = get_current_versions(releases.current_events(events, workspace)).select(
        "model_version", "stage"
    )
    assert sorted(stages.collect()) == [(1, "Archived"), (2, "Production")]

    for idempotency_key in ("first", "first", "second"):
        plan = collect_by_key(
            releases.roll_back(deployments, workspace, idempotency_key), "model_id"
        )
        assert (plan[1]["target_version"], plan[3]["outcome"]) == (
            2,
            "not_enough_versions",
        )
    assert (
        _get_production_dirs(workspace)[1],
        _get_deployment_state(workspace, 1),
    ) == (["1", "2", "3", "4", "5"], [2, 5, 2])
    stages = get_current_versions(releases.current_events(events, workspace)).select(
        "model_version", "stage"
    )
    assert sorted(stages.collect()) == [(1, "Production"), (2, "Archived")]
    notifications = releases.list_notifications(
        create_table_df(workspace.spark, "runs", []), events, workspace
    )
    rollbacks = [
        row
        for row in collect_by_key(notifications, "message_id").values()
        if row["kind"] == "rolled_back"
    ]
    assert sorted(row["model_id"] for row in rollbacks) == [1, 1, 2, 2, 4, 4, 5, 5]


def test_newer_input_overrides_stored_state(spark, workspace, deployments):
    releases.auto_rollback(
        _make_traffic(spark, lambda model, *_: model == 2),
        deployments,
        workspace,
        "first",
        apply=True,
    )
    state = json.dumps({"last_good_prod_dir_version": 2, "current_prod_dir_version": 4})
    updated = deployments.withColumns(
        {"prod_dirs": F.lit(["1", "2", "3", "4"]), "state_json": F.lit(state)}
    )
    plan = releases.auto_rollback(
        _make_traffic(spark, lambda model, *_: model <= 2),
        updated,
        workspace,
        "second",
        apply=True,
    )
    assert plan.filter("roll_back").select(
        "target_version", "new_version"
    ).collect() == [(2, 5), (2, 5)]


def test_auto_promote_requires_passing_canary_and_apply_flag(
    spark, workspace, deployments, events
):
    log = _make_traffic(spark, lambda model, route, _: model != 1 and route == "canary")
    inputs = (
        log,
        events,
        create_table_df(spark, "runs", []),
        deployments,
        workspace,
        "slot",
    )
    assert releases.auto_promote(*inputs).filter("promote").select(
        "model_id", "canary_error"
    ).collect() == [(1, 0.0)]
    assert workspace.names() == ["releases"]
    for _ in range(2):
        releases.auto_promote(*inputs, apply=True)
    assert [
        model
        for model, prod_dirs in _get_production_dirs(workspace).items()
        if "3" in prod_dirs
    ] == [1]
    assert (_get_production_dirs(workspace)[1], workspace.stage_log.read().count()) == (
        ["1", "2", "3"],
        2,
    )
    counts_by_kind = (
        releases.list_notifications(inputs[2], events, workspace)
        .groupBy("kind")
        .count()
    )
    assert dict(counts_by_kind.collect()) == {
        "promoted": 2,
        "canary_passed": 2,
        "canary_failed": 8,
    }


def test_auto_rollback_requires_failing_primary_and_apply_flag(
    spark, workspace, deployments
):
    inputs = (
        _make_traffic(spark, lambda model, route, _: (model, route) == (2, "primary")),
        deployments,
        workspace,
        "slot",
    )
    rollbacks = releases.auto_rollback(*inputs).filter("roll_back")
    assert rollbacks.select("model_id", "primary_error").collect() == [(2, 1.0)]
    assert workspace.names() == ["releases"]
    for _ in range(2):
        releases.auto_rollback(*inputs, apply=True)
    assert _get_production_dirs(workspace) == {2: ["1", "2", "3"]}
    assert _get_deployment_state(workspace, 2) == [1, 3, None]


def test_rollouts_never_repeat_a_step(spark, workspace, deployments):
    log = _make_traffic(spark, lambda *_: False).filter("model_id = 1")
    with stopped_at("rollout_steps"):
        releases.roll_out(
            log.filter(F.col("ts") < at()), deployments, workspace, "early"
        )
    for idempotency_key in ("early", "later", "again"):
        releases.roll_out(log, deployments, workspace, idempotency_key)
    steps = collect_by_key(releases.rollout_steps(workspace).read(), "canary_percent")
    assert {percent: row["ts"].minute for percent, row in steps.items()} == {
        10: 0,
        25: 1,
        50: 2,
        100: 3,
    }


def test_step_is_retried_once_except_on_input_error():
    def run_with_errors(*errors):
        pending_errors = list(errors)

        def step():
            if pending_errors:
                raise pending_errors.pop(0)
            return "done"

        return lifecycle.with_one_retry("step", step, timedelta(0))

    assert run_with_errors(OSError()) == "done"
    with pytest.raises(TimeoutError):
        run_with_errors(OSError(), TimeoutError())
    with pytest.raises(InputError):
        run_with_errors(InputError())


def test_hourly_pipeline_advances_each_model_until_a_gate_fails(
    spark, awkward_dir, workspace, deployments, events
):
    def should_fail(model, route, minute):
        return (model, route) == (2, "canary") or (
            (model, route) == (5, "primary") and minute > 3
        )

    examples = (
        read_table(spark, awkward_dir, name) for name in ("training_rows", "batch_rows")
    )
    tables = lifecycle.Platform(
        *examples,
        _make_traffic(spark, should_fail),
        create_table_df(spark, "runs", []),
        events,
        deployments
    )
    settings = Settings(
        tracking=Tracking(model_id=1),
        training=TrainingSettings(hidden_units=(4,), epochs=1),
    )
    with stopped_at("rollback_decisions"):
        lifecycle.run_hour(tables, workspace, settings, retry_delay=timedelta(0))
    progress = lifecycle.run_hour(tables, workspace, settings)

    columns = [
        "model_id",
        "percent_reached",
        "promoted_version",
        "rollback_version",
        "outcome",
    ]
    assert sorted(progress.select(*columns).collect()) == [
        (1, 100, 3, None, "promoted"),
        (2, 0, None, None, "canary_failed"),
        (3, 100, None, None, "no_canary"),
        (4, 100, None, None, "not_approved"),
        (5, 100, 3, 4, "rolled_back"),
    ]
    assert workspace.canaries(1).versions() == [2, 1]
    assert workspace.run_log().filter("status = 'FAILED'").select(
        "run_name"
    ).collect() == [("guard_primaries",)]
    traffic = configure_traffic(
        create_table_df(spark, "traffic_changes", []), deployments, workspace, "look"
    )
    assert [row.canary_percent for row in sorted(traffic.collect())] == [
        100,
        10,
        100,
        100,
        100,
    ]
    assert {
        model: len(prod_dirs)
        for model, prod_dirs in _get_production_dirs(workspace).items()
    } == {1: 3, 5: 4}
    assert (
        progress.dropna(subset=["trained_version", "drift_detected"], how="all").count()
        == 1
    )
    stages = get_current_versions(releases.current_events(events, workspace)).select(
        "model_version", "stage"
    )
    assert sorted(stages.collect()) == [
        (1, "Archived"),
        (2, "Staging"),
        (3, "Staging"),
        (4, "Production"),
    ]


def test_hourly_pipeline_waits_for_sufficient_request_data(
    spark, awkward_dir, workspace, deployments, events
):
    examples = [
        read_table(spark, awkward_dir, name) for name in ("training_rows", "batch_rows")
    ]
    no_drift = {
        "drift": {"ks_threshold": 2, "psi_threshold": 1e9},
        "training": {"hidden_units": [4], "epochs": 1},
    }

    def should_fail(model, route, minute):
        return (model == 2 and minute > 0) or (
            (model, route) == (5, "primary") and minute > 5
        )

    def run_until(minute):
        log = _make_traffic(spark, should_fail, range(-20, minute + 1))
        tables = lifecycle.Platform(
            *examples, log, create_table_df(spark, "runs", []), events, deployments
        )
        progress = collect_by_key(
            lifecycle.run_hour(tables, workspace, Settings().updated(no_drift)),
            "model_id",
        )
        assert (
            releases.rollout_steps(workspace)
            .read()
            .filter(F.col("ts") > at(minutes=minute))
            .isEmpty()
        )
        return [
            (progress[model]["percent_reached"], progress[model]["outcome"])
            for model in (1, 2, 5)
        ]

    assert run_until(0) == [(10, "in_progress")] * 3
    assert run_until(5) == [
        (100, "on_probation"),
        (25, "in_progress"),
        (100, "on_probation"),
    ]
    assert run_until(32) == [(100, "promoted"), (25, "timed_out"), (100, "rolled_back")]
    assert _get_production_dirs(workspace) == {
        1: ["1", "2", "3"],
        5: ["1", "2", "3", "4"],
    }
