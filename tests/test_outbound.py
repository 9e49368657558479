"""Tests for model cards, serving gauges and notifications against hand-computed results."""

import pytest

from modelkeel.operators import outbound
from tests.helpers import at, create_table_df


@pytest.fixture
def events(spark):
    """Version 1 is promoted, then 2, then 1 twice more; version 3 is staged without a run."""
    transitions = [
        (1, "Production", "a"),
        (2, "Production", "b"),
        (1, "Production", "a"),
        (1, "Production", "a"),
    ]
    rows = (
        {
            "event_id": n,
            "ts": at(minutes=n),
            "model_id": 7,
            "model_version": version,
            "stage": stage,
            "run_id": run,
        }
        for n, (version, stage, run) in enumerate([*transitions, (3, "Staging", None)])
    )
    return create_table_df(spark, "stage_events", rows)


@pytest.fixture
def runs(spark):
    overrides = [
        {
            "run_id": "a",
            "run_name": None,
            "params": {"seed": "1", "epochs": "2"},
            "metrics": {"test_auc": 0.75},
        },
        {"run_id": "b", "metrics": {"test_auc": 0.5}},
        {"run_id": "c", "status": "KILLED"},
        {"run_id": "d", "run_name": "drift_check", "tags": {"drift_detected": "True"}},
        {"run_id": "e", "run_name": "drift_check", "tags": {"drift_detected": "False"}},
    ]
    defaults = {
        "model_id": 7,
        "run_name": "train",
        "status": "FINISHED",
        "start_time": at(),
    }
    return create_table_df(spark, "runs", (defaults | row for row in overrides))


@pytest.fixture
def deployments(spark):
    rows = [
        {
            "model_id": 7,
            "model_name": "churn",
            "prod_dirs": ["2", "010", "tmp"],
            "canary_dirs": ["4"],
        }
    ]
    return create_table_df(spark, "deployments", [*rows, {"model_id": 8}])


def test_model_card_includes_run_metrics_regardless_of_run_name(
    events, runs, deployments
):
    cards = outbound.build_model_cards(events, runs, deployments)
    assert sorted(
        cards.select(
            "model_version", "model_name", "stage", "test_auc", "settings"
        ).collect()
    ) == [
        (1, "churn", "Production", 0.75, "epochs=2; seed=1"),
        (2, "churn", "Archived", 0.5, None),
        (3, "churn", "Staging", None, None),
    ]


def test_serving_gauges_omit_missing_values(spark, events, runs, deployments):
    rows = (
        {"change_id": n, "ts": at(), "model_id": 7, "canary_percent": n}
        for n in (25, 50, 101)
    )
    gauges = outbound.build_serving_gauges(
        deployments, events, runs, create_table_df(spark, "traffic_changes", rows)
    )
    assert sorted(gauges.collect()) == [
        (7, "canary_traffic_percent", None, None, 50),
        (7, "model_test_auc", None, "Production", 0.75),
        (7, "model_version", "canary", None, 4),
        (7, "model_version", "primary", None, 10),
        (8, "canary_traffic_percent", None, None, 10),
    ]


def test_emits_one_notification_per_notable_run_or_production_change(events, runs):
    assert sorted(
        outbound.build_notifications(runs, events.union(events))
        .select("message_id", "kind")
        .collect()
    ) == [
        ("event-0", "promoted"),
        ("event-1", "promoted"),
        ("event-2", "rolled_back"),
        ("run-b", "training_finished"),
        ("run-c", "run_failed"),
        ("run-d", "drift_detected"),
    ]
