"""Tests for tables updated on each load: registry, traffic settings, run log and dashboard."""

from pyspark.sql import functions as F

from modelkeel.jobs import state_tables, tracking
from modelkeel.jobs.dashboard import refresh_dashboard
from modelkeel.operators.runs import compare_two
from modelkeel.plans.evaluation_sql import VERSION_METRICS
from modelkeel.plans.runs_sql import INFERENCE_RUNS
from modelkeel.plans.scoring_sql import TRAFFIC_SETTINGS
from modelkeel.sources.tables import read_table
from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import at, collect_by_key, stopped_at, create_table_df


def test_late_arriving_event_corrects_stored_registry(spark, workspace):
    def merge(load_id, *promotions):
        events = (
            {
                "event_id": minute,
                "ts": at(minutes=minute),
                "model_id": model,
                "model_version": version,
            }
            | {"stage": "Production"}
            for model, version, minute in promotions
        )
        merged = state_tables.merge_stage_events(
            create_table_df(spark, "stage_events", events), workspace, load_id
        )
        versions = collect_by_key(merged, "model_id", "model_version")
        return {
            key: (row["stage"], row["updated_at"].minute, row["n_events"])
            for key, row in versions.items()
        }

    unchanged = {(1, 3): ("Production", 30, 1), (2, 1): ("Production", 5, 1)}
    assert merge("a", (1, 1, 10), (1, 3, 30), (2, 1, 5)) == unchanged | {
        (1, 1): ("Archived", 30, 1)
    }
    corrected = unchanged | {(1, 1): ("Archived", 20, 1), (1, 2): ("Archived", 30, 1)}
    files_before = set(state_tables.registry_table(workspace).read().inputFiles())
    assert merge("b", (1, 2, 20)) == merge("c", (1, 2, 20)) == corrected
    assert (
        len(
            files_before
            & set(state_tables.registry_table(workspace).read().inputFiles())
        )
        == 1
    )


def test_late_and_replayed_traffic_changes_do_not_overwrite_newer_ones(
    spark, awkward_dir, workspace
):
    changes, deployments = (
        read_table(spark, awkward_dir, name)
        for name in ("traffic_changes", "deployments")
    )
    state_tables.configure_traffic(
        changes.filter(F.col("ts") > at(hours=1)), deployments, workspace, "newer"
    )
    with stopped_at("traffic/settings"):
        state_tables.configure_traffic(changes, deployments, workspace, "stopped")
    for load_id in ("next", "replayed"):
        settings = state_tables.configure_traffic(
            changes, deployments, workspace, load_id
        )
    assert_tables_equal(settings, run_sql(TRAFFIC_SETTINGS, awkward_dir))
    rejected = collect_by_key(
        state_tables.rejected_changes_log(workspace).read(), "change_id"
    )
    assert len(rejected) == settings.agg(F.sum("n_rejected")).first()[0]
    assert {row["reason"] for row in rejected.values()} == {
        "no_percent",
        "out_of_range",
    }


def test_inference_run_logging_is_idempotent(spark, awkward_dir, workspace):
    log = read_table(spark, awkward_dir, "request_log")
    tracking.log_inference_runs(
        log.filter(F.col("ts") < at(minutes=30)), workspace, "early"
    )
    assert_tables_equal(
        tracking.log_inference_runs(log, workspace, "all"),
        run_sql(INFERENCE_RUNS, awkward_dir),
    )


def test_reevaluation_keeps_one_run_per_version(spark, awkward_dir, workspace):
    predictions = read_table(spark, awkward_dir, "prediction_log")
    tracking.evaluate_versions(
        predictions.filter(F.col("ts") < at(hours=3)), workspace, "early"
    )
    metrics = tracking.evaluate_versions(predictions, workspace, "all")
    assert_tables_equal(metrics, run_sql(VERSION_METRICS, awkward_dir))
    assert workspace.run_log().count() == metrics.count()
    excluded_counts = spark.read.parquet(
        (workspace / "evaluation_left_out").versions()[-1].path
    )
    n_excluded = excluded_counts.agg(F.sum("count")).first()[0]
    assert (
        n_excluded + metrics.agg(F.sum("n")).first()[0]
        == predictions.select("prediction_id").distinct().count()
    )


def test_dashboard_refresh_replaces_every_panel(spark, awkward_dir, workspace):
    samples = read_table(spark, awkward_dir, "metric_samples")
    refresh_dashboard(samples, workspace)
    refresh_dashboard(samples.filter("model_id = 2"), workspace)
    dashboard_dir = workspace / "dashboard"
    assert dashboard_dir.names() == [
        "drift",
        "latency",
        "request_rate",
        "tiles",
        "traffic_split",
    ]
    for name in dashboard_dir.names():
        panel = spark.read.parquet((dashboard_dir / name).versions()[-1].path)
        assert panel.select("model_id").distinct().collect() == [(2,)]


def test_run_comparison_reports_param_and_metric_differences(spark):
    runs = [
        {
            "run_id": "a",
            "params": {"epochs": "15", "rate": "0.001"},
            "metrics": {"test_auc": 0.75},
        },
        {
            "run_id": "b",
            "params": {"rate": "0.001", "dropout": "0.1"},
            "metrics": {"test_auc": 0.875},
        },
        {"run_id": "c", "params": {"other": "1"}},
    ]
    diff = compare_two(create_table_df(spark, "runs", runs), "a", "b").select(
        "entry_name", "difference", "delta"
    )
    assert sorted(diff.collect()) == [
        ("dropout", "added", None),
        ("epochs", "removed", None),
        ("rate", "same", None),
        ("test_auc", "changed", 0.125),
    ]
