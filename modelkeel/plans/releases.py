"""Rollouts, promotions and rollbacks for all models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.jobs import lifecycle, releases
from modelkeel.plans import FIRST_RUN
from modelkeel.settings import Settings, Tracking
from modelkeel.sources.tables import read_table, read_tables
from modelkeel.sources.workspace import Workspace


def promote_canary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's latest canary and return the outcome and version numbers."""
    tables = read_tables(spark, data_dir, "deployments", "stage_events")
    plan = releases.promote(*tables, Workspace.scratch(spark, "promote"), FIRST_RUN)
    return plan.select(
        "model_id",
        "outcome",
        "source_version",
        "last_good_version",
        "new_version",
        "registry_version",
    )


def rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each model back to its last known good version, or report why rollback is not possible."""
    deployments = read_table(spark, data_dir, "deployments")
    plan = releases.roll_back(
        deployments, Workspace.scratch(spark, "rollback"), FIRST_RUN
    )
    return plan.drop("decided_at", "effective_at")


def auto_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each canary on test AUC and the last five minutes of traffic, and promote those that pass."""
    tables = read_tables(
        spark, data_dir, "request_log", "stage_events", "runs", "deployments"
    )
    decisions = releases.auto_promote(
        *tables, Workspace.scratch(spark, "promote"), FIRST_RUN, apply=True
    )
    return decisions.select(
        "model_id",
        "auc_ok",
        "traffic_ok",
        "latency_ok",
        "error_ok",
        "promote",
        "new_version",
    )


def auto_rollback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back each primary that exceeds the latency or error rate threshold over the last five minutes."""
    tables = read_tables(spark, data_dir, "request_log", "deployments")
    decisions = releases.auto_rollback(
        *tables, Workspace.scratch(spark, "rollback"), FIRST_RUN, apply=True
    )
    metric_columns = ("primary_error", "primary_p90", "canary_p90")
    return decisions.select(
        "model_id",
        *metric_columns,
        "roll_back",
        "outcome",
        "target_version",
        "new_version"
    )


def canary_rollout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic percentage each hourly rollout reaches and whether it ends in an approved promotion."""
    tables = read_tables(spark, data_dir, "request_log", "deployments")
    return releases.roll_out(*tables, Workspace.scratch(spark, "rollout"), FIRST_RUN)


def hourly_lifecycle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training through promotion and rollback for the log's last hour and return each model's outcome."""
    platform = lifecycle.Platform.read(spark, data_dir)
    tracking_settings = Tracking(
        model_id=platform.deployments.agg(F.min("model_id")).first()[0] or 0
    )
    return lifecycle.run_hour(
        platform,
        Workspace.scratch(spark, "lifecycle"),
        Settings(tracking=tracking_settings),
    )
