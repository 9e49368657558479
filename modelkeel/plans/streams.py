"""Streaming jobs that process all available files of their input table and then stop."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.jobs import releases
from modelkeel.jobs.state_tables import configure_traffic
from modelkeel.plans import FIRST_RUN
from modelkeel.settings import Tracking
from modelkeel.sources.models import load_served_models
from modelkeel.sources.tables import read_table, stream_table
from modelkeel.sources.workspace import Workspace
from modelkeel.streaming.monitoring import CounterTotals, LiveAccuracy, DriftMonitor
from modelkeel.streaming.serving import ScoringService
from modelkeel.streaming.traffic import (
    RequestRateMonitor,
    MetricsExport,
    RequestIngest,
    RollbackAlerts,
)

PROMOTED_AT = datetime(2025, 3, 4, 0, 0, tzinfo=UTC)
ROLLED_BACK_AT = datetime(2025, 3, 4, 1, 30, tzinfo=UTC)


def serve_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted requests and return the route and probability of each instance."""
    service = ScoringService(
        Workspace.scratch(spark, "stream"), read_table(spark, data_dir, "served_models")
    )
    predictions_df = service.run(stream_table(spark, data_dir, "score_requests"))
    return predictions_df.select("request_id", "instance_no", "route", "probability")


def serve_rollout_job(
    spark: SparkSession,
    data_dir: str,
    promoted_at: datetime = PROMOTED_AT,
    rolled_back_at: datetime = ROLLED_BACK_AT,
) -> DataFrame:
    """Score requests for the lowest model ID across its traffic changes, a canary promotion and a rollback."""
    workspace = Workspace.scratch(spark, "stream")
    changes_df = read_table(spark, data_dir, "traffic_changes")
    model_id = changes_df.agg(F.min("model_id")).first()[0] or 0
    served_models = load_served_models(read_table(spark, data_dir, "served_models"))
    for route, effective_at in (("primary", None), ("canary", promoted_at)):
        releases.import_canary(served_models[route], workspace, model_id)
        deployments_df = releases.with_exports(
            workspace.deployments.read(), workspace, model_id
        )
        releases.promote(
            deployments_df,
            workspace.stage_log.read(),
            workspace,
            route,
            effective_at=effective_at,
        )
    releases.roll_back(
        deployments_df, workspace, FIRST_RUN, effective_at=rolled_back_at
    )
    configure_traffic(
        changes_df.filter(F.col("model_id") == model_id),
        deployments_df,
        workspace,
        FIRST_RUN,
    )
    service = ScoringService(workspace, tracking=Tracking(model_id=model_id))
    return service.run(stream_table(spark, data_dir, "score_requests"))


def metrics_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the service's request counters and cumulative latency histograms."""
    return MetricsExport(Workspace.scratch(spark, "stream")).run(
        stream_table(spark, data_dir, "request_log")
    )


def stream_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests into the clean and late tables and return their counts per hour and model."""
    return RequestIngest(Workspace.scratch(spark, "stream")).run(
        stream_table(spark, data_dir, "request_log")
    )


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second over a one-minute sliding window, excluding late requests."""
    return RequestRateMonitor(Workspace.scratch(spark, "stream")).run(
        stream_table(spark, data_dir, "request_log")
    )


def stream_rollback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per model for each run of consecutive windows that violate the rollback rule."""
    return RollbackAlerts(Workspace.scratch(spark, "stream")).run(
        stream_table(spark, data_dir, "request_log")
    )


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KS, PSI and drift status for each batch as it arrives."""
    monitor = DriftMonitor(
        Workspace.scratch(spark, "stream"), read_table(spark, data_dir, "training_rows")
    )
    return monitor.run(stream_table(spark, data_dir, "batch_rows"))


def stream_counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request totals per replica from the stream of scraped counters, accounting for resets."""
    return CounterTotals(Workspace.scratch(spark, "stream")).run(
        stream_table(spark, data_dir, "metric_samples")
    )


def stream_eval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily confusion matrix and accuracy per model and route."""
    return LiveAccuracy(Workspace.scratch(spark, "stream")).run(
        stream_table(spark, data_dir, "prediction_log")
    )
