"""Validating and parsing scoring requests, scoring batches, and routing traffic."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.jobs.scoring import score_batches, validate_requests
from modelkeel.jobs.state_tables import configure_traffic
from modelkeel.operators import routing
from modelkeel.operators.requests import explode_instances
from modelkeel.operators.scoring import shadow_compare
from modelkeel.plans import FIRST_RUN
from modelkeel.sources.models import load_primary_model, load_served_models
from modelkeel.sources.tables import read_table, read_tables
from modelkeel.sources.workspace import Workspace


def score_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request and return the HTTP status code it would receive."""
    model = load_primary_model(read_table(spark, data_dir, "served_models"))
    return validate_requests(
        read_table(spark, data_dir, "score_requests"),
        model,
        Workspace.scratch(spark, "requests"),
    )


def score_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed scoring requests into a typed table with one row per instance."""
    return explode_instances(read_table(spark, data_dir, "score_requests"))


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all batch rows with the production model."""
    model = load_primary_model(read_table(spark, data_dir, "served_models"))
    return score_batches(
        read_table(spark, data_dir, "batch_rows"),
        model,
        Workspace.scratch(spark, "scores"),
    )


def score_shadow_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the primary and canary models per batch, reporting prediction disagreement and AUC."""
    batch_rows, served_models = read_tables(
        spark, data_dir, "batch_rows", "served_models"
    )
    return shadow_compare(batch_rows, load_served_models(served_models))


def traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a route using its model's canary percentage at request time."""
    return routing.assign_routes(
        *read_tables(spark, data_dir, "request_log", "traffic_changes")
    )


def traffic_share_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each canary's observed traffic share with the configured percentage."""
    return routing.audit_shares(
        *read_tables(spark, data_dir, "request_log", "traffic_changes")
    )


def traffic_config_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and apply all traffic changes and return each model's current canary percentage."""
    changes, deployments = read_tables(
        spark, data_dir, "traffic_changes", "deployments"
    )
    return configure_traffic(
        changes, deployments, Workspace.scratch(spark, "traffic"), FIRST_RUN
    )
