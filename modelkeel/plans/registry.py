"""Model versions and their stages."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.jobs.state_tables import backfill_registry
from modelkeel.operators import registry
from modelkeel.operators.deployments import get_next_versions
from modelkeel.plans import FIRST_RUN
from modelkeel.sources.tables import read_table, read_tables
from modelkeel.sources.workspace import Workspace


def version_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's current and previous production versions and next canary and registry versions."""
    return get_next_versions(
        *read_tables(spark, data_dir, "deployments", "stage_events")
    )


def registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the stage events into the model version table and return the stored table."""
    events = read_table(spark, data_dir, "stage_events")
    return backfill_registry(events, Workspace.scratch(spark, "registry"), FIRST_RUN)


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test metrics of each model's Production and Staging versions."""
    return registry.get_stage_metrics(
        *read_tables(spark, data_dir, "stage_events", "runs")
    )


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's stage history as validity intervals."""
    return registry.build_stage_intervals(read_table(spark, data_dir, "stage_events"))


def requests_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise requests, errors and latency by route and the model version serving it at request time."""
    return registry.summarise_requests_by_version(
        *read_tables(spark, data_dir, "request_log", "stage_events")
    )
