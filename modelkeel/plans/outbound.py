"""Model cards, gauges and notifications for all models."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.operators import outbound
from modelkeel.sources.tables import read_tables


def model_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model card for each registered version: stage, training run, test metrics and parameters."""
    tables = read_tables(spark, data_dir, "stage_events", "runs", "deployments")
    return outbound.build_model_cards(*tables)


def serving_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gauges each model's service should expose: served versions, test metrics and canary percentage."""
    tables = read_tables(
        spark, data_dir, "deployments", "stage_events", "runs", "traffic_changes"
    )
    return outbound.build_serving_gauges(*tables)


def notification_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a notification for each failed run, drift alert, finished training run, promotion and rollback."""
    return outbound.build_notifications(
        *read_tables(spark, data_dir, "runs", "stage_events")
    )
