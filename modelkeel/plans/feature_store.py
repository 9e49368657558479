"""Feature store materialization and lookup queries."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.jobs.features import load_offline_store, materialize_features
from modelkeel.operators.feature_store import (
    compute_lookup_freshness,
    join_point_in_time_features,
)
from modelkeel.sources.tables import read_validated_table, read_tables, table_path
from modelkeel.sources.workspace import Workspace


def _read_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_validated_table(spark, table_path(data_dir, "batch_rows"), "batch_rows")


def feature_materialize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into the serving table and return the latest features for each entity."""
    return materialize_features(
        _read_batch_rows(spark, data_dir), Workspace.scratch(spark, "features")
    )


def feature_offline_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches and their corrections into the offline store and return the feature history by event date."""
    return load_offline_store(
        _read_batch_rows(spark, data_dir), Workspace.scratch(spark, "features")
    )


def feature_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time training set by as-of joining predictions to entity features with a 24-hour lookback."""
    return join_point_in_time_features(
        *read_tables(spark, data_dir, "prediction_log", "batch_rows")
    )


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the online lookups that would have found fresh, expired or no features, per model and day."""
    return compute_lookup_freshness(
        *read_tables(spark, data_dir, "prediction_log", "batch_rows")
    )
