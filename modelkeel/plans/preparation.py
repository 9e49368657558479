"""Splitting, validating, scaling and reshaping examples."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.jobs import preparation
from modelkeel.operators import features, scaling
from modelkeel.sources.models import load_primary_model
from modelkeel.sources.tables import (
    FEATURES,
    read_validated_table,
    read_table,
    read_tables,
    table_path,
)
from modelkeel.sources.workspace import Workspace


def ingest_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the 60/20/20 train/validation/test split as CSV files and read all examples back."""
    training_rows = read_table(spark, data_dir, "training_rows")
    published = preparation.publish_splits(
        training_rows, Workspace.scratch(spark, "split")
    )
    return published.select("row_id", "split", *FEATURES, "target")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's row share, class balance and leakage (rows duplicated in another split)."""
    return preparation.validate_and_audit_splits(
        read_table(spark, data_dir, "training_rows")
    )


def csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each raw CSV line, with the first invalid column if any."""
    return preparation.validate_lines(
        read_table(spark, data_dir, "csv_lines"), Workspace.scratch(spark, "csv")
    )


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV lines, assign row IDs and standardise with a scaler fitted on the train folder."""
    return preparation.preprocess(
        read_table(spark, data_dir, "csv_lines"), Workspace.scratch(spark, "preprocess")
    )


def scale_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the train split, save it and return it with each feature's missing value count."""
    return preparation.fit_scaler(
        read_table(spark, data_dir, "training_rows"), Workspace.scratch(spark, "scaler")
    )


def scale_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the batch rows with the production model's scaler."""
    scaler = load_primary_model(read_table(spark, data_dir, "served_models")).scaler
    batch_rows = read_validated_table(
        spark, table_path(data_dir, "batch_rows"), "batch_rows"
    )
    return scaler.standardise(batch_rows).select(
        "record_id", "batch_ts", *FEATURES, "target"
    )


def scale_refit_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative scaler statistics that retraining would produce after each batch."""
    return scaling.compute_running_statistics(
        *read_tables(spark, data_dir, "training_rows", "batch_rows")
    )


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each valid example into a labelled float32 vector in the production model's feature order."""
    feature_order = load_primary_model(
        read_table(spark, data_dir, "served_models")
    ).scaler.feature_order
    return features.assemble(
        read_table(spark, data_dir, "training_rows"), feature_order
    )


def unpivot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the batch rows to one row per record and feature."""
    return features.unpivot(
        read_table(spark, data_dir, "batch_rows"), ["record_id", "batch_ts"]
    )
