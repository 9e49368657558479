"""Queries for batch profiling and for drift detection on batches, served requests and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.jobs import monitoring
from modelkeel.jobs.csv_monitoring import FileMonitor
from modelkeel.operators import drift, profiling, psi
from modelkeel.operators.distributions import (
    estimate_ks,
    null_if_either_empty,
    ks_statistics,
)
from modelkeel.operators.features import feature_name
from modelkeel.operators.requests import extract_served_features
from modelkeel.session import materialize
from modelkeel.sources.models import load_primary_model
from modelkeel.sources.tables import (
    read_validated_table,
    read_table,
    read_tables,
    table_path,
)
from modelkeel.sources.workspace import Workspace

# No shift (the control), a mild shift, and the shift used in the drift simulation.
BACKTEST_SHIFTS = (0.0, 0.5, monitoring.SIMULATED_DRIFT_SHIFT)


def _read_training_and_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_tables(spark, data_dir, "training_rows", "batch_rows")


def _bin_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    training, batches = _read_training_and_batches(spark, data_dir)
    return psi.compare_bins(psi.compute_exact_bins(training), batches)


def psi_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact decile cut points of each training feature, used as bin edges in PSI checks."""
    return psi.explode_cuts(
        psi.compute_exact_bins(read_table(spark, data_dir, "training_rows"))
    )


def psi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's histogram over the training decile bins."""
    return psi.explode_bins(_bin_batches(spark, data_dir))


def drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI and the number of values outside the training range, per batch and feature."""
    n_outside = (F.col("actual.below") + F.col("actual.above")).alias("n_outside")
    return _bin_batches(spark, data_dir).select(
        "batch_ts",
        feature_name(),
        "n_reference",
        "n_batch",
        n_outside,
        psi.stability_index(),
    )


def drift_psi_open_ended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI with unbounded outer bins, and the share of each batch below and above the training range."""
    out_of_range_shares = [
        null_if_either_empty(F.try_divide(f"actual.{side}", "n_batch")).alias(
            f"{side}_share"
        )
        for side in ("below", "above")
    ]
    return _bin_batches(spark, data_dir).select(
        "batch_ts",
        feature_name(),
        "n_reference",
        "n_batch",
        psi.stability_index(open_ended=True),
        *out_of_range_shares,
    )


def drift_psi_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI using approximate training deciles, and include the deciles in the result."""
    training, batches = _read_training_and_batches(spark, data_dir)
    bin_counts = psi.compare_bins(psi.estimate_bins(training), batches)
    deciles = F.col("quantiles").alias("deciles")
    return bin_counts.select(
        "batch_ts",
        feature_name(),
        "n_reference",
        "n_batch",
        deciles,
        psi.stability_index(),
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov (KS) statistic against the training data, per batch and feature."""
    training, batches = _read_training_and_batches(spark, data_dir)
    return ks_statistics(training, batches).select(
        "batch_ts", feature_name(), "n_reference", "n_batch", "ks"
    )


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the KS statistic to within 0.01 in a single pass over each dataset."""
    estimates = estimate_ks(*_read_training_and_batches(spark, data_dir))
    return estimates.select(
        "batch_ts", feature_name(), "n_reference", "n_batch", "ks_estimate"
    )


def drift_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch for drift and record its mean KS, mean PSI and drift flag."""
    tables = (
        read_validated_table(spark, table_path(data_dir, name), name)
        for name in ("training_rows", "batch_rows")
    )
    return monitoring.monitor_drift(*tables, Workspace.scratch(spark, "drift"))


def drift_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming CSV file and check it for drift using 5, 10 and 20 PSI bins."""
    tables = read_tables(spark, data_dir, "training_rows", "csv_lines")
    return FileMonitor(Workspace.scratch(spark, "drift")).check(
        *tables, bin_counts=(5, 10, 20)
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level and dataset-level drift for each batch."""
    return monitoring.write_drift_report(
        *_read_training_and_batches(spark, data_dir), Workspace.scratch(spark, "drift")
    )


def drift_shift_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the drift rule by shifting half of the training features by known amounts."""
    return drift.backtest_shifts(
        read_table(spark, data_dir, "training_rows"), BACKTEST_SHIFTS
    )


def drift_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew by comparing each hour's accepted instances with the training data."""
    feature_order = load_primary_model(
        read_table(spark, data_dir, "served_models")
    ).scaler.feature_order
    served_features = extract_served_features(
        read_table(spark, data_dir, "score_requests"), feature_order
    )
    return drift.compute_serving_skew(
        read_table(spark, data_dir, "training_rows"), materialize(served_features)
    )


def drift_prediction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day drift in each model's predicted probabilities."""
    return drift.compute_daily_score_drift(
        read_table(spark, data_dir, "prediction_log")
    )


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's published drift gauge history, with drift flag, moving averages and alarm streak."""
    return drift.build_gauge_history(read_table(spark, data_dir, "metric_samples"))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profile statistics per batch and feature."""
    return profiling.compute_exact_profile(read_table(spark, data_dir, "batch_rows"))


def batch_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and percentiles per batch and feature."""
    sketches = profiling.build_sketch_profile(read_table(spark, data_dir, "batch_rows"))
    return sketches.select("batch_ts", "feature", "n", *profiling.sketch_estimates())


def profile_merge_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored batch profiles into daily profiles."""
    return monitoring.daily_profiles(
        read_table(spark, data_dir, "batch_rows"), Workspace.scratch(spark, "profiles")
    )
