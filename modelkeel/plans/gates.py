"""Promotion, rollback and stability gates, replayed over all recorded traffic."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.functions.numeric import all_of
from modelkeel.operators import gates, rollout
from modelkeel.settings import PromotionRule
from modelkeel.sources.tables import read_table, read_tables

_WINDOW_KEYS = ("window_start", "model_id")
_P90_COLUMNS = ("primary_p90", "canary_p90")
_ERROR_COLUMNS = ("primary_error", "canary_error")


def gate_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canary promotion decision and its inputs per model and five-minute window."""
    decisions = gates.replay_promotion(
        *read_tables(spark, data_dir, "request_log", "stage_events", "runs")
    )
    return decisions.select(
        *_WINDOW_KEYS,
        "auc_delta",
        "canary_rps",
        *_P90_COLUMNS,
        *_ERROR_COLUMNS,
        "promote"
    )


def gate_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary rollback decision and its inputs per model and five-minute window."""
    decisions = gates.judge_rollback(
        gates.measure_windows(read_table(spark, data_dir, "request_log"))
    )
    return decisions.select(
        *_WINDOW_KEYS,
        "n_primary",
        "primary_error",
        *_P90_COLUMNS,
        "latency_bad",
        "error_bad",
        "roll_back"
    )


def gate_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each canary's stability over a fifteen-minute window that slides every minute."""
    return rollout.compute_stability_checks(read_table(spark, data_dir, "request_log"))


def gate_from_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the promotion and rollback traffic rules using only scraped counters and histograms."""
    decisions = gates.judge_rollback(
        gates.measure_counters(read_table(spark, data_dir, "metric_samples"))
    )
    canary_ok = all_of(gates.canary_checks(PromotionRule()).values()).alias("canary_ok")
    return decisions.select(
        *_WINDOW_KEYS,
        "canary_rps",
        *_ERROR_COLUMNS,
        *_P90_COLUMNS,
        canary_ok,
        "roll_back"
    )
