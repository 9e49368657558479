"""Model evaluation queries over the labelled rows of the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.functions.clock import utc_date
from modelkeel.jobs.tracking import evaluate_versions
from modelkeel.operators import evaluation
from modelkeel.plans import FIRST_RUN
from modelkeel.sources.tables import read_table
from modelkeel.sources.workspace import Workspace


def _read_outcomes(spark: SparkSession, data_dir: str) -> evaluation.Outcomes:
    return evaluation.Outcomes.from_log(read_table(spark, data_dir, "prediction_log"))


def evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC, accuracy, precision, recall and F1 per model version and write them to the run log."""
    predictions = read_table(spark, data_dir, "prediction_log")
    return evaluate_versions(
        predictions, Workspace.scratch(spark, "evaluation"), FIRST_RUN
    )


def eval_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact AUC across all models, overall and by route."""
    return evaluation.compute_auc_by_population(_read_outcomes(spark, data_dir))


def eval_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.005 without ranking its predictions."""
    return evaluation.estimate_auc(_read_outcomes(spark, data_dir), ["model_id"])


def eval_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, mean probability and observed positive rate per model and day."""
    outcomes = _read_outcomes(spark, data_dir).transform(
        lambda df: df.withColumn("score_date", utc_date("ts"))
    )
    return evaluation.compute_calibration(outcomes, ["model_id", "score_date"])


def eval_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each model."""
    return evaluation.compute_roc_curve(_read_outcomes(spark, data_dir), ["model_id"])


def eval_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at 5% threshold steps and flag the threshold with the best F1."""
    return evaluation.sweep_thresholds(_read_outcomes(spark, data_dir), ["model_id"])


def eval_canary_vs_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the AUC-based canary promotion rule to each model's live predictions."""
    return evaluation.compare_routes(_read_outcomes(spark, data_dir))
