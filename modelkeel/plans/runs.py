"""Reports on experiment tracking runs."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.jobs.tracking import log_inference_runs
from modelkeel.operators import runs
from modelkeel.plans import FIRST_RUN
from modelkeel.sources.tables import read_table
from modelkeel.sources.workspace import Workspace


def experiment_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 runs of each experiment, with network architecture and test metrics."""
    return runs.get_latest_runs(read_table(spark, data_dir, "runs"))


def run_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare parameters and metrics between consecutive training runs of each model."""
    return runs.compare_consecutive_runs(read_table(spark, data_dir, "runs"))


def run_param_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise training runs by experiment and network architecture, with the best run in each group."""
    return runs.summarise_by_architecture(read_table(spark, data_dir, "runs"))


def retrain_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each drift alert to the next training run, with the test AUC before and after retraining."""
    return runs.build_retrain_lineage(read_table(spark, data_dir, "runs"))


def inference_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one run per successful request and read its batch size, latency and route back."""
    return log_inference_runs(
        read_table(spark, data_dir, "request_log"),
        Workspace.scratch(spark, "runs"),
        FIRST_RUN,
    )
