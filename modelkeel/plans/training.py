"""Training and retraining the classifier."""

from pyspark.sql import DataFrame, SparkSession

from modelkeel.jobs import monitoring, training
from modelkeel.operators.features import is_trainable
from modelkeel.operators.splitting import train_rows
from modelkeel.plans import FIRST_RUN
from modelkeel.sources.models import load_primary_model
from modelkeel.sources.tables import read_table, read_tables
from modelkeel.sources.workspace import Workspace
from modelkeel.training.logistic import fit_logistic


def train_deploy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, export and register a canary; return its predictions on the test split."""
    workspace = Workspace.scratch(spark, "train")
    run = training.train_and_deploy(
        read_table(spark, data_dir, "training_rows"), workspace, FIRST_RUN
    )
    return training.holdout_report(workspace, run)


def split_preprocess_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file-based split, preprocess and train steps; return the processed examples and test predictions."""
    training_df = read_table(spark, data_dir, "training_rows")
    return training.prepare_and_train(
        training_df, Workspace.scratch(spark, "train"), FIRST_RUN
    )


def train_logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the train split and return its coefficients."""
    return fit_logistic(
        train_rows(read_table(spark, data_dir, "training_rows").filter(is_trainable()))
    )


def train_epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return its training and validation loss and accuracy per epoch."""
    training_df = read_table(spark, data_dir, "training_rows")
    return training.train_with_history(
        training_df, Workspace.scratch(spark, "train"), FIRST_RUN
    )


def train_layout_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three hidden-layer architectures; return their validation predictions and which one was selected."""
    training_df = read_table(spark, data_dir, "training_rows")
    return training.search_architectures(
        training_df, Workspace.scratch(spark, "train"), FIRST_RUN
    )


def retrain_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the earlier batches and compare the challenger to the production model on the latest batch."""
    training_df, batches_df = read_tables(
        spark, data_dir, "training_rows", "batch_rows"
    )
    primary_model = load_primary_model(read_table(spark, data_dir, "served_models"))
    return training.train_challenger(
        training_df, batches_df, primary_model, Workspace.scratch(spark, "train")
    )


def drift_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest batch and train a new canary if drift is detected."""
    training_df, batches_df = read_tables(
        spark, data_dir, "training_rows", "batch_rows"
    )
    return monitoring.retrain_on_drift(
        training_df, batches_df, Workspace.scratch(spark, "retrain")
    )


def train_then_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, check a deliberately shifted batch, and retrain if drift is detected."""
    training_df = read_table(spark, data_dir, "training_rows")
    return monitoring.simulate_drift(
        training_df, Workspace.scratch(spark, "drill"), FIRST_RUN
    )
