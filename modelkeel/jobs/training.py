"""Jobs that train, export and register the classifier."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.functions.labels import cross_entropy, predicted_label
from modelkeel.functions.numeric import TOLERANCE
from modelkeel.jobs import preparation
from modelkeel.jobs.tracking import Run, log_runs, register_in_staging, log_run_update
from modelkeel.operators.evaluation import Outcomes, compute_classification_metrics
from modelkeel.operators.features import feature_columns, is_complete, is_trainable
from modelkeel.operators.registry import STAGING
from modelkeel.operators.runs import TRAIN
from modelkeel.operators.scaling import Scaler
from modelkeel.operators.scoring import Model, score_rows
from modelkeel.operators.splitting import with_split
from modelkeel.session import create_local_df, materialize, run_concurrently
from modelkeel.settings import Settings, TrainingSettings
from modelkeel.sources.folders import Location
from modelkeel.sources.models import RUN_FILE, load_model, load_scaler, save_model
from modelkeel.sources.stored import VersionedTable
from modelkeel.sources.tables import get_max_timestamp, require_columns
from modelkeel.sources.workspace import Workspace
from modelkeel.training.network import Learner, TrainingSet, training_set

CANARY_VERSION_KEY = "serving_canary_version"
HIDDEN_LAYER_SIZES = ((32, 16), (64, 32), (128, 64))

_EPOCH_SCHEMA = "epoch int, n_train bigint, n_val bigint, train_loss double, val_loss double, train_acc double, val_acc double"


def canary_version(run: Run) -> int:
    """Return the canary version exported by a run."""
    return int(run.params[CANARY_VERSION_KEY])


def run_folder(workspace: Workspace, run: Run) -> Location:
    """Return the artifact directory for a run's datasets, predictions and epoch checkpoints."""
    return workspace / "artifacts" / run.run_id


def _start_run(
    settings: Settings, run_key: str, training: TrainingSettings | None = None
) -> Run:
    training = training or settings.training
    run = Run.start(settings.tracking, TRAIN, run_key)
    hyperparams = asdict(training) | {"hidden_units": list(training.hidden_units)}
    run.params = {name: str(value) for name, value in hyperparams.items()}
    return run


def _prepare_examples(
    rows: DataFrame, settings: Settings
) -> tuple[DataFrame, list[str]]:
    """Return the complete, labelled rows with a split assigned, and the feature column names."""
    require_columns(rows, ["row_id", "target"], "the examples")
    features = feature_columns(rows)
    return with_split(rows.filter(is_trainable(features)), settings.split), features


def _build_training_set(
    examples_df: DataFrame,
    features: Sequence[str],
    settings: TrainingSettings,
    id_columns: Sequence[str] = ("row_id",),
) -> AbstractContextManager[TrainingSet]:
    scaler = Scaler.fit(examples_df, features)
    return training_set(scaler.standardise(examples_df), scaler, id_columns, settings)


def _filter_splits(examples_df: DataFrame, *splits: str) -> DataFrame:
    return examples_df.filter(F.col("split").isin(*splits))


def _get_or_write_splits(examples_df: DataFrame, output_dir: Location) -> DataFrame:
    """Write the examples partitioned by split and read them back. Writes only once, so a run's data is immutable."""
    output_dir.publish_once(
        lambda staging_dir: examples_df.write.partitionBy("split").parquet(
            staging_dir.path
        )
    )
    return output_dir.spark.read.schema(examples_df.schema).parquet(output_dir.path)


def _metrics_by(scored_df: DataFrame, group_col: str) -> dict[str, dict]:
    """Collect classification metrics by ``group_col``, which is expected to have only two or three values."""
    return {
        row[group_col]: row.asDict()
        for row in compute_classification_metrics(
            Outcomes(scored_df), [group_col]
        ).collect()
    }


def _model_card(run: Run, model: Model) -> str:
    metadata = (
        {"inputs": ", ".join(model.scaler.feature_order)}
        | run.params
        | run.metrics
        | run.tags
    )
    table = "".join(f"| {name} | {value} |\n" for name, value in metadata.items())
    return (
        f"# Model {run.model_id}, canary version {canary_version(run)}\n\n"
        f"A dense network on standardised features, from run `{run.run_id}` of `{run.experiment}`. Its scores\n"
        "are measured on held-out rows and say nothing about data that has drifted, nor about single groups.\n\n"
        f"| fact | value |\n|---|---|\n{table}"
    )


def _fit_and_export_once(
    workspace: Workspace,
    run: Run,
    fit: Callable[[], Model],
    assess: Callable[[Model], None],
) -> Run:
    """Fit, export and evaluate the next canary version, and log its run.

    ``assess`` receives the model reloaded from the export and records its results on the run. The version
    is published only when complete and includes the run record, so a restart can resume from it.
    """
    exports = workspace.canaries(run.model_id)
    if record := exports.find_run(run.run_id):
        run = Run(**record)
    else:
        model, version = fit(), exports.next_version()
        run.params[CANARY_VERSION_KEY] = str(version)
        with exports.folder(version).publishing() as staging_dir:
            save_model(model, staging_dir)
            assess(load_model(staging_dir))
            run.finish()
            (staging_dir / "model_card.md").write_text(_model_card(run, model))
            (staging_dir / RUN_FILE).write_json(asdict(run))
    log_runs(workspace, [run])
    return run


def _holdout_table(workspace: Workspace, run: Run) -> VersionedTable:
    schema = (
        "row_id bigint, split string, target int, probability double, predicted int"
    )
    return VersionedTable(run_folder(workspace, run) / "holdout", schema)


def train_and_deploy(
    rows: DataFrame,
    workspace: Workspace,
    run_key: str,
    settings: Settings = Settings(),
    events: DataFrame | None = None,
) -> Run:
    """Split, scale, train and evaluate, then export the next canary version and register it in Staging.

    Incomplete and unlabelled rows are quarantined. ``events`` holds registry events from outside
    the workspace, if the model has external versions.
    """
    run = _start_run(settings, run_key)
    run_dir = run_folder(workspace, run)
    examples_df, features = _prepare_examples(rows, settings)

    def quarantine() -> None:
        reason = F.when(is_complete(features), "no_label").otherwise("incomplete")
        invalid_df = rows.filter(~is_trainable(features)).withColumn("reason", reason)
        (run_dir / "quarantine").publish_once(
            lambda staging_dir: invalid_df.write.parquet(staging_dir.path)
        )

    def fit() -> Model:
        raw_df, _ = run_concurrently(
            workspace.spark,
            lambda: _get_or_write_splits(examples_df, run_dir / "raw"),
            quarantine,
        )
        scaler = Scaler.fit(_filter_splits(raw_df, "train"), features)
        return _fit(
            _get_or_write_splits(scaler.standardise(raw_df), run_dir / "processed"),
            scaler,
            run,
            settings,
        )

    def evaluate(model: Model) -> None:
        _evaluate_model(
            _get_or_write_splits(examples_df, run_dir / "raw"), model, workspace, run
        )

    finished_run = _fit_and_export_once(workspace, run, fit, evaluate)
    register_in_staging(workspace, finished_run, events)
    return finished_run


def prepare_and_train(
    rows: DataFrame,
    workspace: Workspace,
    run_key: str,
    settings: Settings = Settings(),
    events: DataFrame | None = None,
) -> DataFrame:
    """Split, preprocess and train, each step reading the previous one's output files; a restart skips completed steps.

    Returns the processed examples, with the exported canary's ``probability`` for complete test rows.
    """
    features, run = feature_columns(rows), _start_run(settings, f"from-files-{run_key}")
    dataset_dir = preparation.split_and_preprocess(
        rows, workspace, run_key, settings.split
    )
    processed_df = materialize(preparation.read_processed(dataset_dir, features))
    complete_df = processed_df.filter(is_complete(features))
    run.tags["data_set"] = dataset_dir.path
    run = _fit_and_export_once(
        workspace,
        run,
        fit=lambda: _fit(complete_df, load_scaler(dataset_dir), run, settings),
        assess=lambda model: _evaluate_model(
            complete_df, model.without_scaling(), workspace, run
        ),
    )
    register_in_staging(workspace, run, events)
    test_df = _filter_splits(_holdout_table(workspace, run).read(), "test").select(
        "row_id", "probability"
    )
    return processed_df.join(test_df, "row_id", "left").select(
        "row_id", "split", *features, "target", "probability"
    )


def _fit(scaled_df: DataFrame, scaler: Scaler, run: Run, settings: Settings) -> Model:
    with training_set(
        _filter_splits(scaled_df, "train"), scaler, ["row_id"], settings.training
    ) as train_set:
        run.metrics["n_train"] = train_set.n_rows
        return train_set.fit([settings.training])[0]


def _evaluate_model(
    examples_df: DataFrame, model: Model, workspace: Workspace, run: Run
) -> None:
    scored_df = score_rows(_filter_splits(examples_df, "val", "test"), model)
    metrics_by_split = _metrics_by(
        _holdout_table(workspace, run).replace(scored_df), "split"
    )
    val_metrics = metrics_by_split.get("val", {})
    test_metrics = metrics_by_split.get("test", {})
    run.metrics |= {
        "n_test": test_metrics.get("n", 0),
        "val_loss": val_metrics.get("log_loss"),
        "test_auc": test_metrics.get("auc"),
        "test_acc": test_metrics.get("accuracy"),
    }


def holdout_report(workspace: Workspace, run: Run) -> DataFrame:
    """Return the test predictions of a ``train_and_deploy`` run, with the run's metrics and canary version."""
    return _filter_splits(_holdout_table(workspace, run).read(), "test").select(
        "row_id",
        "target",
        "probability",
        "predicted",
        *[
            F.lit(run.metrics[name]).cast("double").alias(name)
            for name in ("test_auc", "test_acc")
        ],
        F.lit(canary_version(run)).alias("canary_version"),
        F.lit(STAGING).alias("stage"),
    )


def train_with_history(
    rows: DataFrame, workspace: Workspace, run_key: str, settings: Settings = Settings()
) -> DataFrame:
    """Train one network and return its per-epoch loss and accuracy on the training and validation splits.

    Each epoch checkpoints the model and optimiser state to the run's directory and logs its metrics; the run
    is marked as running throughout. A restart resumes from the latest checkpoint and produces the same model.
    """
    run = _start_run(settings, f"history-{run_key}")
    checkpoint_dir = run_folder(workspace, run) / "epochs"
    examples_df, features = _prepare_examples(rows, settings)
    learner = Learner.new(settings.training, len(features))

    def log_epoch(name: str) -> None:
        run.metrics = (checkpoint_dir / name / "metrics.json").read_json()
        epoch_key = {"run_id": run.run_id, "epoch": run.metrics.pop("epoch")}
        records = (
            epoch_key | {"metric": metric, "value": value}
            for metric, value in run.metrics.items()
        )
        log = workspace.epoch_metrics
        log.append(
            create_local_df(workspace.spark, records, log.schema).coalesce(1),
            f"{run.run_id}-{name}",
        )

    log_run_update(workspace, run)
    if checkpoints := checkpoint_dir.names():
        learner = learner.with_state(
            (checkpoint_dir / checkpoints[-1] / "optimiser.json").read_json(),
            int(checkpoints[-1]),
        )
        log_epoch(checkpoints[-1])
    if learner.epoch < settings.training.epochs:
        for name in _train_remaining_epochs(
            learner,
            materialize(_filter_splits(examples_df, "train", "val")),
            features,
            checkpoint_dir,
        ):
            log_epoch(name)
    run.finish()
    log_run_update(workspace, run)
    metrics_paths = [
        (checkpoint_dir / name / "metrics.json").path for name in checkpoint_dir.names()
    ]
    return workspace.spark.read.schema(_EPOCH_SCHEMA).json(metrics_paths)


def _train_remaining_epochs(
    learner: Learner,
    examples_df: DataFrame,
    features: Sequence[str],
    checkpoint_dir: Location,
) -> Iterator[str]:
    """Train the remaining epochs, yielding each checkpoint's directory name once it is published."""
    instances_df = examples_df.select(
        "split", "target", F.array(*features).alias("instance")
    )
    is_correct = (predicted_label() == F.col("target")).cast("int")
    agg_exprs = []
    for split in ("train", "val"):
        in_split = F.col("split") == split
        agg_exprs += [
            F.count_if(in_split).alias(f"n_{split}"),
            F.avg(F.when(in_split, cross_entropy())).alias(f"{split}_loss"),
            F.avg(F.when(in_split, is_correct)).alias(f"{split}_acc"),
        ]
    with _build_training_set(
        _filter_splits(examples_df, "train"), features, learner.settings
    ) as train_set:
        while learner.epoch < learner.settings.epochs:
            (learner,) = train_set.run_epoch([learner])
            model = learner.model(train_set.scaler)
            scored_df = instances_df.withColumn(
                "probability", model.probabilities(F.col("instance"))[0]
            )
            metrics = scored_df.agg(*agg_exprs).first()
            with (checkpoint_dir / f"{learner.epoch:06d}").publishing() as staging_dir:
                save_model(model, staging_dir)
                (staging_dir / "optimiser.json").write_json(learner.state.tolist())
                (staging_dir / "metrics.json").write_json(
                    {"epoch": learner.epoch} | metrics.asDict()
                )
            yield f"{learner.epoch:06d}"


def search_architectures(
    rows: DataFrame,
    workspace: Workspace,
    run_key: str,
    settings: Settings = Settings(),
    architectures: Sequence[Sequence[int]] = HIDDEN_LAYER_SIZES,
) -> DataFrame:
    """Train one network per architecture, log each as a run, and save the one with the best validation AUC.

    Ties go to the smaller architecture, and the test split is never read. Returns each architecture's
    predicted probability for every validation row.
    """
    examples_df, features = _prepare_examples(rows, settings)
    candidates = [
        replace(settings.training, hidden_units=tuple(sizes))
        for sizes in sorted(architectures, key=sum)
    ]
    runs = [
        _start_run(settings, f"search-{run_key}-{candidate.hidden_units}", candidate)
        for candidate in candidates
    ]
    names = [run.params["hidden_units"] for run in runs]
    with _build_training_set(
        _filter_splits(examples_df, "train"), features, settings.training
    ) as train_set:
        models = dict(zip(names, train_set.fit(candidates), strict=True))

    probabilities = [models[name].probability().alias(name) for name in names]
    wide_df = _filter_splits(examples_df, "val").select(
        "row_id", "target", *probabilities
    )
    scored_df = materialize(
        wide_df.unpivot(["row_id", "target"], names, "hidden_units", "probability")
    )
    metrics_by_architecture = _metrics_by(scored_df, "hidden_units")
    aucs = {name: metrics_by_architecture.get(name, {}).get("auc") for name in names}
    best_name = max(names, key=lambda name: aucs[name] or 0)

    (run_folder(workspace, runs[names.index(best_name)]) / "model").publish_once(
        partial(save_model, models[best_name])
    )
    for name, run in zip(names, runs, strict=True):
        run.metrics["val_auc"] = aucs[name]
        run.tags["chosen"] = str(name == best_name)
        run.finish()
    log_runs(workspace, runs)
    architecture = F.col("hidden_units")
    val_auc = F.coalesce(
        *[
            F.when(architecture == name, F.lit(auc).cast("double"))
            for name, auc in aucs.items()
        ]
    )
    is_best = (architecture == best_name).alias("chosen")
    return scored_df.select(
        architecture,
        "row_id",
        "target",
        "probability",
        val_auc.alias("val_auc"),
        is_best,
    )


def train_challenger(
    rows: DataFrame,
    batches_df: DataFrame,
    primary: Model,
    workspace: Workspace,
    settings: Settings = Settings(),
) -> DataFrame:
    """Retrain on the examples and batches, holding out the latest batch to compare against the primary.

    The challenger is exported as a canary version, once per holdout batch. Its run records both AUCs
    and whether the AUC check passed. Returns both models' probabilities for the holdout rows.
    """
    features = feature_columns(rows)
    require_columns(
        batches_df, ["record_id", "batch_ts", "target", *features], "the batches"
    )
    latest_batch_ts = get_max_timestamp(batches_df, "batch_ts")
    if latest_batch_ts is None:
        raise InputError("There is no batch to test a challenger on.")
    run = _start_run(settings, f"challenger-{latest_batch_ts.isoformat()}")
    labelled_df = batches_df.filter(is_trainable(features))
    is_holdout = F.col("batch_ts") == F.lit(latest_batch_ts)
    schema = "record_id bigint, target int, primary double, challenger double"
    holdout_table = VersionedTable(run_folder(workspace, run) / "holdout", schema)
    roles = ["primary", "challenger"]

    def fit() -> Model:
        history_df = labelled_df.filter(~is_holdout).select(
            "record_id", *features, "target"
        )
        examples_df = rows.filter(is_trainable(features)).unionByName(
            history_df, allowMissingColumns=True
        )
        with _build_training_set(
            examples_df, features, settings.training, ["row_id", "record_id"]
        ) as train_set:
            run.metrics["n_train"] = train_set.n_rows
            return train_set.fit([settings.training])[0]

    def evaluate(challenger: Model) -> None:
        probabilities = {
            "primary": primary.probability(),
            "challenger": challenger.probability(),
        }
        scored_df = labelled_df.filter(is_holdout).withColumns(probabilities)
        metrics = _metrics_by(
            holdout_table.replace(scored_df).unpivot(
                "target", roles, "side", "probability"
            ),
            "side",
        )
        old_auc, new_auc = (metrics.get(role, {}).get("auc") for role in roles)
        run.metrics |= {"primary_auc": old_auc, "challenger_auc": new_auc}
        run.tags["auc_ok"] = str(
            None in (old_auc, new_auc)
            or new_auc - old_auc >= settings.promotion.min_auc_delta - TOLERANCE
        )

    finished_run = _fit_and_export_once(workspace, run, fit, evaluate)
    return holdout_table.read().select(
        "record_id",
        "target",
        *[F.col(role).alias(f"{role}_probability") for role in roles],
        *[
            F.lit(finished_run.metrics[f"{role}_auc"])
            .cast("double")
            .alias(f"{role}_auc")
            for role in roles
        ],
        F.lit(finished_run.tags["auc_ok"] == "True").alias("auc_ok"),
    )
