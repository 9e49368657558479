"""Tests for training: gradient correctness, holdout performance, model exports and restarts."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.jobs import monitoring, training
from modelkeel.operators.features import is_trainable
from modelkeel.operators.registry import get_current_versions
from modelkeel.operators.scaling import Scaler
from modelkeel.operators.splitting import train_rows, with_split
from modelkeel.plans import training as training_queries
from modelkeel.plans.drift_sql import BATCH_VERDICTS
from modelkeel.settings import Settings, TrainingSettings
from modelkeel.sources.models import load_model, load_primary_model
from modelkeel.sources.tables import FEATURES, get_max_timestamp, read_table
from modelkeel.sources.workspace import Workspace
from modelkeel.training import dense, network
from modelkeel.training.logistic import fit_logistic
from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import pairwise_auc, records, stopped_at

FAST_TRAINING_SETTINGS = Settings(
    training=TrainingSettings(hidden_units=(8,), epochs=3)
)


def _load_split(spark, data_dir, split_name):
    df = with_split(read_table(spark, data_dir, "training_rows").where(is_trainable()))
    return (
        df.where(F.col("split") == split_name)
        .toArrow()
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )


def _best_single_feature_auc(pdf):
    return (
        max(abs(pairwise_auc(pdf.target, pdf[feature]) - 0.5) for feature in FEATURES)
        + 0.5
    )


def _predict(model, pdf):
    inputs = (
        pdf[list(model.scaler.feature_order)].to_numpy() - model.scaler.scaler_mean
    ) / model.scaler.scaler_scale
    return dense.forward(inputs, model.layers)


def _cross_entropy(targets, probabilities):
    clipped = np.clip(probabilities, 1e-7, 1 - 1e-7)
    return -np.mean(np.log(np.where(targets == 1, clipped, 1 - clipped)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(8)
    widths = (3, 5, 4, 1)
    inputs = rng.normal(size=(9, 3))
    labels = rng.integers(2, size=9)
    parameters = rng.normal(size=dense.initial_state(widths, 0).shape[1]) / 2

    def loss(flat_params):
        views = zip(
            ["relu", "relu", "sigmoid"],
            dense.layer_views(flat_params, widths),
            strict=True,
        )
        layers = [
            {"activation": name, "kernel": kernel, "bias": bias}
            for name, (kernel, bias) in views
        ]
        return _cross_entropy(labels, dense.forward(inputs, layers))

    numeric_grad = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(len(parameters)) * 1e-6
    ]
    assert dense.loss_gradient(
        parameters, widths, inputs, labels, 0.0, rng
    ) == pytest.approx(numeric_grad, abs=1e-7)


def test_model_is_independent_of_partitioning_and_tree_aggregation_fan_in(
    spark, tiny_dir, monkeypatch
):
    def train_one_epoch(df):
        scaled_df = scaler.standardise(df.where(is_trainable()))
        with network.training_set(
            scaled_df, scaler, ["row_id"], FAST_TRAINING_SETTINGS.training
        ) as dataset:
            assert (
                dataset.shards.rdd.getNumPartitions()
                == FAST_TRAINING_SETTINGS.training.shards
            )
            return dataset.run_epoch(
                [network.Learner.new(FAST_TRAINING_SETTINGS.training, len(FEATURES))]
            )[0].state

    examples_df = read_table(spark, tiny_dir, "training_rows")
    scaler = Scaler.fit(examples_df)
    expected_state = train_one_epoch(examples_df)
    monkeypatch.setattr(network, "FAN_IN", 3)
    assert train_one_epoch(examples_df.repartition(5)) == pytest.approx(
        expected_state, abs=1e-6
    )


@pytest.mark.parametrize("n_rows", [80, 8000])
def test_first_step_equals_learning_rate_regardless_of_row_count(spark, n_rows):
    """Adam's first step size equals its learning rate, and here the whole epoch is a single batch."""
    settings = TrainingSettings(
        hidden_units=(4,), batch_size=16_000, learning_rate=0.01, dropout=0
    )
    examples_df = spark.range(n_rows).selectExpr(
        "id AS row_id", "1.0D AS x", "1 AS target"
    )
    before = network.Learner.new(settings, 1)
    with network.training_set(
        examples_df, Scaler(["x"], [0.0], [1.0]), ["row_id"], settings
    ) as dataset:
        (after,) = dataset.run_epoch([before])
    assert np.abs(after.state[0] - before.state[0]).max() == pytest.approx(
        0.01, rel=1e-3
    )


def test_training_pipeline_persists_outputs_and_skips_completed_steps(
    spark, data_dir, workspace
):
    examples_df = read_table(spark, data_dir, "training_rows")
    with stopped_at("run.json"):
        training.prepare_and_train(
            examples_df, workspace, "slot", FAST_TRAINING_SETTINGS
        )
    result = (
        training.prepare_and_train(examples_df.limit(0), workspace, "slot")
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert [
        len((workspace / name).versions()) for name in ("splits", "preprocessed")
    ] == [1, 1]

    expected = with_split(examples_df).toPandas().set_index("row_id").sort_index()
    expected = expected[
        expected.target.isin([0, 1]) & ~np.isinf(expected[list(FEATURES)]).any(axis=1)
    ]
    features = expected[list(FEATURES)]
    train = expected[expected.split == "train"][list(FEATURES)]
    pd.testing.assert_frame_equal(
        result[list(FEATURES)],
        (features - train.mean()) / train.std(ddof=0).replace(0, 1),
    )
    assert (result.split == expected.split).all() and (
        result.target == expected.target
    ).all()
    test = _load_split(spark, data_dir, "test")
    probabilities = result.probability.dropna()
    assert list(probabilities.index) == list(test.index)
    assert _predict(load_model(workspace.canaries(0).folder(1)), test) == pytest.approx(
        probabilities.to_numpy()
    )
    assert pairwise_auc(test.target, probabilities) > _best_single_feature_auc(test)
    (logged_run,) = records(workspace.run_log())
    assert (logged_run["params"]["learning_rate"], logged_run["params"]["shards"]) == (
        "0.001",
        "8",
    )


def test_deployed_model_beats_single_feature_baselines_and_logs_run_artifacts(
    spark, data_dir, workspace
):
    examples_df = read_table(spark, data_dir, "training_rows")
    run = training.train_and_deploy(examples_df, workspace, "only")
    report = (
        training.holdout_report(workspace, run)
        .toArrow()
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    train = _load_split(spark, data_dir, "train")
    test = _load_split(spark, data_dir, "test")

    assert report.target.to_dict() == test.target.to_dict()
    assert (report.predicted == (report.probability >= 0.5)).all()
    auc = pairwise_auc(report.target, report.probability)
    accuracy = (report.predicted == report.target).mean()
    assert auc > max(0.95, _best_single_feature_auc(test))
    run_summary = (
        report[["test_auc", "test_acc", "canary_version", "stage"]]
        .drop_duplicates()
        .to_numpy()
        .tolist()
    )
    assert run_summary == [[pytest.approx(auc), pytest.approx(accuracy), 1, "Staging"]]

    export_dir = workspace.canaries(0).folder(1)
    assert export_dir.names() == [
        "feature_order.json",
        "model.json",
        "model_card.md",
        "run.json",
        "scaler.json",
    ]
    model = load_model(export_dir)
    assert [len(layer["bias"]) for layer in model.layers] == [64, 32, 1]
    assert model.scaler.scaler_mean == pytest.approx(
        train[list(FEATURES)].mean().tolist()
    )
    assert _predict(model, test) == pytest.approx(report.probability.to_numpy())
    (logged_run,) = records(workspace.run_log())
    assert (
        logged_run["params"]["hidden_units"],
        logged_run["metrics"]["test_auc"],
    ) == ("[64, 32]", pytest.approx(auc))
    assert logged_run["metrics"]["val_loss"] > 0
    run_dir = training.run_folder(workspace, run)
    row_counts = {
        name: spark.read.parquet((run_dir / name).path).count()
        for name in ("raw", "processed", "quarantine")
    }
    assert (
        row_counts["raw"]
        == row_counts["processed"]
        == examples_df.count() - row_counts["quarantine"]
    )


def test_model_export_is_atomic_and_idempotent_across_restarts(
    spark, awkward_dir, workspace
):
    examples_df = read_table(spark, awkward_dir, "training_rows")
    with stopped_at("run.json"):
        training.train_and_deploy(
            examples_df, workspace, "slot", FAST_TRAINING_SETTINGS
        )
    assert workspace.canaries(0).versions() == []
    with stopped_at("stage_log"):
        training.train_and_deploy(
            examples_df, workspace, "slot", FAST_TRAINING_SETTINGS
        )
    training.train_and_deploy(examples_df, workspace, "slot", FAST_TRAINING_SETTINGS)
    assert (workspace.canaries(0).versions(), workspace.run_log().count()) == ([1], 1)
    assert get_current_versions(workspace.stage_log.read()).select(
        "model_version", "stage"
    ).collect() == [(1, "Staging")]


def test_training_without_valid_examples_raises_input_error(
    spark, awkward_dir, workspace
):
    unlabelled_df = read_table(spark, awkward_dir, "training_rows").withColumn(
        "target", F.lit(-1)
    )
    with pytest.raises(InputError, match="no complete, labelled examples"):
        training.train_and_deploy(
            unlabelled_df, workspace, "slot", FAST_TRAINING_SETTINGS
        )


def test_loss_decreases_over_fifteen_epochs(spark, data_dir):
    history = sorted(training_queries.train_epoch_history(spark, data_dir).collect())
    train = _load_split(spark, data_dir, "train")
    val = _load_split(spark, data_dir, "val")
    assert [row[:3] for row in history] == [
        (epoch, len(train), len(val)) for epoch in range(1, 16)
    ]
    assert history[-1].train_loss < history[0].train_loss
    assert history[-1].val_loss < _cross_entropy(val.target, train.target.mean())


def test_resumed_training_history_matches_uninterrupted_run(
    spark, awkward_dir, workspace
):
    examples_df = read_table(spark, awkward_dir, "training_rows")
    with stopped_at("metrics.json", occurrence=3):
        training.train_with_history(
            examples_df, workspace, "slot", FAST_TRAINING_SETTINGS
        )
    assert workspace.run_log().select("status").collect() == [("RUNNING",)]
    assert workspace.epoch_metrics.read().agg(F.max("epoch")).first()[0] == 2
    resumed_df = training.train_with_history(
        examples_df, workspace, "slot", FAST_TRAINING_SETTINGS
    )
    metrics_df = (
        workspace.run_log()
        .where("status = 'FINISHED'")
        .join(workspace.epoch_metrics.read(), "run_id")
    )
    losses_df = metrics_df.where("metric = 'val_loss'").select(
        "epoch", F.col("value").alias("val_loss")
    )
    assert_tables_equal(losses_df, resumed_df.select("epoch", "val_loss"))
    assert_tables_equal(
        resumed_df,
        training.train_with_history(
            examples_df,
            Workspace.scratch(spark, "test"),
            "slot",
            FAST_TRAINING_SETTINGS,
        ),
    )

    (last_epoch_dir,) = Path(workspace.path).glob("artifacts/*/epochs/000003")
    val = _load_split(spark, awkward_dir, "val")
    loss = _cross_entropy(
        val.target, _predict(load_model(Workspace(spark, last_epoch_dir)), val)
    )
    assert max(resumed_df.collect()).val_loss == pytest.approx(loss)


def test_architecture_with_best_validation_auc_is_selected_and_saved(
    spark, data_dir, workspace
):
    examples_df = read_table(spark, data_dir, "training_rows")
    result = (
        training.search_architectures(examples_df, workspace, "slot")
        .toArrow()
        .to_pandas()
    )
    val = _load_split(spark, data_dir, "val")
    aucs = {}
    for architecture, predictions in result.groupby("hidden_units"):
        assert sorted(predictions.row_id) == list(val.index)
        aucs[architecture] = pairwise_auc(predictions.target, predictions.probability)
        assert predictions.val_auc.unique() == pytest.approx([aucs[architecture]])
    assert set(aucs) == {"[32, 16]", "[64, 32]", "[128, 64]"}
    best_predictions = result[result.chosen].sort_values("row_id")
    assert set(best_predictions.hidden_units) == {max(aucs, key=aucs.get)}
    assert max(aucs.values()) > _best_single_feature_auc(val)

    logged_aucs = {
        run["params"]["hidden_units"]: run["metrics"]["val_auc"]
        for run in records(workspace.run_log())
    }
    assert logged_aucs == pytest.approx(aucs)
    (model_dir,) = Path(workspace.path).glob("artifacts/*/model")
    assert _predict(load_model(Workspace(spark, model_dir)), val) == pytest.approx(
        best_predictions.probability.to_numpy()
    )


def test_logistic_baseline_converges_to_optimum(spark, data_dir):
    terms = (
        training_queries.train_logistic_baseline(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("term")
    )
    train = _load_split(spark, data_dir, "train")
    features = train[list(FEATURES)]
    weights = terms.coefficient[list(FEATURES)].to_numpy()
    inputs = (
        (features - features.mean()) / features.std(ddof=0).replace(0, 1)
    ).to_numpy()
    probabilities = dense.sigmoid(inputs @ weights + terms.coefficient["intercept"])
    residuals = probabilities - train.target.to_numpy()
    assert (
        np.abs(
            [residuals.mean(), *(residuals @ inputs / len(train) + 0.01 * weights)]
        ).max()
        < 1e-5
    )
    objective = _cross_entropy(train.target, probabilities) + 0.005 * weights @ weights
    assert (terms.objective.unique().tolist(), set(terms.n_train)) == (
        [pytest.approx(objective)],
        {len(train)},
    )
    assert terms.coefficient["f17"] == 0


def test_logistic_baseline_is_empty_for_single_class(spark, awkward_dir):
    train_df = train_rows(
        read_table(spark, awkward_dir, "training_rows").where(is_trainable())
    )
    assert fit_logistic(train_df.where("target = 1")).isEmpty()


def test_challenger_outperforms_primary_on_latest_batch(spark, data_dir):
    comparison_df = training_queries.retrain_challenger(spark, data_dir)
    result = comparison_df.toArrow().to_pandas().set_index("record_id").sort_index()
    batches = (
        pd.read_parquet(Path(data_dir, "batch_rows.parquet"))
        .set_index("record_id")
        .sort_index()
    )
    valid_mask = np.isfinite(batches[list(FEATURES)]).all(axis=1) & batches.target.isin(
        [0, 1]
    )
    latest_batch = batches[valid_mask & (batches.batch_ts == batches.batch_ts.max())]
    assert list(result.index) == list(latest_batch.index)
    primary_model = load_primary_model(read_table(spark, data_dir, "served_models"))
    assert result.primary_probability.to_numpy() == pytest.approx(
        _predict(primary_model, latest_batch)
    )
    primary_auc, challenger_auc = (
        pairwise_auc(result.target, result[f"{role}_probability"])
        for role in ("primary", "challenger")
    )
    assert challenger_auc > max(0.5, primary_auc)
    auc_summary = (
        result[["primary_auc", "challenger_auc", "auc_ok"]]
        .drop_duplicates()
        .to_numpy()
        .tolist()
    )
    assert auc_summary == [
        [pytest.approx(primary_auc), pytest.approx(challenger_auc), True]
    ]


def test_holdout_rows_do_not_leak_into_challenger_training(spark, tiny_dir):
    examples_df, batches_df = (
        read_table(spark, tiny_dir, name) for name in ("training_rows", "batch_rows")
    )
    primary_model = load_primary_model(read_table(spark, tiny_dir, "served_models"))
    is_holdout = (F.col("batch_ts") == get_max_timestamp(batches_df, "batch_ts")).cast(
        "int"
    )
    perturbed_df = batches_df.withColumns(
        {
            "target": F.col("target") * (1 - is_holdout),
            "f0": F.col("f0") + 50 * is_holdout,
        }
    )
    models = []
    for input_df in (batches_df, perturbed_df):
        workspace = Workspace.scratch(spark, "test")
        training.train_challenger(
            examples_df, input_df, primary_model, workspace, FAST_TRAINING_SETTINGS
        )
        models.append(load_model(workspace.canaries(0).folder(1)))
    assert models[0] == models[1]


def test_drift_is_logged_first_and_triggers_retraining_once(
    spark, awkward_dir, workspace
):
    examples_df, batches_df = (
        read_table(spark, awkward_dir, name) for name in ("training_rows", "batch_rows")
    )
    with stopped_at("quarantine"):
        monitoring.retrain_on_drift(
            examples_df, batches_df, workspace, FAST_TRAINING_SETTINGS
        )
    assert [run["run_name"] for run in records(workspace.run_log())] == ["drift_check"]
    first, second = (
        records(
            monitoring.retrain_on_drift(
                examples_df, batches_df, workspace, FAST_TRAINING_SETTINGS
            )
        )[0]
        for _ in range(2)
    )

    latest_check = max(
        run_sql(BATCH_VERDICTS, awkward_dir).to_pylist(),
        key=lambda row: row["batch_ts"],
    )
    assert first == second
    assert (first["batch_ts"], first["ks_mean"]) == (
        latest_check["batch_ts"],
        pytest.approx(latest_check["ks_mean"]),
    )
    assert (
        first["retrained"],
        first["canary_version"],
        workspace.canaries(0).versions(),
    ) == (True, 1, [1])
    assert [first["n_train"], first["n_test"]] == [
        len(_load_split(spark, awkward_dir, name)) for name in ("train", "test")
    ]


def test_no_model_is_exported_without_drift(spark, awkward_dir, workspace):
    examples_df, batches_df = (
        read_table(spark, awkward_dir, name) for name in ("training_rows", "batch_rows")
    )
    no_drift_settings = FAST_TRAINING_SETTINGS.updated(
        {"drift": {"ks_threshold": math.inf, "psi_threshold": math.inf}}
    )
    assert monitoring.retrain_on_drift(
        examples_df, batches_df, workspace, no_drift_settings
    ).first()[3:] == (False, *[None] * 5)
    assert workspace.canaries(0).versions() == []


def test_drift_simulation_detects_injected_shift_and_skips_completed_steps(
    spark, tiny_dir, workspace
):
    examples_df = read_table(spark, tiny_dir, "training_rows")
    with stopped_at("quarantine", occurrence=2):
        monitoring.simulate_drift(
            examples_df, workspace, "slot", FAST_TRAINING_SETTINGS
        )
    steps_df = monitoring.simulate_drift(
        examples_df, workspace, "slot", FAST_TRAINING_SETTINGS
    )
    assert sorted(
        steps_df.select(
            "step", "run_name", "canary_version", "drift_detected"
        ).collect()
    ) == [
        (1, "train", 1, None),
        (2, "drift_check", None, True),
        (3, "train", 2, None),
    ]
    assert sorted(run["run_name"] for run in records(workspace.run_log())) == [
        "drift_check",
        "train",
        "train",
    ]
    ks_stats = monitoring.drift_checks_table(workspace).read().first().ks_by_feature
    assert min(ks_stats[::2]) > 0 == max(ks_stats[1::2])
    stages_df = get_current_versions(workspace.stage_log.read()).select(
        "model_version", "stage"
    )
    assert sorted(stages_df.collect()) == [(1, "Staging"), (2, "Staging")]
