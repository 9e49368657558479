"""Tests for settings and the command-line interface."""

from pathlib import Path

import pytest

from modelkeel import cli
from modelkeel.commands import COMMANDS
from modelkeel.errors import SettingsError
from modelkeel.jobs.monitoring import drift_checks_table
from modelkeel.jobs.releases import released_models
from modelkeel.settings import Settings
from modelkeel.sources.models import load_model, load_served_models
from modelkeel.sources.tables import FEATURES
from modelkeel.sources.workspace import Workspace
from tests.helpers import at, write_records
from tests.statements import REFERENCE_SQL


def test_example_config_matches_defaults():
    assert (
        Settings.from_toml(
            (Path(__file__).parents[1] / "settings.example.toml").read_text()
        )
        == Settings()
    )


@pytest.mark.parametrize(
    "text",
    [
        "[nope]",
        "[drift]\nks = 1",
        "[training]\ndropout = 1",
        "[rollout]\nladder = [50, 10]",
    ],
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(SettingsError):
        Settings.from_toml(text)


def test_cli_options_override_config_file(tmp_path):
    config = tmp_path / "settings.toml"
    config.write_text("[training]\nepochs = 3\nhidden_units = [9]")
    arguments = (
        f"train --workspace w --run-key k --config {config} --hidden-units 4 2".split()
    )
    training = cli.read_settings(cli.build_parser().parse_args(arguments)).training
    assert (training.epochs, training.hidden_units, training.seed) == (3, (4, 2), 42)


def test_every_job_and_query_has_docstring():
    queries = cli.discover_queries()
    assert set(REFERENCE_SQL) <= set(queries.values())
    assert all(
        function.__doc__
        for function in [
            *queries.values(),
            *(command.run for command in COMMANDS.values()),
        ]
    )


def test_split_exits_with_error_when_fractions_do_not_sum_to_one(
    tiny_dir, tmp_path, capsys
):
    assert (
        cli.main(
            [
                "split",
                "--data",
                tiny_dir,
                "--workspace",
                str(tmp_path / "out"),
                "--train",
                "0.9",
            ]
        )
        == 2
    )
    assert "add up to 1" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_query_writes_parquet_output(spark, tiny_dir, tmp_path):
    assert (
        cli.main(
            ["query", "eval_auc", "--data", tiny_dir, "--output", str(tmp_path / "auc")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "auc")).count() == 3


def test_monitor_reindexes_reference_only_when_its_files_change(spark, tmp_path):
    input_dir = tmp_path / "data"
    workspace = Workspace(spark, tmp_path / "out")

    def add_file(table, name, values, **fields):
        rows = [dict.fromkeys(FEATURES, float(value)) | fields for value in values]
        write_records(input_dir / f"{table}.parquet" / f"{name}.parquet", table, rows)

    def check_new_batch(hour):
        add_file("batch_rows", hour, range(10), batch_ts=at(hours=hour))
        assert (
            cli.main(
                ["monitor", "--data", str(input_dir), "--workspace", workspace.path]
            )
            == 0
        )
        return max(drift_checks_table(workspace).read().collect()).ks_mean, len(
            (workspace / "drift/reference").names()
        )

    add_file("training_rows", "low", range(10))
    assert check_new_batch(1) == check_new_batch(2) == (0, 1)
    add_file("training_rows", "high", range(10, 20))
    assert check_new_batch(3) == (0.5, 2)


def test_train_promote_rollback_and_serve_end_to_end(spark, tiny_dir, tmp_path):
    def run_cli(command):
        assert (
            cli.main(
                [
                    *command.split(),
                    "--data",
                    tiny_dir,
                    "--workspace",
                    str(tmp_path),
                    "--model-id",
                    "9000",
                ]
            )
            == 0
        )

    for seed in (1, 2):
        run_cli(f"train --run-key run{seed} --epochs 1 --hidden-units 4 --seed {seed}")
        run_cli(f"promote --run-key run{seed} --only 9000")
    run_cli("roll-back --run-key undo --only 9000")
    run_cli("serve --released --canary-percent 50")

    workspace = Workspace(spark, tmp_path)
    exports = workspace.canaries(9000)
    expected = {
        "primary": load_model(exports.folder(1)),
        "canary": load_model(exports.folder(2)),
    }
    assert load_served_models(released_models(workspace, 9000)) == expected
    responses = spark.read.parquet(str(tmp_path / "streams/scoring/responses"))
    assert {row.route for row in responses.collect()} == {"primary", "canary"}


def test_training_run_registers_next_version_and_appears_in_reports(
    spark, awkward_dir, tmp_path, capsys
):
    def run_cli(command):
        assert (
            cli.main(
                [*command.split(), "--data", awkward_dir, "--workspace", str(tmp_path)]
            )
            == 0
        )
        return capsys.readouterr().out

    run_cli("train --run-key slot --model-id 1 --epochs 1 --hidden-units 4")
    (registered,) = (
        Workspace(spark, tmp_path)
        .stage_log.read()
        .filter("stage = 'Staging'")
        .collect()
    )
    assert registered.model_version == 7
    assert f"run-{registered.run_id}" in run_cli("list-notifications")
    assert "learning_rate" in run_cli(
        f"compare-runs --run-ids run-1 {registered.run_id}"
    )
