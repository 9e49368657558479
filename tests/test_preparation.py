"""Tests for dataset splitting, CSV handling, scaling and the feature store."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InputError, SettingsError
from modelkeel.jobs import features, preparation
from modelkeel.operators.scaling import Scaler, require_standardised
from modelkeel.operators.splitting import require_disjoint, with_split
from modelkeel.plans.feature_store_sql import FEATURE_HISTORY, SERVING_FEATURES
from modelkeel.settings import FeatureStoreSettings, SplitPercentages
from modelkeel.sources.csv_files import read_csv, read_lines
from modelkeel.sources.models import load_scaler
from modelkeel.sources.tables import FEATURES, feature_fields, read_table
from tests.comparison import assert_tables_equal, run_sql
from tests.helpers import at, collect_by_key, stopped_at, create_table_df


@pytest.mark.parametrize(
    "shares", [(0.6, 0.2, 0.1), (1.2, -0.1, -0.1), (0.605, 0.195, 0.2)]
)
def test_rejects_invalid_split_ratios(shares):
    with pytest.raises(SettingsError):
        SplitPercentages(*shares)


def test_split_assignment_matches_ratios_and_is_independent_of_other_rows(spark):
    ids = spark.range(20_000).toDF("row_id")
    ratios = SplitPercentages(0.7, 0.1, 0.2)
    counts = dict(with_split(ids, ratios).groupBy("split").count().collect())
    assert counts == pytest.approx(
        {"train": 14_000, "val": 2_000, "test": 4_000}, abs=200
    )
    assert (
        with_split(ids.filter("row_id < 500").repartition(3), ratios)
        .exceptAll(with_split(ids, ratios))
        .isEmpty()
    )


def test_detects_row_id_in_multiple_splits(spark):
    examples = spark.createDataFrame(
        [(1, "val"), (1, "val"), (2, "train"), (2, "test")], ["row_id", "split"]
    )
    with pytest.raises(InputError, match="row_id 2 "):
        require_disjoint(examples)


def test_publish_splits_preserves_values_and_overwrites_on_rerun(spark, workspace):
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        0.1 + 0.2,
        1.7976931348623157e308,
    ]
    df = spark.createDataFrame(list(enumerate(values)), "row_id bigint, f0 double")
    preparation.publish_splits(df, workspace)
    rerun = preparation.publish_splits(df, workspace, SplitPercentages(0, 1, 0))
    assert [(repr(row.f0), row.split) for row in sorted(rerun.collect())] == [
        (repr(value), "val") for value in values
    ]
    assert {
        file.read_text().splitlines()[0] for file in Path(workspace.path).rglob("*.csv")
    } == {"row_id,f0"}


def test_line_numbers_are_consecutive_across_file_splits(spark, workspace, either_size):
    contents = {
        "train": [f"line {i}" for i in range(300)] + ["", "last"],
        "val": ["only"],
    }
    for folder, lines in contents.items():
        (workspace / folder / "part.csv").write_text("\r\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        actual = sorted(
            read_lines(workspace).select("folder", "line_no", "line_text").collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [
        (folder, i, text)
        for folder in contents
        for i, text in enumerate(contents[folder], 1)
    ]


def test_preprocess_writes_all_training_and_serving_artifacts(
    spark, awkward_dir, workspace
):
    lines = read_table(spark, awkward_dir, "csv_lines")
    processed = preparation.preprocess(lines, workspace).select(
        "row_id", *FEATURES, "target", "split"
    )

    (output_dir,) = (workspace / "preprocessed").versions()
    schema = f"row_id bigint, {feature_fields('double')}, target int, split string"
    assert_tables_equal(read_csv(output_dir / "csv", schema), processed)
    offline_train = spark.read.parquet((output_dir / "offline_train").path)
    assert_tables_equal(
        offline_train, processed.filter("split = 'train'").drop("split")
    )
    assert (output_dir / "feature_order.json").read_json() == {
        "feature_order": list(FEATURES)
    }
    scaler = load_scaler(output_dir)
    assert (scaler.scaler_mean[:2], scaler.scaler_scale[:2]) == (
        [0.1, None],
        [1.0, None],
    )
    (quarantine_dir,) = (workspace / "rejected_lines").versions()
    rejected_counts = dict(
        spark.read.parquet(quarantine_dir.path).groupBy("verdict").count().collect()
    )
    assert set(rejected_counts) == {
        "blank",
        "header",
        "field_count",
        "bad_number",
        "bad_target",
    }
    assert (
        sum(rejected_counts.values()) + processed.count()
        == lines.filter("line_no > 1").count()
    )


def test_preprocess_accepts_published_splits_and_requires_train_split(
    spark, tiny_dir, workspace
):
    examples = collect_by_key(
        preparation.publish_splits(
            read_table(spark, tiny_dir, "training_rows"), workspace
        ),
        "row_id",
    )
    lines = read_lines((workspace / "splits").versions()[-1])
    with pytest.raises(InputError, match="No line of a train folder"):
        preparation.preprocess(lines.filter("folder != 'train'"), workspace)
    assert not (workspace / "preprocessed").versions()

    processed = collect_by_key(preparation.preprocess(lines, workspace), "row_id")
    assert len(processed) > 0.9 * len(examples)
    assert all(
        row["split"] == examples[row_id]["split"] for row_id, row in processed.items()
    )
    assert (
        None not in load_scaler((workspace / "preprocessed").versions()[-1]).scaler_mean
    )


def test_scaler_uses_population_stddev_regardless_of_offset(spark):
    df = spark.createDataFrame(
        [(value, value + 1e9, 0.1) for value in (1.0, 3.0, math.nan)],
        ["a", "far", "flat"],
    )
    scaler = Scaler.fit(df, df.columns)
    assert (scaler.scaler_mean, scaler.scaler_scale) == (
        [2.0, 1e9 + 2, 0.1],
        [1.0, 1.0, 1.0],
    )
    require_standardised(scaler.standardise(df), df.columns)
    with pytest.raises(InputError, match="a, far, flat"):
        require_standardised(df, df.columns)
    with pytest.raises(InputError, match="far"):
        scaler.standardise(df.drop("far"))


def test_feature_history_is_independent_of_load_order(spark, awkward_dir, workspace):
    df = read_table(spark, awkward_dir, "batch_rows")
    for load_df in (df.filter(F.col("batch_ts") > at(hours=1)), df, df):
        history = features.load_offline_store(load_df, workspace)
    assert_tables_equal(history, run_sql(FEATURE_HISTORY, awkward_dir))
    assert all("/event_date=2025-03-0" in file for file in history.inputFiles())


def test_feature_materialization_resumes_after_interruption(
    spark, awkward_dir, workspace
):
    df = read_table(spark, awkward_dir, "batch_rows")
    with stopped_at("merged_batches/load=", occurrence=2):
        features.materialize_features(
            df, workspace, settings=FeatureStoreSettings(batches_per_merge=1)
        )
    assert features.serving_table(workspace).merged.read().count() == 1
    assert_tables_equal(
        features.materialize_features(df, workspace),
        run_sql(SERVING_FEATURES, awkward_dir),
    )
    table = features.serving_table(workspace)
    assert table.merged.read().count() == 4
    assert (
        table.quarantine.read().count()
        == df.filter("row_id IS NULL OR event_ts IS NULL").count()
    )


def test_partial_batches_merge_and_single_entity_upsert_rewrites_one_file(
    spark, awkward_dir, workspace
):
    df = read_table(spark, awkward_dir, "batch_rows")
    for predicate in ("record_id % 3 = 0", "record_id % 3 < 2", "record_id % 3 = 2"):
        serving_df = features.materialize_features(df.filter(predicate), workspace)
    assert_tables_equal(serving_df, run_sql(SERVING_FEATURES, awkward_dir))
    quarantined_df = features.serving_table(workspace).quarantine.read()
    assert (
        quarantined_df.count()
        == df.filter("row_id IS NULL OR event_ts IS NULL").count()
    )

    record = {
        "record_id": 10**9,
        "batch_ts": at(days=9),
        "row_id": serving_df.first().row_id,
        "event_ts": at(days=9),
    }
    updated_df = features.materialize_features(
        create_table_df(spark, "batch_rows", [record]), workspace
    )
    assert (
        len(serving_df.inputFiles()) > 3
        and len(set(serving_df.inputFiles()) - set(updated_df.inputFiles())) == 1
    )
    assert (updated_df.count(), updated_df.filter("record_id = 1e9").count()) == (
        serving_df.count(),
        1,
    )


def test_rejects_records_not_matching_feature_view_schema(
    spark, awkward_dir, workspace
):
    df = read_table(spark, awkward_dir, "batch_rows")
    for invalid_df in (df.drop("f4"), df.withColumn("f4", F.lit("text"))):
        with pytest.raises(InputError, match="f4"):
            features.materialize_features(invalid_df, workspace)
    assert not workspace.exists()
