"""Split, validate and standardize raw training data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.operators.csv_checks import check_lines, check_numbered_lines
from modelkeel.operators.features import feature_columns
from modelkeel.operators.scaling import (
    STATISTICS_SCHEMA,
    Scaler,
    fit_statistics,
    require_standardised,
)
from modelkeel.operators.splitting import (
    audit_splits,
    require_disjoint,
    train_rows,
    with_dense_ids,
    with_split,
)
from modelkeel.session import materialize, repartition_across_cores, run_concurrently
from modelkeel.settings import SplitPercentages
from modelkeel.sources.csv_files import read_csv, read_lines, write_csv
from modelkeel.sources.folders import Location
from modelkeel.sources.models import save_scaler
from modelkeel.sources.stored import VersionedTable, validate_load_name
from modelkeel.sources.tables import FEATURES, feature_fields, require_columns
from modelkeel.sources.workspace import Workspace

_LINE_SCHEMA = (
    "file_name string, line_no bigint, folder string, verdict string, n_fields int"
)


def publish_splits(
    rows: DataFrame,
    workspace: Workspace,
    percentages: SplitPercentages = SplitPercentages(),
) -> DataFrame:
    """Publish a new version of the splits, one CSV directory per split, and read it back."""
    return read_csv(
        _publish_split_files(rows, workspace, percentages),
        f"{rows.schema.toDDL()}, split string",
    )


def _publish_split_files(
    rows: DataFrame,
    workspace: Workspace,
    percentages: SplitPercentages,
    run_key: str | None = None,
) -> Location:
    require_columns(rows, ["row_id"], "the examples")
    return (workspace / "splits").publish_version(
        partial(write_csv, with_split(rows, percentages), by="split"), run_key
    )


def validate_and_audit_splits(
    rows: DataFrame, percentages: SplitPercentages = SplitPercentages()
) -> DataFrame:
    """Validate that no ``row_id`` appears in multiple splits, then report proportions, class balance and leakage."""
    examples = with_split(rows, percentages)
    require_disjoint(examples)
    return audit_splits(examples, feature_columns(rows))


def fit_scaler(
    rows: DataFrame,
    workspace: Workspace,
    percentages: SplitPercentages = SplitPercentages(),
) -> DataFrame:
    """Fit the scaler on the train split, save it with its feature order, and return the saved statistics."""
    statistics = fit_statistics(train_rows(rows, percentages), feature_columns(rows))
    version_dir = (workspace / "scaler").next_version()
    with version_dir.publishing() as staging_dir:
        save_scaler(Scaler.from_statistics(statistics), staging_dir)
        statistics.write.parquet((staging_dir / "statistics").path)
    return workspace.spark.read.schema(STATISTICS_SCHEMA).parquet(
        (version_dir / "statistics").path
    )


def ingest_csv_lines(
    lines: DataFrame, workspace: Workspace, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Write valid CSV lines to a typed table, quarantine invalid ones, and return both stored tables.

    If a header starts with ``row_id``, as in ``publish_splits`` output, the first field is parsed as the row ID.
    """
    has_ids = not lines.filter(
        (F.col("line_no") == 1) & F.col("line_text").startswith("row_id,")
    ).isEmpty()
    value_schema = f"n_missing int, {feature_fields('double', features)}, target int{', row_id bigint' if has_ids else ''}"
    accepted_table = VersionedTable(
        workspace / "accepted_lines", f"{_LINE_SCHEMA}, {value_schema}"
    )
    quarantine_table = VersionedTable(
        workspace / "rejected_lines",
        f"{_LINE_SCHEMA}, bad_column string, line_text string",
    )
    is_valid = F.col("verdict") == "ok"
    validated_lines = (check_numbered_lines if has_ids else check_lines)(
        repartition_across_cores(lines, lines.count()), features
    )
    results = materialize(
        validated_lines.withColumn("line_text", F.when(~is_valid, F.col("line_text")))
    )
    accepted, rejected = run_concurrently(
        workspace.spark,
        lambda: accepted_table.replace(results.filter(is_valid)),
        lambda: quarantine_table.replace(results.filter(~is_valid)),
    )
    return accepted, rejected


def validate_lines(
    lines: DataFrame, workspace: Workspace, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Ingest CSV lines and return the validation result for each."""
    accepted, rejected = ingest_csv_lines(lines, workspace, features)
    results = accepted.unionByName(rejected, allowMissingColumns=True)
    return results.select(
        "file_name", "line_no", "verdict", "n_fields", "bad_column", "n_missing"
    )


def preprocess(
    lines: DataFrame, workspace: Workspace, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assign row IDs to valid CSV lines and standardize them with a scaler fitted only on the train split.

    Existing ``row_id`` values are preserved; generated IDs are unique across all splits. The serving
    scaler, per-split CSV files and a Parquet copy of the train split for the feature store are published
    together as one version. Nothing is published if the train split has no valid lines.
    """
    processed, scaler = _standardize_lines(lines, workspace, features)
    (workspace / "preprocessed").publish_version(
        partial(_write_processed, processed, scaler)
    )
    return processed


def split_and_preprocess(
    rows: DataFrame,
    workspace: Workspace,
    run_key: str,
    percentages: SplitPercentages = SplitPercentages(),
) -> Location:
    """Publish the splits and preprocess them, each once per run key, and return the processed version's location."""
    features = feature_columns(rows)
    run_key = validate_load_name(run_key)
    require_columns(rows, ["row_id", "target"], "the examples")
    splits_dir = _publish_split_files(
        rows.select("row_id", *features, "target"), workspace, percentages, run_key
    )

    def write_version(staging_dir: Location) -> None:
        _write_processed(
            *_standardize_lines(read_lines(splits_dir), workspace, features),
            staging_dir,
        )

    return (workspace / "preprocessed").publish_version(write_version, run_key)


def read_processed(
    version_dir: Location, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Read the standardized examples from a published version, including the ``split`` column."""
    return read_csv(
        version_dir / "csv",
        f"row_id bigint, {feature_fields('double', features)}, target int, split string",
    )


def _standardize_lines(
    lines: DataFrame, workspace: Workspace, features: Sequence[str]
) -> tuple[DataFrame, Scaler]:
    examples = ingest_csv_lines(lines, workspace, features)[0].withColumnRenamed(
        "folder", "split"
    )
    train = examples.filter("split = 'train'")
    if train.isEmpty():
        raise InputError(
            f"No line of a train folder is usable; see {workspace / 'rejected_lines'}."
        )
    scaler, examples_with_ids = run_concurrently(
        workspace.spark,
        lambda: Scaler.fit(train, features),
        lambda: (
            examples
            if "row_id" in examples.columns
            else with_dense_ids(examples, ["file_name", "line_no"])
        ),
    )
    columns = ["row_id", "file_name", "line_no", "split", *features, "target"]
    processed = materialize(scaler.standardise(examples_with_ids.select(*columns)))
    require_standardised(processed.filter("split = 'train'"), features)
    return processed, scaler


def _write_processed(processed: DataFrame, scaler: Scaler, folder: Location) -> None:
    dataset = processed.drop("file_name", "line_no")
    save_scaler(scaler, folder)
    run_concurrently(
        folder.spark,
        lambda: write_csv(dataset, folder / "csv", by="split"),
        lambda: dataset.filter("split = 'train'")
        .drop("split")
        .write.parquet((folder / "offline_train").path),
    )
