"""Monitor incoming batches: drift checks, reports, profiles and drift-triggered retraining."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.functions.clock import utc_date
from modelkeel.functions.flags import to_boolean_string
from modelkeel.jobs.tracking import Run
from modelkeel.jobs.training import canary_version, run_folder, train_and_deploy
from modelkeel.operators import drift, profiling, runs
from modelkeel.operators.features import feature_columns, shift_features
from modelkeel.operators.splitting import train_rows
from modelkeel.session import (
    create_local_df,
    materialize,
    materialize_locally,
    run_concurrently,
)
from modelkeel.settings import DriftRule, Settings, Tracking
from modelkeel.sources.csv_files import read_csv, write_csv
from modelkeel.sources.deliveries import (
    batch_id,
    count_rows_by_batch,
    batch_partition_spec,
    build_batch_filter,
    build_load_name,
    find_new_or_grown_batches,
    with_batch_sizes,
)
from modelkeel.sources.stored import VersionedTable
from modelkeel.sources.tables import FEATURES, get_max_timestamp, require_columns
from modelkeel.sources.workspace import Workspace

# Offset that the drift simulation adds to every other raw feature.
SIMULATED_DRIFT_SHIFT = 0.7

NO_BATCH_MESSAGE = "There is no batch to check for drift."


def drift_checks_table(workspace: Workspace) -> VersionedTable:
    """Return the drift checks table: one row per batch, with KS and PSI arrays in feature order."""
    return VersionedTable(
        workspace / "drift/checks",
        "batch_ts timestamp, n_rows bigint, n_features int, ks_mean double, psi_mean double, drift_detected boolean, "
        "ks_by_feature array<double>, psi_by_feature array<double>",
        batch_partition_spec(),
    )


def batch_profiles_table(workspace: Workspace) -> VersionedTable:
    """Return the table of mergeable profiles, one per batch and feature."""
    return VersionedTable(
        workspace / "profiles",
        f"{profiling.SKETCH_SCHEMA}, n_rows bigint",
        batch_partition_spec(),
    )


def build_drift_check(
    reference: DataFrame, version: str | None, workspace: Workspace, *bins: int
) -> drift.DriftCheck:
    """Build a drift check for all features. With a ``version``, the reference index is persisted and reused across runs."""
    check = drift.DriftCheck(reference, feature_columns(reference), *bins)
    return check.indexed(workspace.reference_index(version)) if version else check


def monitor_drift(
    reference: DataFrame,
    batches: DataFrame,
    workspace: Workspace,
    rule: DriftRule = DriftRule(),
    tracking: Tracking = Tracking(),
    reference_version: str | None = None,
) -> DataFrame:
    """Check new or grown batches for drift and return the stored result for every input batch.

    Each check writes a batch profile, a run, two gauge samples and its scores, replacing any earlier
    output for that batch. Scores are written last, so a rerun completes an interrupted check. Only the first
    run with a given ``reference_version`` reads the reference data, so the version must change when the data does.
    """
    spark = workspace.spark
    features = feature_columns(reference)
    require_columns(batches, ["batch_ts", *features], "the batches")
    require_columns(reference, feature_columns(batches), "the reference data")
    batch_sizes = count_rows_by_batch(batches)
    checks_table = drift_checks_table(workspace)
    if not batch_sizes:
        raise InputError(NO_BATCH_MESSAGE)

    def check_batches() -> None:
        if pending := find_new_or_grown_batches(batch_sizes, checks_table):
            check = build_drift_check(
                reference, reference_version, workspace, rule.psi_bins
            )
            scores = check.scores(
                batches.filter(build_batch_filter(pending)),
                n_rows=sum(pending.values()),
            )
            summaries = materialize_locally(
                with_batch_sizes(drift.summarise_scores(scores, rule), pending)
            )
            load_name = build_load_name(pending.items())
            drift_runs = drift_checks_to_runs(summaries, tracking, batch_id=batch_id())
            samples = _gauge_samples(summaries, tracking)
            run_concurrently(
                spark,
                lambda: workspace.revised_runs.upsert(
                    drift_runs.coalesce(1), ["run_id"], load_name
                ),
                lambda: workspace.gauges.upsert(
                    samples.coalesce(1), ["model_id", "ts", "metric"], load_name
                ),
            )
            checks_table.replace(summaries)

    run_concurrently(
        spark,
        check_batches,
        lambda: _store_profiles(batches, batch_sizes, workspace, features),
    )
    return checks_table.read(lambda partition: int(partition) in batch_sizes).drop(
        "ks_by_feature", "psi_by_feature"
    )


def drift_checks_to_runs(
    summaries: DataFrame, tracking: Tracking, **params: Column
) -> DataFrame:
    """Convert drift check summaries to tracking runs, identified by model ID and ``params``."""
    return runs.as_runs(
        summaries.withColumn("model_id", F.lit(tracking.model_id)),
        experiment=tracking.experiment,
        run_name=runs.DRIFT_CHECK,
        identity=["model_id", *params.values()],
        at=F.lit(datetime.now(UTC)),
        params=params | {"n_bins": F.col("n_bins")},
        metrics={name: F.col(name) for name in drift.DRIFT_GAUGES},
        tags={"drift_detected": to_boolean_string(F.col("drift_detected"))},
    )


def _gauge_samples(summaries: DataFrame, tracking: Tracking) -> DataFrame:
    gauges = summaries.withColumnsRenamed({"batch_ts": "ts", **drift.DRIFT_GAUGES})
    samples = gauges.unpivot(
        "ts", list(drift.DRIFT_GAUGES.values()), "metric", "sample_value"
    )
    labels = {"model_id": tracking.model_id, "replica": "drift"} | dict.fromkeys(
        ["route", "status", "stage", "le"]
    )
    return samples.withColumns({name: F.lit(value) for name, value in labels.items()})


def _store_profiles(
    batches: DataFrame,
    batch_sizes: Mapping[int, int],
    workspace: Workspace,
    features: Sequence[str],
) -> None:
    profiles_table = batch_profiles_table(workspace)
    if pending := find_new_or_grown_batches(batch_sizes, profiles_table):
        profiles_table.replace(
            with_batch_sizes(
                profiling.build_sketch_profile(
                    batches.filter(build_batch_filter(pending)), features
                ),
                pending,
            )
        )


def daily_profiles(
    batches: DataFrame, workspace: Workspace, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Profile new or grown batches, then aggregate by day using only the stored sketches."""
    _store_profiles(batches, count_rows_by_batch(batches), workspace, features)
    merged = profiling.merge_sketches(
        batch_profiles_table(workspace).read(), utc_date("batch_ts").alias("batch_date")
    )
    mean = F.try_divide("total", "n").alias("mean")
    return merged.select(
        "batch_date",
        "feature",
        "n_batches",
        "n",
        "min_value",
        "max_value",
        mean,
        *profiling.sketch_estimates([50, 90]),
    )


def write_drift_report(
    reference: DataFrame, batches: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write a column-level drift report for each batch and return the stored report."""
    report_table = VersionedTable(
        workspace / "drift/report",
        "batch_ts timestamp, feature string, method string, score double, drifted boolean, "
        "drifted_share double, dataset_drift boolean",
        batch_partition_spec(),
    )
    return report_table.replace(
        drift.build_column_drift_report(reference, batches, feature_columns(reference))
    )


def retrain_on_drift(
    rows: DataFrame,
    batches: DataFrame,
    workspace: Workspace,
    settings: Settings = Settings(),
    events: DataFrame | None = None,
    reference_version: str | None = None,
) -> DataFrame:
    """Check the latest batch and train a new canary if it has drifted, at most once per batch.

    The new version stays in Staging; the promotion gate decides whether to promote it.
    """
    latest_batch_ts = get_max_timestamp(batches, "batch_ts")
    if latest_batch_ts is None:
        raise InputError(NO_BATCH_MESSAGE)
    batch = batches.filter(F.col("batch_ts") == F.lit(latest_batch_ts))
    drift_result = monitor_drift(
        rows, batch, workspace, settings.drift, settings.tracking, reference_version
    ).first()
    outcome = drift_result.asDict() | {
        "batch_ts": latest_batch_ts,
        "retrained": drift_result.drift_detected,
    }
    if drift_result.drift_detected:
        run = train_and_deploy(
            rows, workspace, f"drift-{latest_batch_ts.isoformat()}", settings, events
        )
        outcome |= run.metrics | {"canary_version": canary_version(run)}
    return create_local_df(
        workspace.spark,
        [outcome],
        "batch_ts timestamp, ks_mean double, psi_mean double, retrained boolean, n_train bigint, n_test bigint, "
        "canary_version int, test_auc double, test_acc double",
    )


def simulate_drift(
    rows: DataFrame,
    workspace: Workspace,
    run_key: str,
    settings: Settings = Settings(),
    shift: float = SIMULATED_DRIFT_SHIFT,
) -> DataFrame:
    """Simulate drift end to end: train, ingest a shifted copy of the train split, check it and retrain on drift.

    The copy is round-tripped through CSV to mimic a real batch. Returns one row per logged run.
    """

    def build_training_summary(step: int, run: Run) -> dict:
        return {
            "step": step,
            "run_name": run.run_name,
            "canary_version": canary_version(run),
        } | run.metrics

    baseline_run = train_and_deploy(rows, workspace, f"drill-{run_key}", settings)
    batch_ts = F.lit(datetime.fromtimestamp(baseline_run.end_time, UTC))
    reference = train_rows(rows, settings.split)
    shifted = shift_features(reference, shift, feature_columns(rows))
    batch_dir = (run_folder(workspace, baseline_run) / "shifted_batch").publish_once(
        lambda staging_dir: write_csv(shifted, staging_dir)
    )
    batch = materialize(
        read_csv(batch_dir, rows.schema.toDDL()).withColumn("batch_ts", batch_ts)
    )
    drift_result = monitor_drift(
        reference, batch, workspace, settings.drift, settings.tracking
    ).first()

    steps = [
        build_training_summary(1, baseline_run),
        {"step": 2, "run_name": runs.DRIFT_CHECK} | drift_result.asDict(),
    ]
    if drift_result.drift_detected:
        steps.append(
            build_training_summary(
                3, train_and_deploy(rows, workspace, f"drill-{run_key}-again", settings)
            )
        )
    return create_local_df(
        workspace.spark,
        steps,
        "step int, run_name string, canary_version int, test_auc double, "
        "ks_mean double, psi_mean double, drift_detected boolean",
    )
