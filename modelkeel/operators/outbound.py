"""Model cards, serving gauges and notifications, built as tables for downstream delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.versions import parse_folder_versions
from modelkeel.operators import registry
from modelkeel.operators.routing import DEFAULT_PERCENT, accepted_change
from modelkeel.operators.runs import (
    FAILED,
    FINISHED,
    KILLED,
    TRAIN,
    non_null_map,
    is_drift_alarm,
)


def _sorted_entries(map_col: Column | str) -> Column:
    return F.sort_array(
        F.filter(F.map_entries(map_col), lambda entry: entry["value"].isNotNull())
    )


def build_model_cards(
    events: DataFrame, runs: DataFrame, deployments: DataFrame
) -> DataFrame:
    """Build one model card per registered version: model, stage, source run, test metrics and training parameters.

    Versions with no matching model or run are retained, with nulls in the corresponding columns.
    """
    formatted_params = F.transform(
        _sorted_entries("params"),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    training_runs = runs.select(
        "run_id",
        "experiment",
        F.col("start_time").alias("trained_at"),
        *[F.col("metrics")[name].alias(name) for name in ("test_auc", "test_acc")],
        F.array_join(formatted_params, "; ").alias("settings"),
    )
    return (
        registry.with_run(registry.get_current_versions(events), training_runs)
        .join(deployments.select("model_id", "model_name"), "model_id", "left")
        .select(
            "model_id", "model_name", "model_version", "stage", *training_runs.columns
        )
    )


def build_serving_gauges(
    deployments: DataFrame, events: DataFrame, runs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the currently expected gauges for each model's service, to publish or compare with scraped metrics.

    The gauges cover the version on each route, the test metrics per stage and the canary traffic percentage.
    """
    served_versions = deployments.select(
        "model_id",
        F.get(parse_folder_versions("prod_dirs"), 0).alias("primary"),
        F.get(parse_folder_versions("canary_dirs"), 0).alias("canary"),
    )
    version_gauges = served_versions.unpivot(
        "model_id", None, "route", "sample_value"
    ).withColumn("metric", F.lit("model_version"))
    quality_gauges = (
        registry.get_stage_metrics(events, runs)
        .unpivot(
            ["model_id", "stage"], ["test_auc", "test_acc"], "metric", "sample_value"
        )
        .withColumn("metric", F.concat(F.lit("model_"), "metric"))
    )
    canary_percent = F.coalesce(
        F.max(accepted_change())["canary_percent"], F.lit(DEFAULT_PERCENT)
    )
    traffic_gauges = (
        changes.unionByName(deployments.select("model_id"), allowMissingColumns=True)
        .groupBy("model_id")
        .agg(
            canary_percent.alias("sample_value"),
            F.lit("canary_traffic_percent").alias("metric"),
        )
    )
    gauges = quality_gauges.unionByName(
        version_gauges, allowMissingColumns=True
    ).unionByName(traffic_gauges, allowMissingColumns=True)
    return gauges.filter(F.isnotnull("sample_value")).select(
        "model_id", "metric", "route", "stage", "sample_value"
    )


def _details_json(**fields: Column) -> Column:
    return F.to_json(
        non_null_map(**{name: value.cast("string") for name, value in fields.items()})
    ).alias("details")


def build_notifications(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Build notifications for model owners, one per relevant event, with ``details`` as JSON.

    Covers failed runs, drift alarms, finished training runs and Production version changes (a
    rollback if the version decreases, otherwise a promotion). ``message_id`` is deterministic, so
    senders can use it to deduplicate deliveries.
    """
    run_kind = (
        F.when(F.col("status").isin(FAILED, KILLED), "run_failed")
        .when(is_drift_alarm(), "drift_detected")
        .when(
            (F.col("run_name") == TRAIN) & (F.col("status") == FINISHED),
            "training_finished",
        )
    )
    run_messages = runs.select(
        F.concat(F.lit("run-"), "run_id").alias("message_id"),
        F.coalesce("end_time", "start_time").alias("ts"),
        "model_id",
        run_kind.alias("kind"),
        _details_json(experiment=F.col("experiment"), run_name=F.col("run_name")),
    )
    version = F.col("model_version")
    prev_version = F.col("previous_version")
    registry_messages = registry.get_promotions(events).select(
        F.concat(F.lit("event-"), F.col("event_id").cast("string")).alias("message_id"),
        "ts",
        "model_id",
        F.when(version < prev_version, "rolled_back")
        .when(~version.eqNullSafe(prev_version), "promoted")
        .alias("kind"),
        _details_json(model_version=version, previous_version=prev_version),
    )
    return run_messages.unionByName(registry_messages).filter(F.isnotnull("kind"))


def with_release_messages(
    messages: DataFrame, rollbacks: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Add one message per executed rollback and per canary verdict to the output of ``build_notifications``.

    If a rollback produced a registry stage transition, its message reuses that ID and replaces the existing message.
    """

    def build_messages(
        df: DataFrame, message_id: Column, kind: Column, *detail_cols: str
    ) -> DataFrame:
        details = _details_json(**{name: F.col(name) for name in detail_cols})
        return df.select(message_id, "decided_at", "model_id", kind, details).toDF(
            *messages.columns
        )

    event_id = F.concat(
        F.lit("event-"),
        registry.make_event_id(F.col("new_version"), F.lit(registry.PRODUCTION)),
    )
    rollback_messages = build_messages(
        rollbacks, event_id, F.lit("rolled_back"), "target_version", "new_version"
    )
    verdict_id = F.concat_ws(
        "-", F.lit("canary"), "model_id", F.unix_micros("decided_at")
    )
    verdict_kind = F.when(F.col("promote"), "canary_passed").otherwise("canary_failed")
    canary_messages = build_messages(
        verdicts,
        verdict_id,
        verdict_kind,
        "auc_ok",
        "traffic_ok",
        "latency_ok",
        "error_ok",
        "applied",
    )
    return (
        messages.join(rollback_messages, "message_id", "left_anti")
        .union(rollback_messages)
        .union(canary_messages)
    )
