"""Current-state tables maintained incrementally from logs with late-arriving or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.operators.registry import get_current_versions
from modelkeel.operators.routing import (
    DEFAULT_PERCENT,
    accepted_change,
    rejection_reason,
)
from modelkeel.session import materialize
from modelkeel.sources.stored import AppendLog, VersionedTable, hash_partition_spec
from modelkeel.sources.tables import SCHEMAS
from modelkeel.sources.workspace import Workspace

# Each load reads and rewrites only the buckets of the affected models.
REGISTRY_BUCKETS = 16


def registry_table(workspace: Workspace) -> VersionedTable:
    """Return the registry table, which has one row per model version."""
    return VersionedTable(
        workspace / "registry/versions",
        "model_id bigint, model_version int, stage string, run_id string, created_at timestamp, "
        "updated_at timestamp, n_events bigint",
        hash_partition_spec("model_id", REGISTRY_BUCKETS),
    )


def _pending_loads(log: AppendLog, table: VersionedTable) -> list[str]:
    """Return the IDs of logged but unmerged loads, from this run or from interrupted runs."""
    return sorted(set(log.loads()) - set(table.loads()))


def merge_stage_events(
    events: DataFrame, workspace: Workspace, run_key: str
) -> DataFrame:
    """Merge a load of stage events into the registry table and return the table.

    A late-arriving promotion can change the stage of other versions, so events are retained and each
    model in the load is recomputed from its full event history. Other models are unchanged.
    """
    table = registry_table(workspace)
    log = AppendLog(
        workspace / "registry/events", SCHEMAS["stage_events"], table.partition
    )
    log.append(events, run_key)
    for load_id in _pending_loads(log, table):
        if table.is_empty():
            history_df = log.read()
        else:
            # Materializing gives Spark size statistics, so it can broadcast the IDs or split a skewed join.
            affected_models_df = materialize(
                log.read(load_id).select("model_id").distinct()
            )
            history_df = log.read_near(affected_models_df).join(
                affected_models_df, "model_id", "left_semi"
            )
        table.upsert(
            materialize(get_current_versions(history_df)),
            ["model_id", "model_version"],
            load_id,
        )
    return table.read()


def backfill_registry(
    events: DataFrame, workspace: Workspace, run_key: str, n_loads: int = 2
) -> DataFrame:
    """Backfill the registry table from a full log, one event ID range per load; a restart skips completed loads."""
    min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
    if min_id is not None:
        range_size = (max_id - min_id) // n_loads + 1
        for start_id in range(min_id, max_id + 1, range_size):
            end_id = min(start_id + range_size - 1, max_id)
            load_df = events.filter(F.col("event_id").between(start_id, end_id))
            merge_stage_events(load_df, workspace, f"{run_key}_{start_id}_{end_id}")
    return registry_table(workspace).read()


def rejected_changes_log(workspace: Workspace) -> AppendLog:
    """Return the log of rejected traffic changes and their rejection reasons."""
    return AppendLog(
        workspace / "traffic/rejected", f"{SCHEMAS['traffic_changes']}, reason string"
    )


def configure_traffic(
    changes: DataFrame, deployments: DataFrame, workspace: Workspace, run_key: str
) -> DataFrame:
    """Apply new canary traffic changes and return each model's current canary percentage.

    The table stores the current change's timestamp and ID, so a late or replayed change never overwrites a newer one.
    """
    change_log = workspace.traffic_changes
    table = VersionedTable(
        workspace / "traffic/settings",
        "model_id bigint, change struct<ts: timestamp, change_id: bigint, canary_percent: int>, "
        "n_accepted bigint, n_rejected bigint",
    )
    change_log.append(
        changes.distinct().join(change_log.read(), "change_id", "left_anti"), run_key
    )
    is_accepted = rejection_reason().isNull()
    count_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("n_accepted", "n_rejected")
    ]

    def merge_changes(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        updates_df = new_df.select(
            "model_id",
            accepted_change().alias("change"),
            is_accepted.cast("bigint").alias("n_accepted"),
            (~is_accepted).cast("bigint").alias("n_rejected"),
        )
        combined_df = existing_df.unionByName(updates_df).unionByName(
            deployments.select("model_id"), allowMissingColumns=True
        )
        return combined_df.groupBy("model_id").agg(
            F.max("change").alias("change"), *count_exprs
        )

    for load_id in _pending_loads(change_log, table):
        rejected_df = (
            change_log.read(load_id)
            .filter(~is_accepted)
            .withColumn("reason", rejection_reason())
        )
        rejected_changes_log(workspace).append(rejected_df, load_id)
        table.merge(change_log.read(load_id), merge_changes, load_id)
    percent = F.coalesce("change.canary_percent", F.lit(DEFAULT_PERCENT)).alias(
        "canary_percent"
    )
    return table.read().select(
        "model_id",
        percent,
        F.col("change.ts").alias("set_at"),
        "n_accepted",
        "n_rejected",
    )
