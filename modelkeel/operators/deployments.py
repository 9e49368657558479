"""Resolve the version each model serves, and plan and apply promotions and rollbacks.

Production serves its highest version folder, so both operations publish their target to a new folder
and never delete one. Each model is one row, so one that cannot be updated never blocks the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.strict_json import parse_json_field
from modelkeel.functions.versions import (
    parse_folder_versions,
    parse_version,
    increment_version,
)
from modelkeel.operators.registry import get_versions_by_stage

# Field names in a model's state JSON.
LAST_GOOD = "last_good_prod_dir_version"
CURRENT = "current_prod_dir_version"
REGISTRY = "last_prod_registry_version"

PROMOTIONS_SCHEMA = (
    "model_id bigint, outcome string, source_version bigint, last_good_version bigint, new_version bigint, "
    "registry_version int, run_id string, archived_version int, archived_run_id string"
)
ROLLBACKS_SCHEMA = "model_id bigint, outcome string, target_source string, target_version bigint, new_version bigint"


def _with_versions(deployments: DataFrame) -> DataFrame:
    return deployments.withColumns(
        {
            "canary": parse_folder_versions("canary_dirs"),
            "prod": parse_folder_versions("prod_dirs"),
        }
    )


def _state_version(field: str) -> Column:
    """Parse a numeric or string version from the state JSON, returning null if the state is missing or invalid."""
    return parse_version(parse_json_field("state_json", field, "string"))


def _state_json(last_good: Column, current: Column, registry: Column) -> Column:
    state = F.struct(
        last_good.alias(LAST_GOOD), current.alias(CURRENT), registry.alias(REGISTRY)
    )
    return F.to_json(state, {"ignoreNullFields": "false"})


def get_next_versions(deployments: DataFrame, events: DataFrame) -> DataFrame:
    """Return each model's current and previous production versions and its next canary and registry versions."""
    latest_registered_df = events.groupBy("model_id").agg(
        F.max("model_version").alias("registered")
    )
    return (
        _with_versions(deployments)
        .join(latest_registered_df, "model_id", "left")
        .select(
            "model_id",
            increment_version(F.get("canary", 0)).alias("next_canary_version"),
            F.get("prod", 0).alias("prod_version"),
            F.get("prod", 1).alias("previous_prod_version"),
            increment_version(F.col("registered")).alias("next_registry_version"),
        )
    )


def plan_promotions(deployments: DataFrame, events: DataFrame) -> DataFrame:
    """Plan the promotion of each model's latest canary.

    The canary keeps its version number unless production has already used it. The highest Staging
    version in the registry moves to Production, and the version it replaces is archived.
    """
    source = F.get("canary", 0)
    last_good = F.get("prod", 0)
    has_staging = F.col("staging").isNotNull()
    plan_cols = {
        "source_version": source,
        "last_good_version": last_good,
        "new_version": F.when(
            F.array_contains("prod", source), last_good + 1
        ).otherwise(source),
        "registry_version": F.col("staging.model_version"),
        "run_id": F.col("staging.run_id"),
        "archived_version": F.when(has_staging, F.col("production.model_version")),
        "archived_run_id": F.when(has_staging, F.col("production.run_id")),
    }
    return (
        _with_versions(deployments)
        .join(get_versions_by_stage(events), "model_id", "left")
        .select(
            "model_id",
            F.when(source.isNull(), "no_canary").otherwise("promoted").alias("outcome"),
            *[
                F.when(source.isNotNull(), column).alias(name)
                for name, column in plan_cols.items()
            ],
        )
    )


def plan_rollbacks(deployments: DataFrame) -> DataFrame:
    """Plan each model's rollback to its last good version, or to its previous version if none is recorded."""
    last_good = F.col("remembered")
    target = F.col("target_version")
    outcome = (
        F.when(target.isNull(), "not_enough_versions")
        .when(F.array_contains("prod", target), "rolled_back")
        .otherwise("target_missing")
    )
    return (
        _with_versions(deployments)
        .withColumn("remembered", _state_version(LAST_GOOD))
        .withColumn("target_version", F.coalesce(last_good, F.get("prod", 1)))
        .select(
            "model_id",
            outcome.alias("outcome"),
            F.when(last_good.isNotNull(), "state")
            .when(target.isNotNull(), "previous")
            .alias("target_source"),
            target,
            F.when(outcome == "rolled_back", F.get("prod", 0) + 1).alias("new_version"),
        )
    )


def with_stored_state(deployments: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge any ``stored`` production versions into the deployments, preferring the stored state unless it is stale.

    The stored state is stale once ``deployments`` has a later production version, or has the stored
    version as its latest and records it as current.
    """
    stored_state = F.struct(
        "prod_dirs", "state_json", _state_version(CURRENT).alias("version")
    ).alias("own")
    joined_df = deployments.join(
        stored.select("model_id", stored_state), "model_id", "left"
    )
    version = F.col("own.version")
    latest = F.get(parse_folder_versions("prod_dirs"), 0)
    is_stale = (
        version.isNull()
        | (latest > version)
        | (latest == version) & (_state_version(CURRENT) == version)
    )
    prod_dirs = F.coalesce(
        F.array_union("prod_dirs", "own.prod_dirs"), "own.prod_dirs", "prod_dirs"
    )
    state = F.when(is_stale, F.col("state_json")).otherwise(F.col("own.state_json"))
    return joined_df.withColumns({"prod_dirs": prod_dirs, "state_json": state}).drop(
        "own"
    )


def _apply_plan(deployments: DataFrame, plan: DataFrame, state: Column) -> DataFrame:
    """Return only the deployments with a new version in the plan, updated with that version and ``state``."""
    prod_dirs = F.array_union(
        F.coalesce("prod_dirs", F.array()), F.array(F.col("new_version").cast("string"))
    )
    changed_df = deployments.join(plan.filter(F.isnotnull("new_version")), "model_id")
    return changed_df.withColumns({"prod_dirs": prod_dirs, "state_json": state}).select(
        *deployments.columns
    )


def apply_promotions(deployments: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the planned promotions and return only the updated deployments."""
    state = _state_json(
        F.col("last_good_version"), F.col("new_version"), F.col("registry_version")
    )
    return _apply_plan(deployments, plan, state)


def apply_rollbacks(deployments: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the planned rollbacks and return only the updated deployments.

    The target is recorded as the last good version, so that a second rollback cannot restore
    the version that was just rolled back.
    """
    state = _state_json(
        F.col("target_version"), F.col("new_version"), _state_version(REGISTRY)
    )
    return _apply_plan(deployments, plan, state)
