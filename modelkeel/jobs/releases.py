"""Batch jobs for canary rollouts, promotions and rollbacks across all models.

Each job persists its plan under its run key and then applies the persisted plan. A restart
therefore never plans against its own partially applied changes and never transitions a model twice.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.jobs.tracking import log_transitions
from modelkeel.operators import deployments as versions
from modelkeel.operators import gates, outbound, rollout
from modelkeel.operators.registry import (
    ARCHIVED,
    PRODUCTION,
    compute_current_auc_delta,
    get_production_and_predecessor,
)
from modelkeel.operators.requests import Release
from modelkeel.operators.scoring import Model
from modelkeel.session import create_local_df
from modelkeel.settings import PromotionRule, RollbackRule, RolloutRule
from modelkeel.sources.models import load_model, save_model
from modelkeel.sources.stored import AppendLog
from modelkeel.sources.tables import SCHEMAS, get_max_timestamp
from modelkeel.sources.workspace import Workspace

# Prefixes added to the run key to form the load ID in a decision log.
APPLIED, DRY = "applied-", "dry-"

_METRICS_SCHEMA = "canary_rps double, primary_error double, canary_error double, primary_p90 double, canary_p90 double"
_TIMESTAMPS_SCHEMA = "decided_at timestamp, effective_at timestamp"


def promotion_plan_log(workspace: Workspace) -> AppendLog:
    """Return the log of per-model promotion plans."""
    return AppendLog(
        workspace / "releases/promotions",
        f"{versions.PROMOTIONS_SCHEMA}, {_TIMESTAMPS_SCHEMA}",
    )


def rollback_plan_log(workspace: Workspace) -> AppendLog:
    """Return the log of per-model rollback plans, including the reason when no rollback was possible."""
    return AppendLog(
        workspace / "releases/rollbacks",
        f"{versions.ROLLBACKS_SCHEMA}, {_TIMESTAMPS_SCHEMA}",
    )


def promotion_decisions(workspace: Workspace) -> AppendLog:
    """Return the log of canary promotion decisions, with their metrics and resulting plans."""
    checks_schema = "auc_ok boolean, traffic_ok boolean, latency_ok boolean, error_ok boolean, promote boolean"
    schema = f"{versions.PROMOTIONS_SCHEMA}, {_TIMESTAMPS_SCHEMA}, auc_delta double, {_METRICS_SCHEMA}, {checks_schema}, applied boolean"
    return AppendLog(workspace / "releases/promotion_decisions", schema)


def rollback_decisions(workspace: Workspace) -> AppendLog:
    """Return the log of primary rollback decisions, with their metrics and resulting plans."""
    checks_schema = "latency_bad boolean, error_bad boolean, roll_back boolean"
    schema = f"{versions.ROLLBACKS_SCHEMA}, {_TIMESTAMPS_SCHEMA}, {_METRICS_SCHEMA}, {checks_schema}, applied boolean"
    return AppendLog(workspace / "releases/rollback_decisions", schema)


def rollout_steps(workspace: Workspace) -> AppendLog:
    """Return the log of canary traffic percentages set by rollouts, with their timestamps."""
    schema = "model_id bigint, started_at timestamp, canary_percent int, ts timestamp"
    return AppendLog(workspace / "releases/rollout_steps", schema)


def with_exports(
    deployments: DataFrame, workspace: Workspace, model_id: int
) -> DataFrame:
    """Merge a model's exported canary versions into the deployments, adding a row if the model is new."""
    version_dirs = [str(version) for version in workspace.canaries(model_id).versions()]
    if not version_dirs:
        return deployments
    record = {"model_id": model_id, "new": version_dirs}
    exports_df = create_local_df(
        workspace.spark, [record], "model_id bigint, new array<string>"
    )
    merged_dirs = F.coalesce(F.array_union("canary_dirs", "new"), "canary_dirs", "new")
    return (
        deployments.join(exports_df, "model_id", "full")
        .withColumn("canary_dirs", merged_dirs)
        .drop("new")
    )


def import_canary(model: Model, workspace: Workspace, model_id: int) -> None:
    """Export an externally trained model as the next canary version."""
    exports = workspace.canaries(model_id)
    exports.folder(exports.next_version()).publish_once(
        lambda staging_dir: save_model(model, staging_dir)
    )


def _applied_transitions(plan_log: AppendLog, decision_log: AppendLog) -> DataFrame:
    transitions_df = plan_log.read().unionByName(
        decision_log.read().filter("applied"), allowMissingColumns=True
    )
    return transitions_df.filter(F.isnotnull("new_version"))


class ReleaseHistory:
    """Cached promotion and rollback history of a model, refreshed only when the exports or logs change.

    Exports are never copied. A production version references the canary it was promoted from or,
    after a rollback, the same export as the rollback target.
    """

    def __init__(self, workspace: Workspace, model_id: int) -> None:
        self.model_id = model_id
        self.exports = workspace.canaries(model_id)
        self._promotions = (
            promotion_plan_log(workspace),
            promotion_decisions(workspace),
        )
        self._rollbacks = (rollback_plan_log(workspace), rollback_decisions(workspace))
        self._seen: list | None = None
        self._releases: list[Release] = []

    def releases(self) -> list[Release]:
        """Return the production versions that can still serve requests, oldest first, then the latest canary."""
        cache_key = [
            self.exports.versions(),
            *(log.loads() for log in (*self._promotions, *self._rollbacks)),
        ]
        if cache_key != self._seen:
            self._releases, self._seen = self._read(), cache_key
        return self._releases

    def _moves(
        self, logs: tuple[AppendLog, AppendLog], origin_col: str
    ) -> dict[int, dict]:
        model_df = _applied_transitions(*logs).filter(
            F.col("model_id") == self.model_id
        )
        transitions_df = model_df.select(
            "new_version", F.col(origin_col).alias("origin"), "effective_at"
        )
        return {row["new_version"]: row for row in transitions_df.toArrow().to_pylist()}

    def _read(self) -> list[Release]:
        promotions = self._moves(self._promotions, "source_version")
        rollbacks = self._moves(self._rollbacks, "target_version")

        def resolve_model(version: int | None) -> Model:
            while version in rollbacks:
                version = rollbacks[version]["origin"]
            if version not in promotions:
                raise InputError(
                    f"The production version of model {self.model_id} was not promoted in this workspace."
                )
            return load_model(self.exports.folder(promotions[version]["origin"]))

        effective_times = {
            version: row["effective_at"]
            for version, row in sorted((promotions | rollbacks).items())
        }
        base = max(
            (v for v in effective_times if not effective_times[v]),
            default=min(effective_times, default=None),
        )
        releases = [Release("primary", resolve_model(base), base)]
        releases += [
            Release("primary", resolve_model(v), v, effective_times[v])
            for v in effective_times
            if v > base
        ]
        canary_version = self.exports.versions()[0]
        releases.append(
            Release(
                "canary",
                load_model(self.exports.folder(canary_version)),
                canary_version,
            )
        )
        if len({tuple(release.model.scaler.feature_order) for release in releases}) > 1:
            raise InputError(
                "The released models take their features in different orders."
            )
        return releases


def released_models(workspace: Workspace, model_id: int) -> DataFrame:
    """Return a model's current production export and latest canary as a ``served_models`` DataFrame."""
    now = datetime.now(UTC)
    releases = ReleaseHistory(workspace, model_id).releases()
    models_by_route = {
        release.route: release.model
        for release in releases
        if (release.effective_at or now) <= now
    }
    records = (
        model.to_record() | {"route": route} for route, model in models_by_route.items()
    )
    return create_local_df(workspace.spark, records, SCHEMAS["served_models"])


def current_deployments(deployments: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``deployments`` updated with any changes from earlier jobs that it does not yet reflect."""
    return versions.with_stored_state(deployments, workspace.deployments.read())


def current_events(events: DataFrame, workspace: Workspace) -> DataFrame:
    """Union the given stage events with those logged by earlier jobs."""
    return events.unionByName(workspace.stage_log.read())


def list_notifications(
    runs: DataFrame, events: DataFrame, workspace: Workspace
) -> DataFrame:
    """Build notifications for the given runs and events and for all job activity and decisions in the workspace."""
    runs = runs.unionByName(workspace.training_and_drift_runs())
    messages_df = outbound.build_notifications(runs, current_events(events, workspace))
    rollbacks_df = _applied_transitions(
        rollback_plan_log(workspace), rollback_decisions(workspace)
    )
    return outbound.with_release_messages(
        messages_df, rollbacks_df, promotion_decisions(workspace).read()
    )


def _filter_models(deployments: DataFrame, models: DataFrame | None) -> DataFrame:
    return (
        deployments
        if models is None
        else deployments.join(models, "model_id", "left_semi")
    )


def _with_decision_timestamps(
    plan_df: DataFrame, effective_at: datetime | None = None
) -> DataFrame:
    return plan_df.withColumns(
        {"decided_at": F.now(), "effective_at": F.lit(effective_at).cast("timestamp")}
    )


def _production_swap_transitions(
    df: DataFrame, old_cols: tuple[str, str], new_cols: tuple[str, str]
) -> DataFrame:
    """Build the stage transitions that replace the Production version, given (version, run ID) column pairs."""
    format_struct = "struct({} AS model_version, {} AS run_id, '{}' AS stage)".format
    transitions = F.expr(
        f"array({format_struct(*old_cols, ARCHIVED)}, {format_struct(*new_cols, PRODUCTION)})"
    )
    exploded_df = df.select(
        "model_id", "new_version", F.posexplode(transitions).alias("step", "move")
    )
    return exploded_df.select("model_id", "new_version", "step", "move.*").filter(
        F.isnotnull("model_version")
    )


def _apply_promotions(
    plan_df: DataFrame, deployments: DataFrame, workspace: Workspace, load_id: str
) -> None:
    workspace.deployments.upsert(
        versions.apply_promotions(deployments, plan_df), ["model_id"], load_id
    )
    transitions_df = _production_swap_transitions(
        plan_df, ("archived_version", "archived_run_id"), ("registry_version", "run_id")
    )
    log_transitions(workspace, transitions_df, load_id)


def _apply_rollbacks(
    plan_df: DataFrame,
    deployments: DataFrame,
    events: DataFrame | None,
    workspace: Workspace,
    load_id: str,
) -> None:
    """Republish the rollback targets and, where registry history exists, restore the previous Production version."""
    workspace.deployments.upsert(
        versions.apply_rollbacks(deployments, plan_df), ["model_id"], load_id
    )
    if events is None and not workspace.stage_log.location.exists():
        return
    job_events_df = workspace.stage_log.read()
    all_events_df = (
        job_events_df if events is None else events.unionByName(job_events_df)
    )
    # Jobs archive a version only when removing it from Production.
    production_history_df = all_events_df.filter(
        F.col("stage") == PRODUCTION
    ).unionByName(job_events_df.filter(F.col("stage") == ARCHIVED))
    prior_rollbacks_df = _applied_transitions(
        rollback_plan_log(workspace), rollback_decisions(workspace)
    )
    duplicates_df = prior_rollbacks_df.selectExpr(
        "model_id", "target_version", "new_version + 1 AS new_version"
    )
    rollbacks_df = plan_df.filter("target_version < new_version - 1").join(
        duplicates_df, duplicates_df.columns, "left_anti"
    )
    swaps_df = rollbacks_df.join(
        get_production_and_predecessor(all_events_df, production_history_df), "model_id"
    )
    column_pairs = (
        (f"{prefix}.model_version", f"{prefix}.run_id")
        for prefix in ("production", "predecessor")
    )
    log_transitions(
        workspace,
        _production_swap_transitions(swaps_df, *column_pairs),
        load_id,
        cause=F.col("new_version"),
    )


def promote(
    deployments: DataFrame,
    events: DataFrame,
    workspace: Workspace,
    run_key: str,
    models: DataFrame | None = None,
    effective_at: datetime | None = None,
) -> DataFrame:
    """Promote the latest canary of every model, or of the given ``models``, and return the plan.

    A running service uses the new version from its next micro-batch, or for requests from ``effective_at`` onward.
    """
    current_df = current_deployments(deployments, workspace)
    proposed_df = versions.plan_promotions(
        _filter_models(current_df, models), current_events(events, workspace)
    )
    plan_df = promotion_plan_log(workspace).once(
        run_key, lambda: _with_decision_timestamps(proposed_df, effective_at)
    )
    _apply_promotions(plan_df, current_df, workspace, f"promote-{run_key}")
    return plan_df


def roll_back(
    deployments: DataFrame,
    workspace: Workspace,
    run_key: str,
    models: DataFrame | None = None,
    effective_at: datetime | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Roll back every model, or the given ``models``. The persisted plan also lists ineligible models."""
    current_df = current_deployments(deployments, workspace)
    proposed_df = versions.plan_rollbacks(_filter_models(current_df, models))
    plan_df = rollback_plan_log(workspace).once(
        run_key, lambda: _with_decision_timestamps(proposed_df, effective_at)
    )
    _apply_rollbacks(plan_df, current_df, events, workspace, f"rollback-{run_key}")
    return plan_df


def _get_or_create_decisions(
    decision_log: AppendLog,
    run_key: str,
    apply: bool,
    build_decisions: Callable[[], DataFrame],
) -> DataFrame:
    """Persist decisions once per run. Dry runs use a separate load ID so a real run never applies their stale results."""
    load_id = (APPLIED if apply else DRY) + run_key
    return decision_log.once(
        load_id,
        lambda: _with_decision_timestamps(build_decisions()).withColumn(
            "applied", F.lit(apply)
        ),
    )


def _join_plan_on_verdict(
    decision_col: str, evaluated_df: DataFrame, plan_df: DataFrame
) -> DataFrame:
    """Join the plan to the evaluated models, setting its columns to null unless ``decision_col`` is true."""
    masked_cols = {
        name: F.when(F.col(decision_col), F.col(name))
        for name in plan_df.columns
        if name != "model_id"
    }
    return evaluated_df.join(plan_df, "model_id").withColumns(masked_cols)


def auto_promote(
    log: DataFrame,
    events: DataFrame,
    runs: DataFrame,
    deployments: DataFrame,
    workspace: Workspace,
    run_key: str,
    rule: PromotionRule = PromotionRule(),
    apply: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Evaluate each canary on test AUC and traffic up to ``now`` (default: the latest log timestamp).

    Decisions are logged with their metrics. Passing models are promoted only if ``apply`` is set;
    otherwise the deployments and registry are left unchanged.
    """
    current_df = current_deployments(deployments, workspace)

    def build_decisions() -> DataFrame:
        all_events_df = current_events(events, workspace)
        metrics_df = gates.measure_recent(
            current_df, log, now or get_max_timestamp(log)
        )
        evaluated_df = gates.judge_promotion(
            metrics_df.join(
                compute_current_auc_delta(all_events_df, runs), "model_id", "left"
            ),
            rule,
        )
        return _join_plan_on_verdict(
            "promote", evaluated_df, versions.plan_promotions(current_df, all_events_df)
        )

    decisions_df = _get_or_create_decisions(
        promotion_decisions(workspace), run_key, apply, build_decisions
    )
    if apply:
        _apply_promotions(
            decisions_df, current_df, workspace, f"auto-promote-{run_key}"
        )
    return decisions_df


def auto_rollback(
    log: DataFrame,
    deployments: DataFrame,
    workspace: Workspace,
    run_key: str,
    rule: RollbackRule = RollbackRule(),
    apply: bool = False,
    now: datetime | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Evaluate each primary on traffic up to ``now`` (default: the latest log timestamp); see ``guard_primaries``."""
    metrics_df = gates.measure_recent(deployments, log, now or get_max_timestamp(log))
    return guard_primaries(
        metrics_df, deployments, workspace, run_key, rule, apply, events
    )


def guard_primaries(
    measured: DataFrame,
    deployments: DataFrame,
    workspace: Workspace,
    run_key: str,
    rule: RollbackRule,
    apply: bool,
    events: DataFrame | None = None,
) -> DataFrame:
    """Log a decision for each primary in ``measured`` and, if ``apply`` is set, roll back the unhealthy ones."""
    current_df = current_deployments(deployments, workspace)

    def build_decisions() -> DataFrame:
        evaluated_df = gates.judge_rollback(measured, rule)
        return _join_plan_on_verdict(
            "roll_back", evaluated_df, versions.plan_rollbacks(current_df)
        ).fillna({"outcome": "kept"})

    decisions_df = _get_or_create_decisions(
        rollback_decisions(workspace), run_key, apply, build_decisions
    )
    if apply:
        _apply_rollbacks(
            decisions_df, current_df, events, workspace, f"auto-rollback-{run_key}"
        )
    return decisions_df


def roll_out(
    log: DataFrame,
    deployments: DataFrame,
    workspace: Workspace,
    run_key: str,
    rule: RolloutRule = RolloutRule(),
    starts: DataFrame | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Advance rollouts through their traffic steps (default: one rollout per model and hour with canary traffic).

    Rerunning on a longer log appends only new steps. If ``until``, the log's high-water mark, is given,
    rollouts run incrementally: they resume from their logged steps and stop at that timestamp.
    """
    starts = rollout.get_hourly_rollout_starts(log) if starts is None else starts
    if until:
        starts = rollout.with_completed_steps(starts, rollout_steps(workspace).read())
    rollouts_df = AppendLog(
        workspace / "releases/rollouts", rollout.ROLLOUTS_SCHEMA
    ).once(
        run_key, lambda: rollout.advance_rollouts(starts, log, deployments, rule, until)
    )
    steps_df = rollouts_df.select("model_id", "started_at", F.inline("steps"))
    step_log = rollout_steps(workspace)
    step_log.append(
        steps_df.join(
            step_log.read(), ["model_id", "started_at", "canary_percent"], "left_anti"
        ),
        run_key,
    )
    return rollouts_df.drop("steps")
