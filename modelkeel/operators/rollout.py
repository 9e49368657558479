"""Progressive canary rollouts, with each traffic increase gated by a stability check."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    shift_time,
    steps_between,
)
from modelkeel.functions.flags import is_true_string
from modelkeel.operators.telemetry import compute_sliding_request_rates
from modelkeel.settings import RolloutRule

ROLLOUTS_SCHEMA = (
    "model_id bigint, started_at timestamp, percent_reached int, reached_at timestamp, outcome string, "
    "steps array<struct<canary_percent: int, ts: timestamp>>"
)
_ROLLOUT_KEYS = ["model_id", "started_at"]


def _canary_requests(log: DataFrame) -> DataFrame:
    return log.filter(F.col("route") == "canary")


def max_rollout_minutes(rule: RolloutRule) -> int:
    """Return an exclusive upper bound on the minutes from a rollout's start to its last check."""
    return len(rule.ladder) * (rule.patience_minutes + 1)


def compute_stability_checks(
    log: DataFrame, rule: RolloutRule = RolloutRule()
) -> DataFrame:
    """Check each canary's stability at every minute boundary with a request in its lookback window."""
    lookback = rule.lookback_minutes * MINUTE
    is_stable = (F.col("ok_rps") >= rule.min_ok_rps) & (
        F.col("error_share") <= rule.max_error_share
    )
    return compute_sliding_request_rates(
        _canary_requests(log), ["model_id"], lookback, MINUTE
    ).select(
        shift_time("window_start", lookback).alias("checked_at"),
        "model_id",
        "n_ok",
        "n_error",
        "ok_rps",
        "error_share",
        is_stable.alias("is_stable"),
    )


def get_hourly_rollout_starts(log: DataFrame) -> DataFrame:
    """Return one rollout start for each model and hour with canary traffic."""
    return (
        _canary_requests(log)
        .select("model_id", floor_time("ts", HOUR).alias("started_at"))
        .distinct()
    )


def with_completed_steps(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``taken``: the sorted offsets of completed steps, in minutes from the rollout's start."""
    step_offsets = F.sort_array(
        F.collect_list(steps_between("started_at", "ts", MINUTE).cast("int"))
    ).alias("taken")
    return starts.join(
        steps.groupBy(*_ROLLOUT_KEYS).agg(step_offsets), _ROLLOUT_KEYS, "left"
    )


def advance_rollouts(
    starts: DataFrame,
    log: DataFrame,
    deployments: DataFrame,
    rule: RolloutRule = RolloutRule(),
    until: datetime | None = None,
) -> DataFrame:
    """Advance rollouts that start on the hour through their traffic steps and the approval gate.

    Each step waits for the first passing check at least one minute after the previous step, and the
    rollout ends if that wait times out. Rollout duration is bounded, so passing checks fit in a small
    array that is folded into steps, resuming after any listed in the ``taken`` column of ``starts``.
    If ``until`` is set, later checks are ignored and a rollout that could still pass one is in_progress.
    """

    def is_within_cutoff(ts: Column) -> Column:
        return ts <= F.lit(until) if until else F.lit(True)

    def wait_start(step_offsets: Column) -> Column:
        return F.coalesce(F.try_element_at(step_offsets, F.lit(-1)) + 1, F.lit(0))

    max_minutes = max_rollout_minutes(rule)
    check_offset = steps_between("started_at", "checked_at", MINUTE).cast("int")
    passing_checks = (
        compute_stability_checks(log, rule)
        .filter("is_stable")
        .withColumn(
            "hours_back",
            F.explode(F.sequence(F.lit(0), F.lit(max_minutes * MINUTE // HOUR))),
        )
        .withColumn(
            "started_at",
            shift_time(floor_time("checked_at", HOUR), HOUR, -F.col("hours_back")),
        )
        .filter((check_offset < max_minutes) & is_within_cutoff(F.col("checked_at")))
        .groupBy(*_ROLLOUT_KEYS)
        .agg(F.sort_array(F.collect_list(check_offset)).alias("passes"))
    )

    def advance_step(acc: Column, offset: Column) -> Column:
        can_advance = (F.size(acc) < len(rule.ladder)) & (
            offset - wait_start(acc)
        ).between(0, rule.patience_minutes)
        return F.when(can_advance, F.array_append(acc, offset)).otherwise(acc)

    def build_step(offset: Column, step_index: Column) -> Column:
        percent = F.get(F.lit(list(rule.ladder)), step_index)
        return F.struct(
            percent.alias("canary_percent"),
            shift_time("started_at", MINUTE, offset).alias("ts"),
        )

    empty_array = F.array().cast("array<int>")
    prior_steps = (
        F.coalesce("taken", empty_array) if "taken" in starts.columns else empty_array
    )
    deadline = shift_time(
        "started_at", MINUTE, wait_start(F.col("taken")) + rule.patience_minutes
    )
    last_step = F.try_element_at("steps", F.lit(-1))
    outcome = (
        F.when(
            F.size("steps") < len(rule.ladder),
            F.when(is_within_cutoff(deadline), "timed_out").otherwise("in_progress"),
        )
        .when(is_true_string(F.col("promote_approved")), "promote")
        .otherwise("not_approved")
    )
    return (
        starts.join(passing_checks, _ROLLOUT_KEYS, "left")
        .select(
            *_ROLLOUT_KEYS,
            F.aggregate(
                F.coalesce("passes", empty_array), prior_steps, advance_step
            ).alias("taken"),
        )
        .withColumn("steps", F.transform("taken", build_step))
        .join(deployments.select("model_id", "promote_approved"), "model_id", "left")
        .select(
            *_ROLLOUT_KEYS,
            F.coalesce(last_step["canary_percent"], F.lit(0)).alias("percent_reached"),
            last_step["ts"].alias("reached_at"),
            outcome.alias("outcome"),
            "steps",
        )
    )
