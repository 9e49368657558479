"""The hourly chain from training to promotion, as one application for any scheduler to start."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, fields
from datetime import UTC, datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.errors import InputError, SettingsError
from modelkeel.functions.clock import MINUTE, in_trailing_window, shift_time
from modelkeel.jobs import releases
from modelkeel.jobs.monitoring import retrain_on_drift
from modelkeel.jobs.state_tables import configure_traffic
from modelkeel.jobs.tracking import Run, log_runs
from modelkeel.jobs.training import canary_version, train_and_deploy
from modelkeel.operators import gates
from modelkeel.operators.rollout import max_rollout_minutes
from modelkeel.operators.runs import FAILED
from modelkeel.settings import Settings, Tracking
from modelkeel.sources.tables import get_max_timestamp, read_table
from modelkeel.sources.workspace import Workspace

RETRY_DELAY = timedelta(seconds=10)

logger = logging.getLogger(__name__)
Result = TypeVar("Result")


@dataclass(frozen=True)
class Platform:
    """The tables that the chain reads."""

    training_rows: DataFrame
    batch_rows: DataFrame
    request_log: DataFrame
    runs: DataFrame
    stage_events: DataFrame
    deployments: DataFrame

    @classmethod
    def table_names(cls) -> list[str]:
        """The tables' names, in field order."""
        return [field.name for field in fields(cls)]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Platform:
        """The tables of those names in a folder."""
        return cls(*(read_table(spark, data_dir, name) for name in cls.table_names()))


def with_one_retry(
    name: str, step: Callable[[], Result], delay: timedelta = RETRY_DELAY
) -> Result:
    """Run a step, and once more if it fails for a reason that might pass."""
    try:
        return step()
    except (InputError, SettingsError):
        raise
    except Exception:
        logger.exception("Step %r failed and is tried once more.", name)
        time.sleep(delay.total_seconds())
        return step()


@contextmanager
def _log_step_failure(
    name: str, workspace: Workspace, tracking: Tracking
) -> Iterator[None]:
    """Put a step that fails for good in the run log, where the notification feed finds it."""
    run = Run.start(tracking, name, uuid.uuid4().hex)
    try:
        yield
    except Exception as error:
        run.tags["error"] = repr(error)
        run.finish(FAILED)
        log_runs(workspace, [run])
        raise


def run_hour(
    platform: Platform,
    workspace: Workspace,
    settings: Settings = Settings(),
    hour: datetime | None = None,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Run the chain for one UTC hour, by default the request log's last, and say how far each model got.

    The tracked model is trained, and trained again if the newest batch has drifted. Then every
    canary of the fleet is judged at the top of the hour; those that pass climb the ladder, those
    that arrive and are approved are promoted, and each of these is rolled back if its first five
    minutes as primary are bad.

    Nothing is decided beyond the log's end. A model that waits for evidence is in_progress or
    on_probation, and the next run for the same hour takes it further; finished steps are never repeated.
    """
    until = get_max_timestamp(platform.request_log)
    start = until and (hour or until).astimezone(UTC).replace(
        minute=0, second=0, microsecond=0
    )
    if until is None or until < start:
        raise InputError("The request log has not reached the hour to run.")
    key = f"hour-{start:%Y%m%dT%H}"
    events = platform.stage_events
    visit = f"{key}-{(until - start) // MINUTE:06d}"

    def step(job: Callable[..., Result], *args, **kwargs) -> Result:
        with _log_step_failure(job.__name__, workspace, settings.tracking):
            return with_one_retry(
                job.__name__, lambda: job(*args, **kwargs), retry_delay
            )

    trained = step(
        train_and_deploy, platform.training_rows, workspace, key, settings, events
    )
    drift = step(
        retrain_on_drift,
        platform.training_rows,
        platform.batch_rows,
        workspace,
        settings,
        events,
    ).first()

    fleet = releases.with_exports(
        platform.deployments, workspace, settings.tracking.model_id
    )
    runs = platform.runs.unionByName(workspace.training_and_drift_runs())
    log = _filter_log_for_hour(platform.request_log, start, settings)
    judged = step(
        releases.auto_promote,
        log,
        events,
        runs,
        fleet,
        workspace,
        key,
        settings.promotion,
        now=start,
    )
    starts = judged.filter("promote").select(
        "model_id", F.lit(start).alias("started_at")
    )
    rollouts = step(
        releases.roll_out, log, fleet, workspace, visit, settings.rollout, starts, until
    )
    changes = _traffic_changes(releases.rollout_steps(workspace).read(prefix=key))
    step(configure_traffic, changes, fleet, workspace, visit)

    # The plans of earlier visits are gone through again, as one of them may have been stopped halfway.
    plans = releases.promotion_plan_log(workspace)
    arrived = rollouts.select("model_id", "reached_at", "outcome")
    for load in sorted({*plans.loads(key), visit}):
        approved = arrived.filter("outcome = 'promote'").join(
            plans.read(prefix=key), "model_id", "left_anti"
        )
        step(releases.promote, fleet, events, workspace, load, approved)
    promotions = plans.read(prefix=key)
    verdicts = releases.rollback_decisions(workspace)
    promoted = arrived.join(
        promotions.filter("outcome = 'promoted'"), "model_id", "left_semi"
    )
    closed = promoted.filter(
        shift_time("reached_at", gates.GATE_WINDOW) <= F.lit(until)
    )
    applied = releases.APPLIED
    for load in sorted(
        {*(load.removeprefix(applied) for load in verdicts.loads(applied + key)), visit}
    ):
        due = closed.join(verdicts.read(prefix=applied + key), "model_id", "left_anti")
        probation = gates.measure_requests(due, _first_window_after_promotion(log, due))
        step(
            releases.guard_primaries,
            probation,
            fleet,
            workspace,
            load,
            settings.rollback,
            apply=True,
            events=events,
        )

    is_tracked = F.col("model_id") == settings.tracking.model_id
    return _summarize_outcomes(
        judged, rollouts, promotions, verdicts.read(prefix=applied + key)
    ).select(
        F.lit(start).alias("started_at"),
        "*",
        F.when(is_tracked, drift.canary_version or canary_version(trained)).alias(
            "trained_version"
        ),
        F.when(is_tracked, drift.retrained).alias("drift_detected"),
    )


def _filter_log_for_hour(
    log: DataFrame, start: datetime, settings: Settings
) -> DataFrame:
    """The stretch of the log that any check of this hour can see."""
    before = settings.rollout.lookback_minutes * MINUTE + gates.GATE_WINDOW
    after = max_rollout_minutes(settings.rollout) * MINUTE + gates.GATE_WINDOW
    return log.filter(in_trailing_window(F.col("ts"), start + after, before + after))


def _traffic_changes(steps: DataFrame) -> DataFrame:
    """A rollout's steps as the calls that set canary traffic."""
    return steps.withColumn(
        "change_id", F.xxhash64("model_id", "started_at", "canary_percent")
    ).drop("started_at")


def _first_window_after_promotion(log: DataFrame, promoted: DataFrame) -> DataFrame:
    ts = F.col("ts")
    just_after = (ts > F.col("reached_at")) & (
        ts <= shift_time("reached_at", gates.GATE_WINDOW)
    )
    return log.join(promoted, "model_id").filter(just_after)


def _summarize_outcomes(
    judged: DataFrame, rollouts: DataFrame, promotions: DataFrame, rollbacks: DataFrame
) -> DataFrame:
    """One row per model; ``outcome`` is that of the last step it took part in."""
    steps = judged.select("model_id", F.col("promote").alias("canary_ok"))
    for name, result in {
        "rollout": rollouts,
        "promotion": promotions,
        "rollback": rollbacks,
    }.items():
        steps = steps.join(
            result.select("model_id", F.struct("*").alias(name)), "model_id", "left"
        )
    unproven = (F.col("promotion.outcome") == "promoted") & F.isnull("rollback")
    withdrawn = F.when(F.col("rollback.roll_back"), F.col("rollback.outcome")).when(
        unproven, "on_probation"
    )
    return steps.select(
        "model_id",
        "canary_ok",
        F.coalesce("rollout.percent_reached", F.lit(0)).alias("percent_reached"),
        F.col("promotion.new_version").alias("promoted_version"),
        F.col("rollback.new_version").alias("rollback_version"),
        F.coalesce(
            withdrawn, "promotion.outcome", "rollout.outcome", F.lit("canary_failed")
        ).alias("outcome"),
    )
