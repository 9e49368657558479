"""Tracking of runs and registry transitions, and jobs that populate the run log."""

from __future__ import annotations

import hashlib
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.clock import MICROSECOND, shift_time
from modelkeel.functions.labels import is_binary_label, is_probability
from modelkeel.functions.numeric import all_of
from modelkeel.functions.versions import increment_version
from modelkeel.operators import runs
from modelkeel.operators.evaluation import Outcomes, compute_classification_metrics
from modelkeel.operators.registry import REGISTERED, STAGING, make_event_id
from modelkeel.session import create_local_df, run_concurrently
from modelkeel.settings import Tracking
from modelkeel.sources.stored import VersionedTable
from modelkeel.sources.tables import SCHEMAS, get_time_range
from modelkeel.sources.workspace import Workspace

EVALUATION_RUN_NAME = "evaluate"

_VERSION_KEYS = ("model_id", "model_version")
_EXCLUDED_COUNTS_SCHEMA = (
    "model_id bigint, model_version int, reason string, count bigint"
)
_EVALUATION_COUNTS = ("n", "n_positive")
_EVALUATION_SCORES = ("auc", "accuracy", "precision_score", "recall_score", "f1_score")


@dataclass
class Run:
    """A tracked run. Its ID is derived from the run key, so a restarted job reuses the same run."""

    run_id: str
    experiment: str
    model_id: int
    run_name: str
    start_time: float
    end_time: float | None = None
    status: str = runs.RUNNING
    params: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)

    @classmethod
    def start(cls, tracking: Tracking, run_name: str, run_key: str) -> Run:
        """Create a run starting at the current time."""
        hash_input = repr((tracking.experiment, tracking.model_id, run_name, run_key))
        run_id = hashlib.sha256(hash_input.encode()).hexdigest()[:32]
        return cls(
            run_id, tracking.experiment, tracking.model_id, run_name, time.time()
        )

    def finish(self, status: str = runs.FINISHED) -> None:
        """End the run at the current time with the given status."""
        self.end_time, self.status = time.time(), status

    def to_row(self) -> dict:
        """Convert the run to a run log row, omitting null metrics."""
        epoch_seconds = {"start_time": self.start_time, "end_time": self.end_time}
        timestamps = {
            name: value and datetime.fromtimestamp(value, UTC)
            for name, value in epoch_seconds.items()
        }
        metrics = {
            name: float(value)
            for name, value in self.metrics.items()
            if value is not None
        }
        return asdict(self) | timestamps | {"metrics": metrics}


def log_runs(workspace: Workspace, finished_runs: Sequence[Run]) -> None:
    """Idempotently append finished runs to the run log."""
    runs_df = create_local_df(
        workspace.spark, (run.to_row() for run in finished_runs), SCHEMAS["runs"]
    )
    workspace.job_runs.append(runs_df, finished_runs[0].run_id)


def log_run_update(workspace: Workspace, run: Run) -> None:
    """Upsert the run's current state into the run log, once per status."""
    run_df = create_local_df(workspace.spark, [run.to_row()], SCHEMAS["runs"])
    workspace.revised_runs.upsert(run_df, ["run_id"], f"{run.run_id}-{run.status}")


def log_transitions(
    workspace: Workspace,
    transitions_df: DataFrame,
    load_id: str,
    cause: Column | None = None,
) -> None:
    """Append stage events once per load, effective immediately and ordered by ``step``."""
    event_id = make_event_id(F.lit(load_id) if cause is None else cause, F.col("stage"))
    ts = shift_time(F.lit(datetime.now(UTC)), MICROSECOND, F.col("step"))
    workspace.stage_log.append(
        transitions_df.withColumns({"event_id": event_id, "ts": ts}), load_id
    )


def register_in_staging(
    workspace: Workspace, run: Run, events: DataFrame | None = None
) -> None:
    """Register the run's model as the next registry version and transition it to Staging.

    Other versions keep their stage. ``events`` holds registry events from outside the workspace.
    """
    all_events_df = (
        workspace.stage_log.read()
        if events is None
        else workspace.stage_log.read().unionByName(events)
    )
    next_version = (
        increment_version(F.max("model_version")).cast("int").alias("model_version")
    )
    transitions_df = (
        all_events_df.filter(F.col("model_id") == run.model_id)
        .agg(next_version)
        .withColumns({"model_id": F.lit(run.model_id), "run_id": F.lit(run.run_id)})
        .select("*", F.posexplode(F.lit([REGISTERED, STAGING])).alias("step", "stage"))
    )
    log_transitions(workspace, transitions_df, run.run_id)


def _count_excluded_predictions(predictions_df: DataFrame) -> DataFrame:
    """Count the predictions excluded from evaluation, by model version and reason."""
    reason = F.when(~all_of([is_probability()]), "bad_probability").when(
        ~all_of([is_binary_label()]), "no_label"
    )
    excluded_df = predictions_df.select(
        "prediction_id", *_VERSION_KEYS, reason.alias("reason")
    ).dropna(subset="reason")
    return excluded_df.distinct().groupBy(*_VERSION_KEYS, "reason").count()


def _evaluation_runs(
    predictions_df: DataFrame, run_key: str, tracking: Tracking
) -> DataFrame:
    metric_cols = {
        name: F.col(name) for name in (*_EVALUATION_COUNTS, *_EVALUATION_SCORES)
    }
    return runs.as_runs(
        compute_classification_metrics(
            Outcomes.from_log(predictions_df), _VERSION_KEYS
        ),
        experiment=tracking.experiment,
        run_name=EVALUATION_RUN_NAME,
        identity=_VERSION_KEYS,
        at=F.lit(datetime.now(UTC)),
        params={"model_version": F.col("model_version")},
        metrics=metric_cols,
        tags={"run_key": F.lit(run_key)},
    )


def evaluate_versions(
    predictions_df: DataFrame,
    workspace: Workspace,
    run_key: str,
    tracking: Tracking = Tracking(),
) -> DataFrame:
    """Evaluate each model version on its labelled predictions and upsert one run per version.

    Predictions without a valid probability or label are counted in ``evaluation_left_out``.
    """
    runs_table = workspace.evaluation_runs
    excluded_table = VersionedTable(
        workspace / "evaluation_left_out", _EXCLUDED_COUNTS_SCHEMA
    )
    run_concurrently(
        workspace.spark,
        lambda: runs_table.upsert(
            _evaluation_runs(predictions_df, run_key, tracking), ["run_id"], run_key
        ),
        lambda: excluded_table.replace(_count_excluded_predictions(predictions_df)),
    )
    return runs_table.read().select(
        "model_id",
        F.col("params")["model_version"].cast("int").alias("model_version"),
        *[
            F.col("metrics")[name].cast("bigint").alias(name)
            for name in _EVALUATION_COUNTS
        ],
        *[F.col("metrics")[name].alias(name) for name in _EVALUATION_SCORES],
    )


def log_inference_runs(
    log: DataFrame, workspace: Workspace, run_key: str, tracking: Tracking = Tracking()
) -> DataFrame:
    """Log a run for each successful request not yet logged, and return the request data from all stored runs."""
    run_log = workspace.inference_runs
    new_runs_df = runs.inference_runs(log, tracking.experiment)
    if run_log.loads():
        # A run's start time is its request timestamp, so only stored runs in this time range can be duplicates.
        min_ts, max_ts = get_time_range(log)
        existing_df = run_log.read().filter(
            F.col("start_time").between(F.lit(min_ts), F.lit(max_ts))
        )
        new_runs_df = new_runs_df.join(
            existing_df.select("run_id"), "run_id", "left_anti"
        )
    run_log.append(new_runs_df, run_key)
    return runs.extract_logged_requests(run_log.read())
