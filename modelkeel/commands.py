"""CLI command definitions: the input tables, settings and entry point for each job."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelkeel.errors import SettingsError
from modelkeel.jobs import (
    dashboard,
    features,
    lifecycle,
    monitoring,
    preparation,
    releases,
    scoring,
    state_tables,
    tracking,
    training,
)
from modelkeel.jobs.csv_monitoring import FileMonitor
from modelkeel.operators.runs import compare_two
from modelkeel.session import create_local_df
from modelkeel.settings import Settings
from modelkeel.sources.csv_files import read_lines
from modelkeel.sources.folders import Location
from modelkeel.sources.models import load_primary_model
from modelkeel.sources.tables import (
    fingerprint_files,
    read_validated_table,
    stream_files,
    table_path,
)
from modelkeel.sources.workspace import Workspace
from modelkeel.streaming.base import StreamJob
from modelkeel.streaming.monitoring import CounterTotals, LiveAccuracy, DriftMonitor
from modelkeel.streaming.serving import ScoringService
from modelkeel.streaming.traffic import (
    RequestRateMonitor,
    MetricsExport,
    RequestIngest,
    RollbackAlerts,
)


@dataclass(frozen=True)
class Call:
    """Context for one command invocation. Index by name to read an input table, e.g. ``call["runs"]``."""

    spark: SparkSession
    workspace: Workspace
    settings: Settings
    options: Namespace

    def path(self, table: str) -> str:
        """Resolve the table's path from its CLI option, falling back to ``--data``."""
        if explicit_path := getattr(self.options, table):
            return explicit_path
        if not self.options.data:
            raise SettingsError(f"Give --data or --{table.replace('_', '-')}.")
        return table_path(self.options.data, table)

    def __getitem__(self, table: str) -> DataFrame:
        return read_validated_table(self.spark, self.path(table), table)

    def version(self, table: str) -> str:
        """Return a fingerprint of the table's current files."""
        return fingerprint_files(self.spark, self.path(table))

    def optional(self, table: str) -> DataFrame | None:
        """Read the table if its CLI option is set or it exists under ``--data``; otherwise return None."""
        in_data_dir = (
            self.options.data
            and Location(self.spark, table_path(self.options.data, table)).exists()
        )
        return self[table] if in_data_dir or getattr(self.options, table) else None

    def runs(self) -> DataFrame:
        """Return the union of the input runs and the runs logged in this workspace."""
        return self["runs"].unionByName(self.workspace.training_and_drift_runs())

    def lines(self) -> DataFrame:
        """Read CSV lines from ``--csv-folder`` if set, otherwise from the ``csv_lines`` table."""
        folder = self.options.csv_folder
        return read_lines(Location(self.spark, folder)) if folder else self["csv_lines"]

    def fleet(self) -> DataFrame:
        """Return the deployments, including the canaries trained in this workspace."""
        return releases.with_exports(
            self["deployments"], self.workspace, self.settings.tracking.model_id
        )

    def chosen_models(self) -> DataFrame | None:
        """Return the model ids selected by ``--only``, or None for all models."""
        ids = self.options.only
        return (
            create_local_df(
                self.spark,
                ({"model_id": model_id} for model_id in ids),
                "model_id bigint",
            )
            if ids
            else None
        )

    def served(self) -> DataFrame:
        """Return this workspace's released models if ``--released`` is set, otherwise the ``served_models`` table."""
        if self.options.released:
            return releases.released_models(
                self.workspace, self.settings.tracking.model_id
            )
        return self["served_models"]

    def stream(self, job: StreamJob, table: str) -> DataFrame:
        """Run a streaming job with the table as its file source."""
        stream_df = stream_files(
            self.spark, self.path(table), table, self.options.files_per_trigger
        )
        return job.run(stream_df, self.options.every)


@dataclass(frozen=True)
class Command:
    """A job entry point with its input tables, settings sections and additional CLI options."""

    run: Callable[[Call], DataFrame]
    tables: Sequence[str]
    sections: Sequence[str]
    options: Sequence[str]


COMMANDS: dict[str, Command] = {}


def command(tables: str, sections: str = "", options: str = "") -> Callable:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def register(handler: Callable[[Call], DataFrame]) -> Callable[[Call], DataFrame]:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(
            handler, tables.split(), sections.split(), options.split()
        )
        return handler

    return register


_STREAMING_OPTIONS = "every files_per_trigger"


@command("training_rows", "split")
def split(call: Call) -> DataFrame:
    """Publish the train, validation and test splits as CSV files."""
    return preparation.publish_splits(
        call["training_rows"], call.workspace, call.settings.split
    )


@command("csv_lines", options="csv_folder")
def validate_csv(call: Call) -> DataFrame:
    """Write valid CSV lines to a typed table and quarantine invalid ones."""
    return preparation.validate_lines(call.lines(), call.workspace)


@command("csv_lines", options="csv_folder")
def preprocess(call: Call) -> DataFrame:
    """Assign row numbers to valid CSV lines, standardise them and save the scaler."""
    return preparation.preprocess(call.lines(), call.workspace)


@command("training_rows", "split")
def fit_scaler(call: Call) -> DataFrame:
    """Fit the scaler on the train split and save it."""
    return preparation.fit_scaler(
        call["training_rows"], call.workspace, call.settings.split
    )


@command("batch_rows", "feature_store")
def materialize_features(call: Call) -> DataFrame:
    """Merge new batches into the table of latest features per entity."""
    return features.materialize_features(
        call["batch_rows"], call.workspace, settings=call.settings.feature_store
    )


@command("batch_rows", "feature_store")
def load_feature_history(call: Call) -> DataFrame:
    """Merge new batches into the feature history."""
    return features.load_offline_store(
        call["batch_rows"], call.workspace, settings=call.settings.feature_store
    )


@command("training_rows stage_events", "tracking split training", "run_key")
def train(call: Call) -> DataFrame:
    """Train, export and register the next canary version."""
    events = call.optional("stage_events")
    run = training.train_and_deploy(
        call["training_rows"],
        call.workspace,
        call.options.run_key,
        call.settings,
        events,
    )
    return training.holdout_report(call.workspace, run)


@command("training_rows stage_events", "tracking split training", "run_key")
def prepare_and_train(call: Call) -> DataFrame:
    """Split, preprocess and train, with each step reading the previous step's output files."""
    events = call.optional("stage_events")
    run_key = call.options.run_key
    return training.prepare_and_train(
        call["training_rows"], call.workspace, run_key, call.settings, events
    )


@command("training_rows", "tracking split training", "run_key")
def train_history(call: Call) -> DataFrame:
    """Run resumable training, checkpointing the model and its metrics after every epoch."""
    return training.train_with_history(
        call["training_rows"], call.workspace, call.options.run_key, call.settings
    )


@command("training_rows", "tracking split training", "run_key")
def search_layouts(call: Call) -> DataFrame:
    """Search hidden-layer architectures and save the model that performs best on the validation split."""
    return training.search_architectures(
        call["training_rows"], call.workspace, call.options.run_key, call.settings
    )


@command("training_rows batch_rows served_models", "tracking training", "released")
def challenge(call: Call) -> DataFrame:
    """Train a challenger with the earlier batches and compare it to the production model on the latest batch."""
    primary = load_primary_model(call.served())
    return training.train_challenger(
        call["training_rows"],
        call["batch_rows"],
        primary,
        call.workspace,
        call.settings,
    )


@command("training_rows batch_rows csv_lines", "tracking drift", "csv_folder bins")
def monitor(call: Call) -> DataFrame:
    """Check new or appended batches (or CSV files, if specified) for drift against the training data."""
    rule = call.settings.drift
    tracking_settings = call.settings.tracking
    version = call.version("training_rows")
    reference_df = call["training_rows"]
    if call.options.csv_folder or call.options.csv_lines:
        return FileMonitor(call.workspace, rule, tracking_settings).check(
            reference_df, call.lines(), call.options.bins, version
        )
    return monitoring.monitor_drift(
        reference_df,
        call["batch_rows"],
        call.workspace,
        rule,
        tracking_settings,
        version,
    )


@command("training_rows batch_rows")
def report_drift(call: Call) -> DataFrame:
    """Write a per-column drift report for each batch."""
    return monitoring.write_drift_report(
        call["training_rows"], call["batch_rows"], call.workspace
    )


@command("batch_rows")
def profile(call: Call) -> DataFrame:
    """Profile new batches and aggregate all stored profiles by day."""
    return monitoring.daily_profiles(call["batch_rows"], call.workspace)


@command("training_rows batch_rows stage_events", "tracking drift split training")
def retrain(call: Call) -> DataFrame:
    """Train a new canary if the latest batch has drifted."""
    version = call.version("training_rows")
    inputs = (call["training_rows"], call["batch_rows"])
    return monitoring.retrain_on_drift(
        *inputs, call.workspace, call.settings, call.optional("stage_events"), version
    )


@command("training_rows", "tracking drift split training", "run_key")
def drill(call: Call) -> DataFrame:
    """Simulate drift: train, check a deliberately shifted batch, and retrain if drift is detected."""
    return monitoring.simulate_drift(
        call["training_rows"], call.workspace, call.options.run_key, call.settings
    )


@command("batch_rows served_models", "tracking", "released")
def score(call: Call) -> DataFrame:
    """Score input batches with the production model."""
    return scoring.score_batches(
        call["batch_rows"], load_primary_model(call.served()), call.workspace
    )


@command("score_requests served_models", "tracking", "released")
def validate_requests(call: Call) -> DataFrame:
    """Assign a status code to each stored scoring request and save the rejected requests."""
    return scoring.validate_requests(
        call["score_requests"], load_primary_model(call.served()), call.workspace
    )


@command("prediction_log", "tracking", "run_key")
def evaluate(call: Call) -> DataFrame:
    """Evaluate every model version on its labelled predictions."""
    tracking_settings = call.settings.tracking
    return tracking.evaluate_versions(
        call["prediction_log"], call.workspace, call.options.run_key, tracking_settings
    )


@command("request_log", "tracking", "run_key")
def log_inference(call: Call) -> DataFrame:
    """Log an inference run for each successful request that does not have one yet."""
    tracking_settings = call.settings.tracking
    return tracking.log_inference_runs(
        call["request_log"], call.workspace, call.options.run_key, tracking_settings
    )


@command("runs", options="run_ids")
def compare_runs(call: Call) -> DataFrame:
    """Compare the parameters and metrics of two runs side by side."""
    return compare_two(call.runs(), *call.options.run_ids)


@command("runs stage_events")
def list_notifications(call: Call) -> DataFrame:
    """List the latest failures, drift alerts, training runs, canary results and releases, including the workspace's."""
    notifications_df = releases.list_notifications(
        call["runs"], call["stage_events"], call.workspace
    )
    return notifications_df.orderBy("ts", ascending=False)


@command("metric_samples")
def refresh_dashboard(call: Call) -> DataFrame:
    """Overwrite the dashboard panels with the last hour of metrics."""
    return dashboard.refresh_dashboard(call["metric_samples"], call.workspace)


@command("stage_events", options="run_key")
def merge_registry(call: Call) -> DataFrame:
    """Merge a batch of stage events into the model versions table."""
    return state_tables.merge_stage_events(
        call["stage_events"], call.workspace, call.options.run_key
    )


@command("traffic_changes deployments", options="run_key")
def set_traffic(call: Call) -> DataFrame:
    """Validate and apply canary traffic changes."""
    changes = call["traffic_changes"]
    return state_tables.configure_traffic(
        changes, call["deployments"], call.workspace, call.options.run_key
    )


@command("request_log deployments", "rollout", "run_key")
def roll_out(call: Call) -> DataFrame:
    """Advance the hourly rollouts through the canary traffic percentages."""
    rule = call.settings.rollout
    return releases.roll_out(
        call["request_log"],
        call["deployments"],
        call.workspace,
        call.options.run_key,
        rule,
    )


@command("deployments stage_events", "tracking", "run_key only effective_at")
def promote(call: Call) -> DataFrame:
    """Promote the latest canaries without evaluating them."""
    run_key = call.options.run_key
    effective_at = call.options.effective_at
    return releases.promote(
        call.fleet(),
        call["stage_events"],
        call.workspace,
        run_key,
        call.chosen_models(),
        effective_at,
    )


@command("deployments stage_events", "tracking", "run_key only effective_at")
def roll_back(call: Call) -> DataFrame:
    """Roll models back to their last known good version without evaluating them."""
    run_key = call.options.run_key
    effective_at = call.options.effective_at
    events = call.optional("stage_events")
    return releases.roll_back(
        call.fleet(),
        call.workspace,
        run_key,
        call.chosen_models(),
        effective_at,
        events,
    )


@command(
    "request_log stage_events runs deployments", "tracking promotion", "run_key apply"
)
def auto_promote(call: Call) -> DataFrame:
    """Evaluate every canary and, with --apply, promote those that pass."""
    inputs = (call["request_log"], call["stage_events"], call.runs(), call.fleet())
    rule = call.settings.promotion
    return releases.auto_promote(
        *inputs, call.workspace, call.options.run_key, rule, call.options.apply
    )


@command("request_log deployments stage_events", "tracking rollback", "run_key apply")
def auto_rollback(call: Call) -> DataFrame:
    """Evaluate every primary model and, with --apply, roll back those with high latency or error rates."""
    inputs = (call["request_log"], call.fleet(), call.workspace)
    events = call.optional("stage_events")
    run_key = call.options.run_key
    apply = call.options.apply
    return releases.auto_rollback(
        *inputs, run_key, call.settings.rollback, apply, events=events
    )


@command(" ".join(lifecycle.Platform.table_names()), "tracking", "hour")
def hourly(call: Call) -> DataFrame:
    """Run one hour's pipeline, from training to promotion and rollback, as far as the request log allows."""
    platform_tables = lifecycle.Platform(
        *(call[name] for name in lifecycle.Platform.table_names())
    )
    return lifecycle.run_hour(
        platform_tables, call.workspace, call.settings, call.options.hour
    )


@command(
    "score_requests served_models", "tracking routing", f"released {_STREAMING_OPTIONS}"
)
def serve(call: Call) -> DataFrame:
    """Serve streaming scoring requests, applying the workspace's traffic changes and releases."""
    served_models = None if call.options.released else call["served_models"]
    service = ScoringService(
        call.workspace, served_models, call.settings.routing, call.settings.tracking
    )
    return call.stream(service, "score_requests")


@command("request_log", options=_STREAMING_OPTIONS)
def ingest_requests(call: Call) -> DataFrame:
    """Ingest the request stream exactly once, storing late-arriving requests separately."""
    return call.stream(RequestIngest(call.workspace), "request_log")


@command("request_log", options=_STREAMING_OPTIONS)
def export_metrics(call: Call) -> DataFrame:
    """Maintain request counters and latency histograms from the request stream."""
    return call.stream(MetricsExport(call.workspace), "request_log")


@command("request_log", options=_STREAMING_OPTIONS)
def watch_rate(call: Call) -> DataFrame:
    """Publish live requests per second."""
    return call.stream(RequestRateMonitor(call.workspace), "request_log")


@command("request_log", "rollback", _STREAMING_OPTIONS)
def watch_rollback(call: Call) -> DataFrame:
    """Raise alerts while primary models breach the rollback thresholds."""
    return call.stream(
        RollbackAlerts(call.workspace, call.settings.rollback), "request_log"
    )


@command("training_rows batch_rows", "drift", _STREAMING_OPTIONS)
def watch_drift(call: Call) -> DataFrame:
    """Check each batch for drift as it arrives."""
    version = call.version("training_rows")
    reference_df = call["training_rows"]
    return call.stream(
        DriftMonitor(call.workspace, reference_df, call.settings.drift, version),
        "batch_rows",
    )


@command("metric_samples", options=_STREAMING_OPTIONS)
def watch_counters(call: Call) -> DataFrame:
    """Maintain cumulative request totals from the stream of scraped counters."""
    return call.stream(CounterTotals(call.workspace), "metric_samples")


@command("prediction_log", options=_STREAMING_OPTIONS)
def watch_accuracy(call: Call) -> DataFrame:
    """Maintain daily confusion matrices from the stream of labelled predictions."""
    return call.stream(LiveAccuracy(call.workspace), "prediction_log")
