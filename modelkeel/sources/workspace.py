"""The root output directory and the tables shared between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelkeel.session import new_scratch_path
from modelkeel.sources.folders import Location
from modelkeel.sources.models import ModelExportStore
from modelkeel.sources.stored import AppendLog, VersionedTable
from modelkeel.sources.tables import SCHEMAS


class Workspace(Location):
    """The root directory for all job output. It must be accessible from every executor.

    Telemetry, registry and release data cover all models. Examples and batches have no model ID,
    so a workspace holds the datasets, features and drift checks of a single model.
    """

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Workspace:
        """Return a new, empty workspace in the session's shared directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    @property
    def job_runs(self) -> AppendLog:
        """Runs that are logged once, when they end, such as training runs and failed runs."""
        return AppendLog(self / "runs/jobs", SCHEMAS["runs"])

    @property
    def revised_runs(self) -> VersionedTable:
        """Mutable run records: checks on batches that may receive more data, and in-progress training runs."""
        return VersionedTable(self / "runs/revised", SCHEMAS["runs"])

    @property
    def epoch_metrics(self) -> AppendLog:
        """Per-epoch training metrics."""
        return AppendLog(
            self / "runs/epochs",
            "run_id string, epoch int, metric string, value double",
        )

    def training_and_drift_runs(self) -> DataFrame:
        """Return the runs used by gates and notifications."""
        return self.job_runs.read().unionByName(self.revised_runs.read())

    @property
    def inference_runs(self) -> AppendLog:
        """One run per served request, stored separately because of the much higher volume."""
        return AppendLog(self / "runs/inference", SCHEMAS["runs"])

    @property
    def evaluation_runs(self) -> VersionedTable:
        """One run per model version, overwritten as more labels arrive."""
        return VersionedTable(self / "runs/evaluation", SCHEMAS["runs"])

    def run_log(self) -> DataFrame:
        """Return the union of all run tables."""
        other_runs = self.inference_runs.read().unionByName(self.evaluation_runs.read())
        return self.training_and_drift_runs().unionByName(other_runs)

    @property
    def stage_log(self) -> AppendLog:
        """Model registry events emitted by jobs."""
        return AppendLog(self / "stage_log", SCHEMAS["stage_events"])

    @property
    def gauges(self) -> VersionedTable:
        """Gauge samples published by jobs."""
        return VersionedTable(self / "gauges", SCHEMAS["metric_samples"])

    @property
    def deployments(self) -> VersionedTable:
        """The latest serving state of each model promoted or rolled back in this workspace."""
        return VersionedTable(self / "deployments", SCHEMAS["deployments"])

    @property
    def traffic_changes(self) -> AppendLog:
        """Every attempt to set a canary's traffic percentage, successful or not."""
        return AppendLog(self / "traffic/changes", SCHEMAS["traffic_changes"])

    def reference_index(self, version: str) -> Location:
        """Return the location of the drift check index for a version of the reference data."""
        return self / "drift/reference" / version

    def canaries(self, model_id: int) -> ModelExportStore:
        """Return the export store for a model's canary versions."""
        return ModelExportStore(self / "models" / model_id / "canary")
