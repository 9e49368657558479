"""Streaming model inference for scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.serving import OK, ROUTES, is_success
from modelkeel.jobs.releases import ReleaseHistory
from modelkeel.operators.requests import Release, serve_requests
from modelkeel.operators.routing import with_canary_percent
from modelkeel.session import cached, run_concurrently
from modelkeel.settings import RoutingSettings, Tracking
from modelkeel.sources.models import load_served_models
from modelkeel.sources.stored import HourlyLog
from modelkeel.sources.tables import SCHEMAS
from modelkeel.sources.workspace import Workspace
from modelkeel.streaming.base import StreamJob, deduplicate_across_batches


class ScoringService(StreamJob):
    """Process each request exactly once, writing a response or rejection and a request log entry.

    Models come from the ``served`` table if given, otherwise from the workspace's releases. Releases and
    the workspace's traffic changes are looked up for every micro-batch and applied as of each request's ``ts``.
    Replays never overwrite stored results, and the request log is derived from those results. It contains
    the columns required by the gates and telemetry operators.
    """

    name = "scoring"

    def __init__(
        self,
        workspace: Workspace,
        served: DataFrame | None = None,
        routing: RoutingSettings = RoutingSettings(),
        tracking: Tracking = Tracking(),
    ) -> None:
        super().__init__(workspace)
        self.routing = routing
        self.model_id = tracking.model_id
        self.traffic_changes = workspace.traffic_changes
        if served is None:
            self.releases = ReleaseHistory(workspace, self.model_id).releases
        else:
            models = load_served_models(
                served, ROUTES if routing.canary_enabled else ["primary"]
            )
            self.releases = lambda: [
                Release(route, model) for route, model in models.items()
            ]
        self.responses = HourlyLog(
            self.folder / "responses",
            "request_id bigint, ts timestamp, canary_percent int, route string, served_version bigint, "
            "predictions array<double>, latency_ms double",
        )
        rejection_schema = (
            f"{SCHEMAS['score_requests']}, status string, n_instances int"
        )
        self.rejected = HourlyLog(self.folder / "rejected", rejection_schema)
        self.request_log = HourlyLog(
            self.folder / "request_log",
            f"{SCHEMAS['request_log']}, served_version bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Fail fast on a missing model, before the stream starts.
        self.releases()
        return stream.withColumn("model_id", F.lit(self.model_id).cast("bigint"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = self._with_percent(
            deduplicate_across_batches(batch, batch_id, self.request_log, "request_id")
        )
        with cached(
            serve_requests(requests, self.releases(), F.col("canary_percent"))
        ) as results:
            responses, rejected = run_concurrently(
                batch.sparkSession,
                lambda: self.responses.write(results.filter(is_success()), batch_id),
                lambda: self.rejected.write(results.filter(~is_success()), batch_id),
            )
        accepted = responses.withColumns(
            {"status": F.lit(OK), "n_instances": F.size("predictions")}
        )
        log_cols = {
            "logged_at": F.now(),
            "model_id": F.lit(self.model_id),
            "batch_size": F.col("n_instances"),
        }
        self.request_log.write(
            accepted.unionByName(rejected, allowMissingColumns=True).withColumns(
                log_cols
            ),
            batch_id,
        )

    def _with_percent(self, requests: DataFrame) -> DataFrame:
        default_percent = (
            self.routing.canary_percent if self.routing.canary_enabled else 0
        )
        if self.routing.canary_enabled and self.traffic_changes.location.exists():
            changes = self.traffic_changes.read().filter(
                F.col("model_id") == self.model_id
            )
            return with_canary_percent(
                requests, changes, default=default_percent, distinct=False
            )
        return requests.withColumn("canary_percent", F.lit(default_percent))

    def result(self) -> DataFrame:
        """Return one row per scored instance."""
        instances = self.responses.read().select(
            "*", F.posexplode("predictions").alias("instance_no", "probability")
        )
        routing_cols = ("canary_percent", "route", "served_version")
        return instances.select(
            "request_id", "instance_no", *routing_cols, "probability", "latency_ms"
        )
