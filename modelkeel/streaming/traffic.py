"""Streaming jobs that consume the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    hour_partition_key,
    seconds_between,
)
from modelkeel.functions.serving import label_or_none
from modelkeel.operators import gates
from modelkeel.operators.telemetry import (
    SCRAPE_INTERVAL,
    is_late,
    build_metric_series,
    compute_sliding_sums,
)
from modelkeel.session import cached
from modelkeel.settings import RollbackRule
from modelkeel.sources.stored import HourlyLog, VersionedTable
from modelkeel.sources.tables import SCHEMAS
from modelkeel.sources.workspace import Workspace
from modelkeel.streaming.base import StreamJob, deduplicate_across_batches

_COUNTED_REQUESTS_SCHEMA = "request_id bigint, ts timestamp"


class RequestIngest(StreamJob):
    """Ingest each request exactly once, routing late arrivals to a separate table."""

    name = "request_ingest"

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.clean = HourlyLog(self.folder / "clean", SCHEMAS["request_log"])
        self.late = HourlyLog(self.folder / "late", SCHEMAS["request_log"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        for table, condition in ((self.clean, ~is_late()), (self.late, is_late())):
            table.write(
                deduplicate_across_batches(
                    batch.filter(condition), batch_id, table, "request_id"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        """Return the clean and late row counts and the maximum delay per hour and model."""
        clean, late = self.clean.read(), self.late.read()
        requests = clean.withColumn("late", F.lit(False)).unionByName(
            late.withColumn("late", F.lit(True))
        )
        return requests.groupBy(
            floor_time("ts", HOUR).alias("hour_start"), "model_id"
        ).agg(
            F.count_if(~F.col("late")).alias("n_clean"),
            F.count_if("late").alias("n_late"),
            F.max(seconds_between("ts", "logged_at")).alias("max_delay_seconds"),
        )


class MetricsExport(StreamJob):
    """Maintain the service's request counters and cumulative latency histograms, including late requests."""

    name = "metrics_export"
    _SERIES = ("model_id", "route", "metric", "label")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.counted = HourlyLog(self.folder / "counted", _COUNTED_REQUESTS_SCHEMA)
        schema = "model_id bigint, route string, metric string, label string, sample_value double"
        self.series = VersionedTable(self.folder / "series", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "request_id", "ts", "model_id", "route", "status", "latency_ms"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = deduplicate_across_batches(
            batch, batch_id, self.counted, "request_id"
        )
        self.series.accumulate(build_metric_series(requests), self._SERIES, batch_id)
        self.counted.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the current value of each metric series."""
        return self.series.read()


class RequestRateMonitor(StreamJob):
    """Publish requests per second over a one-minute sliding window. Late requests are counted as dropped.

    A window is written on its first request and updated incrementally, so there is no wait for windows
    to close and log files may arrive in any order.
    """

    name = "request_rate"
    _KEYS = ("model_id", "route", "status")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.windows = VersionedTable(
            self.folder / "windows",
            "window_start timestamp, model_id bigint, route string, status string, n_requests bigint",
            ("hour", hour_partition_key("window_start")),
        )
        self.counted = HourlyLog(self.folder / "counted", _COUNTED_REQUESTS_SCHEMA)
        self.dropped = VersionedTable(
            self.folder / "dropped", "model_id bigint, n_requests bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "request_id",
            "ts",
            "model_id",
            label_or_none("route"),
            "status",
            is_late().alias("late"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = deduplicate_across_batches(
            batch, batch_id, self.counted, "request_id"
        )
        by_pane = requests.groupBy(
            floor_time("ts", SCRAPE_INTERVAL).alias("pane"), *self._KEYS, "late"
        )
        with cached(by_pane.agg(F.count("*").alias("n_requests"))) as panes:
            if n_panes := panes.count():
                on_time_panes = panes.filter(~F.col("late")).drop("late")
                deltas = compute_sliding_sums(
                    on_time_panes, self._KEYS, MINUTE, SCRAPE_INTERVAL, n_panes
                )
                self.windows.accumulate(deltas, ["window_start", *self._KEYS], batch_id)
                self.dropped.accumulate(
                    panes.filter("late").select("model_id", "n_requests"),
                    ["model_id"],
                    batch_id,
                )
                self.counted.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return each non-empty window with its request rate."""
        return self.windows.read().withColumn(
            "rps", F.col("n_requests") / MINUTE.total_seconds()
        )


class RollbackAlerts(StreamJob):
    """Maintain one alert per sequence of consecutive windows that violate the rollback rule.

    An alert fires as soon as a window violates the rule. Later requests can extend it, merge it with the
    next alert or retract it, so alerts affected by updated windows are recomputed; older ones are unchanged.
    """

    name = "rollback_alerts"

    def __init__(
        self, workspace: Workspace, rule: RollbackRule = RollbackRule()
    ) -> None:
        super().__init__(workspace)
        self.rule = rule
        self.counted = HourlyLog(self.folder / "counted", _COUNTED_REQUESTS_SCHEMA)
        count_fields = ", ".join(f"{name} bigint" for name in gates.COUNT_COLUMNS)
        self.windows = VersionedTable(
            self.folder / "windows",
            f"window_start timestamp, model_id bigint, {count_fields}",
            ("hour", hour_partition_key("window_start")),
        )
        self.alerts = VersionedTable(
            self.folder / "alerts",
            "model_id bigint, alert_start timestamp, alert_end timestamp, "
            "n_windows bigint, n_error_bad bigint, n_latency_bad bigint",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return gates.select_gate_inputs(stream.filter(~is_late()), "ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        requests = deduplicate_across_batches(
            batch, batch_id, self.counted, "request_id"
        ).select("*", gates.window_start())
        with cached(
            gates.count_by_route(requests, ["window_start", "model_id"])
        ) as deltas:
            if deltas.count():
                self.windows.accumulate(deltas, ["window_start", "model_id"], batch_id)
                affected_models = deltas.groupBy("model_id").agg(
                    F.min("window_start").alias("changed_from")
                )
                self._revise_alerts(affected_models, batch_id)
                self.counted.write(batch, batch_id)

    def _revise_alerts(self, affected_models: DataFrame, batch_id: int) -> None:
        affected_alert_start = F.when(
            F.col("alert_end") >= F.col("changed_from"), F.col("alert_start")
        )
        recompute_from = F.min(F.least("changed_from", affected_alert_start)).alias(
            "since"
        )
        cutoffs = (
            affected_models.join(self.alerts.read(), "model_id", "left")
            .groupBy("model_id")
            .agg(recompute_from)
        )
        first_hour = cutoffs.agg(hour_partition_key(F.min("since"))).first()[0]
        windows = self.windows.read(lambda hour: int(hour) >= first_hour).join(
            cutoffs, "model_id"
        )
        checks = gates.judge_rollback(
            gates.measure(windows.filter(F.col("window_start") >= F.col("since"))),
            self.rule,
        )

        def merge_alerts(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
            is_unaffected = F.col("since").isNull() | (
                F.col("alert_start") < F.col("since")
            )
            return (
                existing.join(cutoffs, "model_id", "left")
                .filter(is_unaffected)
                .drop("since")
                .unionByName(recomputed)
            )

        self.alerts.merge(gates.merge_alert_windows(checks), merge_alerts, batch_id)

    def result(self) -> DataFrame:
        """Return all alerts, including ongoing ones."""
        return self.alerts.read()
