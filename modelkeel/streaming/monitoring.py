"""Streaming jobs that monitor delivered batches, labelled predictions and scraped counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.clock import HOUR, hour_partition_key, shift_time, utc_date
from modelkeel.functions.serving import label_or_none
from modelkeel.operators import scraped
from modelkeel.operators.drift import DriftCheck, with_drift_flag
from modelkeel.operators.evaluation import compute_confusion_matrix
from modelkeel.operators.features import feature_columns
from modelkeel.operators.ordered import Ordering
from modelkeel.session import cached, materialize
from modelkeel.settings import DriftRule
from modelkeel.sources.deliveries import (
    count_rows_by_batch,
    batch_partition_spec,
    build_batch_filter,
)
from modelkeel.sources.stored import HourlyLog, VersionedTable, hash_partition_spec
from modelkeel.sources.tables import SCHEMAS, feature_fields
from modelkeel.sources.workspace import Workspace
from modelkeel.streaming.base import StreamJob, deduplicate_across_batches


class DriftMonitor(StreamJob):
    """Check each incoming batch for drift against reference data that is read only at startup.

    A batch may span many files, so its records are stored and it is fully re-evaluated when more arrive.
    If ``reference_version`` is set, only the first run with that version reads the reference data.
    """

    name = "drift"

    def __init__(
        self,
        workspace: Workspace,
        reference: DataFrame,
        rule: DriftRule = DriftRule(),
        reference_version: str | None = None,
    ) -> None:
        super().__init__(workspace)
        self.features = feature_columns(reference)
        self.rule = rule
        index_dir = (
            workspace.reference_index(reference_version) if reference_version else None
        )
        self.check = DriftCheck(reference, self.features, rule.psi_bins).indexed(
            index_dir
        )
        record_schema = (
            f"record_id bigint, ts timestamp, {feature_fields('double', self.features)}"
        )
        self.records = HourlyLog(self.folder / "records", record_schema)
        score_schema = "batch_ts timestamp, feature string, ks double, psi double, drift_detected boolean"
        self.scores = VersionedTable(
            self.folder / "scores", score_schema, batch_partition_spec()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("record_id", F.col("batch_ts").alias("ts"), *self.features)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.scores.has(batch_id):
            return
        new = self.records.write(
            deduplicate_across_batches(batch, batch_id, self.records, "record_id"),
            batch_id,
        )
        if updated_batches := count_rows_by_batch(
            new.withColumnRenamed("ts", "batch_ts")
        ):
            all_records = new.unionByName(
                self.records.earlier_rows(new, batch_id)
            ).withColumnRenamed("ts", "batch_ts")
            scores = with_drift_flag(
                self.check.scores(
                    all_records.filter(build_batch_filter(updated_batches))
                ),
                self.rule,
            )
            self.scores.upsert(materialize(scores), ["batch_ts"], batch_id)

    def result(self) -> DataFrame:
        """Return KS and PSI per evaluated batch and feature, with the batch-level drift flag."""
        return self.scores.read()


class LiveAccuracy(StreamJob):
    """Maintain a daily confusion matrix per model and route. Late predictions are always included."""

    name = "accuracy"
    _KEYS = ("model_id", "route", "score_date")

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        self.counted = HourlyLog(
            self.folder / "counted", "prediction_id bigint, ts timestamp"
        )
        self.matrices = VersionedTable(
            self.folder / "matrices",
            "model_id bigint, route string, score_date date, "
            "tp bigint, fp bigint, fn bigint, tn bigint, n_skipped bigint",
            ("date", F.col("score_date")),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "prediction_id", "ts", "model_id", "route", "probability", "target"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_across_batches(
            batch, batch_id, self.counted, "prediction_id"
        )
        predictions = deduplicated.withColumn("score_date", utc_date("ts"))
        with cached(compute_confusion_matrix(predictions, self._KEYS)) as deltas:
            self.matrices.accumulate(deltas, self._KEYS, batch_id)
        self.counted.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the confusion matrices with an ``accuracy`` column."""
        n_correct = F.col("tp") + F.col("tn")
        n_incorrect = F.col("fp") + F.col("fn")
        return self.matrices.read().withColumn(
            "accuracy", F.try_divide(n_correct, n_correct + n_incorrect)
        )


class CounterTotals(StreamJob):
    """Maintain request totals per replica, handling counter resets and out-of-order samples.

    A late sample changes the deltas before and after it, so raw samples are stored along with hourly
    summaries. Totals are computed from a few segments per series: one per recent hour, plus a compacted
    segment for all earlier hours. A replica's older hours are reread only when a sample falls in that segment.
    """

    name = "counter_totals"
    _REPLICA = ("model_id", "replica")
    _RECENT = 3 * HOUR
    _BUCKETS = 8

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        total_fields = "n_samples bigint, total_increase double, n_resets bigint, last_ts timestamp"
        key_fields = "model_id bigint, replica string, route string, status string"
        segment_schema = (
            f"{key_fields}, metric string, stage string, le double, sample_hour bigint, "
            f"first_value double, last_value double, {total_fields}"
        )
        partition_spec = hash_partition_spec("replica", self._BUCKETS)
        self.samples = HourlyLog(self.folder / "samples", SCHEMAS["metric_samples"])
        self.hours = VersionedTable(
            self.folder / "hours", segment_schema, ("hour", F.col("sample_hour"))
        )
        self.stretches = VersionedTable(
            self.folder / "stretches", segment_schema, partition_spec
        )
        self.totals = VersionedTable(
            self.folder / "totals", f"{key_fields}, {total_fields}", partition_spec
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return scraped.filter_request_counters(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        keys = list(self._REPLICA)
        new_samples = self.samples.write(batch, batch_id)
        # Materializing gives Spark the size of the replica list, so it is broadcast if and only if it is small.
        replicas = materialize(
            new_samples.groupBy(*keys).agg(
                hour_partition_key(F.min("ts")).alias("changed_from")
            )
        )
        if replicas.isEmpty():
            return
        existing_samples = self.samples.earlier_rows(new_samples, batch_id).join(
            replicas, keys, "left_semi"
        )
        updated_hours = materialize(
            self._summarise_hours(new_samples.unionByName(existing_samples))
        )
        self.hours.upsert(updated_hours, [*keys, "sample_hour"], batch_id)
        segments = materialize(
            self._fold_old_hours(self._with_unchanged(updated_hours, replicas))
        )
        self.stretches.upsert(segments, keys, batch_id)
        self.totals.upsert(self._total(segments), keys, batch_id)

    @staticmethod
    def _summarise_hours(samples: DataFrame) -> DataFrame:
        keyed_samples = samples.withColumns(
            {"last_ts": F.col("ts"), "sample_hour": hour_partition_key("ts")}
        )
        ordering = Ordering.balanced(
            keyed_samples, [*scraped.SERIES, "sample_hour"], ["last_ts"]
        )
        segments = scraped.as_segments(samples).withColumn(
            "sample_hour", hour_partition_key("last_ts")
        )
        return scraped.merge_segments(segments, ordering)

    def _with_unchanged(
        self, updated_hours: DataFrame, replicas: DataFrame
    ) -> DataFrame:
        """Combine the updated hours with stored segments to cover the full history of ``replicas``."""
        if self.stretches.is_empty():
            return updated_hours
        keys = list(self._REPLICA)
        existing = self.stretches.read_near(replicas).join(replicas, keys)
        unchanged = existing.drop("changed_from").join(
            updated_hours, [*keys, "sample_hour"], "left_anti"
        )
        is_stale = F.isnull("sample_hour") & (
            hour_partition_key("last_ts") >= F.col("changed_from")
        )
        segments = updated_hours.unionByName(unchanged)
        stale_replicas = existing.filter(is_stale).select(*keys)
        if stale_replicas.isEmpty():
            return segments
        reloaded_hours = self.hours.read().join(stale_replicas, keys, "left_semi")
        return segments.join(stale_replicas, keys, "left_anti").unionByName(
            reloaded_hours
        )

    def _fold_old_hours(self, segments: DataFrame) -> DataFrame:
        """Compact all but the recent hours of each series into one segment with a null ``sample_hour``."""
        latest_ts = F.max("last_ts").over(Window.partitionBy(*scraped.SERIES))
        recent_hour = F.when(
            shift_time("last_ts", self._RECENT) >= latest_ts, F.col("sample_hour")
        )
        ordering = Ordering([*scraped.SERIES, "sample_hour"], ("last_ts",))
        return scraped.merge_segments(
            segments.withColumn("sample_hour", recent_hour), ordering
        )

    def _total(self, segments: DataFrame) -> DataFrame:
        series = scraped.merge_segments(
            segments, Ordering(scraped.SERIES, ("last_ts",))
        )
        sums = [
            F.sum(name).alias(name)
            for name in ("n_samples", "total_increase", "n_resets")
        ]
        labels = [label_or_none("route"), label_or_none("status")]
        return series.groupBy(*self._REPLICA, *labels).agg(
            *sums, F.max("last_ts").alias("last_ts")
        )

    def result(self) -> DataFrame:
        """Return the totals per replica, route and status."""
        return self.totals.read()
