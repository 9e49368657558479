"""Incrementally load batches into the feature store."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.clock import EPOCH, MICROSECOND, utc_date
from modelkeel.operators.feature_store import (
    FeatureView,
    get_rejected_records,
    get_latest_records,
)
from modelkeel.session import create_local_df
from modelkeel.settings import FeatureStoreSettings
from modelkeel.sources.deliveries import (
    batch_id,
    batch_partition_spec,
    build_batch_filter,
    build_load_name,
)
from modelkeel.sources.folders import Location
from modelkeel.sources.stored import AppendLog, VersionedTable, hash_partition_spec
from modelkeel.sources.tables import feature_fields
from modelkeel.sources.workspace import Workspace


class FeatureTable:
    """A table of the latest record per key, with a quarantine table and a log of merged batches.

    Deduplication depends only on the records themselves, so batches may be merged in any order, in parts,
    or more than once. A batch's fingerprint is its ID, its row count and a checksum of its record IDs.
    """

    def __init__(
        self,
        folder: Location,
        view: FeatureView,
        keys: Sequence[str],
        partition_spec: tuple[str, Column],
    ) -> None:
        self.view, self.keys = view, keys
        self.records = VersionedTable(folder / "records", view.schema, partition_spec)
        self.merged = AppendLog(
            folder / "merged_batches",
            "batch_ts timestamp, n_rows bigint, checksum bigint",
        )
        self.quarantine = VersionedTable(
            folder / "quarantine",
            "record_id bigint, batch_ts timestamp, row_id bigint, event_ts timestamp, "
            f"{feature_fields('double', view.features)}, target bigint, reason string",
            batch_partition_spec(),
        )

    def load(self, rows: DataFrame, batches_per_merge: int) -> None:
        """Merge the batches in ``rows`` whose fingerprints are not yet in the merge log, oldest first."""
        self.view.check(rows)
        incoming_batches = rows.groupBy(batch_id()).agg(
            F.count("*"), F.bit_xor(F.xxhash64("record_id"))
        )
        merged_batches = self.merged.read().withColumn("batch_ts", batch_id())
        pending = sorted(
            map(tuple, incoming_batches.subtract(merged_batches).collect())
        )
        if not pending:
            return
        rejected_records = get_rejected_records(
            rows.filter(build_batch_filter(batch_key for batch_key, *_ in pending))
        )
        self.quarantine.upsert(
            rejected_records, ["record_id"], build_load_name(pending)
        )
        for fingerprints in batched(pending, batches_per_merge):
            self._merge(rows, fingerprints)

    def _merge(
        self, rows: DataFrame, fingerprints: Sequence[tuple[int, int, int]]
    ) -> None:
        records = self.view.records(
            rows.filter(build_batch_filter(batch_key for batch_key, *_ in fingerprints))
        )
        load_name = build_load_name(fingerprints)
        self.records.merge(
            records,
            lambda existing, new: get_latest_records(
                existing.unionByName(new), self.keys
            ),
            load_name,
        )
        log_entries = (
            {
                "batch_ts": EPOCH + batch_key * MICROSECOND,
                "n_rows": n_rows,
                "checksum": checksum,
            }
            for batch_key, n_rows, checksum in fingerprints
        )
        self.merged.append(
            create_local_df(
                rows.sparkSession, log_entries, self.merged.schema
            ).coalesce(1),
            load_name,
        )


def serving_table(
    workspace: Workspace,
    view: FeatureView = FeatureView(),
    settings: FeatureStoreSettings = FeatureStoreSettings(),
) -> FeatureTable:
    """Return the table of each entity's latest record, hash-bucketed by entity; merges rewrite only affected buckets."""
    return FeatureTable(
        workspace / "features/serving",
        view,
        ["row_id"],
        hash_partition_spec("row_id", settings.buckets),
    )


def history_table(
    workspace: Workspace, view: FeatureView = FeatureView()
) -> FeatureTable:
    """Return the table keyed by entity and event time, partitioned by date; merges rewrite only affected dates."""
    partition_spec = ("event_date", utc_date("event_ts"))
    return FeatureTable(
        workspace / "features/history", view, ["row_id", "event_ts"], partition_spec
    )


def materialize_features(
    rows: DataFrame,
    workspace: Workspace,
    view: FeatureView = FeatureView(),
    settings: FeatureStoreSettings = FeatureStoreSettings(),
) -> DataFrame:
    """Update and return the serving table. Expired rows are retained; use ``expires_at`` to identify them."""
    table = serving_table(workspace, view, settings)
    table.load(rows, settings.batches_per_merge)
    expires_at = view.expires_at().alias("expires_at")
    return table.records.read().select(
        "row_id", "record_id", "event_ts", expires_at, *view.features, "target"
    )


def load_offline_store(
    rows: DataFrame,
    workspace: Workspace,
    view: FeatureView = FeatureView(),
    settings: FeatureStoreSettings = FeatureStoreSettings(),
) -> DataFrame:
    """Merge new batches, including late-arriving records and corrections, into the history table and return it."""
    table = history_table(workspace, view)
    table.load(rows, settings.batches_per_merge)
    event_date = utc_date("event_ts").alias("event_date")
    return table.records.read().select(
        "row_id", "event_ts", event_date, "record_id", *view.features, "target"
    )
