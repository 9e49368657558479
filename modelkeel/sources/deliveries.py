"""Track which input batches a job has processed. A batch is identified by its ``batch_ts``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.functions.clock import EPOCH, MICROSECOND
from modelkeel.session import create_local_df
from modelkeel.sources.stored import VersionedTable


def batch_id() -> Column:
    """Return the batch ID: ``batch_ts`` in epoch microseconds, which is independent of the time zone."""
    return F.unix_micros("batch_ts")


def batch_partition_spec() -> tuple[str, Column]:
    """Return the partition column name and expression for tables partitioned by batch."""
    return "batch_id", batch_id()


def count_rows_by_batch(df: DataFrame) -> dict[int, int]:
    """Return row counts by batch ID. Only one row per batch is collected, regardless of batch size."""
    return dict(df.groupBy(batch_id()).count().collect())


def find_new_or_grown_batches(
    row_counts: Mapping[int, int], results: VersionedTable
) -> dict[int, int]:
    """Return the row counts of batches that have no stored results or more rows than their stored ``n_rows``.

    A batch can arrive as multiple files, so its result becomes stale when more of them arrive.
    """
    stored_df = results.read(lambda batch: int(batch) in row_counts)
    stored_counts = (
        {}
        if results.is_empty()
        else dict(stored_df.select(batch_id(), "n_rows").distinct().collect())
    )
    if incomplete_batches := [
        batch for batch, n_rows in stored_counts.items() if row_counts[batch] < n_rows
    ]:
        batch_ts = (EPOCH + min(incomplete_batches) * MICROSECOND).isoformat()
        raise InputError(
            f"The batch of {batch_ts} has fewer rows than before; give all its parts, or none."
        )
    return {
        batch: n_rows
        for batch, n_rows in row_counts.items()
        if n_rows > stored_counts.get(batch, 0)
    }


def with_batch_sizes(df: DataFrame, row_counts: Mapping[int, int]) -> DataFrame:
    """Join each batch's row count onto ``df`` as ``n_rows``."""
    records = (
        {"batch_ts": EPOCH + batch * MICROSECOND, "n_rows": n_rows}
        for batch, n_rows in row_counts.items()
    )
    return df.join(
        create_local_df(df.sparkSession, records, "batch_ts timestamp, n_rows bigint"),
        "batch_ts",
    )


def build_batch_filter(batch_ids: Iterable[int]) -> Column:
    """Build a predicate for the given batches that can be pushed down to the scan."""
    timestamps_sql = ", ".join(
        f"timestamp_micros({batch})" for batch in sorted(batch_ids)
    )
    return F.expr(f"batch_ts IN ({timestamps_sql})")


def build_load_name(batches: Iterable[tuple]) -> str:
    """Build a deterministic load name by hashing the batches and their row counts."""
    return "batches-" + hashlib.sha256(repr(sorted(batches)).encode()).hexdigest()[:16]
