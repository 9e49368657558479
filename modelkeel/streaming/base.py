"""Base class and deduplication logic shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.session import temporary_steps
from modelkeel.sources.stored import HourlyLog
from modelkeel.sources.workspace import Workspace

MAX_BROADCAST_IDS = 2_000_000


class StreamJob(ABC):
    """A streaming job that writes to tables under its own workspace directory.

    Spark's checkpoint replays an unfinished micro-batch with the same batch ID, and every write is
    keyed by that ID. Together these provide exactly-once semantics.
    """

    name: str

    def __init__(self, workspace: Workspace) -> None:
        self.folder = workspace / "streams" / self.name

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level filters and projections to the input stream."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def run(self, stream: DataFrame, every: str | None = None) -> DataFrame:
        """Process available data and return the result, or keep running at interval ``every``, e.g. "1 minute"."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with temporary_steps(self.folder.spark):
                self.process(batch, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


def deduplicate_across_batches(
    batch: DataFrame, batch_id: int, log: HourlyLog, id_column: str
) -> DataFrame:
    """Return the distinct rows of ``batch`` whose IDs no earlier micro-batch has written to ``log``.

    This catches arbitrarily late duplicates, whereas a watermark would have to evict IDs or keep
    unbounded state. A duplicate has the same ``ts`` as its original, so only the batch's time range is searched.
    """
    if log.is_empty():
        return batch.distinct()
    n_rows, *bounds = batch.agg(
        F.count("*"), F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
    ).first()
    in_time_range = F.col("ts").between(
        *(F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in bounds)
    )
    seen_ids = log.earlier_rows(batch, batch_id).filter(in_time_range).select(id_column)
    if n_rows <= MAX_BROADCAST_IDS:
        # A live micro-batch is far smaller than its hourly partitions; broadcast its IDs to avoid shuffling the log.
        seen_ids = seen_ids.join(
            F.broadcast(batch.select(id_column)), id_column, "left_semi"
        )
    return batch.distinct().join(seen_ids.distinct(), id_column, "left_anti")
