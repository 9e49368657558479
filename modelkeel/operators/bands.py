"""Binned value counts for each feature of a wide table.

With thousands of bins per feature, a search and a hash table lookup per value cost far more than the scan itself.
Instead, each task sorts a bounded block of rows column by column and computes run lengths, which Spark then sums.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelkeel.functions.numeric import quoted
from modelkeel.operators.ordered import Ordering

# Approximate size in bytes of each block of rows that a task sorts.
BLOCK_BYTES = 32 * 2**20


@dataclass(frozen=True)
class FeatureBins:
    """Binned ``features`` of ``rows``, grouped by ``batch``. A value's bin (``band``) counts the ``cuts`` below it."""

    rows: DataFrame
    batch: str
    features: Sequence[str]
    cuts: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, rows: DataFrame, batch: str, features: Sequence[str], ordering: Ordering
    ) -> FeatureBins:
        """Build bins from the cut points of an ordering by ``feature_no`` and ``value``."""
        cuts = (
            {row.feature_no: row["_cuts"] for row in ordering.cut_points.collect()}
            if ordering.is_cut
            else {}
        )
        return cls(
            rows,
            batch,
            features,
            [np.array(cuts.get(feature_no, [])) for feature_no in range(len(features))],
        )

    def sizes(self) -> DataFrame:
        """Count finite values as ``n`` per batch, ``feature_no`` and ``band``. Bin 0 is included even if empty."""
        cuts = self.cuts

        def count_bins(
            feature_no: int, groups: np.ndarray, values: np.ndarray, bits: np.ndarray
        ) -> Iterator[tuple]:
            bins = np.searchsorted(cuts[feature_no], values).astype(np.int32)
            starts, lengths = _find_run_bounds(groups, bins)
            yield groups[starts], {"band": bins[starts], "n": lengths}
            yield np.arange(len(bits)), {
                "band": np.zeros(len(bits), np.int32),
                "n": np.zeros(len(bits), np.int64),
            }

        return self._added_up(count_bins, "band int")

    def frequencies(self, bins_df: DataFrame) -> DataFrame:
        """Break ``sizes`` down by ``value`` for at least the bins that ``bins_df`` lists for each batch.

        Rows with a null batch are counted in every listed bin.
        """
        cuts = self.cuts
        masks = [np.zeros(len(points) + 1, np.int64) for points in self.cuts]
        # Hash each bin's batches into one 64-bit mask. This bounds the filter's size but allows false positives.
        for feature_no, band, mask in (
            bins_df.groupBy("feature_no", "band")
            .agg(F.bit_or(F.expr(self._bit)))
            .collect()
        ):
            masks[feature_no][band] = mask

        def count_values(
            feature_no: int, groups: np.ndarray, values: np.ndarray, bits: np.ndarray
        ) -> Iterator[tuple]:
            starts, lengths = _find_run_bounds(groups, values)
            groups, values = groups[starts], values[starts]
            bins = np.searchsorted(cuts[feature_no], values).astype(np.int32)
            selected = np.flatnonzero(masks[feature_no][bins] & bits[groups])
            yield groups[selected], {
                "band": bins[selected],
                "value": values[selected],
                "n": lengths[selected],
            }

        return self._added_up(count_values, "band int, value double")

    @property
    def _bit(self) -> str:
        return f"nvl2({quoted(self.batch)}, shiftleft(1L, hash({quoted(self.batch)})), -1L)"

    def _added_up(
        self, count: Callable[..., Iterator[tuple]], fields_ddl: str
    ) -> DataFrame:
        """Apply ``count`` to each block's finite values, sorted by batch and value, and sum ``n`` across blocks."""
        batch = self.batch

        def count_blocks(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _coalesce_batches(record_batches):
                batch_keys, bits, *columns = block.columns
                codes = _encode_group_keys(batch_keys)
                order = np.argsort(codes, kind="stable")
                starts, lengths = _find_run_bounds(codes[order])
                groups = np.repeat(np.arange(len(starts)), lengths)
                batch_keys = batch_keys.take(order[starts]).combine_chunks()
                bits = bits.to_numpy()[order[starts]]
                for feature_no, column in enumerate(columns):
                    values = column.to_numpy()[order]
                    for start, end in pairwise([*starts, None]):
                        values[start:end].sort()
                    finite_mask = np.isfinite(values)
                    for group_ids, counts in count(
                        feature_no, groups[finite_mask], values[finite_mask], bits
                    ):
                        feature_nos = np.full(len(group_ids), feature_no, np.int32)
                        yield pa.record_batch(
                            {
                                "feature_no": feature_nos,
                                **counts,
                                batch: batch_keys.take(group_ids),
                            }
                        )

        schema = StructType.fromDDL(f"feature_no int, {fields_ddl}, n bigint").add(
            batch, self.rows.schema[batch].dataType
        )
        casts = (f"double({quoted(name)}) AS {quoted(name)}" for name in self.features)
        counts_df = self.rows.selectExpr(
            quoted(batch), f"{self._bit} AS _bit", *casts
        ).mapInArrow(count_blocks, schema)
        return counts_df.groupBy(*(name for name in schema.names if name != "n")).agg(
            F.sum("n").alias("n")
        )


def _coalesce_batches(record_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for record_batch in record_batches:
        buffer.append(record_batch)
        n_bytes += record_batch.nbytes
        if n_bytes >= BLOCK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _encode_group_keys(names: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode group keys as integers.

    Arrow cannot compare nested keys, so those get a unique code per row and Spark groups them later.
    """
    if pa.types.is_nested(names.type):
        return np.arange(len(names))
    return names.combine_chunks().dictionary_encode("encode").indices.to_numpy()


def _find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
