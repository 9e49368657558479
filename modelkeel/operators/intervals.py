"""Maximum value over overlapping intervals, computed without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of positions that a single row is exploded into.
_CHUNK_SIZE = 4096


def max_over_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum ``value`` of the intervals covering each ``position``, per group.

    An interval covers the integers in ``[start, stop)``. Each is decomposed into aligned blocks
    with power-of-two lengths, at most two per length. Identical blocks are merged before being
    exploded, so n positions cost O(n log n) rows regardless of how many intervals overlap.
    """
    start = F.col("start")
    stop = F.col("stop")
    length = F.col("length")

    def merge_blocks(
        df: DataFrame, block_start: Column, block_length: Column
    ) -> DataFrame:
        projected_df = df.select(
            *keys, block_start.alias("first"), block_length.alias("length"), "value"
        )
        return projected_df.groupBy(*keys, "first", "length").agg(
            F.max("value").alias("value")
        )

    exponents = F.sequence(F.lit(0), F.length(F.bin(stop - start)) - 1)
    aligned_start = start + F.pmod(-start, length)
    aligned_stop = stop - F.pmod(stop, length)
    candidates = (
        intervals.filter(start < stop)
        .withColumn("power", F.explode(exponents))
        .withColumn("length", F.expr("shiftleft(1L, power)"))
        .filter(aligned_start < aligned_stop)
    )
    blocks = merge_blocks(
        candidates,
        F.explode(F.array_distinct(F.array(aligned_start, aligned_stop - length))),
        length,
    )
    last_position = F.col("first") + length - 1
    chunks = merge_blocks(
        blocks,
        F.explode(F.sequence("first", last_position, F.lit(_CHUNK_SIZE))),
        F.least(length, F.lit(_CHUNK_SIZE)),
    )
    positions = chunks.select(
        *keys, F.explode(F.sequence("first", last_position)).alias("position"), "value"
    )
    return positions.groupBy(*keys, "position").agg(F.max("value").alias("value"))
