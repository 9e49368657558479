"""Quantile estimation from cumulative latency histograms."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelkeel.functions.numeric import finite_test

# Inclusive upper bounds, in milliseconds, of the scoring service's latency buckets.
LATENCY_BOUNDS = (5, 10, 25, 50, 100, 200, 500, 1000)


def latency_bucket() -> Column:
    """Return the zero-based bucket index for ``latency_ms``, or null if it is not finite."""
    index_sql = " + ".join(f"int(latency_ms > {bound})" for bound in LATENCY_BOUNDS)
    return F.expr(f"if({finite_test('latency_ms')}, {index_sql}, NULL)")


def _interpolation_sql(
    rank: str, lower: tuple[object, object], upper: tuple[object, object]
) -> str:
    """Build SQL that linearly interpolates the value at ``rank`` between two (bound, cumulative count) points."""
    (low, low_count), (high, high_count) = lower, upper
    return f"{low} + try_divide(({high} - {low}) * ({rank} - {low_count}), {high_count} - {low_count})"


def _rank(total: str, percentile: int) -> str:
    """Build SQL for the cumulative count at a percentile; the result is exact whenever it is an integer."""
    return f"({total} * {percentile} / 100)"


def bucket_quantile(
    cumulative_counts: Sequence[str], total: str, percentile: int
) -> Column:
    """Estimate a percentile from SQL expressions for the cumulative counts at ``LATENCY_BOUNDS`` and the total.

    The first bucket starts at 0. The result is capped at the last bound because the distribution
    above it is unknown. Returns null if there are no observations.
    """
    rank = _rank(total, percentile)
    points = [(0, 0), *zip(LATENCY_BOUNDS, cumulative_counts, strict=True)]
    when_clauses = (
        f"WHEN {high[1]} >= {rank} THEN {_interpolation_sql(rank, low, high)}"
        for low, high in pairwise(points)
    )
    return F.expr(
        f"CASE WHEN {total} = 0 THEN NULL {' '.join(when_clauses)} ELSE {LATENCY_BOUNDS[-1]} END"
    )


def histogram_quantile(
    bound: str, cumulative: str, total: str, percentile: int
) -> Column:
    """Estimate a percentile by aggregating over one row per bucket, with arbitrary bucket bounds.

    If the percentile falls in the +Inf bucket, return the largest finite bound, or null if there is none.
    """
    rank = _rank(total, percentile)
    low, low_count = (
        f"max({column}) FILTER (WHERE {cumulative} < {rank})"
        for column in (bound, cumulative)
    )
    high, high_count = (
        f"min({column}) FILTER (WHERE {cumulative} >= {rank})"
        for column in (bound, cumulative)
    )
    interpolated = _interpolation_sql(
        rank, (f"coalesce({low}, 0)", f"coalesce({low_count}, 0)"), (high, high_count)
    )
    return F.expr(f"if({high} = double('inf'), {low}, {interpolated})")
