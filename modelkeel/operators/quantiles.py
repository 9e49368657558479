"""Exact percentiles for groups of any size, using selection instead of a full sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.numeric import integer_divide
from modelkeel.operators.ordered import Ordering, group_sum, join_per_slice, running_sum


def compute_exact_percentiles(
    values: DataFrame, ordering: Ordering, percents: Sequence[int], of: int = 100
) -> DataFrame:
    """Compute the ``percentile`` of ``value`` per group and ``percent``, with group size ``n`` and count ``n_below``.

    Percentile p is linearly interpolated at position p(n-1)/``of`` of the sorted values. Spark's
    built-in ``percentile`` holds an entire group in one task's memory. This instead counts the rows
    in each slice of a large group, then shuffles and sorts only the slices containing a target rank.
    """
    contains_target = _contains_percentile_rank(percents, of)
    ranked = (
        _rank_target_slices(values, ordering, contains_target)
        if ordering.is_cut
        else _rank(values, ordering.keys)
    )
    scaled_position = (F.col("total") - 1) * F.col("percent")
    value = F.col("value")
    cumulative_count = F.col("up_to")
    position = integer_divide(scaled_position, of)
    bounds = (
        ranked.filter(contains_target)
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .filter(
            position.between(cumulative_count - F.col("n") - 1, cumulative_count - 1)
        )
        .groupBy(*ordering.keys, "total", "percent")
        .agg(
            F.min(value).alias("lower"),
            F.max(value).alias("upper"),
            F.min(cumulative_count - F.col("n")).alias("below_lower"),
            F.min(cumulative_count).alias("up_to_lower"),
        )
    )
    lower, upper = F.col("lower"), F.col("upper")
    percentile = F.when(scaled_position % of == 0, lower).otherwise(
        lower + (upper - lower) * (scaled_position % of / of)
    )
    n_below = F.when(percentile > lower, F.col("up_to_lower")).otherwise(
        F.col("below_lower")
    )
    return bounds.select(
        *ordering.keys,
        "percent",
        F.col("total").alias("n"),
        percentile.alias("percentile"),
        n_below.alias("n_below"),
    )


def _contains_percentile_rank(percents: Sequence[int], of: int) -> Column:
    """Check whether the ``n`` values ending at rank ``up_to`` of ``total`` include an interpolation bound."""
    conditions = (
        f"(total - 1) * {percent} div {of} BETWEEN up_to - n - 1 AND up_to - 1"
        for percent in percents
    )
    return F.expr(" OR ".join(conditions))


def _rank(df: DataFrame, keys: Sequence[str], by: str = "value") -> DataFrame:
    """Return each group's distinct ``by`` values with count ``n``, cumulative count ``up_to`` and group ``total``."""
    counts = df.groupBy(*keys, by).agg(F.count("*").alias("n"))
    return Ordering(keys, [by]).scan(
        counts, up_to=running_sum("n"), total=group_sum("n")
    )


def _rank_target_slices(
    values: DataFrame, ordering: Ordering, contains_target: Column
) -> DataFrame:
    """Apply ``_rank`` to unsplit groups and, within split groups, only to slices containing a target rank."""
    keys = ordering.keys
    slice_stats = _rank(ordering.with_slice(values, "inner"), keys, "_slice").select(
        *keys,
        "_slice",
        contains_target.alias("wanted"),
        (F.col("up_to") - F.col("n")).alias("skipped"),
        F.col("total").alias("group_total"),
    )
    joined = join_per_slice(
        ordering.with_slice(values), slice_stats, [*keys, "_slice"], "left"
    )
    ranked = _rank(
        joined.filter("wanted IS NOT FALSE"), [*keys, "skipped", "group_total"]
    )
    return ranked.withColumns(
        {
            "up_to": F.col("up_to") + F.coalesce("skipped", F.lit(0)),
            "total": F.coalesce("group_total", "total"),
        }
    )
