"""Distances between batch and reference feature distributions.

The reference data is never replicated per batch. A batch's empirical CDF is constant between its
own values and the reference CDF is non-decreasing, so every distance here can be evaluated at the
batch's values alone. This takes at most one sort of both samples, regardless of the number of batches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.numeric import finite_or_null
from modelkeel.operators.asof import History
from modelkeel.operators.bands import FeatureBins
from modelkeel.operators.features import finite_values, unpivot_features
from modelkeel.operators.ordered import (
    Ordering,
    Scan,
    group_sum,
    join_per_slice,
    running_sum,
    tied_sum,
)
from modelkeel.operators.profiling import sketch_features, sketch_quantiles
from modelkeel.operators.scaling import compute_moments
from modelkeel.session import materialize, repartition_across_cores, materialize_locally
from modelkeel.sources.folders import Location
from modelkeel.sources.tables import FEATURES, require_columns

# The KS estimate summarises each sample with this many quantiles, adding at most 0.002 error per sample. They
# come from a KLL sketch with a rank error under 0.0007, a quarter of the remaining error budget.
KS_QUANTILES = 250
KS_SKETCH_SIZE = 4096
# Approximate maximum number of reference values per CDF lookup tier, small enough to need no further partitioning.
TIER_ROWS = 25_000


def build_value_ordering(
    rows: DataFrame,
    features: Sequence[str],
    n_rows: int,
    min_slices: int = 1,
    bounded: bool = False,
) -> Ordering:
    """Build the ordering of values within each feature for a wide table of ``n_rows`` rows."""
    unpivot = partial(finite_values, features=features)
    return Ordering.balanced(
        rows,
        ["feature_no"],
        ["value"],
        n_rows=n_rows,
        unpivot=unpivot,
        copies=len(features),
        min_slices=min_slices,
        bounded=bounded,
    )


def null_if_either_empty(metric: Column) -> Column:
    """Return the metric, or null if either sample has no finite values."""
    return F.when((F.col("n_reference") > 0) & (F.col("n_batch") > 0), metric)


def _union_reference_and_batches(
    reference: DataFrame, batches: DataFrame, batch: str, features: Sequence[str]
) -> DataFrame:
    """Union the rows that have a batch key with the reference rows, which get a null batch key."""
    require_columns(reference, features, "the reference data")
    require_columns(batches, [batch, *features], "the batches")
    batch_df = batches.select(batch, *features).filter(F.isnotnull(batch))
    return batch_df.unionByName(reference.select(*features), allowMissingColumns=True)


def _unpivot_values(
    combined_df: DataFrame, batch: str, features: Sequence[str]
) -> DataFrame:
    """Unpivot to long format, keeping non-finite values as nulls so that no feature is dropped."""
    return unpivot_features(combined_df, [batch], features).withColumn(
        "value", finite_or_null("value")
    )


def _count_values(values_df: DataFrame, *keys: str) -> DataFrame:
    """Count finite values per key as ``n``. Duplicates are aggregated before the shuffle, so ties cause no skew."""
    return values_df.groupBy(*keys).agg(F.count("value").alias("n"))


def _distribution_scans(batch: str) -> dict[str, Scan]:
    """Build scans for the cumulative and total counts at each CDF step, for its own sample and the reference."""
    reference_count = F.when(F.isnull(batch), F.col("n")).otherwise(0)
    return {
        "up_to": running_sum("n").within(batch),
        "n_batch": group_sum("n").within(batch),
        "reference_at": tied_sum(reference_count),
        "reference_up_to": running_sum(reference_count),
        "n_reference": group_sum(reference_count),
    }


def _compute_batch_cdf_steps(
    frequencies: DataFrame, ordering: Ordering, batch: str
) -> DataFrame:
    """Return batch CDF steps with inclusive (``up_to``) and exclusive (``below``) running counts for both samples."""
    steps = ordering.scan(frequencies, **_distribution_scans(batch)).filter(
        F.isnotnull(batch)
    )
    return steps.selectExpr(
        "*", "up_to - n AS below", "reference_up_to - reference_at AS reference_below"
    )


def _cdf_distance(batch_count_col: str, reference_count_col: str) -> Column:
    return F.abs(
        F.try_divide(batch_count_col, "n_batch")
        - F.try_divide(reference_count_col, "n_reference")
    )


def _max_cdf_distance() -> Column:
    """Return the larger of the CDF distances just below a step and at the step."""
    return F.greatest(
        _cdf_distance("below", "reference_below"),
        _cdf_distance("up_to", "reference_up_to"),
    )


def ks_statistics(
    reference: DataFrame,
    batches: DataFrame,
    batch: str = "batch_ts",
    features: Sequence[str] = FEATURES,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute both sample sizes and the exact two-sample ``ks`` per batch and ``feature_no``.

    ``ks`` is null if either sample has no finite values. Pass ``n_rows``, the combined row count of
    both inputs, to skip a count. It affects only the query plan.
    """
    combined_df = _union_reference_and_batches(reference, batches, batch, features)
    n_rows = combined_df.count() if n_rows is None else n_rows
    repartitioned_df = repartition_across_cores(combined_df, n_rows)
    # Without drift the statistic is near 1/sqrt(n), so bins must be finer than that to be pruned.
    ordering = build_value_ordering(
        combined_df, features, n_rows, min_slices=2 * math.isqrt(n_rows)
    )
    if ordering.is_cut:
        steps = _find_ks_candidate_steps(
            FeatureBins.of(repartitioned_df, batch, features, ordering)
        )
    else:
        values_df = _unpivot_values(repartitioned_df, batch, features)
        steps = _compute_batch_cdf_steps(
            _count_values(values_df, batch, "feature_no", "value"), ordering, batch
        )
    return _aggregate_ks(steps, batch)


@dataclass(frozen=True)
class ReferenceIndex:
    """Precomputed reference counts by value and by bin, reusable across ``ks_statistics`` calls."""

    features: Sequence[str]
    ordering: Ordering
    values: DataFrame
    bands: DataFrame

    @staticmethod
    def write(
        folder: Location, reference: DataFrame, features: Sequence[str], n_rows: int
    ) -> None:
        """Build the index for a reference of ``n_rows`` rows and write it to a new folder."""
        require_columns(reference, features, "the reference data")
        bin_keys = ["feature_no", "band"]
        ordering = build_value_ordering(
            reference, features, n_rows, min_slices=2 * math.isqrt(n_rows)
        )
        binned_df = _assign_bands(
            finite_values(repartition_across_cores(reference, n_rows), [], features),
            ordering,
        )
        counts_df = materialize(
            _count_values(binned_df, *bin_keys, "value"), (folder / "values").path
        )
        counts_df.groupBy(*bin_keys).agg(F.sum("n").alias("n")).write.parquet(
            (folder / "bands").path
        )
        if ordering.is_cut:
            ordering.cut_points.coalesce(1).write.parquet((folder / "cuts").path)
        (folder / "index.json").write_json(
            {"features": list(features), "most_cuts": ordering.most_cuts}
        )

    @classmethod
    def read(cls, folder: Location) -> ReferenceIndex:
        """Load the index from ``folder``."""

        def read_table(name: str) -> DataFrame:
            return folder.spark.read.parquet((folder / name).path)

        metadata = (folder / "index.json").read_json()
        cuts = (
            materialize_locally(read_table("cuts")) if metadata["most_cuts"] else None
        )
        ordering = Ordering(["feature_no"], ["value"], cuts, metadata["most_cuts"])
        return cls(
            metadata["features"], ordering, read_table("values"), read_table("bands")
        )

    def ks_statistics(self, batches: DataFrame, batch: str = "batch_ts") -> DataFrame:
        """Compute ``ks_statistics`` against the index. Only reference values in candidate bins are shuffled."""
        require_columns(batches, [batch, *self.features], "the batches")
        batch_df = batches.select(batch, *self.features).filter(F.isnotnull(batch))
        return _aggregate_ks(
            _find_ks_candidate_steps(
                FeatureBins.of(batch_df, batch, self.features, self.ordering), self
            ),
            batch,
        )


def _assign_bands(values_df: DataFrame, ordering: Ordering) -> DataFrame:
    sliced_df = (
        ordering.with_slice(values_df)
        if ordering.is_cut
        else values_df.withColumn("_slice", F.lit(0))
    )
    return sliced_df.withColumnRenamed("_slice", "band")


def _aggregate_ks(steps: DataFrame, batch: str) -> DataFrame:
    return steps.groupBy(batch, "feature_no", "n_reference", "n_batch").agg(
        F.max(_max_cdf_distance()).alias("ks")
    )


def _find_ks_candidate_steps(
    bins: FeatureBins, index: ReferenceIndex | None = None
) -> DataFrame:
    """Find steps guaranteed to include each batch's maximum CDF distance, without sorting most values.

    The first pass only counts values per bin (``band``). Treated as coarse steps, the bins give the exact
    distances at their edges and an upper bound inside, where one CDF is at the end of the bin and the
    other is still at its start. The second pass sorts only the candidate (``open``) bins, whose bound
    exceeds the largest edge distance. The reference comes from ``index`` if given, otherwise from ``bins``.
    """
    bin_keys = ["feature_no", "band"]
    count_cols = ["below", "up_to", "reference_below", "reference_up_to"]
    batch, sizes_df = bins.batch, bins.sizes()
    sizes_df = materialize(
        sizes_df.unionByName(index.bands, allowMissingColumns=True)
        if index
        else sizes_df
    )
    upper_bound = F.greatest(
        _cdf_distance("up_to", "reference_below"),
        _cdf_distance("below", "reference_up_to"),
    )
    is_candidate = upper_bound > F.max(_max_cdf_distance()).over(
        Window.partitionBy("feature_no", batch)
    )
    coarse_df = _compute_batch_cdf_steps(
        sizes_df, Ordering.balanced(sizes_df, ["feature_no"], ["band"]), batch
    )
    coarse_df = materialize(
        coarse_df.select(
            batch,
            *bin_keys,
            "n_reference",
            "n_batch",
            *count_cols,
            is_candidate.alias("open"),
        )
    )

    candidates_df = bins.frequencies(coarse_df.filter("open"))
    ordering = Ordering(bin_keys, ["value"])
    if index:
        reference_df = join_per_slice(
            index.values,
            coarse_df.filter("open").select(*bin_keys).distinct(),
            bin_keys,
            "left_semi",
        )
        candidates_df = materialize(
            candidates_df.unionByName(reference_df, allowMissingColumns=True)
        )
        # Rebalance to avoid skew: bin edges come from the reference alone, so one bin can hold most of a drifted batch.
        ordering = Ordering.balanced(candidates_df, bin_keys, ["value"])
    within_bin_df = _compute_batch_cdf_steps(candidates_df, ordering, batch).withColumn(
        "local", F.struct(*count_cols)
    )
    fine_df = coarse_df.filter("open").join(
        within_bin_df.select(batch, *bin_keys, "local"), [batch, *bin_keys]
    )
    offsets = zip(
        count_cols,
        ["below", "below", "reference_below", "reference_below"],
        strict=True,
    )
    fine_df = fine_df.withColumns(
        {name: F.col(offset) + F.col("local")[name] for name, offset in offsets}
    )
    return coarse_df.unionByName(fine_df.drop("local"))


def compute_out_of_range_shares(
    reference: DataFrame,
    batches: DataFrame,
    batch: str = "batch_ts",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute ``outside_share``, the fraction of finite values outside the reference range, per batch and feature."""
    ranges_df = compute_moments(reference, [], features).select(
        "feature_no", "min_value", "max_value"
    )
    is_out_of_range = ~F.col("value").between(F.col("min_value"), F.col("max_value"))
    joined_df = finite_values(batches, [batch], features).join(
        F.broadcast(ranges_df), "feature_no"
    )
    return joined_df.groupBy(batch, "feature_no").agg(
        F.avg(is_out_of_range.cast("int")).alias("outside_share")
    )


def compute_distribution_distances(
    reference: DataFrame,
    batches: DataFrame,
    batch: str = "batch_ts",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the exact ``wasserstein`` and ``jensen_shannon`` distances per batch and ``feature_no``.

    Also returns both sample sizes, ``reference_std``, and ``n_distinct`` across both samples. The
    distances are null if either sample has no finite values.
    """
    combined_df = _union_reference_and_batches(reference, batches, batch, features)
    n_rows = combined_df.count()
    counts = _count_values(
        _unpivot_values(combined_df, batch, features), batch, "feature_no", "value"
    )
    reference_std = F.sqrt("variance").alias("reference_std")
    stats_df = materialize_locally(
        compute_moments(reference, [], features).select(
            "feature_no", "mean", reference_std
        )
    )
    # Centre values on the reference mean to keep the running sums small and numerically accurate.
    centred_df = counts.join(F.broadcast(stats_df), "feature_no", "left").select(
        *counts.columns, (F.col("value") - F.col("mean")).alias("x")
    )
    is_reference = F.isnull(batch) & (F.col("n") > 0)
    cumulative_df = build_value_ordering(
        combined_df, features, n_rows, bounded=True
    ).scan(
        centred_df,
        **_distribution_scans(batch),
        x_up_to=running_sum(F.when(is_reference, F.col("n") * F.col("x")).otherwise(0)),
        reference_distinct=group_sum(is_reference.cast("int")),
    )
    integral = F.try_divide(
        F.col("x") * F.col("reference_up_to") - F.col("x_up_to"), "n_reference"
    )
    steps = materialize(
        cumulative_df.withColumn("integral", integral).drop("value", "x_up_to")
    )

    keys = [batch, "feature_no"]
    batch_steps = steps.filter(F.isnotnull(batch))
    n_batch_only = F.count_if((F.col("n") > 0) & (F.col("reference_at") == 0))
    return (
        batch_steps.groupBy(*keys, "n_reference", "n_batch")
        .agg(
            (F.max("reference_distinct") + n_batch_only).alias("n_distinct"),
            null_if_either_empty(_jensen_shannon()).alias("jensen_shannon"),
        )
        .join(
            _wasserstein(
                batch_steps, steps.filter(is_reference), batch, n_rows // TIER_ROWS + 1
            ),
            keys,
            "left",
        )
        .join(F.broadcast(stats_df.drop("mean")), "feature_no", "left")
    )


def _jensen_shannon() -> Column:
    """Build the Jensen-Shannon distance as an aggregate over a batch's values.

    Values found only in the reference contribute their probability mass times ln 2.
    """
    p = F.try_divide("reference_at", "n_reference")
    q = F.try_divide("n", "n_batch")
    pointwise_term = sum(
        F.when(prob > 0, prob * F.log(2 * prob / (p + q))).otherwise(0)
        for prob in (p, q)
    )
    reference_only_term = F.try_divide(
        F.col("n_reference") - F.sum("reference_at"), "n_reference"
    ) * math.log(2)
    return F.sqrt(
        F.greatest((F.sum(pointwise_term) + reference_only_term) / 2, F.lit(0.0))
    )


def _wasserstein(
    batch_steps: DataFrame, reference_steps: DataFrame, batch: str, n_tiers: int
) -> DataFrame:
    """Compute the Wasserstein distance as the area between each batch's CDF and the reference CDF, F.

    Between consecutive batch values, the batch CDF is constant at some level c. With G the ``integral``
    of F, the area on that interval is the change in H(x) = G(x) - cx, negated while F is below c. Each
    batch value therefore adds a signed H for the level ending there and subtracts one for the level
    starting there. If the signs at the two ends of a level differ, F crosses it and the minimum of H is
    subtracted twice. Only these few crossings need an as-of lookup against the reference values.

    Levels are ranks, so ``n_tiers`` equal-width ranges partition any reference evenly. Each crossing is
    looked up within its tier, and each step of F is replicated to every tier it spans.
    """
    keys = [batch, "feature_no"]
    edges_df = batch_steps.filter((F.col("n") > 0) & (F.col("n_reference") > 0)).select(
        "*", F.expr("stack(2, 1, up_to - n, -1, up_to) AS (direction, height)")
    )
    level = F.col("height") / F.col("n_batch")
    weight = F.col("direction") * F.when(
        F.col("reference_up_to") / F.col("n_reference") > level, 1
    ).otherwise(-1)
    crossings_df = (
        edges_df.groupBy(*keys, level.alias("level"))
        .agg(F.sum(weight).alias("weight"))
        .filter("weight != 0")
    )
    reference_levels_df = reference_steps.withColumn(
        "level", (F.col("up_to") - F.col("n")) / F.col("n_reference")
    )
    tier = F.floor(F.col("level") * n_tiers)
    last_tier = F.floor(F.col("up_to") / F.col("n_reference") * n_tiers)
    tiered_df = reference_levels_df.withColumn(
        "tier", F.explode(F.sequence(tier, last_tier))
    )
    history = History(tiered_df, ["tier", "feature_no"], ["x", "integral"], on="level")
    matched_df = history.look_up(
        materialize(crossings_df).withColumn("tier", tier), batch
    ).drop("tier")
    terms_df = edges_df.select(
        *keys, weight.alias("weight"), level.alias("level"), "x", "integral"
    ).unionByName(matched_df.withColumn("weight", -F.col("weight")))
    area = F.sum(F.col("weight") * (F.col("integral") - F.col("level") * F.col("x")))
    return terms_df.groupBy(*keys).agg(
        F.greatest(area, F.lit(0.0)).alias("wasserstein")
    )


def compute_paired_ks(
    counts: DataFrame, ordering: Ordering, left: str, right: str, *aggregates: Column
) -> DataFrame:
    """Compute both sample sizes and ``ks`` per group from the ``left`` and ``right`` frequency columns."""
    cumulative_df = ordering.scan(
        counts,
        left_up_to=running_sum(left),
        right_up_to=running_sum(right),
        left_total=group_sum(left),
        right_total=group_sum(right),
    )
    cdf_distance = F.abs(
        F.try_divide("left_up_to", "left_total")
        - F.try_divide("right_up_to", "right_total")
    )
    sample_sizes = [F.sum(left).alias(left), F.sum(right).alias(right)]
    return cumulative_df.groupBy(*ordering.keys).agg(
        *sample_sizes, *aggregates, F.max(cdf_distance).alias("ks")
    )


def estimate_ks(
    reference: DataFrame, batches: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute both sample sizes and ``ks_estimate``, within 0.01 of the exact KS, per ``batch_ts`` and ``feature_no``.

    Each input is read once and only sketches are shuffled. The sketches bound rank error, so accuracy
    does not depend on the distribution, even with ties.
    """
    quantiles = sketch_quantiles((i + 0.5) / KS_QUANTILES for i in range(KS_QUANTILES))

    def compute_quantiles(rows: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
        sketches_df = sketch_features(rows, keys, features, KS_SKETCH_SIZE)
        return sketches_df.select(
            *keys, "feature_no", F.col("n").alias(f"n_{side}"), quantiles.alias(side)
        )

    keys = ["batch_ts", "feature_no", "n_reference", "n_batch"]
    reference_quantiles_df = F.broadcast(compute_quantiles(reference, [], "reference"))
    joined_df = compute_quantiles(batches, ["batch_ts"], "batch").join(
        reference_quantiles_df, "feature_no"
    )
    points_df = joined_df.select(
        *keys,
        F.posexplode_outer(F.concat("batch", "reference")).alias("place", "value"),
    )
    weight = F.when(F.col("place") < KS_QUANTILES, 1).when(
        F.col("place") >= KS_QUANTILES, -1
    )
    rank_diff = F.sum(weight).over(Window.partitionBy(*keys).orderBy("value"))
    estimate = (F.max(F.abs("lead")) / KS_QUANTILES).alias("ks_estimate")
    return points_df.withColumn("lead", rank_diff).groupBy(*keys).agg(estimate)
