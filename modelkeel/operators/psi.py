"""Population stability index (PSI): compare a batch's distribution with reference data using quantile bins.

Cut points take one row per feature and are broadcast, so binning only shuffles aggregated counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import batched, pairwise, starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from modelkeel.functions.numeric import finite_test, safe_divide
from modelkeel.operators.distributions import null_if_either_empty, build_value_ordering
from modelkeel.operators.features import feature_name, finite_values, unpivot_features
from modelkeel.operators.profiling import sketch_features, sketch_quantiles
from modelkeel.operators.quantiles import compute_exact_percentiles
from modelkeel.session import (
    create_local_df,
    repartition_across_cores,
    materialize_locally,
)
from modelkeel.sources.tables import FEATURES, require_columns

N_DECILES = 10
# With fewer cut points there is at most one bin, and PSI is 0 by definition.
MIN_CUTS = 3
# Clamp bin proportions to this minimum to avoid log(0) for empty bins.
SHARE_FLOOR = 1e-6
# A KLL sketch of this size has a rank error below 0.02%, a fifth of the 0.1% tolerance for approximate deciles.
DECILE_SKETCH_SIZE = 16384
# Exact deciles only sort the slices that contain them: about one in twenty at this slice count.
DECILE_SLICES = 256

_BELOW, _ABOVE = -1, -2
_CUTS_SCHEMA = "feature_no int, quantiles array<double>, cuts array<double>"
_BINS_SCHEMA = f"{_CUTS_SCHEMA}, expected struct<n: bigint, below: bigint, above: bigint, bins: array<bigint>>"


def _cuts_record(feature_no: int, quantiles: Sequence[float]) -> dict:
    return {
        "feature_no": feature_no,
        "quantiles": quantiles,
        "cuts": sorted(set(quantiles)),
    }


def _bins_record(found: Sequence[Row]) -> dict:
    """Build a feature's bin record, deriving the histogram from cumulative counts to avoid an extra pass."""
    record = _cuts_record(found[0].feature_no, [row.percentile for row in found])
    n = found[0].n
    n_below = {row.percentile: row.n_below for row in found}
    # The last bin includes its upper edge, so its cumulative count is n and any trailing bins are empty.
    cumulative_counts = [n_below[cut] for cut in record["cuts"][:-1]] + [n] * len(found)
    bin_counts = [
        end - start for start, end in pairwise(cumulative_counts[: len(found)])
    ]
    return record | {"expected": {"n": n, "below": 0, "above": 0, "bins": bin_counts}}


def compute_exact_bins(
    reference: DataFrame, features: Sequence[str] = FEATURES, n_bins: int = N_DECILES
) -> DataFrame:
    """Compute ``quantiles``, distinct ``cuts`` and the ``expected`` histogram per ``feature_no`` with finite values."""
    return compute_exact_bins_by_count(
        reference, features, [n_bins], reference.count()
    )[n_bins]


def compute_exact_bins_by_count(
    reference: DataFrame,
    features: Sequence[str],
    n_bins_options: Sequence[int],
    n_rows: int,
) -> dict[int, DataFrame]:
    """Return ``compute_exact_bins`` for each number of bins, sharing one computation over ``n_rows`` reference rows."""
    require_columns(reference, features, "the reference data")
    denominator = math.lcm(*n_bins_options)
    steps = sorted(
        {
            step
            for n_bins in n_bins_options
            for step in range(0, denominator + 1, denominator // n_bins)
        }
    )
    ordering = build_value_ordering(reference, features, n_rows, DECILE_SLICES)
    values = finite_values(repartition_across_cores(reference, n_rows), [], features)
    quantile_rows = sorted(
        compute_exact_percentiles(values, ordering, steps, of=denominator).collect()
    )

    def build_bins(n_bins: int) -> DataFrame:
        rows_by_feature = batched(
            (row for row in quantile_rows if row.percent * n_bins % denominator == 0),
            n_bins + 1,
        )
        return create_local_df(
            reference.sparkSession, map(_bins_record, rows_by_feature), _BINS_SCHEMA
        )

    return {n_bins: build_bins(n_bins) for n_bins in n_bins_options}


def estimate_bins(
    reference: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Estimate decile bins without sorting. The min, max and histogram are exact; inner deciles are approximate."""
    require_columns(reference, features, "the reference data")
    inner_deciles = sketch_quantiles(step / N_DECILES for step in range(1, N_DECILES))
    sketches = sketch_features(reference, [], features, DECILE_SKETCH_SIZE).filter(
        F.col("n") > 0
    )
    quantile_rows = sketches.select(
        "feature_no",
        F.concat(F.array("min_value"), inner_deciles, F.array("max_value")),
    ).collect()
    cuts = create_local_df(
        reference.sparkSession, starmap(_cuts_record, quantile_rows), _CUTS_SCHEMA
    )
    return materialize_locally(
        _compute_histograms(reference, [], cuts, features, "expected", N_DECILES).join(
            F.broadcast(cuts), "feature_no"
        )
    )


def explode_cuts(bins: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return one row per feature and distinct cut point."""
    n_cuts = F.size("cuts")
    return bins.select(
        feature_name(features),
        F.posexplode("cuts").alias("cut_no", "cut_value"),
        n_cuts.alias("n_cuts"),
        (n_cuts >= MIN_CUTS).alias("usable"),
    )


def _compute_histograms(
    df: DataFrame,
    keys: Sequence[str],
    bins: DataFrame,
    features: Sequence[str],
    output_col: str,
    n_bins: int,
) -> DataFrame:
    """Count finite values per group and feature into an ``output_col`` struct: total, underflow, overflow, per bin."""
    when_clauses = " ".join(
        f"WHEN value < get(cuts, {bin_no + 1}) THEN {bin_no}"
        for bin_no in range(n_bins - 1)
    )
    bin_index_sql = f"""CASE WHEN ({finite_test("value")}) IS NOT TRUE THEN NULL
                    WHEN value < get(cuts, 0) THEN {_BELOW} WHEN value > get(cuts, size(cuts) - 1) THEN {_ABOVE}
                    {when_clauses} ELSE greatest(size(cuts) - 2, 0) END"""
    bin_count_sql = "sum(if(slot = {}, n, 0))".format
    histogram_sql = f"""struct(sum(n) AS n, {bin_count_sql(_BELOW)} AS below, {bin_count_sql(_ABOVE)} AS above,
                           array({", ".join(map(bin_count_sql, range(n_bins)))}) AS bins)"""
    return (
        unpivot_features(df, keys, features)
        .join(F.broadcast(bins.select("feature_no", "cuts")), "feature_no", "left")
        .withColumn("slot", F.expr(bin_index_sql))
        .groupBy(*keys, "feature_no", "slot")
        .agg(F.count("slot").alias("n"))
        .groupBy(*keys, "feature_no")
        .agg(F.expr(histogram_sql).alias(output_col))
    )


def compare_bins(
    bins: DataFrame,
    batches: DataFrame,
    batch_col: str = "batch_ts",
    features: Sequence[str] = FEATURES,
    n_bins: int = N_DECILES,
) -> DataFrame:
    """Join the ``actual`` histogram per batch and ``feature_no`` to the reference bins, adding both sample sizes."""
    require_columns(batches, [batch_col, *features], "the batches")
    joined = _compute_histograms(
        batches, [batch_col], bins, features, "actual", n_bins
    ).join(F.broadcast(bins), "feature_no", "left")
    return joined.withColumns(
        {
            "n_reference": F.coalesce("expected.n", F.lit(0)),
            "n_batch": F.col("actual.n"),
        }
    )


def _bin_shares(histogram_col: str, open_ended: bool) -> Column:
    histogram = F.col(histogram_col)
    last_bin = F.size("cuts") - 2
    if not open_ended:
        n_in_range = histogram["n"] - histogram["below"] - histogram["above"]
        return F.transform(
            histogram["bins"], lambda count: safe_divide(count, n_in_range)
        )

    def compute_open_ended_share(count: Column, bin_no: Column) -> Column:
        n_out_of_range = (
            F.when(bin_no == 0, histogram["below"])
            .when(bin_no == last_bin, histogram["above"])
            .otherwise(0)
        )
        return safe_divide(count + n_out_of_range, histogram["n"])

    return F.transform(histogram["bins"], compute_open_ended_share)


def stability_index(open_ended: bool = False) -> Column:
    """Return the ``psi`` column for the output of ``compare_bins``.

    By default, values outside the reference range are excluded, which understates large shifts.
    Set ``open_ended`` to count them in the first and last bins.
    """

    def compute_psi_term(expected: Column, actual: Column) -> Column:
        expected = F.greatest(expected, F.lit(SHARE_FLOOR))
        actual = F.greatest(actual, F.lit(SHARE_FLOOR))
        return (actual - expected) * F.log(actual / expected)

    terms = F.zip_with(
        _bin_shares("expected", open_ended),
        _bin_shares("actual", open_ended),
        compute_psi_term,
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return null_if_either_empty(
        F.when(F.size("cuts") >= MIN_CUTS, psi).otherwise(0.0)
    ).alias("psi")


def explode_bins(
    comparison: DataFrame,
    batch_col: str = "batch_ts",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return reference and batch counts and proportions per batch, feature and bin, given at least ``MIN_CUTS`` cuts."""
    bin_no = F.col("bin_no")
    usable_rows = comparison.filter(F.size("cuts") >= MIN_CUTS)
    return usable_rows.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.size("cuts") - 2))
    ).select(
        batch_col,
        feature_name(features),
        bin_no,
        F.get("cuts", bin_no).alias("lower_cut"),
        F.get("cuts", bin_no + 1).alias("upper_cut"),
        F.get("expected.bins", bin_no).alias("n_reference"),
        F.get("actual.bins", bin_no).alias("n_batch"),
        F.get(_bin_shares("expected", open_ended=False), bin_no).alias(
            "reference_share"
        ),
        F.get(_bin_shares("actual", open_ended=False), bin_no).alias("batch_share"),
    )
