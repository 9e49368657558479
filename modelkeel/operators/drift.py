"""Drift detection and reporting for features, predicted probabilities and drift metrics over time."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.clock import DAY, HOUR, floor_time, shift_time, utc_date
from modelkeel.functions.labels import is_probability
from modelkeel.functions.numeric import is_finite
from modelkeel.operators import psi
from modelkeel.operators.distributions import (
    ReferenceIndex,
    null_if_either_empty,
    ks_statistics,
    compute_out_of_range_shares,
    compute_paired_ks,
    compute_distribution_distances,
)
from modelkeel.operators.features import feature_name, shift_features, shifted_features
from modelkeel.operators.ordered import Ordering, latest, remaining_sum, running_sum
from modelkeel.operators.scaling import fit_statistics
from modelkeel.session import (
    materialize,
    materialize_locally,
    run_concurrently,
    new_intermediate_path,
)
from modelkeel.settings import DriftRule
from modelkeel.sources.folders import Location
from modelkeel.sources.tables import FEATURES

# Maps each mean drift score to the gauge it is published under.
DRIFT_GAUGES = {"ks_mean": "drift_ks_mean", "psi_mean": "drift_psi_mean"}

# Column drift report thresholds (inclusive): the maximum cardinality of a categorical feature, the
# minimum distance for feature drift, and the minimum share of drifted features for dataset drift.
MAX_CATEGORIES = 5
COLUMN_DRIFT_DISTANCE = 0.1
DATASET_DRIFT_SHARE = 0.5
# Lower bound on the reference standard deviation used to normalise Wasserstein distances.
MIN_DEVIATION = 0.001


class DriftCheck:
    """Scores batches for drift against a reference dataset whose bins are computed once and reused."""

    def __init__(
        self, reference: DataFrame, features: Sequence[str] = FEATURES, *bin_counts: int
    ) -> None:
        self.reference = reference
        self.features = features
        self.bin_counts = bin_counts or (psi.N_DECILES,)
        self._index: ReferenceIndex | None = None

    @cached_property
    def n_rows(self) -> int:
        """The row count of the reference dataset."""
        return self.reference.count()

    @cached_property
    def bins(self) -> dict[int, DataFrame]:
        """The reference quantile bins, keyed by number of bins."""
        return psi.compute_exact_bins_by_count(
            self.reference, self.features, self.bin_counts, self.n_rows
        )

    def indexed(self, cache_dir: Location | None = None) -> DriftCheck:
        """Persist the reference index and bins so later calls do not rescan the reference, and return self.

        If given, ``cache_dir`` must be specific to this exact reference data. Later runs reuse its tables
        and compute only those missing for their features and bins.
        """
        spark = self.reference.sparkSession
        features_hash = hashlib.sha256(repr(list(self.features)).encode()).hexdigest()[
            :16
        ]
        cache_dir = (
            cache_dir or Location(spark, new_intermediate_path(spark))
        ) / f"features-{features_hash}"
        counts_dir = cache_dir / "counts"
        bins_dir = cache_dir / "-".join(["bins", *map(str, sorted(self.bin_counts))])

        def write_counts(staging_dir: Location) -> None:
            ReferenceIndex.write(staging_dir, self.reference, self.features, n_rows)

        def write_bins(staging_dir: Location) -> None:
            for n_bins, bins_df in self.bins.items():
                bins_df.coalesce(1).write.parquet((staging_dir / n_bins).path)

        if bins_dir.exists():
            self.bins = {
                n_bins: materialize_locally(
                    spark.read.parquet((bins_dir / n_bins).path)
                )
                for n_bins in self.bin_counts
            }
        if not (counts_dir.exists() and bins_dir.exists()):
            n_rows = self.n_rows
            run_concurrently(
                spark,
                lambda: counts_dir.publish_once(write_counts),
                lambda: bins_dir.publish_once(write_bins),
            )
        self._index = ReferenceIndex.read(counts_dir)
        return self

    def scores(
        self, batches: DataFrame, batch: str = "batch_ts", n_rows: int | None = None
    ) -> DataFrame:
        """Compute ``ks`` and ``psi`` per batch, feature and ``n_bins``; null if either side has no finite values.

        Pass ``n_rows``, the total row count across all batches, to avoid an extra count.
        """
        keys = [batch, "feature_no"]
        n_reference = None if self._index else self.n_rows

        def compute_ks() -> DataFrame:
            if self._index:
                return self._index.ks_statistics(batches, batch)
            n_total = n_reference + (batches.count() if n_rows is None else n_rows)
            return ks_statistics(self.reference, batches, batch, self.features, n_total)

        def compute_psi(n_bins: int) -> DataFrame:
            binned_df = psi.compare_bins(
                self.bins[n_bins], batches, batch, self.features, n_bins
            )
            return binned_df.select(
                *keys, F.lit(n_bins).alias("n_bins"), psi.stability_index()
            )

        ks_df, psi_df = run_concurrently(
            self.reference.sparkSession,
            lambda: materialize(compute_ks().select(*keys, "ks")),
            lambda: reduce(DataFrame.union, map(compute_psi, self.bins)),
        )
        return psi_df.join(ks_df, keys).select(
            *keys, feature_name(self.features), "n_bins", "ks", "psi"
        )


def has_drifted(ks_mean: Column, psi_mean: Column, rule: DriftRule) -> Column:
    """Return ``drift_detected``: whether either mean reaches its threshold. A null mean never does."""
    threshold_reached = (ks_mean >= rule.ks_threshold) | (
        psi_mean >= rule.psi_threshold
    )
    return F.coalesce(threshold_reached, F.lit(False)).alias("drift_detected")


def with_drift_flag(
    scores: DataFrame, rule: DriftRule = DriftRule(), batch: str = "batch_ts"
) -> DataFrame:
    """Return the per-feature scores with the batch-level ``drift_detected`` flag."""
    batch_window = Window.partitionBy(batch)
    drift_flag = has_drifted(
        F.avg("ks").over(batch_window), F.avg("psi").over(batch_window), rule
    )
    return scores.select(batch, "feature", "ks", "psi", drift_flag)


def summarise_scores(
    scores: DataFrame, rule: DriftRule = DriftRule(), batch: str = "batch_ts"
) -> DataFrame:
    """Aggregate scores per batch and ``n_bins`` into means, a drift flag, and arrays in feature order."""
    sorted_scores = F.sort_array(F.collect_list(F.struct("feature_no", "ks", "psi")))
    return scores.groupBy(batch, "n_bins").agg(
        F.count("ks").cast("int").alias("n_features"),
        F.avg("ks").alias("ks_mean"),
        F.avg("psi").alias("psi_mean"),
        has_drifted(F.avg("ks"), F.avg("psi"), rule),
        sorted_scores["ks"].alias("ks_by_feature"),
        sorted_scores["psi"].alias("psi_by_feature"),
    )


def backtest_shifts(
    df: DataFrame,
    shifts: Sequence[float],
    rule: DriftRule = DriftRule(),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Score the data against shifted copies of itself to find which shift sizes trigger the rule.

    Unshifted features equal the reference by construction, so they score 0 without being sorted.
    """
    shifts, shifted_columns = [float(shift) for shift in shifts], shifted_features(
        features
    )
    replicated_df = df.withColumn("shift_size", F.explode(F.lit(shifts)))
    shifted_scores = DriftCheck(df, shifted_columns).scores(
        shift_features(replicated_df, F.col("shift_size"), features), "shift_size"
    )
    feature_shift_grid = fit_statistics(df, features).select(
        "feature", "n", F.explode(F.lit(shifts)).alias("shift_size")
    )
    unshifted_score = F.when(
        ~F.col("feature").isin(*shifted_columns) & (F.col("n") > 0), 0.0
    )
    scores = feature_shift_grid.join(shifted_scores, ["shift_size", "feature"], "left")
    scores = scores.withColumns(
        {name: F.coalesce(name, unshifted_score) for name in ("ks", "psi")}
    )
    return with_drift_flag(scores, rule, "shift_size")


def build_column_drift_report(
    reference: DataFrame, batches: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Report feature and dataset drift per batch, choosing each feature's distance metric by cardinality."""
    is_categorical = F.col("n_distinct") <= MAX_CATEGORIES
    normalised_wasserstein = F.col("wasserstein") / F.greatest(
        "reference_std", F.lit(MIN_DEVIATION)
    )
    method = F.when(is_categorical, "jensen_shannon").otherwise("wasserstein")
    scores = compute_distribution_distances(
        reference, batches, features=features
    ).select(
        "batch_ts",
        feature_name(features),
        null_if_either_empty(method).alias("method"),
        F.when(is_categorical, F.col("jensen_shannon"))
        .otherwise(normalised_wasserstein)
        .alias("score"),
    )
    return (
        scores.withColumn(
            "drifted", F.coalesce(F.col("score") >= COLUMN_DRIFT_DISTANCE, F.lit(False))
        )
        .withColumn(
            "drifted_share",
            F.avg(F.col("drifted").cast("int")).over(Window.partitionBy("batch_ts")),
        )
        .withColumn("dataset_drift", F.col("drifted_share") >= DATASET_DRIFT_SHARE)
    )


def compute_serving_skew(
    reference: DataFrame, served_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the skew between served and reference values per feature and hour of ``ts``."""
    hourly_df = served_df.withColumn("hour_start", floor_time("ts", HOUR))
    comparison_args = (reference, hourly_df, "hour_start", features)
    statistics = ks_statistics(*comparison_args).join(
        compute_out_of_range_shares(*comparison_args),
        ["hour_start", "feature_no"],
        "left",
    )
    n_served = F.col("n_batch").alias("n_served")
    return statistics.select(
        "hour_start",
        feature_name(features),
        n_served,
        "n_reference",
        "ks",
        "outside_share",
    )


def compute_daily_score_drift(predictions: DataFrame) -> DataFrame:
    """Compute the day-over-day KS statistic of each model's probabilities. Does not require labels."""
    keys = ["model_id", "score_date"]
    scores = predictions.filter(is_probability()).select(
        "prediction_id", "model_id", utc_date("ts").alias("day"), "probability"
    )

    def replicate_to_next_day(df: DataFrame) -> DataFrame:
        return df.withColumn("age", F.explode(F.lit([0, 1]))).withColumn(
            "score_date", F.date_add("day", "age")
        )

    counts = (
        replicate_to_next_day(scores.distinct())
        .groupBy(*keys, "probability")
        .agg(
            F.count_if(F.col("age") == 0).alias("n"),
            F.count_if(F.col("age") == 1).alias("n_previous"),
        )
    )
    mean = F.try_divide(F.sum(F.col("n") * F.col("probability")), F.sum("n")).alias(
        "mean_probability"
    )
    ordering = Ordering.balanced(replicate_to_next_day(scores), keys, ["probability"])
    return compute_paired_ks(counts, ordering, "n", "n_previous", mean).filter(
        F.col("n") > 0
    )


def _filter_drift_gauges(samples: DataFrame) -> DataFrame:
    return samples.filter(
        F.col("metric").isin(*DRIFT_GAUGES.values()) & is_finite("sample_value")
    )


def pivot_drift_gauges(samples: DataFrame) -> DataFrame:
    """Pivot the published drift gauges into ``ks_mean`` and ``psi_mean`` columns per model and timestamp."""
    means = [
        F.max(F.when(F.col("metric") == gauge, F.col("sample_value"))).alias(name)
        for name, gauge in DRIFT_GAUGES.items()
    ]
    return _filter_drift_gauges(samples).groupBy("model_id", "ts").agg(*means)


def build_gauge_history(samples: DataFrame, rule: DriftRule = DriftRule()) -> DataFrame:
    """Build each model's drift gauge history with a drift flag, 24-hour rolling averages and alarm streak."""
    gauge_samples = _filter_drift_gauges(samples)
    pivoted_df = pivot_drift_gauges(samples)
    averaged_df = _with_daily_averages(
        pivoted_df, gauge_samples, {"ks_avg_24h": "ks_mean", "psi_avg_24h": "psi_mean"}
    )
    flagged_df = averaged_df.withColumn(
        "drift_detected", has_drifted(F.col("ks_mean"), F.col("psi_mean"), rule)
    )

    ordering = Ordering.balanced(gauge_samples, ["model_id"], ["ts"])
    alarm_counts = ordering.scan(
        ordering.settle(flagged_df),
        alarms=running_sum(F.col("drift_detected").cast("int")),
    )
    history_df = ordering.scan(
        alarm_counts,
        alarms_at_calm=latest(F.when(~F.col("drift_detected"), F.col("alarms"))),
    )
    streak = (F.col("alarms") - F.coalesce("alarms_at_calm", F.lit(0))).alias(
        "alarm_streak"
    )
    return history_df.select(
        "model_id",
        "ts",
        *DRIFT_GAUGES,
        "drift_detected",
        "ks_avg_24h",
        "psi_avg_24h",
        streak,
    )


def _with_daily_averages(
    metrics_df: DataFrame, proxy_df: DataFrame, averages: dict[str, str]
) -> DataFrame:
    """Add a trailing 24-hour average per model for each source column in ``averages``.

    The window covers today so far plus the rest of yesterday. Each row is copied one day forward so
    both parts become cumulative sums within a single day; a sliding frame would rescan for every row.
    """
    keys = ["model_id", "day"]
    order_by = ["ts", "original"]
    is_copy = ~F.col("original")

    def replicate_to_next_day(df: DataFrame) -> DataFrame:
        replicated_df = df.withColumn("original", F.explode(F.lit([True, False])))
        shifted_df = replicated_df.withColumn(
            "ts", shift_time("ts", DAY, is_copy.cast("int"))
        )
        return shifted_df.withColumn("day", floor_time("ts", DAY))

    scans = {}
    for source in averages.values():
        for agg_name, value in {
            "sum": F.col(source),
            "count": F.col(source).isNotNull().cast("int"),
        }.items():
            scans[f"{source}_{agg_name}_today"] = running_sum(F.when(~is_copy, value))
            scans[f"{source}_{agg_name}_yesterday"] = remaining_sum(
                F.when(is_copy, value)
            )

    def sum_trailing_24h(prefix: str) -> Column:
        return F.coalesce(f"{prefix}_today", F.lit(0)) + F.coalesce(
            f"{prefix}_yesterday", F.lit(0)
        )

    cumulative_df = Ordering.balanced(
        replicate_to_next_day(proxy_df), keys, order_by
    ).scan(replicate_to_next_day(metrics_df), **scans)
    average_columns = [
        F.try_divide(
            sum_trailing_24h(f"{source}_sum"), sum_trailing_24h(f"{source}_count")
        ).alias(name)
        for name, source in averages.items()
    ]
    return cumulative_df.filter(~is_copy).select(*metrics_df.columns, *average_columns)
