"""Fit, apply and incrementally update a standard scaler.

The scale is the population standard deviation. Constant features use a scale of 1, so new values
still reflect their deviation from the mean.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.functions.numeric import (
    double_literal,
    finite_or_null,
    finite_test,
    quoted,
)
from modelkeel.operators.features import feature_name, unpivot_features
from modelkeel.session import create_local_df
from modelkeel.sources.tables import FEATURES, require_columns

STATISTICS_SCHEMA = "feature string, feature_no int, n bigint, n_missing bigint, mean double, scale double"


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale, in model input order."""

    feature_order: Sequence[str]
    scaler_mean: Sequence[float | None]
    scaler_scale: Sequence[float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
        """Fit a scaler on the finite values in ``df``."""
        return cls.from_statistics(fit_statistics(df, features))

    @classmethod
    def from_statistics(cls, statistics: DataFrame) -> Scaler:
        """Create a scaler from the output of ``fit_statistics``."""
        stats = sorted(statistics.collect(), key=lambda row: row.feature_no)
        return cls(
            [row.feature for row in stats],
            [row.mean for row in stats],
            [row.scale for row in stats],
        )

    @classmethod
    def from_record(cls, record: Mapping) -> Scaler:
        """Create a scaler from a saved model or scaler record."""
        return cls(
            record["feature_order"], record["scaler_mean"], record["scaler_scale"]
        )

    def standardise(self, df: DataFrame) -> DataFrame:
        """Replace each feature with ``(value - mean) / scale``. Non-finite values become null."""
        require_columns(df, self.feature_order, "the rows to standardise")
        feature_stats = zip(
            self.feature_order, self.scaler_mean, self.scaler_scale, strict=True
        )
        scaled_exprs = {
            name: f"if({finite_test(name)}, ({quoted(name)} - {double_literal(mean)}) / {double_literal(scale)}, NULL)"
            for name, mean, scale in feature_stats
        }
        return df.selectExpr(
            *[
                f"{scaled_exprs.get(name, quoted(name))} AS {quoted(name)}"
                for name in df.columns
            ]
        )


def compute_moments(
    df: DataFrame, keys: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute counts and the range, mean and population variance of each feature's finite values, per group."""
    finite_value = finite_or_null("value")
    return (
        unpivot_features(df, keys, features)
        .groupBy(*keys, "feature_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.count_if(F.isnan("value")).alias("n_nan"),
            F.count(finite_value).alias("n"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean"),
            F.var_pop(finite_value).alias("variance"),
        )
    )


def _mean_and_scale() -> list[Column]:
    """Return the mean and scale columns, detecting constant features by min == max to avoid rounding error."""
    is_constant = F.col("min_value") == F.col("max_value")
    return [
        F.when(is_constant, F.col("min_value")).otherwise(F.col("mean")).alias("mean"),
        F.when(is_constant, 1.0).otherwise(F.sqrt("variance")).alias("scale"),
    ]


def fit_statistics(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute counts, mean and scale in a single pass. Returns one row per feature, even if ``df`` is empty."""
    require_columns(df, features, "the rows to fit on")
    n_missing = (F.col("n_rows") - F.col("n")).alias("n_missing")
    stats = (
        compute_moments(df, [], features)
        .select("feature_no", "n", n_missing, *_mean_and_scale())
        .collect()
    )
    stats_by_feature = {row.feature_no: row.asDict() for row in stats}
    records = (
        {"feature": name, "feature_no": index, "n": 0, "n_missing": 0}
        | stats_by_feature.get(index, {})
        for index, name in enumerate(features)
    )
    return create_local_df(df.sparkSession, records, STATISTICS_SCHEMA)


def compute_running_statistics(
    train_df: DataFrame, batches: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute cumulative scaler statistics over the training data and all batches up to each ``batch_ts``.

    Each row is read once, and only per-batch moments are accumulated. Moments are centred on the
    feature's first mean to keep the variance numerically stable for features far from 0.
    """
    combined = batches.select("batch_ts", *features).unionByName(
        train_df.select(*features), allowMissingColumns=True
    )
    running_window = Window.partitionBy("feature_no").orderBy(
        F.asc_nulls_first("batch_ts")
    )
    first_mean = F.first("mean", ignorenulls=True).over(running_window)
    moments = compute_moments(combined, ["batch_ts"], features).withColumn(
        "anchor", first_mean
    )
    n = F.col("n")
    offset = F.col("mean") - F.col("anchor")
    running_count = F.sum(n).over(running_window)
    mean_offset = F.try_divide(F.sum(n * offset).over(running_window), running_count)
    mean_square = F.try_divide(
        F.sum(n * (F.col("variance") + offset * offset)).over(running_window),
        running_count,
    )
    running_stats = moments.select(
        "batch_ts",
        "feature_no",
        running_count.alias("n"),
        F.min("min_value").over(running_window).alias("min_value"),
        F.max("max_value").over(running_window).alias("max_value"),
        (F.col("anchor") + mean_offset).alias("mean"),
        F.abs(mean_square - mean_offset * mean_offset).alias("variance"),
    )
    batch_stats = running_stats.filter(F.col("batch_ts").isNotNull())
    return batch_stats.select(
        "batch_ts", feature_name(features), "n", *_mean_and_scale()
    )


def require_standardised(
    df: DataFrame, features: Sequence[str] = FEATURES, tolerance: float = 1e-4
) -> None:
    """Raise ``InputError`` unless each non-empty feature has mean 0 and, if not constant, standard deviation 1."""
    stats = fit_statistics(df, features).collect()
    invalid_features = [
        row.feature
        for row in stats
        if row.n and max(abs(row.mean), abs(row.scale - 1)) > tolerance
    ]
    if invalid_features:
        raise InputError(
            f"Features that are not standardised: {', '.join(invalid_features)}."
        )
