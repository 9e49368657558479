"""Data profiling for incoming batches: exact statistics, estimates and mergeable sketches."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.numeric import double_array_sql, finite_test, quoted
from modelkeel.operators.features import feature_name, finite_values
from modelkeel.operators.scaling import compute_moments
from modelkeel.sources.tables import FEATURES

PROFILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# 2^14 HyperLogLog buckets: a relative standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
# KLL sketches of this size have a rank error below 0.3% and use about 25 KB.
QUANTILE_SKETCH_SIZE = 1024
TASKS_PER_MERGE = 256

SKETCH_SCHEMA = (
    "batch_ts timestamp, feature string, n bigint, total double, min_value double, max_value double, "
    "distinct_sketch binary, quantile_sketch binary"
)


def compute_exact_profile(
    batches: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute counts by value category, distinct count, range, mean and sample stddev per batch and feature."""
    keys = ["batch_ts", "feature_no"]
    distinct_counts = (
        finite_values(batches, ["batch_ts"], features).distinct().groupBy(*keys).count()
    )
    n = F.col("n")
    stddev = F.when(F.col("min_value") == F.col("max_value"), 0.0).otherwise(
        F.sqrt(F.col("variance") * n / (n - 1))
    )
    return (
        compute_moments(batches, ["batch_ts"], features)
        .join(distinct_counts, keys, "left")
        .select(
            "batch_ts",
            feature_name(features),
            "n_rows",
            "n_null",
            "n_nan",
            (F.col("n_rows") - F.col("n_null") - F.col("n_nan") - n).alias(
                "n_infinite"
            ),
            n.alias("n_finite"),
            F.coalesce("count", F.lit(0)).alias("n_distinct"),
            "min_value",
            "max_value",
            "mean",
            F.when(n > 1, stddev).alias("std"),
        )
    )


def _sketch_sql_exprs(sketch_size: int) -> dict[str, tuple[str, str]]:
    """Map each sketch profile column to its aggregation SQL (a ``{value}`` template) and its merge SQL."""
    return {
        "n": ("count({value})", "sum(n)"),
        "total": ("sum({value})", "sum(total)"),
        "min_value": ("min({value})", "min(min_value)"),
        "max_value": ("max({value})", "max(max_value)"),
        "distinct_sketch": (
            f"hll_sketch_agg(nvl2({{value}}, xxhash64({{value}}), NULL), {DISTINCT_SKETCH_BITS})",
            "hll_union_agg(distinct_sketch)",
        ),
        "quantile_sketch": (
            f"kll_sketch_agg_double({{value}}, {sketch_size})",
            f"kll_merge_agg_double(quantile_sketch, {sketch_size})",
        ),
    }


def sketch_features(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    sketch_size: int = QUANTILE_SKETCH_SIZE,
    with_distinct: bool = False,
) -> DataFrame:
    """Build bounded-size sketches of the finite values per group and ``feature_no`` in a single pass.

    Aggregation uses wide format because Spark falls back to sort-based aggregation once a task has
    more than about a hundred sketch groups. Sketches are merged in two stages, first across adjacent
    partitions and then per feature, so that no single task receives every sketch.
    """
    agg_templates = {
        name: template for name, (template, _) in _sketch_sql_exprs(sketch_size).items()
    }
    if not with_distinct:
        del agg_templates["distinct_sketch"]

    def build_sketch_sql(feature_no: int, feature: str) -> str:
        fields = (
            f"{template.format(value=quoted(feature))} AS {name}"
            for name, template in agg_templates.items()
        )
        return f"struct({feature_no} AS feature_no, {', '.join(fields)})"

    finite_exprs = [
        f"if({finite_test(name)}, double({quoted(name)}), NULL) AS {quoted(name)}"
        for name in features
    ]
    partial_sketches = (
        df.selectExpr(
            *keys,
            *finite_exprs,
            f"spark_partition_id() div {TASKS_PER_MERGE} AS neighbourhood",
        )
        .groupBy(*keys, "neighbourhood")
        .agg(
            F.expr(
                f"array({', '.join(starmap(build_sketch_sql, enumerate(features)))})"
            ).alias("sketches")
        )
        .select(*keys, F.inline("sketches"))
    )
    return partial_sketches.groupBy(*keys, "feature_no").agg(
        *_sketch_merge_exprs(partial_sketches, sketch_size)
    )


def _sketch_merge_exprs(sketches: DataFrame, sketch_size: int) -> list[Column]:
    return [
        F.expr(merge_sql).alias(name)
        for name, (_, merge_sql) in _sketch_sql_exprs(sketch_size).items()
        if name in sketches.columns
    ]


def build_sketch_profile(
    batches: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build a bounded-size profile per batch and feature that can be stored and merged later."""
    sketches = sketch_features(batches, ["batch_ts"], features, with_distinct=True)
    return sketches.withColumn("feature", feature_name(features)).drop("feature_no")


def merge_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    """Merge batch sketches into one profile per period and feature without rereading the batches."""
    n_batches = F.count("*").alias("n_batches")
    return sketches.groupBy(period, "feature").agg(
        n_batches, *_sketch_merge_exprs(sketches, QUANTILE_SKETCH_SIZE)
    )


def sketch_quantiles(probabilities: Iterable[float]) -> Column:
    """Return an array of approximate quantiles at ``probabilities``, or null if the sketch is empty."""
    return F.expr(
        f"if(n > 0, kll_sketch_get_quantile_double(quantile_sketch, {double_array_sql(probabilities)}), NULL)"
    )


def sketch_estimates(percents: Sequence[int] = PROFILE_PERCENTS) -> list[Column]:
    """Return the ``approx_distinct`` and ``p<percent>`` columns for a sketch profile."""
    quantiles = sketch_quantiles(percent / 100 for percent in percents)
    percentiles = [
        quantiles[index].alias(f"p{percent:02d}")
        for index, percent in enumerate(percents)
    ]
    return [
        F.least(F.hll_sketch_estimate("distinct_sketch"), "n").alias("approx_distinct"),
        *percentiles,
    ]
