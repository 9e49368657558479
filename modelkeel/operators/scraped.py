"""Compute request rates, latency and gauge values from metrics scraped from service replicas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.clock import FIVE_MINUTES, MINUTE, floor_time
from modelkeel.functions.histogram import histogram_quantile
from modelkeel.functions.numeric import INFINITY, is_finite
from modelkeel.functions.serving import label_or_none
from modelkeel.operators.ordered import Ordering, previous
from modelkeel.session import SMALL_GROUP_ROWS, repartition_by_row_count

REQUEST_COUNTER = "requests_total"
LATENCY_BUCKETS = "latency_ms_bucket"
# Key columns of a time series. Null labels compare as equal.
SERIES = ("model_id", "replica", "metric", "route", "status", "stage", "le")
# Key columns of a family of series that are scraped together, i.e. the buckets of one histogram.
FAMILY = tuple(name for name in SERIES if name != "le")


def filter_request_counters(samples: DataFrame) -> DataFrame:
    """Return request counter samples with finite values."""
    return samples.filter(
        (F.col("metric") == REQUEST_COUNTER) & is_finite("sample_value")
    )


def filter_latency_buckets(samples: DataFrame) -> DataFrame:
    """Return latency bucket samples with finite values and a positive upper bound."""
    has_valid_bound = (F.col("le") > 0) & ~F.isnan("le")
    return samples.filter(
        (F.col("metric") == LATENCY_BUCKETS)
        & has_valid_bound
        & is_finite("sample_value")
    )


def deduplicate_samples(samples: DataFrame, by_series: bool = False) -> DataFrame:
    """Deduplicate samples by series and timestamp, keeping the maximum value.

    With ``by_series``, each series is sorted in one task, so a subsequent scan needs no extra shuffle or sort.
    """
    if not by_series:
        return samples.groupBy(*SERIES, "ts").agg(
            F.max("sample_value").alias("sample_value")
        )
    series_window = Window.partitionBy(*SERIES).orderBy("ts", F.desc("sample_value"))
    is_first = (F.row_number().over(series_window) == 1) | ~F.lag("ts").over(
        series_window
    ).eqNullSafe(F.col("ts"))
    return (
        samples.withColumn("_first", is_first)
        .filter("_first")
        .select(*SERIES, "ts", "sample_value")
    )


def counter_delta(prev_value: Column, value: Column) -> dict[str, Column]:
    """Return the ``increase`` and ``reset`` columns for two counter readings, treating a decrease as a reset to 0."""
    return {
        "increase": F.when(value < prev_value, value).otherwise(value - prev_value),
        "reset": value < prev_value,
    }


def compute_counter_increases(counters: DataFrame) -> DataFrame:
    """Compute each sample's increase over the previous one in its series, regardless of the time gap.

    The first sample of each series is dropped. Nothing is extrapolated, so increases sum exactly over any windows.

    Samples are shuffled once. Small families are partitioned by family, so the labels and timestamp shared by a
    scrape's buckets compress well. Large families are partitioned by series. Only series long enough to be split
    across tasks need two shuffles.
    """
    n_rows = counters.count()
    ordering = Ordering.balanced(
        counters,
        FAMILY,
        ["ts"],
        n_rows=n_rows,
        min_slices=n_rows // SMALL_GROUP_ROWS + 1,
    )
    small_families, large_families = ordering.split(counters)
    lagged = _lag_short_series(
        repartition_by_row_count(small_families, n_rows, *FAMILY)
    )
    if ordering.is_cut:
        lagged = lagged.unionByName(_lag_long_series(large_families, n_rows))
    return lagged.filter(F.col("before").isNotNull()).withColumns(
        counter_delta(F.col("before"), F.col("sample_value"))
    )


def _lag_short_series(counters: DataFrame) -> DataFrame:
    """Deduplicate samples and add the previous value as ``before``. Each series must fit in one task."""
    return Ordering(SERIES, ["ts"]).scan(
        deduplicate_samples(counters, by_series=True), before=previous("sample_value")
    )


def _lag_long_series(counters: DataFrame, n_rows: int) -> DataFrame:
    """Deduplicate up to ``n_rows`` samples and add the previous value as ``before``, for series of any length."""
    ordering = Ordering.balanced(counters, SERIES, ["ts"], n_rows=n_rows)
    scrape_keys = [*FAMILY, "ts"]
    if not ordering.is_cut:
        return _lag_short_series(counters)
    short_df, long_df = ordering.split(counters)
    # A scrape with more duplicates than fit in one task must be deduplicated map-side, before the shuffle.
    if not Ordering.balanced(
        long_df, scrape_keys, ["sample_value"], n_rows=n_rows
    ).is_cut:
        long_df = repartition_by_row_count(long_df, n_rows, *scrape_keys)
    return _lag_short_series(short_df).unionByName(
        ordering.scan(deduplicate_samples(long_df), before=previous("sample_value"))
    )


def compute_counter_rate(samples: DataFrame) -> DataFrame:
    """Compute requests per second by minute, model, route and status across replicas, handling counter resets."""
    minute = floor_time("ts", MINUTE).alias("minute_start")
    return (
        compute_counter_increases(filter_request_counters(samples))
        .groupBy(minute, "model_id", label_or_none("route"), label_or_none("status"))
        .agg(
            F.sum("increase").alias("increase"),
            (F.sum("increase") / MINUTE.total_seconds()).alias("rps"),
            F.count_if("reset").alias("n_resets"),
        )
    )


def compute_histogram_latency(
    samples: DataFrame,
    length: timedelta = FIVE_MINUTES,
    percents: Sequence[int] = (50, 90),
) -> DataFrame:
    """Compute latency percentiles per window, model and route from the available histogram buckets.

    Missing samples can leave a bucket's count below the previous bucket's, so counts are first made non-decreasing.
    """
    keys = ["window_start", "model_id", "route"]
    le = F.col("le")
    count = F.col("count")
    n = F.col("n")
    histogram_window = Window.partitionBy(*keys)
    buckets = (
        compute_counter_increases(filter_latency_buckets(samples))
        .groupBy(
            floor_time("ts", length).alias("window_start"),
            "model_id",
            label_or_none("route"),
            le,
        )
        .agg(F.sum("increase").alias("count"))
        .withColumn("count", F.max(count).over(histogram_window.orderBy(le)))
        .withColumn("n", F.max(F.when(le == INFINITY, count)).over(histogram_window))
        .filter(n > 0)
    )
    percentiles = [
        histogram_quantile("le", "count", "n", percent).alias(f"p{percent}_ms")
        for percent in percents
    ]
    return buckets.groupBy(*keys, n).agg(*percentiles)


def get_latest_gauges(samples: DataFrame) -> DataFrame:
    """Return the latest finite value of each gauge across replicas, ignoring staleness markers."""
    gauges = samples.filter(
        ~F.col("metric").isin(REQUEST_COUNTER, LATENCY_BUCKETS)
        & is_finite("sample_value")
    )
    latest = gauges.groupBy(
        "model_id", "metric", label_or_none("route"), label_or_none("stage")
    ).agg(F.max(F.struct("ts", "sample_value")).alias("newest"))
    return latest.select("model_id", "metric", "route", "stage", "newest.*")


def as_segments(counters: DataFrame) -> DataFrame:
    """Convert each deduplicated sample to a single-sample segment of its series. See ``merge_segments``."""
    return deduplicate_samples(counters).select(
        *SERIES,
        F.col("ts").alias("last_ts"),
        F.col("sample_value").alias("first_value"),
        F.col("sample_value").alias("last_value"),
        F.lit(1).alias("n_samples"),
        F.lit(0.0).alias("total_increase"),
        F.lit(0).alias("n_resets"),
    )


def merge_segments(segments: DataFrame, ordering: Ordering) -> DataFrame:
    """Merge consecutive segments of a counter, ordered by ``last_ts``, into one segment per group.

    Merging is associative: samples roll up into hours and hours into totals, so a late sample only
    requires reprocessing the samples in its own hour.
    """
    delta = counter_delta(F.col("before"), F.col("first_value"))
    return (
        ordering.scan(segments, before=previous("last_value"))
        .groupBy(*ordering.keys)
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.min_by("first_value", "last_ts").alias("first_value"),
            F.max_by("last_value", "last_ts").alias("last_value"),
            F.sum("n_samples").alias("n_samples"),
            F.sum(
                F.col("total_increase") + F.coalesce(delta["increase"], F.lit(0.0))
            ).alias("total_increase"),
            (F.sum("n_resets") + F.count_if(delta["reset"])).alias("n_resets"),
        )
    )
