"""Compute request rates, error rates and latency from the request log.

The log contains duplicates, so every metric starts with one deduplication shuffle over only the
columns it needs. Requests are counted by event time (``ts``), however late they were logged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.clock import FIVE_MINUTES, HOUR, MINUTE, floor_time, shift_time
from modelkeel.functions.histogram import LATENCY_BOUNDS, bucket_quantile
from modelkeel.functions.numeric import finite_or_null, is_finite
from modelkeel.functions.serving import is_success, label_or_none
from modelkeel.operators.ordered import Ordering
from modelkeel.operators.profiling import sketch_features, sketch_quantiles
from modelkeel.operators.quantiles import compute_exact_percentiles
from modelkeel.session import SMALL_GROUP_ROWS, repartition_by_row_count

# Live rate windows slide at the service's metrics scrape interval.
SCRAPE_INTERVAL = timedelta(seconds=10)
# A request is late if it is logged more than this long after its event time.
MAX_LOG_DELAY = timedelta(minutes=10)
# A KLL sketch of this size has a rank error below 0.04%, a fifth of the 0.2% tolerance for latency estimates.
LATENCY_SKETCH_SIZE = 8192
# Each series is aggregated in segments of this many window lengths to distribute long series across tasks.
WINDOWS_PER_SEGMENT = 10


def distinct_requests(
    log: DataFrame,
    *columns: Column | str,
    n_rows: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated requests with the given columns.

    Unless ``n_rows`` is given, the log is counted to size the partitions.

    Requests are partitioned by ID, or by the columns in ``by``, whose groups must be small. With ``by``, each
    partition is sorted by ``columns`` and the ID, so a window over those needs no extra shuffle or sort.
    """
    n_rows = log.count() if n_rows is None else n_rows
    requests = log.select("request_id", *columns)
    if not by:
        return repartition_by_row_count(requests, n_rows, "request_id").distinct()
    dedup_window = Window.partitionBy(*requests.columns[1:]).orderBy("request_id")
    is_first = F.row_number().over(dedup_window) == F.rank().over(dedup_window)
    return (
        repartition_by_row_count(requests, n_rows, *by)
        .withColumn("_first", is_first)
        .filter("_first")
        .drop("_first")
    )


def is_late() -> Column:
    """Return whether a request was logged too late to be included in live metrics."""
    return F.col("logged_at") > shift_time("ts", MAX_LOG_DELAY)


def compute_sliding_sums(
    panes: DataFrame,
    keys: Sequence[str],
    length: timedelta,
    slide: timedelta,
    n_rows: int,
) -> DataFrame:
    """Sum the counts of each ``pane`` of width ``slide`` into every window of ``length`` that contains it.

    Only pre-aggregated counts are exploded across overlapping windows, and only after the shuffle: each pane
    (at most ``n_rows`` in total) is sent to the one or two time segments in which its windows start.
    """
    sums = [
        F.sum(name).alias(name) for name in panes.columns if name not in ("pane", *keys)
    ]
    min_offset = 1 - length // slide
    segment_length = WINDOWS_PER_SEGMENT * length
    segments = F.array(
        floor_time(shift_time("pane", slide, min_offset), segment_length),
        floor_time("pane", segment_length),
    )
    segmented_panes = panes.withColumn(
        "_stretch", F.explode(F.array_distinct(segments))
    )
    return (
        repartition_by_row_count(segmented_panes, n_rows, "_stretch", *keys)
        .withColumn("_steps", F.explode(F.sequence(F.lit(min_offset), F.lit(0))))
        .withColumn("window_start", shift_time("pane", slide, F.col("_steps")))
        .filter(
            floor_time("window_start", segment_length).eqNullSafe(F.col("_stretch"))
        )
        .groupBy("_stretch", "window_start", *keys)
        .agg(*sums)
        .drop("_stretch")
    )


def request_rate(
    log: DataFrame, length: timedelta = MINUTE, slide: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Compute requests per second by model, route and status over a sliding window.

    Duplicates of a request fall in the same segment of the same series, so one shuffle covers both deduplication
    and pane counts. Only skewed segments, which would overload a task, are repartitioned by request ID first.
    """
    keys = ["model_id", "route", "status"]
    pane = floor_time("ts", slide).alias("pane")
    n_rows = log.count()
    segment = floor_time(pane, WINDOWS_PER_SEGMENT * length).alias("_stretch")
    segment_keys = ["_stretch", *keys]
    df = log.select(
        "request_id", pane, segment, "model_id", label_or_none("route"), "status"
    )
    ordering = Ordering.balanced(
        df,
        segment_keys,
        ["request_id"],
        n_rows=n_rows,
        min_slices=n_rows // SMALL_GROUP_ROWS + 1,
    )
    unskewed_df, skewed_df = ordering.split(df)
    # The last row number in a pane equals its request count, which avoids a hash aggregation on sorted rows.
    pane_window = Window.partitionBy("pane", *segment_keys).orderBy("request_id")
    unskewed_panes = (
        distinct_requests(
            unskewed_df, "pane", *segment_keys, n_rows=n_rows, by=segment_keys
        )
        .withColumns(
            {
                "n_requests": F.row_number().over(pane_window),
                "_next": F.lead("request_id").over(pane_window),
            }
        )
        .filter(F.isnull("_next"))
        .select("pane", *keys, "n_requests")
    )
    skewed_requests = distinct_requests(skewed_df, "pane", *keys, n_rows=n_rows)
    skewed_panes = skewed_requests.groupBy("pane", *keys).agg(
        F.count("*").alias("n_requests")
    )
    windows = compute_sliding_sums(
        unskewed_panes.unionByName(skewed_panes), keys, length, slide, n_rows
    )
    return windows.withColumn("rps", F.col("n_requests") / length.total_seconds())


def compute_sliding_request_rates(
    log: DataFrame, keys: Sequence[str], length: timedelta, slide: timedelta
) -> DataFrame:
    """Compute success and error counts and rates per group over a sliding window."""
    pane = floor_time("ts", slide).alias("pane")
    n_rows = log.count()
    requests = distinct_requests(
        log, pane, *keys, is_success().alias("ok"), n_rows=n_rows
    )
    outcome_counts = [
        F.count_if("ok").alias("n_ok"),
        F.count_if(~F.col("ok")).alias("n_error"),
    ]
    panes = requests.groupBy("pane", *keys).agg(*outcome_counts)
    n_ok = F.col("n_ok")
    n_error = F.col("n_error")
    seconds = length.total_seconds()
    return compute_sliding_sums(panes, keys, length, slide, n_rows).withColumns(
        {
            "ok_rps": n_ok / seconds,
            "error_rps": n_error / seconds,
            "error_share": n_error / (n_ok + n_error),
        }
    )


def error_rate(
    log: DataFrame, length: timedelta = FIVE_MINUTES, slide: timedelta = MINUTE
) -> DataFrame:
    """Compute success and error rates by model and route over a sliding window."""
    return compute_sliding_request_rates(
        log.withColumn("route", label_or_none("route")),
        ["model_id", "route"],
        length,
        slide,
    )


def compute_traffic_share(log: DataFrame) -> DataFrame:
    """Compute each route's share of successful requests per model and minute."""
    minute = floor_time("ts", MINUTE).alias("minute_start")
    requests = distinct_requests(
        log.filter(is_success()), minute, "model_id", label_or_none("route")
    )
    counts = requests.groupBy("minute_start", "model_id", "route").agg(
        F.count("*").alias("n_ok")
    )
    n_ok = F.col("n_ok")
    model_total = F.sum(n_ok).over(Window.partitionBy("minute_start", "model_id"))
    return counts.withColumns(
        {"ok_rps": n_ok / MINUTE.total_seconds(), "route_share": n_ok / model_total}
    )


def _latencies(log: DataFrame, *columns: Column | str) -> DataFrame:
    return log.filter(is_finite("latency_ms")).select(
        "request_id",
        *columns,
        label_or_none("route"),
        F.col("latency_ms").alias("value"),
    )


def compute_exact_latency(
    log: DataFrame, length: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute exact p50, p90 and maximum latency per window, model and route."""
    keys = ["window_start", "model_id", "route"]
    latencies = _latencies(
        log, floor_time("ts", length).alias("window_start"), "model_id"
    )
    aliases = {50: "p50_ms", 90: "p90_ms", 100: "max_ms"}
    ordering = Ordering.balanced(latencies, keys, ["value"], n_rows=log.count())
    percentiles = compute_exact_percentiles(
        latencies.distinct(), ordering, list(aliases)
    )
    columns = [
        F.max(F.when(F.col("percent") == pct, F.col("percentile"))).alias(aliases[pct])
        for pct in aliases
    ]
    return percentiles.groupBy(*keys, "n").agg(*columns)


def compute_bucketed_latency(
    log: DataFrame, length: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Estimate p50 and p90 latency from the fixed histogram buckets used by dashboards and gates."""
    latencies = _latencies(
        log, floor_time("ts", length).alias("window_start"), "model_id"
    ).distinct()
    cumulative = [f"count_if(value <= {bound})" for bound in LATENCY_BOUNDS]
    percentiles = [
        bucket_quantile(cumulative, "count(*)", percent).alias(f"p{percent}_ms")
        for percent in (50, 90)
    ]
    return latencies.groupBy("window_start", "model_id", "route").agg(
        F.count("*").alias("n"), *percentiles
    )


def estimate_fleet_latency(
    log: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate hourly latency percentiles by route across all models, using mergeable sketches."""
    latencies = _latencies(log, floor_time("ts", HOUR).alias("hour_start")).distinct()
    sketches = sketch_features(
        latencies, ["hour_start", "route"], ["value"], LATENCY_SKETCH_SIZE
    )
    estimates = sketch_quantiles(percent / 100 for percent in percents)
    percentiles = [
        estimates[i].alias(f"p{percent}_ms") for i, percent in enumerate(percents)
    ]
    return sketches.select("hour_start", "route", "n", *percentiles)


def compute_fleet_rollup(log: DataFrame) -> DataFrame:
    """Roll up hourly totals across all models by route and status (level 0), by route (1) and overall (2)."""
    keys = ["hour_start", "route", "status"]
    requests = distinct_requests(
        log,
        floor_time("ts", HOUR).alias("hour_start"),
        label_or_none("route"),
        "status",
        "model_id",
        "batch_size",
        finite_or_null("latency_ms").alias("latency_ms"),
    )
    per_model = requests.groupBy(*keys, "model_id").agg(
        F.count("*").alias("n"),
        F.sum("batch_size").alias("instances"),
        F.sum("latency_ms").alias("latency_sum"),
        F.count("latency_ms").alias("n_timed"),
    )
    totals = per_model.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        (F.grouping("route") + F.grouping("status")).cast("int").alias("rollup_level"),
        F.sum("n").alias("n_requests"),
        F.count_distinct("model_id").alias("n_models"),
        F.coalesce(F.sum("instances"), F.lit(0)).alias("n_instances"),
        F.try_divide(F.sum("latency_sum"), F.sum("n_timed")).alias("mean_latency_ms"),
    )
    measures = ["n_requests", "n_models", "n_instances", "mean_latency_ms"]
    return totals.select(
        "hour_start", "rollup_level", "route", "status", *measures
    ).fillna("all", ["route", "status"])


def build_metric_series(requests: DataFrame) -> DataFrame:
    """Aggregate already deduplicated requests into request counter and cumulative latency histogram increments."""
    latency = finite_or_null("latency_ms")

    def build_sample(metric: str, label: Column | str, value: Column) -> Column:
        sample_value = value.cast("double").alias("sample_value")
        return F.struct(
            F.lit(metric).alias("metric"), F.lit(label).alias("label"), sample_value
        )

    counter = [build_sample("requests_total", F.col("status"), F.count("*"))]
    histogram = [
        *[
            build_sample("latency_ms_bucket", str(bound), F.count_if(latency <= bound))
            for bound in LATENCY_BOUNDS
        ],
        build_sample("latency_ms_bucket", "+Inf", F.count(latency)),
        build_sample("latency_ms_count", "", F.count(latency)),
        build_sample("latency_ms_sum", "", F.sum(latency)),
    ]
    samples = F.when(F.count(latency) > 0, F.array(*counter, *histogram)).otherwise(
        F.array(*counter)
    )
    return (
        requests.groupBy("model_id", label_or_none("route"), "status")
        .agg(samples.alias("series"))
        .select("model_id", "route", F.inline("series"))
        .groupBy("model_id", "route", "metric", "label")
        .agg(F.sum("sample_value").alias("sample_value"))
    )
