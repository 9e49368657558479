"""Promotion and rollback gates, and the measurements they evaluate.

Measurements have one row per group with ``canary_rps`` and, for each route, ``<route>_error``
and ``<route>_p90``. Missing latency or AUC never blocks a promotion or triggers a rollback; missing
traffic is treated as zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.clock import (
    FIVE_MINUTES,
    floor_time,
    in_trailing_window,
    shift_time,
)
from modelkeel.functions.histogram import (
    LATENCY_BOUNDS,
    bucket_quantile,
    latency_bucket,
)
from modelkeel.functions.numeric import all_of, at_least, at_most, exceeds, safe_divide
from modelkeel.functions.serving import ROUTES, is_routed, is_success, value_for_route
from modelkeel.operators import registry, scraped
from modelkeel.operators.asof import History
from modelkeel.operators.evaluation import is_auc_acceptable
from modelkeel.session import materialize, run_concurrently
from modelkeel.settings import PromotionRule, RollbackRule

GATE_WINDOW = FIVE_MINUTES
_WINDOW_KEYS = ["window_start", "model_id"]
# The count columns produced by ``count_by_route``.
COUNT_COLUMNS = tuple(
    f"{route}_{count}"
    for route in ROUTES
    for count in ("n", "n_ok", "n_timed", *(f"le_{bound}" for bound in LATENCY_BOUNDS))
)


def window_start() -> Column:
    """Return the start of the gate window containing ``ts``."""
    return floor_time("ts", GATE_WINDOW).alias("window_start")


def select_gate_inputs(request_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Project routed requests to their IDs, ``columns``, canary flag, success flag and latency bucket."""
    is_canary = F.col("route") == "canary"
    gate_columns = [
        is_canary.alias("on_canary"),
        is_success().alias("ok"),
        latency_bucket().alias("bucket"),
    ]
    return request_log.filter(is_routed()).select(
        "request_id", "model_id", *columns, *gate_columns
    )


def count_by_route(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each route's request count, success count and latency histogram per group.

    Expects deduplicated ``select_gate_inputs`` rows. Both routes are counted in one aggregation to
    avoid a join, and partial counts are additive.
    """
    conditions = [
        "true",
        "ok",
        "bucket IS NOT NULL",
        *[f"bucket <= {index}" for index in range(len(LATENCY_BOUNDS))],
    ]
    count_exprs = [
        f"count_if({route} AND {condition})"
        for route in ("NOT on_canary", "on_canary")
        for condition in conditions
    ]
    aggregations = [
        F.expr(f"{expr} AS {name}")
        for expr, name in zip(count_exprs, COUNT_COLUMNS, strict=True)
    ]
    return requests.groupBy(*keys).agg(*aggregations)


def measure(counts: DataFrame) -> DataFrame:
    """Compute measurements from the ``count_by_route`` output for one gate window."""
    measurements = {
        "n_primary": F.col("primary_n"),
        "canary_rps": F.col("canary_n_ok") / GATE_WINDOW.total_seconds(),
    }
    for route in ROUTES:
        n = F.col(f"{route}_n")
        n_ok = F.col(f"{route}_n_ok")
        measurements[f"{route}_error"] = safe_divide(n - n_ok, n)
        bucket_columns = [f"{route}_le_{bound}" for bound in LATENCY_BOUNDS]
        measurements[f"{route}_p90"] = bucket_quantile(
            bucket_columns, f"{route}_n_timed", 90
        )
    return counts.withColumns(measurements).drop(*COUNT_COLUMNS)


def measure_windows(request_log: DataFrame) -> DataFrame:
    """Compute measurements for every model and gate window with traffic."""
    return measure(
        count_by_route(
            select_gate_inputs(request_log, window_start()).distinct(), _WINDOW_KEYS
        )
    )


def measure_recent(
    deployments: DataFrame, request_log: DataFrame, now: datetime | None
) -> DataFrame:
    """Compute measurements for every deployed model over the gate window ending at ``now``."""
    recent_requests = request_log.filter(
        in_trailing_window(F.col("ts"), now, GATE_WINDOW) if now else F.lit(False)
    )
    return measure_requests(deployments, recent_requests)


def measure_requests(deployments: DataFrame, request_log: DataFrame) -> DataFrame:
    """Compute measurements for every deployed model from a log covering one gate window per model."""
    counts = count_by_route(select_gate_inputs(request_log).distinct(), ["model_id"])
    return measure(
        deployments.select("model_id")
        .join(counts, "model_id", "left")
        .fillna(0, list(COUNT_COLUMNS))
    )


def measure_counters(samples: DataFrame) -> DataFrame:
    """Compute measurements per model and gate window from scraped counters, for use without a request log."""
    routed_samples = samples.filter(is_routed())

    def sum_increases(route: str, condition: Column) -> Column:
        return F.sum(
            F.when((F.col("route") == route) & condition, F.col("increase")).otherwise(
                0.0
            )
        )

    traffic_df = (
        scraped.compute_counter_increases(
            scraped.filter_request_counters(routed_samples)
        )
        .groupBy(window_start(), "model_id")
        .agg(
            (sum_increases("canary", is_success()) / GATE_WINDOW.total_seconds()).alias(
                "canary_rps"
            ),
            *[
                safe_divide(
                    sum_increases(route, ~is_success()),
                    sum_increases(route, F.lit(True)),
                ).alias(f"{route}_error")
                for route in ROUTES
            ],
        )
    )
    latency_df = (
        scraped.compute_histogram_latency(routed_samples, GATE_WINDOW, [90])
        .groupBy(*_WINDOW_KEYS)
        .agg(
            *[
                value_for_route(route, "p90_ms").alias(f"{route}_p90")
                for route in ROUTES
            ]
        )
    )
    return traffic_df.join(latency_df, _WINDOW_KEYS, "left")


def canary_checks(rule: PromotionRule) -> dict[str, Column]:
    """Return the canary checks based only on serving metrics: ``traffic_ok``, ``latency_ok`` and ``error_ok``."""
    error_rate = F.col("canary_error")
    relative_limit = rule.max_error_ratio * F.col("primary_error")
    latency_ok = at_most(
        F.col("canary_p90"), rule.max_latency_ratio * F.col("primary_p90")
    )
    return {
        "traffic_ok": at_least(F.col("canary_rps"), rule.min_canary_rps),
        "latency_ok": F.coalesce(latency_ok, F.lit(True)),
        "error_ok": at_most(error_rate, rule.max_error_share)
        & at_most(error_rate, relative_limit),
    }


def judge_promotion(
    measurements: DataFrame, rule: PromotionRule = PromotionRule()
) -> DataFrame:
    """Add the four promotion checks and the ``promote`` flag. Requires an ``auc_delta`` column."""
    checks = {"auc_ok": is_auc_acceptable(F.col("auc_delta"), rule)} | canary_checks(
        rule
    )
    return measurements.withColumns(checks).withColumn(
        "promote", all_of(map(F.col, checks))
    )


def judge_rollback(
    measurements: DataFrame, rule: RollbackRule = RollbackRule()
) -> DataFrame:
    """Add the ``latency_bad``, ``error_bad`` and ``roll_back`` flags."""
    latency_exceeded = exceeds(
        F.col("primary_p90"), rule.max_latency_ratio * F.col("canary_p90")
    )
    flags = {
        "latency_bad": F.coalesce(latency_exceeded, F.lit(False)),
        "error_bad": exceeds(F.col("primary_error"), rule.max_error_share),
    }
    return measurements.withColumns(flags).withColumn(
        "roll_back", F.col("latency_bad") | F.col("error_bad")
    )


def replay_promotion(
    request_log: DataFrame,
    events: DataFrame,
    runs: DataFrame,
    rule: PromotionRule = PromotionRule(),
) -> DataFrame:
    """Evaluate the promotion gate per model and window, using the registry state as of the window's end."""
    auc_deltas, measurements = run_concurrently(
        request_log.sparkSession,
        lambda: materialize(registry.build_auc_delta_timeline(events, runs)),
        lambda: materialize(
            measure_windows(request_log).withColumn(
                "ts", shift_time("window_start", GATE_WINDOW)
            )
        ),
    )
    history = History(
        auc_deltas, ["model_id"], ["auc_delta"], tie_breakers=["position"]
    )
    return judge_promotion(
        history.look_up(measurements, "window_start", inclusive=False).drop("ts"), rule
    )


def merge_alert_windows(
    decisions: DataFrame, window_duration: timedelta = GATE_WINDOW
) -> DataFrame:
    """Merge each model's consecutive rollback windows into one row per alert (gaps and islands).

    The input has one row per model and window regardless of traffic, so a plain window function is safe.
    """
    row_number = F.row_number().over(
        Window.partitionBy("model_id").orderBy("window_start")
    )
    return (
        decisions.filter("roll_back")
        .withColumn("spell", shift_time("window_start", window_duration, -row_number))
        .groupBy("model_id", "spell")
        .agg(
            F.min("window_start").alias("alert_start"),
            shift_time(F.max("window_start"), window_duration).alias("alert_end"),
            F.count("*").alias("n_windows"),
            F.count_if("error_bad").alias("n_error_bad"),
            F.count_if("latency_bad").alias("n_latency_bad"),
        )
        .drop("spell")
    )
