"""DuckDB reference queries for the final results of ``streams``; the drift stream's query is in ``drift_sql``."""

from modelkeel.plans.evaluation_sql import confusion_matrix
from modelkeel.plans.shared_sql import (
    ACCEPTED_INSTANCES,
    LATENCY_BUCKET_BOUNDS,
    ON_TIME_REQUESTS,
    REQUESTS,
    bucket,
    counter_increases,
    scored,
    utc_date,
    window,
    window_health,
)
from modelkeel.plans.telemetry_sql import build_request_rate_sql

_ROUTED_INSTANCES = f"""(
    SELECT request_id, instance_no::INT AS instance_no,
           CASE WHEN {bucket("request_id")} < 10 THEN 'canary' ELSE 'primary' END AS route,
           instance::FLOAT[]::DOUBLE[] AS instance
    FROM {ACCEPTED_INSTANCES})"""
SERVED_PREDICTIONS = f"SELECT request_id, instance_no, route, probability FROM {scored(_ROUTED_INSTANCES)}"

_ROLLED_OUT_INSTANCES = f"""(
    SELECT request_id, instance_no::INT AS instance_no, instance::FLOAT[]::DOUBLE[] AS instance, canary_percent,
           CASE WHEN {bucket("request_id")} < canary_percent THEN 'canary' ELSE 'primary' END AS assigned,
           CASE WHEN assigned = 'canary' THEN 2 WHEN ts >= TIMESTAMPTZ '2025-03-04 01:30:00+00' THEN 3
                WHEN ts >= TIMESTAMPTZ '2025-03-04 00:00:00+00' THEN 2 ELSE 1 END::BIGINT AS served_version,
           CASE WHEN served_version = 2 THEN 'canary' ELSE 'primary' END AS route
    FROM (SELECT *, coalesce((SELECT last(canary_percent ORDER BY c.ts, change_id) FROM traffic_changes c
                              WHERE model_id = (SELECT min(model_id) FROM traffic_changes)
                                AND canary_percent BETWEEN 0 AND 100 AND c.ts <= r.ts), 10) AS canary_percent
          FROM {ACCEPTED_INSTANCES} r))"""
# Excludes the latency column, which is measured at run time.
ROLLOUT_PREDICTIONS = f"""
SELECT request_id, instance_no, canary_percent, assigned AS route, served_version, probability
FROM {scored(_ROLLED_OUT_INSTANCES)}"""

EXPORTED_SERIES = f"""
WITH timed AS (SELECT * FROM {REQUESTS} WHERE isfinite(latency_ms))
SELECT model_id, route, 'requests_total' AS metric, status AS label, count(*)::DOUBLE AS sample_value FROM {REQUESTS}
GROUP BY ALL
UNION ALL SELECT model_id, route, 'latency_ms_bucket', bound::VARCHAR, count(*) FILTER (latency_ms <= bound)
          FROM timed, (SELECT unnest({LATENCY_BUCKET_BOUNDS}) AS bound) GROUP BY ALL
UNION ALL SELECT model_id, route, 'latency_ms_bucket', '+Inf', count(*) FROM timed GROUP BY ALL
UNION ALL SELECT model_id, route, 'latency_ms_count', '', count(*) FROM timed GROUP BY ALL
UNION ALL SELECT model_id, route, 'latency_ms_sum', '', sum(latency_ms) FROM timed GROUP BY ALL"""

INGESTED_REQUESTS = f"""
SELECT {window(3600)} AS hour_start, model_id, count(*) FILTER (delay <= 600) AS n_clean,
       count(*) FILTER (delay > 600) AS n_late, max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(logged_at) - epoch_us(ts)) / 1e6 AS delay FROM {REQUESTS}) GROUP BY ALL"""

LIVE_REQUEST_RATE = build_request_rate_sql(ON_TIME_REQUESTS)

ROLLBACK_ALERTS = f"""
SELECT model_id, min(window_start) AS alert_start, max(window_start) + INTERVAL 5 MINUTE AS alert_end,
       count(*) AS n_windows,
       count(*) FILTER (error_bad) AS n_error_bad, count(*) FILTER (latency_bad) AS n_latency_bad
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY model_id ORDER BY window_start) AS spell
      FROM (SELECT *, lag(window_start) OVER (PARTITION BY model_id ORDER BY window_start)
                      IS DISTINCT FROM window_start - INTERVAL 5 MINUTE AS opens
            FROM {window_health(ON_TIME_REQUESTS)} WHERE error_bad OR latency_bad))
GROUP BY model_id, spell"""

COUNTER_TOTALS = f"""
SELECT model_id, replica, coalesce(route, 'none') AS route, coalesce(status, 'none') AS status, count(*) AS n_samples,
       coalesce(sum(increase), 0) AS total_increase, count(*) FILTER (fell) AS n_resets, max(ts) AS last_ts
FROM {counter_increases()} WHERE metric = 'requests_total' GROUP BY 1, 2, 3, 4"""

DAILY_CONFUSION = f"""
SELECT model_id, route, {utc_date("ts")} AS score_date, {confusion_matrix("0.5")}, count(*) - (tp + fp + fn + tn) AS n_skipped,
       (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY 1, 2, 3"""
