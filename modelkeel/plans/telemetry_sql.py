"""DuckDB reference queries for the exact results of ``telemetry``."""

from modelkeel.plans.shared_sql import (
    REQUESTS,
    bucket_quantile,
    counter_increases,
    window,
)


def build_request_rate_sql(requests_sql: str) -> str:
    """Build the query for requests per second over a one-minute window sliding every ten seconds."""
    return f"""
SELECT {window(10)} - to_seconds(back) AS window_start, model_id, route, status, count(*) AS n_requests,
       count(*) / 60 AS rps
FROM {requests_sql}, (SELECT unnest(range(0, 60, 10)) AS back) GROUP BY ALL"""


REQUEST_RATE = build_request_rate_sql(REQUESTS)

TRAFFIC_SHARE = f"""
SELECT *, n_ok / 60 AS ok_rps, n_ok / sum(n_ok) OVER (PARTITION BY minute_start, model_id) AS route_share
FROM (SELECT {window(60)} AS minute_start, model_id, route, count(*) AS n_ok FROM {REQUESTS} WHERE status = '200'
      GROUP BY ALL)"""

ERROR_RATE = f"""
SELECT *, n_ok / 300 AS ok_rps, n_error / 300 AS error_rps, n_error / (n_ok + n_error) AS error_share
FROM (SELECT {window(60)} - to_minutes(back) AS window_start, model_id, route,
             count(*) FILTER (status = '200') AS n_ok, count(*) FILTER (status <> '200') AS n_error
      FROM {REQUESTS}, (SELECT unnest(range(5)) AS back) GROUP BY ALL)"""

EXACT_LATENCY = f"""
SELECT {window(300)} AS window_start, model_id, route, count(*) AS n, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.9) AS p90_ms, max(latency_ms) AS max_ms
FROM {REQUESTS} WHERE isfinite(latency_ms) GROUP BY ALL"""

BUCKETED_LATENCY = f"""
SELECT window_start, model_id, route, len(latencies) AS n,
       {bucket_quantile("latencies", 50)} AS p50_ms, {bucket_quantile("latencies", 90)} AS p90_ms
FROM (SELECT {window(300)} AS window_start, model_id, route, list(latency_ms) AS latencies
      FROM {REQUESTS} WHERE isfinite(latency_ms) GROUP BY ALL)"""

FLEET_ROLLUP = " UNION ALL ".join(
    f"""SELECT {window(3600)} AS hour_start, {level} AS rollup_level, {route} AS route, {status} AS status,
               count(*) AS n_requests,
               count(DISTINCT model_id) AS n_models, coalesce(sum(batch_size), 0)::BIGINT AS n_instances,
               avg(latency_ms) FILTER (isfinite(latency_ms)) AS mean_latency_ms
        FROM {REQUESTS} GROUP BY 1, 2, 3, 4"""
    for level, (route, status) in enumerate(
        [("route", "status"), ("route", "'all'"), ("'all'", "'all'")]
    )
)

COUNTER_RATE = f"""
SELECT {window(60)} AS minute_start, model_id, coalesce(route, 'none') AS route, coalesce(status, 'none') AS status,
       sum(increase) AS increase, sum(increase) / 60 AS rps, count(*) FILTER (fell) AS n_resets
FROM {counter_increases()} WHERE metric = 'requests_total' AND before IS NOT NULL GROUP BY 1, 2, 3, 4"""


def _scraped_quantile_sql(percentile: int) -> str:
    rank = f"n * {percentile} / 100"
    return f"""first(CASE WHEN isinf(le) THEN low
                          ELSE coalesce(low, 0) + (le - coalesce(low, 0)) * ({rank} - under) / (total - under) END
                     ORDER BY le) FILTER (total >= {rank})"""


SCRAPED_LATENCY = f"""
WITH sums AS (
    SELECT {window(300)} AS window_start, model_id, coalesce(route, 'none') AS route, le, sum(increase) AS raw
    FROM {counter_increases()} WHERE metric = 'latency_ms_bucket' AND le > 0 AND NOT isnan(le) AND before IS NOT NULL
    GROUP BY 1, 2, 3, 4),
raised AS (SELECT *, max(raw) OVER (PARTITION BY window_start, model_id, route ORDER BY le) AS total FROM sums),
buckets AS (
    SELECT *, lag(le) OVER w AS low, lag(total, 1, 0) OVER w AS under,
           max(total) FILTER (isinf(le)) OVER (PARTITION BY window_start, model_id, route) AS n
    FROM raised WINDOW w AS (PARTITION BY window_start, model_id, route ORDER BY le))
SELECT window_start, model_id, route, n, {_scraped_quantile_sql(50)} AS p50_ms, {_scraped_quantile_sql(90)} AS p90_ms
FROM buckets WHERE n > 0 GROUP BY 1, 2, 3, 4"""

LATEST_GAUGES = """
SELECT model_id, metric, coalesce(route, 'none') AS route, coalesce(stage, 'none') AS stage, max(ts) AS ts,
       last(sample_value ORDER BY ts, sample_value) AS sample_value
FROM metric_samples WHERE metric NOT IN ('requests_total', 'latency_ms_bucket') AND isfinite(sample_value)
GROUP BY 1, 2, 3, 4"""

_LAST_HOUR = "(SELECT * FROM metric_samples WHERE ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 1 HOUR)"
DASHBOARD_TILES = f"""
SELECT model_id, last(v ORDER BY ts, v) FILTER (metric = 'model_version' AND route = 'primary') AS primary_version,
       last(v ORDER BY ts, v) FILTER (metric = 'model_test_auc' AND stage = 'Production') AS production_auc,
       last(v ORDER BY ts, v) FILTER (metric = 'model_test_auc' AND stage = 'Staging') AS staging_auc,
       last(v ORDER BY ts, v) FILTER (metric = 'drift_ks_mean') AS ks_mean,
       last(v ORDER BY ts, v) FILTER (metric = 'drift_psi_mean') AS psi_mean,
       coalesce(sum(increase) FILTER (metric = 'requests_total' AND route = 'primary' AND status = '200'),
       0) AS primary_ok,
       coalesce(sum(increase) FILTER (metric = 'requests_total' AND route = 'canary' AND status = '200'),
       0) AS canary_ok
FROM {counter_increases(_LAST_HOUR)} GROUP BY model_id"""
