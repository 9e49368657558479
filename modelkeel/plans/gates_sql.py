"""DuckDB reference queries for the ``gates`` plans."""

from modelkeel.plans.shared_sql import (
    REQUESTS,
    GATE_CHECKS,
    auc_delta,
    counter_increases,
    versions_by_stage,
    window,
    window_health,
)
from modelkeel.plans.telemetry_sql import SCRAPED_LATENCY

AUC_OK = "coalesce(auc_delta >= -0.005 - 1e-9 AND NOT isnan(auc_delta), true)"

_STAGE_VERSIONS = versions_by_stage(
    "(SELECT model_id, window_start AS moment FROM health)",
    "e.ts < moment + INTERVAL 5 MINUTE",
)
PROMOTION_GATE = f"""
WITH health AS {window_health()}
SELECT window_start, h.model_id, auc_delta, canary_rps, primary_p90, canary_p90, primary_error, canary_error,
       {AUC_OK} AND traffic_ok AND latency_ok AND error_ok AS promote
FROM health h LEFT JOIN {auc_delta(_STAGE_VERSIONS)} d ON d.model_id = h.model_id AND moment = window_start"""

ROLLBACK_GATE = f"""
SELECT window_start, model_id, n_primary, primary_error, primary_p90, canary_p90, latency_bad, error_bad,
       latency_bad OR error_bad AS roll_back
FROM {window_health()}"""

STABILITY_CHECKS = f"""
SELECT *, n_ok / 900 AS ok_rps, n_error / (n_ok + n_error) AS error_share,
       n_ok >= 18 AND 50 * n_error <= n_ok + n_error AS is_stable
FROM (SELECT {window(60)} + to_minutes(ahead) AS checked_at, model_id,
             count(*) FILTER (status = '200') AS n_ok, count(*) FILTER (status <> '200') AS n_error
      FROM {REQUESTS}, (SELECT unnest(range(1, 16)) AS ahead) WHERE route = 'canary' GROUP BY ALL)"""

_ERROR_RATES = ", ".join(
    f"""coalesce(sum(increase) FILTER (route = '{route}' AND status IS DISTINCT FROM '200')
                 / nullif(sum(increase) FILTER (route = '{route}'), 0), 0) AS {route}_error"""
    for route in ("primary", "canary")
)
COUNTER_GATES = f"""
WITH traffic AS (
    SELECT {window(300)} AS window_start, model_id,
           coalesce(sum(increase) FILTER (route = 'canary' AND status = '200'), 0) / 300 AS canary_rps, {_ERROR_RATES}
    FROM {counter_increases()} WHERE metric = 'requests_total' AND route IN ('primary', 'canary') AND before IS NOT NULL
    GROUP BY 1, 2),
latency AS (
    SELECT window_start, model_id, max(p90_ms) FILTER (route = 'primary') AS primary_p90,
           max(p90_ms) FILTER (route = 'canary') AS canary_p90
    FROM ({SCRAPED_LATENCY}) GROUP BY ALL)
SELECT window_start, model_id, canary_rps, primary_error, canary_error, primary_p90, canary_p90,
       traffic_ok AND latency_ok AND error_ok AS canary_ok, latency_bad OR error_bad AS roll_back
FROM (SELECT *, {GATE_CHECKS} FROM traffic LEFT JOIN latency USING (window_start, model_id))"""
