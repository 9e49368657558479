"""DuckDB reference queries for the ``scoring`` plans."""

from modelkeel.plans.shared_sql import (
    ALL_FINITE,
    FEATURE_LIST,
    PARSED_REQUESTS,
    REQUESTS,
    auc,
    bucket,
    scored,
)

REQUEST_STATUSES = f"""
SELECT request_id,
       CASE WHEN n_instances IS NULL THEN '422' WHEN n_instances = 0 OR n_wrong_length > 0 THEN '400'
            ELSE '200' END AS status,
       n_instances, n_wrong_length
FROM (SELECT request_id, len(instances)::INT AS n_instances,
             len([x FOR x IN instances IF len(x) <> 20])::INT AS n_wrong_length
      FROM {PARSED_REQUESTS})"""

REQUEST_INSTANCES = f"""
SELECT *, len(features)::INT AS n_values
FROM (SELECT request_id, (generate_subscripts(instances, 1) - 1)::INT AS instance_no, ts,
             unnest(instances)::FLOAT[] AS features
      FROM {PARSED_REQUESTS})"""


def _scored_rows(routes: str) -> str:
    return scored(f"""(
        SELECT record_id, batch_ts, target, route,
               [[{FEATURE_LIST}][name[2:]::INT + 1] FOR name IN feature_order] AS instance
        FROM batch_rows, served_models WHERE route IN ({routes}) AND {ALL_FINITE})""")


BATCH_SCORES = f"""
SELECT record_id, b.batch_ts, row_id, probability, (probability >= 0.5)::INT AS predicted
FROM batch_rows b LEFT JOIN {_scored_rows("'primary'")} USING (record_id)"""

SHADOW_COMPARISON = f"""
WITH scores AS MATERIALIZED {_scored_rows("'primary', 'canary'")},
aucs AS {auc("scores WHERE target IN (0, 1)", "batch_ts, route")}
SELECT p.batch_ts, count(*) AS n_scored,
       count(*) FILTER ((p.probability >= 0.5) <> (c.probability >= 0.5)) AS n_disagree,
       avg(abs(p.probability - c.probability)) AS mean_abs_gap, count(*) FILTER (p.target IN (0, 1)) AS n_labelled,
       (SELECT auc FROM aucs a WHERE a.batch_ts = p.batch_ts AND a.route = 'primary') AS primary_auc,
       (SELECT auc FROM aucs a WHERE a.batch_ts = p.batch_ts AND a.route = 'canary') AS canary_auc
FROM scores p JOIN scores c USING (record_id) WHERE p.route = 'primary' AND c.route = 'canary' GROUP BY p.batch_ts"""

_REQUESTS_WITH_PERCENT = f"""(
    SELECT request_id, r.model_id, route, coalesce(c.canary_percent, 10) AS canary_percent
    FROM {REQUESTS} r LEFT JOIN (SELECT * FROM traffic_changes WHERE canary_percent BETWEEN 0 AND 100) c
      ON c.model_id = r.model_id AND c.ts <= r.ts
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.ts DESC, change_id DESC) = 1)"""

ASSIGNED_ROUTES = f"""
SELECT request_id, model_id, canary_percent,
       CASE WHEN {bucket("request_id")} < canary_percent THEN 'canary' ELSE 'primary' END AS assigned_route
FROM {_REQUESTS_WITH_PERCENT}"""

SHARE_AUDIT = f"""
SELECT model_id, canary_percent, count(*) AS n_requests, count(*) FILTER (route = 'canary') AS n_canary,
       100 * n_canary / n_requests AS observed_percent, n_requests * canary_percent / 100 AS expected_canary
FROM {_REQUESTS_WITH_PERCENT} WHERE route IN ('primary', 'canary') GROUP BY model_id, canary_percent"""

TRAFFIC_SETTINGS = """
WITH changes AS (SELECT DISTINCT *, coalesce(canary_percent BETWEEN 0 AND 100, false) AS accepted FROM traffic_changes)
SELECT model_id, coalesce(last(canary_percent ORDER BY ts, change_id) FILTER (accepted), 10) AS canary_percent,
       max(ts) FILTER (accepted) AS set_at, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected
FROM deployments FULL JOIN changes USING (model_id) GROUP BY ALL"""
