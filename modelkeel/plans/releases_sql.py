"""DuckDB reference queries for the ``releases`` plans."""

from modelkeel.plans.gates_sql import AUC_OK, STABILITY_CHECKS
from modelkeel.plans.registry_sql import VERSIONED
from modelkeel.plans.shared_sql import (
    FINAL_STAGE_VERSIONS,
    REQUESTS,
    auc_delta,
    route_health,
    window,
)

PROMOTIONS = f"""
SELECT model_id, 'promoted' AS outcome, canary[1] AS source_version, prod[1] AS last_good_version,
       CASE WHEN list_contains(prod, canary[1]) THEN prod[1] + 1 ELSE canary[1] END AS new_version,
       model_version AS registry_version
FROM {VERSIONED} LEFT JOIN (SELECT * FROM {FINAL_STAGE_VERSIONS} WHERE stage = 'Staging') USING (model_id)
WHERE len(canary) > 0
UNION ALL SELECT model_id, 'no_canary', NULL, NULL, NULL, NULL FROM {VERSIONED} WHERE len(canary) = 0"""

ROLLBACKS = f"""
SELECT model_id, CASE WHEN target IS NULL THEN 'not_enough_versions' WHEN list_contains(prod, target) THEN 'rolled_back'
                      ELSE 'target_missing' END AS outcome,
       CASE WHEN remembered IS NOT NULL THEN 'state' WHEN target IS NOT NULL THEN 'previous' END AS target_source,
       target AS target_version, CASE WHEN outcome = 'rolled_back' THEN prod[1] + 1 END AS new_version
FROM (SELECT *,
             CASE WHEN json_valid(state_json) THEN json_extract_string(state_json, '$.last_good_prod_dir_version')
                  END AS field,
             CASE WHEN regexp_full_match(field, '[0-9]{{1,18}}') THEN field::BIGINT END AS remembered,
             coalesce(remembered, prod[2]) AS target
      FROM {VERSIONED})"""

_RECENT_HEALTH = route_health(
    f"""(SELECT * FROM deployments LEFT JOIN (
            SELECT * FROM {REQUESTS} WHERE ts > (SELECT max(ts) FROM request_log) - INTERVAL 5 MINUTE)
              USING (model_id))""",
    "model_id",
)

PROMOTION_DECISIONS = f"""
SELECT model_id, {AUC_OK} AS auc_ok, traffic_ok, latency_ok, error_ok,
       auc_ok AND traffic_ok AND latency_ok AND error_ok AS promote,
       CASE WHEN promote THEN p.new_version END AS new_version
FROM {_RECENT_HEALTH} LEFT JOIN {auc_delta(FINAL_STAGE_VERSIONS)} USING (model_id) JOIN ({PROMOTIONS}) p USING (model_id)"""

ROLLBACK_DECISIONS = f"""
SELECT h.model_id, primary_error, primary_p90, canary_p90, latency_bad OR error_bad AS roll_back,
       coalesce(outcome, 'kept') AS outcome, target_version, new_version
FROM {_RECENT_HEALTH} h LEFT JOIN ({ROLLBACKS}) r ON r.model_id = h.model_id AND (latency_bad OR error_bad)"""


def _with_first_stable_check(rollouts: str, start_time: str, output_column: str) -> str:
    return f"""(SELECT *, (SELECT min(checked_at) FROM stable s WHERE s.model_id = r.model_id
                           AND checked_at BETWEEN {start_time} AND {start_time} + INTERVAL 30 MINUTE) AS {output_column}
                           FROM {rollouts} r)"""


ROLLOUTS = f"""
WITH stable AS (SELECT * FROM ({STABILITY_CHECKS}) WHERE is_stable),
started AS (SELECT DISTINCT model_id, {window(3600)} AS started_at FROM request_log WHERE route = 'canary'),
to_10 AS {_with_first_stable_check("started", "started_at", "at_10")},
to_25 AS {_with_first_stable_check("to_10", "at_10 + INTERVAL 1 MINUTE", "at_25")},
to_50 AS {_with_first_stable_check("to_25", "at_25 + INTERVAL 1 MINUTE", "at_50")},
to_100 AS {_with_first_stable_check("to_50", "at_50 + INTERVAL 1 MINUTE", "at_100")}
SELECT model_id, started_at, [0, 10, 25, 50, 100][1 + list_count([at_10, at_25, at_50, at_100])] AS percent_reached,
       coalesce(at_100, at_50, at_25, at_10) AS reached_at,
       CASE WHEN at_100 IS NULL THEN 'timed_out' WHEN lower(promote_approved) = 'true' THEN 'promote'
            ELSE 'not_approved' END AS outcome
FROM to_100 LEFT JOIN deployments USING (model_id)"""
