"""DuckDB reference queries for the ``registry`` plans."""

from modelkeel.plans.shared_sql import (
    EVENTS,
    FINAL_STAGE_VERSIONS,
    REQUESTS,
    versions_by_stage,
)


def _versions(dirs_column: str) -> str:
    versions = f"[x::BIGINT FOR x IN coalesce({dirs_column}, []) IF regexp_full_match(x, '[0-9]{{1,18}}')]"
    return f"list_reverse_sort(list_distinct({versions}))"


# Deployments with version numbers parsed from their directory names, in descending order.
VERSIONED = f"(SELECT *, {_versions('canary_dirs')} AS canary, {_versions('prod_dirs')} AS prod FROM deployments)"

NEXT_VERSIONS = f"""
SELECT model_id, coalesce(canary[1], 0) + 1 AS next_canary_version, prod[1] AS prod_version,
       prod[2] AS previous_prod_version,
       (SELECT coalesce(max(model_version), 0)::BIGINT + 1 FROM stage_events e
        WHERE e.model_id = d.model_id) AS next_registry_version
FROM {VERSIONED} d"""

_PROMOTIONS = (
    f"(SELECT model_id, seq AS moment FROM {EVENTS} WHERE stage = 'Production')"
)
_VERSIONS_BEFORE_PROMOTIONS = versions_by_stage(_PROMOTIONS, "seq < moment")
_CHANGES = f"""(
    SELECT model_id, model_version, event_id, stage, false AS implied, ts, seq, run_id FROM {EVENTS}
    UNION ALL
    SELECT e.model_id, h.model_version, event_id, 'Archived', true, ts, seq, NULL
    FROM {EVENTS} e JOIN {_VERSIONS_BEFORE_PROMOTIONS} h ON h.model_id = e.model_id AND moment = seq
    WHERE h.stage = 'Production' AND h.model_version <> e.model_version)"""

STAGE_INTERVALS = f"""
SELECT model_id, model_version, event_id, stage, implied, ts AS valid_from,
       lead(ts) OVER (PARTITION BY model_id, model_version ORDER BY seq) AS valid_to
FROM {_CHANGES}"""

CURRENT_VERSIONS = f"""
SELECT model_id, model_version, last(stage ORDER BY seq) AS stage,
       last(run_id ORDER BY seq) FILTER (NOT implied) AS run_id,
       min(ts) AS created_at, max(ts) AS updated_at, count(*) FILTER (NOT implied) AS n_events
FROM {_CHANGES} GROUP BY model_id, model_version"""

STAGE_METRICS = f"""
SELECT h.model_id, stage, model_version, run_id, metrics['test_auc'] AS test_auc, metrics['test_acc'] AS test_acc
FROM {FINAL_STAGE_VERSIONS} h LEFT JOIN runs USING (run_id)"""

_STAGE_VERSIONS = versions_by_stage(
    "(SELECT DISTINCT model_id, ts AS moment FROM request_log)", "e.ts <= moment"
)
REQUESTS_BY_VERSION = f"""
SELECT r.model_id, route, coalesce(model_version, -1) AS model_version, count(*) AS n_requests,
       count(*) FILTER (status <> '200') AS n_error, avg(latency_ms) FILTER (isfinite(latency_ms)) AS mean_latency_ms,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {REQUESTS} r LEFT JOIN {_STAGE_VERSIONS} h
  ON h.model_id = r.model_id AND moment = ts AND stage = CASE route WHEN 'primary' THEN 'Production' ELSE 'Staging' END
WHERE route IN ('primary', 'canary') GROUP BY 1, 2, 3"""
