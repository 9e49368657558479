"""DuckDB reference queries for the ``outbound`` plans."""

from modelkeel.plans.registry_sql import CURRENT_VERSIONS, STAGE_METRICS, VERSIONED
from modelkeel.plans.scoring_sql import TRAFFIC_SETTINGS
from modelkeel.plans.shared_sql import EVENTS

MODEL_CARDS = f"""
SELECT v.model_id, model_name, model_version, stage, v.run_id, experiment, start_time AS trained_at,
       metrics['test_auc'] AS test_auc, metrics['test_acc'] AS test_acc,
       CASE WHEN params IS NOT NULL THEN coalesce(
           array_to_string([name || '=' || params[name] FOR name IN list_sort(map_keys(params))], '; '), '')
       END AS settings
FROM ({CURRENT_VERSIONS}) v
LEFT JOIN runs r ON r.run_id = v.run_id
LEFT JOIN deployments d ON d.model_id = v.model_id"""

SERVING_GAUGES = f"""
SELECT * FROM (
    SELECT model_id, 'model_version' AS metric, 'primary' AS route, NULL AS stage, prod[1]::DOUBLE AS sample_value
    FROM {VERSIONED}
    UNION ALL SELECT model_id, 'model_version', 'canary', NULL, canary[1] FROM {VERSIONED}
    UNION ALL SELECT model_id, 'model_test_auc', NULL, stage, test_auc FROM ({STAGE_METRICS})
    UNION ALL SELECT model_id, 'model_test_acc', NULL, stage, test_acc FROM ({STAGE_METRICS})
    UNION ALL SELECT model_id, 'canary_traffic_percent', NULL, NULL, canary_percent FROM ({TRAFFIC_SETTINGS}))
WHERE sample_value IS NOT NULL"""

NOTIFICATIONS = f"""
SELECT * FROM (
    SELECT 'run-' || run_id AS message_id, coalesce(end_time, start_time) AS ts, model_id,
           CASE WHEN status IN ('FAILED', 'KILLED') THEN 'run_failed'
                WHEN run_name = 'drift_check' AND lower(tags['drift_detected']) = 'true' THEN 'drift_detected'
                WHEN run_name = 'train' AND status = 'FINISHED' THEN 'training_finished' END AS kind,
           json_merge_patch('{{}}', json_object('experiment', experiment, 'run_name', run_name))::VARCHAR AS details
    FROM runs
    UNION ALL
    SELECT 'event-' || event_id, ts, model_id,
           CASE WHEN model_version < before THEN 'rolled_back'
                WHEN model_version IS DISTINCT FROM before THEN 'promoted' END,
           json_merge_patch(
               '{{}}', json_object('model_version', model_version::VARCHAR, 'previous_version', before::VARCHAR)
           )::VARCHAR
    FROM (SELECT *, lag(model_version) OVER (PARTITION BY model_id ORDER BY seq) AS before
          FROM {EVENTS} WHERE stage = 'Production'))
WHERE kind IS NOT NULL"""
