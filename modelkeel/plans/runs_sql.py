"""DuckDB reference queries for the ``runs`` plans."""

_FINISHED_TRAINING_RUNS = "(SELECT * FROM runs WHERE run_name = 'train' AND status = 'FINISHED' AND model_id IS NOT NULL)"

LATEST_RUNS = """
SELECT experiment, row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id)::INT AS run_rank,
       run_id,
       start_time, end_time, status, params['hidden_units'] AS hidden_units, metrics['test_auc'] AS test_auc,
       metrics['test_acc'] AS test_acc
FROM runs QUALIFY run_rank <= 50"""

RUN_DIFFERENCES = f"""
WITH pairs AS (
    SELECT model_id, lag(run_id) OVER w AS run_a, run_id AS run_b, lag(params) OVER w AS params_a, params AS params_b,
           lag(metrics) OVER w AS metrics_a, metrics AS metrics_b
    FROM {_FINISHED_TRAINING_RUNS} WINDOW w AS (PARTITION BY model_id ORDER BY start_time, run_id) QUALIFY run_a IS NOT NULL),
named AS (
    SELECT *, 'param' AS kind, unnest(list_distinct(list_concat(map_keys(params_a), map_keys(params_b)))) AS entry_name
    FROM pairs
    UNION ALL SELECT *, 'metric', unnest(list_distinct(list_concat(map_keys(metrics_a), map_keys(metrics_b))))
              FROM pairs),
valued AS (
    SELECT model_id, run_a, run_b, kind, entry_name,
           CASE kind WHEN 'param' THEN params_a[entry_name] END AS text_a,
           CASE kind WHEN 'param' THEN params_b[entry_name] END AS text_b,
           CASE kind WHEN 'metric' THEN metrics_a[entry_name] END AS number_a,
           CASE kind WHEN 'metric' THEN metrics_b[entry_name] END AS number_b
    FROM named)
SELECT *, number_b - number_a AS delta,
       CASE WHEN text_a IS NULL AND number_a IS NULL THEN 'added'
            WHEN text_b IS NULL AND number_b IS NULL THEN 'removed'
            WHEN text_a = text_b OR number_a = number_b THEN 'same' ELSE 'changed' END AS difference
FROM valued WHERE coalesce(text_a, text_b) IS NOT NULL OR coalesce(number_a, number_b) IS NOT NULL"""

ARCHITECTURE_SUMMARY = """
SELECT experiment, coalesce(params['hidden_units'], 'none') AS hidden_units, count(*) AS n_runs,
       count(*) FILTER (status = 'FINISHED') AS n_finished, count(auc) AS n_scored, avg(auc) AS mean_auc,
       max(auc) AS best_auc,
       first(run_id ORDER BY auc DESC, run_id) FILTER (auc IS NOT NULL) AS best_run_id
FROM (SELECT *, CASE WHEN status = 'FINISHED' AND isfinite(metrics['test_auc']) THEN metrics['test_auc'] END AS auc
      FROM runs)
WHERE run_name = 'train' GROUP BY 1, 2"""

RETRAIN_LINEAGE = f"""
SELECT c.run_id AS check_run_id, c.model_id, c.start_time AS checked_at, b.run_id AS before_run_id,
       a.run_id AS after_run_id,
       b.metrics['test_auc'] AS auc_before, a.metrics['test_auc'] AS auc_after,
       (epoch_us(a.start_time) - epoch_us(c.start_time)) / 1e6 AS wait_seconds
FROM (SELECT * FROM runs WHERE run_name = 'drift_check' AND lower(tags['drift_detected']) = 'true') c
LEFT JOIN LATERAL (SELECT * FROM {_FINISHED_TRAINING_RUNS} t WHERE t.model_id = c.model_id AND t.start_time < c.start_time
                   ORDER BY t.start_time DESC, t.run_id DESC LIMIT 1) b ON true
LEFT JOIN LATERAL (SELECT * FROM {_FINISHED_TRAINING_RUNS} t WHERE t.model_id = c.model_id AND t.start_time >= c.start_time
                   ORDER BY t.start_time, t.run_id LIMIT 1) a ON true"""

INFERENCE_RUNS = """
SELECT DISTINCT request_id, model_id, 'inference' AS run_name, ts AS start_time,
       batch_size::VARCHAR AS batch_size_param,
       CASE WHEN isfinite(latency_ms) THEN latency_ms END AS latency_metric, route AS route_tag
FROM request_log WHERE status = '200'"""
