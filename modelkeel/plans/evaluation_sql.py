"""DuckDB reference queries that compute exact results for ``evaluation``."""

from modelkeel.plans.shared_sql import LABELLED_PREDICTIONS, auc, utc_date


def confusion_matrix(threshold: str) -> str:
    """Build the SQL aggregates for the four confusion matrix cells at ``threshold``."""
    cells = {"tp": (">=", 1), "fp": (">=", 0), "fn": ("<", 1), "tn": ("<", 0)}
    return ", ".join(
        f"count(*) FILTER (probability BETWEEN 0 AND 1 AND probability {operator} {threshold} AND target = {target})"
        f" AS {cell}"
        for cell, (operator, target) in cells.items()
    )


_F1 = "2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score"

VERSION_METRICS = f"""
SELECT model_id, model_version, n, n_positive, auc, (tp + tn) / n AS accuracy,
       tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score, {_F1}
FROM {auc(LABELLED_PREDICTIONS, "model_id, model_version")}
JOIN (SELECT model_id, model_version, {confusion_matrix("0.5")} FROM {LABELLED_PREDICTIONS} GROUP BY ALL)
  USING (model_id, model_version)"""

POPULATION_AUC = f"""
WITH members AS (SELECT 'all' AS population, * FROM {LABELLED_PREDICTIONS}
                 UNION ALL SELECT route, * FROM {LABELLED_PREDICTIONS} WHERE route IN ('primary', 'canary'))
SELECT population, coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative,
       coalesce(n_scores, 0) AS n_scores, auc
FROM (SELECT unnest(['all', 'primary', 'canary']) AS population)
LEFT JOIN {auc("members", "population")} USING (population)"""

MODEL_AUC = f"SELECT model_id, n_positive, n_negative, auc FROM {auc(LABELLED_PREDICTIONS, 'model_id')}"

DAILY_LOG_LOSS = f"""
SELECT model_id, {utc_date("ts")} AS score_date, count(*) AS n,
       avg(-target * ln(p) - (1 - target) * ln(1 - p)) AS log_loss,
       avg(probability) AS mean_probability, avg(target) AS positive_rate
FROM (SELECT *, least(greatest(probability, 1e-7), 1 - 1e-7) AS p FROM {LABELLED_PREDICTIONS}) GROUP BY ALL"""

ROC_CURVES = f"""
SELECT model_id, point_no, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr,
       tp / (tp + fp) AS precision_score
FROM (SELECT DISTINCT model_id, dense_rank() OVER above AS point_no, probability AS threshold,
             sum(target) OVER above::BIGINT AS tp, sum(1 - target) OVER above::BIGINT AS fp,
             sum(target) OVER whole AS positives, sum(1 - target) OVER whole AS negatives
      FROM {LABELLED_PREDICTIONS}
      WINDOW whole AS (PARTITION BY model_id), above AS (PARTITION BY model_id ORDER BY probability DESC))"""

THRESHOLD_SWEEP = f"""
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY f1_score DESC, threshold_pct) = 1 AS is_best
FROM (SELECT model_id, threshold_pct, {confusion_matrix("threshold_pct / 100")}, {_F1}
      FROM {LABELLED_PREDICTIONS}, (SELECT unnest(range(5, 100, 5))::INT AS threshold_pct) GROUP BY model_id, threshold_pct)"""

ROUTE_COMPARISON = f"""
SELECT model_id, coalesce(max(n) FILTER (route = 'primary'), 0) AS n_primary,
       coalesce(max(n) FILTER (route = 'canary'), 0) AS n_canary,
       max(auc) FILTER (route = 'primary') AS primary_auc, max(auc) FILTER (route = 'canary') AS canary_auc,
       coalesce(canary_auc - primary_auc >= -0.005 - 1e-9, true) AS auc_ok
FROM {auc(LABELLED_PREDICTIONS, "model_id, route")} WHERE route IN ('primary', 'canary') GROUP BY model_id"""
