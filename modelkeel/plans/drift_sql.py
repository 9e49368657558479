"""DuckDB reference queries that compute exact results for ``drift``."""

from modelkeel.plans.preparation_sql import VALIDATED_LINES
from modelkeel.plans.shared_sql import (
    ACCEPTED_INSTANCES,
    FEATURE_NAMES,
    feature_select_list,
    unpivot_features,
    utc_date,
    window,
)

_BATCH_VALUES = unpivot_features("batch_rows", "batch_ts AS batch")


def _cuts(n: int = 10) -> str:
    return f"""
expected AS (SELECT * FROM {unpivot_features("training_rows")} WHERE isfinite(v)),
cuts AS (
    SELECT feature, cut_value, (row_number() OVER (PARTITION BY feature ORDER BY cut_value) - 1)::INT AS cut_no,
           count(*) OVER (PARTITION BY feature)::INT AS n_cuts,
           lead(cut_value) OVER (PARTITION BY feature ORDER BY cut_value) AS upper_cut
    FROM (SELECT DISTINCT feature,
                 CASE WHEN p % {n} = 0 THEN s[p // {n} + 1]
                      ELSE s[p // {n} + 1] + (s[p // {n} + 2] - s[p // {n} + 1]) * (p % {n} / {n}) END AS cut_value
          FROM (SELECT feature, s, unnest(range({n + 1})) * (len(s) - 1) AS p
                FROM (SELECT feature, list(v ORDER BY v) AS s FROM expected GROUP BY feature))))"""


def _comparison_ctes(relation: str = _BATCH_VALUES, n_bins: int = 10) -> str:
    """Build CTEs that compare the ``(batch, feature, v)`` rows of ``relation`` with the training data."""
    return f"""
WITH {_cuts(n_bins)},
delivered AS (SELECT batch, feature, CASE WHEN isfinite(v) THEN v END AS v FROM {relation}),
sizes AS (
    SELECT batch, feature, coalesce(any_value(n), 0) AS n_reference, count(v) AS n_batch, any_value(std) AS std,
           count(*) FILTER (v < low) AS n_below, count(*) FILTER (v > high) AS n_above,
           n_reference > 0 AND n_batch > 0 AS comparable
    FROM delivered LEFT JOIN (SELECT feature, count(*) AS n, min(v) AS low, max(v) AS high, stddev_pop(v) AS std
                              FROM expected GROUP BY feature) USING (feature)
    GROUP BY batch, feature),
steps AS (
    SELECT batch, feature, r / n_reference AS p, b / n_batch AS q, lead(v) OVER w - v AS width,
           abs(sum(r) OVER w / n_reference - sum(b) OVER w / n_batch) AS gap
    FROM (SELECT batch, feature, v, sum(side) AS r, sum(1 - side) AS b
          FROM (SELECT batch, feature, v, 1 AS side FROM expected JOIN sizes USING (feature)
                UNION ALL SELECT batch, feature, v, 0 FROM delivered WHERE v IS NOT NULL) GROUP BY ALL)
    JOIN sizes USING (batch, feature) WHERE comparable WINDOW w AS (PARTITION BY batch, feature ORDER BY v)),
distances AS (
    SELECT batch, feature, max(gap) AS ks, sum(gap * width) AS area, count(*) AS n_values,
           sum(CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
               + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2 AS divergence
    FROM steps GROUP BY ALL),
bins AS (
    SELECT batch, c.feature, cut_no AS bin_no, cut_value AS lower_cut, upper_cut, cut_no = n_cuts - 2 AS is_last,
           (SELECT count(*) FROM expected e WHERE e.feature = c.feature
                AND v >= cut_value AND (v < upper_cut OR v = upper_cut AND cut_no = n_cuts - 2)) AS in_reference,
           (SELECT count(*) FROM delivered d WHERE d.feature = c.feature AND d.batch = s.batch
                AND v >= cut_value AND (v < upper_cut OR v = upper_cut AND cut_no = n_cuts - 2)) AS in_batch
    FROM cuts c JOIN sizes s USING (feature) WHERE n_cuts >= 3 AND upper_cut IS NOT NULL),
shares AS (
    SELECT *, in_reference / n_reference AS e, in_batch / greatest(n_batch - n_below - n_above, 1) AS a,
           (in_batch + (bin_no = 0)::INT * n_below + is_last::INT * n_above) / greatest(n_batch, 1) AS a_open
    FROM bins JOIN sizes USING (batch, feature)),
indices AS (
    SELECT batch, feature, sum((a - e) * ln(a / e)) AS closed, sum((a_open - e) * ln(a_open / e)) AS open
    FROM (SELECT batch, feature, greatest(e, 1e-6) AS e, greatest(a, 1e-6) AS a, greatest(a_open, 1e-6) AS a_open
          FROM shares)
    GROUP BY ALL),
scores AS (
    SELECT *,
           coalesce(avg(ks) OVER (PARTITION BY batch) >= 0.15
                    OR avg(psi) OVER (PARTITION BY batch) >= 0.25, false) AS drift_detected
    FROM (SELECT *, CASE WHEN comparable THEN coalesce(closed, 0) END AS psi
          FROM sizes LEFT JOIN distances USING (batch, feature) LEFT JOIN indices USING (batch, feature)))"""


DECILE_CUTS = f"WITH {_cuts()} SELECT feature, cut_no, cut_value, n_cuts, n_cuts >= 3 AS usable FROM cuts"

DECILE_HISTOGRAM = f"""{_comparison_ctes()}
SELECT batch AS batch_ts, feature, bin_no, lower_cut, upper_cut, in_reference AS n_reference, in_batch AS n_batch,
       e AS reference_share, a AS batch_share
FROM shares"""

STABILITY_INDEX = f"""{_comparison_ctes()}
SELECT batch AS batch_ts, feature, n_reference, n_batch, n_below + n_above AS n_outside, psi FROM scores"""

OPEN_ENDED_STABILITY_INDEX = f"""{_comparison_ctes()}
SELECT batch AS batch_ts, feature, n_reference, n_batch, CASE WHEN comparable THEN coalesce(open, 0) END AS psi,
       CASE WHEN comparable THEN n_below / n_batch END AS below_share,
       CASE WHEN comparable THEN n_above / n_batch END AS above_share
FROM scores"""

KS_STATISTICS = f"{_comparison_ctes()} SELECT batch AS batch_ts, feature, n_reference, n_batch, ks FROM scores"

FEATURE_SCORES = f"{_comparison_ctes()} SELECT batch AS batch_ts, feature, ks, psi, drift_detected FROM scores"

BATCH_VERDICTS = f"""{_comparison_ctes()}
SELECT batch AS batch_ts, (SELECT count(*) FROM batch_rows b WHERE b.batch_ts = batch) AS n_rows,
       count(ks)::INT AS n_features,
       avg(ks) AS ks_mean, avg(psi) AS psi_mean, drift_detected
FROM scores GROUP BY batch, drift_detected"""

_FILE_ROWS = f"""(
    SELECT file_name, {feature_select_list("numbers[{i}]")} FROM {VALIDATED_LINES} WHERE verdict IN ('ok', 'bad_target'))"""
_FILE_MEANS = " UNION ALL ".join(
    f"""({_comparison_ctes(unpivot_features("used", "file_name AS batch"), n_bins)}
        SELECT batch AS file_name, {n_bins} AS n_bins, count(ks)::INT AS n, avg(ks) AS ks_mean, avg(psi) AS psi_mean,
               drift_detected AS drifted
        FROM scores GROUP BY batch, drift_detected)""" for n_bins in (5, 10, 20)
)
FILE_VERDICTS = f"""
WITH used AS MATERIALIZED {_FILE_ROWS}
SELECT file_name, n_bins, coalesce(n_used, 0) AS n_rows, n_lines - n_rows AS n_rejected, coalesce(n, 0) AS n_features,
       ks_mean, psi_mean, coalesce(drifted, false) AS drift_detected
FROM (SELECT file_name, count(*) FILTER (line_no <> 1) AS n_lines, unnest([5, 10, 20]) AS n_bins
      FROM csv_lines GROUP BY file_name)
LEFT JOIN (SELECT file_name, count(*) AS n_used FROM used GROUP BY file_name) USING (file_name)
LEFT JOIN ({_FILE_MEANS}) USING (file_name, n_bins)"""

COLUMN_REPORT = f"""{_comparison_ctes()}
SELECT *, sum(drifted::INT) OVER (PARTITION BY batch_ts) / 20 AS drifted_share, drifted_share >= 0.5 AS dataset_drift
FROM (SELECT batch AS batch_ts, feature,
             CASE WHEN n_values <= 5 THEN 'jensen_shannon' WHEN n_values > 5 THEN 'wasserstein' END AS method,
             CASE WHEN n_values <= 5 THEN sqrt(greatest(divergence, 0)) ELSE area / greatest(std, 0.001) END AS score,
             coalesce(score >= 0.1, false) AS drifted
      FROM scores)"""

_SHIFTED_VALUES = f"""(
    SELECT batch, feature, CASE WHEN feature[2:]::INT % 2 = 0 THEN v + batch ELSE v END AS v
    FROM ({unpivot_features("training_rows")} UNION ALL SELECT unnest({FEATURE_NAMES}), NULL),
         (SELECT unnest([0, 0.5, 0.7])::DOUBLE AS batch))"""
SHIFT_BACKTEST = f"""{_comparison_ctes(_SHIFTED_VALUES)}
SELECT batch AS shift_size, feature, ks, psi, drift_detected FROM scores"""

_SERVED_VALUES = f"""(
    SELECT {window(3600)} AS batch, unnest(feature_order) AS feature, unnest(instance) AS v
    FROM {ACCEPTED_INSTANCES}, served_models WHERE route = 'primary')"""
SERVING_SKEW = f"""{_comparison_ctes(_SERVED_VALUES)}
SELECT batch AS hour_start, feature, n_batch AS n_served, n_reference, ks,
       CASE WHEN comparable THEN (n_below + n_above) / n_batch END AS outside_share
FROM scores"""

DAILY_SCORE_DRIFT = f"""
WITH scores AS (SELECT model_id, {utc_date("ts")} AS score_date, probability
                FROM (SELECT DISTINCT * FROM prediction_log) WHERE probability BETWEEN 0 AND 1),
pooled AS (SELECT *, 1 AS today FROM scores UNION ALL SELECT model_id, score_date + 1, probability, 0 FROM scores)
SELECT model_id, score_date, count(*) FILTER (today = 1) AS n, count(*) - n AS n_previous,
       avg(probability) FILTER (today = 1) AS mean_probability, max(gap) AS ks
FROM (SELECT *, abs(sum(today) OVER up_to / nullif(sum(today) OVER whole, 0)
                    - sum(1 - today) OVER up_to / nullif(sum(1 - today) OVER whole, 0)) AS gap
      FROM pooled
      WINDOW whole AS (PARTITION BY model_id, score_date),
             up_to AS (PARTITION BY model_id, score_date ORDER BY probability))
GROUP BY model_id, score_date HAVING n > 0"""

GAUGE_HISTORY = """
WITH points AS (
    SELECT model_id, ts, max(sample_value) FILTER (metric = 'drift_ks_mean') AS ks_mean,
           max(sample_value) FILTER (metric = 'drift_psi_mean') AS psi_mean,
           coalesce(ks_mean >= 0.15 OR psi_mean >= 0.25, false) AS drift_detected
    FROM metric_samples WHERE metric IN ('drift_ks_mean', 'drift_psi_mean') AND isfinite(sample_value)
    GROUP BY model_id, ts),
numbered AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY ts) AS place FROM points)
SELECT * EXCLUDE (place), avg(ks_mean) OVER last_day AS ks_avg_24h, avg(psi_mean) OVER last_day AS psi_avg_24h,
       place - max(CASE WHEN drift_detected THEN 0
                        ELSE place END) OVER (PARTITION BY model_id ORDER BY ts) AS alarm_streak
FROM numbered WINDOW last_day AS (PARTITION BY model_id ORDER BY epoch_us(ts) RANGE 86399999999 PRECEDING)"""

BATCH_PROFILE = f"""
SELECT batch AS batch_ts, feature, count(*) AS n_rows, count(*) - count(v) AS n_null,
       count(*) FILTER (isnan(v)) AS n_nan,
       count(*) FILTER (isinf(v)) AS n_infinite, count(x) AS n_finite, count(DISTINCT x) AS n_distinct,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS std
FROM (SELECT *, CASE WHEN isfinite(v) THEN v END AS x FROM {_BATCH_VALUES}) GROUP BY ALL"""
