"""DuckDB reference queries for the ``preparation`` plans."""

from modelkeel.plans.shared_sql import (
    FEATURE_LIST,
    FEATURE_NAMES,
    FLOAT_MAX,
    SPLIT,
    bucket,
    feature_select_list,
    unpivot_features,
)

_SCALE = "CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END"
_FINITE = "CASE WHEN isfinite(v) THEN v END AS x"

SPLIT_EXAMPLES = (
    f"SELECT row_id, {SPLIT} AS split, {FEATURE_LIST}, target FROM training_rows"
)

SPLIT_AUDIT = f"""
SELECT split, count(*) AS n_rows, n_rows / (SELECT count(*) FROM training_rows) AS row_share,
       avg(target) FILTER (target IN (0, 1)) AS positive_rate, count(*) FILTER (n_splits > 1) AS n_leaked
FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY {FEATURE_LIST}) AS n_splits FROM ({SPLIT_EXAMPLES}))
GROUP BY split"""

VALIDATED_LINES = rf"""(
    SELECT *, CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN fields = {[*FEATURE_NAMES, "target"]} THEN 'header'
                   WHEN len(fields) <> 21 THEN 'field_count' WHEN first_bad IS NOT NULL THEN 'bad_number'
                   WHEN fields[21] NOT IN ('0', '1') THEN 'bad_target' ELSE 'ok' END AS verdict
    FROM (SELECT *,
                 list_min([i FOR i IN range(1, 21) IF numbers[i] IS NULL
                   AND lower(fields[i]) NOT IN ('', 'nan')]) AS first_bad
          FROM (SELECT *,
                       [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                             AND isfinite(TRY_CAST(x AS DOUBLE))
                                THEN TRY_CAST(x AS DOUBLE) END FOR x IN fields[1:20]] AS numbers
                FROM (SELECT *, [trim(x, ' ') FOR x IN string_split(line_text, ',')] AS fields FROM csv_lines
                      WHERE line_no <> 1))))"""

CSV_VERDICTS = f"""
SELECT file_name, line_no, verdict, len(fields)::INT AS n_fields,
       CASE verdict WHEN 'bad_number' THEN 'f' || (first_bad - 1) WHEN 'bad_target' THEN 'target' END AS bad_column,
       CASE WHEN verdict = 'ok' THEN 20 - list_count(numbers) END::INT AS n_missing
FROM {VALIDATED_LINES}"""

PROCESSED_EXAMPLES = f"""
WITH kept AS (SELECT * FROM {VALIDATED_LINES} WHERE verdict = 'ok'),
fitted AS (
    SELECT list(mean ORDER BY i) AS means, list(scale ORDER BY i) AS scales
    FROM (SELECT i, avg(x) AS mean, {_SCALE} AS scale
          FROM (SELECT generate_subscripts(numbers, 1) AS i, unnest(numbers) AS x FROM kept WHERE folder = 'train')
          GROUP BY i))
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id, file_name, line_no, folder AS split,
       {feature_select_list("(numbers[{i}] - means[{i}]) / scales[{i}]")}, fields[21]::INT AS target
FROM kept, fitted"""

FITTED_SCALER = f"""
SELECT feature, feature[2:]::INT AS feature_no, count(x) AS n, count(row_id) - n AS n_missing, avg(x) AS mean,
       {_SCALE} AS scale
FROM (SELECT unnest({FEATURE_NAMES}) AS feature)
LEFT JOIN (SELECT *, {_FINITE} FROM {unpivot_features("training_rows", "row_id")} WHERE {bucket("row_id")} < 60)
  USING (feature)
GROUP BY feature"""

_FEATURE_INDEX = "[list_position(feature_order, '{f}')]"
_SCALED = f"CASE WHEN isfinite({{f}}) THEN ({{f}} - scaler_mean{_FEATURE_INDEX}) / scaler_scale{_FEATURE_INDEX} END"
SCALED_BATCHES = f"""
SELECT record_id, batch_ts, {feature_select_list(_SCALED)}, target
FROM batch_rows, served_models WHERE route = 'primary'"""

RUNNING_SCALER = f"""
SELECT b.batch_ts, feature, count(x) AS n, avg(x) AS mean, {_SCALE} AS scale
FROM (SELECT DISTINCT batch_ts FROM batch_rows) b
JOIN (SELECT *, {_FINITE} FROM ({unpivot_features("batch_rows", "batch_ts")} UNION ALL BY NAME {unpivot_features("training_rows")})) v
  ON v.batch_ts IS NULL OR v.batch_ts <= b.batch_ts
GROUP BY ALL"""

INPUT_VECTORS = f"""
SELECT row_id, [[{FEATURE_LIST}][name[2:]::INT + 1]::FLOAT FOR name IN feature_order] AS features, target AS label
FROM training_rows, served_models
WHERE route = 'primary' AND target IN (0, 1)
  AND list_bool_and([coalesce(abs(x) <= {FLOAT_MAX}, false) FOR x IN [{FEATURE_LIST}]])"""

FEATURE_VALUES = f"""
SELECT record_id, batch_ts, feature, v AS feature_value,
       CASE WHEN v IS NULL THEN 'null' WHEN isnan(v) THEN 'nan' WHEN isinf(v) THEN 'infinite'
            ELSE 'finite' END AS value_kind
FROM {unpivot_features("batch_rows", "record_id, batch_ts")}"""
