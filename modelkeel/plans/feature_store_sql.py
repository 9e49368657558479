"""DuckDB reference queries for ``feature_store``."""

from modelkeel.plans.shared_sql import feature_select_list, utc_date

_FLOATS = feature_select_list(
    "coalesce(TRY_CAST({f} AS FLOAT), sign({f}) * 'inf'::FLOAT)"
)
_VALID_RECORDS = "batch_rows WHERE row_id IS NOT NULL AND event_ts IS NOT NULL"
_NEWEST_FIRST = "ORDER BY event_ts DESC, batch_ts DESC, record_id DESC"

SERVING_FEATURES = f"""
SELECT row_id, record_id, event_ts, event_ts + INTERVAL 24 HOUR AS expires_at, {_FLOATS}, target::BIGINT AS target
FROM {_VALID_RECORDS} QUALIFY row_number() OVER (PARTITION BY row_id {_NEWEST_FIRST}) = 1"""

FEATURE_HISTORY = f"""
SELECT row_id, event_ts, {utc_date("event_ts")} AS event_date, record_id, {_FLOATS}, target::BIGINT AS target
FROM {_VALID_RECORDS} QUALIFY row_number() OVER (PARTITION BY row_id, event_ts {_NEWEST_FIRST}) = 1"""

POINT_IN_TIME_FEATURES = f"""
SELECT prediction_id, p.row_id, ts, p.target, record_id, event_ts, {_FLOATS}
FROM prediction_log p LEFT JOIN batch_rows b ON b.row_id = p.row_id AND event_ts BETWEEN ts - INTERVAL 24 HOUR AND ts
QUALIFY row_number() OVER (PARTITION BY prediction_id {_NEWEST_FIRST}) = 1"""

LOOKUP_FRESHNESS = f"""
SELECT model_id, {utc_date("ts")} AS lookup_date, count(*) AS n_lookups, count(*) FILTER (age <= 86400) AS n_fresh,
       count(*) FILTER (age > 86400) AS n_expired, count(*) FILTER (age IS NULL) AS n_absent,
       avg(age) FILTER (age <= 86400) AS mean_age_seconds
FROM (SELECT prediction_id, model_id, ts, (epoch_us(ts) - epoch_us(max(event_ts))) / 1e6 AS age
      FROM prediction_log p LEFT JOIN batch_rows b ON b.row_id = p.row_id AND event_ts <= ts AND batch_ts <= ts
      GROUP BY prediction_id, model_id, ts)
GROUP BY ALL"""
