"""SQL fragments shared by the DuckDB reference queries.

The queries favour clarity over performance and use joins and window functions that would not scale.
They share no logic with the Spark code, so they can serve as an independent test oracle.
"""

FEATURE_NAMES = [f"f{index}" for index in range(20)]
FEATURE_LIST = ", ".join(FEATURE_NAMES)
ALL_FINITE = " AND ".join(f"isfinite({name})" for name in FEATURE_NAMES)
FLOAT_MAX = "3.4028235e38"
LATENCY_BUCKET_BOUNDS = "[5, 10, 25, 50, 100, 200, 500, 1000]"

REQUESTS = (
    "(SELECT DISTINCT * REPLACE (coalesce(route, 'none') AS route) FROM request_log)"
)
ON_TIME_REQUESTS = (
    f"(SELECT * FROM {REQUESTS} WHERE logged_at <= ts + INTERVAL 10 MINUTE)"
)
LABELLED_PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log WHERE probability BETWEEN 0 AND 1 AND target IN (0, 1))"
EVENTS = (
    "(SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY ts, event_id) AS seq "
    "FROM (SELECT DISTINCT * FROM stage_events))"
)


def feature_select_list(template: str) -> str:
    """Build a select list by formatting the template with each feature's name ``{f}`` and 1-based index ``{i}``."""
    return ", ".join(
        f"{template.format(f=name, i=index)} AS {name}"
        for index, name in enumerate(FEATURE_NAMES, 1)
    )


def bucket(column: str) -> str:
    """Return SQL that hashes an ID column into a bucket from 0 to 99."""
    return f"(('0x' || substr(md5({column}::VARCHAR), 1, 8))::BIGINT % 100)"


SPLIT = f"CASE WHEN {bucket('row_id')} < 60 THEN 'train' WHEN {bucket('row_id')} < 80 THEN 'val' ELSE 'test' END"


def window(seconds: int, column: str = "ts") -> str:
    """Return SQL that floors a timestamp to the start of its UTC tumbling window of the given length."""
    return f"({column} - to_microseconds(epoch_us({column}) % {seconds * 1_000_000}))"


def utc_date(column: str) -> str:
    """Return SQL for the UTC date of a timestamp column."""
    return f"make_timestamp(epoch_us({column}))::DATE"


def unpivot_features(table: str, id_columns: str = "") -> str:
    """Return SQL that unpivots a table into the ID columns, ``feature`` and its value ``v``."""
    select_prefix = f"{id_columns}, " if id_columns else ""
    return f"(SELECT {select_prefix}unnest({FEATURE_NAMES}) AS feature, unnest([{FEATURE_LIST}]) AS v FROM {table})"


def auc(predictions: str, group_keys: str) -> str:
    """Return SQL for class counts and ``auc`` per group, using the rank-sum formula."""
    return f"""(
    SELECT {group_keys}, count(*) AS n, count(*) FILTER (target = 1) AS n_positive, n - n_positive AS n_negative,
           count(DISTINCT probability) AS n_scores,
           (sum(midrank) FILTER (target = 1) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY probability)
                    + (count(*) OVER (PARTITION BY {group_keys}, probability) - 1) / 2 AS midrank FROM {predictions})
    GROUP BY {group_keys})"""


def bucket_quantile(latencies: str, percentile: int) -> str:
    """Return SQL that estimates a percentile of a latency list by interpolating within fixed histogram buckets."""
    bounds = [5, 10, 25, 50, 100, 200, 500, 1000]
    rank = f"(len({latencies}) * {percentile} / 100)"
    cum_counts = {0: "0"} | {
        bound: f"len([x FOR x IN {latencies} IF x <= {bound}])" for bound in bounds
    }
    cases = " ".join(
        f"WHEN {cum_counts[high]} >= {rank} "
        f"THEN {low} + {high - low} * ({rank} - {cum_counts[low]}) / ({cum_counts[high]} - {cum_counts[low]})"
        for low, high in zip([0, *bounds], bounds)
    )
    return f"(CASE WHEN coalesce(len({latencies}), 0) = 0 THEN NULL {cases} ELSE 1000 END)::DOUBLE"


def route_health(requests: str, group_keys: str) -> str:
    """Return SQL for primary and canary traffic, error rates, p90 latency and gate checks per group."""
    route_aggregates = ", ".join(
        f"""count(*) FILTER (route = '{route}') AS n_{route},
            coalesce(avg((status <> '200')::INT) FILTER (route = '{route}'), 0) AS {route}_error,
            list(latency_ms) FILTER (route = '{route}' AND isfinite(latency_ms)) AS {route}_latencies"""
        for route in ("primary", "canary")
    )
    return f"""(
    SELECT *, {GATE_CHECKS}
    FROM (SELECT *, {bucket_quantile("primary_latencies", 90)} AS primary_p90,
                 {bucket_quantile("canary_latencies", 90)} AS canary_p90
          FROM (SELECT {group_keys}, count(*) FILTER (route = 'canary' AND status = '200') / 300 AS canary_rps, {route_aggregates}
                FROM {requests} GROUP BY {group_keys})))"""


GATE_CHECKS = """
    canary_rps >= 0.02 - 1e-9 AS traffic_ok,
    coalesce(canary_p90 <= 1.1 * primary_p90 + 1e-9, true) AS latency_ok,
    canary_error <= 0.01 + 1e-9 AND canary_error <= 1.2 * primary_error + 1e-9 AS error_ok,
    coalesce(primary_p90 > 1.3 * canary_p90 + 1e-9, false) AS latency_bad,
    primary_error > 0.05 + 1e-9 AS error_bad"""


def window_health(requests: str = REQUESTS) -> str:
    """Return SQL for ``route_health`` per model and five-minute window."""
    routed_requests = f"(SELECT *, {window(300)} AS window_start FROM {requests} WHERE route IN ('primary', 'canary'))"
    return route_health(routed_requests, "window_start, model_id")


def versions_by_stage(as_of_points: str, event_filter: str) -> str:
    """Return SQL for the Production and highest Staging version per ``model_id`` and ``moment``.

    Only stage events that match ``event_filter`` are considered.
    """
    return f"""(
    SELECT model_id, moment, stage, model_version, run_id
    FROM (SELECT m.moment, e.*,
                 max(seq) FILTER (stage = 'Production') OVER (PARTITION BY e.model_id, moment) AS promoted
          FROM {as_of_points} m JOIN {EVENTS} e ON e.model_id = m.model_id AND {event_filter}
          QUALIFY seq = max(seq) OVER (PARTITION BY e.model_id, moment, model_version))
    WHERE stage = 'Staging' OR seq = promoted
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_id, moment, stage))"""


FINAL_STAGE_VERSIONS = versions_by_stage(
    "(SELECT DISTINCT model_id, 0 AS moment FROM stage_events)", "true"
)


def auc_delta(stage_versions: str) -> str:
    """Return SQL for Staging test AUC minus Production test AUC, per ``model_id`` and ``moment``."""
    return f"""(
    SELECT h.model_id, moment, max(metrics['test_auc']) FILTER (stage = 'Staging')
                               - max(metrics['test_auc']) FILTER (stage = 'Production') AS auc_delta
    FROM {stage_versions} h JOIN runs USING (run_id) GROUP BY ALL)"""


def counter_increases(samples: str = "metric_samples") -> str:
    """Return SQL for each finite sample's increase over the previous one in its series, handling counter resets."""
    return f"""(
    SELECT *, lag(v) OVER (PARTITION BY model_id, replica, metric, route, status, stage, le ORDER BY ts) AS before,
           v < before AS fell, CASE WHEN fell THEN v ELSE v - before END AS increase
    FROM (SELECT model_id, replica, metric, route, status, stage, le, ts, max(sample_value) AS v
          FROM {samples} WHERE isfinite(sample_value) GROUP BY ALL))"""


_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_NUMBER_ARRAY_PATTERN = rf"\[({_NUMBER_PATTERN}(,{_NUMBER_PATTERN})*)?\]"

# Deduplicated scoring requests with their parsed ``instances``, which are null if the body is malformed.
PARSED_REQUESTS = rf"""(
    SELECT request_id, ts,
           CASE WHEN coalesce(list_max([abs(x) FOR x IN flatten(lists)]), 0) <= {FLOAT_MAX} THEN lists END AS instances
    FROM (SELECT *,
                 CASE WHEN regexp_full_match(field, '\[({_NUMBER_ARRAY_PATTERN}(,{_NUMBER_ARRAY_PATTERN})*)?\]') THEN field::DOUBLE[][]
                      END AS lists
          FROM (SELECT DISTINCT request_id, ts,
                       CASE WHEN json_valid(body) THEN json_extract(body, '$.instances')::VARCHAR END AS field
                FROM score_requests)))"""
ACCEPTED_INSTANCES = f"""(
    SELECT request_id, ts, generate_subscripts(instances, 1) - 1 AS instance_no, unnest(instances) AS instance
    FROM {PARSED_REQUESTS} WHERE list_bool_and([len(x) = 20 FOR x IN instances]))"""


def scored(rows: str) -> str:
    """Return SQL that scores each row with its route's model and adds ``probability``.

    The input must have a ``route`` column and an ``instance`` list in the model's feature order.
    """
    query = f"""(SELECT r.* EXCLUDE (instance),
                       [(instance[i] - scaler_mean[i]) / scaler_scale[i] FOR i IN range(1, 21)] AS x
                FROM {rows} r JOIN served_models USING (route))"""
    for layer, activation in enumerate(
        ["greatest({}, 0)", "greatest({}, 0)", "1 / (1 + exp(-({})))"], 1
    ):
        layer_params = f"""(SELECT route, layers[{layer}].bias AS bias,
                            [[weights[j] FOR weights IN layers[{layer}].kernel]
                              FOR j IN range(1, len(bias) + 1)] AS unit
                     FROM served_models)"""
        output = activation.format("bias[j] + list_dot_product(x, unit[j])")
        query = f"""(SELECT s.* REPLACE ([{output} FOR j IN range(1, len(bias) + 1)] AS x)
                    FROM {query} s JOIN {layer_params} USING (route))"""
    return f"(SELECT * EXCLUDE (x), x[1] AS probability FROM {query})"
