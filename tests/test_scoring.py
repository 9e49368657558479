"""Tests for request validation, model inference and routing."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelkeel.errors import InputError, SettingsError
from modelkeel.jobs.scoring import rejected_requests, validate_requests
from modelkeel.operators.requests import Release, serve_requests
from modelkeel.operators.routing import assigned_route
from modelkeel.operators.scaling import Scaler
from modelkeel.operators.scoring import Model, score_rows
from modelkeel.settings import RoutingSettings
from modelkeel.sources.models import load_primary_model, load_served_models
from modelkeel.sources.tables import read_table, stream_table
from modelkeel.training.dense import forward
from tests.comparison import assert_tables_equal
from tests.helpers import at, collect_by_key, create_table_df

# Computes sigmoid(relu((b - 1) / 2 - a) - 1).
TOY_MODEL = Model(
    Scaler(["b", "a"], [1.0, 0.0], [2.0, 1.0]),
    [
        {"activation": "relu", "kernel": [[1.0], [-1.0]], "bias": [0.0]},
        {"activation": "sigmoid", "kernel": [[1.0]], "bias": [-1.0]},
    ],
)

# Synthetic request bodies, most of them intentionally malformed.
STATUS_BY_REQUEST_BODY = {
    '{"instances": [[0, 0], [3, -1e0]]}': "200",
    ' {"a": 1, "a": {"instances": 2}, "\\u0069nstances": [[1, 2]]}\n': "200",
    '{"instances": []}': "400",
    '{"instances": [[1, 2], [1]]}': "400",
    '{"instances": [[1, 2]]} trailing': "422",
    '{"instances": [[1, 2]]}]': "422",
    '{"instances": [[1, 2]]}, {"_seal": "0"}]': "422",
    '[{"instances": [[1, 2]]}]': "422",
    '{"instances": [[1, 2]], "other": NaN}': "422",
    '{"instances": [[1, "NaN"]]}': "422",
    '{"instances": [[1, 02]]}': "422",
    '{"instances": [[1, 2,]]}': "422",
    '{"instances": [[1, 3.5e38]]}': "422",
    '{"instances": [[1, 1e999]]}': "422",
    '{"instances": [[1, 2], null]}': "422",
    '{"INSTANCES": [[1, 2]]}': "422",
    None: "422",
}


def _make_requests(spark):
    rows = (
        {"request_id": i, "ts": at(), "body": body}
        for i, body in enumerate(STATUS_BY_REQUEST_BODY)
    )
    return create_table_df(spark, "score_requests", rows)


def test_accepts_only_strict_json_matching_request_schema(spark, workspace):
    requests = _make_requests(spark)
    statuses = validate_requests(requests.union(requests), TOY_MODEL, workspace)
    assert [row.status for row in sorted(statuses.collect())] == list(
        STATUS_BY_REQUEST_BODY.values()
    )
    rejected = {
        body: row["status"]
        for body, row in collect_by_key(
            rejected_requests(workspace).read(), "body"
        ).items()
    }
    assert rejected == {
        body: status
        for body, status in STATUS_BY_REQUEST_BODY.items()
        if status != "200"
    }


def test_response_preserves_prediction_order(spark):
    row = serve_requests(
        _make_requests(spark), [Release("primary", TOY_MODEL)], F.lit(0)
    ).first()
    assert (row.route, row.predictions) == (
        "primary",
        pytest.approx([1 / (1 + math.e), 1 / (1 + 1 / math.e)]),
    )


def test_scoring_resolves_features_by_name_and_threshold_is_inclusive(spark):
    df = spark.createDataFrame(
        [(0.0, 3.0), (0.0, 1e30), (None, 1.0), (math.inf, 1.0)], "a double, b double"
    )
    scored = score_rows(df, TOY_MODEL).select("probability", "predicted").collect()
    assert scored == [(0.5, 1), (1.0, 1), (None, None), (None, None)]
    with pytest.raises(InputError, match="absent.*: b"):
        score_rows(df.drop("b"), TOY_MODEL)


def test_streaming_scores_match_batch_scores(spark, awkward_dir, workspace):
    model = load_primary_model(read_table(spark, awkward_dir, "served_models"))
    writer = score_rows(
        stream_table(spark, awkward_dir, "batch_rows"), model
    ).writeStream.trigger(availableNow=True)
    writer.start(
        (workspace / "scored").path, checkpointLocation=(workspace / "checkpoint").path
    ).awaitTermination()
    batch_scores = score_rows(read_table(spark, awkward_dir, "batch_rows"), model)
    assert_tables_equal(spark.read.parquet((workspace / "scored").path), batch_scores)


def test_scores_are_independent_of_batching(spark, tiny_dir):
    layers = load_primary_model(read_table(spark, tiny_dir, "served_models")).layers
    inputs = np.random.default_rng(7).normal(size=(301, 20))
    batch_outputs = [
        forward(batch, layers) for batch in np.split(inputs, [1, 3, 10, 43, 200])
    ]
    assert np.concatenate(batch_outputs).tolist() == forward(inputs, layers).tolist()


def test_rejects_missing_models_and_mismatched_layer_shapes(spark, tiny_dir):
    with pytest.raises(InputError, match="canary"):
        load_served_models(
            read_table(spark, tiny_dir, "served_models").filter("route = 'primary'")
        )
    with pytest.raises(InputError, match="layer 1"):
        Model(TOY_MODEL.scaler, TOY_MODEL.layers[::-1])


def test_routing_matches_canary_percent_and_is_monotonic(spark):
    canary_flags = [
        assigned_route(F.lit(percent)) == "canary" for percent in (0, 10, 50, 100)
    ]
    pattern_counts = (
        spark.range(20_000)
        .toDF("request_id")
        .groupBy(F.array(*canary_flags))
        .count()
        .collect()
    )
    assert all(pattern == sorted(pattern) for pattern, _ in pattern_counts)
    shares = [
        sum(count for pattern, count in pattern_counts if pattern[i]) / 20_000
        for i in range(4)
    ]
    assert shares == [0, pytest.approx(0.1, abs=0.01), pytest.approx(0.5, abs=0.01), 1]
    with pytest.raises(SettingsError):
        RoutingSettings(canary_percent=101)
