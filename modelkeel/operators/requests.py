"""Parse, validate, route and score JSON inference requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.numeric import is_finite
from modelkeel.functions.serving import BAD_SHAPE, MALFORMED, OK
from modelkeel.functions.strict_json import parse_json_field
from modelkeel.operators.routing import assigned_route
from modelkeel.operators.scoring import Model


def with_instances(requests: DataFrame) -> DataFrame:
    """Parse the body into ``instances``, a nested array of doubles, or null if the body is malformed.

    A well-formed body is a strict JSON object whose ``instances`` key holds arrays of numbers within
    32-bit float range. Other keys are ignored, and malformed bodies never fail the job.
    """

    def is_valid_instance(instance: Column) -> Column:
        return F.forall(instance, lambda x: is_finite(x.cast("float")))

    instances = parse_json_field("body", "instances", "array<array<double>>")
    # Explode a single-element array to block predicate pushdown, which would parse the body again.
    parsed = requests.withColumn("instances", F.explode_outer(F.array(instances)))
    return parsed.withColumn(
        "instances",
        F.when(F.forall("instances", is_valid_instance), F.col("instances")),
    )


def validate(requests: DataFrame, n_features: int) -> DataFrame:
    """Add ``instances``, ``n_instances``, ``n_wrong_length`` and the response ``status``."""
    instances = F.col("instances")
    wrong_length = F.filter(instances, lambda instance: F.size(instance) != n_features)
    with_counts = with_instances(requests).withColumns(
        {
            "n_instances": F.array_size(instances),
            "n_wrong_length": F.array_size(wrong_length),
        }
    )
    bad_shape = (F.col("n_instances") == 0) | (F.col("n_wrong_length") > 0)
    return with_counts.withColumn(
        "status",
        F.when(instances.isNull(), MALFORMED).when(bad_shape, BAD_SHAPE).otherwise(OK),
    )


def explode_instances(requests: DataFrame) -> DataFrame:
    """Explode distinct well-formed requests into one row per instance, as 32-bit float arrays of any length."""
    instance_cols = F.posexplode("instances").alias("instance_no", "features")
    float_instances = F.col("instances").cast("array<array<float>>")
    parsed = (
        with_instances(requests)
        .filter("size(instances) > 0")
        .select("request_id", "ts", float_instances)
        .distinct()
    )
    exploded = parsed.select("request_id", "ts", instance_cols)
    return exploded.select(
        "request_id",
        "instance_no",
        "ts",
        "features",
        F.size("features").alias("n_values"),
    )


def extract_served_features(
    requests: DataFrame, feature_order: Sequence[str]
) -> DataFrame:
    """Return one row per instance of each distinct valid request, with ``ts`` and one column per feature."""
    valid_df = validate(requests, len(feature_order)).filter(F.col("status") == OK)
    valid_df = valid_df.select("request_id", "ts", "instances").distinct()
    feature_cols = [
        F.get("instance", index).alias(name) for index, name in enumerate(feature_order)
    ]
    return valid_df.select("ts", F.explode("instances").alias("instance")).select(
        "ts", *feature_cols
    )


@dataclass(frozen=True)
class Release:
    """A model deployed to a route as ``version``. Applies from ``effective_at``, or to all requests if unset."""

    route: str
    model: Model
    version: int | None = None
    effective_at: datetime | None = None


def serve_requests(
    requests: DataFrame, releases: Sequence[Release], canary_percent: Column
) -> DataFrame:
    """Validate requests, then route and score the valid ones without a shuffle.

    Adds ``route``, ``served_version``, the ordered ``predictions`` and ``latency_ms``. If several releases
    match a request's route and ``ts``, the last one in the list takes precedence.
    """

    def select_by_release(release_values: Sequence[int | None]) -> Column:
        result = F.lit(None).cast("bigint")
        for release, value in zip(releases, release_values, strict=True):
            is_effective = (
                F.col("ts") >= F.lit(release.effective_at)
                if release.effective_at
                else F.lit(True)
            )
            result = F.when(
                (F.col("route") == release.route) & is_effective, F.lit(value)
            ).otherwise(result)
        return result

    models = [release.model for release in releases]
    model_indices = [models.index(model) for model in models]
    validated = validate(requests, len(models[0].scaler.feature_order))
    routed = validated.withColumn(
        "route", F.when(F.col("status") == OK, assigned_route(canary_percent))
    ).withColumns(
        {
            "served_version": select_by_release([r.version for r in releases]),
            "_network": select_by_release(model_indices),
        }
    )
    values = F.flatten("instances").cast("array<float>")
    model_masks = {i: F.col("_network") == i for i in model_indices}
    score_cols = (
        F.when(mask, models[i].timed_probabilities(F.when(mask, values)))
        for i, mask in model_masks.items()
    )
    responses = routed.withColumn("_scored", F.coalesce(*score_cols)).select(
        "*", "_scored.*"
    )
    return responses.drop("instances", "_network", "_scored")
