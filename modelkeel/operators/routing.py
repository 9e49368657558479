"""Configure, apply and audit each model's canary traffic split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.hashing import percent_bucket
from modelkeel.functions.serving import is_routed
from modelkeel.operators.asof import History

# Canary traffic percentage used until a model's first accepted change.
DEFAULT_PERCENT = 10


def assigned_route(percent: Column) -> Column:
    """Assign a route by hashing ``request_id``. Raising ``percent`` never moves a request back to the primary."""
    return F.when(percent_bucket("request_id") < percent, "canary").otherwise("primary")


def rejection_reason() -> Column:
    """Return the reason a ``canary_percent`` change is rejected, or null if it is accepted."""
    percent = F.col("canary_percent")
    return F.when(percent.isNull(), "no_percent").when(
        ~percent.between(0, 100), "out_of_range"
    )


def accepted_change() -> Column:
    """Return the change as a struct that sorts by ``ts``, then ``change_id``, or null if it is rejected."""
    return F.when(
        rejection_reason().isNull(), F.struct("ts", "change_id", "canary_percent")
    )


def with_canary_percent(
    requests: DataFrame,
    changes: DataFrame,
    default: int = DEFAULT_PERCENT,
    distinct: bool = True,
) -> DataFrame:
    """Add the model's ``canary_percent`` as of each request's timestamp, deduplicating requests if ``distinct``."""
    accepted = changes.filter(rejection_reason().isNull()).distinct()
    history = History(
        accepted, ["model_id"], ["canary_percent"], tie_breakers=["change_id"]
    )
    return history.look_up(requests, "request_id", distinct=distinct).fillna(
        {"canary_percent": default}
    )


def assign_routes(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Assign a route to each distinct request using the canary percentage in effect at request time."""
    requests = with_canary_percent(log.select("request_id", "model_id", "ts"), changes)
    return requests.withColumn(
        "assigned_route", assigned_route(F.col("canary_percent"))
    ).drop("ts")


def audit_shares(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare observed and expected canary traffic for each model and configured percentage."""
    routed = log.filter(is_routed())
    requests = routed.select(
        "request_id", "model_id", "ts", (F.col("route") == "canary").alias("on_canary")
    )
    n_requests = F.count("*")
    n_canary = F.count_if("on_canary")
    return (
        with_canary_percent(requests, changes)
        .groupBy("model_id", "canary_percent")
        .agg(
            n_requests.alias("n_requests"),
            n_canary.alias("n_canary"),
            (100 * n_canary / n_requests).alias("observed_percent"),
            (n_requests * F.col("canary_percent") / 100).alias("expected_canary"),
        )
    )
