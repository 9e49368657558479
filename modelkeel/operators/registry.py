"""Model registry state derived from the stage event log.

Events are ordered by ``ts``, then ``event_id``. Each event sets a version's stage. Promoting a version
to Production implicitly archives the current one, without emitting a separate event. State is computed
from aggregates and adjacent events rather than by replaying the log sequentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.numeric import finite_or_null
from modelkeel.functions.serving import is_routed, is_success
from modelkeel.operators.asof import History
from modelkeel.operators.intervals import max_over_intervals
from modelkeel.operators.ordered import (
    Ordering,
    following,
    group_sum,
    previous,
    running_sum,
)
from modelkeel.session import materialize

REGISTERED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
# Sentinel for requests with no matching version in the registry.
NO_VERSION = -1

_VERSION_KEYS = ["model_id", "model_version"]
_EVENT_ORDER = ["ts", "event_id"]


def _event_sort_key(*extra_cols: str) -> Column:
    """Return a struct that sorts events in the order they take effect."""
    return F.struct(*_EVENT_ORDER, *extra_cols)


def _is_promotion() -> Column:
    return F.col("stage") == PRODUCTION


def make_event_id(cause: Column, stage: Column) -> Column:
    """Build a deterministic ID for a job-generated event from ``cause``, ``model_id`` and the target ``stage``."""
    return F.shiftrightunsigned(
        F.xxhash64(cause, F.col("model_id").cast("bigint"), stage), 1
    )


def _with_next_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and add ``next_own`` (the same version's next event) and ``archived_by``.

    ``archived_by`` is the promotion of another version that replaces this one in Production, if any.
    """
    scanned = Ordering.balanced(events, ["model_id"], _EVENT_ORDER).scan(
        events.distinct(),
        next_promotion=following(F.when(_is_promotion(), _event_sort_key())),
        next_own=following(_event_sort_key()).within("model_version"),
    )
    is_superseded = _is_promotion() & (
        F.col("next_own").isNull() | (F.col("next_promotion") < F.col("next_own"))
    )
    return scanned.withColumn(
        "archived_by", F.when(is_superseded, F.col("next_promotion"))
    ).drop("next_promotion")


def build_stage_intervals(events: DataFrame) -> DataFrame:
    """Build validity intervals for each version's stages, including implicit archiving by promotions."""
    archived_by = F.col("archived_by")

    def make_interval(
        event: Column, stage: Column, implied: bool, valid_to: Column
    ) -> Column:
        return F.struct(
            event["event_id"].alias("event_id"),
            stage.alias("stage"),
            F.lit(implied).alias("implied"),
            event["ts"].alias("valid_from"),
            valid_to.alias("valid_to"),
        )

    explicit = make_interval(
        _event_sort_key(),
        F.col("stage"),
        False,
        F.coalesce("archived_by.ts", "next_own.ts"),
    )
    implicit = F.when(
        archived_by.isNotNull(),
        make_interval(archived_by, F.lit(ARCHIVED), True, F.col("next_own.ts")),
    )
    return _with_next_events(events).select(
        *_VERSION_KEYS, F.inline(F.array_compact(F.array(explicit, implicit)))
    )


def get_promotions(events: DataFrame) -> DataFrame:
    """Return distinct promotions to Production, with the previously promoted version as ``previous_version``."""
    promotions = events.filter(_is_promotion())
    ordering = Ordering.balanced(promotions, ["model_id"], _EVENT_ORDER)
    return ordering.scan(
        promotions.distinct(), previous_version=previous("model_version")
    )


def get_current_versions(events: DataFrame) -> DataFrame:
    """Return one row per version with its current stage, run ID, and creation and update timestamps."""

    def latest_value(value: Column) -> Column:
        return F.max(F.when(F.col("next_own").isNull(), value))

    stage = F.when(F.col("archived_by").isNotNull(), ARCHIVED).otherwise(F.col("stage"))
    return (
        _with_next_events(events)
        .groupBy(*_VERSION_KEYS)
        .agg(
            latest_value(stage).alias("stage"),
            latest_value(F.col("run_id")).alias("run_id"),
            F.min("ts").alias("created_at"),
            latest_value(F.coalesce("archived_by.ts", "ts")).alias("updated_at"),
            F.count("*").alias("n_events"),
        )
    )


def get_versions_by_stage(events: DataFrame) -> DataFrame:
    """Return each model's current ``production`` version and highest current ``staging`` version.

    Each is a struct of ``model_version`` and ``run_id``, or null. The last promoted version is still in
    Production if and only if that promotion is its latest event. Duplicate events don't affect the result.
    """
    versions = events.groupBy(*_VERSION_KEYS).agg(
        F.max(_event_sort_key("stage", "run_id")).alias("last"),
        F.max(F.when(_is_promotion(), _event_sort_key())).alias("last_promotion"),
    )

    def version_in(stage: str) -> Column:
        return F.when(
            F.col("last.stage") == stage, F.struct("model_version", "last.run_id")
        )

    return versions.groupBy("model_id").agg(
        F.max_by(version_in(PRODUCTION), "last_promotion").alias("production"),
        F.max(version_in(STAGING)).alias("staging"),
    )


def get_production_and_predecessor(
    events: DataFrame, production_events: DataFrame
) -> DataFrame:
    """Return each current ``production`` version and its ``predecessor``, the last other version in Production, if any.

    ``production_events`` are the events known to start or end a version's Production interval.
    """
    candidate = F.when(
        F.col("model_version") != F.col("production.model_version"),
        _event_sort_key("model_version", "run_id"),
    )
    joined = (
        get_versions_by_stage(events)
        .filter(F.isnotnull("production"))
        .join(production_events, "model_id")
    )
    return joined.groupBy("model_id", "production").agg(
        F.max(candidate).alias("predecessor")
    )


def with_run(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Left join ``runs`` on ``run_id``, salting null join keys to avoid skew."""
    salt = F.when(F.isnull("run_id"), F.hash(*_VERSION_KEYS)).otherwise(0)
    salted_runs = runs.withColumn("_lane", F.isnull("run_id").cast("int"))
    return (
        df.withColumn("_lane", salt)
        .join(salted_runs, ["run_id", "_lane"], "left")
        .drop("_lane")
    )


def with_test_metrics(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``test_auc`` and ``test_acc`` from the run matching ``run_id``, or null if unavailable."""
    metric_names = ["test_auc", "test_acc"]
    metrics_df = runs.select(
        "run_id", *[F.col("metrics")[name].alias(name) for name in metric_names]
    )
    return with_run(
        df, metrics_df.filter(F.coalesce(*metric_names).isNotNull())
    ).select(*df.columns, *metric_names)


def get_stage_metrics(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return test metrics for each model's Production version and highest Staging version."""
    versions = get_versions_by_stage(events).withColumnsRenamed(
        {"production": PRODUCTION, "staging": STAGING}
    )
    unpivoted = versions.unpivot(
        "model_id", [PRODUCTION, STAGING], "stage", "holder"
    ).filter(F.col("holder").isNotNull())
    return with_test_metrics(unpivoted.select("model_id", "stage", "holder.*"), runs)


def compute_current_auc_delta(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each model's ``auc_delta``: Staging test AUC minus Production test AUC."""
    staging, production = (
        F.max(F.when(F.col("stage") == stage, F.col("test_auc")))
        for stage in (STAGING, PRODUCTION)
    )
    return (
        get_stage_metrics(events, runs)
        .groupBy("model_id")
        .agg((staging - production).alias("auc_delta"))
    )


def build_stage_timeline(events: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Return the Production and Staging versions after each event, with its ``model_id``, ``ts`` and ``position``.

    ``production`` and ``staging`` are structs of ``model_version``, plus ``test_auc`` if ``runs`` is given.
    A stage interval lasts from the event that sets it until the version's next event or, in Production,
    the next promotion if earlier. Staging intervals can overlap, in which case the highest version is used.
    """
    ordering = Ordering.balanced(events, ["model_id"], _EVENT_ORDER)
    one = F.lit(1)
    numbered = ordering.settle(
        ordering.scan(
            events.distinct(), position=running_sum(one), n_events=group_sum(one)
        )
    )
    stage_events = ordering.scan(
        numbered,
        next_promotion=following(F.when(_is_promotion(), F.col("position"))),
        next_own=following("position").within("model_version"),
    ).filter(F.col("stage").isin(PRODUCTION, STAGING))
    value = F.struct("model_version")
    if runs is not None:
        stage_events = with_test_metrics(stage_events, runs)
        value = F.struct("model_version", "test_auc")
    stop = F.least(
        "next_own",
        F.when(_is_promotion(), F.col("next_promotion")),
        F.col("n_events") + 1,
    )
    intervals = stage_events.withColumns(
        {"start": F.col("position"), "stop": stop, "value": value}
    )
    stage_aggs = [
        F.max(F.when(F.col("stage") == stage, F.col("value"))).alias(stage.lower())
        for stage in (PRODUCTION, STAGING)
    ]
    return (
        max_over_intervals(intervals, ["model_id", "stage"])
        .unionByName(
            numbered.select("model_id", "position", "ts"), allowMissingColumns=True
        )
        .groupBy("model_id", "position")
        .agg(F.max("ts").alias("ts"), *stage_aggs)
    )


def build_auc_delta_timeline(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each model's ``auc_delta`` after every stage event."""
    delta = (F.col("staging.test_auc") - F.col("production.test_auc")).alias(
        "auc_delta"
    )
    return build_stage_timeline(events, runs).select(
        "model_id", "ts", "position", delta
    )


def summarise_requests_by_version(log: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate request counts, errors and latency by model, route and the version serving it at request time."""
    requests = log.filter(is_routed()).select(
        "request_id",
        "model_id",
        "ts",
        "route",
        is_success().alias("ok"),
        finite_or_null("latency_ms").alias("latency_ms"),
    )
    versions = {
        stage: F.col(stage)["model_version"] for stage in ("production", "staging")
    }
    timeline = materialize(build_stage_timeline(events).withColumns(versions))
    history = History(timeline, ["model_id"], list(versions), tie_breakers=["position"])
    attributed = history.look_up(requests, "request_id", distinct=True)
    route_version = F.when(F.col("route") == "primary", F.col("production")).otherwise(
        F.col("staging")
    )
    version = F.coalesce(route_version, F.lit(NO_VERSION)).alias("model_version")
    return attributed.groupBy("model_id", "route", version).agg(
        F.count("*").alias("n_requests"),
        F.count_if(~F.col("ok")).alias("n_error"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
