"""Reports on experiment tracking runs, which store parameters, metrics and tags as map columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.clock import seconds_between
from modelkeel.functions.flags import is_true_string
from modelkeel.functions.numeric import finite_or_null
from modelkeel.functions.serving import is_success
from modelkeel.operators.ordered import Ordering, following, previous
from modelkeel.operators.telemetry import distinct_requests

TRAIN = "train"
DRIFT_CHECK = "drift_check"
INFERENCE = "inference"
RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"

_REQUEST_RUN_PREFIX = f"{INFERENCE}-"


def non_null_map(**values: Column) -> Column:
    """Build a map column from the given values, omitting nulls."""
    entry_maps = [
        F.when(value.isNotNull(), F.create_map(F.lit(name), value)).otherwise(
            F.create_map()
        )
        for name, value in values.items()
    ]
    return entry_maps[0] if len(entry_maps) == 1 else F.map_concat(*entry_maps)


def as_runs(
    df: DataFrame,
    *,
    experiment: str,
    run_name: str,
    identity: Sequence[Column | str],
    at: Column,
    params: dict[str, Column],
    metrics: dict[str, Column],
    tags: dict[str, Column],
) -> DataFrame:
    """Convert rows to finished runs with IDs built from ``run_name`` and ``identity``. Requires ``model_id``."""

    def to_typed_map(values: dict[str, Column], data_type: str) -> Column:
        return non_null_map(
            **{name: value.cast(data_type) for name, value in values.items()}
        )

    return df.select(
        F.concat_ws("-", F.lit(run_name), *identity).alias("run_id"),
        F.lit(experiment).alias("experiment"),
        "model_id",
        F.lit(run_name).alias("run_name"),
        at.alias("start_time"),
        at.alias("end_time"),
        F.lit(FINISHED).alias("status"),
        to_typed_map(params, "string").alias("params"),
        to_typed_map(metrics, "double").alias("metrics"),
        to_typed_map(tags, "string").alias("tags"),
    )


def is_drift_alarm() -> Column:
    """Return whether a run is a drift check that detected drift."""
    return (F.col("run_name") == DRIFT_CHECK) & is_true_string(
        F.col("tags")["drift_detected"]
    )


def _is_finished_training() -> Column:
    return (
        (F.col("run_name") == TRAIN)
        & (F.col("status") == FINISHED)
        & F.col("model_id").isNotNull()
    )


def get_latest_runs(runs: DataFrame, limit: int = 50) -> DataFrame:
    """Return each experiment's latest runs with their architecture and test metrics.

    Spark also applies the limit before the shuffle, so each task shuffles few rows even for large experiments.
    """
    latest_first = Window.partitionBy("experiment").orderBy(
        F.desc("start_time"), "run_id"
    )
    return runs.select(
        "experiment",
        F.row_number().over(latest_first).alias("run_rank"),
        "run_id",
        "start_time",
        "end_time",
        "status",
        F.col("params")["hidden_units"].alias("hidden_units"),
        F.col("metrics")["test_auc"].alias("test_auc"),
        F.col("metrics")["test_acc"].alias("test_acc"),
    ).filter(F.col("run_rank") <= limit)


def summarise_by_architecture(runs: DataFrame) -> DataFrame:
    """Summarise training runs by experiment and network architecture, including each group's best finished run."""
    architecture = F.coalesce(F.col("params")["hidden_units"], F.lit("none")).alias(
        "hidden_units"
    )
    is_finished = F.col("status") == FINISHED
    auc = F.when(is_finished, finite_or_null(F.col("metrics")["test_auc"]))
    training_runs = runs.filter(F.col("run_name") == TRAIN)
    return training_runs.groupBy("experiment", architecture).agg(
        F.count("*").alias("n_runs"),
        F.count_if(is_finished).alias("n_finished"),
        F.count(auc).alias("n_scored"),
        F.avg(auc).alias("mean_auc"),
        F.max(auc).alias("best_auc"),
        F.min(F.when(auc.isNotNull(), F.struct(-auc, "run_id")))["run_id"].alias(
            "best_run_id"
        ),
    )


def _diff_run_pairs(pairs: DataFrame) -> DataFrame:
    """Diff the run structs ``a`` and ``b``, returning one row per parameter or metric present in either."""

    def union_keys(field: str) -> Column:
        return F.array_union(
            *[F.coalesce(F.map_keys(f"{run}.{field}"), F.array()) for run in ("a", "b")]
        )

    is_param = F.col("kind") == "param"
    name = F.col("entry_name")
    entries = (
        pairs.withColumn("kind", F.explode(F.lit(["param", "metric"])))
        .withColumn(
            "entry_name",
            F.explode(
                F.when(is_param, union_keys("params")).otherwise(union_keys("metrics"))
            ),
        )
        .select(
            "model_id",
            F.col("a.run_id").alias("run_a"),
            F.col("b.run_id").alias("run_b"),
            "kind",
            name,
            F.when(is_param, F.col("a.params")[name]).alias("text_a"),
            F.when(is_param, F.col("b.params")[name]).alias("text_b"),
            F.when(~is_param, F.col("a.metrics")[name]).alias("number_a"),
            F.when(~is_param, F.col("b.metrics")[name]).alias("number_b"),
        )
    )
    in_a = F.isnotnull("text_a") | F.isnotnull("number_a")
    in_b = F.isnotnull("text_b") | F.isnotnull("number_b")
    is_equal = F.equal_null("text_a", "text_b") & F.equal_null("number_a", "number_b")
    change_type = (
        F.when(~in_a, "added")
        .when(~in_b, "removed")
        .when(is_equal, "same")
        .otherwise("changed")
    )
    delta = F.col("number_b") - F.col("number_a")
    return entries.filter(in_a | in_b).withColumns(
        {"delta": delta, "difference": change_type}
    )


def compare_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Compare the parameters and metrics of consecutive finished training runs for each model."""
    train_runs = runs.filter(_is_finished_training()).select(
        "model_id",
        "start_time",
        "run_id",
        F.struct("run_id", "params", "metrics").alias("b"),
    )
    pairs = Ordering.balanced(train_runs, ["model_id"], ["start_time", "run_id"]).scan(
        train_runs, a=previous("b")
    )
    return _diff_run_pairs(pairs.filter(F.col("a").isNotNull()))


def compare_two(runs: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Compare the parameters and metrics of two runs, given their IDs."""
    run = F.struct("run_id", "model_id", "params", "metrics")
    run_ids = {"a": run_a, "b": run_b}
    run_aggs = [
        F.first(F.when(F.col("run_id") == run_ids[side], run), ignorenulls=True).alias(
            side
        )
        for side in run_ids
    ]
    pair = runs.filter(F.col("run_id").isin(run_a, run_b)).agg(*run_aggs)
    return _diff_run_pairs(pair.withColumn("model_id", F.col("b.model_id")))


def build_retrain_lineage(runs: DataFrame) -> DataFrame:
    """Link each drift alarm to the last finished training run started before it and the first at or after it."""
    timeline = runs.filter(is_drift_alarm() | _is_finished_training()).select(
        "model_id",
        "start_time",
        _is_finished_training().alias("is_training"),
        "run_id",
        F.col("metrics")["test_auc"].alias("auc"),
    )
    training_run = F.when(F.col("is_training"), F.struct("run_id", "start_time", "auc"))
    ordering = Ordering.balanced(
        timeline, ["model_id"], ["start_time", "is_training", "run_id"]
    )
    return (
        ordering.scan(
            timeline, before=previous(training_run), after=following(training_run)
        )
        .filter(~F.col("is_training"))
        .select(
            F.col("run_id").alias("check_run_id"),
            "model_id",
            F.col("start_time").alias("checked_at"),
            F.col("before.run_id").alias("before_run_id"),
            F.col("after.run_id").alias("after_run_id"),
            F.col("before.auc").alias("auc_before"),
            F.col("after.auc").alias("auc_after"),
            seconds_between("start_time", "after.start_time").alias("wait_seconds"),
        )
    )


def inference_runs(log: DataFrame, experiment: str) -> DataFrame:
    """Build one tracking run per distinct successful request, deriving ``run_id`` from ``request_id``."""
    return as_runs(
        distinct_requests(
            log.filter(is_success()),
            "model_id",
            "ts",
            "route",
            "latency_ms",
            "batch_size",
        ),
        experiment=experiment,
        run_name=INFERENCE,
        identity=["request_id"],
        at=F.col("ts"),
        params={"batch_size": F.col("batch_size")},
        metrics={"inference_latency_ms": finite_or_null("latency_ms")},
        tags={"route": F.col("route")},
    )


def extract_logged_requests(runs: DataFrame) -> DataFrame:
    """Extract request fields from the runs created by ``inference_runs``."""
    return runs.filter(F.col("run_id").startswith(_REQUEST_RUN_PREFIX)).select(
        F.substr("run_id", F.lit(len(_REQUEST_RUN_PREFIX) + 1))
        .cast("bigint")
        .alias("request_id"),
        "model_id",
        "run_name",
        "start_time",
        F.col("params")["batch_size"].alias("batch_size_param"),
        F.col("metrics")["inference_latency_ms"].alias("latency_metric"),
        F.col("tags")["route"].alias("route_tag"),
    )
