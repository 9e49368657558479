"""Binary classification metrics, computed from rows with a ``probability`` and a ``target``.

Ranking metrics first count the positives and negatives at each distinct probability, so
ties are aggregated into a single row before sorting.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelkeel.functions.labels import (
    DECISION_THRESHOLD,
    cross_entropy,
    is_binary_label,
    is_probability,
    predicted_label,
)
from modelkeel.functions.numeric import all_of, at_least, safe_divide
from modelkeel.functions.serving import ROUTES, is_routed, value_for_route
from modelkeel.operators.ordered import Ordering, Scan, group_sum, running_sum
from modelkeel.session import create_local_df, materialize
from modelkeel.settings import PromotionRule

SWEEP_PERCENTS = tuple(range(5, 100, 5))
# Approximate AUC uses equal-width bins on the log-odds scale, giving finer resolution near 0 and 1.
BINS_PER_LOG_ODDS = 64
MAX_LOG_ODDS = 40.0


@dataclass(frozen=True)
class Outcomes:
    """Scored, labelled rows. If ``id_column`` is set, duplicate rows with the same ID count once.

    If the rows are expensive to compute, ``like`` is a cheap proxy DataFrame with similar group sizes.
    """

    rows: DataFrame
    id_column: str | None = None
    like: DataFrame | None = None

    @classmethod
    def from_log(cls, predictions: DataFrame) -> Outcomes:
        """Create outcomes from the predictions that have a valid probability and a binary label."""
        return cls(
            predictions.filter(is_probability() & is_binary_label()), "prediction_id"
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Outcomes:
        """Return a copy with ``func``, which filters rows or adds columns, applied to ``rows`` and ``like``."""
        return replace(
            self,
            rows=func(self.rows),
            like=None if self.like is None else func(self.like),
        )

    def distinct(self, keys: Sequence[str]) -> DataFrame:
        """Select the keys, probability and target of each outcome, deduplicating if ``id_column`` is set."""
        if self.id_column is None:
            return self.rows.select(*keys, "probability", "target")
        return self.rows.select(
            self.id_column, *keys, "probability", "target"
        ).distinct()

    def ranked(self, keys: Sequence[str], **scans: Scan) -> DataFrame:
        """Count ``positives`` and ``negatives`` per group and probability, then scan by ascending probability."""
        counts = self.distinct(keys).groupBy(*keys, "probability").agg(*_class_counts())
        proxy_df = self.rows if self.like is None else self.like
        return Ordering.balanced(proxy_df, keys, ["probability"]).scan(counts, **scans)


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("target") == 1).alias("positives"),
        F.count_if(F.col("target") == 0).alias("negatives"),
    ]


def _normalise_by_pair_count(pairs: Column) -> Column:
    """Divide the sum of ``pairs`` by the number of (positive, negative) pairs, using doubles to avoid overflow."""
    return F.try_divide(
        F.sum(pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _auc() -> Column:
    """Compute AUC as the share of correctly ranked (positive, negative) pairs, counting ties as half."""
    return _normalise_by_pair_count(
        F.col("positives") * (F.col("negatives_up_to") - F.col("negatives") / 2)
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    return safe_divide(2 * tp, 2 * tp + fp + fn).alias("f1_score")


def compute_classification_metrics(
    outcomes: Outcomes, keys: Sequence[str]
) -> DataFrame:
    """Compute per-group counts, exact AUC and log loss, plus accuracy, precision, recall and F1 at the threshold.

    AUC is null if either class is absent; the other ratios are 0 when their denominator is 0.
    """
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    is_predicted_positive = F.col("probability") >= DECISION_THRESHOLD
    tp, fp = (
        F.sum(F.when(is_predicted_positive, F.col(name)).otherwise(0))
        for name in ("positives", "negatives")
    )
    loss = F.col("positives") * cross_entropy(target=F.lit(1)) + F.col(
        "negatives"
    ) * cross_entropy(target=F.lit(0))
    ranked_df = outcomes.ranked(keys, negatives_up_to=running_sum("negatives"))
    return ranked_df.groupBy(*keys).agg(
        (positives + negatives).alias("n"),
        positives.alias("n_positive"),
        negatives.alias("n_negative"),
        F.count("*").alias("n_scores"),
        _auc().alias("auc"),
        safe_divide(tp + negatives - fp, positives + negatives).alias("accuracy"),
        safe_divide(tp, tp + fp).alias("precision_score"),
        safe_divide(tp, positives).alias("recall_score"),
        _f1(tp, fp, positives - tp),
        F.try_divide(F.sum(loss), positives + negatives).alias("log_loss"),
    )


def compute_auc_by_population(outcomes: Outcomes) -> DataFrame:
    """Compute exact AUC overall and per route, returning one row per population even if it is empty."""
    populations = F.array_compact(
        F.array(F.lit("all"), F.when(is_routed(), F.col("route")))
    )
    deduplicated = Outcomes(outcomes.distinct(["route"]), like=outcomes.rows)
    exploded = deduplicated.transform(
        lambda df: df.withColumn("population", F.explode(populations))
    )
    population_rows = ({"population": name} for name in ("all", *ROUTES))
    populations_df = create_local_df(
        outcomes.rows.sparkSession, population_rows, "population string"
    )
    metrics_df = populations_df.join(
        F.broadcast(compute_classification_metrics(exploded, ["population"])),
        "population",
        "left",
    )
    count_columns = ["n_positive", "n_negative", "n_scores"]
    return metrics_df.select("population", *count_columns, "auc").fillna(
        0, count_columns
    )


def is_auc_acceptable(delta: Column, rule: PromotionRule = PromotionRule()) -> Column:
    """Return ``auc_ok``: whether the challenger's AUC delta meets the minimum. Null passes; NaN fails."""
    return F.coalesce(at_least(delta, rule.min_auc_delta), F.lit(True)).alias("auc_ok")


def compare_routes(
    outcomes: Outcomes, rule: PromotionRule = PromotionRule()
) -> DataFrame:
    """Compute each model's live AUC on both routes and flag whether the canary passes the AUC check."""
    routed_outcomes = outcomes.transform(lambda df: df.filter(is_routed()))
    comparison_df = (
        compute_classification_metrics(routed_outcomes, ["model_id", "route"])
        .groupBy("model_id")
        .agg(
            *[
                F.coalesce(value_for_route(route, "n"), F.lit(0)).alias(f"n_{route}")
                for route in ROUTES
            ],
            *[value_for_route(route, "auc").alias(f"{route}_auc") for route in ROUTES],
        )
    )
    return comparison_df.withColumn(
        "auc_ok", is_auc_acceptable(F.col("canary_auc") - F.col("primary_auc"), rule)
    )


def compute_calibration(outcomes: Outcomes, keys: Sequence[str]) -> DataFrame:
    """Compute log loss, mean predicted probability and observed positive rate per group."""
    return (
        outcomes.distinct(keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(cross_entropy()).alias("log_loss"),
            F.avg("probability").alias("mean_probability"),
            F.avg("target").alias("positive_rate"),
        )
    )


def compute_roc_curve(outcomes: Outcomes, keys: Sequence[str]) -> DataFrame:
    """Compute one ROC and precision-recall point per group and distinct probability, highest first."""
    negated_outcomes = outcomes.transform(
        lambda df: df.withColumn("probability", -F.col("probability"))
    )
    points = negated_outcomes.ranked(
        keys,
        point_no=running_sum(F.lit(1)),
        tp=running_sum("positives"),
        fp=running_sum("negatives"),
        n_positive=group_sum("positives"),
        n_negative=group_sum("negatives"),
    )
    return points.select(
        *keys,
        "point_no",
        F.abs("probability").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "n_positive").alias("tpr"),
        F.try_divide("fp", "n_negative").alias("fpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision_score"),
    )


def sweep_thresholds(
    outcomes: Outcomes, keys: Sequence[str], percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute a confusion matrix per group and threshold; ``is_best`` marks the lowest threshold with the best F1.

    Rows are pre-aggregated by the number of thresholds they reach, so only the counts are exploded.
    """
    percents = sorted(percents)
    n_reached = sum(
        (F.col("probability") >= percent / 100).cast("int") for percent in percents
    )
    counts = (
        outcomes.distinct(keys)
        .groupBy(*keys, n_reached.alias("reached"))
        .agg(*_class_counts())
    )
    is_predicted_positive = F.col("reached") > F.col("place")
    cells = {
        "tp": ("positives", is_predicted_positive),
        "fp": ("negatives", is_predicted_positive),
        "fn": ("positives", ~is_predicted_positive),
        "tn": ("negatives", ~is_predicted_positive),
    }
    matrices = (
        counts.repartition(*keys)
        .select("*", F.posexplode(F.lit(percents)).alias("place", "threshold_pct"))
        .groupBy(*keys, "threshold_pct")
        .agg(
            *[
                F.sum(F.when(condition, F.col(column)).otherwise(0)).alias(cell)
                for cell, (column, condition) in cells.items()
            ]
        )
        .withColumn("f1_score", _f1(F.col("tp"), F.col("fp"), F.col("fn")))
    )
    f1_window = Window.partitionBy(*keys).orderBy(F.desc("f1_score"), "threshold_pct")
    return matrices.withColumn("is_best", F.row_number().over(f1_window) == 1)


def compute_confusion_matrix(
    predictions: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Compute the confusion matrix per group; ``n_skipped`` counts rows with an invalid probability or label."""
    is_valid = all_of([is_probability(), is_binary_label()])
    cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return predictions.groupBy(*keys).agg(
        *[
            F.count_if(
                is_valid
                & (predicted_label() == predicted)
                & (F.col("target") == actual)
            ).alias(cell)
            for cell, (predicted, actual) in cells.items()
        ],
        F.count_if(~is_valid).alias("n_skipped"),
    )


def estimate_auc(
    outcomes: Outcomes, keys: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Compute exact class counts and ``auc_estimate`` per group, guaranteed within ``max_error`` of the exact AUC.

    Probabilities are aggregated into a few thousand bins instead of being sorted. Only pairs within a
    bin that holds several distinct probabilities can be miscounted, each by a half, which bounds each
    group's error. Groups whose bound reaches ``max_error`` fall back to exact AUC.
    """
    probability = F.col("probability")
    log_odds = F.when(probability == 1, MAX_LOG_ODDS).otherwise(
        F.log(probability) - F.log1p(-probability)
    )
    bin_no = F.floor(
        F.greatest(log_odds, F.lit(-MAX_LOG_ODDS)) * BINS_PER_LOG_ODDS
    ).alias("bin_no")
    has_multiple_scores = (F.min(probability) < F.max(probability)).alias("mixed")
    bin_error_bound = F.when(
        F.col("mixed"), F.col("positives") * (F.col("negatives") / 2)
    ).otherwise(0)
    estimates = materialize(
        outcomes.distinct(keys)
        .groupBy(*keys, bin_no)
        .agg(*_class_counts(), has_multiple_scores)
        .withColumn(
            "negatives_up_to",
            F.sum("negatives").over(Window.partitionBy(*keys).orderBy("bin_no")),
        )
        .groupBy(*keys)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            _auc().alias("auc_estimate"),
            F.coalesce(
                _normalise_by_pair_count(bin_error_bound) >= max_error, F.lit(False)
            ).alias("too_coarse"),
        )
    )
    within_tolerance_df = estimates.filter(~F.col("too_coarse")).drop("too_coarse")
    fallback_keys_df = estimates.filter("too_coarse").select(*keys)
    if fallback_keys_df.isEmpty():
        return within_tolerance_df
    exact_df = compute_classification_metrics(
        outcomes.transform(
            lambda df: df.join(fallback_keys_df, list(keys), "left_semi")
        ),
        keys,
    )
    return within_tolerance_df.unionByName(
        exact_df.select(
            *keys, "n_positive", "n_negative", F.col("auc").alias("auc_estimate")
        )
    )
