"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so fitting only requires
the normal equations. These are accumulated per partition and their size depends only on the feature count,
so every labelled document is used. Isotonic regression then calibrates ridge scores to probabilities. It is
fitted on closed-form leave-one-out scores, which avoids label leakage without a separate calibration set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelkeel.llm.corpus import text_or_empty
from modelkeel.llm.execution import choose_group_count, stored
from modelkeel.llm.text_statistics import STATISTICS, measure
from modelkeel.sources.folders import Location

ACCEPTANCE_THRESHOLD = 0.5
# Ridge scores are clipped to [-1, 2] and rounded to this step before calibration, bounding the rows sent to the driver.
CALIBRATION_STEP = 0.001

# Floor on the scale, so that standardisation does not amplify noise in near-constant training statistics.
_MIN_SCALE = 0.05
_MAX_Z_SCORE = 6
_ROWS_PER_MATMUL = 4096
_ROWS_PER_PARTIAL_SUM = 250_000


@dataclass(frozen=True)
class QualityModel:
    """Standardisation parameters, random Fourier frequencies, ridge weights and calibration curve knots."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def features(self, statistics: pa.Array) -> np.ndarray:
        """Build the feature matrix: Fourier features, standardised statistics (for extrapolation) and an intercept."""
        rows = statistics.flatten().to_numpy().reshape(-1, len(self.mean))
        z_scores = np.clip((rows - self.mean) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE)
        phases = z_scores @ self.frequencies
        n_frequencies = self.frequencies.shape[1]
        fourier_features = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            n_frequencies
        )
        return np.hstack(
            [fourier_features, z_scores / len(self.mean), np.ones((len(rows), 1))]
        )

    def score(self, statistics: Column | str) -> Column:
        """Return the probability, from 0 to 1, that a text with these ``text_statistics`` is labelled 1."""

        @F.arrow_udf("double")
        def predict_probability(rows: pa.Array) -> pa.Array:
            ridge_scores = [
                self.features(chunk) @ self.weights for chunk in _iter_row_chunks(rows)
            ]
            return pa.array(
                np.interp(
                    np.concatenate([[], *ridge_scores]), self.knots, self.probabilities
                )
            )

        return predict_probability(statistics)


def save_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the model to a new JSON file at ``path``."""
    Location(spark, path).write_json(
        {field.name: getattr(model, field.name).tolist() for field in fields(model)}
    )


def load_model(spark: SparkSession, path: str) -> QualityModel:
    """Load the model saved at ``path``."""
    return QualityModel(
        **{
            name: np.array(values)
            for name, values in Location(spark, path).read_json().items()
        }
    )


def text_statistics(column: str = "text") -> Column:
    """Compute the ``STATISTICS`` array, the model's only input, over the full text. Null is treated as empty."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            len(STATISTICS) * np.arange(len(texts) + 1), measure(texts).ravel()
        )

    return compute_statistics(text_or_empty(column))


def fit_quality_model(
    doc_statistics: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 256,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` from ``statistics``, joining on ``doc_id``.

    Labels other than 0 and 1 are ignored, and multiple labels for one id are averaged into one example. With no
    labels every score is 0.5; with a single class every score equals that class. ``bandwidth`` is the kernel
    width in standard deviations per statistic.
    """
    targets = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    examples = stored(
        doc_statistics.join(targets, "doc_id").select("statistics", "target")
    )
    n_examples = examples.count()
    n_statistics = len(STATISTICS)
    frequencies = np.random.default_rng(seed).normal(
        size=(n_statistics, n_frequencies)
    ) / (bandwidth * np.sqrt(n_statistics))
    weights = np.zeros(2 * n_frequencies + n_statistics + 1)
    model = QualityModel(
        np.zeros(n_statistics),
        np.ones(n_statistics),
        frequencies,
        weights,
        np.zeros(1),
        np.full(1, 0.5),
    )
    if not n_examples:
        return model

    examples = examples.coalesce(
        choose_group_count(examples.sparkSession, n_examples, _ROWS_PER_PARTIAL_SUM)
    )
    moments = examples.select(
        Summarizer.metrics("mean", "std").summary(array_to_vector("statistics"))
    ).first()[0]
    model = replace(
        model,
        mean=moments.mean.toArray(),
        scale=np.maximum(moments.std.toArray(), _MIN_SCALE),
    )
    equations = _normal_equations(examples, model)
    gram_inverse = np.linalg.inv(
        equations[:, :-1] + np.diag([*[l2_penalty] * (len(weights) - 1), 1e-6])
    )
    model = replace(model, weights=gram_inverse @ equations[:, -1])
    knots, probabilities = isotonic_curve(
        *_leave_one_out_scores(examples, model, gram_inverse)
    )
    return replace(model, knots=knots, probabilities=probabilities)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return rows whose text scores at least ``min_score``, unchanged. Rows are scored independently, regardless of id."""
    return docs.filter(model.score(text_statistics()) >= min_score)


def isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending scores and return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _iter_row_chunks(rows):
    return (
        rows[start : start + _ROWS_PER_MATMUL]
        for start in range(0, len(rows), _ROWS_PER_MATMUL)
    )


def _features_and_targets(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for chunk in _iter_row_chunks(batch):
            yield model.features(chunk["statistics"]), chunk["target"].to_numpy()


def _normal_equations(examples: DataFrame, model: QualityModel) -> np.ndarray:
    """Compute the augmented matrix [X'X | X'y] from per-partition sums, aggregated by matrix row on the cluster."""
    n_features = len(model.weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for features, targets in _features_and_targets(model, batches):
            total += features.T @ np.column_stack([features, targets])
        rows = pa.ListArray.from_arrays(
            (n_features + 1) * np.arange(n_features + 1), total.ravel()
        )
        yield pa.record_batch({"number": np.arange(n_features), "sums": rows})

    partial_sums = examples.mapInArrow(sum_partition, "number long, sums array<double>")
    rows = dict(
        partial_sums.groupBy("number")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    )
    return np.array([rows[row_index].toArray() for row_index in range(n_features)])


def _leave_one_out_scores(
    examples: DataFrame, model: QualityModel, gram_inverse: np.ndarray
) -> np.ndarray:
    """Bin the leave-one-out scores and return each bin's score, example count and sum of targets."""
    inverse_broadcast = examples.sparkSession.sparkContext.broadcast(gram_inverse)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, targets in _features_and_targets(model, batches):
            leverage = np.sum(features @ inverse_broadcast.value * features, axis=1)
            scores = (features @ model.weights - leverage * targets) / np.maximum(
                1 - leverage, 1e-9
            )
            yield pa.record_batch(
                {
                    "step": np.rint(np.clip(scores, -1, 2) / CALIBRATION_STEP),
                    "target": targets,
                }
            )

    score_bins = examples.mapInArrow(
        score_partition, "step double, target double"
    ).groupBy(F.col("step") * CALIBRATION_STEP)
    return np.array(sorted(score_bins.agg(F.count("*"), F.sum("target")).collect())).T
