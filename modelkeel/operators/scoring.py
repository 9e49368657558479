"""Score rows and requests with an exported neural network."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.functions.labels import is_binary_label, predicted_label
from modelkeel.functions.serving import ROUTES, value_for_route
from modelkeel.operators.evaluation import Outcomes, compute_classification_metrics
from modelkeel.operators.features import is_complete
from modelkeel.operators.scaling import Scaler
from modelkeel.session import materialize
from modelkeel.sources.tables import require_columns
from modelkeel.training.dense import ACTIVATIONS, forward

# Instances per scoring block, kept small so that layer outputs fit in the CPU cache.
BLOCK_INSTANCES = 1024


@dataclass(frozen=True)
class Model:
    """A scaler followed by dense layers. Only a few kilobytes, so it is serialised with each task."""

    scaler: Scaler
    layers: Sequence[Mapping]

    def __post_init__(self) -> None:
        width = len(self.scaler.feature_order)
        if not width == len(self.scaler.scaler_mean) == len(self.scaler.scaler_scale):
            raise InputError(
                "The model's scaler doesn't have one mean and one scale per feature."
            )
        for layer_no, layer in enumerate(self.layers, start=1):
            if layer["activation"] not in ACTIVATIONS:
                raise InputError(
                    f"Layer {layer_no} has the unknown activation {layer['activation']!r}."
                )
            if np.shape(layer["kernel"]) != (width, len(layer["bias"])):
                raise InputError(
                    f"The kernel of layer {layer_no} doesn't fit its {width} inputs and its bias."
                )
            width = len(layer["bias"])
        if width != 1:
            raise InputError(
                f"The model has {width} outputs instead of one probability."
            )

    @classmethod
    def from_record(cls, record: Mapping) -> Model:
        """Create a model from a row of the served models table or an exported record."""
        return cls(Scaler.from_record(record), record["layers"])

    def to_record(self) -> dict:
        """Serialise the model to a dict accepted by ``from_record``."""
        return asdict(self.scaler) | {"layers": self.layers}

    def without_scaling(self) -> Model:
        """Return the same network with an identity scaler, for inputs that are already standardised."""
        features = self.scaler.feature_order
        return Model(
            Scaler(features, [0.0] * len(features), [1.0] * len(features)), self.layers
        )

    def probabilities(self, values: Column) -> Column:
        """Return one probability per instance in a flattened array of complete, unscaled instances (empty if null)."""
        return F.arrow_udf(self._scorer(), "array<double>")(values)

    def timed_probabilities(self, values: Column) -> Column:
        """Return the probabilities as ``predictions``, with the row's share of batch scoring time as ``latency_ms``."""
        score = self._scorer()

        @F.arrow_udf("predictions array<double>, latency_ms double")
        def score_with_latency(batch: pa.Array) -> pa.Array:
            start_time = time.perf_counter()
            predictions = score(batch)
            ms_per_instance = (
                1000
                * (time.perf_counter() - start_time)
                / max(len(predictions.values), 1)
            )
            latencies = predictions.value_lengths().to_numpy() * ms_per_instance
            return pa.StructArray.from_arrays(
                [predictions, latencies], ["predictions", "latency_ms"]
            )

        return score_with_latency(values)

    def _scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Build a function that scores an Arrow batch directly from its buffer, in double precision."""
        mean = np.array(self.scaler.scaler_mean)
        scale = np.array(self.scaler.scaler_scale)
        layers = [
            layer | {key: np.array(layer[key]) for key in ("kernel", "bias")}
            for layer in self.layers
        ]

        def score(batch: pa.Array) -> pa.Array:
            instances = (
                batch.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(mean))
            )
            blocks = np.array_split(instances, len(instances) // BLOCK_INSTANCES + 1)
            scores = np.concatenate(
                [forward((block - mean) / scale, layers) for block in blocks]
            )
            end_offsets = np.cumsum(
                batch.value_lengths().fill_null(0).to_numpy()
            ) // len(mean)
            return pa.ListArray.from_arrays(
                pa.array(np.append(0, end_offsets), pa.int32()), scores
            )

        return score

    def probability(self) -> Column:
        """Return a row's probability from its unscaled feature columns, or null unless all are finite."""
        features = self.scaler.feature_order
        return F.get(
            self.probabilities(F.when(is_complete(features), F.array(*features))), 0
        )


def score_rows(df: DataFrame, model: Model) -> DataFrame:
    """Add ``probability`` and the ``predicted`` class. Supports batch and streaming DataFrames."""
    require_columns(df, model.scaler.feature_order, "the rows to score")
    return df.withColumn("probability", model.probability()).withColumn(
        "predicted", predicted_label()
    )


def shadow_compare(batches: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score the same rows with the primary and canary models, and report disagreement and each AUC per batch."""
    features = sorted(
        {name for route in ROUTES for name in models[route].scaler.feature_order}
    )
    require_columns(batches, features, "the rows to score")
    complete_df = batches.filter(is_complete(features))
    probabilities = [models[route].probability().alias(route) for route in ROUTES]
    scored = materialize(complete_df.select("batch_ts", "target", *probabilities))
    agreement = scored.groupBy("batch_ts").agg(
        F.count("*").alias("n_scored"),
        F.count_if(predicted_label("primary") != predicted_label("canary")).alias(
            "n_disagree"
        ),
        F.avg(F.abs(F.col("primary") - F.col("canary"))).alias("mean_abs_gap"),
        F.count_if(is_binary_label()).alias("n_labelled"),
    )
    outcomes = Outcomes(
        scored.filter(is_binary_label()).unpivot(
            ["batch_ts", "target"], list(ROUTES), "route", "probability"
        )
    )
    aucs = (
        compute_classification_metrics(outcomes, ["batch_ts", "route"])
        .groupBy("batch_ts")
        .agg(*[value_for_route(route, "auc").alias(f"{route}_auc") for route in ROUTES])
    )
    return agreement.join(aucs, "batch_ts", "left")
