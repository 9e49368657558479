"""Data-parallel training of the neural classifier using local updates and parameter averaging.

The examples are hash-partitioned into shards once. In every epoch each shard starts from the global state
and runs one pass of minibatch Adam over its rows, then Spark averages the shards' states (McDonald,
Hall and Mann, "Distributed Training Strategies for the Structured Perceptron", 2010; Stich, "Local
SGD Converges Fast and Communicates Little", 2019). Each epoch is one job, and only parameters are
collected. The seed determines sharding, row order and dropout, so task retries are deterministic.
The batch size is divided among the shards, so the steps per epoch and the learning rate do not depend on
the shard count. That count is a setting, which keeps the model independent of the cluster.

Spark ML's perceptron supports neither ReLU nor dropout, and needs one job per step.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelkeel.errors import InputError
from modelkeel.operators.features import as_floats
from modelkeel.operators.scaling import Scaler
from modelkeel.operators.scoring import Model
from modelkeel.session import cached, run_concurrently
from modelkeel.settings import TrainingSettings
from modelkeel.training.dense import (
    AdamOptimizer,
    add_vectors,
    initial_state,
    layer_views,
    pack_examples,
    pack_vector,
    unpack_examples,
    unpack_vectors,
)

# Shard states are summed by tree aggregation; this roughly caps the inputs to each task and to the final sum.
FAN_IN = 64

_EXAMPLES_SCHEMA = "n_rows bigint, examples binary"
_VECTOR_SCHEMA = "vector binary"


@dataclass(frozen=True)
class Learner:
    """A network's training settings and its state after ``epoch`` epochs."""

    settings: TrainingSettings
    widths: tuple[int, ...]
    state: np.ndarray
    epoch: int = 0

    @classmethod
    def new(cls, settings: TrainingSettings, n_features: int) -> Learner:
        """Create an untrained network."""
        widths = (n_features, *settings.hidden_units, 1)
        return cls(settings, widths, initial_state(widths, settings.seed))

    def with_state(self, state: Sequence, epoch: int) -> Learner:
        """Return a copy of this learner with the given state and epoch."""
        return Learner(
            self.settings,
            self.widths,
            np.asarray(state, np.float32).reshape(self.state.shape),
            epoch,
        )

    def model(self, scaler: Scaler) -> Model:
        """Export the network as a model for serving."""
        activations = ["relu"] * len(self.settings.hidden_units) + ["sigmoid"]
        layers = [
            {"activation": activation, "kernel": kernel.tolist(), "bias": bias.tolist()}
            for activation, (kernel, bias) in zip(
                activations, layer_views(self.state[0], self.widths), strict=True
            )
        ]
        return Model(scaler, layers)


@dataclass(frozen=True)
class TrainingSet:
    """Standardised examples partitioned into cached shards, with the scaler that was fitted on them.

    Each row of ``shards`` holds a serialised block of examples, which avoids per-value conversion in every epoch.
    """

    shards: DataFrame
    n_shards: int
    n_rows: int
    scaler: Scaler

    def run_epoch(self, learners: Sequence[Learner]) -> list[Learner]:
        """Train all learners for one more epoch in a single pass over the shards."""
        n_partitions = self.n_shards
        weighted_df = self.shards.mapInArrow(
            _make_shard_trainer(learners, self.n_shards, self.n_rows), _VECTOR_SCHEMA
        )
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            weighted_df = weighted_df.repartition(n_partitions).mapInArrow(
                add_vectors, _VECTOR_SCHEMA
            )
        averaged = sum(unpack_vectors(weighted_df.toArrow().to_batches())) / self.n_rows
        states = np.split(
            averaged, np.cumsum([learner.state.size for learner in learners])[:-1]
        )
        return [
            learner.with_state(state, learner.epoch + 1)
            for learner, state in zip(learners, states, strict=True)
        ]

    def fit(self, candidates: Sequence[TrainingSettings]) -> list[Model]:
        """Train one network per candidate, in separate concurrent jobs to use more cores."""
        return run_concurrently(
            self.shards.sparkSession,
            *(partial(self._fit_one, settings) for settings in candidates),
        )

    def _fit_one(self, settings: TrainingSettings) -> Model:
        learner = Learner.new(settings, len(self.scaler.feature_order))
        while learner.epoch < settings.epochs:
            (learner,) = self.run_epoch([learner])
        return learner.model(self.scaler)


@contextmanager
def training_set(
    standardised: DataFrame,
    scaler: Scaler,
    id_columns: Sequence[str],
    settings: TrainingSettings,
) -> Iterator[TrainingSet]:
    """Prepare complete, labelled examples that ``scaler`` has standardised, and release their cache afterwards."""
    shards_df = (
        standardised.withColumn("_lot", F.xxhash64(*id_columns, F.lit(settings.seed)))
        .selectExpr("_lot", *id_columns, *as_floats([*scaler.feature_order, "target"]))
        .repartition(settings.shards, "_lot")
        .sortWithinPartitions("_lot", *id_columns)
        .drop("_lot", *id_columns)
        .mapInArrow(pack_examples, _EXAMPLES_SCHEMA)
    )
    with cached(shards_df):
        if not (n_rows := shards_df.agg(F.sum("n_rows")).first()[0]):
            raise InputError("There are no complete, labelled examples to train on.")
        yield TrainingSet(shards_df, settings.shards, n_rows, scaler)


def _make_shard_trainer(
    learners: Sequence[Learner], n_shards: int, n_rows: int
) -> Callable[[Iterator], Iterator]:
    """Build a function that trains the learners on one shard and yields their states, weighted by its row count."""
    optimizers = [
        AdamOptimizer(
            widths=learner.widths,
            state=learner.state,
            steps=learner.epoch * math.ceil(n_rows / learner.settings.batch_size),
            batch_size=learner.settings.batch_size // n_shards,
            learning_rate=learner.settings.learning_rate,
            dropout=learner.settings.dropout,
        )
        for learner in learners
    ]
    seeds = [(learner.settings.seed, learner.epoch) for learner in learners]

    def train_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rngs = [
            np.random.default_rng([*seed, TaskContext.get().partitionId()])
            for seed in seeds
        ]
        local_optimizers = copy.deepcopy(optimizers)
        n_seen = 0
        for examples in unpack_examples(blocks):
            for opt, rng in zip(local_optimizers, rngs, strict=True):
                opt.learn(examples, rng)
            n_seen += len(examples)
        yield pack_vector(
            np.concatenate(
                [opt.state.ravel() for opt in local_optimizers], dtype=np.float64
            )
            * n_seen
        )

    return train_shard
