"""Tests for caching a sharded training set and training several networks on it concurrently."""

from dataclasses import replace
from threading import Barrier

import numpy as np

from modelkeel.operators.scaling import Scaler
from modelkeel.settings import TrainingSettings
from modelkeel.training import dense, network

SETTINGS = TrainingSettings(hidden_units=(4,), epochs=2, shards=2)


def _make_training_set(spark, n_rows):
    examples = spark.range(n_rows).selectExpr(
        "id AS row_id", "id / 1024 AS x", "id % 2 AS target"
    )
    return network.training_set(
        examples, Scaler(["x"], [0.0], [1.0]), ["row_id"], SETTINGS
    )


def test_examples_are_cached_once_in_bounded_blocks(spark):
    with _make_training_set(spark, 50_000) as training_set:
        assert (training_set.n_rows, training_set.shards.count()) == (50_000, 6)
        blocks = list(dense.unpack_examples(training_set.shards.toArrow().to_batches()))
    assert max(map(len, blocks)) == 10_000
    assert sorted(np.concatenate(blocks).tolist()) == [
        [row_id / 1024, row_id % 2] for row_id in range(50_000)
    ]


def test_concurrent_training_matches_sequential_training(spark, monkeypatch):
    candidates = [
        replace(SETTINGS, hidden_units=hidden_units)
        for hidden_units in [(4,), (8, 4), (2,)]
    ]
    barrier = Barrier(len(candidates), timeout=60)
    run_epoch = network.TrainingSet.run_epoch

    def run_epoch_after_barrier(training_set, learners):
        assert len(learners) == 1
        barrier.wait()
        return run_epoch(training_set, learners)

    with _make_training_set(spark, 500) as training_set:
        sequential_results = [
            training_set.fit([settings])[0] for settings in candidates
        ]
        monkeypatch.setattr(network.TrainingSet, "run_epoch", run_epoch_after_barrier)
        assert training_set.fit(candidates) == sequential_results
