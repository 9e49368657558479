"""Results are recomputed identically after an executor's shuffle files and cached blocks are lost."""

import pytest

from modelkeel.operators.features import is_trainable
from modelkeel.operators.scaling import Scaler
from modelkeel.plans import drift, evaluation, feature_store
from modelkeel.settings import TrainingSettings
from modelkeel.sources.tables import FEATURES, read_table
from modelkeel.training import network
from tests.comparison import assert_tables_equal
from tests.helpers import simulate_executor_loss, run_and_count_stages


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [evaluation.eval_roc_curve, feature_store.feature_asof_join, drift.drift_ks],
)
def test_split_groups_are_recomputed_identically(spark, awkward_dir, query):
    df = query(spark, awkward_dir)
    before = df.toArrow()
    simulate_executor_loss(spark)
    after, n_stages = run_and_count_stages(spark, query.__name__, df.toArrow)
    assert n_stages > 1
    assert_tables_equal(after, before)


def test_epoch_is_deterministic_on_recomputed_shards(spark, tiny_dir):
    learners = [network.Learner.new(TrainingSettings(hidden_units=(8,)), len(FEATURES))]
    examples = read_table(spark, tiny_dir, "training_rows").filter(is_trainable())
    scaler = Scaler.fit(examples)
    with network.training_set(
        scaler.standardise(examples), scaler, ["row_id"], learners[0].settings
    ) as dataset:
        (before,) = dataset.run_epoch(learners)
        simulate_executor_loss(spark)
        (after,), n_stages = run_and_count_stages(
            spark, "epoch", lambda: dataset.run_epoch(learners)
        )
    assert n_stages > 1
    assert after.state.tolist() == before.state.tolist()
