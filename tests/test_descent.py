"""The in-place optimizer produces the same weights as textbook Adam, without its overhead."""

import math

import numpy as np
import pytest

from modelkeel.training import dense


def _make_examples(n_rows, n_features):
    inputs = np.random.default_rng(3).normal(size=(n_rows, n_features))
    return np.column_stack([inputs, inputs[:, 0] > inputs[:, 1]]).astype(np.float32)


def _reference_gradient(parameters, widths, batch, dropout, rng):
    layers = dense.layer_views(parameters, widths)
    activations = [batch[:, :-1]]
    dropout_scale = 1 / (1 - dropout)
    gradients = []
    for kernel, bias in layers[:-1]:
        hidden = dense.relu(activations[-1] @ kernel + bias)
        activations.append(
            hidden * (rng.random(hidden.shape, np.float32) >= dropout) * dropout_scale
        )
    error = (
        dense.sigmoid(activations[-1] @ layers[-1][0] + layers[-1][1]) - batch[:, -1:]
    ) / len(batch)
    for activation, (kernel, _) in zip(
        reversed(activations), reversed(layers), strict=True
    ):
        gradients = [(activation.T @ error).ravel(), error.sum(axis=0), *gradients]
        error = (error @ kernel.T) * (activation > 0) * dropout_scale
    return np.concatenate(gradients)


@pytest.mark.parametrize(
    "hidden_units", [(), (8,), (32, 16), (64, 32), (128, 64), (6, 5, 4)]
)
@pytest.mark.parametrize(
    ("n_rows", "batch_size"), [(1, 8), (40, 1), (2403, 8), (2403, 2000)]
)
def test_weights_match_reference_adam(hidden_units, n_rows, batch_size):
    widths = (20, *hidden_units, 1)
    examples = _make_examples(n_rows, 20)
    rng = np.random.default_rng(1)
    parameters, first_moment, second_moment = dense.initial_state(widths, 0)
    batches = np.array_split(rng.permutation(examples), math.ceil(n_rows / batch_size))
    for step, batch in enumerate(batches, start=1):
        gradient = _reference_gradient(parameters, widths, batch, 0.1, rng)
        first_moment += (1 - 0.9) * (gradient - first_moment)
        second_moment += (1 - 0.999) * (gradient * gradient - second_moment)
        parameters -= (
            0.001
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-7)
        )

    optimizer = dense.AdamOptimizer(
        widths, dense.initial_state(widths, 0), 0, batch_size, 0.001, 0.1
    )
    optimizer.learn(examples, np.random.default_rng(1))
    assert optimizer.steps == len(batches)
    np.testing.assert_allclose(optimizer.state[0], parameters, rtol=0, atol=1e-6)


def test_moments_of_all_zero_feature_do_not_stay_subnormal():
    widths = (3, 4, 1)
    examples = _make_examples(16_000, 3)
    examples[:, 2] = 0
    state = dense.initial_state(widths, 0)
    state[1], state[2] = 1e-3, 2e-38
    dense.AdamOptimizer(widths, state, 100_000, 8, 0.001, 0.1).learn(
        examples, np.random.default_rng(1)
    )
    moments = np.abs(state[1:])
    assert moments[moments > 0].min() >= np.finfo(np.float32).smallest_normal
