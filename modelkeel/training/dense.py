"""NumPy routines that train and score a dense network on one block of rows in Python workers."""

from __future__ import annotations

import math
import operator
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Standard Adam decay rates for the first and second moments, and the epsilon that prevents division by zero.
FIRST_DECAY = 0.9
SECOND_DECAY = 0.999
EPSILON = 1e-7
# The moments of an inactive unit decay to subnormal floats and stay there, which makes arithmetic very slow.
# Flush them to zero below this threshold, where they are far too small to affect a weight.
NEGLIGIBLE_MOMENT = 1e-28
# Number of rows to sample dropout masks for at a time, small enough for the masks to fit in the CPU cache.
STACK_ROWS = 1024
CACHE_LINE_BYTES = 64


def relu(values: np.ndarray) -> np.ndarray:
    """Compute ``max(z, 0)`` element-wise."""
    return np.maximum(values, 0)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + exp(-z))`` element-wise; overflow correctly yields 0."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


ACTIVATIONS = {"relu": relu, "sigmoid": sigmoid}


def forward(inputs: np.ndarray, layers: Sequence[Mapping]) -> np.ndarray:
    """Run the forward pass and return the network's output for each row.

    Rows are multiplied individually. A single large matrix product would round each row differently
    depending on its position in the block, so identical rows would no longer get identical scores.
    """
    values = np.ascontiguousarray(inputs)[:, None, :]
    for layer in layers:
        values = ACTIVATIONS[layer["activation"]](
            values @ np.asarray(layer["kernel"]) + np.asarray(layer["bias"])
        )
    return values[:, 0, 0]


def layer_views(
    parameters: np.ndarray, widths: Sequence[int]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's kernel and bias as views into a flat parameter vector."""
    views, start = [], 0
    for n_in, n_out in pairwise(widths):
        block = parameters[start : start + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
        views.append((block[:-1], block[-1]))
        start += block.size
    return views


def initial_state(widths: Sequence[int], seed: int) -> np.ndarray:
    """Initialise the three state rows: parameters (Glorot-uniform kernels, zero biases) and Adam's two moments."""
    rng = np.random.default_rng(seed)
    state = np.zeros(
        (3, sum((n_in + 1) * n_out for n_in, n_out in pairwise(widths))), np.float32
    )
    for kernel, _ in layer_views(state[0], widths):
        kernel[:] = rng.uniform(-1, 1, kernel.shape) * np.sqrt(6 / sum(kernel.shape))
    return state


def run(calls: Iterable[tuple]) -> None:
    """Execute each call, given as a ``(function, *args)`` tuple."""
    deque(starmap(operator.call, calls), maxlen=0)


def aligned_zeros(n_rows: int, length: int, dtype: np.dtype) -> np.ndarray:
    """Allocate zeroed rows of at least ``length`` elements, each cache-line aligned for fast SIMD access."""
    row_bytes = math.ceil(length * dtype.itemsize / CACHE_LINE_BYTES) * CACHE_LINE_BYTES
    buffer = np.zeros(n_rows * row_bytes + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        (n_rows, row_bytes // dtype.itemsize),
        dtype,
        buffer,
        -buffer.ctypes.data % CACHE_LINE_BYTES,
    )


def rectify(values: np.ndarray, zeros: np.ndarray) -> None:
    """Apply ``relu`` in place."""
    np.maximum(values, zeros, out=values)


class Backpropagation:
    """Buffers for a stack of equal-sized batches, and the per-batch ``calls`` that compute ``gradient``.

    On small batches, slicing, broadcasting and interpreter overhead cost more than the arithmetic, so every
    operand is preallocated here and reused for each stack that is loaded.
    """

    def __init__(
        self,
        parameters: np.ndarray,
        gradient: np.ndarray,
        widths: Sequence[int],
        n_batches: int,
        n_rows: int,
    ) -> None:
        layers = layer_views(parameters, widths)
        grads = layer_views(gradient, widths)
        dtype = parameters.dtype
        offsets = n_rows * np.cumsum([0, *widths[1:-1]])
        self._inputs = np.empty((n_batches, n_rows, widths[0]), dtype)
        self._labels = np.empty((n_batches, n_rows, 1), dtype)
        self._factors = np.empty((n_batches, offsets[-1]), dtype)
        # Store the hidden layers contiguously so that a single call can process all of them.
        activations, derivatives, *_ = buffers = aligned_zeros(5, offsets[-1], dtype)[
            :, : offsets[-1]
        ]
        ones, batch_size, out = (
            np.full((n_rows, 1), value, dtype) for value in (1, n_rows, 0)
        )

        def split_layers(values: np.ndarray) -> list[np.ndarray]:
            return [
                values[:, start:end].reshape(len(values), n_rows, -1)
                for start, end in pairwise(offsets)
            ]

        def repeat_calls(*calls: tuple) -> list[list[tuple]]:
            return [[call] * n_batches for call in calls]

        # Each entry of these lists holds one call per batch.
        forward_calls, backward_calls, layer_inputs = [], [], self._inputs
        deltas = [*(views[-1] for views in split_layers(buffers)), out]
        for i, (views, masks) in enumerate(
            zip(split_layers(buffers), split_layers(self._factors), strict=True)
        ):
            hidden, derivative, zeros, biases, delta = views
            (kernel, bias), (next_kernel, _) = layers[i : i + 2]
            kernel_grad, bias_grad = grads[i]
            forward_calls += [
                [(x.dot, kernel, hidden) for x in layer_inputs],
                *repeat_calls(
                    (operator.setitem, biases, ..., bias),
                    (np.add, hidden, biases, hidden),
                ),
                [(np.multiply, hidden, mask, hidden) for mask in masks],
                *repeat_calls((rectify, hidden, zeros)),
            ]
            backward_calls[:0] = [
                *repeat_calls(
                    (deltas[i + 1].dot, next_kernel.T, delta),
                    (np.multiply, delta, derivative, delta),
                ),
                *repeat_calls((ones.ravel().dot, delta, bias_grad)),
                [(x.T.dot, delta, kernel_grad) for x in layer_inputs],
            ]
            layer_inputs = [hidden] * n_batches
        (kernel, bias), (kernel_grad, bias_grad) = layers[-1], grads[-1]
        output_calls = [
            [(x.dot, kernel, out) for x in layer_inputs],
            *repeat_calls(
                (np.add, out, bias.reshape(()), out),
                (np.negative, out, out),
                (np.exp, out, out),
            ),
            *repeat_calls((np.add, out, ones, out), (np.reciprocal, out, out)),
            [(np.subtract, out, labels, out) for labels in self._labels],
            *repeat_calls(
                (np.divide, out, batch_size, out),
                (np.add.reduce, out, 0, None, bias_grad),
            ),
            [(x.T.dot, out, kernel_grad) for x in layer_inputs],
            *repeat_calls((np.sign, activations, derivatives)),
            [(np.multiply, derivatives, masks, derivatives) for masks in self._factors],
        ]
        self.calls = list(
            zip(*forward_calls, *output_calls, *backward_calls, strict=True)
        )

    def load(
        self, batches: np.ndarray, dropout: float, rng: np.random.Generator
    ) -> None:
        """Copy batches to the start of the buffers and sample their dropout masks: 0 or ``1 / (1 - dropout)``."""
        inputs, labels, masks = (
            buffer[: len(batches)]
            for buffer in (self._inputs, self._labels, self._factors)
        )
        inputs[:], labels[:] = batches[..., :-1], batches[..., -1:]
        np.multiply(
            rng.random(masks.shape, np.float32) >= dropout,
            np.float32(1 / (1 - dropout)),
            masks,
        )


def loss_gradient(
    parameters: np.ndarray,
    widths: Sequence[int],
    inputs: np.ndarray,
    labels: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Compute the gradient of the mean cross-entropy loss, with ReLU and dropout on the hidden layers."""
    gradient = np.empty_like(parameters)
    backprop = Backpropagation(parameters, gradient, widths, 1, len(labels))
    backprop.load(np.column_stack([inputs, labels])[None], dropout, rng)
    with np.errstate(over="ignore"):
        run(backprop.calls[0])
    return gradient


def split_even_batches(examples: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Split examples as evenly as possible into the fewest batches ``batch_size`` allows, stacked by size."""
    n_batches = math.ceil(len(examples) / batch_size)
    size, n_larger = divmod(len(examples), n_batches)
    for rows, n_rows in zip(
        np.split(examples, [n_larger * (size + 1)]), (size + 1, size), strict=True
    ):
        if len(rows):
            yield rows.reshape(-1, n_rows, examples.shape[1])


def build_adam_calls(buffer: np.ndarray, step_sizes: np.ndarray) -> list[tuple]:
    """For each entry in ``step_sizes``, build the calls for one Adam update using the gradient in ``buffer``."""
    (
        (parameters, first_moment, second_moment, gradient, grad_sq),
        moments,
        increments,
    ) = (buffer, buffer[1:3], buffer[3:])
    update, denominator = gradient, grad_sq
    first_weight, second_weight, epsilon = (
        np.array(value, buffer.dtype)
        for value in (1 - FIRST_DECAY, 1 - SECOND_DECAY, EPSILON)
    )
    moment_calls = (
        (np.square, gradient, grad_sq),
        (np.subtract, increments, moments, increments),
        (np.multiply, gradient, first_weight, gradient),
        (np.multiply, grad_sq, second_weight, grad_sq),
        (np.add, moments, increments, moments),
    )
    update_calls = (
        (np.sqrt, second_moment, denominator),
        (np.add, denominator, epsilon, denominator),
        (np.divide, update, denominator, update),
        (np.subtract, parameters, update, parameters),
    )
    return [
        (
            *moment_calls,
            (np.multiply, first_moment, step_sizes[i, ...], update),
            *update_calls,
        )
        for i in range(len(step_sizes))
    ]


@dataclass
class AdamOptimizer:
    """Minibatch Adam optimiser for a network's ``state``; ``steps`` counts the updates applied so far."""

    widths: Sequence[int]
    state: np.ndarray
    steps: int
    batch_size: int
    learning_rate: float
    dropout: float

    def learn(self, examples: np.ndarray, rng: np.random.Generator) -> None:
        """Update the state with one shuffled pass over ``examples``, whose last column is the label."""
        n_params = self.state.shape[1]
        buffer = aligned_zeros(5, n_params, self.state.dtype)
        buffer[:3, :n_params] = self.state
        with np.errstate(over="ignore"):
            for batches in split_even_batches(
                rng.permutation(examples), self.batch_size
            ):
                self._descend(buffer, batches, rng)
        self.state[:] = buffer[:3, :n_params]

    def _descend(
        self, buffer: np.ndarray, batches: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one Adam step per batch. ``buffer`` holds the three state rows, the gradient and its square."""
        (n_batches, n_rows, _), parameters, moments, gradient = (
            batches.shape,
            buffer[0],
            buffer[1:3],
            buffer[3],
        )
        stack_size = min(n_batches, math.ceil(STACK_ROWS / n_rows))
        step_sizes = np.empty(stack_size, buffer.dtype)
        backprop = Backpropagation(
            parameters, gradient, self.widths, stack_size, n_rows
        )
        steps = [
            grad_calls + adam_calls
            for grad_calls, adam_calls in zip(
                backprop.calls, build_adam_calls(buffer, step_sizes), strict=True
            )
        ]
        for stack in np.split(batches, range(stack_size, n_batches, stack_size)):
            backprop.load(stack, self.dropout, rng)
            timesteps = self.steps + 1 + np.arange(stack_size)
            step_sizes[:] = (
                self.learning_rate
                * np.sqrt(1 - SECOND_DECAY**timesteps)
                / (1 - FIRST_DECAY**timesteps)
            )
            moments[np.abs(moments) < NEGLIGIBLE_MOMENT] = 0
            run(chain.from_iterable(steps[: len(stack)]))
            self.steps += len(stack)


def pack_examples(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each block of float columns in a partition as one row holding its row count and matrix bytes."""
    for block in blocks:
        examples = np.column_stack([column.to_numpy() for column in block.columns])
        yield pa.record_batch(
            {"n_rows": [len(examples)], "examples": [examples.tobytes()]}
        )


def unpack_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialise the matrices from rows produced by ``pack_examples``."""
    for batch in batches:
        for n_rows, packed in zip(
            batch["n_rows"].to_pylist(), batch["examples"], strict=True
        ):
            yield np.frombuffer(packed.as_buffer(), np.float32).reshape(n_rows, -1)


def pack_vector(vector: np.ndarray) -> pa.RecordBatch:
    """Serialise a vector of doubles as a single-row record batch."""
    return pa.record_batch({"vector": [vector.tobytes()]})


def unpack_vectors(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """Deserialise the vectors from rows produced by ``pack_vector``."""
    return [
        np.frombuffer(packed)
        for batch in batches
        for packed in batch["vector"].to_pylist()
    ]


def add_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the vectors in a partition; yield nothing if it is empty."""
    if vectors := unpack_vectors(batches):
        yield pack_vector(sum(vectors))


# Pickle this module by value so its functions ship with the tasks and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
