"""Weights of the sequence classifier, and the forward and backward passes that a task runs on each batch.

The time steps pass through a recurrent layer and the static features through a dense layer with leaky ReLU.
A softmax layer maps the final hidden state and the dense outputs to class probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from habitscore.models.cells import CELLS
from habitscore.models.recurrence import iter_final_states
from habitscore.schema import CLASSES, STATIC_FEATURES, STEP_FEATURES

LEAKY_RELU_SLOPE = 0.05


@dataclass(frozen=True)
class Layout:
    """Network architecture: cell type, layer sizes, dropout rate on the final hidden state, and sequence length."""

    cell: str = "gru"
    units: int = 128
    static_units: int = 81
    dropout: float = 0.3
    length: int = 4

    def __post_init__(self):
        if (
            self.cell not in CELLS
            or min(self.units, self.static_units, self.length) < 1
            or not 0 <= self.dropout < 1
        ):
            raise ValueError(f"not a possible network: {self}")

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Tensor shapes by name, in the order of the flat weight vector."""
        width = CELLS[self.cell].blocks * self.units
        return {
            f"{self.cell}_kernel": (len(STEP_FEATURES), width),
            f"{self.cell}_recurrent_kernel": (self.units, width),
            f"{self.cell}_bias": (2, width),
            "static_kernel": (len(STATIC_FEATURES), self.static_units),
            "static_bias": (self.static_units,),
            "output_kernel": (self.units + self.static_units, len(CLASSES)),
            "output_bias": (len(CLASSES),),
        }

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.shapes.values()))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return log probabilities, which stay finite even where the probabilities would underflow."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def weighted_loss(
    log_probabilities: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the weighted sum of the per-example cross-entropy losses."""
    return -weights @ log_probabilities[np.arange(len(labels)), labels]


def logit_gradient(
    log_probabilities: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient of ``weighted_loss`` with respect to the logits."""
    errors = np.exp(log_probabilities)
    errors[np.arange(len(labels)), labels] -= 1
    return errors * weights[:, None]


class Network:
    """A network layout and its weights, stored as one flat vector. ``tensors`` holds views of that vector."""

    def __init__(self, layout: Layout, weights: np.ndarray):
        self.layout, self.weights = layout, weights
        shapes = layout.shapes
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        self.tensors = {
            name: part.reshape(shapes[name])
            for name, part in zip(shapes, parts, strict=True)
        }

    def __reduce__(self):
        return type(self), (self.layout, self.weights)

    @classmethod
    def random(cls, layout: Layout, seed: int) -> Self:
        """Initialize a network with Glorot uniform kernels (Glorot and Bengio, 2010) and zero biases."""
        network = cls(layout, np.zeros(layout.size))
        rng = np.random.default_rng(seed)
        for name, tensor in network.tensors.items():
            if name.endswith("kernel"):
                tensor[:] = rng.uniform(-1, 1, tensor.shape) * math.sqrt(
                    6 / sum(tensor.shape)
                )
        return network

    def moved(self, delta: np.ndarray) -> Self:
        return type(self)(self.layout, self.weights + delta)

    def astype(self, dtype: type) -> Self:
        """Return a copy that computes in the given floating-point type."""
        return type(self)(self.layout, self.weights.astype(dtype))

    def dense_outputs(self, static: np.ndarray) -> np.ndarray:
        dense = np.asarray(static, self.weights.dtype) @ self.tensors["static_kernel"]
        dense += self.tensors["static_bias"]
        return np.maximum(dense, LEAKY_RELU_SLOPE * dense, out=dense)

    def _states_and_dense(
        self, static: np.ndarray, steps: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the final hidden states and the dense outputs for each chunk of examples."""
        kernel, recurrent_kernel, bias, *_ = self.tensors.values()
        for chunk, states in iter_final_states(
            self.layout.cell, kernel, recurrent_kernel, bias, steps
        ):
            yield states.T, self.dense_outputs(static[chunk])

    def features(self, static: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """Return the output layer's inputs: the final hidden state concatenated with the dense outputs."""
        return np.vstack(
            [np.hstack(parts) for parts in self._states_and_dense(static, steps)]
        )

    def classify(self, features: np.ndarray) -> np.ndarray:
        return log_softmax(
            features @ self.tensors["output_kernel"] + self.tensors["output_bias"]
        )

    def log_probabilities(self, static: np.ndarray, steps: np.ndarray) -> np.ndarray:
        w_state, w_dense = np.split(self.tensors["output_kernel"], [self.layout.units])
        logits = [
            states @ w_state + dense @ w_dense
            for states, dense in self._states_and_dense(static, steps)
        ]
        return log_softmax(np.vstack(logits) + self.tensors["output_bias"])

    def gradient(
        self,
        static: np.ndarray,
        steps: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        dropout: np.random.Generator | None = None,
    ) -> tuple[float, np.ndarray]:
        """Return the batch's ``weighted_loss`` and its gradient. Dropout applies only if a generator is given."""
        log_probabilities, gradient = Backpropagation(self, *steps.shape[:2])(
            static, steps, labels, weights, dropout
        )
        return weighted_loss(log_probabilities, labels, weights), gradient


class Backpropagation:
    """Computes a network's gradients for successive batches of ``rows`` examples with ``length`` time steps.

    Allocating and slicing arrays takes much of the runtime for small batches, so buffers are reused across batches.
    The network's weights may be updated in place between batches.
    """

    def __init__(self, network: Network, rows: int, length: int):
        layout = network.layout
        dtype = network.weights.dtype
        bind, num_blocks = CELLS[layout.cell]
        self._network = network
        self._gradient = Network(layout, np.zeros_like(network.weights))
        # Time steps are stored in reverse, the order in which their gradients are accumulated.
        self._projections = np.empty(
            (2, length, num_blocks * layout.units, rows), dtype
        )
        self._states, cell_states = np.zeros((2, length + 1, layout.units, rows), dtype)
        block_projections = self._projections.reshape(
            2, length, num_blocks, layout.units, rows
        )
        cells = map(
            bind,
            *block_projections,
            self._states[1:],
            cell_states[1:],
            self._states,
            cell_states,
        )
        self._steps = list(
            zip(cells, self._states[1:], self._projections[1], strict=True)
        )
        self._features = np.empty((rows, layout.units + layout.static_units), dtype)
        self._ones = np.ones(rows, dtype)

    def _last_state(self, steps: np.ndarray) -> np.ndarray:
        kernel, recurrent_kernel, bias, *_ = self._network.tensors.values()
        input_bias, recurrent_bias = bias[:, :, None].repeat(len(steps), axis=2)
        input_proj = np.matmul(
            kernel.T, steps.transpose(1, 2, 0)[::-1].copy(), out=self._projections[0]
        )
        input_proj += input_bias
        for step_index, ((forward, _), state, recurrent_proj) in enumerate(
            reversed(self._steps)
        ):
            if step_index:
                np.matmul(recurrent_kernel.T, state, out=recurrent_proj)
                recurrent_proj += recurrent_bias
            else:
                recurrent_proj[:] = recurrent_bias
            forward()
        return self._states[0]

    def _back_through_time(self, steps: np.ndarray, d_state: np.ndarray) -> None:
        _, recurrent_kernel, *_ = self._network.tensors.values()
        d_kernel, d_recurrent_kernel, d_bias, *_ = self._gradient.tensors.values()
        *later_steps, ((_, first_backward), _, _) = self._steps
        if not later_steps:
            d_recurrent_kernel[:] = 0
        d_cell_state = 0
        for index, ((_, backward), state, d_recurrent_proj) in enumerate(later_steps):
            d_direct, d_cell_state = backward(d_state, d_cell_state)
            if index:
                d_recurrent_kernel += state @ d_recurrent_proj.T
            else:
                np.matmul(state, d_recurrent_proj.T, out=d_recurrent_kernel)
            np.matmul(recurrent_kernel, d_recurrent_proj, out=d_state)
            d_state += d_direct
        first_backward(d_state, d_cell_state)
        d_kernel[:] = np.add.reduce(
            self._projections[0] @ steps.transpose(1, 0, 2)[::-1]
        ).T
        np.add.reduce(self._projections @ self._ones, axis=1, out=d_bias)

    def __call__(
        self,
        static: np.ndarray,
        steps: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        dropout: np.random.Generator | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probabilities and the gradient of ``weighted_loss``. The next call overwrites the gradient."""
        network = self._network
        features = self._features
        ones = self._ones
        static, steps, weights = (
            np.asarray(values, ones.dtype) for values in (static, steps, weights)
        )
        units = network.layout.units
        rate = network.layout.dropout
        mask = (
            1
            if dropout is None
            else (dropout.random((len(steps), units)) >= rate).astype(ones.dtype)
            / (1 - rate)
        )
        np.multiply(self._last_state(steps).T, mask, out=features[:, :units])
        features[:, units:] = dense = network.dense_outputs(static)
        log_probabilities = network.classify(features)

        d_logits = logit_gradient(log_probabilities, labels, weights)
        d_features = d_logits @ network.tensors["output_kernel"].T
        d_dense = np.where(
            dense < 0, LEAKY_RELU_SLOPE * d_features[:, units:], d_features[:, units:]
        )
        *_, d_static_kernel, d_static_bias, d_output_kernel, d_output_bias = (
            self._gradient.tensors.values()
        )
        np.matmul(static.T, d_dense, out=d_static_kernel)
        np.matmul(ones, d_dense, out=d_static_bias)
        np.matmul(features.T, d_logits, out=d_output_kernel)
        np.matmul(ones, d_logits, out=d_output_bias)
        self._back_through_time(steps, (d_features[:, :units] * mask).T.copy())
        return log_probabilities, self._gradient.weights
