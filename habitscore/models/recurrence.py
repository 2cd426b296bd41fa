"""Inference-only recurrent layer for evaluation and scoring. Its output matches the forward pass in ``cells``.

No gradient is needed, so a time step's features, a constant 1 and the hidden state share one array, with examples
along the last axis. One matrix product projects both and adds the biases, and all other operations run in place.
Activations use ``exp2``, which costs half as much as ``tanh``; the exponent scale factors are folded into the weights.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# sigmoid(x) = 1 / (1 + 2 ** (_SIGMOID * x)), and tanh(x) = 2 / (1 + 2 ** (_TANH * x)) - 1.
_SIGMOID = -1 / math.log(2)
_TANH = -2 / math.log(2)

# Small enough for a time step's intermediate arrays to fit in the CPU cache.
_CHUNK_ROWS = 256


class _Kernels(NamedTuple):
    """Scaled weights, one row per output, for the inputs [features, 1], [1, state] and [features, 1, state]."""

    of_step: np.ndarray
    of_state: np.ndarray
    joint: np.ndarray


def _project(kernel: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Multiply ``inputs`` by the matching kernel columns. The first time step omits the state, which is still zero."""
    return kernel[:, : len(inputs)] @ inputs


def _inverse_gate(exponent: np.ndarray) -> np.ndarray:
    """Compute a gate's reciprocal in place. Scaled padding overflows to infinity, which correctly zeroes the gate."""
    np.exp2(exponent, out=exponent)
    exponent += 1
    return exponent


def _tanh(divisor: np.ndarray) -> np.ndarray:
    np.divide(2, divisor, out=divisor)
    divisor -= 1
    return divisor


def _gru_step(
    kernels: _Kernels, inputs: np.ndarray, state: np.ndarray, memory: np.ndarray
) -> None:
    gate_rows = 2 * len(state)
    bias_index = kernels.of_step.shape[1] - 1
    inv_update, inv_reset = _inverse_gate(
        _project(kernels.joint[:gate_rows], inputs)
    ).reshape(2, *state.shape)
    exponent = _project(kernels.of_state[gate_rows:], inputs[bias_index:])
    exponent /= inv_reset
    exponent += np.matmul(
        kernels.of_step[gate_rows:], inputs[: bias_index + 1], out=inv_reset
    )
    candidate = _tanh(_inverse_gate(exponent))
    state -= candidate
    state /= inv_update
    state += candidate


def _lstm_step(
    kernels: _Kernels, inputs: np.ndarray, state: np.ndarray, memory: np.ndarray
) -> None:
    inv_in, inv_forget, candidate, inv_out = _inverse_gate(
        _project(kernels.joint, inputs)
    ).reshape(4, *state.shape)
    memory /= inv_forget
    memory += np.divide(_tanh(candidate), inv_in, out=inv_in)
    _tanh(_inverse_gate(np.multiply(memory, _TANH, out=state)))
    state /= inv_out


def _rnn_step(
    kernels: _Kernels, inputs: np.ndarray, state: np.ndarray, memory: np.ndarray
) -> None:
    state[:] = _tanh(_inverse_gate(_project(kernels.joint, inputs)))


# Step function and per-block activation scale factors for each cell type.
_CELL_SPECS = {
    "gru": (_gru_step, (_SIGMOID, _SIGMOID, _TANH)),
    "lstm": (_lstm_step, (_SIGMOID, _SIGMOID, _TANH, _SIGMOID)),
    "rnn": (_rnn_step, (_TANH,)),
}


def iter_final_states(
    cell: str,
    kernel: np.ndarray,
    recurrent_kernel: np.ndarray,
    bias: np.ndarray,
    steps: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and final hidden states (one column per example) of each consecutive chunk of examples."""
    step_fn, factors = _CELL_SPECS[cell]
    num_features = len(kernel)
    units = len(recurrent_kernel)
    scale = np.repeat(factors, units).astype(kernel.dtype)
    parts = (
        (kernel, bias[0]),
        (bias[1], recurrent_kernel),
        (kernel, bias.sum(axis=0), recurrent_kernel),
    )
    kernels = _Kernels(
        *(np.ascontiguousarray((np.vstack(part) * scale).T) for part in parts)
    )
    for start in range(0, len(steps), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        inputs = np.zeros((num_features + 1 + units, len(steps[chunk])), kernel.dtype)
        inputs[num_features], state = 1, inputs[num_features + 1 :]
        memory = np.zeros_like(state)
        with np.errstate(over="ignore"):
            for step_index, step in enumerate(steps[chunk].transpose(1, 2, 0)):
                inputs[:num_features] = step
                step_fn(
                    kernels,
                    inputs if step_index else inputs[: num_features + 1],
                    state,
                    memory,
                )
        yield chunk, state
