"""Recurrent cells that compute one time step for a batch, using buffers that are reused across batches.

A cell is bound to the input projection ``a``, the hidden projection ``b``, the hidden state ``h``, the cell state ``c``
and the output buffers. It returns two functions. ``forward`` writes the new hidden and cell states. ``backward`` takes
their gradients, overwrites ``a`` and ``b`` with their own gradients, and returns the gradients of ``h`` and ``c``.
The batch axis comes last, so each gate's block of ``a`` and ``b`` is contiguous.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


def _sigmoid(x: np.ndarray, half: np.ndarray, one: np.ndarray) -> None:
    """Apply the sigmoid in place. The tanh form avoids overflow on scaled padding values, which reach 100,000."""
    x *= half
    np.tanh(x, out=x)
    x += one
    x *= half


def _half_and_one(like: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 0.5 and 1 as arrays so that NumPy does not convert Python scalars on every operation."""
    return np.array(0.5, like.dtype), np.array(1, like.dtype)


def _gru_cell(a, b, h, c, new_h, new_c):
    """Gated recurrent unit (Cho et al., 2014), with the reset gate applied after the projection."""
    gates, hidden_gates, (half, one) = a[:2], b[:2], _half_and_one(a)
    # Once the gates are summed, their blocks of ``b`` are reused to cache two products for ``backward``.
    (update, reset, candidate), (update_term, reset_term, hidden_candidate) = a, b

    def forward():
        _sigmoid(np.add(gates, hidden_gates, out=gates), half, one)
        np.multiply(reset, hidden_candidate, out=reset_term)
        np.tanh(np.add(candidate, reset_term, out=candidate), out=candidate)
        np.multiply(update, np.subtract(h, candidate, out=update_term), out=update_term)
        np.add(candidate, update_term, out=new_h)

    def backward(d_h, d_c):
        d_direct = np.multiply(d_h, update, out=new_h)
        d_candidate = np.subtract(d_h, d_direct, out=update)
        tanh_grad = np.subtract(one, np.square(candidate, out=candidate), out=candidate)
        d_preactivation = np.multiply(d_candidate, tanh_grad, out=candidate)
        np.multiply(d_candidate, update_term, out=update_term)
        np.multiply(d_preactivation, reset, out=hidden_candidate)
        np.multiply(d_preactivation, reset_term, out=reset_term)
        np.multiply(reset_term, np.subtract(one, reset, out=reset), out=reset_term)
        gates[:] = hidden_gates
        return d_direct, d_c

    return forward, backward


def _lstm_cell(a, b, h, c, new_h, new_c):
    """Long short-term memory (Hochreiter and Schmidhuber, 1997), with a forget gate."""
    (input_gate, forget_gate, candidate, output_gate), tanh_c, (half, one) = (
        a,
        b[3],
        _half_and_one(a),
    )

    def forward():
        np.add(a, b, out=a)
        _sigmoid(a[:2], half, one)
        np.tanh(candidate, out=candidate)
        _sigmoid(output_gate, half, one)
        np.add(forget_gate * c, input_gate * candidate, out=new_c)
        np.multiply(output_gate, np.tanh(new_c, out=tanh_c), out=new_h)

    def backward(d_h, d_c):
        d_cell = d_c + d_h * output_gate * (one - tanh_c * tanh_c)
        np.multiply(d_cell * candidate * input_gate, one - input_gate, out=b[0])
        np.multiply(d_cell * c * forget_gate, one - forget_gate, out=b[1])
        np.multiply(d_cell * input_gate, one - candidate * candidate, out=b[2])
        np.multiply(d_h * tanh_c * output_gate, one - output_gate, out=b[3])
        d_cell *= forget_gate
        a[:] = b
        return 0, d_cell

    return forward, backward


def _rnn_cell(a, b, h, c, new_h, new_c):
    """Vanilla RNN cell (Elman, 1990)."""

    def forward():
        np.tanh(np.add(a[0], b[0], out=new_h), out=new_h)

    def backward(d_h, d_c):
        a[0] = np.multiply(d_h, 1 - new_h * new_h, out=b[0])
        return 0, d_c

    return forward, backward


class Cell(NamedTuple):
    """A cell type: the function that binds a time step to its buffers, and the number of blocks per projection."""

    bind: Callable
    blocks: int


CELLS = {
    "gru": Cell(_gru_cell, 3),
    "lstm": Cell(_lstm_cell, 4),
    "rnn": Cell(_rnn_cell, 1),
}
