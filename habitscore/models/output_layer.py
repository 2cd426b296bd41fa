"""Fine-tune only the output layer of a network.

With the other layers frozen, this is a softmax regression on their outputs. The L2 penalty regularizes towards the
pretrained weights rather than zero, which Spark ML's ``LogisticRegression`` does not support. The problem is small
and strictly convex, so Newton's method converges in about a dozen passes, each aggregating one gradient and Hessian.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from habitscore.frames import cached
from habitscore.models.inference import to_dense_array
from habitscore.models.network import (
    Network,
    log_softmax,
    logit_gradient,
    weighted_loss,
)
from habitscore.models.shards import Block, Shards

_MAX_STEPS = 100
_STEP_LENGTHS = 0.5 ** np.arange(40)

# Stop once a Newton step's predicted relative decrease in the objective falls below this value.
_CONVERGENCE_TOLERANCE = 1e-13


def _encode_shards(shards: Shards, network: Network) -> Shards:
    """Encode the examples as output-layer inputs, appending a constant 1 for the bias."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = np.c_[
                network.features(
                    to_dense_array(batch["static"]), to_dense_array(batch["steps"])
                ),
                np.ones(len(batch)),
            ]
            feature_column = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * features.shape[1], features.ravel()
            )
            yield batch.select(
                ["model", "shard", "leg", "label", "weight"]
            ).append_column("features", feature_column)

    schema = "model int, shard int, leg int, label int, weight double, features array<double>"
    return Shards(shards.frame.mapInArrow(encode, schema), shards.sizes, shards.dealing)


def _compute_loss_and_derivatives(
    shards: Shards, layer: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean loss at ``layer``, and its gradient and Hessian with respect to the flattened layer."""
    width, num_classes = layer.shape

    def aggregate_shard(model: int, shard: int, blocks: Iterator[Block]) -> np.ndarray:
        loss = 0.0
        gradient = np.zeros(layer.shape)
        hessian = np.zeros((width, num_classes, width, num_classes))
        for block in blocks:
            features = block["features"]
            labels = block["label"]
            weights = block["weight"]
            log_probs = log_softmax(features @ layer)
            loss += weighted_loss(log_probs, labels, weights)
            gradient += features.T @ logit_gradient(log_probs, labels, weights)
            for i, j in combinations(range(num_classes), 2):
                scaled = (
                    features
                    * np.sqrt(weights * np.exp(log_probs[:, i] + log_probs[:, j]))[
                        :, None
                    ]
                )
                cross_term = scaled.T @ scaled
                for row, column in ((i, j), (j, i)):
                    hessian[:, row, :, row] += cross_term
                    hessian[:, row, :, column] -= cross_term
        return np.concatenate((loss, gradient, hessian), axis=None)

    means = shards.mean(aggregate_shard)
    return (
        means[0],
        means[1 : 1 + layer.size],
        means[1 + layer.size :].reshape(layer.size, layer.size),
    )


def _compute_losses(shards: Shards, layers: list[np.ndarray]) -> np.ndarray:
    """Compute the mean loss for each of ``layers`` in a single pass."""

    def aggregate_shard(model: int, shard: int, blocks: Iterator[Block]) -> np.ndarray:
        losses = np.zeros(len(layers))
        for block in blocks:
            for index, layer in enumerate(layers):
                losses[index] += weighted_loss(
                    log_softmax(block["features"] @ layer),
                    block["label"],
                    block["weight"],
                )
        return losses

    return shards.mean(aggregate_shard)


def _minimize(
    shards: Shards, pretrained_layer: np.ndarray, penalty: float
) -> np.ndarray:
    def l2_penalty(layer: np.ndarray) -> float:
        return penalty * np.sum((layer - pretrained_layer) ** 2)

    # Start from zero: pretrained weights can saturate the softmax, leaving no curvature for Newton's method.
    layer = np.zeros_like(pretrained_layer)
    loss, gradient, hessian = _compute_loss_and_derivatives(shards, layer)
    for _ in range(_MAX_STEPS):
        objective = loss + l2_penalty(layer)
        objective_gradient = gradient + 2 * penalty * (layer - pretrained_layer).ravel()
        step = -np.linalg.solve(
            hessian + 2 * penalty * np.eye(layer.size), objective_gradient
        ).reshape(layer.shape)
        if -objective_gradient @ step.ravel() <= _CONVERGENCE_TOLERANCE * max(
            objective, 1
        ):
            return layer + step
        trial = layer + step
        loss, gradient, hessian = _compute_loss_and_derivatives(shards, trial)
        if loss + l2_penalty(trial) >= objective:
            trials = [layer + step_length * step for step_length in _STEP_LENGTHS]
            trial = trials[
                np.argmin(
                    _compute_losses(shards, trials)
                    + [l2_penalty(trial) for trial in trials]
                )
            ]
            loss, gradient, hessian = _compute_loss_and_derivatives(shards, trial)
        layer = trial
    raise FloatingPointError(f"the output layer did not converge in {_MAX_STEPS} steps")


def fit_output_layer(shards: Shards, network: Network, penalty: float) -> Network:
    """Minimize the mean weighted loss plus ``penalty`` times the squared distance from the current output layer."""
    if penalty <= 0:
        raise ValueError(
            f"the penalty must be positive for the minimum to be unique, not {penalty}"
        )
    pretrained_layer = np.vstack(
        (network.tensors["output_kernel"], network.tensors["output_bias"])
    )
    encoded = _encode_shards(shards, network)
    with cached(encoded.frame):
        layer = _minimize(encoded, pretrained_layer, penalty)
    return Network(
        network.layout,
        np.concatenate((network.weights[: -layer.size], layer), axis=None),
    )
