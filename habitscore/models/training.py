"""Data-parallel neural network training. Examples stay in their shards; only weights and aggregates are transferred."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np

from habitscore.models.network import Backpropagation, Network, weighted_loss
from habitscore.models.shards import BLOCK_ROWS, Block, Shards

log = logging.getLogger(__name__)

# Adam's decay rates and epsilon for numerical stability (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

# Gradient clipping threshold. A batch containing scaled padding can have thousands of times the usual gradient norm.
_MAX_GRADIENT_NORM = 5.0

# Epochs run twice as fast in float32. Weights, losses, scores and full-batch gradients stay in float64.
_WORKING_PRECISION = np.float32

# Step scales tried in each backtracking line search pass. The full step almost always reduces the loss.
_STEP_SCALES_BY_PASS = ([1.0], [0.5**halvings for halvings in range(1, 9)])
# At this size or above, evaluating an extra network costs far more than an extra pass, so each pass tries one scale.
_MANY_EXAMPLES = 500_000

_EXAMPLE_COLUMNS = ("static", "steps", "label", "weight")
_GRADIENT_ROWS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for a training epoch."""

    batch_size: int
    learning_rate: float
    seed: int


class FitMetrics(NamedTuple):
    """Mean weighted cross-entropy and accuracy, both computed without dropout."""

    loss: float
    accuracy: float


@dataclass(frozen=True)
class TrainingState:
    """State needed for the next epoch: weights, Adam's two moments and step count, and the current metrics."""

    network: Network
    moments: np.ndarray
    updates: float
    fit: FitMetrics
    # Scale applied to the last epoch's weight update: 1, a power of 0.5, or 0 if no scale reduced the loss.
    kept_share: float = 1.0


def measure(
    shards: Shards, networks_of: Callable[[int], Sequence[Network]]
) -> dict[int, list[FitMetrics]]:
    """Evaluate each model's networks on its examples in a single pass. Tasks call ``networks_of(model)``."""

    def sum_metrics(model: int, shard: int, blocks: Iterator[Block]) -> np.ndarray:
        networks = networks_of(model)
        return sum(
            np.hstack([_loss_and_correct_count(network, block) for network in networks])
            for block in blocks
        )

    means = {
        model: sums.reshape(-1, 2) / shards.sizes[model]
        for model, sums in shards.total(sum_metrics).items()
    }
    return {
        model: [FitMetrics(*row) for row in metrics.tolist()]
        for model, metrics in means.items()
    }


def _loss_and_correct_count(network: Network, block: Block) -> tuple[float, int]:
    log_probs = network.log_probabilities(block["static"], block["steps"])
    return (
        weighted_loss(log_probs, block["label"], block["weight"]),
        (log_probs.argmax(axis=1) == block["label"]).sum(),
    )


def start(shards: Shards, network: Network) -> dict[int, TrainingState]:
    """Return the initial training state of every model, each starting from ``network``."""
    metrics = measure(shards, lambda model: [network])
    num_weights = network.layout.size
    return {
        model: TrainingState(network, np.zeros((2, num_weights)), 0.0, fit)
        for model, (fit,) in metrics.items()
    }


def _adam_step(
    weights: np.ndarray, moments: np.ndarray, gradient: np.ndarray, learning_rate: float
) -> None:
    """Update the moments and weights in place. ``gradient`` is overwritten as a scratch buffer."""
    first_moment, second_moment = moments
    scratch = (1 - _MEAN_DECAY) * gradient
    first_moment *= _MEAN_DECAY
    first_moment += scratch
    step = np.multiply(first_moment, learning_rate, out=scratch)
    np.square(gradient, out=gradient)
    gradient *= 1 - _SQUARE_DECAY
    second_moment *= _SQUARE_DECAY
    second_moment += gradient
    denominator = np.sqrt(second_moment, out=gradient)
    denominator += _EPSILON
    step /= denominator
    weights -= step


def _train_on_shard(
    state: TrainingState,
    blocks: Iterator[Block],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run one pass of mini-batch Adam.

    Returns the example count, followed by the step count, weight delta and moments, each weighted by the example count.
    """
    initial = state.network.astype(_WORKING_PRECISION)
    network = state.network.astype(_WORKING_PRECISION)
    moments = state.moments.astype(_WORKING_PRECISION)
    backprop = cache(partial(Backpropagation, network))
    updates, num_examples = state.updates, 0
    for block in blocks:
        order = rng.permutation(len(block["label"]))
        num_examples += len(order)
        shuffled = [
            block[name].astype(int if name == "label" else _WORKING_PRECISION)[order]
            for name in _EXAMPLE_COLUMNS
        ]
        for offset in range(0, len(order), config.batch_size):
            static, steps, labels, weights = (
                values[offset : offset + config.batch_size] for values in shuffled
            )
            _, gradient = backprop(*steps.shape[:2])(
                static, steps, labels, weights, rng
            )
            gradient *= 1 / max(
                len(steps), float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM
            )
            updates += 1
            step_size = (
                config.learning_rate
                * (1 - _SQUARE_DECAY**updates) ** 0.5
                / (1 - _MEAN_DECAY**updates)
            )
            _adam_step(network.weights, moments, gradient, step_size)
    return num_examples * np.concatenate(
        ([1, updates], network.weights - initial.weights, *moments)
    )


def _train_round(
    shards: Shards,
    states: Mapping[int, TrainingState],
    epoch: int,
    leg: int,
    config: TrainingConfig,
) -> dict[int, TrainingState]:
    """Run Adam on each shard from the same state and average the results, weighted by example count."""

    def train(model: int, shard: int, blocks: Iterator[Block]) -> np.ndarray:
        return _train_on_shard(
            states[model],
            blocks,
            config,
            np.random.default_rng([config.seed, epoch, shard, leg]),
        )

    block_rows = max(BLOCK_ROWS // config.batch_size, 1) * config.batch_size
    averaged = dict(states)
    for model, sums in shards.total(train, block_rows, leg).items():
        means = sums[1:] / sums[0]
        if not np.isfinite(means).all():
            raise FloatingPointError(
                f"training overflowed in epoch {epoch}; check the inputs for extreme values"
            )
        delta, *moments = means[1:].reshape(3, -1)
        network = states[model].network.moved(delta)
        averaged[model] = replace(
            states[model],
            network=network,
            moments=np.array(moments),
            updates=float(means[0]),
        )
    return averaged


def train_epoch(
    shards: Shards,
    states: Mapping[int, TrainingState],
    epoch: int,
    config: TrainingConfig,
) -> dict[int, TrainingState]:
    """Train every model for one epoch.

    Shards train independently and are averaged after every round, as in local SGD (Stich, 2019). If the epoch's
    weight update does not reduce the loss, it is halved until it does, or discarded. Both cases are logged.
    """
    averaged = states
    for round_index in shards.legs:
        averaged = _train_round(shards, averaged, epoch, round_index, config)

    initial = {model: state.network for model, state in states.items()}
    deltas = {
        model: averaged[model].network.weights - base.weights
        for model, base in initial.items()
    }
    trained = {
        model: replace(averaged[model], network=base, kept_share=0.0)
        for model, base in initial.items()
    }

    def build_candidates(scales: Sequence[float], model: int) -> list[Network]:
        return [initial[model].moved(scale * deltas[model]) for scale in scales]

    passes = _STEP_SCALES_BY_PASS
    if sum(shards.sizes.values()) >= _MANY_EXAMPLES:
        passes = [[scale] for scales in passes for scale in scales]
    for scales in passes:
        for model, metrics in measure(
            shards.only(deltas), partial(build_candidates, scales)
        ).items():
            for scale, network, fit in zip(
                scales, build_candidates(scales, model), metrics, strict=True
            ):
                if fit.loss < states[model].fit.loss:
                    trained[model] = replace(
                        trained[model], network=network, fit=fit, kept_share=scale
                    )
                    del deltas[model]
                    break
        if not deltas:
            break
    for model, state in trained.items():
        if state.kept_share < 1:
            log.warning(
                "epoch %d raised the loss of model %d; kept %g of its change",
                epoch,
                model,
                state.kept_share,
            )
    return trained


def loss_and_gradient(shards: Shards, network: Network) -> tuple[float, np.ndarray]:
    """Compute the mean weighted cross-entropy and its exact gradient over all examples, without dropout."""

    def sum_loss_and_gradient(
        model: int, shard: int, blocks: Iterator[Block]
    ) -> np.ndarray:
        sums = np.zeros(1 + network.layout.size)
        backprop = cache(partial(Backpropagation, network))
        for block in blocks:
            log_probs, gradient = backprop(*block["steps"].shape[:2])(
                *(block[name] for name in _EXAMPLE_COLUMNS)
            )
            sums[0] += weighted_loss(log_probs, block["label"], block["weight"])
            sums[1:] += gradient
        return sums

    means = shards.mean(sum_loss_and_gradient, _GRADIENT_ROWS)
    return float(means[0]), means[1:]


def run_gradient_descent(
    shards: Shards, network: Network, iterations: int, learning_rate: float
) -> tuple[Network, list[float]]:
    """Run full-batch gradient descent. Returns the final network and the losses after 0 to ``iterations`` steps."""
    losses = []
    for iteration in range(iterations + 1):
        loss, gradient = loss_and_gradient(shards, network)
        losses.append(loss)
        if iteration < iterations:
            network = network.moved(-learning_rate * gradient)
    return network, losses
