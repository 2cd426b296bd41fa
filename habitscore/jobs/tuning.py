"""Jobs that fine-tune a trained sequence model on recent visits to selected gyms. The scalers are never refitted."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from habitscore.frames import create_small_dataframe
from habitscore.jobs.sequence import load_model, build_training_config
from habitscore.jobs.settings import Settings
from habitscore.models.checkpoints import HISTORY_SCHEMA, Epoch
from habitscore.models.inference import SequenceModel, with_probabilities
from habitscore.models.network import Network
from habitscore.models.output_layer import fit_output_layer
from habitscore.models.shards import Shards, shard_examples
from habitscore.models.training import (
    TrainingState,
    run_gradient_descent,
    start,
    train_epoch,
)
from habitscore.operators.extracts import latest_visits
from habitscore.operators.sequences import client_examples, weighted_examples
from habitscore.sources.workspace import materialize

log = logging.getLogger(__name__)


def build_tuning_set(
    visits: DataFrame,
    model: SequenceModel,
    settings: Settings,
    group_keys: tuple[str, ...],
) -> DataFrame:
    """Build one scaled, labelled and weighted example per client from their latest visits."""
    recent_visits = latest_visits(
        visits, settings.visit_count or model.visits_needed, group_keys
    )
    examples = client_examples(
        recent_visits, model.scalers, model.length, by=group_keys
    )
    return materialize(
        weighted_examples(examples, settings.weights_by_class), "tuning-examples"
    )


def _load_model_and_examples(
    spark: SparkSession, settings: Settings
) -> tuple[SequenceModel, DataFrame]:
    model = load_model(spark, settings)
    return model, build_tuning_set(
        settings.chosen_visits(spark), model, settings, ("client_id",)
    )


def run_epochs(
    shards: Shards, network: Network, settings: Settings
) -> list[dict[int, TrainingState]]:
    """Train the models and return their states before the first epoch and after each epoch."""
    return run_epochs_from(shards, start(shards, network), settings)


def run_epochs_from(
    shards: Shards, initial_states: dict[int, TrainingState], settings: Settings
) -> list[dict[int, TrainingState]]:
    """Like ``run_epochs``, but start from states that have already been evaluated."""
    states = [initial_states]
    for epoch in range(1, settings.epochs + 1):
        states.append(
            train_epoch(shards, states[-1], epoch, build_training_config(settings))
        )
    return states


def tune(spark: SparkSession, settings: Settings) -> DataFrame:
    """Mode ``tune``: fine-tune all layers with class weights, replace the saved model, and return the epoch history."""
    model, examples = _load_model_and_examples(spark, settings)
    with shard_examples(examples, "client_id", settings.dealing) as shards:
        initial_state, *epoch_states = (
            states[0] for states in run_epochs(shards, model.network, settings)
        )
    settings.models(spark).save_sequence_model(
        replace(model, network=epoch_states[-1].network)
    )
    history = [
        Epoch(
            epoch,
            1,
            shards.sizes[0],
            initial_state.fit.loss,
            *state.fit,
            state.kept_share
        )
        for epoch, state in enumerate(epoch_states, 1)
    ]
    log.info("finished %s", history[-1])
    return create_small_dataframe(spark, history, HISTORY_SCHEMA)


def tune_full_batch(
    spark: SparkSession, settings: Settings, iterations: int, learning_rate: float
) -> DataFrame:
    """Fine-tune all layers with deterministic full-batch gradient descent and return the loss per iteration."""
    model, examples = _load_model_and_examples(spark, settings)
    with shard_examples(examples, "client_id", settings.dealing) as shards:
        network, losses = run_gradient_descent(
            shards, model.network, iterations, learning_rate
        )
    settings.models(spark).save_sequence_model(replace(model, network=network))
    rows = [(iteration, shards.sizes[0], loss) for iteration, loss in enumerate(losses)]
    return create_small_dataframe(
        spark, rows, "iteration int, examples long, loss double"
    )


def tune_last_layer(
    spark: SparkSession, settings: Settings, reg_param: float
) -> DataFrame:
    """Refit only the output layer to convergence, and return the examples' labels and updated probabilities."""
    model, examples = _load_model_and_examples(spark, settings)
    with shard_examples(examples, "client_id", settings.dealing) as shards:
        network = fit_output_layer(shards, model.network, reg_param)
    settings.models(spark).save_sequence_model(replace(model, network=network))
    return with_probabilities(examples, network, ["client_id", "category_id"])
