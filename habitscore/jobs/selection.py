"""Model selection on held-out clients: grid search over network layouts, and tree vs. sequence model comparison."""

import json
import logging
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.concurrency import run_concurrently
from habitscore.errors import NoExamplesError
from habitscore.frames import cached, create_small_dataframe
from habitscore.functions.probabilities import most_probable_class
from habitscore.jobs import sequence, trees
from habitscore.jobs.intake import write_split
from habitscore.jobs.settings import Settings
from habitscore.jobs.tuning import run_epochs_from
from habitscore.models.inference import with_probabilities
from habitscore.models.network import Layout, Network
from habitscore.models.shards import Shards, shard_examples
from habitscore.models.training import TrainingState, start
from habitscore.models.trees import candidates
from habitscore.operators.extracts import client_histories, drop_short_histories
from habitscore.operators.metrics import confusion_counts, summarize_metrics
from habitscore.operators.sequences import visit_examples
from habitscore.operators.splits import stratified_split
from habitscore.sources.workspace import materialize, make_scratch_path

log = logging.getLogger(__name__)

_LAYOUT_SCORES_SCHEMA = """candidate int, cell string, units int, static_units int, dropout double, sequence_length int,
    weights int, train_examples long, train_loss double, validation_examples long, validation_accuracy double,
    validation_macro_f1 double, test_macro_f1 double, is_best boolean"""


class _Trial(NamedTuple):
    network: Network
    train_loss: float
    examples: int
    accuracy: float
    macro_f1: float


def _load_visits_and_split(
    spark: SparkSession, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled visits of clients with enough history, and a stratified train/test split of those clients."""
    eligible_visits = drop_short_histories(
        settings.labelled_visits(spark), settings.min_history
    )
    visits = materialize(eligible_visits, "long-histories")
    return visits, stratified_split(visits, settings.test_share, settings.seed)


def _compute_metrics(visits: DataFrame, prediction: Column) -> dict:
    return summarize_metrics(
        confusion_counts(
            visits.withColumn("prediction", prediction), label="category_id"
        )
    )


def _truncate_sequences(examples: DataFrame, length: int) -> DataFrame:
    return examples.withColumn("steps", F.slice("steps", 1, length))


def search_layouts(spark: SparkSession, settings: Settings) -> DataFrame:
    """Mode ``search``: train each layout in the grid from scratch and save the best as the starting point for training.

    The best layout has the highest macro F1 on validation clients held out from the training set, with ties broken by
    grid order. Only that layout is evaluated on the test set. All layouts share the same scalers and sharded
    examples, built for the maximum sequence length. Returns one row per layout.
    """
    layouts = [Layout(**params) for params in candidates(settings.layout_grid)]
    train_val_visits, test_visits = write_split(
        *_load_visits_and_split(spark, settings), make_scratch_path(spark, "sides")
    )
    inner_split = stratified_split(train_val_visits, settings.test_share, settings.seed)
    train_visits, validation_visits = write_split(
        train_val_visits, inner_split, make_scratch_path(spark, "sides")
    )
    if validation_visits.isEmpty():
        raise NoExamplesError("no clients are held out to compare the layouts on")
    scalers, train_size = sequence.fit_scalers(train_visits)
    max_length = max(layout.length for layout in layouts)
    train, validation, test = (
        visit_examples(
            client_histories(visits, after=max_length - 1), scalers, max_length
        )
        for visits in (train_visits, validation_visits, test_visits)
    )
    validation = validation.select("category_id", "static", "steps")

    def evaluate(network: Network, examples: DataFrame) -> dict:
        predictions = with_probabilities(
            _truncate_sequences(examples, network.layout.length),
            network,
            ["category_id"],
        )
        return _compute_metrics(predictions, most_probable_class())

    def truncate_shard_sequences(shards: Shards, layout: Layout) -> Shards:
        return replace(shards, frame=_truncate_sequences(shards.frame, layout.length))

    def init_state(shards: Shards, layout: Layout) -> TrainingState:
        return start(
            truncate_shard_sequences(shards, layout),
            Network.random(layout, settings.seed),
        )[0]

    def run_trial(
        shards: Shards, layout: Layout, initial_state: TrainingState
    ) -> _Trial:
        initial_state = replace(
            initial_state, network=Network(layout, initial_state.network.weights)
        )
        state = run_epochs_from(
            truncate_shard_sequences(shards, layout), {0: initial_state}, settings
        )[-1][0]
        metrics = evaluate(state.network, validation)
        return _Trial(
            state.network,
            state.fit.loss,
            metrics["rows"],
            metrics["accuracy"],
            metrics["macro_f1"],
        )

    with shard_examples(
        train, "visit_id", settings.dealing, {0: train_size}
    ) as shards, cached(validation):
        # Dropout does not affect the initial weights or loss, so layouts differing only in dropout share that pass.
        shapes = list(dict.fromkeys(replace(layout, dropout=0) for layout in layouts))
        states = run_concurrently(
            spark,
            [partial(init_state, shards, shape) for shape in shapes],
            settings.parallel_fits,
        )
        initial_states = dict(zip(shapes, states, strict=True))
        actions = [
            partial(
                run_trial, shards, layout, initial_states[replace(layout, dropout=0)]
            )
            for layout in layouts
        ]
        trials = run_concurrently(spark, actions, settings.parallel_fits)
    best = max(trials, key=lambda trial: trial.macro_f1).network
    test_f1 = {best: evaluate(best, test)["macro_f1"]}
    settings.models(spark).save_starting_network(best)
    log.info("chose %s, with a test macro F1 of %.4f", best.layout, test_f1[best])
    rows = [
        (
            i,
            *astuple(network.layout),
            network.layout.size,
            train_size,
            *scores,
            test_f1.get(network),
            network is best,
        )
        for i, (network, *scores) in enumerate(trials)
    ]
    return create_small_dataframe(spark, rows, _LAYOUT_SCORES_SCHEMA)


@dataclass(frozen=True)
class ModelComparison:
    """Test set predictions from both models, with metrics keyed by ``tree`` and ``sequence``."""

    predictions: DataFrame
    metrics: dict[str, dict]


def compare_models(spark: SparkSession, settings: Settings) -> ModelComparison:
    """Train the tree and sequence models on the same clients and evaluate both on the held-out clients' visits."""
    visits, split = _load_visits_and_split(spark, settings)

    def fit_predict_trees() -> DataFrame:
        return (
            trees.train_tree_models(visits, settings, split)
            .predictions()
            .withColumnRenamed("prediction", "tree_prediction")
        )

    def fit_predict_sequence() -> DataFrame:
        train_visits, test_visits = write_split(
            visits, split, make_scratch_path(spark, "sides")
        )
        scores = sequence.train_sequence_model(
            train_visits, settings
        ).model.score_visits(test_visits)
        return scores.select(
            "visit_id", most_probable_class().alias("sequence_prediction")
        )

    tree_predictions, sequence_predictions = run_concurrently(
        spark, [fit_predict_trees, fit_predict_sequence]
    )
    predictions = materialize(
        tree_predictions.join(sequence_predictions, "visit_id", "left"), "comparison"
    )
    test_predictions = predictions.filter("side = 'test'")
    metrics = {
        kind: _compute_metrics(test_predictions, F.col(f"{kind}_prediction"))
        for kind in ("tree", "sequence")
    }
    log.info("compared on the test clients: %s", json.dumps(metrics))
    return ModelComparison(predictions, metrics)
