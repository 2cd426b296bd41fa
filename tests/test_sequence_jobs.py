"""Tests for sequence model scoring, training and fine-tuning against a reference implementation."""

from dataclasses import replace

import numpy as np
import pytest

from habitscore.errors import SavedStateError
from habitscore.jobs import gym_networks, selection, sequence, tuning
from habitscore.models import training
from habitscore.models.network import Layout
from habitscore.operators.extracts import drop_short_histories
from habitscore.operators.scaling import Scalers
from habitscore.operators.splits import stratified_split
from habitscore.plans.common_sql import SELECTED_GYM_VISITS, LONG_HISTORIES
from habitscore.plans.defaults import (
    BACKFILL_TIMES,
    TRAINING_CUTOFF,
    TUNING_CUTOFF,
    isolated_settings,
)
from habitscore.plans.door_log_sql import VISIT_FEATURES
from habitscore.plans.sequence_inputs_sql import FITTED_SCALERS
from habitscore.schema import CLIENT_SCORES_SCHEMA, DERIVED_FEATURES
from tests.support import plain_network as plain
from tests.support.compare import assert_same_rows, sql
from tests.support.odd_tables import generate_edge_case_tables, write_tables
from tests.support.stops import Stopped, inject_commit_failure

pytestmark = pytest.mark.usefixtures("small_pieces")

UNIFORM_CLASS_WEIGHTS = np.ones(3)
LATEST_GYM_LABELS_SQL = """
    SELECT client_id, last(gym_label ORDER BY visit_date, visit_id) AS gym_label FROM visits JOIN gyms USING (gym_id)
    WHERE client_id IS NOT NULL AND visit_date IS NOT NULL AND gym_label IS NOT NULL GROUP BY client_id"""


@pytest.fixture(scope="module")
def tensors(odd_dir):
    return plain.load_tensors(odd_dir)


@pytest.fixture
def for_training(spark, odd_dir):
    return isolated_settings(spark, odd_dir, pretrained=odd_dir, cutoff=TRAINING_CUTOFF)


@pytest.fixture
def for_tuning(for_training):
    return replace(for_training, cutoff=TUNING_CUTOFF)


def load_fine_tuned_tensors(spark, settings, gym_label=None):
    """Return the saved weights, asserting that the model still uses the pretrained scalers."""
    model = settings.models(spark).load_sequence_model(gym_label)
    assert (
        model.scalers.scales
        == sequence.load_pretrained_scalers(spark, settings.pretrained).scales
    )
    return model.network.tensors


def test_resumed_backfill_and_later_runs_append_to_same_history(spark, odd_dir):
    settings = isolated_settings(spark, odd_dir, pretrained=odd_dir)
    run_times = BACKFILL_TIMES[3:6]
    with inject_commit_failure("backfill", after=1), pytest.raises(Stopped):
        sequence.backfill(spark, settings, run_times, runs_per_pass=2)
    (appended_df,) = sequence.backfill(spark, settings, run_times)
    assert {row.inference_date for row in appended_df.collect()} == {run_times[2]}
    assert sequence.backfill(spark, settings, run_times) == []

    baseline_df = sequence.scores_as_of(
        sequence.load_model(spark, settings),
        settings.chosen_visits(spark),
        run_times,
        5,
    )
    expected = baseline_df.select(CLIENT_SCORES_SCHEMA.names).unionByName(
        sequence.score(spark, settings)
    )
    assert_same_rows(settings.score_history(spark).read(), expected)


def test_training_history_matches_saved_model(spark, odd_dir, tensors, for_training):
    history = sequence.train(spark, for_training).toPandas()
    examples = plain.build_visit_examples(odd_dir, LONG_HISTORIES, FITTED_SCALERS)
    models = for_training.models(spark)
    model = models.load_sequence_model()

    assert list(history.epoch) == [1, 2, 3] and set(history.examples) == {
        len(examples.rows)
    }
    assert list(history.start_loss) == pytest.approx(
        [examples.loss(tensors, UNIFORM_CLASS_WEIGHTS)] * 3, rel=1e-9
    )
    assert history.loss[2] == pytest.approx(
        examples.loss(model.network.tensors, UNIFORM_CLASS_WEIGHTS), rel=1e-5
    )
    assert history.accuracy[2] == pytest.approx(
        examples.accuracy(model.network.tensors)
    )
    assert history.start_loss[0] > history.loss[0] > history.loss[2]
    assert not any(
        np.array_equal(tensor, tensors[name])
        for name, tensor in model.network.tensors.items()
    )
    assert model.scalers.scales == models.load_scalers().scales
    assert_same_rows(
        model.scalers.to_table(spark),
        sql(odd_dir, FITTED_SCALERS).drop_columns("observed"),
    )


def test_failed_fine_tuning_preserves_previous_weights(spark, tensors, for_tuning):
    for_tuning.models(spark).save_sequence_model(sequence.load_model(spark, for_tuning))
    with inject_commit_failure("network"), pytest.raises(Stopped):
        tuning.tune(spark, replace(for_tuning, pretrained=None, epochs=1))
    assert all(
        np.array_equal(tensor, tensors[name])
        for name, tensor in load_fine_tuned_tensors(spark, for_tuning).items()
    )


def compute_directional_derivative(examples, tensors, tensor_name, direction):
    """Compute the loss's directional derivative for one tensor to machine precision, using the complex-step method."""
    return (
        examples.loss(
            {**tensors, tensor_name: tensors[tensor_name] + 1e-30j * direction}
        ).imag
        / 1e-30
    )


def test_scores_each_client_with_model_for_latest_gym_label(
    spark, odd_dir, tensors, tmp_path, monkeypatch
):
    monkeypatch.setattr(gym_networks, "_NETWORKS_PER_TASK", 4)
    settings = isolated_settings(spark, odd_dir, pretrained=odd_dir, epochs=1)
    gyms = [
        gym
        for gym in generate_edge_case_tables()["gyms"]
        if gym["gym_label"] != "hills"
    ]
    gym_networks.tune(
        spark,
        replace(
            settings,
            data=write_tables(tmp_path, {**generate_edge_case_tables(), "gyms": gyms}),
        ),
    )

    scores = gym_networks.score(spark, settings)
    assert_same_rows(
        scores.select("client_id", "gym_label"), sql(odd_dir, LATEST_GYM_LABELS_SQL)
    )
    assert_same_rows(settings.score_history(spark).read(), scores.drop("gym_label"))
    scores_by_label = dict(list(scores.toPandas().groupby("gym_label")))
    assert {"hills", "central", "Central"} <= set(scores_by_label)
    for label, label_scores in scores_by_label.items():
        visits_sql = SELECTED_GYM_VISITS.replace("'central', 'coast'", f"'{label}'")
        examples = plain.build_client_examples(
            odd_dir, f"{visits_sql} AND client_id IN {label_scores.client_id.tolist()}"
        )
        plain.assert_scores(
            label_scores,
            examples,
            (
                tensors
                if label == "hills"
                else load_fine_tuned_tensors(spark, settings, label)
            ),
        )

    base_model = sequence.load_model(spark, settings)
    for overrides in (
        {"scalers": Scalers.identity()},
        {"network": base_model.network.moved(1e-3)},
    ):
        settings.models(spark).save_sequence_model(replace(base_model, **overrides))
        with pytest.raises(SavedStateError, match="tune them again"):
            gym_networks.score(spark, replace(settings, pretrained=None))


def test_training_uses_layout_with_best_validation_score(spark, odd_dir, tmp_path):
    grid = {"cell": ["lstm", "rnn"], "units": [5], "static_units": [3], "length": [6]}
    settings = isolated_settings(
        spark, odd_dir, epochs=1, learning_rate=0.02, layout_grid=grid
    )
    with pytest.raises(SavedStateError, match="starting_network"):
        sequence.train(spark, settings)

    trials = selection.search_layouts(spark, settings).toPandas()
    (best_candidate,) = trials.candidate[trials.is_best]
    assert best_candidate == trials.validation_macro_f1.idxmax()
    assert list(trials.test_macro_f1.notna()) == list(trials.is_best)

    sequence.train(spark, settings)
    assert settings.models(spark).load_sequence_model().network.layout == Layout(
        grid["cell"][best_candidate], 5, 3, length=6
    )
    assert sequence.score(spark, settings).count() == len(
        plain.build_client_examples(odd_dir).rows
    )

    eligible_visits = drop_short_histories(
        settings.labelled_visits(spark), settings.min_history
    )
    test_client_ids = {
        row.client_id
        for row in stratified_split(eligible_visits).collect()
        if row.side == "test"
    }
    zeroed_features = dict.fromkeys(DERIVED_FEATURES, 0.0)
    visits = [
        visit | zeroed_features if visit["client_id"] in test_client_ids else visit
        for visit in generate_edge_case_tables()["visits"]
    ]
    rerun_trials = selection.search_layouts(
        spark, replace(settings, data=write_tables(tmp_path, {"visits": visits}))
    )
    assert (
        rerun_trials.toPandas()
        .drop(columns="test_macro_f1")
        .equals(trials.drop(columns="test_macro_f1"))
    )


def test_layouts_differing_only_in_dropout_reuse_initial_loss(
    spark, odd_dir, monkeypatch
):
    evaluated_networks = []
    original_measure = training.measure
    monkeypatch.setattr(
        training,
        "measure",
        lambda shards, get_networks: evaluated_networks.extend(get_networks(0))
        or original_measure(shards, get_networks),
    )
    grid = {"cell": ["rnn"], "units": [5], "static_units": [3], "dropout": [0.1, 0.5]}
    settings = isolated_settings(
        spark, odd_dir, epochs=1, learning_rate=0.02, layout_grid=grid
    )
    trials = selection.search_layouts(spark, settings).toPandas()
    assert (
        sum(not network.tensors["output_bias"].any() for network in evaluated_networks)
        == 1
    )
    assert list(trials.dropout) == grid["dropout"] and trials.train_loss.nunique() == 2
