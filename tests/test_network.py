"""Tests for network numerics, weight serialization, example sharding and distributed training."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitscore.errors import NoExamplesError, SavedStateError
from habitscore.frames import create_small_dataframe
from habitscore.functions.shuffling import seeded_hash
from habitscore.models import shards as sharding
from habitscore.models import training
from habitscore.models.cells import CELLS
from habitscore.models.network import Backpropagation, Layout, Network, log_softmax
from habitscore.models.shards import ShardingConfig, shard_examples, shard_count
from habitscore.models.tensors import network_to_df, read_network, network_to_rows
from habitscore.models.training import TrainingConfig, measure, start, train_epoch
from habitscore.schema import NETWORK_SCHEMA
from tests.support.plain_network import Examples

SMALL_LAYOUT = Layout(units=5, static_units=4)


def make_random_network(layout):
    return Network(layout, np.random.default_rng(0).normal(0, 0.4, layout.size))


def make_trend_examples(count, seed):
    """Generate rising, flat and falling sequences whose class can only be determined from step order."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(3, size=count)
    steps = rng.normal(0, 0.3, (count, 4, 7))
    steps[:, :, 0] += np.outer(labels - 1, [-1.5, -0.5, 0.5, 1.5]) + rng.normal(
        0, 1, (count, 1)
    )
    return np.zeros((count, 6)), steps, labels


def measure_peak_memory(func):
    """Return the peak traced memory, in bytes, while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture(scope="module")
def examples(spark):
    static, steps, labels = make_trend_examples(3000, seed=1)
    rows = zip(
        range(3000), static.tolist(), steps.tolist(), labels.tolist(), strict=True
    )
    return create_small_dataframe(
        spark,
        rows,
        "id long, static array<double>, steps array<array<double>>, category_id int",
    )


def test_log_probabilities_match_reference_for_large_inputs():
    network = make_random_network(Layout())
    rng = np.random.default_rng(1)
    static = rng.normal(size=(150, 6))
    steps = rng.normal(size=(150, 4, 7))
    static[::7, 3], steps[::5, 2:] = 12_000, 57_000
    actual = network.log_probabilities(static, steps)
    assert np.isfinite(actual).all()
    np.testing.assert_allclose(
        actual,
        Examples(None, static, steps).log_probabilities(network.tensors),
        atol=1e-9,
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("cell", CELLS)
@pytest.mark.parametrize("length", [1, 4])
def test_scoring_matches_per_example_training_loss(cell, length):
    network = make_random_network(replace(SMALL_LAYOUT, cell=cell))
    rng = np.random.default_rng(3)
    static = rng.normal(size=(300, 6))
    steps = rng.normal(size=(300, length, 7))
    labels, steps[::5, -1], steps[::7, 0, 2] = rng.integers(3, size=300), 57_000, -1e150
    single_examples = zip(static[:, None], steps[:, None], labels[:, None], strict=True)
    expected = [
        network.gradient(*example, np.ones(1))[0] for example in single_examples
    ]
    actual = network.log_probabilities(static, steps)
    np.testing.assert_allclose(-actual[np.arange(300), labels], expected, rtol=1e-12)
    logits = (
        network.features(static, steps) @ network.tensors["output_kernel"]
        + network.tensors["output_bias"]
    )
    np.testing.assert_allclose(log_softmax(logits), actual, rtol=1e-12)


def test_scoring_does_not_keep_all_hidden_states_in_memory():
    network, (static, steps, _) = make_random_network(Layout()), make_trend_examples(
        10_000, seed=1
    )
    assert (
        measure_peak_memory(lambda: network.log_probabilities(static, steps))
        < 10_000 * network.layout.units * 8
    )


@pytest.mark.parametrize("cell", CELLS)
@pytest.mark.parametrize(("length", "dropout_seed"), [(4, None), (3, 8), (1, None)])
def test_gradients_match_finite_differences(cell, length, dropout_seed):
    network = make_random_network(replace(SMALL_LAYOUT, cell=cell))
    rng = np.random.default_rng(2)
    batch = (
        rng.normal(size=(9, 6)),
        rng.normal(size=(9, length, 7)),
        rng.integers(3, size=9),
        rng.random(9),
    )

    def loss_and_gradient(delta):
        return network.moved(delta).gradient(
            *batch, dropout_seed and np.random.default_rng(dropout_seed)
        )

    numerical_gradient = [
        (loss_and_gradient(step)[0] - loss_and_gradient(-step)[0]) / 2e-6
        for step in 1e-6 * np.eye(network.layout.size)
    ]
    np.testing.assert_allclose(loss_and_gradient(0)[1], numerical_gradient, atol=1e-7)


@pytest.mark.parametrize("cell", CELLS)
@pytest.mark.parametrize("length", [1, 4])
def test_reused_buffers_do_not_leak_state_between_batches(cell, length):
    network = make_random_network(replace(SMALL_LAYOUT, cell=cell))
    rng = np.random.default_rng(4)
    backpropagate = Backpropagation(network, 9, length)
    for seed in range(3):
        inputs = rng.normal(size=(9, 6)), rng.normal(size=(9, length, 7))
        batch = *inputs, rng.integers(3, size=9), rng.random(9)
        _, gradient = backpropagate(*batch, np.random.default_rng(seed))
        assert np.array_equal(
            gradient, network.gradient(*batch, np.random.default_rng(seed))[1]
        )
        network.weights -= 0.1 * gradient


def test_backpropagation_uses_little_memory_beyond_preallocated_buffers():
    network = make_random_network(Layout())
    batch = (*make_trend_examples(32, seed=1), np.ones(32))
    backpropagate = Backpropagation(network, 32, 4)
    assert (
        measure_peak_memory(lambda: backpropagate(*batch)) < 2 * network.weights.nbytes
    )


def test_shard_training_matches_reference_adam():
    (static, steps, labels), initial_network = make_trend_examples(
        70, seed=1
    ), make_random_network(SMALL_LAYOUT)
    block = {
        "static": static + 1,
        "steps": steps,
        "label": labels,
        "weight": 1.0 + 20 * labels,
    }
    state = training.TrainingState(
        initial_network, np.zeros((2, SMALL_LAYOUT.size)), 0.0, None
    )
    sums = training._train_on_shard(
        state, [block], TrainingConfig(32, 0.01, seed=0), np.random.default_rng(5)
    )

    rng = np.random.default_rng(5)
    network = initial_network
    first_moment = 0
    second_moment = 0
    for update, batch_indices in enumerate(np.split(rng.permutation(70), [32, 64]), 1):
        gradient = network.gradient(
            *(values[batch_indices] for values in block.values()), rng
        )[1] / len(batch_indices)
        gradient *= min(1, 5 / np.linalg.norm(gradient))
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        network = network.moved(
            -0.01
            * (1 - 0.999**update) ** 0.5
            / (1 - 0.9**update)
            * first_moment
            / (second_moment**0.5 + 1e-7)
        )
    expected = np.concatenate(
        ([1, 3], network.weights - initial_network.weights, first_moment, second_moment)
    )
    np.testing.assert_allclose(sums / 70, expected, rtol=1e-4, atol=1e-6)


@pytest.mark.parametrize("cell", CELLS)
def test_weights_round_trip_through_dataframe_exactly(spark, cell):
    network = make_random_network(replace(SMALL_LAYOUT, cell=cell))
    assert np.array_equal(
        read_network(network_to_df(spark, network), network.layout).weights,
        network.weights,
    )


@pytest.mark.parametrize(
    "last_rows",
    [
        [],
        [("output_bias", [3], [0.0, 0.0, 0.0])] * 2,
        [("output_bias", [1, 3], [0.0, 0.0, 0.0])],
        [("output_bias", [3], [0.0, 0.0])],
        [("output_bias", [3], [0.0, np.nan, 0.0])],
        [("output_bias", [3], [0.0, None, 0.0])],
        [("output_bias", None, None)],
    ],
)
def test_rejects_corrupt_network_table(spark, last_rows):
    with pytest.raises(SavedStateError, match="output_bias"):
        read_network(
            create_small_dataframe(
                spark,
                network_to_rows(make_random_network(SMALL_LAYOUT))[:-1] + last_rows,
                NETWORK_SCHEMA,
            ),
            SMALL_LAYOUT,
        )


def test_shard_size_stays_bounded_as_row_count_grows():
    assert [shard_count(num_rows) for num_rows in (1, 400, 20_000)] == [1, 2, 8]
    assert 10**12 / shard_count(10**12) <= 2_000_000
    assert 10**12 / shard_count(10**12) / ShardingConfig(1).legs(10**12) <= 65_536
    assert ShardingConfig(1, shard_rows=3000).shards(20_000) == 7


@pytest.fixture
def tagged(examples):
    """Split the examples unevenly between two models and use each example's id as its weight."""
    return examples.selectExpr(
        "*", "if(id < 100, 7, 3) AS model", "double(id) AS class_weight"
    )


@pytest.fixture
def count_and_add():
    return lambda model, shard, blocks: sum(
        np.array([len(block["weight"]), block["weight"].sum()]) for block in blocks
    )


def test_shard_aggregation_counts_each_example_once(tagged, count_and_add, monkeypatch):
    monkeypatch.setattr(sharding, "_FAN_IN", 2)
    monkeypatch.setattr(sharding, "_MAX_SHARD_ROWS", 400)
    with shard_examples(tagged, "id", ShardingConfig(1)) as shards:
        totals = shards.total(count_and_add, block_rows=50)
    assert {model: list(sums) for model, sums in totals.items()} == {
        7: [100, 4950],
        3: [2900, sum(range(100, 3000))],
    }


def test_model_examples_are_split_evenly_across_rounds(tagged, count_and_add):
    with shard_examples(tagged, "id", ShardingConfig(1, leg_rows=250)) as shards:
        round_totals = [
            shards.total(count_and_add, leg=round_index) for round_index in shards.legs
        ]
    assert [sorted(totals) for totals in round_totals] == [[3, 7], [3], [3]]
    assert list(round_totals[0][7]) == [100, 4950]
    assert list(sum(totals[3] for totals in round_totals)) == [
        2900,
        sum(range(100, 3000)),
    ]
    assert [totals[3][0] for totals in round_totals] == pytest.approx(
        [2900 / 3] * 3, rel=0.1
    )


def test_each_round_reads_its_own_files_in_hash_order(spark, tagged, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.maxRecordsPerFile": "50",
        }
    )
    hash_by_weight = dict(tagged.select("class_weight", seeded_hash("id", 1)).collect())
    with shard_examples(tagged, "id", ShardingConfig(1, leg_rows=250)) as shards:
        source_columns = F.spark_partition_id().alias(
            "task"
        ), F.input_file_name().alias("file")
        rows = shards.frame.select(
            "model", "shard", "leg", "weight", *source_columns
        ).toPandas()
    partitions = rows.groupby(["model", "shard", "leg", "task", "file"])
    assert len(partitions) == rows.task.nunique() == rows.file.nunique() == 1 + 4 * 3
    assert all(
        partition.weight.map(hash_by_weight).is_monotonic_increasing
        for _, partition in partitions
    )
    assert sorted(rows.weight) == sorted(hash_by_weight)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "2000"


def test_aggregation_across_rounds_counts_each_example_once(
    tagged, count_and_add, monkeypatch
):
    monkeypatch.setattr(sharding, "_FAN_IN", 4)
    with shard_examples(tagged, "id", ShardingConfig(1, leg_rows=250)) as shards:
        totals = shards.total(count_and_add)
    assert {model: list(sums) for model, sums in totals.items()} == {
        7: [100, 4950],
        3: [2900, sum(range(100, 3000))],
    }


def test_sharding_rejects_empty_input(examples):
    with pytest.raises(NoExamplesError), shard_examples(
        examples.limit(0), "id", ShardingConfig(1)
    ):
        pass


def train_test_network(
    examples,
    layout,
    epochs,
    learning_rate=0.02,
    between_epochs=lambda shards: None,
    dealing=ShardingConfig(1),
):
    with shard_examples(examples, "id", dealing) as shards:
        states = start(shards, Network.random(layout, seed=1))
        for epoch in range(epochs):
            states = train_epoch(
                shards, states, epoch, TrainingConfig(32, learning_rate, seed=0)
            )
            between_epochs(shards)
    return states[0]


@pytest.mark.parametrize("cell", CELLS)
def test_each_cell_type_learns_step_order(examples, cell):
    network = train_test_network(
        examples, Layout(cell, units=16, static_units=2, dropout=0.1), epochs=3
    ).network
    static, steps, labels = make_trend_examples(500, seed=2)
    assert (
        network.log_probabilities(static, steps).argmax(axis=1) == labels
    ).mean() > 0.9


def test_each_round_resumes_from_previous_averaged_state(examples):
    layout = Layout(units=16, static_units=2, dropout=0.1)
    single_round = train_test_network(examples, layout, epochs=1)
    multi_round = train_test_network(
        examples, layout, epochs=1, dealing=ShardingConfig(1, leg_rows=250)
    )
    assert multi_round.updates == pytest.approx(single_round.updates, abs=3)
    assert single_round.fit.loss != multi_round.fit.loss < 1.2 * single_round.fit.loss


def test_training_is_independent_of_row_order_and_arrow_batch_size(examples, configure):
    expected = train_test_network(examples, SMALL_LAYOUT, epochs=1)
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "77",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    actual = train_test_network(
        examples.repartition(5).sortWithinPartitions(F.desc("id")),
        SMALL_LAYOUT,
        epochs=1,
    )
    assert np.array_equal(actual.network.weights, expected.network.weights)


def test_unpersisted_shards_are_recomputed_deterministically(examples):
    expected = train_test_network(examples, SMALL_LAYOUT, epochs=2)
    actual = train_test_network(
        examples,
        SMALL_LAYOUT,
        epochs=2,
        between_epochs=lambda shards: shards.frame.unpersist(blocking=True),
    )
    assert np.array_equal(actual.network.weights, expected.network.weights)


def test_epoch_update_that_increases_loss_is_scaled_down_and_logged(examples, caplog):
    state = train_test_network(examples, SMALL_LAYOUT, epochs=1, learning_rate=30)
    assert (
        state.fit.loss <= train_test_network(examples, SMALL_LAYOUT, epochs=0).fit.loss
    )
    assert (
        state.kept_share < 1
        and f"kept {state.kept_share:g} of its change" in caplog.text
    )


def test_line_search_finds_largest_improving_step_in_one_extra_pass(
    examples, monkeypatch
):
    passes, original_total = [], sharding.Shards.total
    with shard_examples(examples, "id", ShardingConfig(1)) as shards:
        initial_states = start(shards, Network.random(SMALL_LAYOUT, seed=1))
        monkeypatch.setattr(
            sharding.Shards,
            "total",
            lambda *args: passes.append(1) or original_total(*args),
        )
        state = train_epoch(shards, initial_states, 0, TrainingConfig(32, 3, seed=0))[0]
        assert 0 < state.kept_share < 0.5 and len(passes) == 3
        double_step_network = state.network.moved(
            state.network.weights - initial_states[0].network.weights
        )
        accepted_fit, double_step_fit = measure(
            shards, lambda model: [state.network, double_step_network]
        )[0]
    assert (
        accepted_fit == state.fit
        and accepted_fit.loss < initial_states[0].fit.loss <= double_step_fit.loss
    )


def test_line_search_stops_at_first_improving_step_on_large_datasets(
    examples, monkeypatch
):
    evaluated_networks = []
    with shard_examples(examples, "id", ShardingConfig(1)) as shards:
        initial_states = start(shards, Network.random(SMALL_LAYOUT, seed=1))
        expected = train_epoch(
            shards, initial_states, 0, TrainingConfig(32, 3, seed=0)
        )[0]
        monkeypatch.setattr(training, "_MANY_EXAMPLES", 3000)
        monkeypatch.setattr(
            training,
            "measure",
            lambda eval_shards, get_candidates: evaluated_networks.extend(
                get_candidates(0)
            )
            or measure(eval_shards, get_candidates),
        )
        actual = train_epoch(shards, initial_states, 0, TrainingConfig(32, 3, seed=0))[
            0
        ]
    assert actual.fit == expected.fit and np.array_equal(
        actual.network.weights, expected.network.weights
    )
    assert (
        actual.kept_share == 0.5 ** (len(evaluated_networks) - 1)
        and len(evaluated_networks) < 9
    )
