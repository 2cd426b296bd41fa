"""Check that trees fitted on blocks of binned rows match those fitted by Spark ML."""

from dataclasses import replace
from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Estimator

from habitscore.models import bins, ensembles, trees
from habitscore.models.store import ModelStore
from habitscore.models.trees import TreeLearner, prepare_training_rows
from habitscore.operators.lags import Lags
from habitscore.session import ARROW_BATCH_BY_ROWS_CONF
from habitscore.sources.workspace import checkpoint_and_cache
from tests.support.compare import assert_same_rows

LAGS = Lags()
BOOSTER = TreeLearner("sampled_boosting", LAGS, {0: 1.0, 1: 5.0, 2: 20.0}, seed=7)


@pytest.fixture(scope="module")
def rows(spark):
    """Yield training data larger than the binning sample, with a constant, a low-cardinality and a sparse feature."""
    rng, num_rows = np.random.default_rng(0), 14_000
    features = rng.normal(size=(len(LAGS.features), num_rows))
    features[0], features[1], features[2] = (
        3,
        features[1].round(),
        features[2] * (features[2] > 1),
    )
    labels = np.digitize(
        features[1]
        + features[2]
        + features[3] * features[4]
        + rng.normal(0, 2, num_rows),
        [0, 2],
    )
    columns = {
        "visit_id": np.arange(num_rows),
        "category_id": labels,
        **dict(zip(LAGS.features, features, strict=True)),
    }
    with checkpoint_and_cache(
        prepare_training_rows(
            spark.createDataFrame(pa.table(columns)), LAGS, num_rows, 1200, ["visit_id"]
        )
    ) as cached_df:
        yield cached_df


def run_with_binned_training(action):
    """Run ``action`` with the large-table (binned) training path forced on. Any Spark ML fit raises an error."""
    with patch.object(trees, "_MANY_ROWS", 0), patch.object(
        Estimator, "fit", Mock(side_effect=AssertionError)
    ):
        return action()


def assert_same_model(learner, df, params, condition="true"):
    train_df = df.filter(condition)
    model = run_with_binned_training(lambda: learner.fit(train_df, params))
    assert_same_rows(
        model.predict(df), learner.fit(train_df, params).predict(df), tolerance=1e-12
    )
    return model


def save_and_reload(spark, model, model_dir):
    store = ModelStore(spark, str(model_dir), "current")
    store.save_trees(model, {})
    return store.load_trees(model.family)


def test_sampled_boosting_matches_spark_ml_and_round_trips(
    spark, rows, monkeypatch, tmp_path
):
    monkeypatch.setattr(ensembles, "_TREES_PER_PACKING", 2)
    params = {
        "maxIter": 4,
        "maxDepth": 3,
        "stepSize": 0.3,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.5",
    }
    model = assert_same_model(BOOSTER, rows, params)
    assert_same_rows(
        save_and_reload(spark, model, tmp_path).predict(rows),
        model.predict(rows),
        tolerance=0,
    )


def test_unsupported_params_fall_back_to_spark_ml(rows, monkeypatch):
    monkeypatch.setattr(trees, "_MANY_ROWS", 0)
    model = replace(BOOSTER, seed=1).fit(
        rows, {"maxIter": 1, "minInstancesPerNode": 10_000}
    )
    assert [stage.totalNumNodes for stage in model.stages] == [1, 1]


def test_weighted_boosting_matches_spark_ml(rows):
    assert_same_model(
        replace(BOOSTER, family="weighted_boosting"),
        rows,
        {"maxIter": 3, "maxDepth": 3},
    )


@pytest.mark.parametrize(
    "params",
    [
        {"numTrees": 20, "maxDepth": 6},
        {
            "numTrees": 3,
            "maxDepth": 10,
            "impurity": "entropy",
            "featureSubsetStrategy": "3",
            "subsamplingRate": 0.7,
        },
        {"numTrees": 1, "maxDepth": 0},
    ],
)
def test_random_forest_matches_spark_ml_and_round_trips(spark, rows, params, tmp_path):
    model = assert_same_model(replace(BOOSTER, family="random_forest"), rows, params)
    assert_same_rows(
        save_and_reload(spark, model, tmp_path).predict(rows),
        model.predict(rows),
        tolerance=0,
    )


@pytest.mark.parametrize("family", ["random_forest", "sampled_boosting"])
@pytest.mark.parametrize("condition", ["visit_id < 9", "category_id = 2"])
def test_matches_spark_ml_with_empty_partitions_or_single_class(
    rows, family, condition
):
    size_params = {"numTrees": 5} if family == "random_forest" else {"maxIter": 1}
    assert_same_model(
        replace(BOOSTER, family=family), rows, {**size_params, "maxDepth": 2}, condition
    )


def test_cross_validation_folds_reuse_bootstrap_counts(rows):
    learner = replace(
        BOOSTER, family="random_forest", bootstraps=ensembles.BootstrapCounts(rows)
    )
    with patch.object(
        ensembles.draws, "bootstrap", wraps=ensembles.draws.bootstrap
    ) as bootstrap_spy:
        deep_model = assert_same_model(
            learner, rows, {"numTrees": 6, "maxDepth": 8}, "visit_id % 5 != 0"
        )
        assert_same_model(
            learner, rows, {"numTrees": 6, "maxDepth": 2}, "visit_id % 5 != 1"
        )
    assert bootstrap_spy.call_count == 1
    shallow_model = learner.fit(
        rows.filter("visit_id % 5 != 0"), {"numTrees": 6, "maxDepth": 4}
    )
    assert_same_rows(
        deep_model.top_levels(4).predict(rows), shallow_model.predict(rows), tolerance=0
    )


def test_blocks_are_passed_to_tasks_without_row_conversion(spark, rows):
    packed_ids = bins.pack_partitions(
        rows, lambda table: {"ids": table["visit_id"].to_numpy()}
    )
    with bins.cached_blocks(packed_ids) as blocks:
        collected_blocks = blocks.collect()
    assert {type(block) for block in collected_blocks} == {dict}
    ids_by_partition = [
        [row.visit_id for row in partition]
        for partition in rows.select("visit_id").rdd.glom().collect()
    ]
    assert sorted(block["ids"].tolist() for block in collected_blocks) == sorted(
        ids_by_partition
    )
    assert all(spark.conf.get(key, None) is None for key in ARROW_BATCH_BY_ROWS_CONF)
