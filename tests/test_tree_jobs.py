"""Tests for tree model grid search, training, persistence and scoring."""

import json
import math
from dataclasses import replace
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitscore.errors import NoExamplesError, SavedStateError
from habitscore.jobs import trees
from habitscore.models.search import Candidate, best_candidate, search_grid
from habitscore.models.trees import MODEL_FAMILIES, TreeLearner, candidates
from habitscore.operators.extracts import latest_visits
from habitscore.operators.splits import stratified_split
from habitscore.plans import tree_models
from habitscore.plans.common_sql import TRAINING_VISITS
from habitscore.plans.defaults import HORIZON, forest_settings, training_visits
from habitscore.schema import PROBABILITIES
from habitscore.sources.versions import VersionedFolder
from tests.support.compare import assert_same_rows, macro_f1, mean_recall, sql
from tests.support.odd_tables import generate_edge_case_tables, write_tables
from tests.support.plain_network import compute_recall_from_scores
from tests.support.stops import Stopped, inject_commit_failure

FOREST = "random_forest"
TINY_FOREST_GRID = {"numTrees": [3], "maxDepth": [1, 4]}
TINY_PARAMS = {
    "sampled_boosting": {
        "maxIter": 2,
        "maxDepth": 2,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.75",
    },
    "random_forest": {"numTrees": 3, "maxDepth": 3},
    "weighted_boosting": {"maxIter": 2, "maxDepth": 2},
}


@pytest.fixture(scope="module")
def settings(spark, odd_dir):
    return forest_settings(
        spark, odd_dir, TINY_FOREST_GRID, folds=2, first_lag=0, lag_count=2
    )


@pytest.fixture(scope="module")
def experiment(spark, odd_dir, settings):
    return trees.Experiment(training_visits(spark, odd_dir), settings)


@pytest.fixture(scope="module")
def folds(experiment):
    with experiment.folds() as cv_folds:
        yield cv_folds


def make_learner(settings, family):
    return TreeLearner(family, settings.lags, settings.weights_by_class, settings.seed)


def test_default_grid_sizes():
    assert [len(candidates(family.grid)) for family in MODEL_FAMILIES.values()] == [
        216,
        40,
        9,
    ]


def test_best_candidate_returns_first_on_tie():
    fold_scores = [[0.1, 0.2], [0.5, None], [0.25, 0.75]]
    results = [
        Candidate(number, {}, 1, scores) for number, scores in enumerate(fold_scores)
    ]
    assert best_candidate(results).number == 1
    assert (
        best_candidate([Candidate(0, {}, 1, [None]), Candidate(1, {}, 1, [0.0])]).number
        == 1
    )


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_reloaded_model_produces_identical_scores(
    spark, settings, experiment, folds, family
):
    trained = experiment.refit(
        folds.rows, family, Candidate(0, TINY_PARAMS[family], 1, [0.5])
    )
    settings.models(spark).serve_trees(trained.saved)
    expected = trained.model.score_clients(
        latest_visits(settings.chosen_visits(spark), 8)
    ).drop("visit_id")
    assert_same_rows(
        trees.score(spark, settings).drop("inference_date"), expected, tolerance=0
    )

    test_pdf = trained.model.predict(experiment.side("test")).toPandas()
    np.testing.assert_allclose(test_pdf[list(PROBABILITIES)].sum(axis=1), 1)
    report = trained.saved.notes["report"]
    assert (report["best_params"], report["cv_macro_f1"]) == (TINY_PARAMS[family], 0.5)
    assert report["test"]["macro_f1"] == pytest.approx(
        macro_f1(test_pdf.category_id, test_pdf.prediction)
    )
    assert report["test"]["accuracy"] == pytest.approx(
        (test_pdf.category_id == test_pdf.prediction).mean()
    )


@pytest.mark.parametrize("family", [FOREST, "weighted_boosting"])
@pytest.mark.parametrize("label", [0, 2])
def test_single_class_fit_outputs_all_three_probabilities(
    settings, folds, family, label
):
    model = make_learner(settings, family).fit(
        folds.rows.where(F.col("category_id") == label), TINY_PARAMS[family]
    )
    predictions_pdf = model.predict(folds.rows).drop("features").toPandas()
    assert set(predictions_pdf.prediction) == {label}
    np.testing.assert_allclose(predictions_pdf[list(PROBABILITIES)].sum(axis=1), 1)


def test_class_weights_favour_upweighted_class(settings, folds):
    params = TINY_PARAMS["weighted_boosting"]
    unweighted_count, weighted_count = (
        make_learner(settings, family)
        .fit(folds.rows, params)
        .predict(folds.rows)
        .where("prediction = 2")
        .count()
        for family in ("sampled_boosting", "weighted_boosting")
    )
    assert weighted_count > unweighted_count


def test_fold_score_is_out_of_fold_macro_f1(settings, folds):
    forest = make_learner(settings, FOREST)
    params = TINY_PARAMS[FOREST]
    model = forest.fit(folds.rows.where("fold = 0"), params)
    held_out = model.predict(folds.rows.where("fold = 1")).drop("features").toPandas()
    assert folds.scores(forest, [params], 1) == [
        pytest.approx(macro_f1(held_out.category_id, held_out.prediction))
    ]


def test_truncated_boosted_model_matches_fit_with_fewer_iterations(settings, folds):
    booster = make_learner(settings, "sampled_boosting")
    params = TINY_PARAMS["sampled_boosting"]
    truncated_model = booster.fit(
        folds.rows, {**params, "maxIter": 4}
    ).first_iterations(params["maxIter"])
    expected = booster.fit(folds.rows, params).predict(folds.rows).drop("features")
    assert_same_rows(
        truncated_model.predict(folds.rows).drop("features"), expected, tolerance=0
    )


@pytest.fixture
def fitted(monkeypatch):
    """Record the hyperparameters of each TreeLearner.fit call."""
    calls, fit = [], TreeLearner.fit
    monkeypatch.setattr(
        TreeLearner,
        "fit",
        lambda self, df, params: calls.append(params) or fit(self, df, params),
    )
    return calls


def test_candidates_differing_only_in_iterations_share_fit(
    spark, settings, folds, fitted, tmp_path
):
    booster = make_learner(settings, "weighted_boosting")
    grid = {"maxIter": [1, 3], "maxDepth": [1, 2], "stepSize": [1.0]}
    results = search_grid(
        folds, booster, grid, VersionedFolder(spark, str(tmp_path)), parallel_fits=4
    )
    assert [candidate.params for candidate in results] == candidates(grid)
    assert [params["maxIter"] for params in fitted] == [3] * 4
    assert (
        results[1].fold_scores[:1]
        == folds.scores(booster, [results[1].params], 0)
        != results[3].fold_scores[:1]
    )


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_truncated_forest_matches_shallower_fit(settings, folds, impurity):
    forest = make_learner(settings, FOREST)
    params = {"numTrees": 20, "maxDepth": 4, "impurity": impurity}
    truncated_model = forest.fit(folds.rows, {**params, "maxDepth": 8}).top_levels(
        params["maxDepth"]
    )
    expected = forest.fit(folds.rows, params).predict(folds.rows).drop("features")
    assert_same_rows(
        truncated_model.predict(folds.rows).drop("features"), expected, tolerance=0
    )


def test_small_forests_differing_only_in_depth_share_fit(
    spark, settings, folds, fitted, tmp_path
):
    forest = make_learner(settings, FOREST)
    shallow, deep = search_grid(
        folds,
        forest,
        TINY_FOREST_GRID,
        VersionedFolder(spark, str(tmp_path)),
        parallel_fits=4,
    )
    assert fitted == [deep.params] * 2
    assert (
        shallow.fold_scores[:1]
        == folds.scores(forest, [shallow.params], 0)
        != deep.fold_scores[:1]
    )


def test_equivalent_feature_subset_strategies_share_fit(
    spark, settings, folds, fitted, tmp_path
):
    forest = make_learner(settings, FOREST)
    grid = {"numTrees": [3], "featureSubsetStrategy": ["sqrt", "log2", "2"]}
    sqrt_result, log2_result, _ = search_grid(
        folds, forest, grid, VersionedFolder(spark, str(tmp_path)), parallel_fits=4
    )
    assert sorted(params["featureSubsetStrategy"] for params in fitted) == [
        "2",
        "2",
        "sqrt",
        "sqrt",
    ]
    assert log2_result.fold_scores == sqrt_result.fold_scores
    for params in (log2_result.params, forest.resolved(log2_result.params)):
        assert log2_result.fold_scores[:1] == folds.scores(forest, [params], 0)


def test_resumed_search_fits_only_remaining_candidates(
    spark, odd_dir, settings, experiment, folds, fitted
):
    with inject_commit_failure(FOREST, after=1), pytest.raises(Stopped):
        experiment.search(folds, FOREST)

    fitted.clear()
    visits = training_visits(spark, odd_dir).repartition(3)
    assert [
        candidate.attempt
        for candidate in trees.Experiment(visits, settings).search(folds, FOREST)
    ] == [1, 2]
    assert fitted == [{"numTrees": 3, "maxDepth": 4}] * 2

    with pytest.raises(SavedStateError, match="other settings: lag_count"):
        trees.Experiment(visits, replace(settings, lag_count=1))
    with pytest.raises(SavedStateError, match="other settings: candidates"):
        trees.Experiment(
            visits, replace(settings, grids={FOREST: {"maxDepth": [2, 3]}})
        ).search(folds, FOREST)


def test_rejects_saved_state_when_visits_change(spark, odd_dir, settings, experiment):
    visits = training_visits(spark, odd_dir)
    for modified_visits in (
        visits.union(visits.limit(1)),
        visits.withColumn("hour", F.col("hour") + 1),
    ):
        with pytest.raises(SavedStateError, match="the visits have changed"):
            trees.Experiment(modified_visits, settings)


def test_single_candidate_is_cross_validated_unless_disabled(spark, odd_dir):
    def train_and_get_cv_score(grid, **overrides):
        training = trees.train(
            spark, forest_settings(spark, odd_dir, grid, folds=2, **overrides)
        )
        return training.served.saved.notes["report"]["cv_macro_f1"]

    assert train_and_get_cv_score({"numTrees": [3]}) >= 0.45
    assert train_and_get_cv_score({"numTrees": [3]}, cross_validate=False) is None
    with pytest.raises(ValueError, match="one candidate"):
        train_and_get_cv_score(TINY_FOREST_GRID, cross_validate=False)


def test_row_limited_search_samples_folds_but_refits_on_full_train_split(
    spark, odd_dir, monkeypatch
):
    sizes, fit = [], TreeLearner.fit
    monkeypatch.setattr(
        TreeLearner,
        "fit",
        lambda self, df, params: sizes.append(df.count()) or fit(self, df, params),
    )
    training = trees.train(
        spark,
        forest_settings(spark, odd_dir, {"numTrees": [3]}, folds=2, search_rows=200),
    )
    *fold_sizes, refit_size = sizes
    assert (
        150
        < sum(fold_sizes)
        < 250
        < refit_size
        == training.experiment.side("train").count()
    )


@pytest.fixture
def overlaps(monkeypatch):
    """Record the number of concurrent fits as each fit starts, including that fit."""
    active_fits = []
    concurrency_counts = []
    fit = TreeLearner.fit

    def fit_and_track_concurrency(self, df, params):
        active_fits.append(params)
        concurrency_counts.append(len(active_fits))
        model = fit(self, df, params)
        active_fits.pop()
        return model

    monkeypatch.setattr(TreeLearner, "fit", fit_and_track_concurrency)
    return concurrency_counts


def test_binned_fits_allow_more_parallelism_than_spark_ml_fits(
    spark, settings, monkeypatch
):
    def get_parallelism(row_count, **grid_overrides):
        grids = {FOREST: {"numTrees": [20], "maxDepth": [4, 6], **grid_overrides}}
        return trees._max_parallel_fits(
            spark, replace(settings, grids=grids, parallel_fits=5), [FOREST], row_count
        )

    monkeypatch.setattr(trees, "cache_room", lambda spark: 18 * 10**9)
    assert [get_parallelism(millions * 10**6) for millions in (15, 90, 900)] == [
        5,
        2,
        1,
    ]
    assert (
        get_parallelism(15 * 10**6, maxDepth=[4, 12])
        == get_parallelism(15 * 10**6, minInstancesPerNode=[5])
        == 1
    )


def test_fits_run_sequentially_only_when_cache_is_insufficient(
    spark, odd_dir, overlaps, monkeypatch
):
    def train_and_get_best():
        return trees.train(
            spark, forest_settings(spark, odd_dir, {"numTrees": [3]}, folds=2)
        ).served.best

    parallel_best = train_and_get_best()
    assert max(overlaps) == 2
    overlaps.clear()
    monkeypatch.setattr(trees, "cache_room", lambda spark: 1000)
    assert (train_and_get_best(), overlaps) == (parallel_best, [1, 1, 1])


def test_holdout_clients_do_not_leak_into_training(spark, odd_dir):
    def train(visits):
        return trees.train_tree_models(
            visits,
            forest_settings(
                spark, odd_dir, TINY_FOREST_GRID, folds=2, fold_unit="client"
            ),
        )

    visits = training_visits(spark, odd_dir)
    original = train(visits)
    matrix = original.experiment.matrix
    is_test_client = F.col("client_id").isin(
        [row.client_id for row in matrix.where("side = 'test'").collect()]
    )
    leaky_feature = F.when(is_test_client, F.col("category_id")).otherwise(
        F.col("gym_density")
    )
    altered = train(visits.withColumn("gym_density", leaky_feature))
    assert altered.served.best == original.served.best
    assert_same_rows(
        altered.served.model.predict(matrix),
        original.served.model.predict(matrix),
        tolerance=0,
    )


def test_missing_examples_or_model_raises(spark, empty_dir):
    settings = forest_settings(spark, empty_dir)
    with pytest.raises(NoExamplesError):
        trees.train(spark, settings)
    with pytest.raises(SavedStateError):
        trees.score(spark, settings)


@pytest.mark.parametrize(
    "query",
    [
        tree_models.train_random_forest,
        tree_models.train_sampled_boosting,
        tree_models.train_weighted_boosting,
    ],
)
def test_training_meets_recall_threshold_and_predicts_only_test_split(
    spark, odd_dir, query
):
    predictions = query(spark, odd_dir)
    keys = ["visit_id", "client_id", "category_id"]
    assert_same_rows(
        predictions.select(keys), sql(odd_dir, TRAINING_VISITS).select(keys)
    )
    predictions_pdf = predictions.toPandas()
    test_pdf = predictions_pdf[predictions_pdf.side == "test"]
    assert (
        predictions_pdf.prediction.isna() == (predictions_pdf.side == "train")
    ).all()
    assert predictions_pdf.groupby("client_id").side.nunique().max() == 1
    assert test_pdf.client_id.nunique() == math.ceil(
        predictions_pdf.client_id.nunique() / 5
    )
    assert mean_recall(test_pdf.category_id, test_pdf.prediction) >= 0.45


def test_all_families_meet_f1_threshold_and_best_cv_model_is_served(spark, sample_dir):
    families = tree_models.train_tree_families(spark, sample_dir).toPandas()
    assert list(zip(families.family, families.train_order)) == list(
        zip(MODEL_FAMILIES, (1, 2, 3))
    )
    assert list(families.index[families.is_best]) == [families.cv_macro_f1.idxmax()]
    assert all("maxDepth" in json.loads(params) for params in families.best_params)
    assert families.test_macro_f1.min() >= 0.45
    client_count = len(sql(sample_dir, TRAINING_VISITS)["client_id"].unique())
    test_count = math.ceil(client_count / 5)
    assert set(zip(families.train_clients, families.test_clients)) == {
        (client_count - test_count, test_count)
    }


def test_holdout_report_covers_test_clients(spark, odd_dir):
    report = (
        tree_models.tree_holdout_report(spark, odd_dir).toPandas().set_index("row_name")
    )
    clients = stratified_split(training_visits(spark, odd_dir)).toPandas()
    assert (
        report.support["accuracy"]
        == report.support.iloc[:3].sum()
        == clients.visits[clients.side == "test"].sum()
    )
    assert report.recall_score["macro avg"] >= 0.45


def test_client_scores_meet_recall_threshold(spark, sample_dir):
    assert (
        compute_recall_from_scores(
            sample_dir, tree_models.score_clients_tree(spark, sample_dir).toPandas()
        )
        >= 0.45
    )


def test_resumed_search_scores_match_uninterrupted_search(spark, odd_dir):
    uninterrupted = tree_models.grid_search_scores(spark, odd_dir).toPandas()
    mean_scores = uninterrupted.groupby("candidate").macro_f1.mean()
    assert list(zip(uninterrupted.criterion, uninterrupted.max_depth))[::5] == list(
        product(("gini", "entropy"), (4, 8))
    )
    assert list(uninterrupted.mean_macro_f1) == pytest.approx(
        list(mean_scores.repeat(5))
    )
    assert (
        list(uninterrupted.candidate[uninterrupted.is_best])
        == [mean_scores.idxmax()] * 5
    )
    assert uninterrupted.fold_visits[:5].sum() == sql(odd_dir, TRAINING_VISITS).num_rows

    resumed = tree_models.resume_grid_search(spark, odd_dir).toPandas()
    assert min(mean_scores.max(), resumed.macro_f1[resumed.is_best].mean()) >= 0.45
    assert list(resumed.attempt) == [1] * 5 + [2] * 5
    assert list(resumed.macro_f1) == list(uninterrupted.macro_f1[:10])


def test_backtest_covers_horizon_after_each_cutoff(spark, odd_dir):
    expected_sql = """
        WITH taken AS (FROM visits WHERE client_id IS NOT NULL AND category_id IN (0, 1, 2))
        SELECT visit_id, client_id, cutoff,
            (SELECT count(*) FROM taken past WHERE past.visit_date <= cutoff) AS train_visits, category_id
        FROM (SELECT *, unnest(['2023-07-01', '2023-10-01', '2024-01-01'])::TIMESTAMP AS cutoff FROM taken)
        WHERE visit_date > cutoff AND visit_date <= cutoff + INTERVAL 30 DAY"""
    actual = tree_models.rolling_cutoff_backtest(spark, odd_dir).toArrow()
    assert_same_rows(actual.drop_columns("prediction"), sql(odd_dir, expected_sql))
    assert mean_recall(actual["category_id"], actual["prediction"]) >= 0.45


def test_backtest_fits_cutoffs_sequentially_when_cache_is_insufficient(
    spark, odd_dir, overlaps, monkeypatch
):
    monkeypatch.setattr(trees, "cache_room", lambda spark: 1000)
    tree_models.rolling_cutoff_backtest(spark, odd_dir)
    assert overlaps == [1, 1, 1]


def test_backtest_does_not_leak_labels_after_cutoff(spark, odd_dir, tmp_path):
    before_any_visit = datetime(1969, 12, 20)
    cutoff = datetime(2023, 7, 1)
    relabelled = generate_edge_case_tables()["visits"]
    for visit in relabelled:
        if visit["category_id"] in (1, 2) and (visit["visit_date"] or cutoff) > cutoff:
            visit["category_id"] = 0
    original, altered = (
        trees.backtest(
            spark,
            forest_settings(spark, data_dir, cutoff=None),
            FOREST,
            [before_any_visit, cutoff],
            HORIZON,
        )
        for data_dir in (odd_dir, write_tables(tmp_path, {"visits": relabelled}))
    )
    assert {row.cutoff for row in original.collect()} == {cutoff}
    assert_same_rows(altered.drop("category_id"), original.drop("category_id"))


def test_restart_reuses_folds_without_reranking_visits(spark, odd_dir, monkeypatch):
    settings = forest_settings(spark, odd_dir, test_share=0)
    visits = training_visits(spark, odd_dir)
    with trees.Experiment(visits, settings).folds() as original_folds:
        expected = original_folds.rows.toArrow()
    monkeypatch.setattr(
        "habitscore.operators.splits._ranked_in_class",
        lambda keys: pytest.fail("ranked again"),
    )
    with trees.Experiment(visits, settings).folds() as restored_folds:
        assert restored_folds.rows.toArrow().equals(expected)
    assert restored_folds.name == original_folds.name and all(
        restored_folds.sizes.values()
    )
