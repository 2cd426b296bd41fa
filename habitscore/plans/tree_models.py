"""Queries that train, tune, evaluate and apply tree models."""

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.frames import create_small_dataframe
from habitscore.jobs import trees
from habitscore.jobs.modes import run
from habitscore.models.search import Candidate, Folds, best_candidate
from habitscore.operators.metrics import confusion_counts, report_rows
from habitscore.plans.defaults import (
    BACKTEST_CUTOFFS,
    HORIZON,
    QUICK_GRIDS,
    TRAINING_CUTOFF,
    TREE_VISITS,
    copy_score_history,
    forest_settings,
    isolated_settings,
    training_visits,
)

_FOREST = "random_forest"
_PARAM_GRID = {
    "numTrees": (20,),
    "featureSubsetStrategy": ("sqrt",),
    "impurity": ("gini", "entropy"),
    "maxDepth": (4, 8),
}

_FAMILY_SCORES_SCHEMA = """family string, train_order int, train_clients long, test_clients long, best_params string,
    cv_macro_f1 double, test_accuracy double, test_macro_f1 double, is_best boolean"""
_FOLD_SCORES_SCHEMA = """candidate int, fold int, attempt int, criterion string, max_depth int, fold_visits long,
    macro_f1 double, mean_macro_f1 double, is_best boolean"""


def _train(
    spark: SparkSession, data_dir: str, families: Sequence[str]
) -> trees.TreeTrainingResult:
    settings = isolated_settings(
        spark, data_dir, cutoff=TRAINING_CUTOFF, families=families, grids=QUICK_GRIDS
    )
    return run(spark, "tree", "train", settings)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit and save a random forest. Returns each visit's split, with predictions for the test set."""
    return _train(spark, data_dir, [_FOREST]).predictions()


def train_sampled_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``train_random_forest``, for boosted trees with row and feature subsampling."""
    return _train(spark, data_dir, ["sampled_boosting"]).predictions()


def train_weighted_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``train_random_forest``, for boosted trees that upweight the minority classes."""
    return _train(spark, data_dir, ["weighted_boosting"]).predictions()


def train_tree_families(
    spark: SparkSession, data_dir: str, families: Sequence[str] = tuple(QUICK_GRIDS)
) -> DataFrame:
    """Train model families on the same split and folds. Returns one row per family, flagging the best for serving."""
    result = _train(spark, data_dir, families)
    client_counts = dict(
        result.experiment.matrix.groupBy("side")
        .agg(F.count_distinct("client_id"))
        .collect()
    )
    rows = [
        (
            family.model.family,
            train_order,
            client_counts.get("train", 0),
            client_counts.get("test", 0),
            json.dumps(family.best.params),
            family.best.mean_score,
            family.holdout["accuracy"],
            family.holdout["macro_f1"],
            family is result.served,
        )
        for train_order, family in enumerate(result.families, 1)
    ]
    return create_small_dataframe(spark, rows, _FAMILY_SCORES_SCHEMA)


def tree_holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, then report its precision, recall and F1 on the held-out clients."""
    settings = forest_settings(spark, data_dir, cross_validate=False)
    test_df = run(spark, "tree", "train", settings).experiment.side("test")
    return report_rows(
        confusion_counts(
            settings.models(spark).load_trees().predict(test_df), label="category_id"
        )
    )


def score_clients_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, score the selected gyms' clients, and append to the score history."""
    settings = forest_settings(spark, data_dir, cross_validate=False)
    run(spark, "tree", "train", settings)
    copy_score_history(spark, settings)
    return run(
        spark,
        "tree",
        "inference",
        replace(settings, cutoff=None, visit_count=TREE_VISITS),
    )


def _build_fold_scores(
    spark: SparkSession, folds: Folds, candidates: list[Candidate]
) -> DataFrame:
    best = best_candidate(candidates)
    rows = [
        (
            candidate.number,
            fold,
            candidate.attempt,
            candidate.params["impurity"],
            candidate.params["maxDepth"],
            folds.sizes[fold],
            score,
            candidate.mean_score,
            candidate is best,
        )
        for candidate in candidates
        for fold, score in enumerate(candidate.fold_scores)
    ]
    return create_small_dataframe(spark, rows, _FOLD_SCORES_SCHEMA)


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four small forests on all training visits. One row per candidate and fold, flagging the best."""
    settings = forest_settings(spark, data_dir, _PARAM_GRID, test_share=0)
    experiment = trees.Experiment(training_visits(spark, data_dir), settings)
    with experiment.folds() as folds:
        return _build_fold_scores(spark, folds, experiment.search(folds, _FOREST)).drop(
            "attempt"
        )


def resume_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a grid search after one candidate, resume from its checkpoint, then refit and save the best model."""
    settings = forest_settings(
        spark, data_dir, {**_PARAM_GRID, "impurity": ("gini",)}, test_share=0
    )
    visits = training_visits(spark, data_dir)
    interrupted = trees.Experiment(visits, settings)
    with interrupted.folds() as folds:
        interrupted.search(folds, _FOREST, max_candidates=1)

    resumed = trees.Experiment(visits, settings)
    with resumed.folds() as folds:
        candidates = resumed.search(folds, _FOREST)
        settings.models(spark).serve_trees(
            resumed.refit(folds.rows, _FOREST, best_candidate(candidates)).saved
        )
    return _build_fold_scores(spark, folds, candidates).drop(
        "criterion", "max_depth", "mean_macro_f1"
    )


def rolling_cutoff_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest at each of three historical cutoffs and score the visits in the following 30 days."""
    return trees.backtest(
        spark,
        forest_settings(spark, data_dir, cutoff=None),
        _FOREST,
        BACKTEST_CUTOFFS,
        HORIZON,
    )
