"""Tree ensemble training, client scoring and backtesting jobs."""

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cache, cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.concurrency import cache_room, run_concurrently
from habitscore.errors import NoExamplesError, SavedStateError
from habitscore.frames import create_small_dataframe
from habitscore.functions.clock import timestamp_ntz_literal
from habitscore.functions.digests import content_digest
from habitscore.functions.shuffling import seeded_hash
from habitscore.jobs.scores import publish_scores
from habitscore.jobs.settings import Settings
from habitscore.models.ensembles import BootstrapCounts
from habitscore.models.search import Candidate, Folds, best_candidate, search_grid
from habitscore.models.trees import (
    MODEL_FAMILIES,
    Grid,
    TreeLearner,
    TreeModel,
    candidates,
    prepare_training_rows,
)
from habitscore.operators.extracts import filter_to_cutoff
from habitscore.operators.joins import lookup_join
from habitscore.operators.lags import encode_features, lagged_histories
from habitscore.operators.metrics import confusion_counts, summarize_metrics
from habitscore.operators.splits import (
    client_folds,
    fold_starts,
    stratified_split,
    visit_fold,
)
from habitscore.schema import VISITS_SCHEMA
from habitscore.sources.versions import Version, VersionedFolder
from habitscore.sources.workspace import (
    materialize,
    make_scratch_path,
    checkpoint_and_cache,
)

log = logging.getLogger(__name__)

_KEY_COLUMNS = ("visit_id", "client_id", "visit_date", "category_id")
_BACKTEST_SCHEMA = "visit_id long, client_id long, cutoff timestamp_ntz, train_visits long, category_id int, prediction int"


def _build_learner(
    settings: Settings, family: str, bootstraps: BootstrapCounts | None = None
) -> TreeLearner:
    return TreeLearner(
        family, settings.lags, settings.weights_by_class, settings.seed, bootstraps
    )


def _get_param_grid(settings: Settings, family: str) -> Grid:
    return settings.grids.get(family, MODEL_FAMILIES[family].grid)


def _max_parallel_fits(
    spark: SparkSession, settings: Settings, families: Sequence[str], rows: int
) -> int:
    cache_capacity = cache_room(spark)
    fit_limits = (
        _build_learner(settings, family).fits_with_room(
            cache_capacity, rows, _get_param_grid(settings, family)
        )
        for family in families
    )
    return min(settings.parallel_fits, *fit_limits)


@dataclass(frozen=True)
class TrainedFamily:
    """A model family's best candidate, refitted and saved, with its holdout metrics."""

    model: TreeModel
    best: Candidate
    holdout: dict
    saved: Version


class Experiment:
    """A shared feature matrix, client split and set of folds for tuning and comparing model families.

    The matrix and all completed candidates are persisted in the progress directory. An experiment opened on the same
    directory resumes from them if the visits are unchanged. ``split_df`` accepts a precomputed ``stratified_split``.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        settings: Settings,
        split_df: DataFrame | None = None,
    ):
        self._spark = labelled_df.sparkSession
        self._settings = settings
        self._progress = settings.progress_dir or make_scratch_path(
            self._spark, "tree-training"
        )
        folder = VersionedFolder(self._spark, f"{self._progress}/tree_matrix")
        fingerprint = settings.fingerprint(
            "cutoff", "first_lag", "lag_count", "test_share", "seed"
        )
        size, digest = labelled_df.agg(
            F.count("*"), content_digest(*VISITS_SCHEMA.names)
        ).first()
        version = folder.resume(fingerprint)
        if version is None:
            version = folder.save(
                self._build_matrix(labelled_df, size, split_df),
                settings=fingerprint,
                visits=[size, digest],
            )
        elif version.notes["visits"] != [size, digest]:
            raise SavedStateError(
                f"the visits have changed since the progress in {folder.path} was made"
            )
        self.matrix = folder.read(version)
        self._matrix_version = version.name
        self._bootstraps = cache(BootstrapCounts)

    def _build_matrix(
        self, labelled_df: DataFrame, size: int, split_df: DataFrame | None
    ) -> DataFrame:
        settings = self._settings
        build_histories = partial(lagged_histories, labelled_df, settings.lags, size)
        if split_df is None and settings.test_share:
            build_split = partial(
                stratified_split, labelled_df, settings.test_share, settings.seed
            )
            histories, split_df = run_concurrently(
                self._spark, [build_histories, build_split]
            )
        else:
            histories = build_histories()
        if split_df is None:
            histories = histories.with_columns({"side": F.lit("train")})
        else:
            histories = histories.join(split_df.select("client_id", "side"))
        return encode_features(histories.rows(), settings.lags).select(
            *_KEY_COLUMNS, "side", *settings.lags.features
        )

    def side(self, side: str) -> DataFrame:
        """Return the ``train`` or ``test`` split of the feature matrix."""
        return self.matrix.filter(F.col("side") == side)

    @cached_property
    def train_size(self) -> int:
        return self.side("train").count()

    @property
    def search_size(self) -> int:
        """Approximate number of training visits used for cross-validation."""
        return min(self.train_size, self._settings.search_rows or self.train_size)

    def fitting(
        self, train: DataFrame, size: int, *extra_columns: str
    ) -> AbstractContextManager[DataFrame]:
        """Prepare about ``size`` training rows and cache them on the executors until the context exits."""
        if not size:
            raise NoExamplesError("no labelled visits are left to train on")
        return checkpoint_and_cache(
            prepare_training_rows(
                train,
                self._settings.lags,
                size,
                self._settings.tree_partition_rows,
                extra_columns,
            )
        )

    def _fold_starts(self, train: DataFrame) -> list[list]:
        """Return the visit-level fold boundaries. They are persisted so that a restart need not re-rank the visits."""
        num_folds = self._settings.folds
        cache_key = f"{self._matrix_version}-{num_folds}-of-{self.search_size}"
        folder = VersionedFolder(
            self._spark, f"{self._progress}/fold_starts/{cache_key}"
        )
        return (
            folder.latest() or folder.commit(starts=fold_starts(train, num_folds))
        ).notes["starts"]

    @contextmanager
    def folds(self) -> Iterator[Folds]:
        """Yield folds of the training set, downsampled to ``search_rows`` if set and cached until the context exits."""
        settings = self._settings
        train_df = self.side("train")
        if self.search_size < self.train_size:
            train_df = train_df.filter(
                F.pmod(seeded_hash("visit_id", settings.seed), F.lit(self.train_size))
                < self.search_size
            )
        if settings.fold_unit == "visit":
            folds_df = train_df.withColumn(
                "fold", visit_fold(train_df, starts=self._fold_starts(train_df))
            )
        else:
            client_folds_df = client_folds(train_df, settings.folds, settings.seed)
            folds_df = lookup_join(
                train_df,
                client_folds_df.select("client_id", "fold"),
                ["client_id"],
                "visit_id",
            )
        with self.fitting(folds_df, self.search_size, "fold") as cached_df:
            fold_sizes = dict.fromkeys(range(settings.folds), 0) | dict(
                cached_df.groupBy("fold").count().collect()
            )
            fold_config = (
                settings.folds,
                settings.fold_unit,
                self.search_size,
                settings.tree_partition_rows,
            )
            yield Folds(
                cached_df, fold_sizes, f"{fold_config} of {self._matrix_version}"
            )

    def search(
        self, folds: Folds, family: str, max_candidates: int | None = None
    ) -> list[Candidate]:
        """Cross-validate the family's grid, up to ``max_candidates`` new candidates, and return all completed ones."""
        return search_grid(
            folds,
            _build_learner(self._settings, family, self._bootstraps(folds.rows)),
            _get_param_grid(self._settings, family),
            VersionedFolder(self._spark, f"{self._progress}/{family}"),
            parallel_fits=_max_parallel_fits(
                self._spark, self._settings, [family], self.search_size
            ),
            max_candidates=max_candidates,
        )

    def refit(
        self, rows: DataFrame, family: str, candidate: Candidate
    ) -> TrainedFamily:
        """Fit a candidate on all training ``rows``, evaluate it on the test set, and save the model with its report."""
        model = _build_learner(self._settings, family, self._bootstraps(rows)).fit(
            rows, candidate.params
        )
        holdout_metrics = summarize_metrics(
            confusion_counts(model.predict(self.side("test")), label="category_id")
        )
        report = {
            "grid": _get_param_grid(self._settings, family),
            "best_params": candidate.params,
            "cv_macro_f1": candidate.mean_score,
            "test": holdout_metrics,
        }
        log.info("trained %s: %s", family, json.dumps(report))
        return TrainedFamily(
            model,
            candidate,
            holdout_metrics,
            self._settings.models(self._spark).save_trees(model, report),
        )


@dataclass(frozen=True)
class TreeTrainingResult:
    """The trained model families, in training order, and their shared experiment."""

    experiment: Experiment
    families: list[TrainedFamily]

    @property
    def served(self) -> TrainedFamily:
        """The family with the best cross-validation score, or the first on ties. Test scores never affect selection."""
        return max(self.families, key=lambda family: family.best.merit)

    def predictions(self) -> DataFrame:
        """Return every visit with its split (``side``) and, for test visits, the served model's ``prediction``."""
        columns = ["visit_id", "client_id", "category_id", "side"]
        test_predictions = self.served.model.predict(
            self.experiment.side("test")
        ).select(*columns, "prediction")
        return test_predictions.unionByName(
            self.experiment.side("train").select(columns), allowMissingColumns=True
        )


def train_tree_models(
    labelled_df: DataFrame, settings: Settings, split_df: DataFrame | None = None
) -> TreeTrainingResult:
    """Grid search, refit and save each requested model family, and mark the best one for serving."""
    families = [family for family in MODEL_FAMILIES if family in settings.families]
    first_params, *other_params = (
        params
        for family in families
        for params in candidates(_get_param_grid(settings, family))
    )
    if other_params and not settings.cross_validate:
        raise ValueError(
            "without cross_validate there must be one family with one candidate"
        )
    spark = labelled_df.sparkSession
    experiment = Experiment(labelled_df, settings, split_df)
    with ExitStack() as stack:
        best_by_family, train_df = {families[0]: Candidate(0, first_params)}, None
        if settings.cross_validate:
            folds = stack.enter_context(experiment.folds())
            best_by_family = {
                family: best_candidate(experiment.search(folds, family))
                for family in families
            }
            train_df = (
                folds.rows if experiment.search_size == experiment.train_size else None
            )
        if train_df is None:
            train_df = stack.enter_context(
                experiment.fitting(experiment.side("train"), experiment.train_size)
            )
        refit_tasks = [
            partial(experiment.refit, train_df, family, candidate)
            for family, candidate in best_by_family.items()
        ]
        trained_families = run_concurrently(
            spark,
            refit_tasks,
            _max_parallel_fits(spark, settings, families, experiment.train_size),
        )
    result = TreeTrainingResult(experiment, trained_families)
    settings.models(spark).serve_trees(result.served.saved)
    return result


def train(spark: SparkSession, settings: Settings) -> TreeTrainingResult:
    """Mode ``train``: train on the labelled visits up to the cutoff."""
    return train_tree_models(settings.labelled_visits(spark), settings)


def score(spark: SparkSession, settings: Settings) -> DataFrame:
    """Mode ``inference``: score the selected gyms' clients with the served model and return the appended rows."""
    history = settings.score_history(spark)
    model = settings.models(spark).load_trees()
    recent_visits = settings.latest_chosen_visits(spark, model.visits_needed)
    return publish_scores(
        model.score_clients(recent_visits, settings.anchor).drop("visit_id"),
        history,
        settings.run_time,
    )


def backtest(
    spark: SparkSession,
    settings: Settings,
    family: str,
    cutoffs: Sequence[datetime],
    horizon: timedelta,
) -> DataFrame:
    """Fit the family's first candidate on the visits up to each cutoff and predict those in the next ``horizon``.

    Lags only look back, so all cutoffs can share one feature matrix without data leakage.
    """
    if settings.first_lag < 0:
        raise ValueError("a backtest cannot use lags that look ahead")
    lags = settings.lags
    learner = _build_learner(settings, family)
    features = encode_features(
        lagged_histories(settings.labelled_visits(spark), lags).rows(), lags
    )
    matrix = materialize(features.select(*_KEY_COLUMNS, *lags.features), "backtest")
    empty_df = create_small_dataframe(spark, [], _BACKTEST_SCHEMA)

    def backtest_cutoff(cutoff: datetime) -> DataFrame:
        train_df = filter_to_cutoff(matrix, cutoff)
        train_size = train_df.count()
        if not train_size:
            return empty_df
        with checkpoint_and_cache(
            prepare_training_rows(
                train_df, lags, train_size, settings.tree_partition_rows
            )
        ) as cached_df:
            model = learner.fit(
                cached_df, candidates(_get_param_grid(settings, family))[0]
            )
        test_df = filter_to_cutoff(matrix, cutoff + horizon).filter(
            F.col("visit_date") > timestamp_ntz_literal(cutoff)
        )
        metadata_columns = {
            "cutoff": timestamp_ntz_literal(cutoff),
            "train_visits": F.lit(train_size).cast("long"),
        }
        return (
            model.predict(test_df)
            .withColumns(metadata_columns)
            .select(empty_df.columns)
        )

    parallel_fits = _max_parallel_fits(spark, settings, [family], matrix.count())
    prediction_dfs = run_concurrently(
        spark, [partial(backtest_cutoff, cutoff) for cutoff in cutoffs], parallel_fits
    )
    return reduce(DataFrame.unionByName, prediction_dfs, empty_df)
