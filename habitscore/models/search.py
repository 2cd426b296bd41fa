"""Resumable cross-validated grid search, scored by macro F1.

Spark ML's ``CrossValidator`` reports only means, has no macro F1 metric and cannot resume. It also fits every
candidate, although those that are equivalent, or differ only in boosting iterations or forest depth, can share a fit.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import batched
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscore.concurrency import iter_concurrent_results
from habitscore.models.trees import (
    MODEL_FAMILIES,
    Grid,
    Params,
    TreeLearner,
    TreeModel,
    candidates,
)
from habitscore.operators.metrics import confusion_counts, overall_scores
from habitscore.sources.versions import VersionedFolder


@dataclass(frozen=True)
class Candidate:
    """A parameter combination. ``attempt`` is the search run number; a fold that cannot be scored has None."""

    number: int
    params: Params
    attempt: int = 1
    fold_scores: Sequence[float | None] = ()

    @property
    def mean_score(self) -> float | None:
        scores = [score for score in self.fold_scores if score is not None]
        return fmean(scores) if scores else None

    @property
    def merit(self) -> float:
        """The score used for ranking. A candidate with no scores ranks last."""
        return -math.inf if self.mean_score is None else self.mean_score


def best_candidate(finished: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the highest mean score, breaking ties by grid order."""
    return max(finished, key=lambda candidate: (candidate.merit, -candidate.number))


@dataclass(frozen=True)
class Folds:
    """Cached ``prepare_training_rows`` output with a ``fold`` column, fold sizes, and a name identifying the split."""

    rows: DataFrame
    sizes: Mapping[int, int]
    name: str

    def _macro_f1(self, model: TreeModel, fold: int) -> float:
        predictions = model.predict(self.rows.filter(F.col("fold") == fold))
        return (
            overall_scores(confusion_counts(predictions, label="category_id"))
            .first()
            .macro_f1
        )

    def scores(
        self, learner: TreeLearner, param_sets: Sequence[Params], fold: int
    ) -> list[float | None]:
        """Return each parameter set's macro F1 on ``fold``, using a single fit on the remaining folds.

        The parameter sets may differ only in their stopping parameter (boosting iterations or forest depth).
        """
        if self.sizes[fold] in (0, sum(self.sizes.values())):
            return [None] * len(param_sets)
        limits = [
            params.get(learner.stopping_parameter(params), 0) for params in param_sets
        ]
        max_limit = max(limits)
        model = learner.fit(
            self.rows.filter(F.col("fold") != fold), param_sets[limits.index(max_limit)]
        )
        truncate = (
            model.first_iterations
            if MODEL_FAMILIES[learner.family].boosted
            else model.top_levels
        )
        scores = {
            n: self._macro_f1(model if n == max_limit else truncate(n), fold)
            for n in set(limits)
        }
        return [scores[n] for n in limits]


def _group_by_shared_fit(
    learner: TreeLearner, pending: Sequence[Candidate]
) -> list[list[Candidate]]:
    groups = defaultdict(list)
    for candidate in pending:
        params, stopping_param = learner.resolved(
            candidate.params
        ), learner.stopping_parameter(candidate.params)
        groups[
            tuple(
                (name, value)
                for name, value in params.items()
                if name != stopping_param
            )
        ].append(candidate)
    return list(groups.values())


def search_grid(
    folds: Folds,
    learner: TreeLearner,
    grid: Grid,
    checkpoints: VersionedFolder,
    *,
    parallel_fits: int,
    max_candidates: int | None = None,
) -> list[Candidate]:
    """Score and checkpoint each candidate not yet in ``checkpoints``, and return all finished ones in grid order.

    ``max_candidates`` limits how many are scored in this attempt, so a long search can span several runs.
    """
    param_sets = candidates(grid)
    settings = {
        "learner": learner.fingerprint,
        "candidates": param_sets,
        "folds": folds.name,
    }
    checkpoint = checkpoints.resume(settings)
    finished = (
        [Candidate(**candidate) for candidate in checkpoint.notes["finished"]]
        if checkpoint
        else []
    )
    attempt = finished[-1].attempt + 1 if finished else 1
    done = {candidate.number for candidate in finished}
    pending = [
        Candidate(number, params, attempt)
        for number, params in enumerate(param_sets)
        if number not in done
    ]

    groups = _group_by_shared_fit(learner, pending[:max_candidates])
    fit_tasks = [
        partial(folds.scores, learner, [candidate.params for candidate in group], fold)
        for group in groups
        for fold in folds.sizes
    ]
    with closing(
        iter_concurrent_results(folds.rows.sparkSession, fit_tasks, parallel_fits)
    ) as results:
        for group, scores_by_fold in zip(
            groups, batched(results, len(folds.sizes)), strict=True
        ):
            for candidate, *scores in zip(group, *scores_by_fold, strict=True):
                finished.append(replace(candidate, fold_scores=scores))
                checkpoints.commit(
                    settings=settings,
                    finished=[asdict(candidate) for candidate in finished],
                )
    return sorted(finished, key=lambda candidate: candidate.number)
