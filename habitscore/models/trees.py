"""The three tree ensemble families, implemented as Spark ML models."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product
from typing import Any, Self

from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscore.concurrency import run_concurrently
from habitscore.functions.encoding import class_weight
from habitscore.functions.probabilities import most_probable_class, probability_columns
from habitscore.models.ensembles import (
    BootstrapCounts,
    Estimator,
    can_use_bins,
    fit_on_bins,
)
from habitscore.models.shards import shard_count
from habitscore.operators.lags import Lags, encode_features, build_snapshots
from habitscore.schema import CLASSES, PROBABILITIES

Grid = Mapping[str, Sequence[Any]]
Params = dict[str, Any]


@dataclass(frozen=True)
class ModelFamily:
    """A model family's training options and default parameter grid, keyed by Spark ML parameter name."""

    boosted: bool
    weighted: bool
    grid: Grid


# In training order.
MODEL_FAMILIES = {
    "sampled_boosting": ModelFamily(
        boosted=True,
        weighted=False,
        grid={
            "stepSize": (0.001, 0.005, 0.01),
            "maxIter": (300, 500, 700),
            "featureSubsetStrategy": ("0.75", "0.85", "0.95"),
            "subsamplingRate": (0.8, 0.9),
            "maxDepth": (3, 4, 5, 6),
        },
    ),
    "random_forest": ModelFamily(
        boosted=False,
        weighted=False,
        grid={
            "numTrees": (200, 500),
            "featureSubsetStrategy": ("sqrt", "log2"),
            "maxDepth": (4, 5, 6, 7, 8),
            "impurity": ("gini", "entropy"),
        },
    ),
    "weighted_boosting": ModelFamily(
        boosted=True,
        weighted=True,
        grid={"stepSize": (0.03, 0.3, 0.1), "maxDepth": (2, 6, 12), "maxIter": (100,)},
    ),
}

# Spark ML's named strategies for the number of features considered per split. Spark ML rounds the result up.
_FEATURES_PER_SPLIT = {"sqrt": math.sqrt, "log2": math.log2}

# Several fits run concurrently, so each needs fewer partitions than a network has shards.
_PARTITION_SPREAD = 0.25
PARTITION_ROWS = 100_000

# Pruning rebuilds a forest node by node, so it is only worthwhile for small forests. With default bin and memory
# settings, these also grow one full level at a time, so their random draws do not depend on the maximum depth.
_MAX_LEAVES_TO_PRUNE = 8192

# Approximate bytes cached per row during a fit: feature vector, bins and residuals, plus a count per tree for forests.
_CACHED_BYTES, _CACHED_BYTES_PER_TREE = 700, 4

# Maximum bytes per row for a stage in binned training: label, weight, margin and sampling flags. Each feature and
# each tree adds one more byte.
_BINNED_BYTES = 33

# Below this row count, Spark ML's own cache is small and its tasks start faster than those of ``fit_on_bins``.
_MANY_ROWS = 1_000_000


def candidates(grid: Grid) -> list[Params]:
    """Return every parameter combination in the grid, with the last parameter varying fastest."""
    combinations = [
        dict(zip(grid, values, strict=True)) for values in product(*grid.values())
    ]
    if not combinations:
        raise ValueError(f"the grid has a parameter without values: {grid}")
    return combinations


def _features(lags: Lags) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(f'`{name}`' for name in lags.features)})")
    )


def _label_with_metadata(value: Column, num_classes: int) -> Column:
    """Build a label column with class count metadata, so the model includes classes missing from the training data."""
    return value.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )


def prepare_training_rows(
    features_df: DataFrame,
    lags: Lags,
    size: int,
    partition_rows: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Repartition and sort ``size`` feature rows by visit id, targeting at most ``partition_rows`` per partition.

    Spark ML samples by partition and row position. This layout makes a model depend only on its data and seed.
    """
    num_partitions = max(
        shard_count(size, _PARTITION_SPREAD), math.ceil(size / partition_rows)
    )
    sorted_df = features_df.repartition(
        num_partitions, "visit_id"
    ).sortWithinPartitions("visit_id")
    return sorted_df.select("category_id", *extra_cols, *lags.features)


def _truncate_booster(
    booster: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    """Build a booster from the first ``count`` trees. Spark ML only exposes the required constructor on the JVM."""
    jvm = SparkContext.getOrCreate()._jvm
    java_model = booster._java_obj
    trees = java_model.trees()[:count]
    weights = java_model.treeWeights()[:count]
    truncated = jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        booster.uid, trees, weights
    )
    stage = GBTClassificationModel(truncated).setProbabilityCol(
        booster.getProbabilityCol()
    )
    return stage.setPredictionCol("").setRawPredictionCol("")


def _prune_forest(
    forest: RandomForestClassificationModel, depth: int
) -> RandomForestClassificationModel:
    """Return the forest pruned to ``depth``. As in training, sibling leaves that predict the same class are merged."""
    ml = SparkContext.getOrCreate()._jvm.org.apache.spark.ml
    java_model = forest._java_obj
    leaf_cls = ml.tree.LeafNode
    internal_cls = ml.tree.InternalNode

    def prune(node: Any, remaining_depth: int) -> tuple[Any, float | None]:
        label = node.prediction()
        if remaining_depth and node.numDescendants():
            left, left_label = prune(node.leftChild(), remaining_depth - 1)
            right, right_label = prune(node.rightChild(), remaining_depth - 1)
            if left_label is None or left_label != right_label:
                parent = internal_cls(
                    label,
                    node.impurity(),
                    node.gain(),
                    left,
                    right,
                    node.split(),
                    node.impurityStats(),
                )
                return parent, None
        return leaf_cls(label, node.impurity(), node.impurityStats()), label

    trees = java_model.trees()[:]
    shape = (forest.numFeatures, forest.numClasses)
    for index, tree in enumerate(trees):
        root, _ = prune(tree.rootNode(), depth)
        trees[index] = ml.classification.DecisionTreeClassificationModel(
            tree.uid(), root, *shape
        )
    pruned = ml.classification.RandomForestClassificationModel(
        forest.uid, trees, *shape
    )
    return (
        RandomForestClassificationModel(pruned)
        .setPredictionCol("")
        .setRawPredictionCol("")
    )


@dataclass(frozen=True)
class TreeModel:
    """A fitted three-class ensemble and the lags used to build its features.

    Spark's gradient-boosted trees only support binary classification, so a boosted model is a chain of nested
    dichotomies (Frank and Kramer, 2004): stage ``k`` estimates ``P(class > k | class >= k)``. The probabilities
    sum to 1 by construction, and later stages train only on the minority classes.
    """

    family: str
    lags: Lags
    stages: Sequence[RandomForestClassificationModel | GBTClassificationModel]

    @property
    def visits_needed(self) -> int:
        """Number of recent visits needed to compute every lag for a client's latest visit."""
        return max([0, *self.lags.offsets]) + 1

    def first_iterations(self, count: int) -> Self:
        """Return the boosted model truncated as if training had stopped after ``count`` iterations."""
        return replace(
            self, stages=[_truncate_booster(stage, count) for stage in self.stages]
        )

    def top_levels(self, depth: int) -> Self:
        """Return the forest pruned as if training had stopped at ``depth``."""
        return replace(
            self, stages=[_prune_forest(stage, depth) for stage in self.stages]
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add class probabilities and ``prediction`` to a feature matrix or the output of ``prepare_training_rows``."""
        df = features_df.withColumn("features", _features(self.lags))
        outputs = []
        for stage in self.stages:
            df = stage.transform(df)
            outputs.append(vector_to_array(F.col(stage.getProbabilityCol())))
        if MODEL_FAMILIES[self.family].boosted:
            conditional_probs = [output[1] for output in outputs] + [F.lit(0.0)] * (
                len(CLASSES) - len(outputs)
            )
            probabilities, remaining_prob = {}, F.lit(1.0)
            for name, prob_above in zip(PROBABILITIES, conditional_probs, strict=True):
                probabilities[name], remaining_prob = (
                    remaining_prob * (1 - prob_above),
                    remaining_prob * prob_above,
                )
        else:
            probabilities = probability_columns(outputs[0])
        return df.withColumns(probabilities).select(
            *features_df.columns,
            *PROBABILITIES,
            most_probable_class().alias("prediction"),
        )

    def score_clients(
        self, recent_visits: DataFrame, anchor: str = "latest"
    ) -> DataFrame:
        """Score each client from their recent visits, returning the scored ``visit_id`` and class probabilities."""
        features_df = encode_features(
            build_snapshots(recent_visits, self.lags, [anchor]), self.lags
        )
        return self.predict(features_df).select("client_id", "visit_id", *PROBABILITIES)


@dataclass(frozen=True)
class TreeLearner:
    """Tree ensemble trainer holding every training input except the data and grid parameters.

    ``bootstraps`` is only an optimization. If set, every fit must use the rows it was built for, or a filtered subset.
    """

    family: str
    lags: Lags
    class_weights: Mapping[int, float]
    seed: int
    bootstraps: BootstrapCounts | None = None

    @property
    def fingerprint(self) -> dict[str, Any]:
        """The fields that affect the fitted model."""
        lags = asdict(self.lags)
        return {
            "family": self.family,
            "lags": lags,
            "class_weights": self.class_weights,
            "seed": self.seed,
        }

    def resolved(self, params: Params) -> Params:
        """Resolve a named feature subset strategy to a feature count, since two strategies may give the same count."""
        strategy = _FEATURES_PER_SPLIT.get(params.get("featureSubsetStrategy"))
        return (
            {
                **params,
                "featureSubsetStrategy": str(
                    math.ceil(strategy(len(self.lags.features)))
                ),
            }
            if strategy
            else params
        )

    def stopping_parameter(self, params: Params) -> str | None:
        """Return the parameter, if any, that can be lowered by truncating a fitted model instead of refitting."""
        if MODEL_FAMILIES[self.family].boosted:
            return "maxIter"
        if (
            not {"numTrees", "maxDepth"} <= params.keys()
            or {"maxBins", "maxMemoryInMB"} & params.keys()
        ):
            return None
        return (
            "maxDepth"
            if params["numTrees"] * 2 ** params["maxDepth"] <= _MAX_LEAVES_TO_PRUNE
            else None
        )

    def fits_with_room(self, cache_bytes: int, rows: int, grid: Grid) -> int:
        """Return how many concurrent grid fits on up to ``rows`` rows can be cached in ``cache_bytes`` (at least 1).

        Additional fits would evict each other's cached rows to disk, forcing a reread for every tree level.
        """
        boosted = MODEL_FAMILIES[self.family].boosted
        estimator_cls, num_stages = (
            (GBTClassifier, len(CLASSES) - 1)
            if boosted
            else (RandomForestClassifier, 1)
        )
        num_trees = int(max(grid.get("numTrees") or [0]))
        spark_ml_rows = max(rows, 1)
        binned_rows = 0
        if rows >= _MANY_ROWS and all(
            can_use_bins(estimator_cls(**params), params) for params in candidates(grid)
        ):
            spark_ml_rows, binned_rows = _MANY_ROWS, rows
        bytes_per_fit = max(
            spark_ml_rows * (_CACHED_BYTES + _CACHED_BYTES_PER_TREE * num_trees),
            binned_rows
            * num_stages
            * (_BINNED_BYTES + len(self.lags.features) + num_trees),
        )
        return max(cache_bytes // bytes_per_fit, 1)

    def fit(self, rows: DataFrame, params: Params) -> TreeModel:
        """Fit one parameter combination on the output of ``prepare_training_rows``."""
        family = MODEL_FAMILIES[self.family]
        weight = (
            class_weight(self.class_weights) if family.weighted else F.lit(1.0)
        ).alias("weight")
        options = {
            "seed": self.seed,
            **params,
            "weightCol": "weight",
            "predictionCol": "",
        }
        is_large = rows.count() >= _MANY_ROWS
        feature_cols = self.lags.features

        def fit_estimator(
            estimator: Estimator, train_df: DataFrame, label: Column
        ) -> Any:
            if is_large and can_use_bins(estimator, params):
                return fit_on_bins(
                    estimator,
                    train_df.select(*feature_cols, label, weight),
                    feature_cols,
                    self.bootstraps,
                )
            return estimator.fit(
                train_df.select(_features(self.lags).alias("features"), label, weight)
            )

        def make_fit_task(label: int) -> Callable[[], GBTClassificationModel | None]:
            train_df = rows.filter(F.col("category_id") >= label)
            target = _label_with_metadata(F.col("category_id") > label, 2)
            booster = (
                GBTClassifier(**options)
                .setProbabilityCol(f"above_{label}")
                .setRawPredictionCol("")
            )
            return lambda: (
                None
                if label != CLASSES[0] and train_df.isEmpty()
                else fit_estimator(booster, train_df, target)
            )

        if family.boosted:
            stages = filter(
                None,
                run_concurrently(
                    rows.sparkSession, [make_fit_task(label) for label in CLASSES[:-1]]
                ),
            )
        else:
            forest = RandomForestClassifier(**options, rawPredictionCol="")
            stages = [
                fit_estimator(
                    forest,
                    rows,
                    _label_with_metadata(F.col("category_id"), len(CLASSES)),
                )
            ]
        return TreeModel(self.family, self.lags, list(stages))
