"""Fit Spark ML tree classifiers on datasets too large for its own implementation to cache.

Spark ML caches several objects per row and, once they spill, deserializes them one by one at every tree level. This
module stores one byte per feature and tree for each row. Binning, sampling and split rules match Spark ML, so the
model is identical unless floating-point rounding breaks a tie between splits.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession

from habitscore.models import draws
from habitscore.models.bins import (
    Block,
    compute_bin_edges,
    bin_features,
    cached_blocks,
    max_bin_count,
    pack_partitions,
)
from habitscore.models.histograms import (
    SplitCriterion,
    TreeGrower,
    FlatTree,
    Sample,
    Tree,
)
from habitscore.schema import CLASSES
from habitscore.sources.workspace import get_shared_folder

Estimator = GBTClassifier | RandomForestClassifier

# A boosted tree and each node's contribution to the margin.
Step = tuple[FlatTree, np.ndarray]

_SUPPORTED_PARAMS = {
    "featureSubsetStrategy",
    "impurity",
    "maxDepth",
    "maxIter",
    "numTrees",
    "stepSize",
    "subsamplingRate",
}
_FEATURE_SUBSET_STRATEGIES = {
    "all": float,
    "sqrt": math.sqrt,
    "log2": math.log2,
    "onethird": lambda features: features / 3,
}

# All histograms for a level are built in one pass, so trees that are grown together must be small.
_MAX_LEAVES = 8192

# Each pass evaluates all trees added since the blocks were packed. Repack with updated margins after this many trees.
_TREES_PER_PACKING = 16


def can_use_bins(estimator: Estimator, params: Mapping[str, Any]) -> bool:
    """Return whether ``fit_on_bins`` supports the estimator with these parameters."""
    concurrent_trees = (
        estimator.getNumTrees() if isinstance(estimator, RandomForestClassifier) else 1
    )
    return (
        params.keys() <= _SUPPORTED_PARAMS
        and concurrent_trees * 2 ** estimator.getMaxDepth() <= _MAX_LEAVES
    )


def _sample_feature_subsets(
    spark: SparkSession, estimator: Estimator, features: int, trees: int, seed: int
) -> Iterator[list[int]]:
    strategy = (
        estimator.getFeatureSubsetStrategy()
        .lower()
        .replace("auto", "all" if trees == 1 else "sqrt")
    )
    if strategy in _FEATURE_SUBSET_STRATEGIES:
        subset_size = _FEATURE_SUBSET_STRATEGIES[strategy](features)
    else:
        subset_size = (
            int(strategy) if strategy.isdigit() else float(strategy) * features
        )
    return draws.feature_subsets(spark, features, math.ceil(subset_size), seed)


def _to_java_root_nodes(
    spark: SparkSession,
    trees: Sequence[Tree],
    criterion: SplitCriterion,
    edges: Sequence[np.ndarray],
) -> list:
    """Convert trees to Spark ML root nodes. As in Spark ML, sibling leaves with the same prediction are merged."""
    jvm_spark = spark._jvm.org.apache.spark
    copy_of_range = spark._jvm.java.util.Arrays.copyOfRange
    new_leaf = jvm_spark.ml.tree.LeafNode
    new_internal = jvm_spark.ml.tree.InternalNode
    new_split = jvm_spark.ml.tree.ContinuousSplit
    new_calculator = getattr(
        jvm_spark.mllib.tree.impurity, f"{criterion.name.title()}Calculator"
    )

    def get_leaf_predictions(tree: Tree, number: int) -> set[float]:
        sums, *_, left = tree.nodes[number]
        return (
            get_leaf_predictions(tree, left) | get_leaf_predictions(tree, left + 1)
            if left
            else {criterion.prediction(sums)}
        )

    def convert(tree: Tree, all_sums: Any, number: int) -> Any:
        node, (prediction, *other_predictions) = tree.nodes[
            number
        ], get_leaf_predictions(tree, number)
        node_sums = copy_of_range(
            all_sums, number * len(node.sums), (number + 1) * len(node.sums)
        )
        calculator = new_calculator(node_sums, round(criterion.weight(node.sums)))
        impurity = float(criterion.impurity(node.sums))
        if not other_predictions:
            return new_leaf(prediction, impurity, calculator)
        children = convert(tree, all_sums, node.left), convert(
            tree, all_sums, node.left + 1
        )
        split = new_split(node.feature, float(edges[node.feature][node.cut]))
        return new_internal(
            criterion.prediction(node.sums),
            impurity,
            node.gain,
            *children,
            split,
            calculator,
        )

    # Filling a Java array takes two Py4J calls per element, so send each tree's statistics as a single string.
    serialized_sums = (
        str(np.concatenate([node.sums for node in tree.nodes]).tolist())
        for tree in trees
    )
    vectors = map(jvm_spark.mllib.linalg.Vectors.parse, serialized_sums)
    return [
        convert(tree, vector.toArray(), 0)
        for tree, vector in zip(trees, vectors, strict=True)
    ]


def _margins(
    bins: np.ndarray, rows: np.ndarray, steps: Sequence[Step], start: np.ndarray | float
) -> np.ndarray:
    return sum(
        (values.take(flat_tree.leaves(bins, rows)) for flat_tree, values in steps),
        start,
    )


def _build_boosting_block(
    edges: Sequence[np.ndarray], earlier: Sequence[Step], rows: pa.Table
) -> Block:
    bins = bin_features(rows, edges)
    non_feature_cols = {
        name: rows[name].to_numpy() for name in rows.column_names[len(edges) :]
    }
    return {
        **non_feature_cols,
        "bins": bins,
        "margin": _margins(bins, np.arange(len(rows)), earlier, 0.0),
    }


def _residuals(
    iteration: int, latest: Sequence[Step], block: Block, number: int
) -> Sample:
    """Build a boosted tree's sample. Targets are -1/1 labels for the first tree, then negative log-loss gradients."""
    rows = np.flatnonzero(block[f"sampled_{iteration}"])
    target = 2.0 * block["label"][rows] - 1
    weight = block["weight"][rows]
    if iteration:
        margins = _margins(
            block["bins"],
            rows,
            latest,
            np.broadcast_to(block["margin"], block["label"].shape)[rows],
        )
        target = 4 * target / (1 + np.exp(2 * target * margins))
    moments = np.empty(len(rows), complex)
    moments.real, moments.imag = weight * target, weight * target * target
    return Sample(rows, [weight, moments])


def _fit_gbt(
    booster: GBTClassifier, examples: DataFrame, edges: Sequence[np.ndarray]
) -> GBTClassificationModel:
    spark = examples.sparkSession
    seed = booster.getSeed()
    criterion = SplitCriterion("variance")
    weights, trees, steps = (
        [1.0] + [booster.getStepSize()] * (booster.getMaxIter() - 1),
        [],
        [],
    )
    for iterations in batched(range(len(weights)), _TREES_PER_PACKING):
        sample_flags = {
            f"sampled_{step}": draws.is_sampled(
                booster.getSubsamplingRate(), seed + step
            )
            for step in iterations
        }
        with cached_blocks(
            pack_partitions(
                examples.withColumns(sample_flags),
                partial(_build_boosting_block, edges, steps[:]),
            )
        ) as blocks:
            grower = TreeGrower(
                spark, blocks, max_bin_count(edges), criterion, booster.getMaxDepth()
            )
            for iteration in iterations:
                sample_fn = partial(_residuals, iteration, steps[iterations[0] :])
                trees += grower.grow(
                    1,
                    sample_fn,
                    _sample_feature_subsets(
                        spark, booster, len(edges), 1, seed + iteration
                    ),
                )
                predictions = np.array(
                    [criterion.prediction(node.sums) for node in trees[-1].nodes]
                )
                steps.append((trees[-1].routes(), predictions * weights[iteration]))

    ml = spark._jvm.org.apache.spark.ml
    new_array = JavaWrapper._new_java_array
    tree_class = ml.regression.DecisionTreeRegressionModel
    roots = _to_java_root_nodes(spark, trees, criterion, edges)
    java_trees = new_array(
        [tree_class(booster.uid, root, len(edges)) for root in roots], tree_class
    )
    model_args = (
        booster.uid,
        java_trees,
        new_array(weights, spark._jvm.double),
        len(edges),
        2,
    )
    return GBTClassificationModel(ml.classification.GBTClassificationModel(*model_args))


def _build_forest_block(edges: Sequence[np.ndarray], rows: pa.Table) -> Block:
    return {"bins": bin_features(rows, edges), "label": rows["label"].to_numpy()}


def _build_bootstrap_block(trees: int, drawn: pa.Table) -> Block:
    counts = np.bincount(pc.list_flatten(drawn["slots"]).to_numpy()).astype(np.uint8)
    return {
        "counts": np.pad(counts, (0, -len(counts) % trees)).reshape(-1, trees).T.copy()
    }


class BootstrapCounts:
    """Bootstrap sample counts for each tree and each row position in the partitions of ``rows``.

    The counts do not depend on row values, so they are sampled once, checkpointed and reused by every fit on these
    rows or a filtered subset of them.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._drawn = {}
        self._lock = Lock()

    def counts(self, trees: int, fraction: float, seed: int) -> DataFrame:
        with self._lock:
            if (trees, fraction, seed) not in self._drawn:
                get_shared_folder(self._rows.sparkSession)
                blocks = pack_partitions(
                    draws.bootstrap(self._rows, trees, fraction, seed),
                    partial(_build_bootstrap_block, trees),
                )
                self._drawn[trees, fraction, seed] = blocks.checkpoint()
            return self._drawn[trees, fraction, seed]


def _class_counts(block: Block, number: int) -> Sample:
    """Build a random forest tree's sample, weighting each row's label by its bootstrap count."""
    rows = np.flatnonzero(block["counts"][number, : len(block["label"])] > 0)
    return Sample(
        rows,
        [block["counts"][number].take(rows).astype(float)],
        block["label"].take(rows),
        len(CLASSES),
    )


def _fit_random_forest(
    forest: RandomForestClassifier,
    examples: DataFrame,
    edges: Sequence[np.ndarray],
    bootstraps: BootstrapCounts,
) -> RandomForestClassificationModel:
    spark = examples.sparkSession
    seed = forest.getSeed()
    num_trees = forest.getNumTrees()
    criterion = SplitCriterion(forest.getImpurity().lower())
    counts_df = bootstraps.counts(num_trees, forest.getSubsamplingRate(), seed)
    with cached_blocks(
        pack_partitions(examples, partial(_build_forest_block, edges)), counts_df
    ) as blocks:
        grower = TreeGrower(
            spark, blocks, max_bin_count(edges), criterion, forest.getMaxDepth()
        )
        trees = grower.grow(
            num_trees,
            _class_counts,
            _sample_feature_subsets(spark, forest, len(edges), num_trees, seed),
        )

    ml = spark._jvm.org.apache.spark.ml.classification
    shape = (len(edges), len(CLASSES))
    tree_class = ml.DecisionTreeClassificationModel
    roots = _to_java_root_nodes(spark, trees, criterion, edges)
    java_trees = JavaWrapper._new_java_array(
        [tree_class(forest.uid, root, *shape) for root in roots], tree_class
    )
    return RandomForestClassificationModel(
        ml.RandomForestClassificationModel(forest.uid, java_trees, *shape)
    )


def fit_on_bins(
    estimator: Estimator,
    examples: DataFrame,
    features: Sequence[str],
    bootstraps: BootstrapCounts | None = None,
) -> GBTClassificationModel | RandomForestClassificationModel:
    """Fit the same model as ``estimator.fit``. Requires finite ``features``, ``label`` and ``weight`` (1 for forests)."""
    # Transferring the parameters to the JVM makes Spark ML validate them.
    estimator._transfer_params_to_java()
    examples = examples.select(
        *features, examples["label"].cast("byte"), examples["weight"].cast("double")
    )
    edges = compute_bin_edges(examples, features, estimator.getSeed())
    if isinstance(estimator, GBTClassifier):
        return estimator._copyValues(_fit_gbt(estimator, examples, edges))
    return estimator._copyValues(
        _fit_random_forest(
            estimator, examples, edges, bootstraps or BootstrapCounts(examples)
        )
    )
