"""Grow trees on blocks of binned rows, one level per pass (Panda et al., 2009).

Tasks aggregate their rows by node, feature and bin. Spark merges these histograms per tree, and only each node's best
split is collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from habitscore.models.bins import Block, unpack_block
from habitscore.models.draws import tree_sampling_order

# Keeps a joint histogram of two features small enough to fit in the CPU cache.
_MAX_JOINT_CELLS = 2**16


class Sample(NamedTuple):
    """The rows of a block used to train a tree. Each statistic in ``amounts`` is summed per class.

    A complex array packs two statistics so that both are summed in one pass.
    """

    rows: np.ndarray
    amounts: Sequence[np.ndarray]
    labels: np.ndarray | int = 0
    classes: int = 1


@dataclass(frozen=True)
class SplitCriterion:
    """An impurity measure. The first axis of ``sums`` holds class weights, or moments 0, 1 and 2 for ``variance``."""

    name: str

    def weight(self, sums: np.ndarray) -> np.ndarray:
        return sums[0] if self.name == "variance" else sums.sum(axis=0)

    def prediction(self, sums: np.ndarray) -> float:
        return float(
            sums[1] / (sums[0] or 1) if self.name == "variance" else sums.argmax()
        )

    def impurity(self, sums: np.ndarray) -> np.ndarray:
        weight = np.where(self.weight(sums) > 0, self.weight(sums), 1)
        if self.name == "variance":
            return (sums[2] - sums[1] * sums[1] / weight) / weight
        impurity = float(self.name == "gini")
        for prob in sums / weight:
            impurity -= prob * (
                prob
                if self.name == "gini"
                else np.log(np.where(prob > 0, prob, 1)) / np.log(2)
            )
        return impurity


class Node(NamedTuple):
    """A tree node. Rows whose ``feature`` bin is at most ``cut`` go to node ``left``, and the rest to ``left + 1``."""

    sums: np.ndarray | None = None
    feature: int = 0
    cut: int = np.iinfo(np.intp).max
    gain: float = 0.0
    left: int | None = None


class FlatTree(NamedTuple):
    """A tree stored as parallel arrays indexed by node ID. A leaf points to itself."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int

    def _below(self, bins: np.ndarray, node: int) -> np.ndarray:
        if self.left[node] == node:
            return np.array([node], np.uint8)
        left = self._below(bins, self.left[node])
        right = self._below(bins, self.left[node] + 1)
        return left ^ (
            (bins[self.feature[node]] > int(self.cut[node])).view(np.uint8)
            * (left ^ right)
        )

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each of ``rows``.

        When node IDs fit in one byte, evaluating every split on whole columns is faster than traversing per row.
        """
        if 1 < len(self.left) <= 256:
            return self._below(bins, 0).take(rows).astype(np.intp)
        offsets = self.feature * bins.shape[1]
        nodes = np.zeros(len(rows), np.intp)
        for _ in range(self.depth):
            nodes = self.left.take(nodes) + (
                bins.take(offsets.take(nodes) + rows) > self.cut.take(nodes)
            )
        return nodes


@dataclass
class Tree:
    """A decision tree stored as a list indexed by node ID, with the root at index 0."""

    nodes: list[Node] = field(default_factory=lambda: [Node()])
    depth: int = 0

    def routes(self) -> FlatTree:
        splits = [
            (node.feature, node.cut, node.left or node_id)
            for node_id, node in enumerate(self.nodes)
        ]
        return FlatTree(*np.array(splits).T.copy(), self.depth)


def _sum_by_cell(sample: Sample, cells: np.ndarray, shape: Sequence[int]) -> np.ndarray:
    sums = []
    for values in sample.amounts:
        if np.iscomplexobj(values):
            complex_sums = np.zeros(math.prod(shape), complex)
            np.add.at(complex_sums, cells, values)
            sums += complex_sums.real, complex_sums.imag
        else:
            sums.append(np.bincount(cells, values, math.prod(shape)))
    return np.array(sums, float).reshape(-1, *shape)


def _all_feature_histograms(
    bins: np.ndarray, sample: Sample, groups: np.ndarray, count: int, width: int
) -> np.ndarray:
    """Aggregate by feature, statistic, group and bin. Each joint histogram's marginals cover two features at once."""
    group_offsets, sums = groups * width**2, []
    for feature in range(0, len(bins), 2):
        joint_bins = (
            bins[feature].astype(np.uint16) * width + bins[(feature + 1) % len(bins)]
        )
        sampled_bins = (
            joint_bins
            if len(sample.rows) == len(joint_bins)
            else joint_bins.take(sample.rows)
        )
        joint_histogram = _sum_by_cell(
            sample, group_offsets + sampled_bins, (count, width, width)
        )
        sums += joint_histogram.sum(axis=3), joint_histogram.sum(axis=2)
    return np.array(sums)


def _build_histogram(
    bins: np.ndarray,
    width: int,
    sample: Sample,
    tree: FlatTree,
    subsets: Mapping[int, list],
) -> np.ndarray:
    """Aggregate by node in ``subsets``, candidate feature and bin. Rows in other leaves go to a discarded slot."""
    nodes = list(subsets)
    features = np.array(list(subsets.values())).T
    slots = np.full(len(tree.left), len(nodes))
    offsets = np.zeros((len(features), len(tree.left)), np.intp)
    slots[nodes], offsets[:, nodes] = np.arange(len(nodes)), features * bins.shape[1]
    leaves = tree.leaves(bins, sample.rows)
    groups, num_groups = (slots * sample.classes).take(leaves) + sample.labels, (
        len(nodes) + 1
    ) * sample.classes
    if 2 * len(features) > len(bins) and num_groups * width**2 <= _MAX_JOINT_CELLS:
        feature_indices = features.repeat(sample.classes, axis=1)[:, None, :, None]
        sums = np.take_along_axis(
            _all_feature_histograms(bins, sample, groups, num_groups, width)[
                :, :, : -sample.classes
            ],
            feature_indices,
            0,
        )
    else:
        groups *= width
        cells = (
            groups + bins.take(offset.take(leaves) + sample.rows) for offset in offsets
        )
        sums = np.array(
            [
                _sum_by_cell(sample, feature_cells, (num_groups, width))
                for feature_cells in cells
            ]
        )[:, :, : -sample.classes]
    node_sums = sums.reshape(len(features), -1, len(nodes), sample.classes, width)
    return node_sums.transpose(1, 3, 2, 0, 4).reshape(
        -1, len(nodes), len(features), width
    )


def _find_best_splits(
    histogram: np.ndarray,
    criterion: SplitCriterion,
    node_sums: Sequence[np.ndarray | None],
) -> Iterator[tuple]:
    """Yield each node's best split as (gain, index in subset, bin, left sums, right sums). Ties go to the first."""
    for bin_sums, sums in zip(histogram.swapaxes(0, 1), node_sums, strict=True):
        left = bin_sums.cumsum(axis=-1)
        right = left[..., -1:] - left
        left_weight = criterion.weight(left)
        right_weight = criterion.weight(right)
        is_valid = (left_weight > 0) & (right_weight > 0)
        weight = np.where(is_valid, left_weight + right_weight, 1)
        gains = criterion.impurity(
            left[:, 0, 0] + right[:, 0, 0] if sums is None else sums
        )
        for child_sums, child_weight in ((left, left_weight), (right, right_weight)):
            gains = gains - child_weight / weight * criterion.impurity(child_sums)
        gains[~is_valid] = 0
        feature_idx, split_bin = divmod(int(gains.argmax()), gains.shape[1])
        yield float(gains[feature_idx, split_bin]), feature_idx, split_bin, left[
            :, feature_idx, split_bin
        ].copy(), right[:, feature_idx, split_bin].copy()


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees to a maximum ``depth`` from cached blocks with up to ``width`` bins per feature."""

    spark: SparkSession
    blocks: RDD
    width: int
    criterion: SplitCriterion
    depth: int

    def _splits(
        self, trees: Sequence[Tree], subsets: Mapping[int, dict], sample_fn: Callable
    ) -> dict[int, list]:
        width = self.width
        criterion = self.criterion
        flat_trees = {tree_id: trees[tree_id].routes() for tree_id in subsets}
        node_sums = {
            tree_id: [trees[tree_id].nodes[node].sums for node in nodes]
            for tree_id, nodes in subsets.items()
        }

        def aggregate_partition(
            rows: Iterable[Sequence[bytes]],
        ) -> Iterable[tuple[int, np.ndarray]]:
            totals = {}
            for block in map(unpack_block, rows):
                for tree_id, nodes in subsets.items():
                    histogram = _build_histogram(
                        block["bins"],
                        width,
                        sample_fn(block, tree_id),
                        flat_trees[tree_id],
                        nodes,
                    )
                    totals[tree_id] = totals.get(tree_id, 0) + histogram
            return totals.items()

        num_partitions = min(len(subsets), self.blocks.getNumPartitions())
        histograms = self.blocks.mapPartitions(aggregate_partition).reduceByKey(
            np.add, num_partitions
        )
        return histograms.map(
            lambda kv: (
                kv[0],
                list(_find_best_splits(kv[1], criterion, node_sums[kv[0]])),
            )
        ).collectAsMap()

    def grow(
        self,
        count: int,
        sample_fn: Callable[[Block, int], Sample],
        feature_subsets: Iterator[list[int]],
    ) -> list[Tree]:
        """Grow ``count`` trees together, each on ``sample_fn(block, tree_id)``, consuming one feature subset per node."""
        trees, frontier = [Tree() for _ in range(count)], {
            tree_id: [0] for tree_id in reversed(range(count))
        }
        while frontier:
            subsets = {
                tree_id: {node: next(feature_subsets) for node in nodes[::-1]}
                for tree_id, nodes in frontier.items()
            }
            next_frontier = {}
            for tree_id, splits in self._splits(trees, subsets, sample_fn).items():
                tree = trees[tree_id]
                tree.depth += 1
                for (node, subset), (gain, feature_idx, split_bin, *split_sums) in zip(
                    subsets[tree_id].items(), splits, strict=True
                ):
                    sums = tree.nodes[node].sums if node else sum(split_sums)
                    if gain <= 0 or tree.depth > self.depth:
                        tree.nodes[node] = Node(sums)
                        continue
                    tree.nodes[node] = Node(
                        sums, subset[feature_idx], split_bin, gain, len(tree.nodes)
                    )
                    for child_sums in split_sums:
                        if (
                            tree.depth < self.depth
                            and abs(self.criterion.impurity(child_sums))
                            >= np.finfo(float).eps
                        ):
                            next_frontier.setdefault(tree_id, []).append(
                                len(tree.nodes)
                            )
                        tree.nodes.append(Node(child_sums))
            frontier = {
                tree_id: next_frontier[tree_id]
                for tree_id in tree_sampling_order(self.spark, next_frontier)
            }
        return trees
