"""Compute link counts and connected components of a similarity graph without materializing every link.

Exact duplicates are collapsed into one *node*, identified by their smallest id. Each task emits only per-node link
counts and a spanning forest, so its output is one row per node regardless of graph density.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitscore.llm.frames import salted_join, stored

LINK_COUNTS_SCHEMA = "node long, root long, n_links long"


class LinkCounter:
    """Per-task link counts and union-find over ``nodes``, each weighted by its number of ``copies``."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._by_id = np.argsort(nodes)
        self._rank = np.argsort(self._by_id)
        self._roots = np.arange(len(nodes))
        self._links = np.zeros(len(nodes), np.int64)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links given as indices into ``nodes``. Each link must be added exactly once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        left = self._roots[self._rank[left]]
        right = self._roots[self._rank[right]]
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                compressed_roots := self._roots[self._roots], self._roots
            ):
                self._roots = compressed_roots
            left = self._roots[left]
            right = self._roots[right]

    def table(self) -> pa.Table:
        """Return one ``LINK_COUNTS_SCHEMA`` row for each node with at least one link."""
        roots = self._nodes[self._by_id[self._roots[self._rank]]]
        has_links = self._links > 0
        return pa.table(
            {
                "node": self._nodes[has_links],
                "root": roots[has_links],
                "n_links": self._links[has_links],
            }
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a ``node`` to a smaller ``root``, map each such node to the smallest node in its component.

    In each iteration, a node keeps only its minimum root, its other roots are linked to that minimum, and every edge
    is redirected to its root's own minimum root (pointer jumping). This preserves the components, never increases
    the edge count and halves long paths.
    """
    edges = stored(
        edges.select("node", "root").filter("node != root").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        joined = salted_join(edges, min_roots, "node", spread_by="root")
        joined = salted_join(
            joined,
            min_roots.toDF("root", "ahead"),
            "root",
            spread_by="node",
            how="left",
        )
        endpoints = F.expr("if(root = least, node, least)"), F.coalesce("ahead", "root")
        next_edges = joined.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )
        edges = stored(next_edges.filter("node != root").distinct(), "edges")
    return edges


def assign_duplicate_clusters(
    members: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Return each member's ``n_links`` and ``class_id``, the smallest id in its component.

    ``members`` has an ``id`` and a ``digest`` that is shared by exact duplicates and null for items that cannot be
    linked. ``nodes`` has the ``node`` and ``copies`` of each digest.
    """
    total_counts = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clusters = (
        nodes.join(total_counts, "node", "left")
        .join(connected_components(link_counts), "node", "left")
        .selectExpr(
            "digest",
            "zeroifnull(n_links) + copies - 1 AS n_links",
            "coalesce(root, node) AS class_id",
        )
    )
    singletons = members.filter("digest IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS class_id"
    )
    linkable = members.select("id", "digest").filter("digest IS NOT NULL")
    return (
        salted_join(linkable, clusters, "digest", spread_by="id")
        .drop("digest")
        .unionByName(singletons)
    )
