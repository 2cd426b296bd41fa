"""Find near-duplicate embeddings by building one HNSW graph per shard and querying it with every shard's vectors.

Identical vectors are collapsed into one node. Each task takes two shards and searches each shard's graph with the
other's vectors, so every link has two chances to be found but is counted once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscore.llm.components import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_duplicate_clusters,
)
from habitscore.llm.frames import stored
from habitscore.llm.hnsw import HnswGraph
from habitscore.llm.words import splitmix64

_AUDIT_COLUMNS = (
    "shard",
    "queried_by",
    "beam",
    "true_links",
    "found_links",
    "probes",
    "found_probes",
)
_REPORT_SCHEMA = f"{LINK_COUNTS_SCHEMA}, " + ", ".join(
    f"{name} long" for name in _AUDIT_COLUMNS
)
_PROBES = 256
_MATRIX_CELLS = 1 << 21
# The graphs use single precision, so they also return candidates up to this far below the threshold.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexOptions:
    """Options for building and searching the HNSW graphs.

    There are at least ``min_shards`` shards, each with at most about ``shard_rows`` vectors. Every vector queries every
    shard, so make shards as large as task memory allows: a task holds two shards, at 20 bytes per vector component.

    The search beam width starts at ``beam`` and doubles until two audits reach the target ``recall``. The first
    compares graph search with brute force for the vectors whose id is divisible by ``audit_every``. Since those may
    have few links, the second searches for shard members using probe vectors right at the similarity threshold.
    """

    shard_rows: int = 100_000
    min_shards: int = 3
    degree: int = 16
    build_beam: int = 48
    beam: int = 16
    recall: float = 0.95
    audit_every: int = 50

    def __post_init__(self):
        if (
            self.degree < 2
            or min(
                self.shard_rows,
                self.min_shards,
                self.build_beam,
                self.beam,
                self.audit_every,
            )
            < 1
        ):
            raise ValueError(
                "the degree must be at least 2, and the other counts at least 1"
            )


@dataclass(frozen=True)
class NearDuplicates:
    """``classes`` has one row per vector. ``audits`` has the final beam width and audit counts for each shard pair."""

    classes: DataFrame
    audits: DataFrame


class _Shard:
    """One shard's vectors, all of the same dimension, stored in the pseudo-random order of the graph's nodes."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.take(np.argsort(splitmix64(rows["node"].to_numpy())))
        self.number, self.ids = rows["shard"][0].as_py(), self.rows["node"].to_numpy()
        vectors = pc.list_flatten(self.rows["vector"]).to_numpy().reshape(len(rows), -1)
        # Scaling by a power of two is exact, and avoids overflow or underflow when components are squared.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.units = (self.vectors / self.norms[:, None]).astype(np.float32)

    def with_graph(self, options: IndexOptions) -> pa.Table:
        layers = HnswGraph.build(self.units, options.degree, options.build_beam).layers
        neighbors = [
            [layer[node] for layer in layers if node < len(layer)]
            for node in range(len(self.ids))
        ]
        return self.rows.append_column(
            "links", pa.array(neighbors, pa.list_(pa.list_(pa.int32())))
        )

    def graph(self) -> HnswGraph:
        neighbors = self.rows["links"]
        levels = pc.list_value_length(neighbors).to_numpy()
        layers = (
            pc.list_element(neighbors[: (levels > level).sum()], level)
            for level in range(levels[0])
        )
        return HnswGraph(
            self.units,
            [
                pc.list_flatten(layer).to_numpy().reshape(len(layer), -1)
                for layer in layers
            ],
        )


class _ShardSearch:
    """Similarity search from ``source`` vectors to ``target`` vectors. Links are pairs of indices into the shards."""

    def __init__(self, source: _Shard, target: _Shard, threshold: float):
        self._source = source
        self._target = target
        self._threshold = threshold
        self._graph = target.graph()

    def exactly(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find links by brute-force search, in batches of bounded size."""
        source, target = self._source, self._target
        batch_size = math.ceil(_MATRIX_CELLS / len(target.ids))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            cosines = (
                source.vectors[batch]
                @ target.vectors.T
                / np.outer(source.norms[batch], target.norms)
            )
            rows, nodes = np.nonzero(
                (cosines >= self._threshold) & (source.ids[batch, None] != target.ids)
            )
            yield batch[rows], nodes

    def by_graph(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate links by graph search and verify their cosine similarity in double precision."""
        source, target = self._source, self._target
        rows, nodes = self._graph.search(
            source.units[queries], beam, self._threshold - _TOLERANCE
        )
        rows, is_match = queries[rows], np.empty(len(rows), bool)
        batch_size = math.ceil(_MATRIX_CELLS / source.vectors.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            dot_products = np.einsum(
                "ij,ij->i", source.vectors[rows[batch]], target.vectors[nodes[batch]]
            )
            is_match[batch] = (
                dot_products / (source.norms[rows[batch]] * target.norms[nodes[batch]])
                >= self._threshold
            )
        is_match &= source.ids[rows] != target.ids[nodes]
        return rows[is_match], nodes[is_match]

    def _probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sampled target members, their link counts, and a random probe at the cosine threshold from each."""
        rng = np.random.default_rng([self._source.number, self._target.number])
        members = rng.integers(len(self._target.ids), size=_PROBES)
        unit_vectors = self._target.units[members]
        link_counts = np.array(
            [
                (self._source.units @ vector >= self._threshold).sum()
                for vector in unit_vectors
            ]
        )
        orthogonal = rng.normal(size=unit_vectors.shape)
        orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        )
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        probe_vectors = (
            self._threshold * unit_vectors
            + math.sqrt(1 - self._threshold**2) * orthogonal
        )
        return (
            members,
            link_counts - (self._source is self._target),
            probe_vectors.astype(np.float32),
        )

    def audit(self, options: IndexOptions) -> dict[str, int]:
        """Return the first beam width that meets the recall target, along with its audit counts.

        A beam at least as large as the shard means brute-force search, which has perfect recall. Vectors that saturate
        the beam also fall back to brute force, so their links count as found and their probes are excluded.
        """
        queries = np.flatnonzero(self._source.ids % options.audit_every == 0)
        members, member_link_counts, probe_vectors = self._probes()
        beam = options.beam
        true_links = sum(len(rows) for rows, _ in self.exactly(queries))
        while beam < len(self._target.ids):
            probe_mask = ~_is_beam_saturated(member_link_counts, beam)
            rows, nodes = self._graph.search(
                probe_vectors[probe_mask], beam, self._threshold - _TOLERANCE
            )
            probes = int(probe_mask.sum())
            found_probes = int((nodes == members[probe_mask][rows]).sum())
            counts = np.bincount(self.by_graph(queries, beam)[0])
            saturated = _is_beam_saturated(counts, beam)
            found_links = int(counts[~saturated].sum()) + sum(
                len(rows) for rows, _ in self.exactly(saturated.nonzero()[0])
            )
            if (
                found_links >= options.recall * true_links
                and found_probes >= options.recall * probes
            ):
                break
            beam *= 2
        else:
            found_links = true_links
            probes = 0
            found_probes = 0
        metrics = (
            self._target.number,
            self._source.number,
            beam,
            true_links,
            found_links,
            probes,
            found_probes,
        )
        return dict(zip(_AUDIT_COLUMNS, metrics, strict=True))

    def run(self, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the links found by graph search and a mask of the vectors that need brute-force search instead."""
        queries = np.arange(len(self._source.ids))
        if beam >= len(self._target.ids):
            return queries[:0], queries[:0], np.ones(len(queries), bool)
        rows, nodes = self.by_graph(queries, beam)
        return (
            rows,
            nodes,
            _is_beam_saturated(np.bincount(rows, minlength=len(queries)), beam),
        )


def _is_beam_saturated(link_counts: np.ndarray, beam: int) -> np.ndarray:
    """Return whether links fill at least a quarter of the beam, in which case the search may have missed others."""
    return 4 * link_counts >= beam


def _link_shards(rows: pa.Table, threshold: float, options: IndexOptions) -> pa.Table:
    """Return a shard pair's ``_REPORT_SCHEMA`` rows: one count row per linked node and one audit row per direction."""
    shards = [
        _Shard(rows.filter(pc.field("shard") == shard_id))
        for shard_id in np.unique(rows["shard"])
    ]
    link_counter = LinkCounter(
        *(
            np.concatenate([shard.rows[name] for shard in shards])
            for name in ("node", "copies")
        )
    )
    offsets = [0, len(shards[0].ids)]
    is_same_shard = rows["low"][0].as_py() == rows["high"][0].as_py()
    directions = (
        [(0, 1), (1, 0)] if len(shards) == 2 else [(0, 0)] if is_same_shard else []
    )

    searches = {
        (source, target): _ShardSearch(shards[source], shards[target], threshold)
        for source, target in directions
    }
    audits = []
    graph_pairs = [np.empty((2, 0), np.int64)]
    needs_brute_force = np.zeros(len(rows), bool)
    for (source, target), search in searches.items():
        audits.append(search.audit(options))
        left, right, fallback_mask = search.run(audits[-1]["beam"])
        graph_pairs.append(
            np.sort([left + offsets[source], right + offsets[target]], axis=0)
        )
        needs_brute_force[offsets[source] + np.flatnonzero(fallback_mask)] = True

    pairs = np.hstack(graph_pairs)
    link_counter.add(
        *np.unique(pairs[:, ~needs_brute_force[pairs].any(axis=0)], axis=1)
    )
    for (source, target), search in searches.items():
        queries = np.flatnonzero(
            needs_brute_force[offsets[source] :][: len(shards[source].ids)]
        )
        for left, right in search.exactly(queries):
            left = left + offsets[source]
            right = right + offsets[target]
            dedup_mask = ~needs_brute_force[right] | (left < right)
            link_counter.add(left[dedup_mask], right[dedup_mask])
    audit_table = pa.Table.from_pylist(
        audits, pa.schema(dict.fromkeys(_AUDIT_COLUMNS, pa.int64()))
    )
    return pa.concat_tables(
        [link_counter.table(), audit_table], promote_options="default"
    )


def _members(embeddings: DataFrame) -> DataFrame:
    """Deduplicate to one ``vector`` per ``id``, with a ``digest`` that is null for invalid vectors."""
    is_valid = (
        "exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
        )
        .filter("id IS NOT NULL")
        .withColumn(
            "digest",
            F.when(
                F.expr(is_valid), F.unhex(F.sha2(F.col("vector").cast("string"), 256))
            ),
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("id").orderBy(F.asc_nulls_last("digest"))
            ),
        )
        .filter("place = 1")
        .drop("place")
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    options: IndexOptions = IndexOptions(),
) -> NearDuplicates:
    """Link vectors (``vec_id``, ``embedding``) with cosine similarity of at least ``threshold`` by approximate search.

    ``classes`` has one row per distinct ``vec_id`` and no other input columns: ``n_links`` counts the directly linked
    vectors, ``component_id`` is the smallest id in the connected component, and ``kept`` flags that representative.
    Every link is verified in double precision. The number of neighbors is not capped: a vector that saturates its beam
    is compared with the whole shard.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are invalid and never linked.
    Vectors of different dimensions are not linked to each other. Rows are deduplicated by id, preferring a valid
    vector, and rows without an id are dropped. Empty input produces empty results.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    members = stored(_members(embeddings), "vectors")
    node_aggs = (
        F.min("id").alias("node"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    nodes = stored(
        members.filter("digest IS NOT NULL").groupBy("digest").agg(*node_aggs), "nodes"
    )
    n_shards = max(options.min_shards, math.ceil(nodes.count() / options.shard_rows))

    shard_expr = f"int(pmod(xxhash64(node), {n_shards})) AS shard"
    sharded = nodes.selectExpr(
        "node", "copies", "vector", shard_expr, "size(vector) AS length"
    )
    graphs = (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard", "length")
        .applyInArrow(
            lambda rows: _Shard(rows).with_graph(options),
            f"{sharded.schema.toDDL()}, links array<array<int>>",
        )
    )
    reports = stored(
        stored(graphs, "graphs")
        .selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS other")
        .withColumns(
            {
                "low": F.least("shard", "other"),
                "high": F.greatest("shard", "other").cast("long"),
            }
        )
        .withColumn("pair", F.expr("int(high * (high + 1) div 2 + low)"))
        .repartitionById(n_shards * (n_shards + 1) // 2, "pair")
        .groupBy("pair", "length")
        .applyInArrow(
            lambda rows: _link_shards(rows, threshold, options), _REPORT_SCHEMA
        ),
        "links",
    )
    clusters = assign_duplicate_clusters(
        members, nodes, reports.filter("node IS NOT NULL")
    )
    return NearDuplicates(
        clusters.selectExpr(
            "id AS vec_id",
            "n_links",
            "class_id AS component_id",
            "id = class_id AS kept",
        ),
        reports.filter("node IS NULL").select(*_AUDIT_COLUMNS),
    )
