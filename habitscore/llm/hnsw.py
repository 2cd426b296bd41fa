"""Hierarchical navigable small world (HNSW) index over one shard's unit vectors (Malkov and Yashunin, 2018).

Searches and insertions are vectorized over batches of hundreds of vectors, so each step is a few NumPy calls. Nodes
are numbered by descending level: node 0 is the entry point, and each layer contains a prefix of the nodes.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

NO_NODE = -1
_BATCH = 512
_VISITED_CELLS = 1 << 25

# Each beam entry is packed into an int64 that sorts by distance: 32 distance bits, the node id, and an expanded flag.
_EMPTY = np.iinfo(np.int64).max


def _encode_beam_entries(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray, is_valid: np.ndarray
) -> np.ndarray:
    distances = np.abs(1 - (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0])
    return np.where(
        is_valid, distances.view(np.int32).astype(np.int64) << 32 | nodes << 1, _EMPTY
    )


def _nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run best-first search from ``entry_points`` and return each query's ``beam`` nearest nodes, nearest first."""
    active = np.arange(len(queries))
    # The last column is a sentinel for NO_NODE.
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, NO_NODE] = visited[active[:, None], entry_points] = True
    results = np.full((len(queries), beam), _EMPTY)
    entries = results
    new_entries = _encode_beam_entries(
        vectors, queries, entry_points, entry_points != NO_NODE
    )
    while True:
        entries = np.sort(np.hstack([entries, new_entries]), axis=1)[:, :beam]
        is_open = entries & 1 == 0
        if not (pending := is_open.any(axis=1)).all():
            results[active[~pending]] = entries[~pending]
            active = active[pending]
            queries = queries[pending]
            entries = entries[pending]
            is_open = is_open[pending]
        if not len(active):
            return _nodes(results)
        nearest = np.arange(len(active)), is_open.argmax(axis=1)
        entries[nearest] |= 1
        neighbours = links[_nodes(entries[nearest])]
        flat_indices = active[:, None] * visited.shape[1] + neighbours
        new_entries = _encode_beam_entries(
            vectors, queries, neighbours, ~visited.take(flat_indices)
        )
        visited.put(flat_indices, True)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to ``degree`` candidates per node, nearest first, pruning those closer to a selected neighbour."""
    candidates = _nodes(
        np.sort(
            _encode_beam_entries(
                vectors, vectors[nodes], candidates, candidates != NO_NODE
            ),
            axis=1,
        )
    )
    candidate_vectors = vectors.take(candidates, axis=0)
    node_similarity = (candidate_vectors @ vectors[nodes][:, :, None])[:, :, 0]
    pairwise_similarity = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    eligible = candidates != NO_NODE
    rows = np.arange(len(nodes))
    for slot in range(degree):
        best = eligible.argmax(axis=1)
        selected[:, slot] = np.where(
            eligible[rows, best], candidates[rows, best], NO_NODE
        )
        eligible &= pairwise_similarity[rows, best] < node_similarity
        eligible[rows, best] = False
    return selected


def _add_reverse_links(
    vectors: np.ndarray, links: np.ndarray, new_nodes: np.ndarray
) -> None:
    """Link the neighbours of ``new_nodes`` back to them, pruning any neighbour list that overflows."""
    degree = links.shape[1]
    rows, slots = np.nonzero(links[new_nodes] != NO_NODE)
    sources = new_nodes[rows]
    targets = links[new_nodes[rows], slots]
    is_missing = (links[targets] != sources[:, None]).all(axis=1)
    target_order = np.argsort(targets[is_missing], kind="stable")
    sources = sources[is_missing][target_order]
    targets = targets[is_missing][target_order]
    round_ids, positions = np.divmod(
        np.arange(len(targets)) - np.searchsorted(targets, targets), degree // 2
    )
    for round_id in range(round_ids.max(initial=-1) + 1):
        in_round = round_ids == round_id
        nodes, rows = np.unique(targets[in_round], return_inverse=True)
        candidates = np.hstack(
            [np.full((len(nodes), degree // 2), NO_NODE, np.int32), links[nodes]]
        )
        candidates[rows, positions[in_round]] = sources[in_round]
        candidates = np.sort(candidates, axis=1)[:, ::-1]
        links[nodes] = candidates[:, :degree]
        overflow_rows = np.flatnonzero(candidates[:, degree] != NO_NODE)
        for offset in range(0, len(overflow_rows), _BATCH):
            batch = overflow_rows[offset : offset + _BATCH]
            links[nodes[batch]] = _select_diverse_neighbours(
                vectors, nodes[batch], candidates[batch], degree
            )


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph. ``layers[0]`` holds every node's neighbour list, and each higher layer covers fewer nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build a graph from ``vectors``, which must be in random order. Layers shrink by a factor of ``degree``."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        graph, n_inserted = cls(vectors, layers), 1
        for level in reversed(range(len(layers))):
            while n_inserted < len(layers[level]):
                stop = min(
                    2 * n_inserted, n_inserted + graph._batch, len(layers[level])
                )
                graph._insert(
                    np.arange(n_inserted, stop, dtype=np.int32), level, degree, beam
                )
                n_inserted = stop
        return graph

    @property
    def _batch(self) -> int:
        return max(1, min(_BATCH, _VISITED_CELLS // len(self.vectors)))

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Find each query's entry point into ``level`` by greedy search through the higher layers."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for links in reversed(self.layers[level + 1 :]):
            nodes = _search_layer(self.vectors, links, queries, nodes, 1)
        return nodes

    def _insert(
        self, new_nodes: np.ndarray, level: int, degree: int, beam: int
    ) -> None:
        queries = self.vectors[new_nodes]
        # Nodes in the same batch cannot reach each other through the graph yet, so compare them directly.
        batch_similarity = queries @ queries.T
        np.fill_diagonal(batch_similarity, -np.inf)
        n_peers = min(degree, len(new_nodes) - 1)
        peers = new_nodes[
            np.argpartition(-batch_similarity, n_peers, axis=1)[:, :n_peers]
        ]
        nearest = self._descend(queries, level)
        for links in reversed(self.layers[: level + 1]):
            nearest = _search_layer(self.vectors, links, queries, nearest, beam)
            links[new_nodes, :degree] = _select_diverse_neighbours(
                self.vectors, new_nodes, np.hstack([nearest, peers]), degree
            )
            _add_reverse_links(self.vectors, links, new_nodes)

    def search(
        self, queries: np.ndarray, beam: int, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and node indices for final beam entries with a cosine similarity of at least ``min_cosine``."""
        hits = [np.empty((2, 0), np.int64)]
        for offset in range(0, len(queries), self._batch):
            batch = queries[offset : offset + self._batch]
            nodes = _search_layer(
                self.vectors, self.layers[0], batch, self._descend(batch, 0), beam
            )
            rows = np.arange(len(batch))
            for nearest in nodes.T:
                cosines = np.einsum(
                    "ij,ij->i", self.vectors[nearest[rows]], batch[rows]
                )
                rows = rows[(nearest[rows] != NO_NODE) & (cosines >= min_cosine)]
                hits.append(np.stack([offset + rows, nearest[rows]]))
        return tuple(np.hstack(hits))
