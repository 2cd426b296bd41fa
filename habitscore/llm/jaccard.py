"""Jaccard similarity self-join on word n-grams, using MinHash LSH for candidates and full n-gram sets to verify them.

Pairs are never materialized as rows, because a large cluster of near duplicates produces too many:

1. Documents with identical n-gram sets are collapsed into one node.
2. Nodes are shuffled by band hash, and each bucket is identified by its smallest node, the *leader*.
3. A node's text is sent once to each distinct leader across its bands. The nodes sent to a leader form a *cell*.
4. Large cells are split into parts, and each pair of parts is a *tile* processed by one task. A tile verifies only
   the pairs whose first shared bucket belongs to its cell, so each pair is verified once.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitscore.llm.blocks import segment_ids
from habitscore.llm.components import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    assign_duplicate_clusters,
)
from habitscore.llm.frames import (
    ROW_KEY,
    doc_id,
    map_blocks,
    salted_join,
    shuffle_partitions,
    stored,
    text_bytes,
    text_hash,
    unique_column_name,
)
from habitscore.llm.words import RabinKarp, WordRule, WordBatch, splitmix64

WORDS = WordRule(rb"[^\x20\x09-\x0D]", ignore_case=True)
PART_NGRAMS = 1 << 18
# Each text counts as at least this many n-grams, which bounds the texts per part and therefore the pairs per tile.
_MIN_WEIGHT = 256
_MATRIX_CELLS = 1 << 22
_SKETCHES_SCHEMA = (
    "doc_id long, text_hash long, digest binary, size long, bands array<long>"
)


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two texts are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes for each non-empty set of n-gram hashes starting at ``offsets``."""
        values = (splitmix64(ngrams) >> 32).astype(np.uint32)
        permutations = (
            splitmix64(np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        )
        minhashes = np.array(
            [np.minimum.reduceat(values * factor, offsets) for factor in permutations]
        )
        hashes = splitmix64(np.arange(self.bands))[:, None]
        for row in minhashes.reshape(self.rows, self.bands, len(offsets)):
            hashes = splitmix64(hashes + row)
        return hashes.T.astype(np.int64)


def _compute_minhash_sketches(
    block: pa.RecordBatch, width: int, banding: LshBanding
) -> pa.RecordBatch:
    words = WordBatch.of(block["text"], WORDS)
    ngrams = words.ngrams(width)
    hashes = RabinKarp(words.hashes()).between(ngrams.starts, ngrams.ends)
    sizes = np.diff(ngrams.bounds)
    bands = iter(banding.hashes(hashes, ngrams.bounds[:-1][sizes > 0]))

    def hash_ngram_set(values: np.ndarray) -> bytes | None:
        values = np.sort(values)
        return (
            xxhash.xxh3_128_digest(
                values[np.append(True, values[1:] != values[:-1])].tobytes()
            )
            if len(values)
            else None
        )

    return pa.record_batch(
        {
            **{name: block[name] for name in ROW_KEY},
            "digest": pa.array(
                map(hash_ngram_set, np.split(hashes, ngrams.bounds[1:-1])), pa.binary()
            ),
            "size": sizes,
            "bands": pa.array(
                [next(bands) if size else None for size in sizes], pa.list_(pa.int64())
            ),
        }
    )


def _assign_tiles(nodes: DataFrame, part_ngrams: int) -> DataFrame:
    """Return the per-band ``leaders`` and the ``cells`` with their part counts for each node in a shared bucket."""
    banded = nodes.select(
        "node",
        "text_hash",
        "copies",
        "size",
        F.posexplode("bands").alias("band", "bucket"),
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    shared_buckets = buckets.filter("members > 1").drop("members")
    candidates = stored(
        salted_join(banded, shared_buckets, "bucket", spread_by="node")
        .groupBy("node", "text_hash", "copies", "size")
        .agg(F.collect_list(F.struct("band", "leader")).alias("leaders")),
        "candidates",
    )
    cell_members = candidates.withColumn(
        "cell", F.explode(F.array_distinct("leaders.leader"))
    )
    weight = F.least(F.greatest("size", F.lit(_MIN_WEIGHT)), F.lit(part_ngrams))
    cells = cell_members.groupBy("cell").agg(
        F.ceil(F.sum(weight) / part_ngrams).alias("parts")
    )
    return (
        salted_join(cell_members, cells, "cell", spread_by="node")
        .groupBy("node", "text_hash")
        .agg(
            F.first("copies").alias("copies"),
            F.first("leaders").alias("leaders"),
            F.collect_list(F.struct("cell", "parts")).alias("cells"),
        )
    )


def _candidate_pairs_for_cell(
    leaders: pa.Array, cell: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of the row pairs whose first shared bucket belongs to ``cell``."""
    bands, leader_ids = (field.to_numpy() for field in leaders.flatten().flatten())
    unique_leaders, codes = np.unique(leader_ids, return_inverse=True)
    # Rows in singleton buckets get a unique negative code, so they match no other row.
    buckets = np.tile(
        -1 - np.arange(len(leaders), dtype=np.int32), (bands.max() + 1, 1)
    )
    buckets[bands, leaders.value_parent_indices().to_numpy()] = codes
    is_candidate, seen = np.zeros((2, len(left), len(right)), bool)
    for bucket, in_cell in zip(
        buckets, buckets == np.searchsorted(unique_leaders, cell), strict=True
    ):
        same_bucket = bucket[left, None] == bucket[right]
        is_candidate |= same_bucket & ~seen & in_cell[left, None]
        seen |= same_bucket
    return is_candidate


def _jaccard_similarities(
    texts: pa.Array, width: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities between rows ``left`` and ``right`` from n-gram text rather than hashes."""
    words = WordBatch.of(texts, WORDS)
    ngrams = words.ngrams(width)
    codes = (
        words.phrases(ngrams.starts, ngrams.ends)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    entries = np.sort(codes * len(texts) + segment_ids(ngrams.bounds))
    codes, rows = np.divmod(entries[np.diff(entries, prepend=-1) > 0], len(texts))
    sizes = np.bincount(rows)

    is_shared = np.bincount(codes) > 1
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    rows = rows[is_shared[codes]]
    intersection_sizes = np.zeros((len(left), len(right)))
    chunk_size = math.ceil(_MATRIX_CELLS / len(texts))
    for offset in range(0, is_shared.sum(), chunk_size):
        chunk = slice(*np.searchsorted(columns, [offset, offset + chunk_size]))
        incidence = np.zeros((len(texts), columns[chunk][-1] + 1 - offset), np.float32)
        incidence[rows[chunk], columns[chunk] - offset] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)


def _verify_tile(tile: pa.Table, width: int, threshold: float) -> pa.Table:
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    left, right = (
        np.flatnonzero(tile["part"].to_numpy() == part) for part in (low, high)
    )
    is_linked = _candidate_pairs_for_cell(
        tile["leaders"].combine_chunks(), cell, left, right
    )
    if low == high:
        is_linked = np.triu(is_linked, 1)
    if is_linked.any():
        is_linked &= (
            _jaccard_similarities(tile["text"].combine_chunks(), width, left, right)
            >= threshold
        )
    counter = LinkCounter(tile["node"].to_numpy(), tile["copies"].to_numpy())
    left_indices, right_indices = np.nonzero(is_linked)
    counter.add(left[left_indices], right[right_indices])
    return counter.table()


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 128,
    part_ngrams: int = PART_NGRAMS,
) -> DataFrame:
    """Link documents whose sets of ``width``-word n-grams have a Jaccard similarity of at least ``threshold``.

    Returns one row per distinct ``doc_id``, without the other input columns. ``n_links`` counts directly linked
    documents, including exact duplicates. ``class_id`` is the smallest id in the connected component, and ``kept``
    flags that document. There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability.

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than ``width`` words is a
    single n-gram. Null, empty and blank texts never match. Rows are deduplicated by id, keeping the text with the
    smallest hash, and rows with a null id are dropped. Empty input produces an empty result.

    Each task holds two parts, each with about ``part_ngrams`` n-grams or a single longer text. Exact duplicates take
    linear time. For a cluster of distinct near duplicates, both the computation and the task count are quadratic.
    """
    if width < 1:
        raise ValueError("an n-gram needs at least one word")
    banding = LshBanding.for_recall(threshold, recall, max_hashes)
    texts = docs.select(doc_id(), text_hash(), text_bytes()).filter(
        "doc_id IS NOT NULL"
    )
    sketches = map_blocks(
        texts,
        partial(_compute_minhash_sketches, width=width, banding=banding),
        _SKETCHES_SCHEMA,
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text_hash"))
    sketches = stored(
        sketches.withColumn("place", row_number).filter("place = 1").drop("place"),
        "sketches",
    )

    first_doc = F.min_by(
        F.struct(F.col("doc_id").alias("node"), "text_hash", "size", "bands"), "doc_id"
    ).alias("first")
    nodes = (
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), first_doc)
    )
    nodes = stored(nodes.select("digest", "copies", "first.*"), "nodes")
    link_counts = stored(
        texts.withColumnRenamed("doc_id", "node")
        .join(_assign_tiles(nodes, part_ngrams), ["node", "text_hash"])
        .dropDuplicates(["node", "text_hash"])
        .selectExpr("node", "copies", "leaders", "text", "inline(cells)")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), parts) AS part",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
        .repartition(shuffle_partitions(docs), "cell", "low", "high")
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda tile: _verify_tile(tile, width, threshold), LINK_COUNTS_SCHEMA
        ),
        "links",
    )
    clusters = assign_duplicate_clusters(
        sketches.withColumnRenamed("doc_id", "id"), nodes, link_counts
    )
    return clusters.selectExpr(
        "id AS doc_id", "class_id", "n_links", "id = class_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unchanged row with the smallest id per ``jaccard_join`` cluster, plus all rows with a null id."""
    key = unique_column_name(docs, "id")
    rank_col = unique_column_name(docs, "place")
    canonical_ids = (
        jaccard_join(docs, width, threshold)
        .filter("kept")
        .select(F.col("doc_id").alias(key))
    )
    canonical_docs = docs.withColumn(key, doc_id()).join(
        stored(canonical_ids, "kept-ids"), key, "left_semi"
    )
    ranked = canonical_docs.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(text_hash()))
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .drop(key, rank_col)
        .union(docs.filter(doc_id().isNull()))
    )
