"""Compact shuffle format for roughly one hash per word of a corpus.

One row per hash would be several times the size of the text. Instead, each block of documents sends each partition
a packet of arrays, which is exploded after the shuffle. To limit skew, only the block's first document containing a
hash is routed to that hash's partition, and later documents are salted. A passage that occurs in every document
therefore adds only one row per block to its partition.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from habitscore.llm.blocks import run_boundaries, to_list_array
from habitscore.llm.words import splitmix64

PACKETS_SCHEMA = (
    "bucket int, role int, block long, hash array<long>, doc_id array<long>"
)

# Whether a document is the only, the first or a later one in its block to contain a hash.
ONLY, FIRST, LATER = range(3)


def possible_duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of all duplicate hashes, with a few false positives where only the high bits match."""
    # Pack each hash's index into its low bits, because sort is much faster than argsort.
    index_mask = (1 << len(hashes).bit_length()) - 1
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes)))
    pairs = np.flatnonzero((packed[1:] | index_mask) == (packed[:-1] | index_mask))
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[packed[pairs] & index_mask] = is_candidate[
        packed[pairs + 1] & index_mask
    ] = True
    return is_candidate


def first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's first occurrence."""
    indices = np.arange(len(hashes))
    candidates = np.flatnonzero(possible_duplicate_mask(hashes))
    _, first_indices, inverse = np.unique(
        hashes[candidates], return_index=True, return_inverse=True
    )
    indices[candidates] = candidates[first_indices[inverse]]
    return indices


def build_packets(
    hashes: np.ndarray,
    routing_keys: np.ndarray,
    ids: np.ndarray,
    buckets: int,
    **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Build a block's packets. ``ids`` must be ascending, and equal items must share ``hashes`` and ``routing_keys``."""
    first_indices = first_occurrence_indices(hashes)
    is_later = ids != ids[first_indices]
    roles = np.where(is_later, LATER, ONLY)
    roles[first_indices[is_later]] = FIRST
    bucket_ids = (
        splitmix64(np.where(is_later, routing_keys + ids, routing_keys)) % buckets
    ).astype(np.int64)

    selected = np.flatnonzero(is_later | (first_indices == np.arange(len(ids))))
    packet_keys = (3 * bucket_ids + roles)[selected].astype(
        np.min_scalar_type(3 * buckets)
    )
    selected = selected[np.argsort(packet_keys, kind="stable")]
    bounds = run_boundaries(bucket_ids[selected], roles[selected])
    starts = selected[bounds[:-1]]
    headers = {
        "bucket": np.int32(bucket_ids[starts]),
        "role": np.int32(roles[starts]),
        "block": ids[:1].repeat(len(starts)),
    }
    arrays = {"hash": hashes, "doc_id": ids, **extra_columns}
    return pa.record_batch(
        headers
        | {
            name: to_list_array(values[selected], bounds)
            for name, values in arrays.items()
        }
    )


def explode_packets(packets: pa.RecordBatch) -> pa.RecordBatch:
    """Explode a batch of packets into one row per entry."""
    header_cols = packets.schema.names[:3]
    array_cols = packets.schema.names[3:]
    packet_indices = packets["hash"].value_parent_indices()
    headers = {name: packets[name].take(packet_indices) for name in header_cols}
    return pa.record_batch(
        headers | {name: packets[name].flatten() for name in array_cols}
    )


def deliver(packets: DataFrame, buckets: int) -> DataFrame:
    """Repartition packets by bucket and explode them into one row per entry."""
    header_cols = packets.columns[:3]
    array_cols = packets.columns[3:]
    return packets.repartitionById(buckets, "bucket").select(
        *header_cols, F.inline(F.arrays_zip(*array_cols))
    )


def hash_window() -> WindowSpec:
    """Return a window partitioned by hash and bucket, which needs no additional shuffle after ``deliver``."""
    return Window.partitionBy("hash", "bucket")
