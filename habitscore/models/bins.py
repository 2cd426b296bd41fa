"""Encode training features as one-byte bin indices and cache them as one block per partition."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from habitscore.models.draws import threshold_sample
from habitscore.session import ARROW_BATCH_BY_ROWS_CONF, apply_session_defaults

# A feature can get a few extra bins if the total sample weight is higher than expected.
_BINS = 32
_SAMPLE_ROWS = 10_000

# Task startup costs more than aggregating one block, so each task processes up to this many blocks sequentially.
_BLOCKS_PER_TASK = 32

_SESSION_OPTIONS_LOCK = Lock()

Block = dict[str, np.ndarray]


def _weighted_quantile_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into bins of similar weight. As in Spark ML, leftover weight goes to 0."""
    is_nonzero = values != 0
    distinct, inverse = np.unique(values[is_nonzero], return_inverse=True)
    value_weights = np.bincount(inverse, weights[is_nonzero])
    if (zero_weight := expected_weight - value_weights.sum()) > np.finfo(
        float
    ).eps * len(inverse) * 100:
        zero_idx = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_idx, 0)
        value_weights = np.insert(value_weights, zero_idx, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    edges = []
    cum_weights = value_weights.cumsum().tolist()
    target = stride = expected_weight / num_bins
    for midpoint, before, after in zip(
        midpoints, cum_weights[:-1], cum_weights[1:], strict=True
    ):
        if abs(before - target) < abs(after - target):
            edges.append(midpoint)
            target += stride
    return np.array(edges)


def compute_bin_edges(
    examples: DataFrame, features: Sequence[str], seed: int
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from about 10,000 sampled rows. Requires a ``weight`` column."""
    num_rows, total_weight = examples.agg(F.count("*"), F.sum("weight")).first()
    fraction = min(_SAMPLE_ROWS / num_rows, 1.0)
    sample = threshold_sample(
        examples.select(*features, "weight"), fraction, seed
    ).toArrow()
    weights = sample["weight"].to_numpy()
    return [
        _weighted_quantile_edges(
            sample[name].to_numpy(),
            weights,
            fraction * total_weight,
            min(_BINS, num_rows),
        )
        for name in features
    ]


def max_bin_count(edges: Sequence[np.ndarray]) -> int:
    return max(map(len, edges)) + 1


def bin_features(table: pa.Table, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices for the table's leading columns, one row per feature. Upper bin edges are inclusive."""
    bins = np.zeros((len(edges), len(table)), np.min_scalar_type(max_bin_count(edges)))
    for feature, feature_edges in enumerate(edges):
        values = table[feature].to_numpy()
        for edge in feature_edges:
            bins[feature] += (values > edge).view(np.uint8)
    return bins


def pack_partitions(
    df: DataFrame, build_block: Callable[[pa.Table], Block]
) -> DataFrame:
    """Return one row per partition, including empty partitions, holding the pickled result of ``build_block``."""
    schema = to_arrow_schema(df.schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        block = build_block(
            pa.Table.from_batches(batches) if batches else schema.empty_table()
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})

    return df.mapInArrow(pack_partition, "block binary")


def _as_rdd(blocks: DataFrame) -> RDD:
    """Convert ``pack_partitions`` output to an RDD of blocks, avoiding the reserialization in ``DataFrame.rdd``."""
    spark = blocks.sparkSession
    # An RDD captures the session config at creation time.
    with _SESSION_OPTIONS_LOCK, apply_session_defaults(spark, ARROW_BATCH_BY_ROWS_CONF):
        java_rdd = getattr(blocks._jdf, "as")(
            spark._jvm.org.apache.spark.sql.Encoders.BINARY()
        ).javaRDD()
    return RDD(java_rdd, spark.sparkContext, CPickleSerializer())


def unpack_block(row: Block | tuple) -> Block:
    """Merge one element of ``cached_blocks``, which may be a tuple of zipped blocks, into a single block."""
    return unpack_block(row[0]) | row[1] if isinstance(row, tuple) else row


@contextmanager
def cached_blocks(*parts: DataFrame) -> Iterator[RDD]:
    """Persist ``pack_partitions`` output on the executors until the context exits. Lost blocks are recomputed.

    Multiple DataFrames are zipped by partition to avoid the shuffle that a join would need.
    """
    rdd = reduce(RDD.zip, map(_as_rdd, parts))
    cores = rdd.context.defaultParallelism
    rdd = rdd.coalesce(
        cores * math.ceil(rdd.getNumPartitions() / (cores * _BLOCKS_PER_TASK))
    )
    try:
        yield rdd.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rdd.unpersist()
