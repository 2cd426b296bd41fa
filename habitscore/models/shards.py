"""Partition training examples into shards that can be read repeatedly without a shuffle.

An example's shard and position are determined by its key, the ``ShardingConfig`` and the number of examples, so
results do not depend on row order or cluster size. A large shard is split into consecutive sync rounds (the ``leg``
column), which are read one at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitscore.errors import NoExamplesError
from habitscore.functions.shuffling import seeded_hash
from habitscore.models.inference import to_dense_array
from habitscore.session import ARROW_BATCH_BY_ROWS_CONF, clone_session
from habitscore.sources.workspace import make_scratch_path, checkpoint_and_cache

# Number of examples a task holds in memory at a time, regardless of shard size.
BLOCK_ROWS = 4096

_MAX_SHARD_ROWS = 2_000_000

# Tree aggregation fan-in: neither a task nor the driver receives more than this many partial sums per model.
_FAN_IN = 16

# Read one file per task: no file is large enough to be split, and the open cost of one file fills a partition.
_FILE_PER_TASK = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), str(2**36)
)
_UNLIMITED_PARTITIONS = {"spark.sql.files.maxPartitionNum": str(2**31 - 1)}

Block = dict[str, np.ndarray]
ShardFunction = Callable[[int, int, Iterator[Block]], np.ndarray]


def shard_count(rows: int, scale_factor: float = 1.0) -> int:
    """Return the shard count for ``rows`` examples. Small datasets get few shards, so each has enough to train on."""
    balanced_count = 2 ** max(
        0, round(math.log2(scale_factor * math.cbrt(max(rows, 1)) / 4))
    )
    return max(balanced_count, math.ceil(rows / _MAX_SHARD_ROWS))


@dataclass(frozen=True)
class ShardingConfig:
    """Hash seed, target rows per shard (derived from ``shard_count`` by default), and a shard's rows per sync round."""

    seed: int
    shard_rows: int | None = None
    # With many more examples per sync round, the shards' weights diverge enough to degrade the averaged model.
    leg_rows: int = 65_536

    def shards(self, rows: int) -> int:
        return (
            math.ceil(rows / self.shard_rows) if self.shard_rows else shard_count(rows)
        )

    def legs(self, rows: int) -> int:
        return math.ceil(rows / (self.shards(rows) * self.leg_rows))


def _iter_blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[Block]:
    """Rechunk Arrow batches into blocks of ``size`` rows, so the Arrow batch size does not affect training."""

    def to_block(rows: pa.RecordBatch) -> Block:
        return {name: to_dense_array(rows[name]) for name in rows.schema.names}

    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= size:
            rows = pa.concat_batches(pending)
            full_block_rows = len(rows) - len(rows) % size
            yield from (
                to_block(rows.slice(start, size))
                for start in range(0, full_block_rows, size)
            )
            pending = [rows.slice(full_block_rows)]
    if sum(map(len, pending)):
        yield to_block(pa.concat_batches(pending))


def _partial_sum(model: int, shard: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "model": [model],
            "shard": [shard],
            "values": [np.asarray(values, float).tobytes()],
        }
    )


def _sum_partials(partials: pa.Table) -> np.ndarray:
    return sum(
        np.frombuffer(values)
        for values in partials.sort_by("shard")["values"].to_pylist()
    )


def _merge_partials(key: tuple, partials: pa.Table) -> pa.Table:
    return pa.table(
        _partial_sum(key[0].as_py(), key[1].as_py(), _sum_partials(partials))
    )


@dataclass(frozen=True)
class Shards:
    """Training examples with one partition per model, shard and sync round. ``sizes`` holds each model's row count."""

    frame: DataFrame
    sizes: Mapping[int, int]
    dealing: ShardingConfig

    @property
    def legs(self) -> range:
        return range(max(map(self.dealing.legs, self.sizes.values())))

    def total(
        self, func: ShardFunction, block_rows: int = BLOCK_ROWS, leg: int | None = None
    ) -> dict[int, np.ndarray]:
        """Apply ``func(model, shard, blocks)`` to every sync round of every shard and sum the results per model.

        The summation order is deterministic. If ``leg`` is given, only that round is processed, and models that do
        not have that round are omitted.
        """
        num_rounds = len(self.legs) if leg is None else 1

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for first in filter(len, batches):
                model = first["model"][0].as_py()
                shard = first["shard"][0].as_py()
                index = shard * num_rounds + first["leg"][0].as_py() % num_rounds
                yield _partial_sum(
                    model,
                    index,
                    func(
                        model, shard, _iter_blocks(chain([first], batches), block_rows)
                    ),
                )

        schema = "model long, shard long, values binary"
        examples = self.frame if leg is None else self.frame.filter(F.col("leg") == leg)
        partials = examples.mapInArrow(aggregate_partition, schema)
        num_partials = num_rounds * max(map(self.dealing.shards, self.sizes.values()))
        while num_partials > _FAN_IN:
            grouped = partials.groupBy("model", F.expr(f"shard div {_FAN_IN}"))
            partials = grouped.applyInArrow(_merge_partials, schema)
            num_partials = math.ceil(num_partials / _FAN_IN)
        sums = partials.toArrow()
        models = sums["model"].to_numpy()
        return {
            model: _sum_partials(sums.filter(models == model))
            for model in self.sizes
            if model in models
        }

    def mean(self, func: ShardFunction, block_rows: int = BLOCK_ROWS) -> np.ndarray:
        """Return the sum of ``func`` over all shards, divided by the number of examples."""
        return sum(self.total(func, block_rows).values()) / sum(self.sizes.values())

    def only(self, models: Iterable[int]) -> "Shards":
        """Filter the shards to the given models."""
        sizes = {model: self.sizes[model] for model in models}
        df = (
            self.frame
            if sizes == self.sizes
            else self.frame.filter(F.col("model").isin(*sizes))
        )
        return Shards(df, sizes, self.dealing)


def _lookup_by_model(values: Mapping[int, int]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("model")
    ]


def _sync_round_index(key_hash: Column, num_rounds: Column) -> Column:
    """Assign a sync round by splitting the hash range into ``num_rounds`` equal-width buckets."""
    return F.shiftright((F.shiftright(key_hash, 32) + 2**31) * num_rounds, 32).cast(
        "int"
    )


def _materialize_by_round(sharded_df: DataFrame) -> DataFrame:
    """Write one file per partition and sync round to shared storage, and read each back as an ordered partition.

    Each round then scans only its own files. A cached shard that has spilled would be read in full for every round.
    """
    path = make_scratch_path(sharded_df.sparkSession, "legs")
    sharded_df.write.option("maxRecordsPerFile", 0).partitionBy("leg").parquet(path)
    session = clone_session(
        sharded_df.sparkSession,
        _FILE_PER_TASK | _UNLIMITED_PARTITIONS | ARROW_BATCH_BY_ROWS_CONF,
    )
    return session.read.schema(sharded_df.schema).parquet(path)


@contextmanager
def shard_examples(
    examples: DataFrame,
    key: str,
    dealing: ShardingConfig,
    sizes: Mapping[int, int] | None = None,
) -> Iterator[Shards]:
    """Shard examples for the duration of the context. Small shards are cached, large ones written out by sync round.

    ``key`` identifies an example. The optional columns ``class_weight`` and ``model`` give its weight and the ID of
    the model it trains; they default to 1 and 0. Pass ``sizes`` if the row count per model is already known.
    """
    rows = examples.selectExpr(
        key,
        "model" if "model" in examples.columns else "0 AS model",
        "static",
        "steps",
        "category_id AS label",
        (
            "class_weight AS weight"
            if "class_weight" in examples.columns
            else "1d AS weight"
        ),
    )
    sizes = dict(rows.groupBy("model").count().collect()) if sizes is None else sizes
    sizes = {model: size for model, size in sorted(sizes.items()) if size}
    if not sizes:
        raise NoExamplesError("there are no examples to train the network on")

    shard_counts = {model: dealing.shards(size) for model, size in sizes.items()}
    partition_offsets = dict(
        zip(shard_counts, accumulate(shard_counts.values(), initial=0), strict=False)
    )
    key_hash = seeded_hash(key, dealing.seed)
    num_rounds = {model: dealing.legs(size) for model, size in sizes.items()}
    sharded_df = (
        rows.withColumns(
            {
                "shard": F.pmod(key_hash, _lookup_by_model(shard_counts)).cast("int"),
                "leg": _sync_round_index(key_hash, _lookup_by_model(num_rounds)),
            }
        )
        .repartitionById(
            sum(shard_counts.values()),
            _lookup_by_model(partition_offsets) + F.col("shard"),
        )
        .sortWithinPartitions("leg", key_hash, key)
        .drop(key)
    )
    with (
        nullcontext(_materialize_by_round(sharded_df))
        if max(num_rounds.values()) > 1
        else checkpoint_and_cache(sharded_df)
    ) as df:
        yield Shards(df, sizes, dealing)
