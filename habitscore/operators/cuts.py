"""Plan split points for skewed groups so that no single task has to sort an oversized group.

Split points come from a bounded sample. Sampling only affects load balancing, never the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

MIN_CHUNK_ROWS_KEY = "spark.habitscore.minPieceRows"
_DEFAULT_MIN_CHUNK_ROWS = 5000
_CHUNKS_PER_PARTITION = 16
# The bounds are serialized with every task. At this limit, a 100 TB table has chunks of about 1 GB.
_MAX_CHUNKS = 100_000

# Each split has three consecutive bounds: the start of the next chunk's overlap, the split point, and the end of
# the previous chunk's overlap.
BOUNDS_PER_SPLIT = 3


def _numbered(columns: Sequence[Column]) -> Column:
    return F.struct(
        *(column.alias(f"f{position}") for position, column in enumerate(columns))
    )


def group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into one comparable struct, which is constant if there are none."""
    return _numbered([F.col(name) for name in group_cols] or [F.lit(0)])


def row_key(group_cols: Sequence[str], order_cols: Sequence[Column]) -> Column:
    """Build a sort key that orders rows by group, then by position within the group."""
    return F.struct(
        group_key(group_cols).alias("group"), _numbered(order_cols).alias("place")
    )


@dataclass(frozen=True)
class SkewSplits:
    """Sorted split bounds, stored as the levels of a binary search tree, and the hashes of the split groups."""

    levels: list[Column]
    group_hashes: list[int]

    def affect(self, group: Column) -> Column:
        """Return a cheap hash-based predicate that is true for every split group."""
        return F.xxhash64(group).isin(self.group_hashes)

    def with_bounds_passed(
        self,
        df: DataFrame,
        output_col: str,
        group: Column,
        value: Column,
        predicate: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add the number of leading bounds that satisfy ``predicate(value, bound)``, or 0 for unsplit groups.

        The binary search uses one projection per level, which keeps it within Spark's code generation.
        """
        node_index = F.col(output_col)
        df = df.withColumns(
            {"_searched": F.when(self.affect(group), value), output_col: F.lit(0)}
        )
        # Make all fields nullable to match the bounds, avoiding a cast at every level.
        df = df.withColumn(
            "_searched",
            F.col("_searched").cast(df.schema["_searched"].dataType.simpleString()),
        )
        for level in self.levels:
            child_offset = F.when(
                predicate(F.col("_searched"), F.get(level, node_index)), 1
            ).otherwise(0)
            df = df.withColumn(output_col, 2 * node_index + child_offset)
        return df.drop("_searched")


def _to_string_type(data_type: DataType) -> DataType:
    """Replace leaf types with strings, preserving struct nesting, so keys of any type round-trip through JSON."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_type(field.dataType))
                for field in data_type
            ]
        )
    return StringType()


def _tree_levels(bounds: list[str], key_type: DataType) -> list[Column]:
    """Convert sorted bounds to one array literal per level of a balanced search tree, starting at the root."""
    strides = (2**power for power in reversed(range(len(bounds).bit_length())))
    json_levels = (
        f"[{','.join(bounds[stride - 1 :: 2 * stride])}]" for stride in strides
    )
    json_schema = ArrayType(_to_string_type(key_type))
    target_type = f"array<{key_type.simpleString()}>"
    return [
        F.from_json(F.lit(level), json_schema).cast(target_type)
        for level in json_levels
    ]


def plan_skew_splits(
    df: DataFrame, key: Column, before: int, after: int, size: int | None = None
) -> SkewSplits | None:
    """Plan splits for groups that exceed a fraction of a shuffle partition. Return None if there are none.

    Sampled keys belong to actual rows, so an overlap of ``before`` samples preceding a split covers at least
    ``before`` rows, and likewise for ``after``. The sample stays on the executors; only the bounds are collected.
    Pass an approximate row count as ``size`` to avoid a count.
    """
    conf = df.sparkSession.conf
    row_count = df.count() if size is None else size
    samples_per_chunk = 64 + 16 * (before + after)
    max_chunks = min(
        _CHUNKS_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        _MAX_CHUNKS,
    )
    chunk_rows = max(
        int(conf.get(MIN_CHUNK_ROWS_KEY, str(_DEFAULT_MIN_CHUNK_ROWS))),
        row_count / max_chunks,
    )
    if row_count <= chunk_rows:
        return None

    keys_df = df.select(key.alias("key"))
    sample_df = keys_df.sample(min(samples_per_chunk / chunk_rows, 1.0), seed=0).select(
        "key", "key.group"
    )
    bounds = (
        sample_df.repartition("group")
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("group").orderBy("key")) - 1
        )
        .withColumn("samples", F.count("*").over(Window.partitionBy("group")))
        .withColumn("pieces", F.ceil(F.col("samples") / samples_per_chunk))
        .filter("pieces > 1")
        .selectExpr(
            "*", f"explode(array(place + {before:d}, place, place - {after:d})) AS cut"
        )
        .selectExpr("*", "(cut * pieces + samples - 1) div samples AS piece")
        .filter("piece BETWEEN 1 AND pieces - 1 AND cut = piece * samples div pieces")
        .orderBy("key")
        .limit(2 * max_chunks * BOUNDS_PER_SPLIT)
        .select(
            F.xxhash64("key.group"),
            F.to_json(
                F.col("key").cast(_to_string_type(keys_df.schema["key"].dataType))
            ),
        )
        .collect()
    )
    if not bounds:
        return None
    group_hashes, json_bounds = zip(*bounds, strict=True)
    return SkewSplits(
        _tree_levels(list(json_bounds), keys_df.schema["key"].dataType),
        sorted(set(group_hashes)),
    )
