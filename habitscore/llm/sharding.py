"""Shuffle a corpus into shards stratified by source, without Python UDFs.

The rows of each source are ranked in a seeded random order and spaced evenly between 0 and 1. Sorting all rows by
that fraction interleaves the sources proportionally, so any contiguous range has the corpus's source distribution.

Both rankings sort on a value that is uniform between 0 and 1. Equal-width slices of that range are ranked
independently and offset by the row counts of the preceding slices, so no single task ranks an entire source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitscore.functions.shuffling import SEED
from habitscore.llm.frames import shuffle_partitions, stored

_SLICES_PER_PARTITION = 16


def _uniform_hash(*values: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / (1 << 53)


def _slice_offsets(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each slice's offset within its group (``rows_before``) and the group's row count (``rows_in_all``)."""
    window = Window.partitionBy(*group_cols or [F.lit(0)])
    counts = df.groupBy(*group_cols, "slice").count()
    offsets = {
        "rows_before": F.sum("count").over(window.orderBy("slice")) - F.col("count")
    }
    return stored(
        counts.withColumns(offsets | {"rows_in_all": F.sum("count").over(window)}).drop(
            "count"
        ),
        "offsets",
    )


def _with_rank(
    df: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    slice_rank = F.row_number().over(
        Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    )
    return (
        df.join(offsets, [*group_cols, "slice"])
        .withColumn("rank", F.col("rows_before") + slice_rank - 1)
        .drop("rows_before")
    )


def interleave_into_shards(
    docs: DataFrame,
    n_shards: int,
    stratum_col: str = "source",
    key_cols: Sequence[str] = ("doc_id",),
    seed: int = SEED,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard row counts differ by at most one. Each shard holds a proportional share of every stratum, to within one
    row plus the stratum's fraction of the corpus times the number of strata. The result depends only on the rows and
    the seed, not on input order or the cluster.

    Null is treated as its own stratum. ``key_cols`` determine the random order and may contain duplicates or nulls:
    rows with equal keys, including duplicate rows, get distinct slots ordered by content hash. If there are fewer
    rows than shards, some shards are empty. Text is unchanged, and other columns are preserved unless an output
    column replaces them. Empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    n_slices = _SLICES_PER_PARTITION * shuffle_partitions(docs)
    hashed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), stratum_col).alias("stratum"),
        _uniform_hash(F.lit(seed), *key_cols).alias("draw"),
    ).withColumns(
        {
            "slice": F.floor(F.col("draw") * n_slices),
            "content": F.xxhash64(F.col("row").cast("string")),
        }
    )
    stratum_offsets = _slice_offsets(hashed, ["stratum"])

    def space_evenly(*order_cols: str) -> DataFrame:
        # Add a per-stratum phase offset so that small strata do not all land on the same fractions.
        fraction = (F.col("rank") + _uniform_hash("stratum")) / F.col("rows_in_all")
        ranked = _with_rank(hashed, stratum_offsets, ["stratum"], order_cols)
        return ranked.select(
            "row",
            "stratum",
            fraction.alias("fraction"),
            F.floor(fraction * n_slices).alias("slice"),
        )

    # Tie-breaking does not affect the counts, so compute the offsets without reading row content.
    interleaved = _with_rank(
        space_evenly("draw", "content"),
        _slice_offsets(space_evenly("draw"), []),
        [],
        ["fraction", "stratum"],
    )
    sharded = interleaved.selectExpr(
        "*", f"rank * {n_shards:d} div rows_in_all AS shard"
    )
    slot = F.expr(f"rank - (shard * rows_in_all + {n_shards - 1:d}) div {n_shards:d}")
    row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=<n>`` Parquet directory. Reading its files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
