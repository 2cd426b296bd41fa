"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitscore.llm.blocks import BLOCK_BYTES, lengths, slices_by_size
from habitscore.session import apply_session_defaults
from habitscore.sources.workspace import materialize

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Key for joining results back to input rows. The text hash distinguishes rows with a duplicate or null doc_id.
ROW_KEY = ("doc_id", "text_hash")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def text_hash() -> Column:
    return F.xxhash64(text_bytes()).alias("text_hash")


def shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(frame: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``frame``."""
    existing_names = {column.lower() for column in frame.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(frame: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    name = unique_column_name(frame, "fields")
    frame = frame.withColumn(name, struct_col)
    return frame.withColumns(
        {field: F.col(name)[field] for field in frame.schema[name].dataType.names}
    ).drop(name)


def join_on_row_key(docs: DataFrame, results: DataFrame, column_name: str) -> DataFrame:
    """Left join ``column_name`` from ``results``, which must have at most one row per ``ROW_KEY``."""
    key = unique_column_name(docs, "row_key")
    keyed = results.select(F.struct(*ROW_KEY).alias(key), column_name)
    return (
        docs.withColumn(key, F.struct(doc_id(), text_hash()))
        .join(keyed, key, "left")
        .drop(key)
    )


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and have Spark clean up its shuffle files immediately."""
    with apply_session_defaults(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(frame, purpose)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key, salting on ``spread_by`` to spread hot keys across partitions.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no extra copies.
    """
    salt = unique_column_name(skewed_df, "salt")
    salted = skewed_df.withColumn(
        salt, F.pmod(F.xxhash64(spread_by), F.lit(4 * shuffle_partitions(skewed_df)))
    )
    replicated = salted.select(key, salt).distinct().join(lookup_df, key)
    return salted.join(replicated, [key, salt], how).drop(salt)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(4 * BLOCK_BYTES))


def block_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on blocks of rows, bounded by the total size of the first argument."""

    def apply(*columns: pa.Array) -> pa.Array:
        blocks = slices_by_size(lengths(columns[0]), BLOCK_BYTES)
        return pa.concat_arrays(
            [func(*(column[block] for column in columns)) for block in blocks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter or column that uses its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to blocks of rows bounded by total ``text`` size. Each call may return any number of rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices_by_size(lengths(batch["text"]), BLOCK_BYTES):
                yield func(batch[block])

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(apply, schema)


class WorkerCache:
    """An object built once per Python worker from size-bounded broadcast data and reused across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[..., Any], *data: Any):
        limit_arrow_batches(spark)
        self._build = build
        self._broadcast = spark.sparkContext.broadcast({"data": data})

    @property
    def value(self) -> Any:
        worker_state = self._broadcast.value
        if "built" not in worker_state:
            worker_state["built"] = self._build(*worker_state["data"])
        return worker_state["built"]

    def release(self) -> None:
        self._broadcast.destroy()
