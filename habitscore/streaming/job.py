"""Shared components for streaming jobs: a file source, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from habitscore.errors import SavedStateError
from habitscore.schema import TABLE_SCHEMAS, conform_to_schema
from habitscore.session import apply_session_defaults
from habitscore.sources.files import Folder
from habitscore.sources.keyed import KeyedTable
from habitscore.sources.tables import read_table
from habitscore.sources.workspace import make_scratch_path

# Deduplication state retains every record id, so it must be stored on disk instead of on the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``input_dir``, using the declared schema of ``table_name``."""
    if Folder(spark, input_dir).has_data():
        conform_to_schema(
            spark.read.parquet(input_dir, recursiveFileLookup=True),
            TABLE_SCHEMAS[table_name],
            input_dir,
        )
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    return reader.parquet(input_dir, recursiveFileLookup=True)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, however late duplicates arrive. Rows with the same key must be identical.

    Streaming deduplication has no map-side step, so all copies of a heavily duplicated record would go to one task.
    To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                batch.select(keys).append_column("row", np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )["row_min"]
            yield batch.take(first_indices.to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


class StreamJob(ABC):
    """Base class for jobs that stream the ``source`` table and write each micro-batch to ``folder`` exactly once.

    The streaming checkpoint is stored in the same folder.
    """

    source: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink on ``writer``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output committed so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, process all available data and then stop."""
        writer = self.sink(
            self.prepare(stream).writeStream.outputMode(self.output_mode)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with apply_session_defaults(stream.sparkSession, _ROCKSDB_STATE_STORE_CONF):
            return writer.start(checkpointLocation=f"{self.folder}/progress")


class KeyedStreamJob(StreamJob):
    """A streaming job that maintains a ``KeyedTable`` with idempotent writes.

    Each write commits its batch id as ``delivery`` in the table metadata. When Spark replays the last micro-batch
    after a restart, it is written only if that id has not been committed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/{name}", keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the output of ``prepare`` for a micro-batch that has not been committed yet."""
        self.table.upsert(batch_df, delivery=batch_id)

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch unless it has already been committed."""
        last_batch_id = self.table.notes().get("delivery", -1)
        if last_batch_id > batch_id:
            raise SavedStateError(
                f"{self.folder} holds delivery {last_batch_id}, but its progress is back at {batch_id}"
            )
        if last_batch_id < batch_id:
            self.store(batch_df, batch_id)
        else:
            # Consume the batch anyway: Spark's state store is only updated as the rows are read.
            batch_df.write.format("noop").mode("append").save()

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.deliver)

    def result(self) -> DataFrame:
        return self.table.read()


def replay(job: StreamJob, folder: str, num_batches: int) -> DataFrame:
    """Replay a stored table through a job, out of order, in ``num_batches`` or more batches and return the result."""
    spark, table_name = job.spark, job.source
    source_df = read_table(spark, folder, table_name)
    input_dir = make_scratch_path(spark, "deliveries")
    source_df.withColumn(
        "part", F.floor(F.rand(seed=0) * num_batches)
    ).write.partitionBy("part").parquet(input_dir)
    num_files = len(spark.read.schema(source_df.schema).parquet(input_dir).inputFiles())
    if not num_files:
        source_df.write.mode("append").parquet(input_dir)
    # Spark never coalesces streaming state partitions, so the default of 200 is rarely appropriate.
    num_partitions = max(
        num_files // num_batches, spark.sparkContext.defaultParallelism
    )
    with apply_session_defaults(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        query = job.start(
            read_stream(spark, input_dir, table_name, max(num_files // num_batches, 1))
        )
    query.awaitTermination()
    return job.result()
