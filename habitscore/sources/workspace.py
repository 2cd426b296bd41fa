"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import functools
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from habitscore.frames import cached

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="habitscore-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder set by ``spark.checkpoint.dir``, which also stores checkpoints.

    If it is unset, a single-machine session falls back to a temporary folder. On a cluster that folder would not
    be shared, so the setting is required.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = _get_process_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back.

    Downstream steps then benefit from column pruning, Spark has accurate size statistics for join planning, and
    losing an executor costs a file read instead of recomputing the whole lineage.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_and_cache(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Checkpoint a DataFrame to the shared folder and cache it for repeated passes.

    Unlike a written table, a checkpoint preserves partitioning and row order exactly. Lost partitions are restored
    from it, and the truncated lineage no longer has to be serialized with each task.
    """
    get_shared_folder(df.sparkSession)
    return cached(df.checkpoint())
