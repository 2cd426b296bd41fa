"""Submit independent Spark jobs concurrently so that small stages do not leave the cluster idle."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], Any]


def cache_room(spark: SparkSession) -> int:
    """Return a lower bound on total executor storage memory, in bytes.

    On a cluster, Spark lists the driver among the executors without identifying it, so the largest entry is excluded.
    """
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    *other_capacities, max_capacity = sorted(
        executor.totalOnHeapStorageMemory() for executor in executors
    )
    return sum(other_capacities) or max_capacity


def iter_concurrent_results(
    spark: SparkSession, actions: Sequence[Action], max_workers: int | None = None
) -> Iterator[Any]:
    """Run up to ``max_workers`` Spark actions at a time and yield results in submission order as they become ready.

    Actions inherit the caller's job group and scheduler pool. Pending actions are cancelled after a failure.
    """
    pool = ThreadPoolExecutor(max_workers or len(actions) or 1)
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Action], max_workers: int | None = None
) -> list[Any]:
    """Run Spark actions concurrently and wait for all results."""
    return list(iter_concurrent_results(spark, actions, max_workers))
