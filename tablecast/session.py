"""Create a Spark session and run independent Spark jobs concurrently within it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model fitting and micro-batches reuse a few hundred plans; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Late rows must not be dropped, so streams retain state for every key; it must fit on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tablecast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently.

    Results are returned in the order of ``items``. Threads inherit the caller's job group and
    scheduler pool. After a failure, pending calls are cancelled.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
