"""Spark session setup, library configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_GROUP_ROWS = "spark.pitchframe.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
BUCKET_ROWS = "spark.pitchframe.bucketRows"
DEFAULT_BUCKET_ROWS = 8_000_000
MAX_CONCURRENT_JOBS = 16

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid a shuffle when joining on a composite key if the table is bucketed by only one of its columns.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Every sort, aggregate and broadcast first zeroes a memory page, by default up to 64 MB even for a few rows.
    "spark.buffer.pageSize": "2m",
    # Share one class loader across sessions so that generated code is compiled once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("pitchframe")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per key that a single task may process sequentially."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def get_bucket_rows(spark: SparkSession) -> int:
    """Return the target number of rows per bucket, which is roughly how many a single-row change may rewrite."""
    return int(spark.conf.get(BUCKET_ROWS, str(DEFAULT_BUCKET_ROWS)))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items concurrently, so small Spark jobs don't leave the cluster idle.

    The threads inherit the caller's context, job group and scheduler pool. The first failure is raised
    once all items have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent zero-argument callables concurrently. See ``map_concurrently``."""
    return map_concurrently(spark, lambda step: step(), steps)
