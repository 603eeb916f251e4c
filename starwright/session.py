"""SparkSession setup for the CLI, and parallelism helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SPLITS_PER_CORE = 8


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master, memory and partition counts come from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        # Recording a Python call site for every column doubles the time to build a wide plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A batch generates more classes than the default codegen cache holds, and the next batch
        # can only reuse them if all sessions share one class loader.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Tables have many directories of a few files, and by default each gets its own listing task.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    }
    builder = SparkSession.builder.appName("starwright")
    return builder.config(map=defaults | dict(overrides or {})).getOrCreate()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily scan files with several splits per core, unless ``minPartitionNum`` is set.

    Spark targets one split per core, which leaves cores idle if only a few splits match a filter.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, SPLITS_PER_CORE * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` on each item in a thread pool, waiting for all before raising the first error."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
