"""Spark session configuration and concurrent execution of independent actions."""

from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SKEW_JOIN_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
# These settings affect performance only, never results.
RECOMMENDED_CONF = {
    **dict.fromkeys(_SKEW_JOIN_CONF_KEYS, "true"),
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches and iterative jobs repeat more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = Lock()


def session_builder(app_name: str = "matinee") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving master, memory and checkpoint dir to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) splits skewed join partitions, as it does by default."""
    return all(spark.conf.get(key).lower() == "true" for key in _SKEW_JOIN_CONF_KEYS)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files when it completes, unless the session configures shuffle cleanup explicitly.

    Otherwise the files remain until a later garbage collection, even though a write's shuffle files are never reused.
    """
    with _shuffle_cleanup_lock:
        if (
            owns_conf := spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY, None) is None
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
            _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF_KEY)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Each action inherits the caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
