"""Spark session configuration and concurrent execution of independent jobs."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Splitting a skewed join partition is worth the extra shuffle it may introduce.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join instead of a sort-merge join when every partition is within this size at runtime.
    HASH_JOIN_THRESHOLD_KEY: "64m",
    # Let a task write this many year partitions concurrently instead of sorting its rows first.
    MAX_CONCURRENT_WRITERS_KEY: "12",
    # Streaming and iterative jobs rerun the same plans; these two settings keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_override_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the launcher determines it."""
    builder = SparkSession.builder.appName("filmlake").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily apply one setting from ``DEFAULT_SPARK_CONF``, even in an externally created session.

    An explicitly configured value is left unchanged. Overrides are reference-counted, so contexts may
    overlap; the last one to exit unsets the value.
    """
    key = (spark, setting)
    with _conf_override_lock:
        if (
            is_managed := key in _conf_override_counts
            or spark.conf.get(setting, None) is None
        ):
            spark.conf.set(setting, DEFAULT_SPARK_CONF[setting])
            _conf_override_counts[key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _conf_override_lock:
                _conf_override_counts[key] -= 1
                if not _conf_override_counts[key]:
                    del _conf_override_counts[key]
                    spark.conf.unset(setting)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
