"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from filmlake.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_allocated_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch paths", default=None
)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="filmlake-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the scratch root."""
    path = f"{get_scratch_root(spark)}/filmlake/{purpose}-{uuid.uuid4().hex}"
    if (paths := _allocated_paths.get()) is not None:
        paths.append(path)
    return path


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories allocated inside the block.

    Use this when all results are written to tables: DataFrames backed by these directories become unreadable.
    """
    paths: list[str] = []
    token = _allocated_paths.set(paths)
    try:
        yield
    finally:
        _allocated_paths.reset(token)
        for scratch_path in paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_path)
            file_system.delete(hadoop_path, True)


def materialize(
    rows: DataFrame, purpose: str = "step", spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, using ``spark`` if given or else their own session.

    This snapshots the data and truncates its lineage. Unlike a cached DataFrame, the result survives
    executor loss, supports column pruning, and has accurate size statistics for join planning.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
