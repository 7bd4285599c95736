"""File utilities for any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so the catalog and the readers resolve it to the same location."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def children(spark: SparkSession, directory: str) -> list[str]:
    """List the paths directly under a directory, or return an empty list if it doesn't exist."""
    file_system, pattern = resolve_hadoop_path(spark, f"{escape_glob(directory)}/*")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(pattern)
    )
    # Concatenate the paths in the JVM to fetch a large listing in a single Py4J call.
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .split("\n")
        if paths
        else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it doesn't already exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def get_modification_time(spark: SparkSession, location: str) -> int:
    file_system, path = resolve_hadoop_path(spark, location)
    status = file_system.getFileStatus(path)
    # Directory modification times are synthetic on object stores, so ignore them.
    return status.getModificationTime() if status.isFile() else 0


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
