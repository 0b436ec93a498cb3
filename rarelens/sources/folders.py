"""Directory operations on any Hadoop-compatible file system (local, HDFS or an object store)."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.create(path, False).close()


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without the URI scheme or host."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()
