"""Folder operations built on the Hadoop FileSystem API, supporting any path Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for code that accesses the path without Hadoop."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path uses the ``file:`` scheme rather than HDFS or an object store."""
    return uri(spark, path).startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)


def create_empty(spark: SparkSession, path: str) -> str:
    """Create a folder and return its URI. Raises ``FileExistsError`` if it is not empty."""
    if list_children(spark, path):
        raise FileExistsError(f"{path} is not empty.")
    create(spark, path)
    return uri(spark, path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match the glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return 0 if matches is None else len(matches)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")
