"""File-system questions about paths on any storage Spark can reach (local, HDFS, object stores).

PySpark has no public file-system API, so these go through the Hadoop
``FileSystem`` of the session's configuration.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a file, not a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def modified_millis(spark: SparkSession, path: str) -> int:
    """Modification time of ``path`` in milliseconds."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime())


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file, and the folders above it; fails if it exists."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, False).close()
