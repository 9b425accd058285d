"""Small file-system helpers over the Hadoop FileSystem API of the session.

They work for any file system Spark can write to (local, HDFS, object
stores) and only touch metadata or empty marker files; data always moves
through Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting an existing one)."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def set_times(spark: SparkSession, path: str, milliseconds: int) -> None:
    """Give the files in folder ``path``, if it exists, a modification time (object stores may ignore this)."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            fs.setTimes(status.getPath(), milliseconds, -1)
