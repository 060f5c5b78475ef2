"""Small marker files in shared folders, through Hadoop's file system.

They coordinate jobs that work on one table at the same time. Creating a file that
exists fails, so of several jobs that try, one succeeds. HDFS and object stores with
conditional writes guarantee this between applications. A local file system does so
only within one, by the lock below.
"""

from __future__ import annotations

import threading

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CREATING = threading.Lock()


def _open(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _open(spark, path)
    return files.exists(target)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in ``folder``; none if it does not exist."""
    files, target = _open(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(target)) if files.exists(target) else []


def create(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a file with ``text``; false if it exists already."""
    files, target = _open(spark, path)
    with _CREATING:
        try:
            out = files.create(target, False)
        except Py4JJavaError:
            if files.exists(target):
                return False
            raise
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
    return True


def read(spark: SparkSession, path: str) -> str:
    files, target = _open(spark, path)
    stream = files.open(target)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
