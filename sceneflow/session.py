"""The cluster's shared folder, checked broadcasts, and this package on the workers."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    the library never falls back to a machine-local folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) before running this job"
        )
    return d.rstrip("/")


def new_scratch(spark: SparkSession, what: str) -> str:
    """A fresh folder name under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{what}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, limit: int = 100_000) -> DataFrame:
    """Hint a broadcast only when the table is counted to be small; else Spark picks the join."""
    return F.broadcast(df) if df.count() <= limit else df


_SETTING = threading.Lock()
_SET: dict[tuple[SparkSession, str], list] = {}


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Give a setting of the session this value meanwhile.

    The session's own value comes back when the last of several users at the same time is done.
    """
    with _SETTING:
        users = _SET.setdefault((spark, key), [0, spark.conf.get(key)])
        users[0] += 1
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTING:
            users[0] -= 1
            if not users[0]:
                spark.conf.set(key, users[1])
                del _SET[spark, key]


# Tasks that look up the files of a table or of a micro-batch.
LISTING_TASKS = 64
LISTING_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def few_listing_tasks(spark: SparkSession):
    """Look up files in ``LISTING_TASKS`` tasks meanwhile, not in one for each file or folder."""
    return setting(spark, LISTING_KEY, min(LISTING_TASKS, int(spark.conf.get(LISTING_KEY))))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    The package is zipped in memory, written to the shared folder and added
    with ``addPyFile``, the same route as ``--py-files``; executors fetch it
    from there.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import os
    import zipfile

    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{new_scratch(spark, 'pyfiles')}/sceneflow.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
