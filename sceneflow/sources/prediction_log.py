"""The prediction log: read, append exactly once by any number of writers, compact.

Every append is a batch with a name and a folder of its own, ``batch=<name>``, with one
folder per day inside. A batch that was written completely is never written again, so a
replayed batch adds nothing and takes nothing away, and one that broke off is written
anew. Writers do not wait for one another: each reserves its own range of ids with a
marker file, without reading the log.

Compaction writes the rows of all complete batches, each id once, as one more batch. A
single small file then puts it in their place, so readers see either all old batches or
the new one, and batches that arrive meanwhile stay as they are.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sceneflow.functions import model_tag, parse_model_tag
from sceneflow.functions.columns import MODEL_NAME_OF_TAG_SQL
from sceneflow.sources import shared_files

# Column layout of a stored log row.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.StringType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

# With the folders a row lies in.
STORED_SCHEMA = T.StructType([*LOG_SCHEMA.fields, T.StructField("day", T.DateType()), T.StructField("batch", T.StringType())])

# Ids of a block, as many as monotonically_increasing_id has for one task.
ID_BLOCK = 1 << 33
# Rows that one task numbers and sorts.
ROWS_PER_TASK = 1_000_000

READ_COLUMNS = ["id", "model_name", "prediction", "confidence", "created_at", "day"]


def typed_log(df: DataFrame) -> DataFrame:
    """Project any frame holding the log columns to the stored layout."""
    return df.select(
        F.col("id").cast("long").alias("id"),
        F.col("features").cast("string").alias("features"),
        F.col("prediction").cast("int").alias("prediction"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
    )


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per id. All copies of an id are the same row, so this is a hash aggregate over whole rows."""
    return typed_log(log).distinct()


def with_model_and_day(log: DataFrame) -> DataFrame:
    """Add the parsed model name and the calendar day of ``created_at``."""
    return log.select(
        "id",
        parse_model_tag("features").alias("model_name"),
        "prediction",
        "confidence",
        "created_at",
        F.to_date("created_at").alias("day"),
    )


def read_predictions(log: DataFrame) -> DataFrame:
    """Typed log with ``model_name`` and ``day``; replayed rows count once."""
    return with_model_and_day(dedupe_log(log))


def _folder(path: str, *parts: str) -> str:
    return "/".join([path.rstrip("/"), *parts])


def _compactions(spark: SparkSession, path: str) -> list[dict]:
    """What each finished compaction wrote and replaced; one that is being noted down does not count yet."""
    folder = _folder(path, "_compactions")
    notes = (shared_files.read(spark, f"{folder}/{name}") for name in shared_files.names_in(spark, folder))
    return [json.loads(note) for note in notes if note.endswith("}")]


def load_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a stored log; a log without data, or none at all, gives an empty typed frame."""
    if not shared_files.exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    rows = spark.read.schema(STORED_SCHEMA).parquet(path)
    done = _compactions(spark, path)
    replaced = [name for note in done for name in note["replaces"]]
    if replaced:
        rows = rows.where(~F.col("batch").isin(replaced))
    written = F.col("batch").isin([note["batch"] for note in done]) if done else F.lit(False)
    return typed_log(rows.where(~F.col("batch").startswith("compacted-") | written))


def has_batch(spark: SparkSession, path: str, batch: str) -> bool:
    """Whether the log holds the batch completely."""
    return shared_files.exists(spark, _folder(path, f"batch={batch}", "_SUCCESS"))


def _write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write one batch into its own folder, by day, replacing what a broken-off attempt left there.

    Rows are range-partitioned on (day, id) first, so each task covers a
    contiguous stretch of days: the batch writes about one file per task plus
    one per day instead of one per (task, day), and a busy day is still split
    across tasks by id.
    """
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(f"batch names hold letters, digits, '_', '.' and '-': {batch!r}")
    out = rows.withColumn("day", F.to_date("created_at")).repartitionByRange("day", "id")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .parquet(_folder(path, f"batch={batch}"))
    )


def seed_log(log: DataFrame, path: str, batch: str = "initial") -> None:
    """Store an existing log (for instance an export) as the first batch, and keep its ids from being given again."""
    rows = typed_log(log)
    _write_batch(rows, path, batch)
    last = rows.agg(F.max("id")).first()[0]
    shared_files.create(rows.sparkSession, _folder(path, "_id_blocks", f"{max(last or 0, 0) // ID_BLOCK:012d}"))


def max_log_id(spark: SparkSession, path: str) -> int:
    """Largest id in the stored log, 0 if it has none."""
    return load_log(spark, path).agg(F.max("id")).first()[0] or 0


def reserve_ids(spark: SparkSession, path: str, blocks: int = 1) -> int:
    """First id of ``blocks`` successive blocks above all ids given so far, for this caller alone.

    A marker file stands for each block that was given away. Only a log that was
    written without such files is searched for its largest id, once. Blocks that a
    caller does not use leave a gap.
    """
    folder = _folder(path, "_id_blocks")
    while True:
        taken = shared_files.names_in(spark, folder)
        first = int(taken[-1]) + 1 if taken else -(-max_log_id(spark, path) // ID_BLOCK)
        if all(shared_files.create(spark, f"{folder}/{first + i:012d}") for i in range(blocks)):
            return first * ID_BLOCK + 1


def assign_log_ids(rows: DataFrame, start: int, order: list[str], tasks: int | None = None) -> DataFrame:
    """Distinct ids >= start, non-decreasing in ``order``; gaps allowed.

    Rows are range-partitioned on the ordering columns and sorted inside each
    partition, so ``monotonically_increasing_id`` (partition index in the high
    bits, row position in the low bits) follows the global order without a
    single-partition sort. Recomputing a lost partition gives the same ids. With
    ``tasks``, the ids lie within as many blocks of ``ID_BLOCK``.
    """
    keys = [F.col(c) for c in order]
    ranges = rows.repartitionByRange(tasks, *keys) if tasks else rows.repartitionByRange(*keys)
    ordered = ranges.sortWithinPartitions(*order)
    return ordered.withColumn("id", F.monotonically_increasing_id() + F.lit(int(start)))


def append_predictions(
    spark: SparkSession,
    scored: DataFrame,
    path: str,
    batch: str,
    order: tuple[str, ...] = ("received_at", "request_id"),
    created_at: Column | str = "received_at",
) -> DataFrame:
    """Append the status-200 rows of ``scored`` to the log at ``path`` as one batch.

    ``scored`` is read twice, so it should be a written table. A batch that the log
    already holds is left as it is. A failed write raises, so the job can be retried.
    Returns the batch as stored.
    """
    if not has_batch(spark, path, batch):
        accepted = scored.where(F.col("status") == 200)
        tasks = accepted.count() // ROWS_PER_TASK + 1
        with_ids = assign_log_ids(accepted, reserve_ids(spark, path, tasks), list(order), tasks)
        ts = F.col(created_at) if isinstance(created_at, str) else created_at
        rows = with_ids.select(
            F.col("id"),
            model_tag("model_name").alias("features"),
            F.col("prediction").cast("int").alias("prediction"),
            F.col("confidence").cast("double").alias("confidence"),
            ts.cast("timestamp_ntz").alias("created_at"),
        )
        _write_batch(rows, path, batch)
    return typed_log(spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("batch") == batch))


def compact_log(spark: SparkSession, path: str) -> None:
    """Put one batch that holds each id once in place of all complete batches of the log.

    Nothing is deleted; the folders of replaced batches can be removed once no job
    reads them any more. Of two compactions at the same time the second one to finish
    fails and changes nothing.
    """
    done = _compactions(spark, path)
    replaced = {name for note in done for name in note["replaces"]}
    finished = {note["batch"] for note in done}
    named = [name.removeprefix("batch=") for name in shared_files.names_in(spark, path) if name.startswith("batch=")]
    sources = [
        name
        for name in named
        if name not in replaced and (name in finished or not name.startswith("compacted-")) and has_batch(spark, path, name)
    ]
    target = f"compacted-{uuid.uuid4().hex[:12]}"
    rows = spark.read.schema(STORED_SCHEMA).parquet(path).where(F.col("batch").isin(sources))
    _write_batch(dedupe_log(rows), path, target)
    note = json.dumps({"replaces": sources, "batch": target})
    if not shared_files.create(spark, _folder(path, "_compactions", f"{len(done):08d}"), note):
        raise RuntimeError("another compaction of this log has finished first")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the ``predictions`` table that state what the log
# readers return; the tests compare them with the Spark plans.

DEDUPE_LOG_SQL = """
SELECT DISTINCT id, features, prediction, confidence, created_at FROM predictions
"""

READ_PREDICTIONS_SQL = f"""
SELECT id, {MODEL_NAME_OF_TAG_SQL} AS model_name, prediction, confidence, created_at,
       CAST(created_at AS DATE) AS day
FROM ({DEDUPE_LOG_SQL})
"""
