"""Hard negatives for contrastive training, by angular triangle filtering.

Vectors are rounded to integers and compared by inner product. For an anchor, the
rows of its own label with the highest scores are its positives. Its hard negatives
are the rows of other labels whose score lies in a given range below a positive's.

Every row's angles to a few reference directions are known. By the triangle
inequality the angle between two rows lies between the difference and the sum of
their angles to a reference, which bounds the cosine and, with the norms, the score.
Rows are sorted by their nearest reference and the angle to it and cut into windows,
for which the least and greatest angles and norms are stored. An anchor is scored
against a window only where the bounds leave room for a result.

Anchors are compared with all rows in blocks: each task holds one block of anchors and
one of windows, and keeps only the best few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sceneflow.llm.text import saved
from sceneflow.session import ship_package

REFERENCES = 32
WINDOW_ROWS = 128
# Anchors, and windows, in a block at most, and how many blocks of windows there are at least.
BLOCK_ANCHORS = 32_768
BLOCK_WINDOWS = 512
LEAST_BLOCKS = 16
# By how much computed angles (radians) and scores (as a share of the norms) may be off.
ANGLE_ERROR = 1e-6
SCORE_ERROR = 1e-9
# Integer vectors must be shorter than this, so that every score fits 64 bits.
MAX_NORM = 2.0**31
# Up to here doubles hold every integer, and so does the faster floating-point product.
EXACT = 2.0**53

_ROWS = "id bigint, label bigint, is_anchor boolean, dim int, anchor bigint, vector binary"
_WINDOW = (
    "dim int, ids array<bigint>, labels array<bigint>, vectors binary, "
    "near array<double>, far array<double>, short double, long double"
)
_FOUND = "anchor bigint, target bigint, id bigint, score bigint"


def _matrix(data: bytes, dim: int) -> np.ndarray:
    return np.frombuffer(data, np.int32).reshape(-1, dim).astype(np.float64)


def _angles(x: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each row to each reference; a zero row counts as at right angles."""
    norms = np.linalg.norm(x, axis=1, keepdims=True) * np.linalg.norm(references, axis=1)
    return np.arccos(np.clip(x @ references.T / np.maximum(norms, 1), -1, 1))


def _references(sample: dict[int, list[bytes]], dim: int) -> np.ndarray:
    """The sampled vectors of that length, or the first axis where there are none."""
    found = [_matrix(v, dim) for v in sample.get(dim, [])]
    return np.concatenate(found) if found else np.eye(1, dim)


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column, lists of integers, as bytes of 32-bit integers."""
    for batch in batches:
        lists = batch.column(batch.num_columns - 1)
        ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        values = np.asarray(lists.flatten()).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(values)])
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], [*batch.schema.names[:-1], "vector"])


def _nearest(sample):
    """Nearest reference of each row and the angle to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.asarray(batch.column("dim"))
            cell, angle = np.zeros(len(dims), np.int32), np.zeros(len(dims))
            for dim in np.unique(dims):
                at = np.flatnonzero(dims == dim)
                x = _matrix(b"".join(batch.column("vector").take(pa.array(at)).to_pylist()), dim)
                angles = _angles(x, _references(sample.value, dim))
                cell[at], angle[at] = angles.argmin(axis=1), angles.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(angle)], [*batch.schema.names, "cell", "angle"])

    return run


def _windows(sample):
    """Runs of rows of one length, with the ranges of their angles and norms."""

    def packed(rows: pa.RecordBatch, dim: int) -> pa.RecordBatch:
        x = _matrix(b"".join(rows.column("vector").to_pylist()), dim)
        angles, norms = _angles(x, _references(sample.value, dim)), np.linalg.norm(x, axis=1)
        values = [
            dim, rows.column("id").to_pylist(), rows.column("label").to_pylist(), x.astype(np.int32).tobytes(),
            angles.min(axis=0).tolist(), angles.max(axis=0).tolist(), norms.min(), norms.max(),
        ]
        kinds = [pa.int32(), *[pa.list_(pa.int64())] * 2, pa.binary(), *[pa.list_(pa.float64())] * 2, pa.float64(), pa.float64()]
        names = [field.split()[0] for field in _WINDOW.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = np.asarray(batch.column("dim"))
            for dim in np.unique(dims):
                rows = batch.filter(pa.array(dims == dim))
                for start in range(0, len(rows), WINDOW_ROWS):
                    yield packed(rows.slice(start, WINDOW_ROWS), int(dim))

    return run


def score_bounds(angles: np.ndarray, norms: np.ndarray, window: dict) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with a row of the window."""
    near, far = np.asarray(window["near"]), np.asarray(window["far"])
    least = np.maximum(near - angles, angles - far).max(axis=1) - ANGLE_ERROR
    most = np.minimum(angles + far, 2 * np.pi - angles - near).min(axis=1) + ANGLE_ERROR
    low, high = np.cos(np.clip(most, 0, np.pi)), np.cos(np.clip(least, 0, np.pi))
    margin = SCORE_ERROR * norms * window["long"] + 1
    return (
        norms * np.where(low < 0, window["long"], window["short"]) * low - margin,
        norms * np.where(high < 0, window["short"], window["long"]) * high + margin,
    )


def _scores(anchors: np.ndarray, rows: np.ndarray, longest: float) -> np.ndarray:
    if longest < EXACT:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _best_rows(sample, k: int, same_label: bool):
    """Per anchor and target the ``k`` best rows of one block of windows.

    The left table holds anchors, each once for every target, with the scores from
    ``floor`` to ``ceiling`` that count for it.
    """
    none = np.iinfo(np.int64).min

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {name: [] for name in ("anchor", "target", "id", "score")}
        if len(left) and len(right):
            dim = left["dim"][0].as_py()
            x = _matrix(b"".join(left["vector"].to_pylist()), dim)
            ids, labels, floor, ceiling = (np.asarray(left[c]) for c in ("id", "label", "floor", "ceiling"))
            angles, norms = _angles(x, _references(sample.value, dim)), np.linalg.norm(x, axis=1)
            # The best so far, the worst of them first.
            best, held = np.full((len(x), k), none), np.zeros((len(x), k), np.int64)
            for window in right.to_pylist():
                low, high = score_bounds(angles, norms, window)
                room = np.flatnonzero((high >= np.maximum(floor, best[:, 0])) & (low <= ceiling))
                if not len(room):
                    continue
                row_ids, row_labels = np.array(window["ids"]), np.array(window["labels"])
                scores = _scores(x[room], _matrix(window["vectors"], dim), norms[room].max() * window["long"])
                fits = (scores >= np.maximum(floor, best[:, 0])[room, None]) & (scores <= ceiling[room, None])
                fits &= ((labels[room, None] == row_labels) == same_label) & (ids[room, None] != row_ids)
                for i in np.flatnonzero(fits.any(axis=1)):
                    a, new = room[i], np.flatnonzero(fits[i])
                    s, r = np.concatenate([best[a], scores[i, new]]), np.concatenate([held[a], row_ids[new]])
                    order = np.lexsort((-r, s))[-k:]
                    best[a], held[a] = s[order], r[order]
            at, slot = np.nonzero(best != none)
            found = {"anchor": np.asarray(left["anchor"])[at], "target": np.asarray(left["target"])[at], "id": held[at, slot], "score": best[at, slot]}
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    return run


def _search(anchors: DataFrame, windows: DataFrame, blocks: DataFrame, sample, k: int, same_label: bool) -> DataFrame:
    """(anchor, target, id, score, rank): the ``k`` best rows of all windows for every anchor and target."""
    groups = anchors.count() // BLOCK_ANCHORS + 1
    left = (
        anchors.join(blocks, "dim")
        .withColumn("group", F.pmod(F.xxhash64("anchor", "target"), F.lit(groups)).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    right = windows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    key = ["dim", "group", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(_best_rows(sample, k, same_label), _FOUND)
    best_first = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` is a condition on the columns of ``vectors``. Components are
    multiplied by ``scale`` and rounded down. Each anchor's ``positives`` best rows of
    its label are taken; for each of them follow the ``negatives`` best rows of other
    labels whose score is ``low_percent`` to ``high_percent`` of the positive's. Higher
    scores come first, equal ones by id.

    Rows without an id or label, and vectors that are null, empty, hold null or
    non-finite components, or are 2^31 or longer once scaled, take no part. Vectors are
    compared with those of their own length. Rows equal in id, label and vector count
    once; an id with several vectors takes part with each, but never as its own
    positive or negative.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.transform(F.col(vector_col).cast("array<double>"), lambda v: v * F.lit(float(scale)))
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) >= MAX_NORM))
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.when(F.col(label_col).isNotNull(), F.xxhash64(label_col)).alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.when(finite & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v).cast("bigint"))).alias("x"),
    ).dropna()
    length = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    rows = rows.where(length < MAX_NORM**2).distinct()
    rows = saved(
        rows.select(
            "id", "label", "is_anchor", F.size("x").alias("dim"), F.xxhash64("id", "label", "x").alias("anchor"), "x"
        ).mapInArrow(_as_bytes, _ROWS),
        "integer-vectors",
    )

    # The vector with the smallest checksum in each of several buckets is a reference.
    checksum = F.xxhash64("vector")
    least = rows.groupBy(F.pmod(checksum, F.lit(REFERENCES))).agg(F.min(checksum).alias("checksum")).select("checksum").collect()
    chosen = rows.where(checksum.isin([r["checksum"] for r in least])).select("dim", "vector").distinct()
    by_dim: dict[int, list[bytes]] = {}
    for r in chosen.orderBy("vector").collect():
        by_dim.setdefault(r["dim"], []).append(bytes(r["vector"]))
    sample = spark.sparkContext.broadcast(by_dim)

    order = ["dim", "cell", "angle", "anchor"]
    placed = rows.mapInArrow(_nearest(sample), f"{_ROWS}, cell int, angle double")
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    windows = saved(placed.mapInArrow(_windows(sample), _WINDOW), "windows")
    count = F.count("*")
    blocks = windows.groupBy("dim").agg(
        F.greatest(F.ceil(count / BLOCK_WINDOWS), F.least(count, F.lit(LEAST_BLOCKS))).cast("int").alias("blocks")
    )
    blocks = saved(blocks, "window-blocks")
    windows = windows.join(blocks, "dim").withColumn("block", F.pmod(F.xxhash64("ids"), F.col("blocks")).cast("int")).drop("blocks")

    anchors = rows.where("is_anchor").drop("is_anchor")
    everything = anchors.select("*", F.lit(0).cast("bigint").alias("target"), F.lit(-(2**62)).alias("floor"), F.lit(2**62).alias("ceiling"))
    own = saved(_search(everything, windows, blocks, sample, positives, True).select("anchor", "id", "score"), "positives")
    score = F.col("score").cast("decimal(20,0)")
    ranges = own.select(
        "anchor",
        F.col("score").alias("target"),
        F.ceil(score * low_percent / 100).cast("bigint").alias("floor"),
        F.floor(score * high_percent / 100).cast("bigint").alias("ceiling"),
    )
    ranges = saved(anchors.join(ranges.where("floor <= ceiling").distinct(), "anchor"), "score-ranges")
    other = _search(ranges, windows, blocks, sample, negatives, False)
    return (
        other.withColumnRenamed("id", "negative_id")
        .withColumnRenamed("score", "negative_score")
        .join(own.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("target")), ["anchor", "target"])
        .join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", F.col("target").alias("positive_score"), "negative_score")
    )
