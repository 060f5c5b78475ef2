"""Near-duplicate vectors by locality-sensitive filtering with spherical caps.

A filter is a direction on the sphere; a vector passes if their inner product
exceeds a threshold. The directions form a random product code: the vector is
cut into blocks, each block has its own short list of random codewords, and a
direction is one codeword per block. All directions that a vector passes are
then found from the block products alone, without visiting the others.

A vector's threshold lies a little below its best direction. Of two vectors with
a cosine of 0.98, one almost always passes the best direction of the other, so
best directions are joined with all passed ones, and the pairs are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sceneflow.llm.components import connected_components
from sceneflow.llm.text import join_per_key, saved
from sceneflow.session import ship_package

BLOCKS = 4
CODEWORDS = 16
# How far below its best direction a vector still passes, in standard deviations
# of a random inner product.
DEPTH = 0.5


def codebook(dim: int, seed: int = 7) -> list[np.ndarray]:
    """Per block CODEWORDS unit vectors; every process derives the same ones."""
    rng = np.random.default_rng(seed + dim)
    words = [rng.standard_normal((CODEWORDS, len(part))) for part in np.array_split(np.arange(dim), BLOCKS)]
    return [w / np.maximum(np.linalg.norm(w, axis=1, keepdims=True), 1e-300) for w in words]


def passed_filters(x: np.ndarray, code: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, filter, best) of every direction whose cap holds the unit vector in that row.

    Halves are combined first; a row then meets only the pairs of halves whose
    sum clears its threshold. ``best`` marks its best direction.
    """
    dim = x.shape[1]
    at = np.cumsum([0, *(c.shape[1] for c in code)])
    parts = [x[:, at[i] : at[i + 1]] @ c.T / np.sqrt(BLOCKS) for i, c in enumerate(code)]
    left = (parts[0][:, :, None] + parts[1][:, None, :]).reshape(len(x), -1)
    right = (parts[2][:, :, None] + parts[3][:, None, :]).reshape(len(x), -1)
    top = left.argmax(axis=1) * CODEWORDS**2 + right.argmax(axis=1)
    caps = left.max(axis=1) + right.max(axis=1) - DEPTH / np.sqrt(dim)
    rows, filters = [], []
    for r in range(len(x)):
        order = np.argsort(-right[r])
        n = np.searchsorted(-right[r][order], left[r] - caps[r], side="right")
        some = np.flatnonzero(n)
        k = n[some]
        within = np.arange(k.sum()) - np.repeat(np.cumsum(k) - k, k)
        filters.append(np.repeat(some, k) * CODEWORDS**2 + order[within])
        rows.append(np.full(len(filters[-1]), r))
    rows, filters = np.concatenate(rows), np.concatenate(filters)
    return rows, filters, filters == top[rows]


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.asarray(v, np.float64) for v in batch.column(1).to_pylist()]
        sizes = np.array([len(v) for v in vectors])
        for dim in np.unique(sizes):
            code = codebook(int(dim))
            at = np.flatnonzero(sizes == dim)
            for part in np.array_split(at, len(at) // 256 + 1):
                if len(part):
                    x = np.stack([vectors[i] for i in part])
                    x /= np.abs(x).max(axis=1, keepdims=True)
                    rows, filters, best = passed_filters(x / np.linalg.norm(x, axis=1, keepdims=True), code)
                    ids = batch.column(0).take(pa.array(part[rows]))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(np.full(len(rows), dim), pa.int32()), pa.array(filters, pa.int32()), pa.array(best)],
                        ["id", "dim", "filter", "best"],
                    )


def _cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def unit(column: pa.ListArray, dim: int) -> np.ndarray:
        x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    for batch in batches:
        dims = np.asarray(batch.column("dim"))
        for dim in np.unique(dims):
            rows = batch.filter(pa.array(dims == dim))
            cosine = (unit(rows.column("x"), dim) * unit(rows.column("y"), dim)).sum(axis=1)
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.array(cosine)], ["a", "b", "cosine"])


def near_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(id, n_links, component_id) for every vector.

    Vectors are linked if they have the same label and a cosine of at least
    ``min_cosine`` in double precision. Vectors that are null, empty, zero or
    hold null or non-finite components, and rows without a label, are linked
    with nothing. Equal vectors are compared once and counted with their
    number, so a vector on a third of all rows forms no pairs. Every row is a vector
    of its own, also if it repeats an id or has none.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    x = F.col(vector_col).cast("array<double>")
    big = F.array_max(F.transform(x, lambda v: F.abs(v)))
    usable = (
        F.col(label_col).isNotNull()
        & (F.size(x) > 0)
        & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        & (big > 0)
    )
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.xxhash64(label_col).alias("label"),
        F.when(F.coalesce(usable, F.lit(False)), F.transform(x, lambda v: v + F.lit(0.0))).alias("x"),
    )
    hashes = {"h1": F.xxhash64("label", "x"), "h2": F.xxhash64(F.lit(1), "label", "x")}
    keyed = saved(rows.withColumns({"row": F.monotonically_increasing_id(), **hashes}), "vectors")
    good = keyed.where("x is not null")
    classes = good.groupBy("h1", "h2").agg(F.min("row").alias("rep"), F.min("id").alias("first_id"), F.count("*").alias("n"))
    classes = saved(classes, "vector-classes")
    # From here on, distinct vectors go by the number of their first row.
    first = good.join(classes.select(F.col("rep").alias("row"), "n"), "row")
    distinct = first.select(F.col("row").alias("id"), "label", "x", "n")
    distinct = saved(distinct, "distinct-vectors")
    filters = distinct.select("id", "x").mapInArrow(_filters, "id bigint, dim int, filter int, best boolean")
    filters = saved(filters.join(distinct.select("id", "label"), "id"), "filters")
    a, b = filters.where("best").alias("a"), filters.alias("b")
    same = (F.col("a.label") == F.col("b.label")) & (F.col("a.dim") == F.col("b.dim")) & (F.col("a.filter") == F.col("b.filter"))
    pairs = (
        a.join(b, same & (F.col("a.id") != F.col("b.id")))
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"), F.col("a.dim").alias("dim"))
        .distinct()
    )
    links = saved(
        pairs.join(distinct.select(F.col("id").alias("a"), "x"), "a")
        .join(distinct.select(F.col("id").alias("b"), F.col("x").alias("y")), "b")
        .select("a", "b", "dim", "x", "y")
        .mapInArrow(_cosines, "a bigint, b bigint, cosine double")
        .where(F.col("cosine") >= min_cosine)
        .select("a", "b"),
        "vector-links",
    )
    sizes = distinct.select("id", "n")
    both = links.union(links.select("b", "a"))
    linked = both.join(sizes, F.col("b") == F.col("id")).groupBy("a").agg(F.sum("n").alias("others"))
    components = connected_components(links).withColumnRenamed("id", "member")
    found = (
        classes.join(linked, F.col("rep") == F.col("a"), "left")
        .join(components, F.col("rep") == F.col("member"), "left")
        .select(
            "h1",
            "h2",
            "first_id",
            (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "rep").alias("component"),
        )
    )
    names = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = found.join(names, "component")
    alone = keyed.where("x is null").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    named = join_per_key(good.select("id", "h1", "h2"), found, ["h1", "h2"], classes)
    return named.select("id", "n_links", "component_id").union(alone).withColumnRenamed("id", id_col)
