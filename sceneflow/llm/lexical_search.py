"""Ranked lexical search without random access (NRA).

Documents are searched in shards, each of which one task holds in memory. A
shard keeps, for every term that a query holds, the list of its documents with
what the term adds to their score, largest first. A query reads its lists from
the top, a stretch at a time. What was read gives each document a lower bound of
its score, and the next entries of the lists bound what it may still gain.
Reading goes on until no document in question has any open bound, so the best of
a shard are known with their final scores. The best of all shards are then ranked
together.

A term t of a query weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), where N
counts the documents with terms and df those that hold t. A document of n terms,
t being tf of them, gains w * (10^9 tf div (1000 tf + 8 m)) for it, where
m = 25 + (75 n N div L) and L is the number of terms in all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sceneflow.llm.text import saved
from sceneflow.session import ship_package

# Digits, ASCII letters in lower case and all bytes outside ASCII make terms, the rest parts them.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
# Query text whose terms the tasks hold at once.
QUERY_BYTES = 8 << 20
# List entries that a task holds at once, and rows it counts at once.
SHARD_ENTRIES = 2_000_000
SLICE = 1000
# Entries that a query reads of each list at first; every further stretch is four times as long.
FIRST_STRETCH = 64


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order, A-Z in lower case; null has none."""
    return text.translate(TERM_BYTES).split() if text else []


def _count_terms(vocabulary):
    """Per document its length and how often it holds each term of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                lengths, counts = [], []
                for text in part.column(1):
                    words = terms_of(text.as_py())
                    lengths.append(len(words))
                    found = Counter(map(number, words))
                    found.pop(None, None)
                    counts.append(found)
                ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                terms, often = (
                    np.fromiter((x for c in counts for x in values(c)), kind, ends[-1])
                    for values, kind in ((Counter.keys, np.int32), (Counter.values, np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(ends, terms),
                        pa.ListArray.from_arrays(ends, often),
                    ],
                    ["id", "n_terms", "terms", "counts"],
                )

    return run


def impact_lists(shard: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, docs, gains): the entries starts[t] to starts[t + 1] belong to term t, largest gain first."""
    lists = shard["terms"].combine_chunks()
    docs = np.repeat(np.arange(len(shard)), np.diff(np.asarray(lists.offsets)))
    terms = np.asarray(lists.flatten())
    tf = np.asarray(shard["counts"].combine_chunks().flatten())
    m = 25 + 75 * np.asarray(shard["n_terms"]) * n_docs // max(n_terms, 1)
    gains = weights[terms] * (10**9 * tf // (1000 * tf + 8 * m[docs]))
    order = np.lexsort((-gains, terms))
    return np.searchsorted(terms[order], np.arange(len(weights) + 1)), docs[order], gains[order]


def best_documents(
    starts: np.ndarray, docs: np.ndarray, gains: np.ndarray, query: dict[int, int], n_docs: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the largest scores above 0, and these scores; ties go to the smaller number.

    ``query`` tells how often each term is asked for.
    """
    lists = [(starts[t], starts[t + 1], often) for t, often in query.items() if starts[t] < starts[t + 1]]
    lower = np.zeros(n_docs, np.int64)
    read, stretch = 0, FIRST_STRETCH
    while True:
        open_total, met = 0, np.zeros(n_docs, np.int64)
        for start, end, often in lists:
            fresh = slice(min(start + read, end), min(start + read + stretch, end))
            lower[docs[fresh]] += often * gains[fresh]
            if fresh.stop < end:
                next_gain = often * gains[fresh.stop]
                open_total += next_gain
                met[docs[start : fresh.stop]] += next_gain
        read, stretch = read + stretch, stretch * 4
        last = max(1, np.partition(lower, n_docs - k)[n_docs - k] if n_docs > k else 0)
        may_gain = open_total - met
        question = np.flatnonzero(lower + may_gain >= last)
        if not may_gain[question].any():
            best = question[np.lexsort((question, -lower[question]))][:k]
            return best, lower[best]


def _search_shards(queries, weights, n_docs: int, n_terms: int, k: int):
    def search(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).sort_by("id")
        lists = impact_lists(shard, weights.value, n_docs, n_terms)
        for number, query in enumerate(queries.value):
            best, scores = best_documents(*lists, query, len(shard), k)
            if len(best):
                ids = shard["id"].take(pa.array(best)).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best), number, np.int32)), ids, pa.array(scores)], ["query", "id", "score"]
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                held.append(batch.slice(start, SLICE))
                entries += len(held[-1].column("terms").flatten())
                if entries >= SHARD_ENTRIES:
                    yield from search(held)
                    held, entries = [], 0
        if held:
            yield from search(held)

    return run


def _search_block(texts: DataFrame, items: list, k: int) -> DataFrame:
    """(query, id, score, rank) for the numbered ``items``, which fit into memory."""
    spark = texts.sparkSession
    sc = spark.sparkContext
    wanted = [Counter(terms_of(bytes(r["text"] or b""))) for r in items]
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for w in wanted for t in w))}
    id_type = texts.schema["id"].dataType.simpleString()
    counted = saved(
        texts.mapInArrow(
            _count_terms(sc.broadcast(vocabulary)), f"id {id_type}, n_terms bigint, terms array<int>, counts array<bigint>"
        ),
        "term-counts",
    )
    n_docs, n_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for r in held_by:
        weights[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["df"] + 1)))
    queries = [{vocabulary[t]: often for t, often in w.items()} for w in wanted]
    found = counted.where(F.size("terms") > 0).mapInArrow(
        _search_shards(sc.broadcast(queries), sc.broadcast(weights), n_docs, n_terms, k), f"query int, id {id_type}, score bigint"
    )
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """(query id, rank, id, score): the ``k`` documents that fit each query best, among all of ``docs``.

    Equal scores are ranked by id, documents without an id last. Every row of
    ``docs`` is a document of its own, also if it repeats another; null and empty
    texts have no terms and are never found. Queries that repeat both id and text
    count once, and each further text under one id is ranked by itself. A query
    without terms, or whose terms no document holds, gives no rows.

    Queries are worked on in blocks of about ``QUERY_BYTES`` of text, each of
    which reads the documents once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).cast("binary").alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    found = None
    for block in range(blocks):
        items = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame(
            [(i, r["query_id"]) for i, r in enumerate(items)], f"query int, query_id {asked.schema['query_id'].dataType.simpleString()}"
        )
        part = _search_block(texts, items, k).join(names, "query").select(
            F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"
        )
        found = found.union(part) if found else part
    return found
