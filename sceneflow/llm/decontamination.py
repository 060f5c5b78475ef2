"""Benchmark passages inside training documents, found by winnowing.

Of every run of ``WINDOW`` words both sides keep the smallest hash of its
``GRAM``-word grams. A run that a document shares with a benchmark item yields
the same smallest hash on both sides, so joining these fingerprints misses no
shared run, while only about 2 in 7 positions are looked up. Each hit is then
extended to the runs that chose it, which are compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sceneflow.llm.text import alnum_words, let, saved

WINDOW = 13
# Two grams cover a whole window, so a pair of gram hashes identifies it.
GRAM = 8
# Fingerprints and windows of a benchmark up to this count are broadcast
# (about 100 MB); larger ones are joined by shuffling.
MAX_BROADCAST = 2_000_000


def _word_hashes(text: Column) -> Column:
    return F.transform(alnum_words(text), lambda w: F.xxhash64(w))


def _pairs(hashes: Column, step: int) -> Column:
    """Hash of every element together with the one ``step`` places on."""
    return F.transform(
        F.sequence(F.lit(0), F.size(hashes) - step - 1),
        lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + step)),
    )


def _grams(hashes: Column) -> Column:
    """Hash of every run of ``GRAM`` = 8 consecutive words, doubled up from single words."""
    return let(_pairs(hashes, 1), lambda two: let(_pairs(two, 2), lambda four: _pairs(four, 4)))


def _runs_of(hashes: Column, size: int) -> Column:
    """Hash of every run of ``size`` consecutive words."""
    return F.transform(
        F.sequence(F.lit(1), F.size(hashes) - size + 1), lambda i: F.xxhash64(F.lit(size), F.slice(hashes, i, size))
    )


def _winnowed(hashes: Column) -> Column:
    """Runs of windows with one smallest gram: array of (fp, start, grams).

    ``grams`` holds the gram hashes that the run's windows span.
    """
    per_window = WINDOW - GRAM + 1

    def runs(grams: Column, smallest: Column) -> Column:
        n = F.size(smallest)
        begins = F.filter(
            F.sequence(F.lit(0), n - 1),
            lambda i: (i == 0) | (F.get(smallest, i) != F.get(smallest, i - 1)),
        )
        return let(
            F.concat(begins, F.array(n)),
            lambda b: F.transform(
                F.sequence(F.lit(0), F.size(b) - 2),
                lambda j: F.struct(
                    F.get(smallest, F.get(b, j)).alias("fp"),
                    F.get(b, j).alias("start"),
                    F.slice(grams, F.get(b, j) + 1, F.get(b, j + 1) - F.get(b, j) + per_window - 1).alias("grams"),
                ),
            ),
        )

    def selected(grams: Column) -> Column:
        smallest = F.transform(
            F.sequence(F.lit(0), F.size(grams) - per_window),
            lambda i: F.least(*(F.get(grams, i + k) for k in range(per_window))),
        )
        return let(smallest, lambda m: runs(grams, m))

    return F.when(F.size(hashes) >= WINDOW, let(_grams(hashes), selected))


def _long_windows(runs: DataFrame, *keys: str) -> DataFrame:
    """One row per window of the winnowed runs, identified by its first and last gram."""
    last = WINDOW - GRAM
    return runs.select(
        *keys,
        "start",
        "grams",
        F.explode(F.sequence(F.lit(0), F.size("grams") - last - 1)).alias("i"),
    ).select(
        *keys,
        (F.col("start") + F.col("i")).alias("start"),
        F.lit(WINDOW).alias("length"),
        F.get("grams", F.col("i")).alias("k1"),
        F.get("grams", F.col("i") + last).alias("k2"),
    )


def _runs(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.select(*keys, F.explode(_winnowed(F.col("hashes"))).alias("r")).select(
        *keys, "r.fp", "r.start", "r.grams"
    )


def _short_runs(rows: DataFrame, lengths: list[int], *keys: str) -> DataFrame:
    """Every run of the given lengths below ``WINDOW``, as windows."""
    per_length = [
        F.when(
            F.size("hashes") >= n,
            F.transform(
                _runs_of(F.col("hashes"), n),
                lambda g, i: F.struct(i.alias("start"), F.lit(n).alias("length"), g.alias("k1")),
            ),
        ).otherwise(F.array().cast("array<struct<start:int,length:int,k1:bigint>>"))
        for n in lengths
    ]
    return rows.select(*keys, F.explode(F.concat(*per_length)).alias("r")).select(
        *keys, "r.start", "r.length", "r.k1", F.col("r.k1").alias("k2")
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, n_words, n_hit, items, hits) for every document.

    A word is hit if it lies in a run of ``WINDOW`` words that a benchmark item
    also has; an item with fewer words counts as one run. ``items`` lists the
    distinct ids of the items found, ``hits`` the runs as (start, end) word
    positions. Null and empty texts have no words and no hits. Items without an
    id mark words but are not listed. Rows that repeat an id get the hits of all.
    """
    items = saved(
        benchmark.select(F.col(item_col).alias("item"), _word_hashes(F.col(item_text_col)).alias("hashes")).where(
            F.size("hashes") > 0
        ),
        "benchmark-words",
    )
    runs = saved(_runs(items, "item"), "benchmark-runs")
    short = [r["n"] for r in items.select(F.size("hashes").alias("n")).where(F.col("n") < WINDOW).distinct().collect()]
    windows = _long_windows(runs, "item")
    if short:
        whole = items.where(F.size("hashes") < WINDOW)
        whole_runs = _short_runs(whole, sorted(short), "item").join(
            whole.select(F.col("item").alias("_item"), F.size("hashes").alias("_n")),
            F.col("item").eqNullSafe(F.col("_item")) & (F.col("length") == F.col("_n")),
            "left_semi",
        )
        windows = windows.unionByName(whole_runs)
    windows = saved(
        windows.groupBy("length", "k1", "k2").agg(F.sort_array(F.collect_set("item")).alias("items")),
        "benchmark-windows",
    )
    fingerprints = runs.select("fp").distinct()
    if windows.count() <= MAX_BROADCAST:
        windows, fingerprints = F.broadcast(windows), F.broadcast(fingerprints)

    words = docs.select(F.col(id_col).alias("id"), _word_hashes(F.col(text_col)).alias("hashes"))
    found = _long_windows(_runs(words, "id").join(fingerprints, "fp", "left_semi"), "id")
    if short:
        found = found.unionByName(_short_runs(words, sorted(short), "id"))
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    hits = (
        found.join(windows, ["length", "k1", "k2"])
        .groupBy("id")
        .agg(
            F.array_sort(F.collect_set(span)).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, h: F.struct(
            (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(h["start"], a["reach"]))).alias("n"),
            F.greatest(a["reach"], h["end"]).alias("reach"),
        ),
        lambda a: a["n"],
    )
    hits = hits.select(F.col("id").alias("_id"), "hits", "items", covered.alias("n_hit"))
    return (
        docs.select(id_col, F.size(alnum_words(F.col(text_col))).cast("long").alias("n_words"))
        .join(hits, F.col(id_col) == F.col("_id"), "left")
        .select(
            id_col,
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
            F.coalesce("hits", F.array().cast(hits.schema["hits"].dataType)).alias("hits"),
        )
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
