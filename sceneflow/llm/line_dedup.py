"""Removal of lines that repeat across many sites.

Per distinct line a HyperLogLog sketch counts the sites that carry it; sketches
merge during aggregation, so a line on a third of all pages costs no more than
any other. Lines whose estimate lies near the threshold are counted exactly.
The document with the smallest id keeps a repeated line, all others lose it.

A document is known by its id and a hash of its text, so that different texts under
one id, or without any, keep their own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sceneflow.llm.text import let, saved

SKETCH_LG_K = 12
# Relative distance from the threshold within which sites are counted exactly;
# six standard errors of the sketch.
NEAR = 0.1
DOC = ["no_id", "id", "version"]


def _document(id_col: str, text_col: str) -> list[Column]:
    """The columns ``DOC``, by which documents are told apart and put in order."""
    missing, number = F.col(id_col).isNull(), F.col(id_col)
    return [c.alias(n) for c, n in zip((missing, number, F.xxhash64(text_col)), DOC)]


def line_table(docs: DataFrame, site_col: str, id_col: str, text_col: str) -> DataFrame:
    """(no_id, id, version, site, pos, h1, h2) for every line that is not blank; h1, h2 hash the trimmed line."""
    line = F.trim("line")
    return (
        docs.select(
            *_document(id_col, text_col),
            F.xxhash64(F.col(site_col)).alias("site"),
            F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "line"),
        )
        .where(line != "")
        .select(*DOC, "site", "pos", F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"))
    )


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(h1, h2, owner) of the lines found on at least ``min_sites`` sites."""
    margin = max(1.0, NEAR * min_sites)
    spread = saved(
        lines.groupBy("h1", "h2")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LG_K)).alias("sites"),
            F.min(F.struct(*DOC)).alias("owner"),
        )
        .where(F.col("sites") >= min_sites - margin),
        "line-spread",
    )
    near = spread.where(F.col("sites") <= min_sites + margin)
    exact = (
        lines.join(near, ["h1", "h2"], "left_semi")
        .groupBy("h1", "h2", "site")
        .agg(F.min(F.struct(*DOC)).alias("first"))
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("sites"), F.min("first").alias("owner"))
        .where(F.col("sites") >= min_sites)
    )
    clear = spread.where(F.col("sites") > min_sites + margin)
    return clear.select("h1", "h2", "owner").unionByName(exact.select("h1", "h2", "owner"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines at the sorted 0-based positions ``removed``."""

    def kept(lines: Column) -> Column:
        def between(edges: Column) -> Column:
            return F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.size(edges) - 1),
                    lambda i: F.slice(lines, F.get(edges, i - 1) + 2, F.get(edges, i) - F.get(edges, i - 1) - 1),
                )
            )

        return let(F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines))), between)

    return F.array_join(let(F.split(text, "\n"), kept), "\n")


def remove_repeated_lines(
    docs: DataFrame,
    min_sites: int = 5,
    site_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """All columns of ``docs`` with cleaned text, plus ``n_removed``, the lines taken out.

    Null and empty texts, and blank lines, stay as they are. A null site counts
    as one site. Rows that repeat both id and text count as one document, different
    texts under one id as several. Documents without an id come last, so that one of
    them keeps a line only if no document with an id holds it.
    """
    lines = saved(line_table(docs, site_col, id_col, text_col), "lines")
    repeated = saved(spread_lines(lines, min_sites), "repeated-lines")
    owner = F.col("owner")
    removed = (
        lines.join(repeated, ["h1", "h2"])
        .where(~F.col("id").eqNullSafe(owner["id"]) | (F.col("version") != owner["version"]))
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_set("pos")).alias("_removed"))
    )
    keep = [F.col(f"_docs.{c}") for c in docs.columns if c not in (text_col, "n_removed")]
    cleaned = F.when(F.col("_removed").isNull(), F.col(f"_docs.{text_col}")).otherwise(
        without_lines(F.col(f"_docs.{text_col}"), F.col("_removed"))
    )
    documents = docs.withColumn("_document", F.struct(*_document(id_col, text_col))).alias("_docs")
    same = F.col("_document.id").eqNullSafe(F.col("_lines.id")) & (F.col("_document.version") == F.col("_lines.version"))
    return documents.join(removed.hint("shuffle_hash").alias("_lines"), same, "left").select(
        *keep,
        cleaned.alias(text_col),
        F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")).alias("n_removed"),
    )
