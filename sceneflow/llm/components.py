"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sceneflow.llm.text import saved


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node u the smallest id among itself and its neighbours."""
    return edges.groupBy("u").agg(F.min("v").alias("_m")).select(
        F.col("u").alias("_u"), F.least("u", "_m").alias("m")
    )


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v") % 1_000_003).alias("h")).first()
    return row["n"], row["h"] or 0


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every node of ``links`` (a, b); the component is its smallest id.

    Alternates two steps that hang each node's larger, then its smaller
    neighbours on the smallest one, until nothing changes. Chains shorten by
    half or better per round. Edges stay in Spark tables throughout; self-links
    and repeated links are harmless, an empty table gives an empty result.
    """
    edges = saved(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "edges"
    )
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select("v", "u"))
        large = (
            both.join(_smallest_neighbour(both), F.col("u") == F.col("_u"))
            .where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u > v")
            .distinct()
        )
        large = saved(large, "edges")
        small = large.join(_smallest_neighbour(large), F.col("u") == F.col("_u"))
        edges = saved(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .where("u > v")
            .distinct(),
            "edges",
        )
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(roots)
