"""Weighted rendezvous hashing of records over shards.

Every (key, shard) pair gets a pseudo-random score that depends on nothing
else, and a record goes to its highest-scoring shard. Adding a shard therefore
moves only the records that the new shard wins, and a shard's share of the
records is its share of the weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash ranges per shard in which slots are numbered independently.
SLOT_RANGES = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of ``key`` among ``len(weights)`` shards; null keys share one shard.

    A shard of weight w scores w / -ln(u) with u uniform in (0, 1) from the
    hash of key and shard number. Shards of weight 0 take nothing.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative and at least one positive")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            u = (bits.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))
            scores.append(F.struct((F.lit(float(weight)) / -F.log(u)).alias("score"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*scores))["shard"]


def assign_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot", ranges: int = SLOT_RANGES) -> DataFrame:
    """Add ``slot``: positions 0, 1, 2, ... without gaps inside each shard.

    Rows are numbered inside hash ranges of the key, so no task holds a whole
    shard; a range starts where the counts of the earlier ones end. Only
    ``shards * ranges`` counts are broadcast.
    """
    part = F.pmod(F.xxhash64(F.col(key)), F.lit(ranges)).cast("int")
    keyed = rows.withColumn("_range", part)
    earlier = Window.partitionBy("_s").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(F.col(shard).alias("_s"), F.col("_range").alias("_r"))
        .agg(F.count("*").alias("_n"))
        .select("_s", "_r", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(shard, "_range").orderBy(key))
    return (
        keyed.withColumn("_in", within)
        .join(F.broadcast(starts), (F.col(shard) == F.col("_s")) & (F.col("_range") == F.col("_r")))
        .select(*rows.columns, (F.col("_start") + F.col("_in") - 1).cast("long").alias(slot))
    )


def shard_documents(
    docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, text, shard, grown_shard) for every row.

    ``grown_shard`` is the shard the record would have after adding one more of
    average weight. Repeated rows land together; null and empty texts are
    ordinary records.
    """
    more = [*weights, sum(weights) / len(weights)]
    key = F.col(id_col)
    return docs.select(
        id_col,
        text_col,
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, more).alias("grown_shard"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, each by as many tasks as hold its records."""
    sharded.write.partitionBy("shard").parquet(path)
