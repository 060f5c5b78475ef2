"""Token counts with a cache keyed by content and tokenizer.

Texts are reduced to a digest of their normalised content. Digests that the
cache already holds for this tokenizer are looked up; of the others each
distinct one is encoded once and appended, so reruns and copies cost a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sceneflow.llm.pieces import TextEncoder, blocks, drops_white_space, once_per_process
from sceneflow.llm.text import join_per_key, saved
from sceneflow.session import ship_package

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def tokenizer_digest(spec: str) -> str:
    """Identifies the tokenizer file and the version of the library that reads it."""
    import tokenizers

    return hashlib.sha256(f"{tokenizers.__version__}\n{spec}".encode()).hexdigest()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The cache at ``path``; a missing one is empty."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def squeezed(text: Column) -> Column:
    """Runs of ASCII white space as one space: same tokens where white space only separates."""
    return F.regexp_replace(text, r"[ \t\r\n]+", " ")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_bytes, n_tokens) of every whole text, after adding missing counts to the cache.

    No special tokens are added; null counts as the empty text. Rows that
    repeat an id are counted each on its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    version = tokenizer_digest(spec)
    normal: Callable[[Column], Column] = squeezed if drops_white_space(spec) else lambda t: t
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(normal(text), 256))

    keyed = saved(
        docs.select(F.col(id_col).alias("id"), digest.alias("digest"), F.octet_length(text).cast("bigint").alias("n_bytes")),
        "digests",
    )
    cached = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    contents = saved(keyed.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("n")), "contents")
    misses = contents.select("digest", "id").join(cached, "digest", "left_anti")
    shared = spark.sparkContext.broadcast(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_process(version, lambda: TextEncoder(shared.value))
        for batch in batches:
            counts = [n for block in blocks(batch.column(1).to_pylist()) for n in encoder.counts(block).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), digest.alias("digest"), text.cast("binary").alias("text"))
    # A text that only rows without an id hold has a null id here, too.
    same = texts["id"].eqNullSafe(misses["id"]) & (texts["digest"] == misses["digest"])
    new = (
        texts.join(misses.hint("shuffle_hash"), same, "left_semi")
        .select("digest", "text")
        .mapInArrow(count, "digest binary, n_tokens bigint")
    )
    new.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    counts = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    counts = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    counted = join_per_key(keyed, counts, ["digest"], contents)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens")
