"""From raw documents to token ids: the stages a training corpus passes through.

Each stage takes (spark, docs, folder), works on every document that the one
before it kept, and returns the documents it keeps with their columns; the last
one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sceneflow.llm.bpe_automaton import encode_documents, load_automaton
from sceneflow.llm.decontamination import benchmark_overlap, is_contaminated
from sceneflow.llm.language_id import language_column, train_language_model
from sceneflow.llm.line_dedup import remove_repeated_lines
from sceneflow.llm.near_duplicates import near_duplicates
from sceneflow.llm.queries import BYTE_TOKENIZER, tokenizer_path
from sceneflow.llm.text import saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those whose language the model cannot tell."""
    model = train_language_model(docs)
    return docs.where(language_column(docs, model, F.col("text"))["accepted"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that many sources repeat, and documents of which nothing else is left."""
    cleaned = remove_repeated_lines(docs)
    return cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    Rows are told apart by a number of their own, so of a row that is there
    twice one stays, and different texts under one id, or without any, are
    different documents.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, id_col="_row").select("_row", "component_id")
    groups = saved(groups.join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = groups.groupBy("component_id").agg(first.alias("_row"))
    dropped = saved(groups.join(kept, "_row", "left_anti").select("_row"), "dropped")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages.

    Texts are judged, not ids, so a null or repeated id makes no difference.
    """
    judged = docs.withColumn("_text", F.struct(F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2")))
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    overlap = benchmark_overlap(judged, benchmark, id_col="_text")
    # The list is written first, so that a short one is broadcast.
    dropped = saved(overlap.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("_text").distinct(), "dropped")
    return judged.join(dropped, "_text", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_documents(docs, load_automaton(tokenizer_path(BYTE_TOKENIZER)))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
