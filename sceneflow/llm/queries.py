"""Each text and vector operator over its whole table in one folder.

A query takes (spark, folder) and returns one row per document or vector; the
operators' own outputs (texts, spans, ids) are reduced to counts and checksums
where they would repeat the input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sceneflow.llm import bpe_automaton, token_files
from sceneflow.llm.decontamination import benchmark_overlap, is_contaminated
from sceneflow.llm.embedding_duplicates import near_vectors
from sceneflow.llm.language_id import identify_languages, train_language_model
from sceneflow.llm.lexical_search import search
from sceneflow.llm.license_scan import scan_licenses
from sceneflow.llm.line_dedup import remove_repeated_lines
from sceneflow.llm.near_duplicates import near_duplicates
from sceneflow.llm.sharding import assign_slots, shard_documents
from sceneflow.llm.token_counts import count_tokens
from sceneflow.llm.url_filters import ALLOW, BLOCK, judge_urls
from sceneflow.session import new_scratch

N_SHARDS = 8
CONTEXT_TOKENS = 2048
END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# Hosts and starts of paths that are allowed or blocked whatever the mined rules say.
HOST_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by checksum of the id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    ids = F.array_sort(F.col("items").cast("array<string>"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and position of each document among eight equal shards, and its shard among nine."""
    sharded = shard_documents(_table(spark, folder, "documents"), [1.0] * N_SHARDS)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = sharded.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "grown_shard",
    )
    return assign_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document by a model that never saw the held-out quarter."""
    docs = _table(spark, folder, "documents")
    model = train_language_model(docs.where(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document mentions."""
    found = scan_licenses(_table(spark, folder, "documents"))
    base = F.array_distinct("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("detections.label"))), ",").alias("labels"),
        F.greatest(
            F.coalesce(F.array_max("detections.certainty"), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)
        ).alias("score"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    found = near_duplicates(_table(spark, folder, "documents"), percent=80, shingle=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and whether it exceeds the context length."""
    counted = count_tokens(
        _table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), new_scratch(spark, "token-cache")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded with byte-level BPE and decoded again."""
    automaton = bpe_automaton.load_automaton(tokenizer_path(BYTE_TOKENIZER))
    encoded = bpe_automaton.encode_documents(_table(spark, folder, "documents"), automaton, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that many sources repeat."""
    return remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "n_removed", "text")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return near_vectors(_table(spark, folder, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of each document in the compressed token files, read back from them."""
    path = new_scratch(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_path(WORD_TOKENIZER), END_ID)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be kept, judged by its URL alone."""
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    found = search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=10)
    return found.select("item_id", "rank", "doc_id", "score")
