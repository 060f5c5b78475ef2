"""Token ids of a corpus in a grammar-compressed binary format.

Documents are stored in id order, in blocks of about a million token ids. In
each block Re-Pair replaces frequent pairs of neighbouring symbols by new
symbols, again and again. A block keeps its symbols, the pair behind each new
symbol and the number of ids each stands for, so any range of ids is read by
expanding only the symbols that cover it.

A file row holds: ``part`` and ``block`` (order), ``start`` (ids of the part before
the block), ``doc_ids`` and ``lengths`` (ids per document), ``vocab`` (the first new
symbol), ``symbols`` and ``rules`` (little-endian unsigned, ``width`` bytes each) and
``expansions`` (32-bit).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sceneflow.llm.pieces import TextEncoder, blocks, once_per_process
from sceneflow.llm.token_counts import tokenizer_digest
from sceneflow.session import ship_package

BLOCK_IDS = 1 << 20
# A pair is worth a rule from this many occurrences on; a round that shortens a
# block by less than this share is the last.
MIN_PAIRS = 12
LEAST_GAIN = 0.03

FILE_SCHEMA = (
    "part int, block int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "vocab int, width int, symbols binary, rules binary, expansions binary"
)


def _frequent_pairs(keys: np.ndarray, shift: int, symbols: int, room: int) -> np.ndarray:
    """Sorted frequent pairs of which none can overlap: a symbol is either only left or only right."""
    keys = np.sort(keys)
    begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
    counts = np.diff(np.append(begins, len(keys)))
    some = np.flatnonzero(counts >= MIN_PAIRS)
    side = bytearray(symbols)
    chosen = []
    for key in keys[begins[some[np.argsort(-counts[some], kind="stable")]]].tolist():
        a, b = key >> shift, key & ((1 << shift) - 1)
        if side[a] != 2 and side[b] != 1:
            side[a], side[b] = 1, 2
            chosen.append(key)
    return np.sort(np.array(chosen[:room], keys.dtype))


def compress(ids: np.ndarray, end_id: int, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, expansions): symbol ``first + k`` stands for the pair ``rules[k]``.

    No symbol reaches past a document, because ``end_id`` never enters a pair.
    Symbols stay below 2**16 where the vocabulary leaves room, else below 2**32.
    """
    kind, shift = (np.uint32, 16) if first < 60_000 else (np.uint64, 32)
    seq = ids.astype(kind)
    rules, sizes = np.empty((0, 2), np.int64), np.ones(first, np.int64)
    while len(seq) > 1:
        a, b = seq[:-1], seq[1:]
        keys = a << kind(shift) | b
        usable = (a != end_id) & (b != end_id) & (a != b)
        chosen = _frequent_pairs(keys[usable], shift, len(sizes), (1 << shift) - len(sizes))
        if not len(chosen):
            break
        new = np.stack([chosen >> kind(shift), chosen & kind((1 << shift) - 1)], axis=1).astype(np.int64)
        left, right = np.zeros(len(sizes), bool), np.zeros(len(sizes), bool)
        left[new[:, 0]], right[new[:, 1]] = True, True
        at = np.flatnonzero(left[a] & right[b])
        rule = np.minimum(np.searchsorted(chosen, keys[at]), len(chosen) - 1)
        hit = chosen[rule] == keys[at]
        at, rule = at[hit], rule[hit]
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq[at] = len(sizes) + rule
        rules, sizes = np.concatenate([rules, new]), np.concatenate([sizes, sizes[new].sum(axis=1)])
        before, seq = len(seq), seq[keep]
        if before - len(seq) < LEAST_GAIN * before:
            break
    return seq, rules, sizes[first:]


def expand(symbols: np.ndarray, rules: np.ndarray, expansions: np.ndarray, first: int, start: int, stop: int) -> np.ndarray:
    """Token ids ``start`` to ``stop`` of a block."""
    sizes = np.concatenate([np.ones(first, np.int64), expansions])[symbols]
    ends = np.cumsum(sizes)
    lo, hi = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    offset = start - (int(ends[lo - 1]) if lo else 0)
    full: list[list[int]] = []
    for a, b in rules.tolist():
        full.append(([a] if a < first else full[a - first]) + ([b] if b < first else full[b - first]))
    table = np.fromiter(chain(range(first), chain.from_iterable(full)), np.uint32)
    begins = np.concatenate([np.arange(first), first + np.cumsum(expansions, dtype=np.int64) - expansions])
    some, sizes = begins[symbols[lo:hi]], sizes[lo:hi]
    ends = np.cumsum(sizes)
    ids = table[np.repeat(some - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
    return ids[offset : offset + stop - start]


def _pack(part: int, block: int, start: int, docs: list[int], ids: list[np.ndarray], end_id: int, first: int) -> dict:
    symbols, rules, sizes = compress(np.concatenate(ids), end_id, first)
    width = 2 if first + len(rules) <= 1 << 16 else 4
    lengths = list(map(len, ids))
    return {
        "part": part, "block": block, "start": start, "n_ids": sum(lengths), "doc_ids": docs, "lengths": lengths,
        "vocab": first, "width": width, "symbols": symbols.astype(f"<u{width}").tobytes(), "rules": rules.astype(f"<u{width}").tobytes(),
        "expansions": sizes.astype("<u4").tobytes(),
    }


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write the files in ascending id order.

    Null counts as the empty text. Rows that repeat an id are stored one after
    another.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    name, shared = tokenizer_digest(spec), spark.sparkContext.broadcast(spec)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = once_per_process(name, lambda: TextEncoder(shared.value))
        first = encoder.tokenizer.get_vocab_size()
        end = np.array([end_id], np.int32)
        schema = pa.schema(
            [("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64())]
            + [("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("vocab", pa.int32()), ("width", pa.int32())]
            + [(c, pa.binary()) for c in ("symbols", "rules", "expansions")]
        )
        held: list[np.ndarray] = []
        names: list[int] = []
        part = block = start = size = 0

        def flush() -> pa.RecordBatch:
            nonlocal held, names, block, start, size
            row = _pack(part, block, start, names, held, end_id, first)
            block, start, held, names, size = block + 1, start + size, [], [], 0
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            part, docs_in = batch.column(0)[0].as_py() if len(batch) else part, iter(batch.column(1).to_pylist())
            for texts in blocks(batch.column(2).to_pylist()):
                for ids in encoder.ids(texts):
                    held.append(np.concatenate([ids, end]))
                    names.append(next(docs_in))
                    size += len(held[-1])
                    if size >= BLOCK_IDS:
                        yield flush()
        if held:
            yield flush()

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text")).repartitionByRange("id")
    ordered = ordered.sortWithinPartitions("id").select(F.spark_partition_id().alias("part"), "id", "text")
    ordered.mapInArrow(pack, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, ids) of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit token ids. Only one total per part is
    gathered in one place.
    """
    ship_package(spark)
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                u = f"<u{row['width']}"
                symbols, rules = np.frombuffer(row["symbols"], u), np.frombuffer(row["rules"], u).reshape(-1, 2)
                sizes = np.frombuffer(row["expansions"], "<u4")
                ids = expand(symbols, rules, sizes, row["vocab"], 0, row["n_ids"]).astype("<u4", copy=False)
                ends = np.cumsum([0, *row["lengths"]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["before"] + row["start"] + ends[:-1], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                    ],
                    ["id", "start", "ids"],
                )

    return files.join(F.broadcast(offsets), "part").mapInArrow(unpack, "id bigint, start bigint, ids binary")
