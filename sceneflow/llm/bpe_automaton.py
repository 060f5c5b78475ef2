"""Byte-level BPE as a deterministic automaton over token sequences.

The automaton accepts exactly the token sequences that BPE produces. It starts
with one state that allows every byte after every byte. Each merge (u, v) then
adds one gadget: the new token uv may come wherever u may, leads to where v
leads, and v may no longer follow u. States and arcs that stay alike are shared.

Every prefix of a word has exactly one accepted sequence, so a word is encoded
left to right by looking up, for each position, the one token that ends there
and may follow the token before it: linear time, whatever the word's length.
Decoding emits the arc labels, the bytes of each token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sceneflow.llm.pieces import PieceIds, blocks, byte_letters, signs_after_letters
from sceneflow.session import ship_package

# Rows and bytes of text that are encoded at once, and pieces that are remembered. They
# keep a worker small, since the automaton's tables take memory too.
SLICE, BLOCK, PIECES = 1000, 1 << 20, 250_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# How byte-level BPE splits text into words before merging.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


@dataclass(frozen=True)
class Automaton:
    """``state[t]`` after token t, ``arc[t]`` the class of t as next token,
    ``allowed[state, arc]`` as packed bits, ``labels[t]`` the bytes of t."""

    labels: list[bytes]
    state: np.ndarray
    arc: np.ndarray
    allowed: np.ndarray
    special: dict[str, int]


def compile_merges(vocab: dict[str, int], merges: list[tuple[str, str]], special: dict[str, int]) -> Automaton:
    """Build the automaton merge by merge."""
    letters = {letter: b for b, letter in byte_letters().items()}
    n = max([*vocab.values(), *special.values()]) + 1
    state, arc = np.full(n, -1, np.int32), np.full(n, -1, np.int32)
    size = 1 + len({a for a, _ in merges}) + len(merges) // 8
    width = 1 + len({b for _, b in merges}) + len(merges) // 8
    allowed = np.zeros((size, (width + 7) // 8), np.uint8)
    allowed[0, 0] = 1
    for letter in letters:
        state[vocab[letter]] = arc[vocab[letter]] = 0
    states, arcs = 1, 1
    in_state, in_arc = {0: 256}, {0: 256}

    def own_state(t: int) -> int:
        """A state that only token ``t`` leads to, copied if others share it."""
        nonlocal states, allowed
        s = int(state[t])
        if in_state[s] > 1:
            if states == len(allowed):
                allowed = np.concatenate([allowed, np.zeros_like(allowed[: len(allowed) // 4 + 1])])
            in_state[s] -= 1
            allowed[states] = allowed[s]
            state[t], in_state[states] = states, 1
            states += 1
        return int(state[t])

    def own_arc(t: int) -> int:
        nonlocal arcs, allowed
        a = int(arc[t])
        if in_arc[a] > 1:
            if arcs == 8 * allowed.shape[1]:
                allowed = np.concatenate([allowed, np.zeros_like(allowed[:, : allowed.shape[1] // 4 + 1])], axis=1)
            in_arc[a] -= 1
            allowed[:states, arcs >> 3] |= ((allowed[:states, a >> 3] >> (a & 7)) & 1) << (arcs & 7)
            arc[t], in_arc[arcs] = arcs, 1
            arcs += 1
        return int(arc[t])

    for left, right in merges:
        u, v, w = vocab[left], vocab[right], vocab[left + right]
        if state[w] >= 0:
            raise ValueError(f"two merges make {left + right!r}")
        state[w], arc[w] = state[v], arc[u]
        in_state[int(state[v])] += 1
        in_arc[int(arc[u])] += 1
        s = own_state(u)
        # uu u is merged from the left, so neither u nor uu may follow u.
        for t in (v, w) if u == v else (v,):
            a = own_arc(t)
            allowed[s, a >> 3] &= 255 ^ (1 << (a & 7))
    labels = [b""] * n
    for token, t in vocab.items():
        if token not in special:
            labels[t] = bytes(letters[c] for c in token)
    for token, t in special.items():
        labels[t] = token.encode()
    return Automaton(labels, state, arc, np.ascontiguousarray(allowed[:states, : (arcs + 7) // 8]), special)


def load_automaton(path: str) -> Automaton:
    """Compile a byte-level BPE file of the tokenizers library."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, pre = spec["model"], spec["pre_tokenizer"]
    if model["type"] != "BPE" or spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"]:
        raise ValueError(f"{path} is not plain byte-level BPE")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return compile_merges(model["vocab"], merges, {t["content"]: t["id"] for t in spec["added_tokens"]})


class Encoder:
    """Encodes texts with an automaton; one per task."""

    def __init__(self, automaton: Automaton):
        rows = [r.tobytes() for r in automaton.allowed]
        # Per token: what may follow it, and where others look up whether it may follow them.
        self.follows = [rows[s] if s >= 0 else b"" for s in automaton.state.tolist()]
        self.byte, self.bit = (automaton.arc >> 3).tolist(), (1 << (automaton.arc & 7)).tolist()
        self.special, self.labels = automaton.special, automaton.labels
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Tokens by their bytes from the last to the first; -1 holds the token.
        self.ending: dict = {}
        for t, label in enumerate(automaton.labels):
            if automaton.state[t] >= 0:
                node = self.ending
                for b in reversed(label):
                    node = node.setdefault(b, {})
                node[-1] = t
        self.known = PieceIds(self._encode_pieces, word_begins, PIECES)

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Token ids of pre-split words.

        For each prefix of a word the last token of its one accepted sequence is
        noted. In sorted order a word shares these notes with the one before it
        as far as their bytes agree.
        """
        ending, byte, bit, follows = self.ending, self.byte, self.bit, self.follows
        encoded: dict[str, list[int]] = {}
        before, last, start = b"", [-1], [0]
        for word in sorted(words):
            if word in self.special:
                encoded[word] = [self.special[word]]
                continue
            data = word.encode("utf-8", "replace")
            same = 0
            for x, y in zip(before, data, strict=False):
                if x != y:
                    break
                same += 1
            del last[same + 1 :], start[same + 1 :]
            for end in range(same, len(data)):
                node, i = ending, end
                while True:
                    node = node[data[i]]
                    t = node.get(-1)
                    if t is not None and (i == 0 or follows[last[i]][byte[t]] & bit[t]):
                        break
                    i -= 1
                last.append(t)
                start.append(i)
            ids, n = [], len(data)
            while n:
                ids.append(last[n])
                n = start[n]
            encoded[word] = ids[::-1]
            before = data
        return encoded

    def pieces(self, text: str) -> list[str]:
        """Words of a text; special tokens in it are words of their own."""
        if self.split and self.split.search(text):
            parts = self.split.split(text)
            return [w for p in parts if p for w in ([p] if p in self.special else WORDS.findall(p))]
        return WORDS.findall(text)

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        split = [self.pieces(piece.decode("utf-8", "replace")) for piece in pieces]
        known = self.encode_words(list(set(chain.from_iterable(split))))
        return [known[words[0]] if len(words) == 1 else [t for w in words for t in known[w]] for words in split]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of UTF-8 texts."""
        return self.known.ids(texts)


# Bytes that surely begin a character other than white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False  # lead bytes that some Unicode spaces have


def word_begins(byte: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Where words surely begin: at a space before a visible character, whose word it
    joins, at a sign after a letter, and before and after a single line end between
    visible characters."""
    begins = (byte == 32) & _VISIBLE[after]
    begins[1:] |= signs_after_letters(byte)
    single = (byte[1:] == 10) & (byte[:-1] > 32) & (byte[:-1] < 127) & _VISIBLE[after[1:]]
    begins[1:] |= single
    begins[2:] |= single[:-1]
    return begins


def decode_ids(ids: np.ndarray, automaton: Automaton | Encoder) -> bytes:
    """Text of token ids, special tokens included; unknown ids raise."""
    return b"".join(map(automaton.labels.__getitem__, ids.tolist()))


def encode_documents(
    docs: DataFrame,
    automaton: Automaton,
    id_col: str = "doc_id",
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """(id, ids) with the token ids of every whole text; null and empty texts have none.

    With ``decode`` there is a column ``decoded``, the text that the ids give back.
    """
    ship_package(docs.sparkSession)
    # The encoder stays with the broadcast value, for all tasks of a worker that use it. A
    # worker drops both at its first task of other work.
    shared = docs.sparkSession.sparkContext.broadcast({"automaton": automaton})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = shared.value
        if "encoder" not in kept:
            kept["encoder"] = Encoder(kept["automaton"])
            del kept["automaton"]  # the encoder has its own tables
        encoder = kept["encoder"]
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, len(whole), SLICE)):
            done = 0
            for block in blocks([t or b"" for t in batch.column(1).to_pylist()], BLOCK):
                ids = encoder.encode(block)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))
                columns = {"id": batch.column(0).slice(done, len(block)), "ids": lists}
                if decode:
                    texts = [decode_ids(i, encoder).decode("utf-8", "replace") for i in ids]
                    columns["decoded"] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_pydict(columns)
                done += len(block)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, ids array<int>" + ", decoded string" * decode
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, automaton: Automaton, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, text) of stored token ids; null ids give a null text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(automaton)

    @pandas_udf("string")
    def text(batch: pd.Series) -> pd.Series:
        return batch.map(lambda ids: None if ids is None else decode_ids(ids, shared.value).decode("utf-8", "replace"))

    return encoded.select(id_col, text(F.col(ids_col)).alias("text"))
