"""Token ids of many short pieces of text, each distinct piece encoded once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import regex

# Distinct pieces a process remembers before it forgets the rare ones, unless told otherwise.
MAX_PIECES = 500_000


# How tokenizers that drop white space split normalised text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Visible ASCII and Latin letters that normalisation only lower-cases.
PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u0148\u014a-\u017e]*").fullmatch

SPECIAL = re.compile(r"<\|\w+\|>").fullmatch


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = byte_letters()
_KEPT: dict[str, object] = {}


def once_per_process(name: str, make: Callable[[], object]):
    """``make()``, kept for later tasks of this Python worker until another name is asked for."""
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = make()
    return _KEPT[name]


class PieceIds(dict):
    """Token ids of texts that are cut into pieces; a distinct piece is encoded once.

    ``begins`` marks the bytes of UTF-8 text at which a piece may begin, given
    each byte and the one after it (a space after the last of a text). Cuts
    must not change the tokens. ``encode`` gives the ids of a list of pieces.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], list[Sequence[int]]],
        begins: Callable[[np.ndarray, np.ndarray], np.ndarray],
        most: int = MAX_PIECES,
    ):
        super().__init__()
        self.encode, self.begins, self.most = encode, begins, most
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self.new: list[bytes] = []
        self.flat = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)  # per piece, whether it was met in a second block

    def _forget_rare(self) -> None:
        """Keep only pieces that were met again, if they are few enough to make room."""
        keep, lengths = self.again, np.diff(self.starts)
        if 2 * np.count_nonzero(keep) > self.most:
            self._reset()
            return
        pieces = list(compress(self, keep))  # in the order of their rows
        self.clear()
        self.update(zip(pieces, range(len(pieces)), strict=True))
        self.flat = self.flat[np.repeat(keep, lengths)]
        self.starts = np.concatenate([[0], np.cumsum(lengths[keep])])
        self.again = np.zeros(len(pieces), bool)

    def __missing__(self, piece: bytes) -> int:
        self[piece] = row = len(self.starts) - 1 + len(self.new)
        self.new.append(piece)
        return row

    def _rows(self, pieces: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self._forget_rare()
        known = len(self)
        rows = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        self.again[rows[rows < known]] = True
        if self.new:
            encoded = self.encode(self.new)
            ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(encoded), np.int32, ends[-1])])
            self.again = np.append(self.again, np.zeros(len(self.new), bool))
            self.new = []
        return rows

    def _cut(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per piece where its ids start and how many there are; per text its first piece."""
        data = b"".join(texts)
        upto = np.cumsum([0, *map(len, texts)])
        if not data:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(upto), np.int64)
        b = np.frombuffer(data, np.uint8)
        after = np.append(b[1:], np.uint8(32))
        after[upto[1:][upto[1:] > 0] - 1] = 32
        begins = self.begins(b, after)
        begins[upto[upto < len(b)]] = True
        starts = np.flatnonzero(begins)
        offsets = np.append(starts, len(b)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        rows = self._rows(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        at = self.starts[rows]
        return at, self.starts[rows + 1] - at, np.searchsorted(starts, upto)

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each text."""
        starts, lengths, first = self._cut(texts)
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)]
        upto = np.concatenate([[0], ends])[first]
        return [ids[a:b] for a, b in zip(upto[:-1], upto[1:], strict=True)]

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """Number of tokens of each text."""
        _, lengths, first = self._cut(texts)
        return np.diff(np.concatenate([[0], np.cumsum(lengths)])[first])


def blocks(texts: list[bytes], most: int = 1 << 22) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``most`` bytes, which bounds the memory per call."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


class TextEncoder:
    """Token ids and counts of texts as a file of the tokenizers library gives them.

    If the tokenizer drops white space before merging, texts are cut there and
    each distinct piece is encoded once; otherwise whole texts are encoded.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = PieceIds(self._encode_pieces, after_white_space) if drops_white_space(spec) else None
        self.split = regex.compile(WORD_PATTERN).findall
        self.model = self.tokenizer.model

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [t.decode("utf-8", "replace") for t in texts]
        return [e.ids for e in self.tokenizer.encode_batch_fast(decoded, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Pieces of plain letters and signs go straight to the merges, word by word;
        Unicode normalisation and special tokens are left to the whole tokenizer."""
        encoded: list = [None] * len(pieces)
        others = []
        words: dict[bytes, list[int]] = {}
        for i, piece in enumerate(pieces):
            word = piece.strip()
            if word.isalpha():  # ASCII letters only
                word = word.lower()
                if word not in words:
                    words[word] = [t.id for t in self.model.tokenize(word.decode())]
                encoded[i] = words[word]
                continue
            text = word.decode("utf-8", "replace")
            if not PLAIN(text) or "<|" in text:
                others.append(i)
                continue
            letters = [w.encode() for w in self.split(text.lower())]
            for w in letters:
                if w not in words:
                    words[w] = [t.id for t in self.model.tokenize(w.decode("latin-1").translate(BYTE_LETTERS))]
            encoded[i] = [t for w in letters for t in words[w]]
        for i, ids in zip(others, self._encode([pieces[i] for i in others]), strict=True):
            encoded[i] = ids
        return encoded

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        if self.known is None:
            return [np.array(ids, np.int32) for ids in self._encode(texts)]
        return self.known.ids(list(map(lower_where_safe, texts)))

    def counts(self, texts: list[bytes]) -> np.ndarray:
        if self.known is None:
            return np.fromiter(map(len, self._encode(texts)), np.int64, len(texts))
        return self.known.counts(list(map(lower_where_safe, texts)))


def drops_white_space(spec: str) -> bool:
    """Whether white space only separates words, so that texts may be cut there."""
    parsed = json.loads(spec)
    pre = parsed["pre_tokenizer"] or {}
    first = (pre.get("pretokenizers") or [pre])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    splits = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    special = any(t["lstrip"] or t["rstrip"] or not SPECIAL(t["content"]) for t in parsed["added_tokens"])
    normal = [(n["type"], n.get("pattern")) for n in (parsed["normalizer"] or {}).get("normalizers", [])]
    known = normal == [("NFC", None), ("Replace", {"Regex": r"\s+"}), ("Lowercase", None)]
    return bool(known and splits and pattern == WORD_PATTERN and not special)


# Signs that end a word of letters. Apostrophes may join it, and a bar may stand in
# the name of a special token.
_SIGN = np.zeros(256, bool)
_SIGN[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in "'|"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True


def signs_after_letters(byte: np.ndarray) -> np.ndarray:
    """Marks each byte but the first that is a sign right after an ASCII letter."""
    return _SIGN[byte[1:]] & _LETTER[byte[:-1]]


def after_white_space(byte: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Pieces begin after a space or line end, and at signs that follow letters."""
    begins = np.ones(len(byte), bool)
    begins[1:] = (byte[:-1] == 32) | (byte[:-1] == 10) | signs_after_letters(byte)
    return begins


def lower_where_safe(text: bytes) -> bytes:
    """Lower-case A-Z for a tokenizer that ignores case, so that fewer pieces differ.

    Left alone are texts in which this could make a special token, or a letter
    that combines with the accent after it only in lower case.
    """
    return text if b"<|" in text or b"\xcc" in text or b"\xcd" in text else text.lower()
