"""Language identification by averaged subword embeddings.

A text is the mean of learned vectors of its hashed subwords (two to four bytes
within one word, word edges included); a linear softmax on that mean gives the
language. The model is trained by stochastic gradient descent on a bounded
sample of labelled rows and then scores whole texts inside Spark tasks.

A softmax is sure of itself on any input, also on languages that it never saw.
Such texts are told by their subwords, too many of which are new to the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sceneflow.session import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 16
DIM = 16
GRAMS = (2, 3, 4)
EPOCHS = 4
# Training rows, and the largest text in bytes that may be one of them: at most
# 128 MB of text reach the trainer. Prediction has no such limits.
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 32_768
# Share of held-back labelled texts that calibration may reject.
REJECTED_SHARE = 0.001
# A text is never rejected if its language is this many times likelier than by chance.
BARELY = 1.5
# A text is foreign if more of its subwords are new than this many times the share that
# hardly any held-back text reaches, or than that least share, by this many standard errors.
NEW_FACTOR, LEAST_NEW, NEW_ERRORS = 2.0, 0.02, 3.0
# Training texts that must hold a subword for it to be known; one may have a wrong label.
KNOWN_TEXTS = 2
# Bytes of text scored at once.
BLOCK = 1 << 18

# Letters of words keep their byte, everything else in ASCII separates words.
_LETTERS = np.zeros(256, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def subwords(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, position) of every subword of lower-cased UTF-8 text."""
    b = _LETTERS[np.frombuffer(b" " + text + b" ", np.uint8)]
    edge = b == 0
    found, at = [], []
    h = b.astype(np.uint32)
    inner = np.zeros(len(b), bool)  # a word edge strictly inside the gram
    for n in range(2, max(GRAMS) + 1):
        if len(b) < n:
            break
        h = h[: len(b) - n + 1] * np.uint32(16777619) ^ b[n - 1 :]
        if n > 2:
            inner = inner[: len(h)] | edge[n - 2 : n - 2 + len(h)]
        else:
            inner = inner[: len(h)] | (edge[: len(h)] & edge[1:])
        if n in GRAMS:
            keep = np.flatnonzero(~inner)
            mixed = (h[keep] + np.uint32(n)) * np.uint32(2654435761)
            found.append(mixed >> np.uint32(16))
            at.append(keep)
    return np.concatenate(found).astype(np.int64), np.concatenate(at)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` maps subword buckets straight to class scores (embedding times softmax layer).

    ``new`` marks the buckets of subwords that hardly any training text held, and
    ``new_share`` is how many of them a text in a known language may have.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float
    new: np.ndarray
    new_share: float = 1.0

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """Calibrated class probabilities per text; a text without letters gets zeros."""
        return self.read(texts)[0]

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probabilities, the number of subwords and the number of new ones of each text."""
        out, total, new = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts)), np.zeros(len(texts))
        block: list[bytes] = []
        first = size = 0
        for i, text in enumerate(texts):
            block.append((text or "").lower().encode("utf-8", "replace"))
            size += len(block[-1])
            if size >= BLOCK or i == len(texts) - 1:
                out[first : i + 1], total[first : i + 1], new[first : i + 1] = self._score(block)
                block, first, size = [], i + 1, 0
        out[[not has_letter(t) for t in texts]] = 0
        return out, total, new

    def is_foreign(self, total: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Whether so many subwords are new that the text is in none of the languages."""
        expected = self.new_share * total
        return new > expected + NEW_ERRORS * np.sqrt(expected)

    def _score(self, block: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        buckets, at = subwords(b" ".join(block))
        starts = np.cumsum([0, *(len(t) + 1 for t in block)])
        doc = np.searchsorted(starts, at, side="right") - 1
        doc = np.minimum(doc, len(block) - 1)
        n = np.bincount(doc, minlength=len(block))
        scores = np.zeros((len(block), len(self.languages)))
        for k in range(len(self.languages)):
            scores[:, k] = np.bincount(doc, self.weights[buckets, k], len(block))
        p = _softmax((scores / np.maximum(n, 1)[:, None] + self.bias) / self.temperature)
        return p, n, np.bincount(doc, self.new[buckets], len(block))


#: Knows no language, so every text is undetermined.
NO_MODEL = LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 0.0, np.ones(BUCKETS, bool))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True, initial=-np.inf))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], seed: int = 5) -> LanguageModel:
    """Train on four fifths of the texts; the rest sets temperature and rejection thresholds.

    Without any text the result is ``NO_MODEL``.
    """
    languages = tuple(sorted(set(labels)))
    if not languages:
        return NO_MODEL
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    y = np.searchsorted(languages, labels)
    held = order[: len(order) // 5]
    train = order[len(order) // 5 :]
    embed = rng.standard_normal((BUCKETS, DIM)) / DIM
    layer, bias = np.zeros((DIM, len(languages))), np.zeros(len(languages))
    grams = {}
    for i in train:
        buckets, n = np.unique(subwords(texts[i].lower().encode("utf-8", "replace"))[0], return_counts=True)
        grams[i] = buckets, n / max(1, n.sum())
    for epoch in range(EPOCHS):
        rate = 1.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(train):
            buckets, share = grams[i]
            mean = share @ embed[buckets]
            error = _softmax(mean @ layer + bias)
            error[y[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            # A rare subword moves by its share of the text, scaled to the text's size.
            embed[buckets] -= rate * np.sqrt(share)[:, None] * back
    held_by = np.zeros(BUCKETS, np.int64)
    for buckets, _ in grams.values():
        held_by[buckets] += 1
    new = held_by < KNOWN_TEXTS
    model = LanguageModel(languages, (embed @ layer).astype(np.float32), bias, 1.0, 0.0, new)
    if not len(held):
        return model
    p, total, unknown = model.read([texts[i] for i in held])
    logits = np.log(np.maximum(p, 1e-30))
    fits = []
    for t in np.geomspace(0.1, 10, 41):
        p = _softmax(logits / t)
        fits.append((-np.log(np.maximum(p[np.arange(len(held)), y[held]], 1e-30)).mean(), t))
    temperature = float(min(fits)[1])
    best = _softmax(logits / temperature).max(axis=1)
    threshold = float(np.quantile(best, REJECTED_SHARE))
    new_share = NEW_FACTOR * np.quantile(unknown / np.maximum(total, 1), 1 - REJECTED_SHARE)
    return LanguageModel(
        languages, model.weights, bias, temperature, min(threshold, BARELY / len(languages)), new, max(LEAST_NEW, float(new_share))
    )


def train_language_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Learn from ``rows`` labelled texts of at most SAMPLE_BYTES, drawn by a hash of the id.

    A table without labelled texts gives a model that knows no language.
    """
    usable = labelled.where(
        F.col(lang_col).isNotNull() & (F.octet_length(text_col) <= SAMPLE_BYTES) & F.col(text_col).rlike(r"\p{L}")
    )
    drawn = usable.select(F.xxhash64(id_col).alias("_h"), F.col(id_col).alias("_id")).orderBy("_h", "_id").limit(rows)
    sample = usable.join(F.broadcast(drawn.select("_id").distinct()), F.col(id_col) == F.col("_id"), "left_semi")
    got = sample.select(F.xxhash64(id_col, text_col).alias("h"), text_col, lang_col).collect()
    got.sort(key=lambda r: r[0])
    return fit([r[1] for r in got], [r[2] for r in got])


def language_column(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score, accepted) of a text, computed in Arrow batches.

    A null text or one without letters is ``und`` with score 0 and not
    accepted; other texts get the likeliest language and are accepted if its
    calibrated probability reaches the model's threshold and few enough of their
    subwords are new to the model. A model without languages finds every text ``und``.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        names = np.array([*m.languages, UNDETERMINED], object)
        for texts in batches:
            p, total, new = m.read([t if isinstance(t, str) else None for t in texts])
            score = p.max(axis=1, initial=0.0)
            best = p.argmax(axis=1) if m.languages else 0
            lang = names[np.where(score > 0, best, len(m.languages))]
            accepted = (score > 0) & (score >= m.threshold) & ~m.is_foreign(total, new)
            yield pd.DataFrame({"lang": lang, "score": score, "accepted": accepted})

    return predict(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, lang, score, accepted) for every document."""
    found = docs.select(id_col, language_column(docs, model, F.col(text_col)).alias("_found"))
    return found.select(id_col, "_found.lang", "_found.score", "_found.accepted")
