"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from sceneflow.llm import lexical_search as L

DOCS = "doc_id bigint, text string, id string, terms string, n_terms int"
ITEMS = "item_id bigint, text string, query string"


def _terms(text):
    text = re.sub("[A-Z]", lambda c: c.group().lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text))


def _expected(docs, items, k):
    counts = [_terms(d[1]) for d in docs]
    lengths = [c.total() for c in counts]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for c in counts for t in c)
    rows = []
    for item, text in {i[:2] for i in items}:
        scored = []
        for (doc, *_), c, n in zip(docs, counts, lengths):
            m = 25 + 75 * n * n_docs // max(n_terms, 1)
            score = sum(
                often * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t, often in _terms(text).items()
                if c[t]
            )
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def _found(spark, docs, items, k=10):
    frames = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)
    return sorted((tuple(r) for r in L.search(*frames, k=k).collect()), key=str)


def _corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["Straße", "été", "ÉTÉ"]
    draw = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [(i, draw(rng.choice([1, 5, 40, 300])), "x", "y", 1) for i in range(150)]
    docs += [(200 + i, docs[3][1], None, None, None) for i in range(20)] + [docs[7]] * 3
    docs += [(None, docs[5][1], "", "", 0), (300, None, "", "", 0), (301, "", "", "", 0), (302, "-- ,;\n", "", "", 0), (303, "w1 " * 50_000, "", "", 0)]
    items = [(i, draw(rng.choice([2, 12, 30])), "q") for i in range(12)]
    odd = [(1, "another text w3"), (None, "w5 w9 W5"), (50, None), (51, ""), (52, "unheardof")]
    return docs, [*items, items[0], *((*i, "q") for i in odd)]


def test_search_equals_scoring_everything(spark):
    docs, items = _corpus()
    assert _found(spark, docs, items) == _expected(docs, items, 10)
    assert _found(spark, docs, items, k=1) == _expected(docs, items, 1)


def test_small_shards_and_blocks_of_queries_change_nothing(spark, monkeypatch):
    docs, items = _corpus()
    monkeypatch.setattr(L, "SHARD_ENTRIES", 100)
    monkeypatch.setattr(L, "SLICE", 7)
    monkeypatch.setattr(L, "QUERY_BYTES", 700)
    assert _found(spark, docs, items) == _expected(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    docs, items = _corpus()
    assert _found(spark, [], items) == [] and _found(spark, docs, []) == []
