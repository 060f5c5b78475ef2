import random
import re

from sceneflow.llm.decontamination import benchmark_overlap, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_brute_force(text, items):
    """Hit words and found items, comparing every run of words."""
    words, hit, found = WORD.findall((text or "").lower()), set(), set()
    for item, passage in items:
        w = WORD.findall((passage or "").lower())
        n = min(13, len(w))
        runs = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in runs:
                hit.update(range(i, i + n))
                if item is not None:
                    found.add(item)
    return len(words), len(hit), sorted(found)


def test_overlap_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)] + ["été", "the"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, text(rng.choice([14, 20, 40]))) for i in range(12)]
    items += [(20, text(13)), (21, "w1 w2, w3"), (22, "Zebra"), (23, ""), (24, None), (None, text(15)), (3, items[3][1])]
    docs = [(0, None), (1, ""), (2, "?!"), (3, "zebra"), (4, "W1-w2 w3 " * 40)]
    for d in range(5, 60):
        parts = [text(rng.randrange(0, 50))]
        for _ in range(rng.randrange(0, 3)):
            passage = WORD.findall((rng.choice(items)[1] or "").lower())
            cut = rng.randrange(0, len(passage) + 1)
            parts += [" ".join(passage[cut:] if rng.random() < 0.5 else passage).upper().replace("É", "é"), text(5)]
        docs.append((d, "; ".join(parts)))
    docs.append((60, " ".join(w for _, w in docs if w) * 20))
    frame = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in benchmark_overlap(frame, bench).collect()}
    assert len(got) == len(docs)
    for d, t in docs:
        r = got[d]
        assert (r["n_words"], r["n_hit"], sorted(r["items"])) == by_brute_force(t, items), d
    assert sum(bool(r["hits"]) for r in got.values()) > 10


def test_empty_tables_and_threshold(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlap(docs, bench).collect()] == [(1, 3, 0, [], [])]
    assert benchmark_overlap(docs.where("false"), bench).count() == 0
    rows = spark.createDataFrame([(0, 0), (1, 20), (1, 21)], "h long, w long")
    assert [r[0] for r in rows.select(is_contaminated(rows.h, rows.w)).collect()] == [False, True, False]
