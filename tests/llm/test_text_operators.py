"""Text operators on small made-up rows, against plain Python and the tokenizers library."""

import collections
import os
import random
import re
from re import _constants, _parser

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sceneflow.llm import bpe_automaton, language_id, license_scan, text, token_files
from sceneflow.llm.components import connected_components
from sceneflow.llm.embedding_duplicates import near_vectors
from sceneflow.llm.line_dedup import remove_repeated_lines
from sceneflow.llm.near_duplicates import near_duplicates
from sceneflow.llm.sharding import assign_slots, shard_documents
from sceneflow.llm.token_counts import count_tokens, read_cache

SCHEMA = "doc_id long, text string, source string, shard int, ids int"
ODD = [None, "", "   ", "?!", "one", "<|endoftext|> a<|endoftext|>", "É́ J̌ 日本語   x\n\n y", "ab" * 3000, "it's  ALL 12\t3\n"]


def frame(spark, texts, sources=None):
    rows = [(i, t, (sources or {}).get(i, "s"), 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def roots(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(500, n) for n in range(501, 540)] + [(3, 3)]
    pairs += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = roots(pairs, {n for p in pairs for n in p})
    assert all(got.get(n, n) == root for n, root in expected.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(900)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [None, "", "a b", "A  b\n", "a b"]
    for _ in range(120):  # one large group of near copies
        copy = base[:]
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(copy))
    chain = [rng.choice(words) for _ in range(90)]
    for _ in range(25):  # each close to the one before, the ends far apart
        chain = chain[:]
        chain[rng.randrange(90)] = rng.choice(words)
        texts.append(" ".join(chain))
    texts += [" ".join(rng.choice(words) for _ in range(40)) for _ in range(30)]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    pairs = [
        (i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts)).collect()}
    expected = roots(pairs, range(len(texts)))
    assert got == {i: (len(sets[i]), expected[i]) for i in range(len(texts))}


def test_shards_are_stable_and_slots_gapless(spark):
    docs = frame(spark, ["x"] * 3000)
    rows = shard_documents(docs, [1, 1, 2, 0]).collect()
    sizes = collections.Counter(r.shard for r in rows)
    assert 3 not in sizes and abs(sizes[2] - 1500) < 150
    assert all(r.grown_shard in (r.shard, 4) for r in rows)
    slots = collections.defaultdict(list)
    for r in assign_slots(shard_documents(docs, [1, 1]).select("doc_id", "shard"), "shard", "doc_id", ranges=16).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    with pytest.raises(ValueError):
        shard_documents(docs, [0.0])


def test_repeated_lines_stay_only_in_the_first_document(spark):
    texts = [f"own {i}\nshared \n\nrare {i % 8}" for i in range(40)] + [None, "", "shared", "shared\nshared\nlast"]
    sources = {i: f"site{i % 8}" for i in range(len(texts))}
    got = {r.doc_id: (r.text, r.n_removed, r.shard) for r in remove_repeated_lines(frame(spark, texts, sources)).collect()}
    assert got[0] == (texts[0], 0, 7) and got[5] == ("own 5\n\nrare 5", 1, 7)
    assert [got[i][:2] for i in range(40, 44)] == [(None, 0), ("", 0), ("", 1), ("last", 2)]
    assert remove_repeated_lines(frame(spark, texts).where("false")).count() == 0


def test_bpe_round_trip_equals_the_library(spark, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library, automaton = Tokenizer.from_file(path), bpe_automaton.load_automaton(path)
    rng = random.Random(3)
    texts = ODD + ["".join(chr(rng.choice([rng.randrange(1, 0x2FF), 97, 98, 32, 10])) for _ in range(80)) for _ in range(300)]
    encoded = bpe_automaton.encode_documents(frame(spark, texts), automaton)
    decoded = {r.doc_id: r.text for r in bpe_automaton.decode_documents(encoded, automaton).collect()}
    for r in encoded.collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert decoded[r.doc_id] == (texts[r.doc_id] or "")


def test_token_counts_and_cache(spark, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    path, cache = os.path.join(tokenizer_dir, "word_bpe_49k.json"), f"file:{tmp_path}/cache"
    library = Tokenizer.from_file(path)
    texts = [*ODD, "the same text", "the  same\ntext"]
    for _ in range(2):  # the second run finds every count in the cache
        got = {r.doc_id: r.n_tokens for r in count_tokens(frame(spark, texts), path, cache).collect()}
        assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
        assert read_cache(spark, cache).count() == len(texts) - 2  # null and empty, and the last two, are one content each


def test_token_files_give_back_every_id(spark, tokenizer_dir, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, texts, start = Tokenizer.from_file(path), ODD * 30, 0
    token_files.write_token_files(frame(spark, texts), f"file:{tmp_path}/ids", path, 2)
    for r in token_files.read_token_files(spark, f"file:{tmp_path}/ids").orderBy("id").collect():
        ids = [*library.encode(texts[r.id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_grammar_reads_any_range():
    rng = np.random.default_rng(4)
    ids = np.append(np.tile(rng.integers(3, 30, 50), 60), rng.integers(3, 30, 500))
    ids[::97] = 2
    for first in (40, 70_000):
        symbols, rules, sizes = token_files.compress(ids, 2, first)
        assert len(symbols) < len(ids) / 2
        for a, b in [(0, len(ids)), (0, 0), (5, 6), (700, 1900), (len(ids) - 1, len(ids))]:
            assert token_files.expand(symbols, rules, sizes, first, a, b).tolist() == ids[a:b].tolist()


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((150, 64))
    near = x[:60] + 0.1 * np.linalg.norm(x[:60], axis=1, keepdims=True) * rng.standard_normal((60, 64)) / 8
    vectors = [v.tolist() for v in np.concatenate([x, near, x[:5], np.repeat(x[:1], 20, axis=0)])]
    vectors += [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64]
    labels = [i % 60 % 2 if i < 210 else 0 for i in range(len(vectors) - 1)] + [None]
    rows = [(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = np.array(vectors[:-5])
    good /= np.linalg.norm(good, axis=1, keepdims=True)
    cosine = good @ good.T
    pairs = [(i, j) for i in range(len(good)) for j in range(i) if labels[i] == labels[j] and cosine[i, j] >= 0.98]
    links = collections.Counter(n for p in pairs for n in p)
    assert len(pairs) > 200
    assert got == {i: (links[i], root) for i, root in roots(pairs, range(len(vectors))).items()}


def test_language_model_tells_languages_apart_and_rejects_texts_without_letters(spark):
    rng = random.Random(6)
    parts = {"aa": ["tion", "ing", "the", "er"], "bb": ["oi", "eau", "é", "que"], "cc": ["ß", "sch", "ung", "ei"]}
    rows = [
        (" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(30)), lang)
        for lang, syllables in parts.items()
        for _ in range(80)
    ]
    rng.shuffle(rows)
    model = language_id.fit([t for t, _ in rows[:180]], [k for _, k in rows[:180]])
    docs = frame(spark, [t for t, _ in rows[180:]] + [None, "", "12 ?!"])
    got = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    right = sum(got[i].lang == k for i, (_, k) in enumerate(rows[180:]))
    assert right >= 0.95 * 60
    assert all((got[i].lang, got[i].score, got[i].accepted) == ("und", 0.0, False) for i in (60, 61, 62))
    foreign = ["".join(random.Random(i).choices("bcdfghjklmnpqrstvwxz     ", k=200)) for i in range(40)]  # made-up noise
    foreign += ["Η γρήγορη αλεπού πηδάει πάνω από το σκυλί και φεύγει", "Быстрая лиса прыгает через собаку и убегает в лес"]
    assert not any(r.accepted for r in language_id.identify_languages(frame(spark, foreign), model).collect())
    assert sum(got[i].accepted for i in range(60)) >= 59


def test_without_labelled_texts_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    got = [tuple(r) for r in language_id.identify_languages(docs, model).collect()]
    assert got == [(1, "und", 0.0, False), (2, "und", 0.0, False)]
    assert language_id.identify_languages(docs.where("false"), model).count() == 0


def test_licences_keep_the_most_telling_detection(spark):
    ruleset = license_scan.rules()
    assert len(ruleset) > 300 and all(re.search(b"|".join(license_scan.SIGNS), b" " + r.pattern.pattern + b" ") for r in ruleset)
    texts = ["Licensed under the Apache License, Version 2.0.", "GNU Lesser General Public License v2.1", "mit licenses", None, ""]
    got = {r.doc_id: r for r in license_scan.scan_licenses(frame(spark, texts)).collect()}
    assert [[d.label for d in got[i].detections] for i in range(5)] == [["apache-2.0"], ["lgpl-2.1"], [], [], []]
    assert [[(p.label, p.word) for p in got[i].phrases] for i in range(3)] == [[("apache", 3)], [("gpl", 2)], []]
    assert got[0].n_words == 8


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0"),
        ("Licensed under Apache 2.0", "apache-2.0"),
        ("Licensed under MPL 2.0", "mpl-2.0"),
        ("Released under MIT.", "mit"),
        ("Available under the terms of the BSD-3-Clause", "bsd-3-clause"),
        ("Licensed under Creative Commons Attribution 4.0 International", "cc-by-4.0"),
        ("Licensed under Ruby", "ruby"),
        ("available under Ruby 1.9", None),
        ("published by MIT Press", None),
    ],
)
def test_licence_notices_may_give_the_identifier(text, label):
    _, _, found = license_scan.scan_text(text.encode(), license_scan.rules())
    assert [(d["label"], d["first_word"], d["certainty"]) for d in found] == ([(label, 0, 0.95)] if label else [])


def spellings(parsed):
    """One text per combination of a pattern's alternatives, with and without its optional parts."""
    texts = [""]
    for kind, value in parsed:
        if kind is _constants.LITERAL:
            parts = [chr(value)]
        elif kind is _constants.IN:
            parts = [chr(x if what is _constants.LITERAL else x[0]) for what, x in value]
        elif kind is _constants.SUBPATTERN:
            parts = spellings(value[3])
        elif kind is _constants.BRANCH:
            parts = [t for branch in value[1] for t in spellings(branch)]
        elif kind is _constants.MAX_REPEAT:
            parts = [""] * (value[0] == 0) + spellings(value[2])
        else:
            assert kind in (_constants.ASSERT, _constants.ASSERT_NOT)
            parts = [""]
        texts = [t + p for t in texts for p in parts]
    return texts


def test_no_licence_rule_is_skipped_on_a_text_that_it_matches():
    ruleset = license_scan.rules()
    for rule in ruleset:
        texts = spellings(_parser.parse(rule.pattern.pattern.decode()))
        for line in (f" {t} ".encode() for t in texts):
            assert any(k in line for k in rule.keywords), (rule.label, line)
            assert any(s in line for s in license_scan.SIGNS), (rule.label, line)
        assert license_scan.scan_text(texts[0].encode(), ruleset)[2], texts[0]


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("Open Font License", "ofl-1.1"),
        ("SPDX-License-Identifier: MS-PL", "ms-pl"),
        ("SPDX-License-Identifier: MS-RL", "ms-rl"),
        ("Do What The Fuck You Want To Public License", "wtfpl"),
        ("WTFPL", "wtfpl"),
        ("Licensed under CC BY-NC 2.5", "cc"),
    ],
)
def test_licences_are_found_by_any_of_their_names(text, label):
    assert [d["label"] for d in license_scan.scan_text(text.encode(), license_scan.rules())[2]] == [label]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(60)) for k in "abc")
    rows = [(7, a), (7, a), (7, a), (4, a + " end"), (9, b), (9, b), (9, c), (None, c), (None, "no id"), (None, "nor here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(4, a + " end"), (9, b), (9, c), (None, "no id"), (None, "nor here")], key=str)


def test_texts_of_rows_without_an_id_are_counted(spark, tokenizer_dir, tmp_path):
    docs = spark.createDataFrame([(1, "one text"), (None, "one text"), (None, "another text here")], "doc_id long, text string")
    counted = count_tokens(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"), f"file:{tmp_path}/cache")
    got = {(r.doc_id, r.n_bytes): r.n_tokens for r in counted.collect()}
    assert got.keys() == {(1, 8), (None, 8), (None, 17)} and got[None, 17] > 0


def test_short_texts_at_the_threshold_are_linked(spark):
    texts = []
    for i in range(4000):  # 4 and 5 shingles, 4 of them shared
        words = [f"{i}-{k}" for k in range(8)]
        texts += [" ".join(words[:7]), " ".join(words)]
    found = near_duplicates(frame(spark, texts), percent=80, shingle=4)
    assert found.where("component_id != doc_id - doc_id % 2").count() == 0


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    rows = [(i, f"shared\nown {i}", f"site{i}") for i in range(6)]
    rows += [(9, "only here A\nshared", "a"), (9, "shared\nonly here B", "b"), (None, "no id\nshared", "c"), (None, "shared", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("id", F.lit("x"))
    got = remove_repeated_lines(docs).collect()
    assert {r.text for r in got if r.doc_id == 9} == {"only here A", "only here B"}
    assert sorted(r.text for r in got if r.doc_id is None) == ["", "no id"]
    assert [r.text for r in got if r.doc_id == 0] == ["shared\nown 0"] and {r.id for r in got} == {"x"}


def test_links_within_a_large_group_of_loose_copies(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    copies = []
    for i in range(160):  # most are too far from the text they were made from to be linked with it
        copy = list(copies[rng.randrange(len(copies))] if copies and i % 3 == 0 else base)
        for _ in range(rng.randrange(3, 12) if i % 3 else 1):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(400)}"
        copies.append(copy + ["end"] * (i % 2))
    sets = [{tuple(c[i : i + 4]) for i in range(len(c) - 3)} for c in copies]
    linked = [(i, j) for i in range(160) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    found = near_duplicates(frame(spark, [" ".join(c) for c in copies]), percent=80, shingle=4).collect()
    expected = roots(linked, range(160))
    assert 20 < len(set(expected.values())) < 140
    assert {r.doc_id: r.component_id for r in found} == expected


def test_vectors_that_share_an_id_are_counted_apart(spark):
    a, b = [1.0, 0.0, 0.0, 0.0, 0.0], [0.0, 1.0, 0.0, 0.0, 0.0]
    near = [1.0, 0.01, 0.0, 0.0, 0.0]
    rows = [(5, a, 1), (5, b, 1), (3, near, 1), (9, b, 1), (None, b, 1), (7, a, None)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    got = sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=str)
    assert got == sorted([(5, 1, 3), (5, 2, 5), (3, 1, 3), (9, 2, 5), (None, 2, 5), (7, 0, 7)], key=str)


def test_frequent_keys_join_like_all_others(spark, monkeypatch):
    monkeypatch.setattr(text, "FREQUENT_KEYS", 2)
    keys = ["a"] * 40 + ["b"] * 9 + ["c"] * 9 + ["d", "e", "e", None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    per_key = spark.createDataFrame([(k, k.upper()) for k in "abcdx"], "key string, value string")
    joined = text.join_per_key(rows, per_key, ["key"], rows.groupBy("key").agg(F.count("*").alias("n")))
    expected = [(i, k.upper()) for i, k in enumerate(keys) if k and k in "abcd"]
    assert sorted((r.id, r.value) for r in joined.collect()) == expected
