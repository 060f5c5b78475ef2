"""Every stage of the corpus pipeline on made-up rows without ids, with repeated ids, and on no rows."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_dir):
    path = f"file:{tmp_path_factory.mktemp('corpus')}"
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def text(rng, words):
    return " ".join("".join(rng.choices(["the", "ing", "er", "tion", "and", "ou"], k=2)) for _ in range(words))


def rows(spark, texts):
    """(id, text) as documents of one language from as many sources."""
    return spark.createDataFrame([(i, t, "en", f"site{n}", None) for n, (i, t) in enumerate(texts)], COLUMNS)


def kept(stage, spark, docs, folder):
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert result.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)


def test_texts_in_no_known_language_go(spark, folder):
    rng = random.Random(1)
    known = [(i % 40 if i % 5 else None, text(rng, 40)) for i in range(300)]
    got = kept("language identification", spark, rows(spark, [*known, (3, None), (4, "12 ?!"), (5, "Быстрая лиса прыгает через собаку")]), folder)
    assert got == sorted(known, key=str)


def test_repeated_lines_go_from_texts_that_share_an_id(spark, folder):
    docs = [(i, f"menu\nown {i}") for i in range(5)] + [(7, "menu\none"), (7, "two\nmenu"), (None, "menu\nno id"), (8, "menu"), (9, "")]
    got = kept("line deduplication", spark, rows(spark, docs), folder)
    expected = [(0, "menu\nown 0"), *((i, f"own {i}") for i in range(1, 5)), (7, "one"), (7, "two"), (None, "no id"), (9, "")]
    assert got == sorted(expected, key=str)


def test_contaminated_texts_go_and_others_with_their_id_stay(spark, folder):
    bad = "before " + " ".join(f"Question{i}" for i in range(20)) + " after"
    docs = [(1, bad), (1, "clean text"), (None, bad), (None, "clean too"), (2, None)]
    got = kept("benchmark decontamination", spark, rows(spark, docs), folder)
    assert got == sorted([(1, "clean text"), (None, "clean too"), (2, None)], key=str)


def test_no_documents_give_no_token_ids(spark, folder):
    nothing = rows(spark, [(1, "x")]).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
