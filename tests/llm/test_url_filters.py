"""URL filters against plain Python, on URLs made up for the test."""

from itertools import combinations

from sceneflow.llm import url_filters as U

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("a.b.org", "/x", "allow"),
    ("a.b.org", "/x", "block"),
]
PAGES = "page_id bigint, url string, row string, host int, token string"


def _judged(spark, urls, **options):
    pages = spark.createDataFrame([(i, u, "r", 0, None) for i, u in enumerate(urls)], PAGES)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return {r["page_id"]: r for r in U.judge_urls(pages, rules, **options).collect()}


def test_longest_host_rule_decides(spark):
    cases = [
        ("https://Blog.EXAMPLE.com/en/1?a=/es/", "blog.example.com", "/en/1", "example.com/en/", "block"),
        ("http://www.example.com/en/#x", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://com/", "com", "/", "com/", "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?q=://net/es/", "example.com", "", None, "allow"),
        ("x://a.net/es/b://c", "a.net", "/es/b://c", "net/es/", "block"),
        ("http://q.a.b.org/xyz\nz", "q.a.b.org", "/xyz\nz", "a.b.org/x", "block"),
        ("http://a.com:80/", "a.com:80", "/", None, "allow"),
        ("no scheme.com/", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://" + "a." * 20_000 + "com/" + "b/" * 20_000, "a." * 20_000 + "com", "/" + "b/" * 20_000, "com/", "allow"),
    ]
    got = _judged(spark, [c[0] for c in cases], min_support=0.9)
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for _, r in sorted(got.items())] == [c[1:] for c in cases]


def _rules_by_hand(rows, min_support, min_confidence):
    found = {}
    for part in {c for tokens, _ in rows for n in range(1, len(tokens) + 1) for c in combinations(sorted(tokens), n)}:
        with_part = [v for tokens, v in rows if set(part) <= set(tokens)]
        for verdict in set(with_part):
            n = with_part.count(verdict)
            if n / len(rows) >= min_support and n / len(with_part) >= min_confidence:
                found[part, verdict] = n / len(with_part)
    return {
        (part, verdict): surely
        for (part, verdict), surely in found.items()
        if not any(v == verdict and set(p) < set(part) and s >= surely for (p, v), s in found.items())
    }


def test_mined_rules_equal_counting_every_combination(spark):
    rows = [(["a", "b"], "block")] * 6 + [(["a", "c"], "allow")] * 5 + [(["b", "c"], "allow")] * 3 + [(["a", "b", "c"], "block")] * 2 + [(["d"], "block")]
    mined = U.mine_token_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.1, 0.6).collect()
    got = {(tuple(r["tokens"]), r["verdict"]): round(r["confidence"], 9) for r in mined}
    assert got == {k: round(v, 9) for k, v in _rules_by_hand(rows, 0.1, 0.6).items()}


def test_urls_without_host_rule_follow_their_tokens(spark):
    urls = ["http://x.net/es/pills/%d" % i for i in range(20)] + ["http://y.com/news/%d" % i for i in range(20)]
    new = ["http://z.org/pills/77", "http://z.org/news/5", "http://z.org/other"]
    got = _judged(spark, urls + new)
    assert [got[40 + i]["verdict"] for i in range(3)] == ["block", "allow", "allow"]
    assert "path:pills" in got[40]["token_rule"] and got[42]["token_rule"] is None


def test_empty_table_and_repeated_rows(spark):
    assert _judged(spark, []) == {}
    pages = spark.createDataFrame([(1, "http://a.com/")] * 3 + [(1, "http://a.net/es/"), (None, None)], "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = sorted((str(r["page_id"]), r["verdict"]) for r in U.judge_urls(pages, rules).collect())
    assert got == [("1", "allow")] * 3 + [("1", "block"), ("None", "allow")]
    assert {r["verdict"] for r in U.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
