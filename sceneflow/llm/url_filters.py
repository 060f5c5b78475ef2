"""URL filters: hand-written host rules, and token rules mined from what they decide.

A host rule names a host and the start of a path, such as ``example.com/en/``. It
holds for the host and everything below it, and the longest rule that fits
decides.

Most URLs of a crawl fit no hand-written rule. For these, FP-growth finds
combinations of URL tokens that go along with one verdict among the labelled URLs.
Combinations with enough support and confidence become rules, unless a part of
one says the same as surely. Each rule is listed under its rarest token, so a URL
meets only rules of which it holds at least that one.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sceneflow.llm.text import UPPER, let, saved

ALLOW, BLOCK = "allow", "block"
# Share of the labelled URLs that must hold a combination and its verdict.
MIN_SUPPORT = 0.005
# Share of the labelled URLs with the combination that must have the verdict.
MIN_CONFIDENCE = 0.9
# Prefix of the items that stand for verdicts; no URL token has a space.
VERDICT = "verdict "


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens: labels of the host, parts of the path, and names in the query.

    Each says where it stands, so that ``en`` in a path is not the host label
    ``en``. Parts of a path that hold digits stand for any such part.
    """

    def marked(mark: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(mark), F.regexp_replace(p, r"\s", "_")))

    steps = F.transform(F.split(url_path(url), "/"), lambda p: F.regexp_replace(p, r"[0-9]+", "0"))
    names = F.regexp_extract_all(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]+)"), F.lit(1))
    return F.coalesce(
        F.array_distinct(F.concat(marked("host:", F.split(url_host(url), r"\.")), marked("path:", steps), marked("query:", names))),
        F.array().cast("array<string>"),
    )


def host_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (row, host, path, ...) with the host rule that decides and its verdict, or nulls.

    ``rules`` are (host, path, verdict). Of two rules of one length the one with the
    longer host decides; of contradicting copies of a rule, ``block``.
    """
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    known = rules.select(
        F.col("host").alias("_end"),
        F.col("path").alias("_start"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"), F.length("host"), F.col("verdict"), F.concat("host", "path").alias("rule")
        ).alias("_rule"),
    )
    ends = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, max(depth, 1) + 1)]))
    fitting = (
        urls.select("row", "host", "path")
        .withColumn("_end", F.explode(ends))
        .join(known, "_end")
        .where(F.col("path").startswith(F.col("_start")))
        .groupBy("row")
        .agg(F.max("_rule").alias("_rule"))
    )
    return urls.join(fitting, "row", "left").select(
        *urls.columns, F.col("_rule.rule").alias("rule"), F.col("_rule.verdict").alias("verdict")
    )


def mine_token_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support) mined from URLs with (tokens, verdict).

    A rule is left out if another with some of its tokens gives the same verdict
    with at least the same confidence. No labelled URLs give no rules.
    """
    spark = labelled.sparkSession
    shape = "tokens array<string>, verdict string, confidence double, support double"
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    if baskets.isEmpty():
        return spark.createDataFrame([], shape)
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    outcome = F.get("consequent", F.lit(0))
    rules = saved(
        mined.associationRules.where(outcome.startswith(VERDICT)).select(
            F.array_sort("antecedent").alias("tokens"), F.replace(outcome, F.lit(VERDICT), F.lit("")).alias("verdict"), "confidence", "support"
        ),
        "token-rules",
    )
    # A shorter rule is looked up under each token of the longer one.
    short = rules.select(F.get("tokens", F.lit(0)).alias("token"), F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("surely"))
    covered = (
        rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token"))
        .join(short, ["token", "verdict"])
        .where(
            (F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("surely") >= F.col("confidence"))
        )
        .select("tokens", "verdict")
    )
    return rules.join(covered, ["tokens", "verdict"], "left_anti").select("tokens", "verdict", "confidence", "support")


def token_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(row, token_rule) for the ``urls`` (row, tokens) that some rule fits.

    Of the rules that fit the surest decides, then the one with more support, more
    tokens, then ``block``.
    """
    held = rules.select("tokens", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    keyed = rules.select("*", F.explode("tokens").alias("token")).join(held, "token")
    index = saved(
        keyed.groupBy("tokens", "verdict", "confidence", "support").agg(F.min(F.struct("n", "token"))["token"].alias("token")), "rule-index"
    )
    entries = index.select(
        "token",
        F.col("tokens").alias("_needed"),
        F.struct("confidence", "support", F.size("tokens").alias("n"), "verdict", "tokens").alias("token_rule"),
    )
    return (
        urls.select("row", "tokens", F.explode("tokens").alias("token"))
        .join(entries, "token")
        .where(F.size(F.array_except("_needed", "tokens")) == 0)
        .groupBy("row")
        .agg(F.max("token_rule").alias("token_rule"))
    )


def judge_urls(
    pages: DataFrame,
    host_rules: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """(id, host, path, rule, verdict, token_rule, confidence) for every page.

    ``rule`` is the host rule that decides, or null. Then the mined token rules
    decide; ``token_rule`` and ``confidence`` tell which and how surely. URLs that no
    rule fits are allowed, as are null URLs and those without ``://``, whose host and
    path are empty. Every row gets a result of its own, also if it repeats an id.
    """
    url = F.col(url_col)
    rows = saved(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            url_tokens(url).alias("tokens"),
        ),
        "urls",
    )
    judged = saved(host_verdicts(rows, host_rules), "host-verdicts")
    mined = mine_token_rules(judged.where("verdict is not null"), min_support, min_confidence)
    by_tokens = token_verdicts(judged.where("verdict is null"), mined)
    return judged.join(by_tokens, "row", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "token_rule.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("token_rule.tokens", " ").alias("token_rule"),
        "token_rule.confidence",
    )
