"""Column expressions and table helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sceneflow.session import new_scratch

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Runs of digits, lower-case ASCII letters and anything outside ASCII.
ALNUM_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# As many of the most frequent keys are joined without moving their rows.
FREQUENT_KEYS = 1000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A lambda that mentions an outer expression evaluates it again for every
    element it visits; binding the expression first keeps such work linear.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def alnum_words(text: Column) -> Column:
    """Lower-cased words of a text in order; null has none."""
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(ALNUM_WORD), F.lit(0))


def saved(df: DataFrame, what: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage in a way that survives lost executors and gives the
    optimizer the real size, so it broadcasts the table only when it is small.
    """
    path = new_scratch(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], sizes: DataFrame) -> DataFrame:
    """Inner join of ``rows`` with ``per_key``, which holds one row for each key.

    ``sizes`` (the keys and ``n``) tells how many rows each key has. Rows of the
    FREQUENT_KEYS most frequent keys stay where they are and meet a broadcast table
    of at most that many rows. Any other key holds a smaller share of all rows than
    one in FREQUENT_KEYS, so its rows can be shuffled into one task.
    """
    most = sizes.where("n > 1").orderBy(F.desc("n"), *keys).limit(FREQUENT_KEYS)
    frequent = F.broadcast(saved(most.select(*keys), "frequent-keys"))
    in_place = rows.join(F.broadcast(per_key.join(frequent, keys, "left_semi")), keys)
    return in_place.union(rows.join(frequent, keys, "left_anti").join(per_key, keys))
