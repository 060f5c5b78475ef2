"""Column helpers on small rows built here, odd values included."""

import datetime as dt
import math

from pyspark.sql import functions as F

from sceneflow.functions import (
    argmax,
    class_name,
    confidence,
    format_confidence,
    format_timestamp,
    model_tag,
    parse_model_tag,
    softmax,
    utc_timestamp,
)


def test_softmax_sums_to_one_and_ignores_shift(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([1001.0, 1002.0, 1003.0],), ([],), ([5.0],)], "x array<double>")
    rows = df.select(softmax("x").alias("p")).collect()
    a, b, empty, one = (r.p for r in rows)
    assert math.isclose(sum(a), 1.0)
    assert all(math.isclose(u, v, rel_tol=1e-12) for u, v in zip(a, b))
    assert empty == []
    assert one == [1.0]
    expected = [math.exp(v - 3) / sum(math.exp(u - 3) for u in (1, 2, 3)) for v in (1, 2, 3)]
    assert all(math.isclose(u, v) for u, v in zip(a, expected))


def test_argmax_takes_first_maximum_and_confidence_the_max(spark):
    df = spark.createDataFrame([([0.2, 0.4, 0.4],), ([],), ([-1.0, -3.0],)], "x array<double>")
    rows = df.select(argmax("x").alias("i"), confidence("x").alias("c")).collect()
    assert [r.i for r in rows] == [1, None, 0]
    assert [r.c for r in rows] == [0.4, None, -1.0]


def test_format_confidence_rounds_half_up(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (0.12345,), (0.0,)], "c double")
    assert [r.t for r in df.select(format_confidence("c").alias("t")).collect()] == [
        "50.00%",
        "100.00%",
        "12.35%",
        "0.00%",
    ]


def test_format_timestamp_drops_zero_fraction(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 1, 120000),), (dt.datetime(2024, 1, 1, 0, 0, 1),)], "t timestamp_ntz"
    )
    assert [r.s for r in df.select(format_timestamp("t").alias("s")).collect()] == [
        "2024-01-01 00:00:01.120000",
        "2024-01-01 00:00:01",
    ]


def test_model_tag_round_trips_through_parse(spark):
    # Tags written in the spellings the log holds, made up for the test.
    tags = [
        '{"model": "model_cnn.h5"}',
        '{"model":"Model_CNN.h5","extra":1}',
        "{}",
        '{"model": null}',
        '{"model": 3}',
        "not json",
        "[1, 2]",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in tags], "features string")
    got = [r.m for r in df.select(parse_model_tag("features").alias("m")).collect()]
    assert got == ["model_cnn.h5", "Model_CNN.h5", None, None, None, None, None, None]
    names = spark.createDataFrame([("a b",), ('q"uote',)], "n string")
    back = names.select(parse_model_tag(model_tag("n")).alias("m")).collect()
    assert [r.m for r in back] == ["a b", 'q"uote']


def test_class_name_past_the_list_gives_digits(spark):
    df = spark.createDataFrame([(0,), (2,), (6,), (-1,)], "i int").withColumn("names", F.array(F.lit("A"), F.lit("B"), F.lit("C")))
    assert [r.n for r in df.select(class_name("i", "names").alias("n")).collect()] == ["A", "C", "6", "-1"]


def test_utc_timestamp_is_fixed_for_a_given_instant(spark):
    at = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    row = spark.range(3).select(utc_timestamp(at).alias("t")).distinct().collect()
    assert [r.t for r in row] == [dt.datetime(2024, 5, 1, 10, 0)]
