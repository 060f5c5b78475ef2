"""Confidence that tells how often a model is right.

A network trained to the end is surer than it is right. Dividing the values of its last
layer by one number, the temperature, mends this without changing any prediction. The
best temperature is the one with the least mean -ln(p_truth) over held-out images.

With b = 1 / temperature this mean is convex in b and its slope is the mean of
sum(p z) - z_truth. All models are fitted at the same time: each pass over their scored
images takes the slope at ``POINTS`` values of b between the bounds known so far, of which
the two around the slope's change of sign are the next bounds.

Temperatures are stored for a save of a model, so a model that is trained again has none
until it is calibrated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sceneflow.functions import utc_timestamp
from sceneflow.plans.evaluation import PREPARED, labelled_logits
from sceneflow.plans.serving import latest_reviews
from sceneflow.session import broadcast_if_small, new_scratch
from sceneflow.sources.files import decoding_images
from sceneflow.sources.model_store import current_models
from sceneflow.sources.shared_files import exists

LOWEST, HIGHEST = 0.05, 20.0
POINTS, PASSES = 64, 5

_TEMPERATURES = "model_name string, saved_at timestamp_ntz, temperature double, calibrated_at timestamp_ntz"


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _probabilities(logits: Column, b: Column) -> Column:
    top = F.array_max(logits)
    return F.transform(logits, lambda z: F.exp(b * (z - top)))


def loss(logits: Column, truth: Column, b: Column) -> Column:
    """-ln(p_truth) at temperature 1 / b."""
    top = F.array_max(logits)
    return F.log(_sum(_probabilities(logits, b))) - b * (F.get(logits, truth) - top)


def _slope(logits: Column, truth: Column, b: Column) -> Column:
    """Derivative of ``loss`` by b."""
    e = _probabilities(logits, b)
    weighted = F.zip_with(e, logits, lambda p, z: p * (z - F.get(logits, truth)))
    return _sum(weighted) / _sum(e)


def confidence_at(logits: Column, b: Column) -> Column:
    """The largest probability at temperature 1 / b."""
    return 1 / _sum(_probabilities(logits, b))


def fit_temperatures(scored: DataFrame) -> DataFrame:
    """(model_name, temperature) from ``scored`` (model_name, logits, truth).

    Models whose loss is the same at every temperature get 1.
    """
    spark = scored.sparkSession
    low, high = math.log(1 / HIGHEST), math.log(1 / LOWEST)
    bounds = {r["model_name"]: (low, high) for r in scored.select("model_name").distinct().collect()}
    shape = "model_name string, low double, high double"
    level = set()
    for first in [True] + [False] * (PASSES - 1):
        known = spark.createDataFrame([(m, *b) for m, b in bounds.items()], shape)
        step = (F.col("high") - F.col("low")) / (POINTS - 1)
        points = F.transform(F.sequence(F.lit(0), F.lit(POINTS - 1)), lambda i: F.exp(F.col("low") + i * step))
        slopes = (
            scored.join(F.broadcast(known), "model_name")
            .select("model_name", "logits", "truth", F.posexplode(points).alias("i", "b"))
            .groupBy("model_name", "i")
            .agg(F.avg(_slope(F.col("logits"), F.col("truth"), F.col("b"))).alias("slope"))
        )
        found = slopes.groupBy("model_name").agg(
            F.max(F.when(F.col("slope") < 0, F.col("i"))).alias("falls"), F.max(F.abs("slope")).alias("steepest")
        )
        for r in found.collect():
            lo, hi = bounds[r["model_name"]]
            at = -1 if r["falls"] is None else r["falls"]
            width = (hi - lo) / (POINTS - 1)
            bounds[r["model_name"]] = (lo + max(at, 0) * width, lo + min(at + 1, POINTS - 1) * width)
            if first and r["steepest"] < 1e-12:
                level.add(r["model_name"])
    middle = [(m, 1.0 if m in level else min(HIGHEST, max(LOWEST, math.exp(-(lo + hi) / 2)))) for m, (lo, hi) in bounds.items()]
    return spark.createDataFrame(middle, "model_name string, temperature double")


def calibrate(
    spark: SparkSession, images: DataFrame, reviews: DataFrame, store: DataFrame, temperatures_path: str
) -> DataFrame:
    """Fit and store a temperature for every loadable model, and check it on reviewed uploads.

    One row per model: ``temperature``, the test images ``n_rows`` it was fitted on and
    their mean -ln(p_truth) before and after; then the reviewed uploads ``n_reviewed``
    whose class the model knows, its ``accuracy`` on them, and the mean confidence before
    and after, which should come near the accuracy. Means over no images are null. A model
    without test images keeps temperature 1.
    """
    models = current_models(store).where("loaded").select("model_name", "saved_at")
    truths = latest_reviews(reviews).where("label_txt IS NOT NULL")
    # One pass over the images, as each one would decode all of them.
    columns = ["image_id", "split", "valid", "height", "width", "n_channels", "data"]
    reviewed = truths.select("image_id", F.col("label_txt").alias("reviewed"))
    label = F.when(F.col("split") == "test", F.col("label_txt")).otherwise(F.col("reviewed")).alias("label_txt")
    judged = images.where("split IN ('test', 'uploads')").join(broadcast_if_small(reviewed), "image_id", "left")
    judged = judged.select(*columns, label).where("split = 'test' OR label_txt IS NOT NULL")
    path = new_scratch(spark, "scored-images")
    rows = labelled_logits(spark, judged, store, models.select("model_name"), [PREPARED])
    with decoding_images(spark):
        rows.select("model_name", "split", F.get("logits", F.lit(0)).alias("logits"), "truth").write.parquet(path)
    scored = spark.read.parquet(path)
    fitted = fit_temperatures(scored.where("split = 'test'"))

    logits, truth, one, b = F.col("logits"), F.col("truth"), F.lit(1.0), 1 / F.col("temperature")
    test, upload = F.col("split") == "test", F.col("split") == "uploads"
    right = F.array_position(logits, F.array_max(logits)) - 1 == truth
    means = {
        "loss_before": F.when(test, loss(logits, truth, one)),
        "loss_after": F.when(test, loss(logits, truth, b)),
        "accuracy": F.when(upload, right.cast("double")),
        "confidence_before": F.when(upload, confidence_at(logits, one)),
        "confidence_after": F.when(upload, confidence_at(logits, b)),
    }
    checked = (
        scored.join(F.broadcast(fitted), "model_name", "left")
        .fillna(1.0, ["temperature"])
        .select("model_name", "split", F.col("temperature").alias("t"), *(v.alias(n) for n, v in means.items()))
        .groupBy("model_name")
        .agg(F.first("t").alias("temperature"), F.count_if(test).alias("n_rows"), F.count_if(upload).alias("n_reviewed"), *(F.avg(n).alias(n) for n in means))
    )
    report = models.join(checked, "model_name", "left").fillna({"temperature": 1.0, "n_rows": 0, "n_reviewed": 0})
    path = new_scratch(spark, "calibration")
    report.write.parquet(path)
    report = spark.read.parquet(path)
    report.select("model_name", "saved_at", "temperature", utc_timestamp().alias("calibrated_at")).write.mode("append").parquet(temperatures_path)
    return report.select(
        "model_name", "temperature", "n_rows", "loss_before", "loss_after", "n_reviewed", "accuracy", "confidence_before", "confidence_after"
    )


def read_temperatures(spark: SparkSession, temperatures_path: str, store: DataFrame) -> DataFrame:
    """(model_name, temperature) of the current saves that were calibrated, for ``score_requests``."""
    if not exists(spark, temperatures_path):
        return spark.createDataFrame([], "model_name string, temperature double")
    stored = spark.read.schema(_TEMPERATURES).parquet(temperatures_path)
    current = current_models(store).select("model_name", "saved_at")
    latest = F.max_by("temperature", "calibrated_at").alias("temperature")
    return stored.join(current, ["model_name", "saved_at"]).groupBy("model_name").agg(latest)
