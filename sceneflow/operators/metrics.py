"""Held-out metrics over scored rows (``truth``, ``prediction``, ``probabilities``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPS = 1e-7


def confusion_matrix(spark: SparkSession, scored: DataFrame, k: int) -> DataFrame:
    """All K x K cells (rows true, columns predicted), zeros included.

    The grid is ``range(k*k)`` split into (label, prediction); the counts are one
    grouped aggregate joined onto it.
    """
    counts = scored.groupBy(
        F.col("truth").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    ).agg(F.count("*").alias("n"))
    grid = spark.range(int(k) * int(k)).select(
        (F.col("id") / int(k)).cast("int").alias("label"), (F.col("id") % int(k)).cast("int").alias("prediction")
    )
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the truth; null when empty."""
    return scored.agg(
        F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("accuracy")
    )


def true_class_loss(probabilities: F.Column, truth: F.Column) -> F.Column:
    p = F.get(probabilities, truth.cast("int"))
    return -F.log(F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS)))


def log_loss(scored: DataFrame) -> DataFrame:
    """Mean of -ln(clip(p_truth, 1e-7, 1 - 1e-7))."""
    return scored.agg(F.avg(true_class_loss(F.col("probabilities"), F.col("truth"))).alias("loss"))


def evaluation_row(scored: DataFrame, model_name: str) -> DataFrame:
    """n_rows, accuracy and loss of one model in one pass."""
    return scored.agg(
        F.count("*").alias("n_rows"),
        F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("accuracy"),
        F.avg(true_class_loss(F.col("probabilities"), F.col("truth"))).alias("loss"),
    ).select(F.lit(model_name).alias("model_name"), "n_rows", "accuracy", "loss")
