"""Reports over the prediction log (the output of ``read_predictions``).

Whole-log reports are single aggregations. The reports on the latest rows take a log in
which rows may be repeated: each task keeps its latest few, so neither a sort nor a
shuffle of the log is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sceneflow.functions import class_name, format_confidence, format_timestamp
from sceneflow.operators.labels import names_array
from sceneflow.sources.prediction_log import READ_PREDICTIONS_SQL


def _check_limit(limit: int | None) -> None:
    if limit is not None and int(limit) < 0:
        raise ValueError(f"limit must be >= 0, got {limit}")


def recent_predictions(log: DataFrame, limit: int = 50) -> DataFrame:
    """The latest ``limit`` rows with a time, newest first (ties: larger id first).

    Rows that are repeated count once. Copies lie next to one another in this order,
    so more rows are taken until enough different ones are among them.
    """
    _check_limit(limit)
    newest = [F.desc("created_at"), F.desc("id")]
    rows = log.where(F.col("created_at").isNotNull()).select("id", "prediction", "confidence", "created_at")
    taken = 2 * int(limit)
    while True:
        latest = rows.orderBy(*newest).limit(taken)
        n_rows, n_ids = latest.agg(F.count("*"), F.count_distinct("id")).first()
        if n_ids >= limit or n_rows < taken:
            return latest.distinct().orderBy(*newest).limit(int(limit))
        taken *= 2


def prediction_histogram(log: DataFrame, names: list[str], limit: int | None = 50) -> DataFrame:
    """Predictions per class name among the latest ``limit`` rows (None: all); repeated rows count once."""
    rows = log.distinct() if limit is None else recent_predictions(log, limit)
    classe = class_name(F.col("prediction"), names_array(names))
    return rows.groupBy(classe.alias("classe")).agg(F.count("*").alias("n"))


def model_usage(log: DataFrame) -> DataFrame:
    """Rows, mean confidence and first/last time per model (null is a group)."""
    return log.groupBy("model_name").agg(
        F.count("*").alias("n"),
        F.avg("confidence").alias("mean_confidence"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def daily_prediction_counts(log: DataFrame) -> DataFrame:
    """Rows per (day, predicted class); late rows count on their own day."""
    return log.groupBy("day", "prediction").agg(F.count("*").alias("n"))


def confidence_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of confidence per model.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), so a hot model never has its rows collected.
    """
    q = F.percentile_approx("confidence", [0.25, 0.5, 0.75], accuracy)
    return log.groupBy("model_name").agg(F.count("*").alias("n"), q.alias("q")).select(
        "model_name",
        "n",
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def distinct_models_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null models per day."""
    return (
        log.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("model_name", rsd).cast("long").alias("n_models"))
    )


def prediction_history_report(log: DataFrame, names: list[str], limit: int = 50) -> DataFrame:
    """Latest predictions with class names and display text, newest first."""
    rows = recent_predictions(log, limit)
    return rows.select(
        "id",
        class_name(F.col("prediction"), names_array(names)).alias("classe"),
        "confidence",
        format_confidence("confidence").alias("confidence_pct"),
        "created_at",
        format_timestamp("created_at").alias("created_text"),
    ).orderBy(F.desc("created_at"), F.desc("id"))


def daily_model_counts(log: DataFrame) -> DataFrame:
    """Rows per (model, day)."""
    return log.groupBy("model_name", "day").agg(F.count("*").alias("n"))


def confidence_drift(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (model_name, day): rows, mean confidence and approximate quartiles.

    Shows shifts in a model's confidence over time, such as the period when
    softmax was applied twice and confidence stayed below 0.352187. Rows
    without a date form a day of their own, null.
    """
    q = F.percentile_approx("confidence", [0.25, 0.5, 0.75], accuracy)
    return (
        log.groupBy("model_name", "day")
        .agg(F.count("*").alias("n"), F.avg("confidence").alias("mean_confidence"), q.alias("q"))
        .select("model_name", "day", "n", "mean_confidence", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the ``predictions`` table for the whole-log reports.

MODEL_USAGE_SQL = f"""
SELECT model_name, count(*) AS n, avg(confidence) AS mean_confidence,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM ({READ_PREDICTIONS_SQL}) GROUP BY model_name
"""

DAILY_PREDICTION_COUNTS_SQL = f"""
SELECT day, prediction, count(*) AS n FROM ({READ_PREDICTIONS_SQL}) GROUP BY day, prediction
"""

RECENT_PREDICTIONS_SQL = f"""
SELECT id, prediction, confidence, created_at FROM ({READ_PREDICTIONS_SQL})
WHERE created_at IS NOT NULL ORDER BY created_at DESC, id DESC LIMIT 50
"""
