"""Ready-made jobs over a folder of service tables.

Each job takes a session and the folder that holds the service's Parquet
tables (``predictions``, ``feature_requests``, ``model_store``,
``training_epochs``) and returns a DataFrame; nothing is collected except the
one class-name list of a model, which is bounded by the model's output width.
Jobs that write (logs, stores, run tables) live with their callers, since they
need a target folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sceneflow.functions import (
    DEFAULT_MODEL,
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
from sceneflow.operators import history as H
from sceneflow.operators import log_reports as R
from sceneflow.operators import scoring as S
from sceneflow.operators.labels import decode_labels
from sceneflow.plans.serving import replay_requests
from sceneflow.sources import model_store as M
from sceneflow.sources import prediction_log as P


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store_of(spark: SparkSession, folder: str) -> DataFrame:
    return M.typed_store(table(spark, folder, "model_store"))


def class_names(store: DataFrame, model: str = DEFAULT_MODEL) -> list[str]:
    """Labels of the latest save of ``model`` (empty when it is not stored)."""
    row = M.current_models(store).where(F.col("model_name") == model).select("labels").first()
    return list(row["labels"] or []) if row else []


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "feature_requests").where(F.col("features").isNotNull())


# ---------------------------------------------------------------- vectors


def softmax_job(spark: SparkSession, folder: str) -> DataFrame:
    return _vectors(spark, folder).select("request_id", "received_at", softmax("features").alias("probabilities"))


def argmax_job(spark: SparkSession, folder: str) -> DataFrame:
    return _vectors(spark, folder).select("request_id", "received_at", argmax("features").alias("idx"))


def confidence_job(spark: SparkSession, folder: str) -> DataFrame:
    return _vectors(spark, folder).select("request_id", "received_at", confidence("features").alias("conf"))


def utc_timestamp_job(spark: SparkSession, folder: str, at: _dt.datetime | None = None) -> DataFrame:
    return table(spark, folder, "feature_requests").select(
        "request_id", "received_at", utc_timestamp(at).alias("created_at")
    )


# ---------------------------------------------------------------- prediction log


def predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.read_predictions(table(spark, folder, "predictions"))


def format_confidence_job(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "predictions").select(
        "id", "confidence", format_confidence("confidence").alias("text")
    )


def parse_model_tag_job(spark: SparkSession, folder: str) -> DataFrame:
    tags = table(spark, folder, "predictions").select("features").distinct()
    return tags.select("features", parse_model_tag("features").alias("model_name"))


def format_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    t = table(spark, folder, "predictions").select("created_at").where("created_at IS NOT NULL").distinct()
    return t.select("created_at", format_timestamp("created_at").alias("text"))


def dedupe_job(spark: SparkSession, folder: str) -> DataFrame:
    return P.dedupe_log(table(spark, folder, "predictions"))


def recent_predictions_job(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    return R.recent_predictions(table(spark, folder, "predictions"), limit)


def prediction_histogram_job(spark: SparkSession, folder: str, limit: int | None = 50) -> DataFrame:
    names = class_names(store_of(spark, folder))
    return R.prediction_histogram(table(spark, folder, "predictions"), names, limit)


def model_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.model_usage(predictions_job(spark, folder))


def daily_prediction_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_prediction_counts(predictions_job(spark, folder))


def confidence_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.confidence_quantiles(predictions_job(spark, folder))


def confidence_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.confidence_drift(predictions_job(spark, folder))


def distinct_models_per_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_models_per_day(predictions_job(spark, folder))


def decode_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    names = class_names(store_of(spark, folder))
    return decode_labels(table(spark, folder, "predictions").select("prediction"), names)


def prediction_history_report_job(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    names = class_names(store_of(spark, folder))
    return R.prediction_history_report(table(spark, folder, "predictions"), names, limit)


# ---------------------------------------------------------------- model store


def latest_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_models(store_of(spark, folder))


def model_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    return M.model_catalog(store_of(spark, folder))


def save_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return M.save_history(store_of(spark, folder))


def model_info_job(spark: SparkSession, folder: str) -> DataFrame:
    return M.model_info(store_of(spark, folder))


# ---------------------------------------------------------------- requests


def resolve_model_job(spark: SparkSession, folder: str) -> DataFrame:
    r = S.resolve_requests(table(spark, folder, "feature_requests"), S.model_table(store_of(spark, folder)))
    return r.select("request_id", "received_at", "model_name", "status")


def model_tag_job(spark: SparkSession, folder: str) -> DataFrame:
    names = resolve_model_job(spark, folder).select("model_name").distinct()
    return names.select("model_name", model_tag("model_name").alias("tag"))


def validate_features_job(spark: SparkSession, folder: str) -> DataFrame:
    r = S.resolve_requests(table(spark, folder, "feature_requests"), S.model_table(store_of(spark, folder)))
    r = r.where(F.col("status").isNull())
    status, _ = S.validate_columns(F.col("status"), F.col("features"), F.col("input_size"))
    return r.select(
        "request_id",
        "received_at",
        "model_name",
        F.size("features").cast("int").alias("n_values"),
        status.alias("status"),
    )


def serve_scores(spark: SparkSession, folder: str, double_softmax: bool = False) -> DataFrame:
    """Every request resolved, validated and, when accepted, scored."""
    return S.score_requests(
        spark,
        table(spark, folder, "feature_requests"),
        store_of(spark, folder),
        keep=["request_id", "received_at"],
        double_softmax=double_softmax,
    )


def score_model_job(spark: SparkSession, folder: str) -> DataFrame:
    s = serve_scores(spark, folder).where(F.col("status") == 200)
    return s.select("request_id", "received_at", "model_name", "prediction", "label_name", "confidence", "probabilities")


def double_softmax_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    s = serve_scores(spark, folder, double_softmax=True).where(F.col("status") == 200)
    return s.select("request_id", "received_at", "model_name", "prediction", "confidence", "probabilities")


def class_probabilities_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per accepted request and output index, with the class name."""
    s = S.score_requests(
        spark,
        table(spark, folder, "feature_requests"),
        store_of(spark, folder),
        keep=["request_id", "received_at", "labels"],
    ).where(F.col("status") == 200)
    rows = s.select("request_id", "received_at", "labels", F.posexplode("probabilities").alias("k", "probability"))
    return rows.select(
        "request_id",
        "received_at",
        F.col("k").cast("int").alias("k"),
        class_name(F.col("k"), F.col("labels")).alias("class_name"),
        "probability",
    )


def request_status_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return serve_scores(spark, folder).groupBy("model_name", "status").agg(F.count("*").alias("n"))


def replay_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    return replay_requests(spark, table(spark, folder, "feature_requests"), store_of(spark, folder))


# ---------------------------------------------------------------- training history


def training_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.training_history(table(spark, folder, "training_epochs"))


def early_stopping_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.early_stopping(training_history_job(spark, folder))


def best_epoch_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    hist = training_history_job(spark, folder)
    return H.best_epoch_metrics(hist, H.early_stopping(hist))


def model_training_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.model_training_summary(best_epoch_metrics_job(spark, folder))


def training_run_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return H.training_run_rows(table(spark, folder, "training_epochs"), store_of(spark, folder))
