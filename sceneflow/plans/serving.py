"""Batch serving: score feature-vector requests or uploaded images and log them.

Both jobs write their results table first and append the accepted rows to the
prediction log from that written table, so the scoring runs once and the log
agrees with the results row for row. A log append owns one batch name; a batch
that the log already holds is not logged again (see
``sceneflow.sources.prediction_log``). Any failed write raises.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sceneflow.functions import DEFAULT_MODEL, normalize_path, utc_timestamp
from sceneflow.operators import scoring as S
from sceneflow.operators.labels import names_array
from sceneflow.operators.pixels import transform_images
from sceneflow.session import broadcast_if_small, new_scratch
from sceneflow.sources import model_store as M
from sceneflow.sources import prediction_log as P
from sceneflow.sources.files import decoding_images

_RESULT_TYPES = {"prediction": "int", "label_name": "string", "confidence": "double", "probabilities": "array<double>"}


def serve_feature_requests(
    spark: SparkSession,
    requests: DataFrame,
    store: DataFrame,
    results_path: str,
    log_path: str,
    batch: str,
    double_softmax: bool = False,
) -> DataFrame:
    """Score every request row, write the results, log the status-200 rows.

    Returns the written results: one row per request row with request_id,
    received_at and the result columns.
    """
    scored = S.score_requests(
        spark, requests, store, keep=["request_id", "received_at"], double_softmax=double_softmax
    )
    scored.write.mode("overwrite").parquet(results_path)
    results = spark.read.parquet(results_path)
    P.append_predictions(spark, results, log_path, batch)
    return results


def replay_requests(spark: SparkSession, requests: DataFrame, store: DataFrame, max_params: int = S.MAX_BROADCAST_PARAMS) -> DataFrame:
    """How the answers to past requests would change if another model took over.

    Every accepted request without null, NaN or infinite features is scored again by all
    loadable models of its vector length. One row per answering model, its class name, other
    model (``candidate``) and that one's class name: the number ``n`` of requests and the
    mean confidence of both models. Classes are compared by name, as models order them
    differently. Repeated requests count each time.
    """
    unusable = F.exists("features", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = requests.where(F.col("features").isNotNull() & ~unusable)
    answered = S.score_requests(spark, usable, store, keep=["features"], max_params=max_params).where("status = 200")
    answered = answered.select("model_name", "label_name", "confidence", "features")
    models = M.current_models(store).where("loaded").select(F.col("model_name").alias("candidate"), "labels")
    groups = S.model_groups(store, models.select(F.col("candidate").alias("model_name")), max_params)
    if len(groups) > 1:
        path = new_scratch(spark, "answered-requests")
        answered.write.parquet(path)
        answered = spark.read.parquet(path)
    logits = None
    for group in groups or [[]]:
        part = S.vector_logits(answered, S.load_model_bank(spark, store, group), "features")
        logits = logits.union(part) if logits else part
    _, label, sureness, _ = S.score_columns(F.col("logits"), F.col("labels"))
    return (
        logits.join(broadcast_if_small(models), "candidate")
        .select("model_name", "label_name", "candidate", label.alias("candidate_label"), "confidence", sureness.alias("other"))
        .groupBy("model_name", "label_name", "candidate", "candidate_label")
        .agg(F.count("*").alias("n"), F.avg("confidence").alias("mean_confidence"), F.avg("other").alias("mean_candidate_confidence"))
    )


def _model_settings(store: DataFrame, model: str) -> dict | None:
    """Input size, labels, loadability and preprocessing of one model (one small row)."""
    row = (
        S.model_table(store)
        .where(F.col("model_name") == model)
        .join(M.model_info(store).select("model_name", "resample", "alpha"), "model_name", "left")
        .first()
    )
    return row.asDict() if row else None


def score_images(
    spark: SparkSession,
    images: DataFrame,
    store: DataFrame,
    model: str = DEFAULT_MODEL,
    resample: str | None = None,
    alpha: str | None = None,
    keep: tuple[str, ...] = ("image_id",),
) -> DataFrame:
    """Score decoded images with one model in one pass; undecodable files get 422.

    ``images`` is a decoded view (image_id, valid, raster columns). The model's
    saved preprocessing (resample, alpha) applies unless given; otherwise
    nearest and black. An unloadable model gives 503 for every row.
    """
    info = _model_settings(store, model)
    if info is None or not info["loaded"]:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in _RESULT_TYPES.items()]
        return images.select(
            *keep, F.lit(model).alias("model_name"), F.lit(503).alias("status"), F.lit("model not available").alias("error"), *nothing
        )
    if resample not in (None, "nearest", "bicubic") or alpha not in (None, "black", "drop"):
        raise ValueError(f"unknown resample {resample!r} or alpha {alpha!r}")
    # Only what the model's own metadata says may fall back to the default.
    resample = resample or info.get("resample") or "nearest"
    alpha = alpha or info.get("alpha") or "black"
    if resample not in ("nearest", "bicubic"):
        resample = "nearest"
    if alpha not in ("black", "drop"):
        alpha = "black"
    feats = transform_images(
        images, "features", keep=[*keep, "valid"], size=int(info["input_size"]), resample=resample, alpha=alpha, keep_invalid=True
    )
    scored = S.score_with_model(spark, feats, store, model, keep=[*keep, "valid"])
    return scored.select(
        *keep,
        "model_name",
        F.when(F.col("valid"), 200).otherwise(422).alias("status"),
        F.when(~F.col("valid"), "file is not a decodable image").alias("error"),
        *_RESULT_TYPES,
    )


def serve_image_uploads(
    spark: SparkSession,
    uploads: DataFrame,
    store: DataFrame,
    results_path: str,
    log_path: str,
    batch: str,
    model: str = DEFAULT_MODEL,
    resample: str | None = None,
    alpha: str | None = None,
    at: _dt.datetime | None = None,
) -> DataFrame:
    """Score uploaded images, write the results and log each accepted one.

    Log rows are stamped with the job's UTC time (or ``at``); ids follow the
    image ids.
    """
    scored = score_images(spark, uploads, store, model, resample, alpha)
    with decoding_images(spark):
        scored.write.mode("overwrite").parquet(results_path)
    results = spark.read.parquet(results_path)
    stamp = utc_timestamp(at)
    P.append_predictions(spark, results, log_path, batch, order=("image_id",), created_at=stamp)
    return results


def upload_day(image_id: Column | str) -> Column:
    """Date of the folder right below ``uploads`` (yyyy-mm-dd), null if it is no valid date."""
    path = F.col(image_id) if isinstance(image_id, str) else image_id
    return F.nullif(F.regexp_extract(path, r"(?:^|/)uploads/(\d{4}-\d{2}-\d{2})/", 1), F.lit("")).try_cast("date")


def upload_prediction_mix(results: DataFrame) -> DataFrame:
    """Share of each predicted class among the accepted uploads of each upload day.

    ``results`` are those of ``serve_image_uploads``. Uploads without a valid
    day form a group of their own, null.
    """
    counts = (
        results.where("status = 200")
        .groupBy(upload_day("image_id").alias("day"), "label_name")
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("day")))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """(image_id, label_txt): what the latest review of each upload says, the greatest id on a tie."""
    return reviews.groupBy(normalize_path("path").alias("image_id")).agg(
        F.max_by("label_txt", F.struct("reviewed_at", "review_id")).alias("label_txt")
    )


def upload_accuracy(results: DataFrame, reviews: DataFrame, labels: list[str]) -> DataFrame:
    """How often the model was right on accepted uploads, per upload day.

    ``reviews`` (review_id, path, label_txt, reviewed_at) hold the labels that
    people gave; an upload's latest review counts, the greatest id on a tie. A
    label outside ``labels``, or null, leaves the upload without a truth.
    """
    latest = latest_reviews(reviews)
    position = F.array_position(names_array(labels), F.col("label_txt")) - 1
    truth = F.when(position >= 0, position)
    scored = results.where("status = 200").select("image_id", "prediction").join(latest, "image_id", "left")
    days = scored.groupBy(upload_day("image_id").alias("day")).agg(
        F.count("*").alias("n_scored"),
        F.count(truth).alias("n_reviewed"),
        F.count_if(truth == F.col("prediction")).alias("n_correct"),
    )
    return days.withColumn("accuracy", F.try_divide("n_correct", "n_reviewed"))
