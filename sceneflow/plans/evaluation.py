"""Held-out evaluation of stored models on the test images.

Each image is decoded once and scored in the same Spark task by every model that is
evaluated, under every treatment that is asked for. The truth is the position of the
image's label in the model's own label list; images whose label a model does not know
are left out for it. Metrics are one aggregate; the K x K confusion matrix is a grouped
count joined onto the full grid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sceneflow.functions import DEFAULT_MODEL
from sceneflow.operators import metrics as MT
from sceneflow.operators import scoring as S
from sceneflow.operators.history import append_training_runs, read_training_runs
from sceneflow.session import broadcast_if_small
from sceneflow.sources.files import decoding_images
from sceneflow.sources.model_store import current_models

# (resample, alpha) of images as they are prepared for training, and as uploads are served.
PREPARED = ("nearest", "black")
SERVED = ("bicubic", "drop")


def model_entry(store: DataFrame, model: str) -> dict:
    """Layout, labels and save time of a loadable model; raises when it is missing or broken."""
    row = current_models(store).where(F.col("model_name") == model).first()
    if row is None or not row["loaded"]:
        raise ValueError(f"model {model!r} is not available")
    return row.asDict()


def held_out_logits(
    spark: SparkSession, images: DataFrame, store: DataFrame, models: DataFrame, treatments: list[tuple[str, str]]
) -> DataFrame:
    """``labelled_logits`` of the test images."""
    return labelled_logits(spark, images.where(F.col("split") == "test"), store, models, treatments)


def labelled_logits(
    spark: SparkSession, images: DataFrame, store: DataFrame, models: DataFrame, treatments: list[tuple[str, str]]
) -> DataFrame:
    """(image_id, split, label_txt, model_name, labels, truth, logits) for the images whose label each of ``models`` knows.

    ``models`` (model_name) that do not load are left out. Only models that are too
    large together for one broadcast take more than one pass over the images.
    """
    scored = None
    for group in S.model_groups(store, models) or [[]]:
        part = S.image_logits(images, S.load_model_bank(spark, store, group), treatments, ["image_id", "split", "label_txt"])
        scored = scored.union(part) if scored else part
    labels = broadcast_if_small(current_models(store).where("loaded").select("model_name", "labels"))
    truth = (F.array_position("labels", F.col("label_txt")) - 1).cast("int")
    return scored.join(labels, "model_name").withColumn("truth", truth).where("truth >= 0")


def scored_test_images(
    spark: SparkSession, images: DataFrame, store: DataFrame, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Kept test images with truth, prediction and probabilities under ``model``."""
    model_entry(store, model)
    rows = held_out_logits(spark, images, store, spark.createDataFrame([(model,)], "model_name string"), [PREPARED])
    cols = S.score_columns(F.get("logits", F.lit(0)), F.col("labels"))
    names = ["prediction", "label_name", "confidence", "probabilities"]
    return rows.select("image_id", "label_txt", "truth", "model_name", *[c.alias(n) for c, n in zip(cols, names)])


def evaluate(
    spark: SparkSession,
    images: DataFrame,
    store: DataFrame,
    target: str,
    model: str = DEFAULT_MODEL,
    runs_path: str | None = None,
) -> DataFrame:
    """Score the test images once, write the scored rows, the confusion matrix
    and the metrics row under ``target``, and return the metrics row.

    With ``runs_path``, the held-out accuracy and loss are filled into the latest run of
    this model in that training-runs table. A model without any run there gets a row of
    its own, which belongs to its save, so evaluating it again adds none.
    """
    info = model_entry(store, model)
    k = int(info["k"])
    with decoding_images(spark):
        scored_test_images(spark, images, store, model).write.mode("overwrite").parquet(f"{target}/scored")
    scored = spark.read.parquet(f"{target}/scored")
    MT.confusion_matrix(spark, scored, k).write.mode("overwrite").parquet(f"{target}/confusion_matrix")
    MT.evaluation_row(scored, model).write.mode("overwrite").parquet(f"{target}/metrics")
    metrics = spark.read.parquet(f"{target}/metrics")
    if runs_path is not None:
        runs = read_training_runs(spark, runs_path).where(F.col("model_name") == model)
        latest = runs.agg(F.max_by("run_id", F.struct("created_at", "run_id"))).first()[0]
        own = latest is None
        row = metrics.select(
            (F.xxhash64(F.lit(model), F.lit(str(info["saved_at"]))) if own else F.lit(latest)).alias("run_id"),
            "model_name",
            F.lit(int(info["input_size"]) ** 2 * 3).alias("n_features"),
            F.lit(k).alias("n_classes"),
            F.lit(None).cast("int").alias("epochs_run"),
            F.lit(None).cast("double").alias("val_accuracy"),
            F.col("accuracy").alias("test_accuracy"),
            F.col("loss").alias("test_loss"),
            F.lit(info["saved_at"] if own else None).cast("timestamp_ntz").alias("created_at"),
        )
        append_training_runs(spark, row, runs_path)
    return metrics


def compare_models(spark: SparkSession, images: DataFrame, store: DataFrame) -> DataFrame:
    """Every stored model on the test images, treated as for training and as uploads are served.

    One row per model that loads: images with a label it knows, accuracy and loss under
    both treatments (null without images), and how many predictions the treatment
    changes. Shows what a mismatch between preparation and serving costs.
    """
    models = current_models(store).where("loaded").select("model_name")
    rows = held_out_logits(spark, images, store, models, [PREPARED, SERVED])

    def scores(treatment: int) -> tuple[Column, Column]:
        prediction, _, _, probabilities = S.score_columns(F.get("logits", F.lit(treatment)), F.col("labels"))
        return prediction, MT.true_class_loss(probabilities, F.col("truth"))

    (prepared, prepared_loss), (served, served_loss) = scores(0), scores(1)
    rows = rows.select(
        "model_name",
        "truth",
        prepared.alias("prepared"),
        prepared_loss.alias("prepared_loss"),
        served.alias("served"),
        served_loss.alias("served_loss"),
    )
    found = rows.groupBy("model_name").agg(
        F.count("*").alias("n_rows"),
        F.avg((F.col("prepared") == F.col("truth")).cast("double")).alias("accuracy_prepared"),
        F.avg("prepared_loss").alias("loss_prepared"),
        F.avg((F.col("served") == F.col("truth")).cast("double")).alias("accuracy_served"),
        F.avg("served_loss").alias("loss_served"),
        F.count_if(F.col("prepared") != F.col("served")).alias("n_changed"),
    )
    return models.join(found, "model_name", "left").fillna(0, ["n_rows", "n_changed"])
