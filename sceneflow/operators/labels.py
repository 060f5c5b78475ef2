"""Label dictionary: fit on kept train images, encode, decode."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sceneflow.functions import class_name


class UnseenLabelError(ValueError):
    """A test label is missing from the train-fitted index."""


def fit_label_index(kept_train: DataFrame) -> DataFrame:
    """label = rank - 1 by count descending, ties by label_txt (code point order).

    The counts are aggregated first, so the ranking window sees one row per
    class, not one per image.
    """
    counts = kept_train.groupBy("label_txt").agg(F.count("*").alias("nb_images"))
    rank = F.row_number().over(Window.orderBy(F.desc("nb_images"), F.asc("label_txt")))
    return counts.select((rank - 1).cast("int").alias("label"), "label_txt", "nb_images")


def unseen_labels(test_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Test labels the index does not know, with their kept test image counts."""
    return (
        test_rows.join(index.select("label_txt"), "label_txt", "left_anti")
        .groupBy("label_txt")
        .agg(F.count("*").alias("n_test"))
    )


def encode_labels(rows: DataFrame, index: DataFrame, on_unseen: str = "error") -> DataFrame:
    """Attach the double label index to every row by its exact label_txt.

    ``on_unseen='error'`` fails when any row's label is missing from the index;
    ``'null'`` keeps such rows with a null label.
    """
    if on_unseen not in ("error", "null"):
        raise ValueError("on_unseen must be 'error' or 'null'")
    lookup = index.select("label_txt", F.col("label").cast("double").alias("label"))
    if on_unseen == "error":
        missing = rows.join(lookup, "label_txt", "left_anti").select("label_txt").distinct().limit(5).collect()
        if missing:
            names = sorted({r[0] for r in missing}, key=lambda s: (s is None, s))
            raise UnseenLabelError(f"labels not in the train-fitted index: {names}")
    return rows.join(lookup, "label_txt", "left").select(*rows.columns, "label")


def decode_labels(indices: DataFrame, names: list[str], column: str = "prediction") -> DataFrame:
    """Distinct indices with their class names; past the list, the digits."""
    arr = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    return indices.select(column).distinct().select(
        column, class_name(F.col(column), arr).alias("label_name")
    )


def names_array(names: list[str]):
    return F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")


# ---------------------------------------------------------------- reference SQL
# Class names of the logged predictions, from the latest default-model save.

DECODE_LABELS_SQL = """
WITH m AS (
    SELECT labels FROM model_store WHERE model_name = 'model_cnn.h5' ORDER BY saved_at DESC LIMIT 1
)
SELECT p.prediction,
       CASE WHEN p.prediction >= 0 AND p.prediction < len(m.labels) THEN m.labels[p.prediction + 1]
            ELSE CAST(p.prediction AS VARCHAR) END AS label_name
FROM (SELECT DISTINCT prediction FROM predictions) p CROSS JOIN m
"""
