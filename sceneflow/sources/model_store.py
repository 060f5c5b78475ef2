"""The model store: an append-only table of saves, resolved latest-wins.

A save is one row (name, kind, input size, layer widths, label list, flat
weights, JSON metadata, save time). Appending a row is the upsert: readers take
the latest save of each exact name, so a new save replaces the old one the
moment its job commits, and an interrupted save leaves the old one in force.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("input_size", T.IntegerType()),
        T.StructField("layers", T.ArrayType(T.IntegerType())),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("meta", T.StringType()),
        T.StructField("saved_at", T.TimestampNTZType()),
    ]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]


def typed_store(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in STORE_SCHEMA.fields]
    )


def _latest(saves: DataFrame) -> DataFrame:
    """Of each exact model name the save with the greatest ``saved_at``; copies of it count once.

    Only names and times are aggregated. The result is small and selects the saves,
    so weights of replaced models are never moved.
    """
    newest = saves.groupBy("model_name").agg(F.max("saved_at").alias("saved_at"))
    return saves.join(newest, ["model_name", "saved_at"]).distinct()


def latest_models(store: DataFrame) -> DataFrame:
    """The current save of each exact model name, with its weights."""
    return _latest(typed_store(store)).select(STORE_COLUMNS)


def cnn_param_count(size: F.Column, k: F.Column) -> F.Column:
    """Parameters of the scene CNN at input side ``size`` with ``k`` classes."""
    p = F.floor((F.floor((size - 2) / 2) - 2) / 2)
    return (
        F.lit(896) + F.lit(18496) + (p * p * 64 * 64 + 64) + (k * 64 + k)
    ).cast("long")


def mlp_param_count(layers: F.Column) -> F.Column:
    """Sum over consecutive widths of in*out + out."""
    pairs = F.arrays_zip(
        F.slice(layers, 1, F.size(layers) - 1).alias("i"),
        F.slice(layers, 2, F.size(layers) - 1).alias("o"),
    )
    return F.aggregate(
        pairs,
        F.lit(0).cast("long"),
        lambda acc, p: acc + p["i"].cast("long") * p["o"] + p["o"],
    )


def expected_params(kind: F.Column, size: F.Column, layers: F.Column, labels: F.Column) -> F.Column:
    return (
        F.when(kind == "mlp", F.when(F.size(layers) >= 2, mlp_param_count(layers)))
        .when(kind == "cnn", cnn_param_count(size, F.size(labels)))
    )


def output_width(kind: F.Column, layers: F.Column, labels: F.Column) -> F.Column:
    """K: the last layer's width for an mlp, the label count for a cnn."""
    return F.when(kind == "mlp", F.get(layers, F.size(layers) - 1)).when(
        kind == "cnn", F.size(labels)
    )


def input_width(kind: F.Column, size: F.Column, layers: F.Column) -> F.Column:
    return F.when(kind == "mlp", F.get(layers, 0)).otherwise(size * size * 3)


def _with_state(saves: DataFrame, n_weights: F.Column) -> DataFrame:
    """Add the output width ``k``, whether a save loads, and if not, why."""
    layout = [F.col(c) for c in ("kind", "input_size", "layers", "labels")]
    need = expected_params(*layout)
    error = (
        F.when(n_weights.isNull(), F.lit("weights missing"))
        .when(need.isNull(), F.concat(F.lit("unknown architecture: "), F.coalesce(F.col("kind"), F.lit("null"))))
        .when(n_weights != need, F.format_string("weights have %d values, architecture needs %d", n_weights, need))
    )
    k = output_width(F.col("kind"), F.col("layers"), F.col("labels"))
    return saves.withColumns({"k": k, "loaded": error.isNull(), "error": error})


def weight_count(weights: F.Column | str = "weights") -> F.Column:
    """Number of weights; null for a save without any array of them."""
    return F.when(F.col(weights).isNotNull(), F.size(weights))


def current_models(store: DataFrame) -> DataFrame:
    """Current saves without their weights: layout, labels, ``k``, ``n_weights``, ``loaded`` and ``error``."""
    saves = typed_store(store).withColumn("n_weights", weight_count()).drop("weights")
    return _with_state(_latest(saves), F.col("n_weights"))


def model_catalog(store: DataFrame) -> DataFrame:
    """Each current model with whether it loads and, if not, why."""
    return current_models(store).select("model_name", "kind", "loaded", "error")


def loaded_models(store: DataFrame) -> DataFrame:
    """Current saves that load, with their weights and output width K."""
    return _with_state(latest_models(store), weight_count()).where("loaded").drop("loaded", "error")


def save_history(store: DataFrame) -> DataFrame:
    """Every save of each exact model name, numbered by time, with when it was replaced.

    ``loaded`` tells whether the weights are as many as the save's own layout
    needs; it is false where either count is unknown. The weights themselves are
    dropped before anything is shuffled.
    """
    need = expected_params(F.col("kind"), F.col("input_size"), F.col("layers"), F.col("labels"))
    saves = typed_store(store).select(
        "model_name",
        "saved_at",
        "kind",
        F.when(F.col("weights").isNotNull(), F.size("weights")).cast("long").alias("n_params"),
        need.cast("long").alias("n_expected"),
    ).distinct()
    by_time = Window.partitionBy("model_name").orderBy("saved_at")
    return saves.select(
        "model_name",
        "saved_at",
        F.row_number().over(by_time).alias("version"),
        F.lead("saved_at").over(by_time).alias("replaced_at"),
        "kind",
        "n_params",
        "n_expected",
        F.coalesce(F.col("n_params") == F.col("n_expected"), F.lit(False)).alias("loaded"),
    )


META_FIELDS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("resample", T.StringType()),
        T.StructField("alpha", T.StringType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
    ]
)


def model_info(store: DataFrame) -> DataFrame:
    """Saved metadata as fields, or 'metadata not found' when it is not a JSON object.

    Parsing is strict JSON (single quotes are invalid), through the variant type.
    """
    m = current_models(store)
    v = F.try_parse_json("meta")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def field(name: str, dtype: str):
        return F.when(is_obj, F.try_variant_get(v, f"$.{name}", dtype))

    return m.select(
        "model_name",
        field("kind", "string").alias("kind"),
        field("size", "int").alias("size"),
        field("resample", "string").alias("resample"),
        field("alpha", "string").alias("alpha"),
        field("labels", "array<string>").alias("labels"),
        F.when(~is_obj, F.lit("metadata not found")).alias("detail"),
    )


def model_row(
    spark: SparkSession,
    name: str,
    kind: str,
    input_size: int,
    layers: list[int] | None,
    labels: list[str],
    weights: list[float],
    meta: dict,
    saved_at,
) -> DataFrame:
    """A one-row frame in the store layout for a model trained in this job."""
    return spark.createDataFrame(
        [(name, kind, int(input_size), layers, list(labels), [float(w) for w in weights], json.dumps(meta), saved_at)],
        STORE_SCHEMA,
    )


def save_model(row: DataFrame, store_path: str) -> None:
    """Append a save; the store resolves to it from now on (see ``latest_models``)."""
    typed_store(row).write.mode("append").parquet(store_path)


def load_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_path)


def upsert(store: DataFrame, row: DataFrame) -> DataFrame:
    """The store's current state after saving ``row``."""
    return latest_models(typed_store(store).unionByName(typed_store(row)))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the ``model_store`` table.

LATEST_MODELS_SQL = """
SELECT model_name, kind, input_size, layers, labels, weights, meta, saved_at
FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC) AS rn FROM model_store)
WHERE rn = 1
"""

# Parameters that the layout of a save needs.
EXPECTED_PARAMS_SQL = """CASE
    WHEN kind = 'mlp' THEN list_sum(list_transform(range(1, len(layers)), lambda i: layers[i] * layers[i + 1] + layers[i + 1]))
    WHEN kind = 'cnn' THEN 896 + 18496
        + ((((input_size - 2) // 2 - 2) // 2) * (((input_size - 2) // 2 - 2) // 2) * 64 * 64 + 64)
        + (64 * len(labels) + len(labels))
    END"""

# Latest saves with ``loaded``: weights present and as many as the layout needs.
LOADED_MODELS_SQL = f"""
SELECT *, weights IS NOT NULL AND len(weights) = {EXPECTED_PARAMS_SQL} AS loaded
FROM ({LATEST_MODELS_SQL})
"""

SAVE_HISTORY_SQL = f"""
SELECT model_name, saved_at, CAST(row_number() OVER w AS INTEGER) AS version, lead(saved_at) OVER w AS replaced_at,
       kind, n_params, n_expected, coalesce(n_params = n_expected, false) AS loaded
FROM (SELECT DISTINCT model_name, saved_at, kind, len(weights) AS n_params, {EXPECTED_PARAMS_SQL} AS n_expected
      FROM model_store)
WINDOW w AS (PARTITION BY model_name ORDER BY saved_at)
"""
