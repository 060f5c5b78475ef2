"""Scoring feature vectors with stored models.

Requests are resolved against the model catalog with a broadcast join (the
catalog has one row per model name), validated with plain column expressions,
and only then handed to Python: one ``mapInArrow`` pass stacks the vectors of
each model in an Arrow batch into a matrix and runs the forward pass in NumPy.
The weights travel once per executor as a broadcast variable. Only models that
the requests name are loaded, in groups of bounded size with one pass each, so
the size of the store does not matter. Softmax, argmax, confidence and class names
are Spark expressions over the returned logits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sceneflow.functions import DEFAULT_MODEL, argmax, class_name, confidence, softmax
from sceneflow.operators import nn
from sceneflow.operators.pixels import raster, resize, to_rgb
from sceneflow.sources.model_store import LOADED_MODELS_SQL, current_models, loaded_models
from sceneflow.session import broadcast_if_small, ship_package

# Parameters broadcast together (8 bytes each): 64 million doubles, 512 MB. Models
# beyond it are scored in further passes.
MAX_BROADCAST_PARAMS = 64_000_000

SCORED_ROWS_PER_BATCH = 256
SCORED_IMAGES_PER_BATCH = 64


def model_table(store: DataFrame) -> DataFrame:
    """Current models without weights: name, kind, size, layers, labels, K, loaded, error."""
    return current_models(store).select("model_name", "kind", "loaded", "error", "input_size", "layers", "labels", "k")


def model_groups(store: DataFrame, names: DataFrame, max_params: int = MAX_BROADCAST_PARAMS) -> list[list[str]]:
    """The loadable models among ``names`` (column model_name), in groups to broadcast together.

    A group holds at most ``max_params`` parameters, or one model that is larger.
    """
    loaded = current_models(store).where("loaded")
    wanted = loaded.join(names, "model_name", "left_semi").select("model_name", F.col("n_weights").alias("n"))
    groups: list[list[str]] = []
    room = 0
    for r in wanted.orderBy("model_name").collect():
        if not groups or r["n"] > room:
            groups.append([])
            room = max_params
        groups[-1].append(r["model_name"])
        room -= r["n"]
    return groups


def load_model_bank(spark: SparkSession, store: DataFrame, names: list[str]):
    """Broadcast the weights of the loadable models among ``names``."""
    m = loaded_models(store).where(F.col("model_name").isin(*names))
    bank = {}
    for r in m.select("model_name", "kind", "input_size", "layers", "labels", "weights").collect():
        k = (r["layers"][-1] if r["kind"] == "mlp" else len(r["labels"]))
        shapes = nn.shapes_for(r["kind"], r["input_size"], r["layers"], k)
        bank[r["model_name"]] = (r["kind"], int(r["input_size"]), np.asarray(r["weights"], dtype=np.float64), shapes)
    return spark.sparkContext.broadcast(bank)


def _logits_stage(df: DataFrame, bank, features: str, model: str, enabled: str, with_features: bool = False) -> DataFrame:
    """Add ``logits`` (array<double>) for rows where ``enabled`` is true, and drop ``features`` unless asked not to."""
    kept = [f for f in df.schema.fields if with_features or f.name != features]
    out_schema = T.StructType([*kept, T.StructField("logits", T.ArrayType(T.DoubleType()))])
    keep = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = bank.value
        params = {}
        for batch in batches:
            n = batch.num_rows
            for lo in range(0, n, SCORED_ROWS_PER_BATCH):
                part = batch.slice(lo, min(SCORED_ROWS_PER_BATCH, n - lo))
                names = part.column(model).to_pylist()
                on = part.column(enabled).to_pylist()
                feats = part.column(features)
                result: list = [None] * part.num_rows
                groups: dict[str, list[int]] = {}
                for i, (name, flag) in enumerate(zip(names, on)):
                    if flag and name in models:
                        groups.setdefault(name, []).append(i)
                for name, rows in groups.items():
                    kind, size, weights, shapes = models[name]
                    if name not in params:
                        params[name] = nn.unflatten(weights, shapes)
                    sub = feats.take(pa.array(rows, type=pa.int64())).flatten()
                    x = sub.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
                    z = nn.logits(kind, params[name], x, size)
                    for j, i in enumerate(rows):
                        result[i] = z[j]
                arrays = [part.column(c) for c in keep]
                arrays.append(pa.array([None if v is None else v.tolist() for v in result], type=pa.list_(pa.float64())))
                yield pa.RecordBatch.from_arrays(arrays, names=keep + ["logits"])

    ship_package(df.sparkSession)
    return df.mapInArrow(run, out_schema)


def image_logits(images: DataFrame, bank, treatments: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """Every model of ``bank`` on every decodable image, which is decoded once.

    ``treatments`` are (resample, alpha) pairs. Gives ``keep``, ``model_name`` and
    ``logits``, an array for each treatment; pixels and features never leave the task.
    """
    source = images.where("valid").select(*keep, "height", "width", "n_channels", "data")
    outputs = {"model_name": T.StringType(), "logits": T.ArrayType(T.ArrayType(T.DoubleType()))}
    schema = T.StructType([*(source.schema[c] for c in keep), *(T.StructField(n, t) for n, t in outputs.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = {name: (kind, size, nn.unflatten(w, shapes)) for name, (kind, size, w, shapes) in bank.value.items()}
        for batch in batches:
            for start in range(0, len(batch), SCORED_IMAGES_PER_BATCH):
                part = batch.slice(start, SCORED_IMAGES_PER_BATCH)
                rasters = [raster(*(part.column(c)[i].as_py() for c in ("data", "height", "width", "n_channels"))) for i in range(len(part))]
                logits: dict[str, list] = {name: [] for name in models}
                for resample, alpha in treatments:
                    rgb = [to_rgb(r, alpha) for r in rasters]
                    features = {
                        size: np.stack([resize(r, size, resample).reshape(-1) / 255.0 for r in rgb])
                        for size in {size for _, size, _ in models.values()}
                    }
                    for name, (kind, size, params) in models.items():
                        logits[name].append(nn.logits(kind, params, features[size], size))
                for name, by_treatment in logits.items():
                    values = [[z[i].tolist() for z in by_treatment] for i in range(len(part))]
                    columns = [part.column(c) for c in keep]
                    names = pa.array([name] * len(part))
                    yield pa.RecordBatch.from_arrays(
                        [*columns, names, pa.array(values, pa.list_(pa.list_(pa.float64())))], [*keep, *outputs]
                    )

    ship_package(images.sparkSession)
    return source.mapInArrow(run, schema)


def vector_logits(rows: DataFrame, bank, features: str) -> DataFrame:
    """Every model of ``bank`` on every vector of its input length.

    Gives the other columns of ``rows``, ``candidate`` (the model's name) and ``logits``.
    """
    keep = [c for c in rows.columns if c != features]
    added = {"candidate": T.StringType(), "logits": T.ArrayType(T.DoubleType())}
    schema = T.StructType([*(rows.schema[c] for c in keep), *(T.StructField(n, t) for n, t in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = {name: (kind, size, nn.unflatten(w, shapes)) for name, (kind, size, w, shapes) in bank.value.items()}
        for batch in batches:
            for start in range(0, len(batch), SCORED_ROWS_PER_BATCH):
                part = batch.slice(start, SCORED_ROWS_PER_BATCH)
                lengths = np.diff(np.asarray(part.column(features).offsets))
                for name, (kind, size, params) in models.items():
                    fits = part.filter(pa.array(lengths == size * size * 3))
                    if len(fits):
                        x = np.asarray(fits.column(features).flatten(), np.float64).reshape(len(fits), -1)
                        logits = pa.array(list(nn.logits(kind, params, x, size)), pa.list_(pa.float64()))
                        columns = [*(fits.column(c) for c in keep), pa.array([name] * len(fits)), logits]
                        yield pa.RecordBatch.from_arrays(columns, [*keep, *added])

    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def score_columns(logits: Column, labels: Column, double_softmax: bool = False) -> list[Column]:
    """prediction, label_name, confidence and probabilities from logits, in that order."""
    p = softmax(logits)
    if double_softmax:
        p = softmax(p)
    pred = argmax(p)
    return [pred, class_name(pred, labels), confidence(p), p]


def resolve_requests(requests: DataFrame, models: DataFrame, default: str = DEFAULT_MODEL) -> DataFrame:
    """Attach the resolved model and its catalog entry; status 503 when it does not load.

    The match is exact (case, spaces and the empty string count).
    """
    cat = broadcast_if_small(
        models.where("loaded").select(
            "model_name", "kind", "input_size", "labels", F.lit(True).alias("available")
        )
    )
    req = requests.withColumn("model_name", F.coalesce(F.col("model_name"), F.lit(default)))
    r = req.join(cat, "model_name", "left")
    return r.withColumn("status", F.when(F.col("available").isNull(), F.lit(503)).cast("int"))


def validate_columns(status: Column, features: Column, input_size: Column) -> tuple[Column, Column]:
    """(status, error) after the length check; 503 rows stay 503."""
    n = input_size * input_size * 3
    bad_len = features.isNull() | (F.size(features) != n)
    new_status = F.when(status.isNotNull(), status).when(bad_len, F.lit(422)).otherwise(F.lit(200))
    error = (
        F.when(status == 503, F.lit("model not available"))
        .when(features.isNull(), F.lit("features missing"))
        .when(bad_len, F.format_string("expected %d features, got %d", n, F.size(features)))
    )
    return new_status.cast("int"), error


def score_requests(
    spark: SparkSession,
    requests: DataFrame,
    store: DataFrame,
    keep: list[str],
    features: str = "features",
    double_softmax: bool = False,
    default: str = DEFAULT_MODEL,
    max_params: int = MAX_BROADCAST_PARAMS,
    temperatures: DataFrame | None = None,
) -> DataFrame:
    """Resolve, validate and score; one output row per request row.

    ``temperatures`` (model_name, temperature), one row per model, calibrate the
    probabilities; see ``sceneflow.plans.calibration``.

    Output: ``keep`` columns, model_name, status, error, prediction,
    label_name, confidence, probabilities (null unless status 200).
    """
    models = model_table(store)
    named = requests.select(F.coalesce("model_name", F.lit(default)).alias("model_name")).distinct()
    groups = model_groups(store, named, max_params) or [[]]
    r = resolve_requests(requests, models, default)
    status, error = validate_columns(F.col("status"), F.col(features), F.col("input_size"))
    extra = [c for c in ("model_name", "labels", features) if c not in keep]
    r = r.select(*keep, *extra, status.alias("status"), error.alias("error"))
    r = r.withColumn("_score", F.col("status") == 200)
    scored = None
    for group in groups:
        mine = F.col("_score") & F.col("model_name").isin(*group)
        # The first pass also carries the rows that no model scores.
        rows = r.where(mine) if scored else r.where(mine | ~F.col("_score"))
        part = _logits_stage(rows, load_model_bank(spark, store, group), features, "model_name", "_score", features in keep)
        scored = scored.union(part) if scored else part
    ok = F.col("status") == 200
    logits = F.col("logits")
    if temperatures is not None:
        scored = scored.join(broadcast_if_small(temperatures.select("model_name", "temperature")), "model_name", "left")
        logits = F.transform(logits, lambda z: z / F.coalesce("temperature", F.lit(1.0)))
    cols = score_columns(logits, F.col("labels"), double_softmax)
    names = ["prediction", "label_name", "confidence", "probabilities"]
    return scored.select(
        *keep,
        *(["model_name"] if "model_name" not in keep else []),
        "status",
        "error",
        *[F.when(ok, c).alias(n) for c, n in zip(cols, names)],
    )


def score_with_model(
    spark: SparkSession, rows: DataFrame, store: DataFrame, model: str, keep: list[str],
    features: str = "features", double_softmax: bool = False,
) -> DataFrame:
    """Score every row of ``rows`` with one named, loadable model; null features give null results."""
    bank = load_model_bank(spark, store, [model])
    if model not in bank.value:
        raise ValueError(f"model {model!r} is not available")
    labels = list(model_table(store).where(F.col("model_name") == model).first()["labels"])
    r = rows.select(*keep, features).withColumn("model_name", F.lit(model)).withColumn("_score", F.col(features).isNotNull())
    scored = _logits_stage(r, bank, features, "model_name", "_score")
    names = F.array(*[F.lit(s) for s in labels]) if labels else F.array().cast("array<string>")
    cols = score_columns(F.col("logits"), names, double_softmax)
    outputs = zip(cols, ["prediction", "label_name", "confidence", "probabilities"])
    return scored.select(*keep, "model_name", *[F.when(F.col("logits").isNotNull(), c).alias(n) for c, n in outputs])


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over ``feature_requests`` and ``model_store``.

RESOLVE_MODEL_SQL = f"""
SELECT r.request_id, r.received_at, coalesce(r.model_name, 'model_cnn.h5') AS model_name,
       CASE WHEN c.model_name IS NULL THEN 503 END AS status
FROM feature_requests r
LEFT JOIN (SELECT model_name FROM ({LOADED_MODELS_SQL}) WHERE loaded) c
  ON c.model_name = coalesce(r.model_name, 'model_cnn.h5')
"""

VALIDATE_FEATURES_SQL = f"""
SELECT r.request_id, r.received_at, c.model_name, CAST(len(r.features) AS INTEGER) AS n_values,
       CASE WHEN r.features IS NULL OR len(r.features) <> c.input_size * c.input_size * 3 THEN 422 ELSE 200 END AS status
FROM feature_requests r
JOIN (SELECT model_name, input_size FROM ({LOADED_MODELS_SQL}) WHERE loaded) c
  ON c.model_name = coalesce(r.model_name, 'model_cnn.h5')
"""
