"""Pixel work on decoded rasters: RGB conversion, resize, flatten, scale.

All stages run in one ``mapInArrow`` pass, so pixels cross from the JVM to
Python once per image and no stage shuffles. Inside a task each image is a
NumPy array; output is cut into small Arrow batches because a 150-pixel
feature row is 540 KB.

Input rows carry the image source's raster: ``height``, ``width``,
``n_channels`` (1, 3 or 4) and ``data`` in B, G, R(, A) byte order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sceneflow.session import ship_package

OUTPUT_ROWS_PER_BATCH = 64
# Values in an output batch, at most, unless one row has more.
OUTPUT_VALUES_PER_BATCH = 1 << 20


# ---------------------------------------------------------------- NumPy kernels


def raster(data: bytes, h: int, w: int, c: int) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8, count=h * w * c).reshape(h, w, c)


def stored_rgba_order(img: np.ndarray) -> np.ndarray:
    """Stored channels reordered to R, G, B(, A); gray stays one channel."""
    c = img.shape[2]
    if c == 1:
        return img
    if c == 3:
        return img[:, :, ::-1]
    return img[:, :, [2, 1, 0, 3]]


def to_rgb(img: np.ndarray, alpha: str = "black") -> np.ndarray:
    """Three channels R, G, B as uint8.

    Gray g gives (g, g, g). RGBA with alpha 'black' blends onto black:
    floor(c*a/255 + 0.5), computed exactly in integers; 'drop' keeps r, g, b.
    """
    c = img.shape[2]
    if c == 1:
        return np.repeat(img, 3, axis=2)
    rgb = img[:, :, 2::-1] if c >= 3 else img
    if c == 3:
        return np.ascontiguousarray(rgb)
    if alpha == "drop":
        return np.ascontiguousarray(rgb)
    if alpha != "black":
        raise ValueError(f"alpha must be 'black' or 'drop', not {alpha!r}")
    a = img[:, :, 3:4].astype(np.int64)
    blended = (2 * rgb.astype(np.int64) * a + 255) // 510
    return blended.astype(np.uint8)


def nearest_index(n: int, size: int) -> np.ndarray:
    """Source index ((2i + 1) * n) div (2 * size) for each output index i."""
    i = np.arange(size, dtype=np.int64)
    return ((2 * i + 1) * n) // (2 * size)


def resize_nearest(rgb: np.ndarray, size: int) -> np.ndarray:
    h, w = rgb.shape[:2]
    return rgb[nearest_index(h, size)][:, nearest_index(w, size)]


def _cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    out = np.zeros_like(x)
    m1 = x < 1.0
    m2 = (x >= 1.0) & (x < 2.0)
    out[m1] = ((a + 2.0) * x[m1] - (a + 3.0)) * x[m1] * x[m1] + 1.0
    out[m2] = (((x[m2] - 5.0) * x[m2] + 8.0) * x[m2] - 4.0) * a
    return out


@lru_cache(maxsize=256)
def bicubic_weights(n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(size, width) source positions and Keys cubic weights (a = -0.5) that sum to 1 per row.

    Output i is centred at (i + 0.5) * n / size - 0.5 in source coordinates. Only the
    pixels inside the kernel are listed: four, or more when shrinking, since the
    kernel then widens by n / size. Positions outside the image have no weight.
    """
    scale = n / size
    support = max(1.0, scale)
    centre = (np.arange(size) + 0.5) * scale - 0.5
    first = np.ceil(centre - 2 * support).astype(np.int64)
    at = first[:, None] + np.arange(int(np.floor(4 * support)) + 1)
    weights = _cubic((at - centre[:, None]) / support) * ((at >= 0) & (at < n))
    return np.clip(at, 0, n - 1), weights / weights.sum(axis=1, keepdims=True)


def _round_clip(v: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(v + 0.5), 0, 255).astype(np.uint8)


def resize_bicubic(rgb: np.ndarray, size: int) -> np.ndarray:
    """Horizontal pass then vertical, each rounded and clipped to 0..255."""
    at, weights = bicubic_weights(rgb.shape[1], size)
    across = _round_clip(np.einsum("xk,yxkc->yxc", weights, rgb[:, at].astype(np.float64)))
    at, weights = bicubic_weights(rgb.shape[0], size)
    return _round_clip(np.einsum("yk,ykxc->yxc", weights, across[at].astype(np.float64)))


def resize(rgb: np.ndarray, size: int, resample: str = "nearest") -> np.ndarray:
    if resample == "nearest":
        return resize_nearest(rgb, size)
    if resample == "bicubic":
        return resize_bicubic(rgb, size)
    raise ValueError(f"resample must be 'nearest' or 'bicubic', not {resample!r}")


def weighted_sum(flat: np.ndarray) -> int:
    """sum over i of (i + 1) * flat[i], exactly, in int64."""
    v = flat.reshape(-1).astype(np.int64)
    return int(np.dot(np.arange(1, v.size + 1, dtype=np.int64), v))


# ---------------------------------------------------------------- Spark stage

_OUTPUTS = {
    # raster as stored: channel count and position-weighted checksum in RGB(A) order
    "decoded": [("checksum", T.LongType())],
    # after to_rgb: height, width unchanged and checksum over the RGB bytes
    "rgb": [("rgb_checksum", T.LongType())],
    # after resize: checksum of the S*S*3 bytes
    "resized": [("size", T.IntegerType()), ("pixel_checksum", T.LongType())],
    # resized bytes as ints, index (y*S + x)*3 + c
    "pixels": [("size", T.IntegerType()), ("pixels", T.ArrayType(T.IntegerType()))],
    # the same bytes divided by 255
    "features": [("features", T.ArrayType(T.DoubleType()))],
}


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.IntegerType):
        return pa.list_(pa.int32())
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.DoubleType):
        return pa.list_(pa.float64())
    raise TypeError(dt)


def list_array(values: list[np.ndarray | None], kind: pa.DataType) -> pa.ListArray:
    """One list per value; None gives a null list."""
    sizes = [0 if v is None else v.size for v in values]
    missing = np.array([*(v is None for v in values), False])
    flat = np.concatenate([np.empty(0, kind.value_type.to_pandas_dtype()), *(v for v in values if v is not None)])
    ends = pa.array(np.cumsum([0, *sizes], dtype=np.int32), mask=missing)
    return pa.ListArray.from_arrays(ends, pa.array(flat, type=kind.value_type))


def transform_images(
    df: DataFrame,
    output: str,
    keep: list[str],
    size: int = 150,
    resample: str = "nearest",
    alpha: str = "black",
    keep_invalid: bool = False,
) -> DataFrame:
    """Run the pixel stages on decodable rows and emit ``output``'s columns.

    ``keep`` names pass-through columns (string, int or similar scalars).
    The frame must hold height, width, n_channels and data. Rows whose data is
    null are skipped, or with ``keep_invalid`` get null outputs.
    """
    if output not in _OUTPUTS:
        raise ValueError(f"unknown output {output!r}")
    if size is None or int(size) < 1:
        raise ValueError("size must be a positive integer")
    size = int(size)
    raster_cols = [c for c in ("height", "width", "n_channels", "data") if c not in keep]
    src = (df if keep_invalid else df.where("data IS NOT NULL")).select(*keep, *raster_cols)
    keep_fields = [src.schema[c] for c in keep]
    out_fields = _OUTPUTS[output]
    schema = T.StructType(
        keep_fields + [T.StructField(n, t) for n, t in out_fields]
    )
    arrow_out = [(n, _arrow_type(t)) for n, t in out_fields]

    long_rows = any(isinstance(t, T.ArrayType) for _, t in out_fields)
    step = max(1, min(OUTPUT_ROWS_PER_BATCH, OUTPUT_VALUES_PER_BATCH // (size * size * 3))) if long_rows else OUTPUT_ROWS_PER_BATCH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, step):
                # Only these rows become Python objects; a batch from Spark holds up to 10,000 images.
                part = batch.slice(lo, step)
                cols = {c: part.column(c).to_pylist() for c in ("height", "width", "n_channels", "data")}
                results: dict[str, list] = {name: [] for name, _ in arrow_out}
                for r in range(part.num_rows):
                    if cols["data"][r] is None:
                        for values in results.values():
                            values.append(None)
                        continue
                    img = raster(cols["data"][r], cols["height"][r], cols["width"][r], cols["n_channels"][r])
                    if output == "decoded":
                        results["checksum"].append(weighted_sum(stored_rgba_order(img)))
                        continue
                    rgb = to_rgb(img, alpha)
                    if output == "rgb":
                        results["rgb_checksum"].append(weighted_sum(rgb))
                        continue
                    sq = resize(rgb, size, resample)
                    if output == "resized":
                        results["size"].append(size)
                        results["pixel_checksum"].append(weighted_sum(sq))
                    elif output == "pixels":
                        results["size"].append(size)
                        results["pixels"].append(sq.reshape(-1).astype(np.int32))
                    else:
                        results["features"].append(sq.reshape(-1) / 255.0)
                arrays = [part.column(c) for c in keep]
                for name, typ in arrow_out:
                    vals = results[name]
                    if pa.types.is_list(typ):
                        arrays.append(list_array(vals, typ))
                    else:
                        arrays.append(pa.array(vals, type=typ))
                yield pa.RecordBatch.from_arrays(arrays, names=keep + [n for n, _ in arrow_out])

    ship_package(df.sparkSession)
    return src.mapInArrow(run, schema)


def packed_pixels(df: DataFrame, keep: list[str], size: int, treatments: list[tuple[str, str]]) -> DataFrame:
    """Resized RGB bytes of every image under each (resample, alpha), from one decoding.

    Gives ``keep`` and ``pixels``, with one value per treatment. They take an eighth of the
    features and do not grow with the photos. Rows whose data is null get null pixels.
    """
    src = df.select(*keep, "height", "width", "n_channels", "data")
    kind = pa.list_(pa.binary())
    schema = T.StructType([*(src.schema[c] for c in keep), T.StructField("pixels", T.ArrayType(T.BinaryType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), OUTPUT_ROWS_PER_BATCH):
                part = batch.slice(lo, OUTPUT_ROWS_PER_BATCH)
                packed = []
                for data, *shape in zip(*(part.column(c).to_pylist() for c in ("data", "height", "width", "n_channels"))):
                    img = None if data is None else raster(data, *shape)
                    packed.append(None if img is None else [resize(to_rgb(img, a), size, r).tobytes() for r, a in treatments])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(packed, kind)], [*keep, "pixels"])

    ship_package(df.sparkSession)
    return src.mapInArrow(run, schema)


def treated_features(df: DataFrame, keep: list[str], treatments: list[tuple[str, str]]) -> DataFrame:
    """Feature rows of every image under each treatment, from its ``packed_pixels``.

    Gives ``keep``, ``resample``, ``alpha`` and ``features``.
    """
    src = df.select(*keep, "pixels")
    added = {"resample": T.StringType(), "alpha": T.StringType(), "features": T.ArrayType(T.DoubleType(), containsNull=False)}
    schema = T.StructType([*(src.schema[c] for c in keep), *(T.StructField(n, t) for n, t in added.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo = 0
            while lo < len(batch):
                values = len(batch.column("pixels")[lo][0].as_py())
                part = batch.slice(lo, max(1, min(OUTPUT_ROWS_PER_BATCH, OUTPUT_VALUES_PER_BATCH // values)))
                lo += len(part)
                images = part.column("pixels").to_pylist()
                for i, treatment in enumerate(treatments):
                    features = [np.frombuffer(packed[i], np.uint8) / 255.0 for packed in images]
                    settings = [pa.array([s] * len(part)) for s in treatment]
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c) for c in keep), *settings, list_array(features, pa.list_(pa.float64()))], [*keep, *added]
                    )

    ship_package(df.sparkSession)
    return src.mapInArrow(run, schema)
