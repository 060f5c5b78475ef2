"""Pixel kernels against direct per-pixel definitions."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

from sceneflow.operators import pixels as PX


def _img(h, w, c, seed=0):
    return np.random.default_rng(seed).integers(0, 256, size=(h, w, c), dtype=np.uint8)


def test_nearest_matches_definition_when_shrinking_and_growing():
    for h, w, s in [(9, 13, 4), (3, 5, 16), (16, 16, 16), (1, 7, 4)]:
        rgb = _img(h, w, 3)
        out = PX.resize_nearest(rgb, s)
        for y in range(s):
            for x in range(s):
                sy, sx = ((2 * y + 1) * h) // (2 * s), ((2 * x + 1) * w) // (2 * s)
                assert (out[y, x] == rgb[sy, sx]).all()


def test_same_size_nearest_is_identity():
    rgb = _img(16, 16, 3)
    assert (PX.resize_nearest(rgb, 16) == rgb).all()


def test_to_rgb_layouts():
    # Stored rasters are B, G, R(, A) as the image source gives them.
    gray = np.array([[[7]]], dtype=np.uint8)
    assert PX.to_rgb(gray).tolist() == [[[7, 7, 7]]]
    bgr = np.array([[[1, 2, 3]]], dtype=np.uint8)
    assert PX.to_rgb(bgr).tolist() == [[[3, 2, 1]]]
    bgra = np.array([[[10, 20, 255, 128]]], dtype=np.uint8)
    expected = [int(np.floor(c * 128 / 255 + 0.5)) for c in (255, 20, 10)]
    assert PX.to_rgb(bgra, "black").tolist() == [[expected]]
    assert PX.to_rgb(bgra, "drop").tolist() == [[[255, 20, 10]]]


def test_bicubic_constant_image_stays_constant_and_weights_sum_to_one():
    rgb = np.full((37, 23, 3), 200, dtype=np.uint8)
    assert (PX.resize_bicubic(rgb, 16) == 200).all()
    for n, s in [(37, 16), (5, 16), (16, 16)]:
        assert np.allclose(PX.bicubic_weights(n, s)[1].sum(axis=1), 1.0)


def _cubic(x):
    x = abs(x)
    if x < 1:
        return 1.5 * x**3 - 2.5 * x**2 + 1
    return -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0.0


def _resized_row(row, size):
    """One line of pixels by the definition: every source pixel weighed for every output pixel."""
    n = len(row)
    widen = max(1.0, n / size)
    out = []
    for i in range(size):
        weights = [_cubic((j - ((i + 0.5) * n / size - 0.5)) / widen) for j in range(n)]
        value = sum(w * int(v) for w, v in zip(weights, row)) / sum(weights)
        out.append(min(255, max(0, int(np.floor(value + 0.5)))))
    return out


def test_bicubic_equals_weighing_every_pixel():
    for h, w, s in [(9, 13, 4), (3, 5, 16), (16, 16, 16), (1, 7, 4), (40, 2, 9)]:
        rgb = _img(h, w, 3, seed=h)
        across = np.array([[_resized_row(rgb[y, :, c], s) for c in range(3)] for y in range(h)]).transpose(0, 2, 1)
        down = np.array([[_resized_row(across[:, x, c], s) for c in range(3)] for x in range(s)]).transpose(2, 0, 1)
        assert (PX.resize_bicubic(rgb, s) == down).all()


def test_weighted_sum_is_exact():
    flat = np.array([255] * 1000, dtype=np.uint8)
    assert PX.weighted_sum(flat) == 255 * 1000 * 1001 // 2


def test_memory_does_not_follow_the_size_of_arrow_batches(monkeypatch):
    """The pixel stage on one batch of 3,000 images, without Spark."""
    n, data = 3000, _img(64, 64, 3).tobytes()
    columns = {"image_id": [str(i) for i in range(n)], "height": [64] * n, "width": [64] * n, "n_channels": [3] * n, "data": [data] * n}
    kinds = {"image_id": T.StringType(), "height": T.IntegerType(), "width": T.IntegerType(), "n_channels": T.IntegerType(), "data": T.BinaryType()}
    schema = {name: T.StructField(name, kind) for name, kind in kinds.items()}
    frame = SimpleNamespace(schema=schema, sparkSession=None, mapInArrow=lambda run, _: run)
    frame.where = frame.select = lambda *_: frame
    monkeypatch.setattr(PX, "ship_package", lambda _: None)
    run = PX.transform_images(frame, "features", ["image_id"], size=150)
    batch = pa.RecordBatch.from_pydict(columns)
    tracemalloc.start()
    rows = sum(out.num_rows for out in run(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == n and peak < 40e6
