"""Temperatures against a direct search, on made-up layer values and images."""

import datetime as dt

import numpy as np
import pytest

from sceneflow.operators import nn, scoring
from sceneflow.plans import calibration as C
from sceneflow.session import new_scratch
from sceneflow.sources import model_store as M


def _mean_loss(logits, truth, t):
    p = nn.softmax_rows(logits / t)
    return -np.log(p[np.arange(len(truth)), truth]).mean()


def test_temperatures_have_the_least_loss(spark):
    rng = np.random.default_rng(3)
    truth = rng.integers(0, 4, 200)
    right = rng.normal(size=(200, 4)) + 2 * np.eye(4)[truth]
    models = {"sure": right * 5, "unsure": right / 3, "hopeless": -right, "perfect": 9 * np.eye(4)[truth], "level": np.full((200, 4), 2.0)}
    rows = [(name, z.tolist(), int(t)) for name, logits in models.items() for z, t in zip(logits, truth)]
    found = C.fit_temperatures(spark.createDataFrame(rows, "model_name string, logits array<double>, truth int"))
    got = {r.model_name: r.temperature for r in found.collect()}
    assert got["hopeless"] == pytest.approx(20) and got["perfect"] == pytest.approx(0.05) and got["level"] == 1
    tried = np.geomspace(0.05, 20, 20_001)
    for name in ("sure", "unsure"):
        losses = [_mean_loss(models[name], truth, t) for t in tried]
        assert got[name] == pytest.approx(tried[int(np.argmin(losses))], rel=1e-3)
        assert _mean_loss(models[name], truth, got[name]) <= min(losses) + 1e-12


def test_calibration_is_checked_on_uploads_and_serves_requests(spark):
    rng = np.random.default_rng(6)
    labels, at = ["Sea", "Forest"], dt.datetime(2024, 5, 1)
    weights = (4 * rng.normal(size=26)).tolist()
    store = M.model_row(spark, "m", "mlp", 2, [12, 2], labels, weights, {}, at)
    store = store.unionByName(M.model_row(spark, "no images", "mlp", 2, [12, 1], ["Moon"], [0.5] * 13, {}, at))
    pixels = rng.integers(0, 256, (40, 12), dtype=np.uint8)
    rows = [(f"{'test' if i < 30 else 'uploads'}/{i}", "test" if i < 30 else "uploads", labels[i % 2], True, 2, 2, 3, pixels[i].tobytes()) for i in range(40)]
    rows.append(("uploads/broken", "uploads", "Sea", False, None, None, None, None))
    kinds = "image_id string, split string, label_txt string, valid boolean, height int, width int, n_channels int, data binary"
    reviews = [(i, f"uploads/{i}", "Sea", at) for i in range(30, 36)] + [(99, "uploads/30", "Forest", at), (98, "uploads/31", None, at)]
    reviews += [(97, "uploads/broken", "Sea", at), (96, "uploads/36", "Other", at), (95, "uploads/gone", "Sea", at)]
    path = new_scratch(spark, "temperatures")
    found = C.calibrate(spark, spark.createDataFrame(rows, kinds), spark.createDataFrame(reviews, "review_id int, path string, label_txt string, reviewed_at timestamp_ntz"), store, path)
    report = {r.model_name: r for r in found.collect()}

    features = pixels.reshape(40, 2, 2, 3)[:, :, :, ::-1].reshape(40, 12) / 255.0
    logits = nn.mlp_logits(nn.unflatten(np.array(weights), nn.mlp_shapes([12, 2])), features)
    m, truth = report["m"], np.arange(40) % 2
    assert (m.n_rows, m.n_reviewed) == (30, 5)  # one review was taken back, one corrected
    assert m.loss_before == pytest.approx(_mean_loss(logits[:30], truth[:30], 1))
    assert m.loss_after == pytest.approx(_mean_loss(logits[:30], truth[:30], m.temperature)) and m.loss_after <= m.loss_before
    seen, said = [30, 32, 33, 34, 35], np.array([1, 0, 0, 0, 0])
    assert m.accuracy == pytest.approx((logits[seen].argmax(axis=1) == said).mean())
    assert m.confidence_after == pytest.approx(nn.softmax_rows(logits[seen] / m.temperature).max(axis=1).mean())
    assert tuple(report["no images"]) == ("no images", 1.0, 0, None, None, 0, None, None, None)

    requests = spark.createDataFrame([("r", features[0].tolist(), "m", at)], "request_id string, features array<double>, model_name string, received_at timestamp_ntz")
    served = scoring.score_requests(spark, requests, store, ["request_id"], temperatures=C.read_temperatures(spark, path, store)).first()
    assert served.confidence == pytest.approx(nn.softmax_rows(logits[:1] / m.temperature).max())
    newer = store.unionByName(M.model_row(spark, "m", "mlp", 2, [12, 2], labels, weights, {}, at + dt.timedelta(1)))
    assert [r.model_name for r in C.read_temperatures(spark, path, newer).collect()] == ["no images"]


def test_calibration_decodes_the_images_once(spark):
    at, read = dt.datetime(2024, 5, 1), spark.sparkContext.accumulator(0)
    store = M.model_row(spark, "m", "mlp", 2, [12, 2], ["Sea", "Forest"], [0.1] * 26, {}, at)
    rows = [(f"{split}/{i}", split, "Sea", True, 2, 2, 3, bytes(12)) for split in ("test", "uploads") for i in range(5)]
    kinds = "image_id string, split string, label_txt string, valid boolean, height int, width int, n_channels int, data binary"

    def decode(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    images = spark.createDataFrame(rows, kinds).mapInPandas(decode, kinds)
    reviews = spark.createDataFrame([(1, "uploads/1", "Sea", at)], "review_id int, path string, label_txt string, reviewed_at timestamp_ntz")
    report = C.calibrate(spark, images, reviews, store, new_scratch(spark, "temperatures")).first()
    assert (report.n_rows, report.n_reviewed, read.value) == (5, 1, 10)
