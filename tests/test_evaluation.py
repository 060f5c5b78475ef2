"""Evaluation of stored models on small made-up images, against the forward pass on each image."""

import datetime as dt

import numpy as np
import pytest
from sceneflow.operators import nn
from sceneflow.operators import pixels as PX
from sceneflow.plans import evaluation as E
from sceneflow.session import new_scratch
from sceneflow.sources import model_store as M

AT = dt.datetime(2024, 3, 1)
LABELS = {"two": ["Sea", "Forest"], "three": ["Forest", "Street", "Sea"], "none": ["Moon"], "broken": ["Sea", "Forest"]}


@pytest.fixture(scope="module")
def images(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(30):
        h, w, c = int(rng.integers(1, 9)), int(rng.integers(1, 9)), int(rng.choice([1, 3, 4]))
        label = ["Sea", "Forest", "sea", None][i % 4]
        rows.append((f"test/{i}", "test", label, True, h, w, c, rng.integers(0, 256, h * w * c, dtype=np.uint8).tobytes()))
    rows.append(("test/x", "test", "Sea", False, None, None, None, None))
    rows.append(("train/x", "train", "Sea", True, 1, 1, 1, b"a"))
    kinds = "image_id string, split string, label_txt string, valid boolean, height int, width int, n_channels int, data binary"
    return spark.createDataFrame(rows, kinds)


@pytest.fixture(scope="module")
def weights():
    rng = np.random.default_rng(5)
    return {name: rng.normal(size=13 * len(labels) - (name == "broken")).tolist() for name, labels in LABELS.items()}


@pytest.fixture(scope="module")
def store(spark, weights):
    out = None
    for name, labels in LABELS.items():
        row = M.model_row(spark, name, "mlp", 2, [12, len(labels)], labels, weights[name], {}, AT)
        out = row if out is None else out.unionByName(row)
    return out


def _expected(images, weights, name, treatment):
    """(truth, prediction, loss) of each image whose label the model knows."""
    params, out = nn.unflatten(np.array(weights[name]), nn.mlp_shapes([12, len(LABELS[name])])), []
    for r in images.where("valid AND split = 'test'").collect():
        if r.label_txt in LABELS[name]:
            rgb = PX.to_rgb(PX.raster(bytes(r.data), r.height, r.width, r.n_channels), treatment[1])
            p = nn.softmax_rows(nn.mlp_logits(params, PX.resize(rgb, 2, treatment[0]).reshape(1, -1) / 255.0))[0]
            truth = LABELS[name].index(r.label_txt)
            out.append((truth, int(p.argmax()), -np.log(np.clip(p[truth], 1e-7, 1 - 1e-7))))
    return out


def test_models_are_compared_under_both_treatments(spark, images, store, weights):
    found = {r.model_name: r for r in E.compare_models(spark, images, store).collect()}
    assert set(found) == {"two", "three", "none"}
    assert tuple(found["none"])[1:] == (0, None, None, None, None, 0)
    for name in ("two", "three"):
        prepared, served = (_expected(images, weights, name, t) for t in (("nearest", "black"), ("bicubic", "drop")))
        expected = [len(prepared)]
        for rows in (prepared, served):
            expected += [np.mean([t == p for t, p, _ in rows]), np.mean([loss for *_, loss in rows])]
        expected.append(sum(a[1] != b[1] for a, b in zip(prepared, served)))
        assert np.allclose(tuple(found[name])[1:], expected) and expected[0] == 16


def test_a_missing_model_is_an_error(spark, images, store):
    for name in ("broken", "unknown"):
        with pytest.raises(ValueError, match="not available"):
            E.evaluate(spark, images, store, new_scratch(spark, "evaluation"), name)
