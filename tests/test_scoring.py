"""Forward passes, scoring and held-out metrics on models built here."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from sceneflow.operators import metrics as MT
from sceneflow.operators import nn
from sceneflow.operators import scoring as S
from sceneflow.plans.serving import replay_requests
from sceneflow.sources import model_store as M


def test_mlp_forward_matches_loops():
    rng = np.random.default_rng(1)
    layers = [5, 4, 3]
    shapes = nn.mlp_shapes(layers)
    flat = rng.normal(size=sum(int(np.prod(s)) for s in shapes))
    x = rng.normal(size=(2, 5))
    z = nn.mlp_logits(nn.unflatten(flat, shapes), x)
    w1 = flat[:20]
    b1 = flat[20:24]
    w2 = flat[24:36]
    b2 = flat[36:39]
    for r in range(2):
        h = [max(0.0, b1[j] + sum(x[r, i] * w1[i * 4 + j] for i in range(5))) for j in range(4)]
        out = [b2[j] + sum(h[i] * w2[i * 3 + j] for i in range(4)) for j in range(3)]
        assert np.allclose(z[r], out)


def test_cnn_parameter_count_matches_the_catalog_rule():
    for size, k in [(16, 6), (150, 6), (20, 3)]:
        p = ((size - 2) // 2 - 2) // 2
        expected = 896 + 18496 + (p * p * 64 * 64 + 64) + (64 * k + k)
        assert sum(int(np.prod(s)) for s in nn.cnn_shapes(size, k)) == expected


def _store(spark):
    rng = np.random.default_rng(3)
    shapes = nn.mlp_shapes([12, 3])
    w = rng.normal(size=sum(int(np.prod(s)) for s in shapes)).tolist()
    rows = [
        M.model_row(spark, "tiny.h5", "mlp", 2, [12, 3], ["A", "B"], w, {"kind": "mlp"}, dt.datetime(2024, 3, 1)),
        M.model_row(spark, "broken.h5", "mlp", 2, [12, 3], ["A"], w[:-1], {}, dt.datetime(2024, 3, 2)),
    ]
    return rows[0].unionByName(rows[1]), w, shapes


def test_requests_are_resolved_validated_and_scored(spark):
    store, w, shapes = _store(spark)
    x = [0.1 * i for i in range(12)]
    reqs = spark.createDataFrame(
        [("r1", x, "tiny.h5"), ("r2", x[:5], "tiny.h5"), ("r3", x, "broken.h5"), ("r4", None, "tiny.h5"), ("r5", x, "TINY.h5")],
        "request_id string, features array<double>, model_name string",
    )
    out = {r.request_id: r for r in S.score_requests(spark, reqs, store, keep=["request_id"]).collect()}
    assert [out[k].status for k in ("r1", "r2", "r3", "r4", "r5")] == [200, 422, 503, 422, 503]
    z = nn.mlp_logits(nn.unflatten(np.asarray(w), shapes), np.asarray([x]))[0]
    p = np.exp(z - z.max()) / np.exp(z - z.max()).sum()
    assert np.allclose(out["r1"].probabilities, p)
    assert out["r1"].prediction == int(np.argmax(p))
    assert out["r1"].label_name == (["A", "B"][int(np.argmax(p))] if np.argmax(p) < 2 else str(int(np.argmax(p))))
    assert out["r2"].error and out["r2"].probabilities is None


def test_log_loss_example_and_full_confusion_grid(spark):
    scored = spark.createDataFrame(
        [(0, 0, [0.7, 0.3]), (1, 0, [0.6, 0.4]), (0, 0, [0.8, 0.2]), (1, 0, [0.9, 0.1])],
        "truth int, prediction int, probabilities array<double>",
    )
    loss = MT.log_loss(scored).first()["loss"]
    assert math.isclose(loss, 0.949674, abs_tol=1e-6)
    grid = {(r.label, r.prediction): r.n for r in MT.confusion_matrix(spark, scored, 3).collect()}
    assert len(grid) == 9 and sum(grid.values()) == 4 and grid[(1, 0)] == 2 and grid[(2, 2)] == 0
    assert MT.accuracy(scored).first()["accuracy"] == 0.5
    assert MT.accuracy(scored.where(F.lit(False))).first()["accuracy"] is None


def test_requests_are_replayed_by_every_model_of_their_length(spark):
    rng = np.random.default_rng(9)
    at = dt.datetime(2024, 3, 1)
    names = {"a": ["Sea", "Forest"], "b": ["Forest", "Sea"], "large": ["Sea"]}
    sizes = {"a": 2, "b": 2, "large": 3}
    weights = {n: rng.normal(size=(3 * sizes[n] ** 2 + 1) * len(names[n])) for n in names}
    store = None
    for n, labels in names.items():
        row = M.model_row(spark, n, "mlp", sizes[n], [3 * sizes[n] ** 2, len(labels)], labels, weights[n].tolist(), {}, at)
        store = row if store is None else store.unionByName(row)
    x = rng.normal(size=(20, 12))
    asked = [(x[i % 15].tolist(), "ab"[i % 2]) for i in range(20)] + [(rng.normal(size=27).tolist(), "large")]
    asked += [([math.nan] * 12, "a"), ([math.inf] + [0.0] * 11, "a"), ([None] * 12, "a"), (None, "a"), ([0.0] * 27, "a"), ([0.0] * 12, "gone")]
    requests = spark.createDataFrame(asked, "features array<double>, model_name string")

    def answer(model, v):
        shapes = nn.mlp_shapes([len(v), len(names[model])])
        p = nn.softmax_rows(nn.mlp_logits(nn.unflatten(weights[model], shapes), np.array([v])))[0]
        return names[model][int(p.argmax())], p.max()

    expected = {}
    for v, model in asked[:21]:
        for other in names:
            if 3 * sizes[other] ** 2 == len(v):
                (label, own), (label2, second) = answer(model, v), answer(other, v)
                expected.setdefault((model, label, other, label2), []).append((own, second))
    for max_params in (S.MAX_BROADCAST_PARAMS, 1):  # all models in one pass, or one in each
        found = {tuple(r)[:4]: tuple(r)[4:] for r in replay_requests(spark, requests, store, max_params).collect()}
        assert found.keys() == expected.keys()
        for key, pairs in expected.items():
            assert found[key][0] == len(pairs) and np.allclose(found[key][1:], np.mean(pairs, axis=0))


def test_scored_requests_can_keep_their_features(spark):
    at = dt.datetime(2024, 5, 1)
    store = M.model_row(spark, "m", "mlp", 2, [12, 1], ["A"], [0.5] * 13, {}, at)
    requests = spark.createDataFrame([([0.25] * 12, "m"), ([1.0], "m")], "features array<double>, model_name string")
    kept = S.score_requests(spark, requests, store, keep=["features"]).collect()
    assert sorted((r.status, r.features) for r in kept) == [(200, [0.25] * 12), (422, [1.0])]
