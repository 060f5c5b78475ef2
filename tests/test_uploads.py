"""Reports on served uploads, and scoring with more models than fit one broadcast."""

import datetime as dt

import numpy as np

from sceneflow.operators import nn
from sceneflow.operators import scoring as S
from sceneflow.plans import serving
from sceneflow.sources import model_store as M

RESULTS = [
    ("data/uploads/2024-03-01/a.png", 200, 0, "Forest"),
    ("data/uploads/2024-03-01/b.png", 200, 0, "Forest"),
    ("data/uploads/2024-03-01/c.png", 200, 1, "Sea"),
    ("data/uploads/2024-03-01/d.png", 422, None, None),
    ("data/uploads/2024-02-30/e.png", 200, 1, "Sea"),
    ("uploads/f.png", 200, 1, "Sea"),
]
SCHEMA = "image_id string, status int, prediction int, label_name string"


def test_mix_counts_accepted_uploads_and_keeps_undated_ones(spark):
    mix = serving.upload_prediction_mix(spark.createDataFrame(RESULTS, SCHEMA)).collect()
    day = dt.date(2024, 3, 1)
    assert {(r.day, r.label_name): (r.n, r.share) for r in mix} == {
        (day, "Forest"): (2, 2 / 3),
        (day, "Sea"): (1, 1 / 3),
        (None, "Sea"): (2, 1.0),
    }


def test_latest_review_decides_even_when_it_is_null(spark):
    t1, t2 = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2)
    # Reviews made up for this test.
    reviews = spark.createDataFrame(
        [
            (1, r"data\uploads\2024-03-01\a.png", "Sea", t1),
            (2, "data/uploads/2024-03-01/a.png", "Forest", t1),
            (3, "data/uploads/2024-03-01/b.png", "Forest", t1),
            (4, "data/uploads/2024-03-01/b.png", None, t2),
            (5, "data/uploads/2024-03-01/c.png", "Forest", t1),
            (6, "uploads/f.png", "sea", t1),
            (7, "uploads/not-listed.png", "Sea", t1),
        ],
        "review_id bigint, path string, label_txt string, reviewed_at timestamp_ntz",
    )
    out = serving.upload_accuracy(spark.createDataFrame(RESULTS, SCHEMA), reviews, ["Forest", "Sea"]).collect()
    assert {r.day: tuple(r)[1:] for r in out} == {dt.date(2024, 3, 1): (3, 2, 1, 0.5), None: (2, 0, 0, None)}


def test_models_beyond_one_broadcast_are_scored_in_groups(spark):
    rng = np.random.default_rng(5)
    shapes = nn.mlp_shapes([12, 3])
    weights = {f"m{i}": rng.normal(size=39) for i in range(5)}
    store = None
    for name, w in weights.items():
        row = M.model_row(spark, name, "mlp", 2, [12, 3], ["A", "B", "C"], w.tolist(), {}, dt.datetime(2024, 3, 1))
        store = row if store is None else store.unionByName(row)
    x = [0.1 * i for i in range(12)]
    wanted = ["m0", "m1", "m3", "m4"]
    requests = spark.createDataFrame(
        [(n, n, x) for n in wanted] + [("none", "unknown", x), ("short", "m0", x[:3])],
        "request_id string, model_name string, features array<double>",
    )
    assert S.model_groups(store, requests.select("model_name"), 80) == [["m0", "m1"], ["m3", "m4"]]
    out = {r.request_id: r for r in S.score_requests(spark, requests, store, ["request_id"], max_params=80).collect()}
    assert len(out) == 6 and out["none"].status == 503 and out["short"].status == 422
    for n in wanted:
        z = nn.mlp_logits(nn.unflatten(weights[n], shapes), np.array([x]))
        assert np.allclose(out[n].probabilities, nn.softmax_rows(z)[0])
