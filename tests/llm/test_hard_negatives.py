"""Hard negatives against scoring every pair, on small vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sceneflow.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<double>, label string, id string, anchor string, score int"


def _rows():
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist(), f"l{i % 3}") for i in range(300)]
    rows += [(300 + i, rows[10][1], f"l{i % 2}") for i in range(100)]  # copies of one vector
    rows += [(400 + i, (np.array(rows[10][1]) + rng.normal(size=6) / 50).tolist(), "l1") for i in range(40)]
    rows += [(500 + i, rng.normal(size=2).tolist(), f"l{i % 2}") for i in range(30)]
    odd = [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [2e6] * 6, [-2e6] * 6]
    rows += [(600 + 10 * i, v, "l0") for i, v in enumerate(odd)]
    rows += [(700, [1.0] * 6, None), (None, [1.0] * 6, "l1"), rows[20], rows[20], (20, [0.5] * 6, "l2")]
    return [(*r, "x", "y", 0) for r in rows]


def _expected(rows, n_positive=5, n_negative=3):
    usable = {}
    for i, v, label, *_ in rows:
        if i is None or label is None or not v or any(x is None or not math.isfinite(x) for x in v):
            continue
        q = tuple(math.floor(256 * x) for x in v)
        if sum(x * x for x in q) < 2**62:
            usable[i, label, q] = None
    out = []
    for i, label, q in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, r)), j, m) for j, m, r in usable if j != i and len(r) == len(q))
        for p, j, _ in [s for s in scored if s[2] == label][:n_positive]:
            fits = [(n, m) for n, m, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(i, j, rank, m, -p, -n) for rank, (n, m) in enumerate(fits[:n_negative], 1)]
    return sorted(out)


@pytest.mark.parametrize("window,block", [(128, 512), (4, 2)])
def test_mining_equals_scoring_every_pair(spark, monkeypatch, window, block):
    monkeypatch.setattr(H, "WINDOW_ROWS", window)
    monkeypatch.setattr(H, "BLOCK_WINDOWS", block)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 50 * block)
    found = H.mine_hard_negatives(spark.createDataFrame(_rows(), SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _expected(_rows())


def test_empty_table_and_no_anchors(spark):
    vectors = spark.createDataFrame(_rows(), SCHEMA)
    assert H.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
    assert H.mine_hard_negatives(vectors, F.lit(False)).count() == 0


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    for spread in (0.01, 1.0, 30.0):
        centre = rng.normal(size=8) * 100
        x = np.floor(centre + rng.normal(size=(50, 8)) * 100 * spread)
        references, anchors = np.floor(rng.normal(size=(5, 8)) * 100), np.floor(rng.normal(size=(40, 8)) * 300)
        angles, norms = H._angles(x, references), np.linalg.norm(x, axis=1)
        window = {"near": angles.min(axis=0), "far": angles.max(axis=0), "short": norms.min(), "long": norms.max()}
        low, high = H.score_bounds(H._angles(anchors, references), np.linalg.norm(anchors, axis=1), window)
        scores = anchors @ x.T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()
