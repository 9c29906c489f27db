"""Ball weights from trees of boxes and on the cell grid equal a brute-force count over all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from kcentric.operators import ball_tree, balls


def _frame(spark, pts, weights):
    return spark.createDataFrame(
        [(i, [float(v) for v in p], int(w)) for i, (p, w) in enumerate(zip(pts, weights))],
        "point_id bigint, coords array<double>, weight bigint",
    )


def _brute(pts, weights, r):
    out = {}
    for i, p in enumerate(pts):
        total = 0
        for q, w in zip(pts, weights):
            acc = None
            for a, b in zip(p, q):
                t = (float(a) - float(b)) * (float(a) - float(b))
                acc = t if acc is None else acc + t
            if math.sqrt(acc) <= r:
                total += w
        out[i] = total
    return out


def _points(dim, seed):
    rng = random.Random(seed)
    # a third of the rows in one tight cluster, far smaller than the radius
    hot = [[5.0 + rng.uniform(-0.01, 0.01) for _ in range(dim)] for _ in range(150)]
    # a dense cluster about as wide as the radius, cut by ball boundaries
    mid = [[rng.uniform(-1.0, 1.0) for _ in range(dim)] for _ in range(100)]
    spread = [[round(rng.uniform(-6, 6), 1) for _ in range(dim)] for _ in range(150)]
    # points exactly on a ball's boundary, repeats and a negative zero
    edge = [[0.0] * dim, [1.0] + [0.0] * (dim - 1), [-0.0] * dim, [0.0] * dim]
    return hot + mid + spread + edge


@pytest.mark.parametrize("dim", [2, 7])
@pytest.mark.parametrize("radius", [0.0, 0.05, 1.0, 2.5])
def test_ball_weights_equal_brute_force(spark, dim, radius):
    pts = _points(dim, dim)
    weights = [1 + (i % 3) for i in range(len(pts))]
    got = {
        r["point_id"]: r["ball_weight"]
        for r in balls.ball_weights(_frame(spark, pts, weights), radius).collect()
    }
    assert got == _brute(pts, weights, radius)


@pytest.mark.parametrize("explode", ["probes", "targets"])
def test_weight_within_both_layouts(spark, explode):
    pts = _points(2, 5)
    weights = [1] * len(pts)
    df = _frame(spark, pts, weights)
    found = balls.weight_within(df, df, 1.0, 2, explode=explode).collect()
    want = {k: v for k, v in _brute(pts, weights, 1.0).items() if v > 0}
    assert {r["point_id"]: r["ball_weight"] for r in found} == want


@pytest.mark.parametrize("dim", [1, 3, 7])
def test_many_small_tiles_equal_brute_force(spark, monkeypatch, dim):
    for name, value in {"TILE_ROWS": 20, "LEAF_ROWS": 4, "BALLS_AT_ONCE": 50, "MOST_PAIRS": 64, "SAMPLE_ROWS": 150}.items():
        monkeypatch.setattr(ball_tree, name, value)
    pts = _points(dim, dim) + [[2.0] * dim] * 200  # a third of the rows in one place
    weights = [i % 4 for i in range(len(pts))]
    found = balls.ball_weights(_frame(spark, pts, weights), 1.0).collect()
    assert {r["point_id"]: r["ball_weight"] for r in found} == _brute(pts, weights, 1.0)


def test_boxes_spare_most_comparisons():
    x = np.random.default_rng(3).normal(size=(4000, 3))
    tree = ball_tree.BoxTree(x, 32)
    leaves = [x[rows] for rows in tree.leaves]
    tree.measure(np.array([o.min(0) for o in leaves]), np.array([o.max(0) for o in leaves]), np.array([len(o) for o in leaves]))
    assert sorted(np.concatenate(tree.leaves)) == list(range(4000))
    assert all((tree.leaf_of(own) == leaf).all() for leaf, own in enumerate(leaves))
    held = np.zeros(4000, np.int64)
    compared = sum(len(balls) * len(tree.leaves[leaf]) for leaf, balls in tree.walk(x, 1.0, held))
    assert compared < 4000 * 4000 / 4 and held.sum() > 0


def test_no_points_have_no_balls(spark):
    assert ball_tree.ball_weights_by_tree(_frame(spark, [[1.0]], [1]).limit(0), 1.0, 1).count() == 0
