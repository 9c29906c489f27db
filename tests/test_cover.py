"""The greedy weighted cover on small hand-checked point sets.

Points are one-dimensional and given in id order; expected centers are
given by coordinate, in selection order.
"""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from kcentric.operators.ball_tree import weights_in_balls

LINE = [0, 1, 2, 10, 11, 12, 100]

# (points, weights, k, z, alpha, boundary, guesses, centers)
CASES = {
    "basic": (LINE, [1] * 7, 2, 1, 0, "inclusive", [0.5, 1], [1, 11]),
    "on the boundary": ([0, 2, -3, -1.5], [2, 1, 2, 1], 1, 0, 0, "inclusive", [1], [0]),
    "the same, strict": ([0, 2, -3, -1.5], [2, 1, 2, 1], 1, 0, 0, "strict", [1, 2], [-1.5]),
    "light far point": ([0, 1, 10], [1, 1, 1], 1, 1, 0, "inclusive", [0.5], [0]),
    "heavy far point": ([0, 1, 10], [1, 1, 5], 1, 1, 0, "inclusive", [0.5, 1, 2, 4], [10]),
    "covered point becomes a center": (
        [0, 2, -2, 3, 4], [5, 1, 1, 1, 1], 2, 0, 0, "inclusive", [1], [0, 3]
    ),
    "fewer than k centers": ([0, 1, 2], [1, 1, 1], 2, 0, 2, "strict", [0.5], [0]),
    "zero radius succeeds": ([0, 0, 5], [1, 1, 1], 2, 0, 0, "inclusive", [0], [0, 5]),
    "zero radius fails then retries": ([0, 0, 5], [1, 1, 1], 1, 0, 0, "inclusive", [0, 2.5], [0]),
    "short input": ([0, 4], [1, 1], 2, 1, 0, "inclusive", [2], [0]),
}


def _frame(spark, pts, w):
    return spark.createDataFrame(
        [(i, [float(p)], int(wi)) for i, (p, wi) in enumerate(zip(pts, w))],
        "point_id bigint, coords array<double>, weight bigint",
    )


def _plain_cover(pts, w, k, z, alpha, boundary):
    """The greedy cover written out directly over all pairs, for comparison."""
    import math

    def dist(a, b):
        acc = None
        for u, v in zip(a, b):
            t = (u - v) * (u - v)
            acc = t if acc is None else acc + t
        return math.sqrt(acc)

    def first_radius(prefix):
        if len(prefix) < 2:
            return 0.0
        return min(dist(prefix[i], prefix[j]) for i in range(len(prefix)) for j in range(i + 1, len(prefix))) / 2

    m = k + z + 1
    r = first_radius(pts[:m])
    guesses = [r]
    while True:
        uncovered = [True] * len(pts)
        centers = []
        while len(centers) < k and sum(wi for wi, u in zip(w, uncovered) if u) > 0:
            best, pick = -1.0, None
            for i, p in enumerate(pts):
                ball = sum(w[j] for j, q in enumerate(pts) if uncovered[j] and dist(p, q) <= (1 + 2 * alpha) * r)
                if ball > best:
                    best, pick = ball, i
            centers.append(pick)
            for j, q in enumerate(pts):
                d = dist(pts[pick], q)
                if d <= (3 + 4 * alpha) * r if boundary == "inclusive" else d < (3 + 4 * alpha) * r:
                    uncovered[j] = False
        if sum(wi for wi, u in zip(w, uncovered) if u) <= z:
            return centers, guesses
        if r == 0.0:
            distinct = []
            for p in pts:
                if tuple(v + 0.0 for v in p) not in {tuple(v + 0.0 for v in d) for d in distinct}:
                    distinct.append(p)
                if len(distinct) == m:
                    break
            if len(distinct) < 2:
                return [0], guesses
            r = first_radius(distinct)
        else:
            r = 2 * r
        guesses.append(r)


def test_weighing_many_balls_holds_few_distances_at_once():
    rng = np.random.default_rng(5)
    x, weight = rng.normal(size=(1000, 7)).round(1), rng.integers(1, 6, 1000)
    balls = np.tile(x, (66, 1))
    tracemalloc.start()
    held = weights_in_balls(x, weight, balls, 2.0)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    near = np.sqrt(sum((x[:, None, i] - x[:, i]) ** 2 for i in range(7))) <= 2.0
    assert held.tolist() == (near @ weight).tolist() * 66
    assert most < 30e6


@pytest.mark.parametrize(("scale", "shift"), [(1.0, 0.0), (1.0, 1e9), (1e-22, 0.0), (1e25, 0.0)])
def test_balls_hold_points_on_their_surface_at_any_scale(scale, shift):
    x = np.array([[i, j] for i in range(30) for j in range(30)]) * scale + shift
    weight = np.arange(1, len(x) + 1)
    near = np.sqrt(sum((x[:, None, i] - x[:, i]) ** 2 for i in range(2))) <= 5 * scale
    assert weights_in_balls(x, weight, x, 5 * scale).tolist() == (near @ weight).tolist()
