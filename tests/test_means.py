"""Centers refined to trimmed means, against a plain version in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from kcentric.operators.means import refine_centers_to_means


def plain(points, centers, z, rounds):
    """Final centers, points per center and cost; ``points`` in the order of their ids."""
    centers = np.array(centers, dtype=float)
    for step in range(rounds + 1):
        dist = np.sqrt(((points[:, None] - centers[None]) ** 2).sum(axis=2))
        nearest = dist.argmin(axis=1)
        least = dist.min(axis=1)
        kept = np.argsort(-least, kind="stable")[z:]
        if step < rounds:
            for i in range(len(centers)):
                own = kept[nearest[kept] == i]
                if len(own):
                    centers[i] = points[own].mean(axis=0)
    return centers, np.bincount(nearest[kept], minlength=len(centers)), (least[kept] ** 2).sum()


def test_matches_a_plain_version(spark):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(c, 1, (60, 2)) for c in ((0, 0), (9, 0), (0, 9))] + [[[90, 90], [-80, 7]]])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "point_id long, coords array<double>")
    centers = [points[0], points[70], points[130], [500.0, 500.0]]  # the last one never has a point
    costs = []
    for rounds in (0, 1, 3):
        found = refine_centers_to_means(df, [(i, list(c)) for i, c in enumerate(centers)], 2, rounds).collect()
        want, sizes, cost = plain(points, centers, 2, rounds)
        assert [r.center_idx for r in found] == [0, 1, 2, 3]
        assert np.allclose([r.coords for r in found], want)
        assert [r.num_points for r in found] == sizes.tolist() and found[3].coords == [500.0, 500.0]
        assert found[0].cost == pytest.approx(cost)
        costs.append(cost)
    assert costs == sorted(costs, reverse=True)


def test_ties_and_too_few_points(spark):
    df = spark.createDataFrame([(2, [1.0]), (1, [-1.0]), (3, [0.0])], "point_id long, coords array<double>")
    row = refine_centers_to_means(df, [(0, [0.0])], 1, 1).collect()[0]
    assert (row.coords, row.num_points, row.cost) == ([0.5], 2, 0.5)  # point 1 goes first, then point 1 again
    row = refine_centers_to_means(df, [(0, [7.0])], 3, 2).collect()[0]
    assert (row.coords, row.num_points, row.cost) == ([7.0], 0, 0.0)
