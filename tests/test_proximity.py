"""Scoring against center sets: both scoring paths, failures and edge cases."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kcentric.functions.distance import nearest_of
from kcentric.operators import proximity as px
from kcentric.sources.tables import cluster_centers, point_sets
from tests.conftest import data_root


def _frame(spark, pts, weights=None):
    weights = weights or [1] * len(pts)
    return spark.createDataFrame(
        [(i, [float(v) for v in p], int(w)) for i, (p, w) in enumerate(zip(pts, weights))],
        "point_id bigint, coords array<double>, weight bigint",
    )


@pytest.mark.parametrize("by", ["dist", "sq"])
def test_wide_center_sets_score_like_the_expression(spark, by):
    rng = random.Random(3)
    dim = 7
    centers = [(j, [round(rng.gauss(0, 3), 2) for _ in range(dim)]) for j in range(20)]
    centers.append((20, list(centers[4][1])))  # an exact repeat: the lower index must win
    pts = [[round(rng.gauss(0, 3), rng.choice([1, 6])) for _ in range(dim)] for _ in range(500)]
    pts += [list(c) for _, c in centers[:5]]
    df = _frame(spark, pts)
    cl = px.center_list(centers)
    assert len(cl) * cl.dim > px.WIDE_SCORING_TERMS
    got = px.assign_nearest(df, cl, by=by).select("point_id", "center_idx", "dist").orderBy("point_id").collect()
    best = nearest_of(F.col("coords"), cl.items, by=by)
    dist = F.col("b.d") if by == "dist" else F.sqrt(F.col("b.d"))
    want = (
        df.withColumn("b", best)
        .select("point_id", F.col("b.idx").alias("center_idx"), dist.alias("dist"))
        .orderBy("point_id")
        .collect()
    )
    assert got == want
    assert 20 not in {r["center_idx"] for r in got}


def test_nearest_tie_goes_to_lowest_index(spark):
    got = px.nearest_center(_frame(spark, [[6.0]]), [(0, [1.0]), (1, [11.0])]).collect()[0]
    assert (got["center_idx"], got["dist"]) == (0, 5.0)


def test_center_weights_with_empty_center(spark):
    line = [[0], [1], [2], [10], [11], [12], [100]]
    got = px.center_weights(_frame(spark, line), [(0, [1.0]), (1, [1.0]), (2, [11.0])]).orderBy("center_idx")
    assert [r["weight"] for r in got.collect()] == [3, 0, 4]


@pytest.mark.parametrize("z,expected", [(0, 89.0), (1, 1.0), (4, 1.0), (5, 0.0), (6, 0.0)])
def test_objective_on_line(spark, z, expected):
    line = [[0], [1], [2], [10], [11], [12], [100]]
    got = px.kcenter_objective(_frame(spark, line), [(0, [1.0]), (1, [11.0])], z).collect()[0]
    assert got["objective"] == expected


def test_objective_needs_more_than_z_points(spark):
    line = [[0], [1], [2], [10], [11], [12], [100]]
    with pytest.raises(PySparkException):
        px.kcenter_objective(_frame(spark, line), [(0, [1.0]), (1, [11.0])], 7).collect()


@pytest.mark.parametrize(
    "points,centers",
    [
        ([[1.0, 2.0], [1.0]], [(0, [0.0, 0.0])]),
        ([[1.0, float("nan")]], [(0, [0.0, 0.0])]),
        ([[1.0, float("inf")]], [(0, [0.0, 0.0])]),
    ],
)
def test_bad_points_fail(spark, points, centers):
    with pytest.raises(PySparkException):
        px.point_distances(_frame(spark, points), centers).collect()


def test_bad_centers_fail():
    with pytest.raises(ValueError):
        px.center_list([(0, [0.0, 1.0]), (1, [0.0])])
    with pytest.raises(ValueError):
        px.center_list([(0, [float("nan")])])
    with pytest.raises(ValueError):
        px.center_list([])


def test_weighted_objective_brute_force(spark):
    rng = random.Random(5)
    pts = [[round(rng.uniform(0, 10), 1)] for _ in range(60)]
    weights = [rng.choice([0, 1, 1, 2, 5]) for _ in pts]
    centers = [(0, [2.0]), (1, [7.0])]
    d = [min(abs(p[0] - c[1][0]) for c in centers) for p in pts]
    for z in (0, 3, 10, 40, 1000):
        want = min(v for v in d if sum(w for dd, w in zip(d, weights) if dd > v) <= z)
        got = px.weighted_kcenter_objective(_frame(spark, pts, weights), centers, z).collect()[0]
        assert got["objective"] == want, z


def test_uncovered_boundary(spark):
    pts = [[0.0], [3.0], [5.0]]
    inc = px.uncovered_points(_frame(spark, pts), [(0, [0.0])], 3.0, "inclusive").collect()
    strict = px.uncovered_points(_frame(spark, pts), [(0, [0.0])], 3.0, "strict").collect()
    assert [r["point_id"] for r in inc] == [2]
    assert sorted(r["point_id"] for r in strict) == [1, 2]


def test_initial_radius_edge_cases(spark):
    assert px.initial_radius(_frame(spark, [[0.0]]), 1, 0).collect()[0]["radius"] == 0.0
    assert px.initial_radius(_frame(spark, [[0.0], [4.0]]), 2, 1).collect()[0]["radius"] == 2.0
    assert px.initial_radius(_frame(spark, [[0.0], [0.0], [5.0]]), 2, 0).collect()[0]["radius"] == 0.0


def test_approx_quantiles_within_promised_rank(spark):
    tables = os.path.join(data_root(), "sf0.01")
    pts = point_sets(spark, tables, "collider7d")
    cs = px.center_list(cluster_centers(spark, tables, "collider7d_ten"))
    exact = sorted(r["dist"] for r in px.nearest_center(pts, cs).collect())
    n = len(exact)
    for row in px.approx_distance_quantiles(pts, cs).collect():
        target = math.ceil(row["p"] * n)
        ranks = [i + 1 for i, v in enumerate(exact) if v == row["dist"]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n
    z = 150
    approx = px.approx_kcenter_objective(pts, cs, z).collect()[0]["objective"]
    desc = exact[::-1]
    ranks = [i + 1 for i, v in enumerate(desc) if v == approx]
    assert min(abs(r - (z + 1)) for r in ranks) <= 0.001 * n


@pytest.mark.parametrize("rank", [1, 7, 500, 1999, 2400])
def test_kth_largest_value_by_narrowing(spark, rank):
    rng = random.Random(rank)
    values = [round(rng.expovariate(1.0), 2) for _ in range(2000)] + [0.5] * 300 + [9.0] * 100
    df = spark.createDataFrame([(v,) for v in values], "dist double").repartition(5)
    want = sorted(values, reverse=True)[rank - 1]
    assert px.kth_largest_value(df, rank, one_task_top=30) == want


def test_kth_largest_distance_large_budget_path(spark):
    values = [float(i % 97) for i in range(1500)]
    df = spark.createDataFrame([(v,) for v in values], "dist double")
    got = px.kth_largest_distance(df, 1200, one_task_top=40).collect()[0]["objective"]
    assert got == sorted(values, reverse=True)[1200]
    with pytest.raises(ValueError):
        px.kth_largest_value(df, 1501, one_task_top=40)


@pytest.mark.parametrize("z", [0, 40, 900, 2999])
def test_weighted_threshold_by_narrowing(spark, z):
    rng = random.Random(z)
    rows = [(round(rng.uniform(0, 20), 1), rng.choice([1, 1, 2, 5])) for _ in range(1500)]
    rows += [(3.0, 1)] * 200
    df = spark.createDataFrame(rows, "dist double, weight bigint").repartition(4)
    by_value = {}
    for d, w in rows:
        by_value[d] = by_value.get(d, 0) + w
    want = min(v for v in by_value if sum(w for u, w in by_value.items() if u > v) <= z)
    assert px.weighted_threshold(df, z, one_task_top=25) == want


@pytest.mark.parametrize("z", [0, 7, 999_999, 1_000_000, 1_010_005])
def test_weighted_threshold_with_very_uneven_weights(spark, monkeypatch, z):
    rows = [(float(i % 5000), 1) for i in range(20_000)] + [(2500.5, 1_000_000), (0.25, 1_000_000)]
    collected = []
    walk = px._walk_down
    monkeypatch.setattr(px, "_walk_down", lambda r, *rest: collected.append(len(r)) or walk(r, *rest))
    got = px.weighted_threshold(spark.createDataFrame(rows, "dist double, weight long"), z, one_task_top=100)
    by_value = {}
    for value, weight in rows:
        by_value[value] = by_value.get(value, 0) + weight
    beyond = 0
    for value in sorted(by_value, reverse=True):
        if beyond <= z:
            want = value
        beyond += by_value[value]
    assert got == want
    assert all(n <= 100 for n in collected)


def test_thousands_of_centers(spark):
    rng = np.random.default_rng(5)
    xs, cs = rng.integers(0, 300, (200, 2)).astype(float), rng.integers(0, 300, (5000, 2)).astype(float)
    rows = [(i, x.tolist(), i % 4 + 1) for i, x in enumerate(xs)]
    points = spark.createDataFrame(rows, "point_id long, coords array<double>, weight long")
    centers = [(j, c.tolist()) for j, c in enumerate(cs)]
    dist = np.sqrt(((xs[:, None] - cs[None]) ** 2).sum(axis=2))
    best, weight = dist.argmin(axis=1), np.array([r[2] for r in rows])

    pairs = px.point_distances(points, centers)
    assert pairs.count() == dist.size
    some = pairs.where("point_id = 7").orderBy("center_idx").collect()
    assert [r.dist for r in some] == dist[7].tolist()
    found = {r.point_id: (r.center_idx, r.dist) for r in px.nearest_center(points, centers).collect()}
    assert found == {i: (int(j), dist[i, j]) for i, j in enumerate(best)}
    weights = {r.center_idx: r.weight for r in px.center_weights(points, centers).collect()}
    assert [weights[j] for j in range(5000)] == np.bincount(best, minlength=5000).tolist()
    for boundary, outside in (("inclusive", dist.min(axis=1) > 2), ("strict", dist.min(axis=1) >= 2)):
        left = px.uncovered_points(points, centers, 2, boundary).collect()
        assert {r.point_id for r in left} == set(np.flatnonzero(outside).tolist())
    balls = {r.center_idx: (r.num_points, r.ball_weight) for r in px.center_ball_weights(points, centers, 5).collect()}
    inside = dist <= 5
    assert balls == {j: (int(inside[:, j].sum()), int(weight[inside[:, j]].sum())) for j in range(5000)}
    top = px.farthest_points(points, centers, 3).collect()
    assert [r.dist for r in top] == sorted(dist.min(axis=1))[::-1][:4]
    assert px.kcenter_objective(points, centers, 3).first()[0] == top[3].dist
