"""Farthest-first coresets against a plain-Python version of the traversal."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from kcentric.operators import coreset as cs
from kcentric.plans.clustering import coreset_of_coresets, farthest_first_global


def _sq(a, b):
    total = 0.0
    for x, y in zip(a, b):
        total = total + (x - y) * (x - y)
    return total


def brute_coreset(points, m, num_shards):
    """points: list of (point_id, coords). Returns {(shard, idx): (id, weight)}."""
    out = {}
    for s in range(num_shards):
        shard = sorted(p for p in points if p[0] % num_shards == s)
        if not shard:
            continue
        picks = [0]
        best = [_sq(c, shard[0][1]) for _, c in shard]
        owner = [0] * len(shard)
        while len(picks) < m:
            far = max(range(len(shard)), key=lambda i: (best[i], -i))
            if best[far] <= 0.0:
                break
            picks.append(far)
            for i, (_, c) in enumerate(shard):
                d = _sq(c, shard[far][1])
                if d < best[i]:
                    best[i] = d
                    owner[i] = len(picks) - 1
        for idx, pos in enumerate(picks):
            out[(s, idx)] = (shard[pos][0], sum(1 for o in owner if o == idx))
    return out


def _points(seed, n, dim):
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        if i % 7 == 3 and pts:
            coords = list(pts[rng.randrange(len(pts))][1])  # repeated coordinates
        else:
            coords = [round(rng.gauss(0, 5), rng.choice([0, 1, 3])) for _ in range(dim)]
        pts.append((i * 3 + 1, coords))
    return pts


def _frame(spark, pts):
    return spark.createDataFrame(pts, "point_id bigint, coords array<double>")


@pytest.mark.parametrize("distributed", [False, True])
@pytest.mark.parametrize("seed,n,dim,m,shards", [(1, 60, 2, 6, 3), (2, 45, 7, 10, 4), (3, 12, 1, 20, 5)])
def test_weighted_coreset_matches_brute_force(spark, distributed, seed, n, dim, m, shards):
    pts = _points(seed, n, dim)
    got = cs.weighted_coreset(_frame(spark, pts), m, shards, force_distributed=distributed).collect()
    want = brute_coreset(pts, m, shards)
    assert {(r["shard"], r["center_idx"]): (r["point_id"], r["weight"]) for r in got} == want
    assert sum(r["weight"] for r in got) == n


def test_empty_shard_gives_no_rows(spark):
    pts = [(0, [0.0]), (2, [5.0]), (4, [1.0])]  # shard 1 of 2 is empty
    got = cs.farthest_first(_frame(spark, pts), 4, 2).collect()
    assert {r["shard"] for r in got} == {0}


def test_line_example(spark):
    line = [0, 1, 2, 10, 11, 12, 100]
    pts = [(i, [float(x)]) for i, x in enumerate(line)]
    got = cs.weighted_coreset(_frame(spark, pts), 4, 1).orderBy("center_idx").collect()
    assert [(r["coords"][0], r["weight"]) for r in got] == [(0.0, 2), (100.0, 1), (12.0, 3), (2.0, 1)]


def test_repeats_never_picked_twice(spark):
    pts = [(0, [0.0]), (1, [5.0]), (2, [0.0]), (3, [5.0])]
    got = cs.weighted_coreset(_frame(spark, pts), 4, 1).orderBy("center_idx").collect()
    assert [(r["point_id"], r["weight"]) for r in got] == [(0, 2), (1, 2)]


def test_independent_of_partitioning(spark):
    pts = _points(9, 80, 3)
    df = _frame(spark, pts)
    a = cs.weighted_coreset(df, 7, 3).collect()
    b = cs.weighted_coreset(df.repartition(5).orderBy(F.rand(3)), 7, 3).collect()

    def key(r):
        return (r["shard"], r["center_idx"])

    assert sorted(a, key=key) == sorted(b, key=key)


def test_coreset_of_coresets_keeps_total_weight(spark):
    pts = _points(4, 90, 2)
    got = coreset_of_coresets(_frame(spark, pts), 5, 4, 2).collect()
    assert sum(r["weight"] for r in got) == 90
    assert {r["shard_group"] for r in got} == {0, 1}


def test_farthest_first_global_radius(spark, monkeypatch):
    monkeypatch.delattr(cs, "_traverse_shard_fn")  # one task for all points would need it
    pts = _points(5, 40, 2)
    got = farthest_first_global(_frame(spark, pts), 4).orderBy("center_idx").collect()
    centers = [r["coords"] for r in got]
    radius = max(min(math.sqrt(_sq(c, q)) for q in centers) for _, c in pts)
    assert all(r["radius"] == radius for r in got)


def test_one_pass_gives_many_picks(spark, monkeypatch):
    monkeypatch.setattr(cs, "GATHERED_ROWS", 256)
    rng = random.Random(5)
    pts = [(i, [float(rng.randrange(60)), float(rng.randrange(60))]) for i in range(4000)]  # many ties and copies
    passes = []
    farthest = cs._farthest_rows
    monkeypatch.setattr(cs, "_farthest_rows", lambda *args: passes.append(1) or farthest(*args))
    got = cs.weighted_coreset(_frame(spark, pts), 60, 2, force_distributed=True).collect()
    assert {(r["shard"], r["center_idx"]): (r["point_id"], r["weight"]) for r in got} == brute_coreset(pts, 60, 2)
    assert len(passes) < 30
