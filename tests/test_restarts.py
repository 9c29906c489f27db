"""Seeded starts of the traversal, and many restarts solved together."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kcentric.operators.coreset import farthest_first, weighted_coreset
from kcentric.operators.restarts import kcenter_random_restarts

K, Z, SHARDS = 3, 4, 3


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(3, 2)) * 50
    return [(int(i) * 3 + 1, (middles[i % 3] + rng.normal(size=2)).round(1).tolist()) for i in range(240)] + [
        (2, [900.0, 0.0]), (5, [0.0, 900.0])]


@pytest.fixture(scope="module")
def points(spark, rows):
    return spark.createDataFrame(rows, "point_id long, coords array<double>").cache()


def picked(df):
    return [tuple(r) for r in df.orderBy("shard", "center_idx").collect()]


def test_a_seed_fixes_the_rows_under_any_partitioning(points):
    first = picked(weighted_coreset(points, 8, SHARDS, seed=5))
    assert first == picked(weighted_coreset(points.repartition(7).orderBy(F.rand(3)), 8, SHARDS, seed=5))
    assert first == picked(weighted_coreset(points, 8, SHARDS, seed=5, force_distributed=True))
    assert first != picked(weighted_coreset(points, 8, SHARDS, seed=6))
    assert [r[:4] for r in first] == picked(farthest_first(points, 8, SHARDS, seed=5))


def test_without_a_seed_the_lowest_id_starts(points):
    starts = farthest_first(points, 1, SHARDS).collect()
    lowest = points.groupBy(F.col("point_id") % SHARDS).agg(F.min("point_id")).collect()
    assert {(r.shard, r.point_id) for r in starts} == {tuple(r) for r in lowest}


def test_every_point_is_as_likely_to_start(spark):
    few = spark.createDataFrame([(i, [float(i)]) for i in range(8)], "point_id long, coords array<double>")
    many = few.withColumn("one", F.explode(F.sequence(F.lit(0), F.lit(799))))
    shard = F.col("one") * 2 + F.col("point_id") % 2
    starts = farthest_first(many, 1, 1600, shard=shard, seed=9).collect()
    counts = Counter(r.point_id for r in starts)
    assert len(starts) == 1600 and all(150 < counts[i] < 250 for i in range(8))
    together = {r.shard: r.point_id for r in starts}
    pairs = Counter((together[2 * i], together[2 * i + 1]) for i in range(800))
    assert len(pairs) == 16 and max(pairs.values()) < 90  # shards draw on their own


def test_too_few_points_fail(points):
    with pytest.raises(Exception, match="needs more than z"):
        kcenter_random_restarts(points.limit(3), 1, 3, 2, 2, seed=1).collect()
