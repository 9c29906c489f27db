"""Hard negatives against comparing every pair. Vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kcentric.llm import hard_negatives
from kcentric.llm.hard_negatives import Block, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def compared(rows, every, positives=5, negatives=3):
    """Hard negatives by comparing all pairs; ids must be unique."""
    usable = [(i, [int(np.floor(256 * x)) for x in v], c) for i, v, c in rows
              if c is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for a, q, label in usable:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, c) for i, v, c in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, c in scored if c != label and -50 * p <= -100 * s <= -95 * p]
            found += [(a, positive, r + 1, i, -p, s) for r, (i, s) in enumerate(fits[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.0, 3.0])
def test_matches_comparing_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 20)
    rng = np.random.default_rng(7)
    middles = rng.normal(size=(12, 6))
    rows = []
    for i in range(700):
        v = middles[i % 12] * 0.3 + rng.normal(size=6) * 0.1
        v *= np.exp(spread * rng.normal())  # lengths far apart, so many buckets
        rows.append((i, v.tolist() if i % 90 else [0.0] * 6, int(rng.integers(3))))
    rows += [(i, rows[3][1], 1) for i in range(1000, 1060)]  # many equal vectors
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == compared(rows, 10)


def test_ranges_leave_out_most_rows_and_no_good_one():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 8))
    vectors = np.round(1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None])  # as in a bucket
    block = Block(pd.DataFrame({"vec_id": range(2000), "label": 0, "v": list(vectors)}))
    looked_at = 0
    for anchor in vectors[:50]:
        scores = vectors @ anchor
        for least in (np.sort(scores)[-5], 0.0, scores.min()):
            rows = block.feasible(anchor, least)
            assert set(np.flatnonzero(scores >= least)) <= set(rows)
        looked_at += len(block.feasible(anchor, np.sort(scores)[-5]))
    assert looked_at < 50 * 2000 / 4


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.75, 0.0], 2), (3, [0.75, 9.0], 3), (4, None, 2), (5, [], 2),
        (6, [None, 1.0], 2), (7, [float("nan"), 1.0], 2), (8, [float("inf"), 1.0], 2), (9, [0.75], None),
        (10, [0.5], 2), (50, [0.0, 0.0], 4), (100, [-1.0, 0.0], 5), (101, [1.0, 0.0], 5),
    ]
    vectors = spark.createDataFrame([(*r, "x", 1.0) for r in rows], SCHEMA + ", row string, v double")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == compared(rows, 50) == [
        (0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152), (0, 1, 3, 10, 65536, 32768)]
    repeated = vectors.where("vec_id < 3").unionByName(vectors.where("vec_id in (0, 2)")).unionByName(
        vectors.where("vec_id = 1").withColumn("vec_id", F.lit(None).cast("long")))
    found = mine_hard_negatives(repeated, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in found] == [(1, 1, 2), (1, 2, 2)]


def test_large_components_are_scored_exactly(spark):
    rows = [(0, [2.0**22, 1.0], 1), (1, [2.0**22, 1.0], 1), (2, [2.0**21, 3.0], 2), (3, [2.0**21, 5.0], 2)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.collect())) == compared(rows, 50)


def test_nothing_to_mine(spark):
    vectors = spark.createDataFrame([(1, [1.0], 1)], SCHEMA)
    assert mine_hard_negatives(vectors, F.col("vec_id") == 0).count() == 0
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0
