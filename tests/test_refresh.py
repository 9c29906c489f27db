"""Centers refreshed with arrivals, lower bounds on the objective, and weighted feeds."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kcentric.operators import refresh
from kcentric.operators.coreset import farthest_first
from kcentric.operators.proximity import kcenter_objective
from kcentric.plans import clustering
from kcentric.plans.clustering import weighted_feed_kcenter
from kcentric.sources.feeds import quarantine_weighted_point_feed
from kcentric.sources.tables import point_sets

POINTS = "point_id long, coords array<double>"


def cloud(spark, n, seed, spread=1.0):
    rng = np.random.default_rng(seed)
    rows = [(i, (rng.integers(0, 4, 2) * 100 + rng.normal(size=2) * spread).round(2).tolist()) for i in range(n)]
    return spark.createDataFrame(rows, POINTS)


def test_arrivals_join_an_unchanged_history(spark, scratch_dir, monkeypatch):
    history = cloud(spark, 300, 1)
    # Ids of the arrivals stand in the history too; most lie where no old point does.
    arrivals = cloud(spark, 80, 2).withColumn("coords", F.transform("coords", lambda x: x + 5000))
    first = refresh.refresh_centers(history, arrivals, 5, 6, 3, scratch_dir).collect()
    assert {r.source for r in first} == {"history", "arrival"}
    assert sum(r.num_history for r in first) == 300 and sum(r.num_arrivals for r in first) == 80
    positions = {"history": dict(map(tuple, history.collect())), "arrival": dict(map(tuple, arrivals.collect()))}
    assert all(positions[r.source][r.point_id] == r.coords for r in first)
    every = [c for source in positions.values() for c in source.values()]
    far = sorted(min(math.dist(c, r.coords) for r in first) for c in every)
    assert first[0].objective == pytest.approx(far[-7], rel=1e-12)

    built = []
    build = refresh.weighted_coreset
    monkeypatch.setattr(refresh, "weighted_coreset", lambda p, *a: built.append(p.count()) or build(p, *a))
    again = refresh.refresh_centers(history.repartition(5), arrivals, 5, 6, 3, scratch_dir).collect()
    assert again == first and built == [80]  # only the arrivals' coreset
    refresh.refresh_centers(history.where("point_id > 0"), arrivals, 5, 6, 3, scratch_dir)
    assert built == [80, 299, 80]  # a changed history is not taken for the stored one


def test_a_coreset_that_was_not_logged_is_not_read(spark, scratch_dir, monkeypatch):
    history = cloud(spark, 60, 3)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(spark), "createDataFrame", lambda *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.stored_coreset(history, 5, 2, scratch_dir)
    assert refresh.read_or_none(spark, f"{scratch_dir}/log") is None
    assert refresh.stored_coreset(history, 5, 2, scratch_dir).agg(F.sum("weight")).first()[0] == 60


def test_no_solution_beats_the_lower_bound(spark):
    points = cloud(spark, 14, 4, spread=30.0)
    coords = [r.coords for r in points.collect()]
    bounds = refresh.objective_lower_bounds(points, [4, 6, 15])
    assert bounds[15] == 0.0
    for k, z in ((2, 1), (3, 2)):
        picks = [r.coords for r in farthest_first(points, k + z + 1, 1).collect()]
        assert bounds[k + z + 1] == pytest.approx(min(math.dist(a, b) for a, b in combinations(picks, 2)) / 2)
        best = min(
            sorted(min(math.dist(c, x) for x in centers) for c in coords)[-z - 1] for centers in combinations(coords, k)
        )
        assert 0 < bounds[k + z + 1] <= best


def test_gap_of_every_configured_run(spark, sf001):
    found = clustering.kcenter_optimality_gap_job(spark, sf001).collect()
    runs = {r.run_id: r for r in clustering.clustering_runs(spark, sf001).collect()}
    assert {r.run_id for r in found} == set(runs)
    assert all(r.gap >= 1 - 1e-9 and r.gap == r.objective / r.lower_bound for r in found if r.lower_bound)
    alike = {}
    for r in found:
        run = runs[r.run_id]
        assert alike.setdefault((run.dataset, run.k, run.z), r.lower_bound) == r.lower_bound


def test_weighted_lines_are_checked(spark):
    values = ["1,2,3", " 1, 2, 30 ", "", "1,2,0", "1,2,-1", "1,2,1.5", "1,2,", "1,2", "nan,2,3", "1,3", "1,2,3,4", "7",
              "1,2,99999999999999999999", "1,2,+3", "1,2,007"]
    lines = [("weighted/grid2d/batch_1.txt", i, v) for i, v in enumerate(values)]
    found = quarantine_weighted_point_feed(spark.createDataFrame(lines, "file_name string, line_no long, value string"))
    rows = found.orderBy("line_no").collect()
    assert [r.reason for r in rows] == [
        None, None, "blank", "weight", "weight", "weight", "weight", "dimension", "number", "dimension", "dimension",
        "dimension", "weight", "weight", None]
    assert [(r.coords, r.weight) for r in rows if r.reason is None] == [([1.0, 2.0], 3), ([1.0, 2.0], 30), ([1.0, 2.0], 7)]


def test_outliers_of_a_weighted_feed_are_counted_by_weight(spark):
    places = [([0.0, 0.0], 50), ([1.0, 0.0], 40), ([500.0, 0.0], 9), ([0.0, 900.0], 2), ([700.0, 700.0], 1)]
    rows = [(i, "a.txt", i + 1, c, w) for i, (c, w) in enumerate(places)]
    points = spark.createDataFrame(rows, "point_id long, file_name string, line_no long, coords array<double>, weight long")
    found = weighted_feed_kcenter(points, 2, 3, 2).orderBy("center_idx").collect()
    assert sum(r.cluster_weight for r in found) == 102
    assert {r.objective for r in found} == {1.0}  # the two far points weigh 3
    assert all(places[r.line_no - 1][0] == r.coords for r in found)


def test_weighted_feed_job(spark, sf001):
    found = clustering.weighted_feed_kcenter_job(spark, sf001).collect()
    feed = clustering.read_table(spark, sf001, "weighted_point_feed").where("file_name like 'weighted/grid2d/%'").collect()
    weights = {}
    for r in feed:
        *coords, weight = r.value.split(",")
        if len(coords) == 2 and weight.strip(" ").isdigit() and int(weight) > 0 and "nan" not in coords:
            weights[r.file_name, r.line_no] = int(weight)
    assert sum(r.cluster_weight for r in found) == sum(weights.values())
    assert all((r.file_name, r.line_no) in weights for r in found)


def test_refresh_job_keeps_its_coreset(spark, sf001, scratch_dir):
    first = clustering.kcenter_refresh_with_arrivals_job(spark, sf001, store_dir=scratch_dir).collect()
    again = clustering.kcenter_refresh_with_arrivals_job(spark, sf001, store_dir=scratch_dir).collect()
    assert first == again and spark.read.parquet(f"{scratch_dir}/log").count() == 1
    assert sum(r.num_history for r in first) == point_sets(spark, sf001, "grid2d").count()
