"""Centers kept up to date with newly arrived points, and how good centers can be.

The history of a dataset is large and rarely changes, so its coreset is built once
and stored. A log names the coresets that were written to the end, each with what it
was built from: the parameters, and a count and a checksum of the points. A later run
on the same history takes the stored coreset; what a stopped run leaves behind is
never logged, so never read.
"""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcentric.operators.coreset import farthest_first, weighted_coreset
from kcentric.operators.cover import STRICT, _check_params, run_cover, second_round_table
from kcentric.operators.proximity import assign_nearest, kth_largest_distance
from kcentric.session import cut_lineage
from kcentric.sources.ingest import read_or_none


def stored_coreset(points: DataFrame, m: int, num_shards: int, folder: str) -> DataFrame:
    """:func:`~kcentric.operators.coreset.weighted_coreset` of ``points``, taken from
    ``folder`` where an earlier run stored it, else built and stored there."""
    spark = points.sparkSession
    content = F.bit_xor(F.xxhash64("point_id", "coords"))
    found = points.agg(F.count(F.lit(1)).alias("n"), F.coalesce(content, F.lit(0)).alias("sum")).first()
    built_from = f"m={m} shards={num_shards} points={found['n']} checksum={found['sum']}"
    log_path = os.path.join(folder, "log")
    log = read_or_none(spark, log_path)
    known = log.where(F.col("built_from") == built_from).orderBy("name").first() if log is not None else None
    name = known["name"] if known else uuid.uuid4().hex
    path = os.path.join(folder, "coresets", name)
    if known is None:
        weighted_coreset(points, m, num_shards).write.parquet(path)
        entry = spark.createDataFrame([(built_from, name)], "built_from string, name string")
        entry.coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.parquet(path)


def refresh_centers(
    history: DataFrame, arrivals: DataFrame, k: int, z: int, num_shards: int, folder: str
) -> DataFrame:
    """Two-round k-center with ``z`` outliers over a history and new arrivals, both
    ``point_id, coords``; an id may stand in both, for different points.

    The arrivals form ``num_shards`` shards of their own behind those of the history,
    whose coreset is stored in ``folder``. One row per center: ``center_idx, source``
    (``history`` or ``arrival``), ``point_id, coords, num_history, num_arrivals`` (the
    points nearest to it) and ``objective``, over all points of both.
    """
    _check_params(k, z, 2.0, STRICT)
    m = k + z + 1
    history, arrivals = history.select("point_id", "coords"), arrivals.select("point_id", "coords")
    old = stored_coreset(history, m, num_shards, folder).withColumn("source", F.lit("history"))
    new = weighted_coreset(arrivals, m, num_shards).withColumn("shard", F.col("shard") + num_shards)
    coreset = cut_lineage(old.unionByName(new.withColumn("source", F.lit("arrival"))))
    # The place in the order stands for the id, which may not be unique.
    table = second_round_table(coreset, m).withColumn("point_id", F.col("_order"))
    centers, _ = run_cover(table, k, z, 2.0, STRICT, bounded_rows=coreset.count())
    if not centers:
        raise ValueError(f"the objective needs more than z={z} points")
    places = {place: index for index, (place, _) in enumerate(centers)}
    place = F.col("shard").cast("long") * m + F.col("center_idx")
    chosen = coreset.withColumn("place", place).where(F.col("place").isin(list(places))).collect()  # k rows
    every = history.withColumn("source", F.lit("history")).unionByName(arrivals.withColumn("source", F.lit("arrival")))
    assigned = assign_nearest(every, list(enumerate(coords for _, coords in centers)))
    counts = {
        (r["center_idx"], r["source"]): r["n"]
        for r in assigned.groupBy("center_idx", "source").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    objective = kth_largest_distance(assigned, z).first()["objective"]
    rows = [
        (i, r["source"], r["point_id"], r["coords"], counts.get((i, "history"), 0), counts.get((i, "arrival"), 0), objective)
        for r in chosen for i in [places[r["place"]]]
    ]
    return history.sparkSession.createDataFrame(
        sorted(rows),
        "center_idx int, source string, point_id bigint, coords array<double>, "
        "num_history bigint, num_arrivals bigint, objective double",
    )


def objective_lower_bounds(points: DataFrame, sizes: list[int]) -> dict[int, float]:
    """For each ``k+z+1`` of ``sizes``, an objective that no ``k`` centers with ``z``
    outliers can beat: half the least distance between that many points far apart.

    Of these points, ``k+1`` are no outliers, so two of them share a center. One
    traversal serves all sizes, as a shorter one is its beginning. The bound is 0 where
    the dataset has too few distinct points.
    """
    picks = farthest_first(points, max(sizes), 1)
    picks = [r["coords"] for r in picks.orderBy("center_idx").collect()]  # max(sizes) rows at most
    bounds = {}
    for size in sizes:
        if size > len(picks):
            bounds[size] = 0.0
            continue
        # No pick is farther from the former ones than the pick before it was, so the
        # last one has the least distance.
        bounds[size] = min(math.dist(picks[size - 1], former) for former in picks[: size - 1]) / 2
    return bounds
