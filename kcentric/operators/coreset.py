"""Farthest-first traversal per shard and the weighted coreset built on it.

Points are split into ``L`` shards by a column (``point_id mod L`` unless
the caller gives another expression), so the result depends only on the
data, never on physical partitioning or row order. In each shard the
traversal starts at the lowest ``point_id``, or with a seed at a random
point of the shard, and repeatedly adds the point with the largest squared distance to its nearest chosen point, the lowest
``point_id`` winning ties. It stops after ``m`` picks, or earlier once that
largest distance is 0, so repeated coordinates are never picked twice. A
representative's weight is the number of shard rows whose nearest
representative (by squared distance, lowest index on ties) it is.

Two execution paths give identical results:

* **Grouped Arrow.** When the largest shard fits the per-task budget
  (checked from one small count per shard), shards are laid out one per
  task and each runs the traversal in NumPy, keeping one running minimum
  distance per point. That is ``m`` vectorised passes over the shard.
* **Distributed.** Beyond the budget, shards stay spread over the cluster.
  A Spark pass finds a bounded number of each shard's farthest points. One
  task a shard goes on picking among these for as long as no other point
  can be farther, so a pass gives many picks. Only picks reach the driver.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kcentric.functions.distance import checked_coords
from kcentric.session import cut_lineage

# The grouped Arrow functions below run in Python workers, which may not
# have this package installed; pickling this module's functions by value
# ships their code with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Budget for one shard held in one task by the grouped path, in bytes of
# coordinates and bookkeeping. Larger shards use the distributed path.
# A task takes several times as much while it runs.
MAX_SHARD_BYTES = 64 * 1024 * 1024

# Farthest points that a pass of the distributed path gathers, over all shards.
GATHERED_ROWS = 8192

TRAVERSAL_SCHEMA = "shard int, center_idx int, point_id bigint, coords array<double>, weight bigint"


@dataclass
class ShardPlan:
    num_shards: int
    dim: int
    largest_shard: int
    grouped: bool


def shard_column(num_shards: int, shard: Column | None = None) -> Column:
    """The shard of each row: ``point_id mod L`` unless ``shard`` is given."""
    if num_shards is None or num_shards < 1:
        raise ValueError("num_shards must be >= 1")
    expr = shard if shard is not None else F.pmod(F.col("point_id"), F.lit(num_shards))
    return expr.cast("int")


def _sq_to(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distances from every row of ``x`` to ``c``, summed in
    coordinate order exactly like the Spark expression."""
    diff = x[:, 0] - c[0]
    acc = diff * diff
    for i in range(1, x.shape[1]):
        diff = x[:, i] - c[i]
        acc = acc + diff * diff
    return acc


def traverse(
    x: np.ndarray, m: int, w: np.ndarray | None = None, first: int = 0
) -> tuple[list[int], np.ndarray]:
    """Farthest-first traversal of the rows of ``x`` (already in id order) from row ``first``.

    Returns the picked row positions in order and, per pick, the number of
    rows nearest to it (or their summed weight ``w``).
    """
    n = x.shape[0]
    picks = [first]
    best = _sq_to(x, x[first])
    owner = np.zeros(n, dtype=np.int64)
    while len(picks) < m:
        j = int(np.argmax(best))
        if not best[j] > 0.0:
            break
        picks.append(j)
        d = _sq_to(x, x[j])
        closer = d < best
        best = np.where(closer, d, best)
        owner[closer] = len(picks) - 1
    if w is None:
        counts = np.bincount(owner, minlength=len(picks)).astype(np.int64)
    else:
        counts = np.zeros(len(picks), dtype=np.int64)
        np.add.at(counts, owner, w.astype(np.int64))
    return picks, counts


def _coords_matrix(coords: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    arr = coords.combine_chunks() if isinstance(coords, pa.ChunkedArray) else coords
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(n, -1) if n else flat.reshape(0, 0)


def _traverse_shard_fn(m: int, weighted: bool):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("point_id", "ascending")])
        n = table.num_rows
        if n == 0:
            return pa.Table.from_pylist([], schema=_arrow_schema())
        x = _coords_matrix(table.column("coords"), n)
        w = table.column("weight").to_numpy() if weighted else None
        # The least draw starts; without a seed all are equal, so the lowest id does.
        picks, counts = traverse(x, m, w, int(np.argmin(table.column("draw").to_numpy())))
        shard = table.column("shard")[0].as_py()
        ids = table.column("point_id").to_numpy()
        coords = table.column("coords").take(pa.array(picks))
        return pa.table(
            {
                "shard": pa.array([shard] * len(picks), pa.int32()),
                "center_idx": pa.array(range(len(picks)), pa.int32()),
                "point_id": pa.array(ids[picks], pa.int64()),
                "coords": coords.combine_chunks().cast(pa.list_(pa.float64())),
                "weight": pa.array(counts, pa.int64()),
            }
        )

    return run


def _arrow_schema() -> pa.Schema:
    return pa.schema(
        [
            ("shard", pa.int32()),
            ("center_idx", pa.int32()),
            ("point_id", pa.int64()),
            ("coords", pa.list_(pa.float64())),
            ("weight", pa.int64()),
        ]
    )


def plan_shards(sharded: DataFrame, num_shards: int) -> ShardPlan:
    """Shard sizes and the common dimension, from one small aggregate."""
    rows = sharded.groupBy("shard").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.size("coords")).alias("lo"),
        F.max(F.size("coords")).alias("hi"),
    ).collect()
    if not rows:
        return ShardPlan(num_shards, 0, 0, True)
    lo = min(r["lo"] for r in rows)
    hi = max(r["hi"] for r in rows)
    if lo != hi or lo < 1:
        raise ValueError("points must all have the same, non-zero dimension")
    largest = max(r["n"] for r in rows)
    grouped = largest * (lo + 4) * 8 <= MAX_SHARD_BYTES
    return ShardPlan(num_shards, int(lo), int(largest), grouped)


def _prepare(
    points: DataFrame, num_shards: int, shard: Column | None, weight: str | None, seed: int | None
) -> DataFrame:
    """Checked points with their shard and their draw for the start of it.

    A draw is a hash of the seed, the shard and the point, so it depends on
    nothing else, and every point of a shard is equally likely to have the least.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    of_shard = shard_column(num_shards, shard)
    draw = F.lit(0) if seed is None else F.xxhash64(F.lit(seed).cast("long"), of_shard, F.col("point_id"))
    return points.select(
        of_shard.alias("shard"),
        draw.cast("long").alias("draw"),
        "point_id",
        checked_coords(F.col("coords"), None, "point").alias("coords"),
        w.alias("weight"),
    )


def weighted_coreset(
    points: DataFrame,
    m: int,
    num_shards: int,
    shard: Column | None = None,
    force_distributed: bool = False,
    weight: str | None = None,
    seed: int | None = None,
) -> DataFrame:
    """``shard, center_idx, point_id, coords, weight``: up to ``m``
    farthest-first representatives per shard with their nearest-point counts.

    Weights within a shard sum to the shard's row count, or to the shard's
    total of the ``weight`` column when one is named. With a ``seed``, each
    shard's traversal starts at a random point of its own; the same seed gives
    the same rows under any partitioning.
    """
    if m is None or m < 1:
        raise ValueError("m must be >= 1")
    sharded = _prepare(points, num_shards, shard, weight, seed)
    plan = plan_shards(sharded, num_shards)
    if plan.largest_shard == 0:
        return points.sparkSession.createDataFrame([], TRAVERSAL_SCHEMA)
    if plan.grouped and not force_distributed:
        laid_out = sharded.repartitionById(num_shards, F.col("shard"))
        return laid_out.groupBy("shard").applyInArrow(
            _traverse_shard_fn(m, weight is not None), TRAVERSAL_SCHEMA
        )
    return _distributed_coreset(sharded, m, plan.dim)


def farthest_first(
    points: DataFrame,
    m: int,
    num_shards: int,
    shard: Column | None = None,
    force_distributed: bool = False,
    seed: int | None = None,
) -> DataFrame:
    """``shard, center_idx, point_id, coords``: the farthest-first picks per shard."""
    return weighted_coreset(points, m, num_shards, shard, force_distributed, seed=seed).drop("weight")


def nearest_picks(x: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance from each row of ``x`` to its nearest pick, and which that is."""
    best, owner = _sq_to(x, picks[0]), np.zeros(len(x), np.int64)
    for i, pick in enumerate(picks[1:], 1):
        d = _sq_to(x, pick)
        closer = d < best
        best[closer], owner[closer] = d[closer], i
    return best, owner


def _farthest_rows(picks: dict[int, np.ndarray], limit: int):
    """The ``limit`` farthest rows with different coordinates of each shard in a task."""

    def run(batches):
        held = {}
        for batch in batches:
            shards, ids = batch["shard"].to_numpy(), batch["point_id"].to_numpy()
            coords = _coords_matrix(batch["coords"], len(batch))
            for s in np.intersect1d(shards, list(picks)).tolist():
                rows = np.flatnonzero(shards == s)
                best, _ = nearest_picks(coords[rows], picks[s])
                if s in held:
                    rows, best = (v[best >= held[s][2]] for v in (rows, best))
                    best = np.concatenate([held[s][0], best])
                    own, x = np.concatenate([held[s][1][0], ids[rows]]), np.concatenate([held[s][1][1], coords[rows]])
                else:
                    own, x = ids[rows], coords[rows]
                order = np.lexsort((own, *x.T, best))
                order = order[np.concatenate([[True], (x[order[1:]] != x[order[:-1]]).any(axis=1)])]  # copies, but for the first
                order = order[np.lexsort((own[order], -best[order]))][:limit]
                held[s] = best[order], (own[order], x[order]), best[order[-1]] if len(order) == limit else 0.0
        for s, (best, (own, x), _) in held.items():
            columns = [pa.array(np.full(len(own), s, np.int32)), pa.array(own), pa.array(list(x)), pa.array(best)]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "point_id", "coords", "best"])

    return run


def _next_picks(limit: int, most: dict[int, int]):
    """As many further picks of a shard as its farthest rows settle.

    Any other row is at most as far as the last of them, so a pick farther than that is
    the right one. The first always is.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("point_id", "ascending")])
        x, best = _coords_matrix(table["coords"], len(table)), table["best"].to_numpy().copy()
        others = best.min() if len(table) == limit else 0.0
        chosen = []
        while len(chosen) < most[table["shard"][0].as_py()]:
            j = int(np.argmax(best))
            if not best[j] > (others if chosen else 0.0):
                break
            chosen.append(j)
            best = np.minimum(best, _sq_to(x, x[j]))
        found = table.select(["shard", "point_id", "coords"]).take(pa.array(chosen, pa.int64()))
        return found.append_column("place", pa.array(range(len(chosen)), pa.int32()))

    return run


def _owned_weights(picks: dict[int, np.ndarray]):
    """The weight nearest to each pick in a task."""

    def run(batches):
        total = {s: np.zeros(len(p), np.int64) for s, p in picks.items()}
        for batch in batches:
            shards, weights = batch["shard"].to_numpy(), batch["weight"].to_numpy()
            coords = _coords_matrix(batch["coords"], len(batch))
            for s in np.unique(shards).tolist():
                rows = np.flatnonzero(shards == s)
                np.add.at(total[s], nearest_picks(coords[rows], picks[s])[1], weights[rows])
        for s, weight in total.items():
            columns = [pa.array(np.full(len(weight), s, np.int32)), pa.array(range(len(weight)), pa.int32()), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "owner", "weight"])

    return run


def _distributed_coreset(sharded: DataFrame, m: int, dim: int) -> DataFrame:
    spark = sharded.sparkSession
    cores = spark.sparkContext.defaultParallelism
    sharded = cut_lineage(sharded if sharded.rdd.getNumPartitions() >= cores else sharded.repartition(cores))
    firsts = (
        sharded.groupBy("shard")
        .agg(F.min_by(F.struct("point_id", "coords"), F.struct("draw", "point_id")).alias("first"))
        .collect()
    )
    chosen: dict[int, list[tuple[int, tuple[float, ...]]]] = {
        r["shard"]: [(r["first"]["point_id"], tuple(r["first"]["coords"]))] for r in firsts
    }
    matrix = lambda shards: {s: np.array([c for _, c in chosen[s]], dtype=np.float64) for s in shards}
    limit = max(256, GATHERED_ROWS // len(chosen))
    farthest = Window.partitionBy("shard").orderBy(F.desc("best"), "point_id")
    active = {s for s in chosen if m > 1}
    while active:
        rows = sharded.select("shard", "point_id", "coords").mapInArrow(
            _farthest_rows(matrix(active), limit), "shard int, point_id bigint, coords array<double>, best double"
        )
        rows = rows.groupBy("shard", "coords", "best").agg(F.min("point_id").alias("point_id"))
        rows = rows.withColumn("rank", F.row_number().over(farthest)).where(F.col("rank") <= limit).drop("rank")
        found = rows.groupBy("shard").applyInArrow(
            _next_picks(limit, {s: m - len(chosen[s]) for s in active}),
            "shard int, point_id bigint, coords array<double>, place int",
        ).collect()
        for r in sorted(found, key=lambda r: r["place"]):
            chosen[r["shard"]].append((r["point_id"], tuple(r["coords"])))
        active = {r["shard"] for r in found if len(chosen[r["shard"]]) < m}
    owned = sharded.select("shard", "coords", "weight").mapInArrow(
        _owned_weights(matrix(chosen)), "shard int, owner int, weight bigint"
    )
    counts = owned.groupBy("shard", "owner").agg(F.sum("weight").alias("weight"))
    reps = spark.createDataFrame(
        [
            (s, i, pid, list(c))
            for s, lst in chosen.items()
            for i, (pid, c) in enumerate(lst)
        ],
        "shard int, center_idx int, point_id bigint, coords array<double>",
    )
    return reps.join(
        counts.withColumnRenamed("owner", "center_idx"), ["shard", "center_idx"], "left"
    ).select(
        "shard",
        "center_idx",
        "point_id",
        "coords",
        F.coalesce("weight", F.lit(0)).cast("long").alias("weight"),
    )
