"""Two-round k-center with outliers from many random starts at once.

The shards of all restarts are laid out side by side: restart ``r`` (from 1) of
``L`` shards has the numbers ``(r-1)*L`` to ``r*L-1``. One job then builds all
coresets, one more runs the cover on each restart's coreset in a task of its own,
and one pass over the points scores all solutions.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcentric.operators.coreset import weighted_coreset
from kcentric.operators.cover import (
    MAX_LOCAL_POINTS,
    RESULT_SCHEMA,
    STRICT,
    _check_params,
    _cover_task,
    run_cover,
    second_round_table,
)
from kcentric.operators.proximity import kcenter_objectives
from kcentric.session import cut_lineage

# As in the modules whose functions are used here: workers may lack this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESTART_SCHEMA = (
    "restart int, starts array<bigint>, centers array<bigint>, objective double, is_best boolean"
)


def _covers(coreset: DataFrame, k: int, z: int, num_shards: int) -> dict[int, list[tuple[int, list[float]]]]:
    """Centers of each restart, in selection order."""
    m = k + z + 1
    restart = F.floor(F.col("shard") / num_shards).cast("int")
    if num_shards * m > MAX_LOCAL_POINTS:
        numbers = sorted(r[0] for r in coreset.select(restart).distinct().collect())
        return {n: run_cover(second_round_table(coreset.where(restart == n), m), k, z, 2.0, STRICT)[0] for n in numbers}
    cover = _cover_task(k, z, 2.0, STRICT)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        found = cover(table)
        return found.append_column("restart", pa.array([key[0].as_py()] * len(found), pa.int32()))

    # m rows a shard at most, so the rows of a restart are known to fit one task.
    table = second_round_table(coreset, m).withColumn("restart", F.floor(F.col("_order") / (m * num_shards)).cast("int"))
    rows = table.groupBy("restart").applyInArrow(run, f"{RESULT_SCHEMA}, restart int").where("kind = 'center'").collect()
    found: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: (r["restart"], r["seq"])):
        found.setdefault(row["restart"], []).append((row["point_id"], row["coords"]))
    return found


def kcenter_random_restarts(
    points: DataFrame, k: int, z: int, num_shards: int, restarts: int, seed: int
) -> DataFrame:
    """``restart, starts, centers, objective, is_best``, one row per restart.

    ``starts`` are the points that the shards' traversals began at, by shard, and
    ``centers`` the ids of the centers in selection order. The lowest objective is
    best, the first restart on ties. Restart 1 is the solution of
    :func:`~kcentric.operators.cover.kcenter_outliers` with the same seed.
    """
    _check_params(k, z, 2.0, STRICT)
    if restarts is None or restarts < 1:
        raise ValueError("restarts must be >= 1")
    points = points.select("point_id", "coords")
    copies = points.withColumn("restart", F.explode(F.sequence(F.lit(0), F.lit(restarts - 1))))
    shard = F.col("restart") * num_shards + F.pmod("point_id", F.lit(num_shards))
    coreset = cut_lineage(weighted_coreset(copies, k + z + 1, num_shards * restarts, shard, seed=seed))
    starts: dict[int, list[int]] = {}
    for row in coreset.where("center_idx = 0").select("shard", "point_id").orderBy("shard").collect():
        starts.setdefault(row["shard"] // num_shards, []).append(row["point_id"])
    centers = _covers(coreset, k, z, num_shards)
    if not centers:
        raise ValueError(f"the objective needs more than z={z} points")
    sets = [list(enumerate(coords for _, coords in centers[n])) for n in range(restarts)]
    objectives = kcenter_objectives(points, sets, z)
    best = objectives.index(min(objectives))
    rows = [
        (n + 1, starts[n], [point_id for point_id, _ in centers[n]], objectives[n], n == best) for n in range(restarts)
    ]
    return points.sparkSession.createDataFrame(rows, RESTART_SCHEMA)
