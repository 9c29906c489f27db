"""Summaries and labels built from a finished clustering run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kcentric.operators.cover import KCenterResult
from kcentric.operators.proximity import assign_nearest, center_list, kcenter_objective


def run_centers(result: KCenterResult):
    """The run's centers as a validated center list."""
    return center_list(result.centers)


def kcenter_report(points: DataFrame, result: KCenterResult, n: int | None = None) -> DataFrame:
    """One row: ``n, k, z, num_shards, initial_guess, final_guess, num_guesses,
    num_centers, objective`` of a run, the objective taken over all points.
    """
    if n is None:
        n = points.count()
    objective = kcenter_objective(points, run_centers(result), result.z)
    g = result.guesses
    return objective.select(
        F.lit(n).cast("long").alias("n"),
        F.lit(result.k).cast("int").alias("k"),
        F.lit(result.z).cast("int").alias("z"),
        F.lit(result.num_shards).cast("int").alias("num_shards"),
        F.lit(g[0] if g else None).cast("double").alias("initial_guess"),
        F.lit(g[-1] if g else None).cast("double").alias("final_guess"),
        F.lit(len(g)).cast("int").alias("num_guesses"),
        F.lit(result.num_centers).cast("int").alias("num_centers"),
        "objective",
    )


def outlier_flags(assigned: DataFrame, z: int, id_col: str = "point_id") -> DataFrame:
    """``assigned`` plus ``is_outlier``: true for the first ``z`` rows by
    distance descending, then id ascending.

    The ``z`` outliers come from a bounded top-``z`` and are joined back by
    id, so no global sort of the points runs.
    """
    if z == 0:
        return assigned.withColumn("is_outlier", F.lit(False))
    top = (
        assigned.select(id_col, "dist")
        .orderBy(F.col("dist").desc(), F.col(id_col).asc())
        .limit(z)
        .select(id_col, F.lit(True).alias("is_outlier"))
    )
    return assigned.join(F.broadcast(top), id_col, "left").withColumn(
        "is_outlier", F.coalesce("is_outlier", F.lit(False))
    )


def cluster_assignments(points: DataFrame, result: KCenterResult) -> DataFrame:
    """``point_id, center_idx, dist, is_outlier`` for every point."""
    assigned = assign_nearest(points.select("point_id", "coords"), run_centers(result))
    return outlier_flags(assigned, result.z).select("point_id", "center_idx", "dist", "is_outlier")


def outlier_points(points: DataFrame, result: KCenterResult) -> DataFrame:
    """``rank, point_id, coords, center_idx, dist`` of the ``z`` outliers."""
    order = [F.col("dist").desc(), F.col("point_id").asc()]
    top = (
        assign_nearest(points.select("point_id", "coords"), run_centers(result))
        .orderBy(*order)
        .limit(result.z)
    )
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "point_id", "coords", "center_idx", "dist")
        .orderBy("rank")
    )
