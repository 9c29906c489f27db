"""Centers moved to the means of their clusters, with the farthest points left out.

Centers of k-center with outliers are points of the data, placed to keep the
largest distance small. Moving each to the mean of its cluster makes it
typical of it. The ``z`` farthest points are left out of the means, so a few
strays don't pull a center away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcentric.operators.proximity import assign_nearest, center_list
from kcentric.operators.reports import outlier_flags


def refine_centers_to_means(points: DataFrame, centers, z: int, rounds: int) -> DataFrame:
    """``center_idx, coords, num_points, cost`` after ``rounds`` moves.

    In each round every point belongs to its nearest center, the first ``z``
    points by distance descending, then ``point_id``, are left out, and each
    center moves to the mean of the rest of its points, or stays without any.
    ``num_points`` and ``cost``, the sum of squared distances over all
    clusters, are those of the final centers. One pass over the points per
    round; only one row per center returns from it.
    """
    if z < 0 or rounds < 0:
        raise ValueError("z and rounds must be >= 0")
    cl = center_list(centers)

    def clusters(cl):
        assigned = assign_nearest(points.select("point_id", "coords"), cl)
        return outlier_flags(assigned, z).where(~F.col("is_outlier")).groupBy("center_idx")

    means = F.array(*[F.avg(F.get("coords", F.lit(i))) for i in range(cl.dim)])
    for _ in range(rounds):
        moved = {r.center_idx: r.coords for r in clusters(cl).agg(means.alias("coords")).collect()}
        cl = center_list([(i, moved.get(i, coords)) for i, coords in cl.items])
    stats = clusters(cl).agg(F.count("*").alias("n"), F.sum(F.col("dist") * F.col("dist")).alias("cost"))
    stats = {r.center_idx: r for r in stats.collect()}
    cost = float(sum(r.cost for r in stats.values()))
    rows = [(i, list(coords), stats[i].n if i in stats else 0, cost) for i, coords in cl.items]
    schema = "center_idx int, coords array<double>, num_points long, cost double"
    return points.sparkSession.createDataFrame(rows, schema)
