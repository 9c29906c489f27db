"""Weight within a radius of every point.

``ball_weights`` needs, for every point ``p``, the weight of all points
``q`` with ``dist(p, q) <= R``. Comparing all pairs is quadratic. For a
whole dataset, :mod:`kcentric.operators.ball_tree` finds it with trees of
boxes over all coordinates.

``weight_within`` is a range join on a grid, for two tables of points and
for ``R = 0``. The first (up to) three coordinates are cut into cells a little wider than
``R``. Two points within ``R`` of each other differ by at most ``R`` in
every coordinate, so they lie in the same or neighbouring cells. Each point
is copied to the neighbouring cell keys and equi-joined with the points
stored under their own cell key; the exact distance test then drops the
false candidates. Repeated coordinates are merged with their summed weight
before the join, so the join grows with distinct coordinates, not rows.

Pairs are formed against occupied cells first, not against their points.
Each cell carries its total weight and the bounding box of its coordinates
in every dimension. A cell whose box lies wholly inside a point's ball adds
its whole weight at once, a cell whose box lies wholly outside is dropped,
and only the remaining cells are opened up point by point. A dense cluster,
however many rows it holds, therefore costs one pair per (point, cell)
rather than one per pair of points, unless the ball's boundary cuts
through it.

With ``R = 0`` a ball holds exactly the points with identical coordinates,
and the join is a plain equi-join on the coordinate list.

The point-level work is proportional to the pairs whose cell the ball's
boundary cuts. A cell that holds a large share of the rows is a skewed
join key on that last join, which adaptive execution splits.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcentric.functions.distance import sq_dist_expr
from kcentric.operators.ball_tree import ball_weights_by_tree
from kcentric.operators.proximity import uniform_dimension

# Cells are this much wider than the radius, so that rounding in x / width
# can never put two points within the radius two cells apart.
CELL_SLACK = 1.0 + 1e-6
GRID_AXES = 3


def _normalized(coords):
    """The coordinate list with ``-0.0`` turned into ``0.0``."""
    return F.transform(coords, lambda x: x + F.lit(0.0))


def weight_within(
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    dim: int,
    id_col: str = "point_id",
    weight_col: str = "weight",
    explode: str = "probes",
) -> DataFrame:
    """``id_col, ball_weight``: for each probe row, the summed target weight
    within ``radius`` (boundary included). Probes without any target inside
    are absent.

    ``explode`` picks the side copied to the neighbouring cells; copy the
    smaller one.
    """
    r = float(radius)
    if r < 0:
        raise ValueError("radius must be >= 0")
    merged = targets.groupBy(_normalized(F.col("coords")).alias("t_c")).agg(
        F.sum(weight_col).alias("t_w")
    )
    if r == 0.0:
        keyed = probes.select(id_col, _normalized(F.col("coords")).alias("p_c"))
        joined = keyed.join(merged, keyed["p_c"] == merged["t_c"])
        return joined.groupBy(id_col).agg(F.sum("t_w").cast("long").alias("ball_weight"))

    width = r * CELL_SLACK
    axes = min(dim, GRID_AXES)

    def cell(c):
        return [F.floor(c[i] / F.lit(width)) for i in range(axes)]

    offsets = list(itertools.product((-1, 0, 1), repeat=axes))

    def around(key):
        return F.explode(
            F.array(*[F.array(*[key[i] + F.lit(o[i]) for i in range(axes)]) for o in offsets])
        )

    def neighbours(c):
        return around(cell(c))

    # One row per occupied cell: its total weight and the bounding box of its
    # coordinates in every dimension.
    tgt = merged.select("t_c", "t_w", F.array(*cell(F.col("t_c"))).alias("cell"))
    boxes = tgt.groupBy("cell").agg(
        F.sum("t_w").alias("c_w"),
        F.array(*[F.min(F.col("t_c")[i]) for i in range(dim)]).alias("lo"),
        F.array(*[F.max(F.col("t_c")[i]) for i in range(dim)]).alias("hi"),
    )
    prb = probes.select(id_col, F.col("coords").alias("p_c"))
    if explode == "probes":
        pairs = prb.select(id_col, "p_c", neighbours(F.col("p_c")).alias("cell")).join(boxes, "cell")
    elif explode == "targets":
        key = [F.col("cell")[i] for i in range(axes)]
        near = boxes.select(around(key).alias("near"), "cell", "c_w", "lo", "hi")
        keyed = prb.select(id_col, "p_c", F.array(*cell(F.col("p_c"))).alias("near"))
        pairs = keyed.join(near, "near").drop("near")
    else:
        raise ValueError("explode must be 'probes' or 'targets'")
    far_sq, near_sq = _box_bounds(F.col("p_c"), F.col("lo"), F.col("hi"), dim)
    bound = F.lit(r)
    classified = pairs.select(
        id_col,
        "p_c",
        "cell",
        "c_w",
        F.when(F.sqrt(far_sq) <= bound, F.lit("all"))
        .when(F.sqrt(near_sq) > bound, F.lit("none"))
        .otherwise(F.lit("some"))
        .alias("_k"),
    ).where(F.col("_k") != F.lit("none"))
    whole = classified.where(F.col("_k") == F.lit("all")).select(id_col, F.col("c_w").alias("w"))
    partial = classified.where(F.col("_k") == F.lit("some")).select(id_col, "p_c", "cell")
    inside = F.sqrt(sq_dist_expr(F.col("p_c"), F.col("t_c"), dim)) <= bound
    matched = partial.join(tgt, "cell").where(inside).select(id_col, F.col("t_w").alias("w"))
    return (
        whole.unionByName(matched)
        .groupBy(id_col)
        .agg(F.sum("w").cast("long").alias("ball_weight"))
    )


def _box_bounds(p, lo, hi, dim: int):
    """Squared largest and smallest distance from point ``p`` to the box
    ``[lo, hi]``, with the same subtractions and summation order as the
    point-to-point distance, so that rounding cannot flip either test."""
    far = None
    near = None
    for i in range(dim):
        a = p[i] - lo[i]
        b = p[i] - hi[i]
        f_term = F.greatest(a * a, b * b)
        gap = F.greatest(lo[i] - p[i], b, F.lit(0.0))
        n_term = gap * gap
        far = f_term if far is None else far + f_term
        near = n_term if near is None else near + n_term
    return far, near


def ball_weights(points: DataFrame, radius: float, weight_col: str = "weight") -> DataFrame:
    """``point_id, ball_weight`` for every point: the summed weight of the
    points within ``radius`` of it, itself and repeated coordinates included."""
    if radius is None or radius < 0:
        raise ValueError("radius must be >= 0")
    dim = uniform_dimension(points)
    base = points.select("point_id", "coords", F.col(weight_col).alias("weight"))
    if radius == 0:
        found = weight_within(base, base, radius, dim)
    else:
        found = ball_weights_by_tree(base, float(radius), dim)
    ids = points.select("point_id")
    return ids.join(found, "point_id", "left").select(
        "point_id", F.coalesce("ball_weight", F.lit(0)).cast("long").alias("ball_weight")
    )


def densest_ball(points: DataFrame, radius: float, weight_col: str = "weight") -> DataFrame:
    """``point_id, coords, ball_weight`` of the point whose ball holds the most
    weight (lowest ``point_id`` on ties); no row if every ball weighs 0."""
    top = (
        ball_weights(points, radius, weight_col)
        .where(F.col("ball_weight") > 0)
        .orderBy(F.col("ball_weight").desc(), F.col("point_id").asc())
        .limit(1)
    )
    return top.join(points.select("point_id", "coords"), "point_id").select(
        "point_id", "coords", "ball_weight"
    )
