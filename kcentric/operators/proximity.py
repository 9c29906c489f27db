"""Distances between points and centers, and the scores built on them.

Points are ``point_id bigint, coords array<double>`` (plus ``weight`` where a
query uses it). A center set has rows of ``center_idx int, coords
array<double>`` and is small next to the points. It is collected once, after a
size check (:data:`MAX_CENTERS`). A few centers are written into the query as
literals, and each point finds its nearest in a single code-generated
projection. More centers go to the tasks as one array that scores Arrow
batches. Either way the points are never joined to the centers.

Coordinates are checked where the distance is computed. A point or center
with a null or non-finite coordinate, or with a dimension different from
the centers', fails the query.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kcentric.functions.distance import (
    checked_coords,
    coords_ok,
    nearest_of,
    sq_dist_expr,
    sq_dist_to_literal,
    with_coordinates,
)

# The Arrow scoring function below runs in Python workers, which may not
# have this package installed; pickling this module's functions by value
# ships their code with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest center set that is collected and sent to every task: a guard on
# memory (8 bytes a coordinate), far above any useful number of clusters.
MAX_CENTERS = 1_000_000

INCLUSIVE = "inclusive"
STRICT = "strict"


@dataclass(frozen=True)
class CenterList:
    """A collected, validated center set: ``[(center_idx, coords), ...]`` by index."""

    items: tuple[tuple[int, tuple[float, ...]], ...]

    @property
    def dim(self) -> int:
        return len(self.items[0][1])

    def __len__(self) -> int:
        return len(self.items)

    def indices(self) -> list[int]:
        return [i for i, _ in self.items]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("center_idx", T.IntegerType(), False),
                T.StructField("coords", T.ArrayType(T.DoubleType(), False), False),
            ]
        )
        return spark.createDataFrame([(i, list(c)) for i, c in self.items], schema)


def _finite(x) -> bool:
    return x is not None and x == x and x not in (float("inf"), float("-inf"))


def center_list(centers: DataFrame | CenterList | Sequence) -> CenterList:
    """Collect a center set after checking its size, dimension and values.

    Accepts a DataFrame with ``center_idx`` and ``coords``, an existing
    :class:`CenterList`, or a sequence of ``(center_idx, coords)``.
    """
    if isinstance(centers, CenterList):
        return centers
    if isinstance(centers, DataFrame):
        rows = (
            centers.select(F.col("center_idx").cast("int"), "coords")
            .limit(MAX_CENTERS + 1)
            .collect()
        )
        raw = [(r["center_idx"], r["coords"]) for r in rows]
    else:
        raw = list(centers)
    if len(raw) > MAX_CENTERS:
        raise ValueError(f"a center set may hold at most {MAX_CENTERS} centers")
    if not raw:
        raise ValueError("the center set is empty")
    items = []
    for idx, coords in sorted(raw, key=lambda t: t[0]):
        if coords is None or not all(_finite(x) for x in coords):
            raise ValueError(f"center {idx} has a null or non-finite coordinate")
        items.append((int(idx), tuple(float(x) for x in coords)))
    dims = {len(c) for _, c in items}
    if len(dims) != 1 or 0 in dims:
        raise ValueError("centers must all have the same, non-zero dimension")
    if len({i for i, _ in items}) != len(items):
        raise ValueError("center_idx must be unique within a center set")
    return CenterList(tuple(items))


def checked_points(points: DataFrame, dim: int) -> Column:
    """The points' coordinates, failing the query on a bad or mismatched row."""
    return checked_coords(F.col("coords"), dim, "point")


# Distance terms per row (centers times dimension) above which scoring is
# CPU-bound enough to be worth spreading over every core.
WIDE_SCORING_TERMS = 64


def spread_for_scoring(points: DataFrame, cl: CenterList) -> DataFrame:
    """Spread ``points`` over all cores when scoring is CPU-heavy and the
    scan yields fewer partitions than there are cores.

    A large input already arrives in many splits and is left alone; a
    small table stored as a single block would otherwise be scored by one
    task.
    """
    if len(cl) * cl.dim < WIDE_SCORING_TERMS:
        return points
    cores = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() >= cores:
        return points
    return points.repartition(cores)


def is_wide(cl: CenterList) -> bool:
    """Whether one expression per center would make too large a projection."""
    return len(cl) * cl.dim > WIDE_SCORING_TERMS


def _squared(x: list[np.ndarray], center: np.ndarray) -> np.ndarray:
    """Squared distances to one center, with squares added in coordinate order."""
    diff = x[0] - center[0]
    acc = diff * diff
    for i in range(1, len(x)):
        diff = x[i] - center[i]
        acc = acc + diff * diff
    return acc


def _wide_pairs(points: DataFrame, cl: CenterList, keep: str, radius: float = np.inf) -> DataFrame:
    """``keep, center_idx, sq_dist, dist`` for every point and center within ``radius``."""
    points = spread_for_scoring(points.select(keep, "coords"), cl)
    base, _ = with_coordinates(points, F.col("coords"), cl.dim)
    names = [keep, "center_idx", "sq_dist", "dist"]
    dim, items = cl.dim, [(i, np.array(c)) for i, c in cl.items]

    def run(batches):
        for batch in batches:
            x = [batch.column(f"_x{i}").to_numpy(zero_copy_only=False) for i in range(dim)]
            for idx, center in items:
                sq = _squared(x, center)
                dist = np.sqrt(sq)
                near = np.flatnonzero(dist <= radius)
                if len(near):
                    columns = [batch.column(keep).take(pa.array(near)), pa.array(np.full(len(near), idx, np.int32))]
                    yield pa.RecordBatch.from_arrays(columns + [pa.array(sq[near]), pa.array(dist[near])], names)

    kept = base.schema[keep].dataType.simpleString()
    return base.drop("coords").mapInArrow(run, f"{keep} {kept}, center_idx int, sq_dist double, dist double")


def point_distances(points: DataFrame, centers) -> DataFrame:
    """``point_id, center_idx, sq_dist, dist`` for every (point, center) pair.

    The pairs are produced by exploding an inline array, one entry per
    center, so the plan has no join. Wide center sets are paired in Arrow
    batches instead.
    """
    cl = center_list(centers)
    if is_wide(cl):
        return _wide_pairs(points, cl, "point_id")
    points = spread_for_scoring(points.select("point_id", "coords"), cl)
    base, xs = with_coordinates(points, F.col("coords"), cl.dim)
    entries = [
        F.struct(
            F.lit(idx).cast("int").alias("center_idx"),
            sq_dist_to_literal(xs, c).alias("sq_dist"),
        )
        for idx, c in cl.items
    ]
    return (
        base.select("point_id", F.explode(F.array(*entries)).alias("_e"))
        .select(
            "point_id",
            F.col("_e.center_idx").alias("center_idx"),
            F.col("_e.sq_dist").alias("sq_dist"),
            F.sqrt(F.col("_e.sq_dist")).alias("dist"),
        )
    )


def _nearest_batches(centers: np.ndarray, idx: np.ndarray, dim: int, by: str):
    """Arrow function adding ``center_idx`` and ``dist`` to each batch.

    Squares are added in coordinate order and a later center replaces the
    best only when strictly closer, exactly as the column expression does.
    """

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            x = [batch.column(f"_x{i}").to_numpy(zero_copy_only=False) for i in range(dim)]
            best = np.full(n, np.inf)
            arg = np.zeros(n, dtype=np.int32)
            for j in range(centers.shape[0]):
                acc = _squared(x, centers[j])
                key = np.sqrt(acc) if by == "dist" else acc
                closer = key < best
                best = np.where(closer, key, best)
                arg = np.where(closer, idx[j], arg)
            dist = best if by == "dist" else np.sqrt(best)
            cols = [batch.column(i) for i in range(batch.num_columns)]
            names = list(batch.schema.names)
            yield pa.RecordBatch.from_arrays(
                cols + [pa.array(arg, pa.int32()), pa.array(dist, pa.float64())],
                names + ["center_idx", "dist"],
            )

    return run


def assign_nearest(points: DataFrame, centers, by: str = "dist") -> DataFrame:
    """The input rows plus ``center_idx`` and ``dist`` of the nearest center.

    ``by='dist'`` compares rooted distances and ``by='sq'`` squared ones; in
    both, equal values go to the lowest ``center_idx``. ``dist`` is always
    the rooted distance.

    Narrow center sets are scored by one generated projection. For wide ones
    (more than :data:`WIDE_SCORING_TERMS` distance terms per row) that
    projection compiles to a method too large for the JVM to optimise, so
    the coordinates are handed in Arrow batches to a vectorised NumPy pass
    that adds the same terms in the same order.
    """
    cl = center_list(centers)
    base, xs = with_coordinates(spread_for_scoring(points, cl), F.col("coords"), cl.dim)
    xcols = [f"_x{i}" for i in range(cl.dim)]
    if is_wide(cl):
        centers_np = np.array([c for _, c in cl.items], dtype=np.float64)
        idx = np.array(cl.indices(), dtype=np.int32)
        schema = T.StructType(
            base.schema.fields
            + [
                T.StructField("center_idx", T.IntegerType(), False),
                T.StructField("dist", T.DoubleType(), False),
            ]
        )
        out = base.mapInArrow(_nearest_batches(centers_np, idx, cl.dim, by), schema)
        return out.drop(*xcols)
    out = base.withColumn("_best", nearest_of(xs, cl.items, by=by))
    d = F.col("_best.d") if by == "dist" else F.sqrt(F.col("_best.d"))
    out = out.withColumn("center_idx", F.col("_best.idx")).withColumn("dist", d)
    return out.drop("_best", *xcols)


def nearest_center(points: DataFrame, centers) -> DataFrame:
    """``point_id, center_idx, dist``: each point's closest center."""
    return assign_nearest(points, centers, by="dist").select("point_id", "center_idx", "dist")


def _per_center(spark: SparkSession, cl: CenterList, stats: DataFrame) -> DataFrame:
    """Left join of per-center statistics onto every center of the set."""
    ids = spark.createDataFrame([(i,) for i in cl.indices()], "center_idx int")
    return ids.join(F.broadcast(stats), "center_idx", "left")


def center_weights(points: DataFrame, centers) -> DataFrame:
    """``center_idx, weight``: rows whose nearest center (by squared distance)
    is this one; 0 for a center nearest to no point."""
    cl = center_list(centers)
    counts = (
        assign_nearest(points.select("point_id", "coords"), cl, by="sq")
        .groupBy("center_idx")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return _per_center(points.sparkSession, cl, counts).select(
        "center_idx", F.coalesce("weight", F.lit(0)).cast("long").alias("weight")
    )


def cluster_profile(points: DataFrame, centers) -> DataFrame:
    """Per center: points assigned, their total weight, largest and mean distance."""
    cl = center_list(centers)
    stats = (
        assign_nearest(points.select("point_id", "coords", "weight"), cl)
        .groupBy("center_idx")
        .agg(
            F.count(F.lit(1)).alias("num_points"),
            F.sum("weight").alias("total_weight"),
            F.max("dist").alias("max_dist"),
            F.avg("dist").alias("mean_dist"),
        )
    )
    return _per_center(points.sparkSession, cl, stats).select(
        "center_idx",
        F.coalesce("num_points", F.lit(0)).cast("long").alias("num_points"),
        F.coalesce("total_weight", F.lit(0)).cast("long").alias("total_weight"),
        "max_dist",
        "mean_dist",
    )


def farthest_first_order() -> list[Column]:
    return [F.col("dist").desc(), F.col("point_id").asc()]


def farthest_points(points: DataFrame, centers, z: int) -> DataFrame:
    """``rank, point_id, center_idx, dist``: the ``z+1`` points farthest from
    their nearest center, farthest first, ties by ``point_id``.

    Planned as a per-partition top-``(z+1)`` and one merge.
    """
    if z is None or z < 0:
        raise ValueError("z must be >= 0")
    top = (
        nearest_center(points, centers)
        .orderBy(*farthest_first_order())
        .limit(z + 1)
    )
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*farthest_first_order())).cast("int"))
        .select("rank", "point_id", "center_idx", "dist")
        .orderBy("rank")
    )


# Accuracy of the quantile sketches (rank error about n / accuracy).
QUANTILE_ACCURACY = 10000

# Largest rank taken by one sorted top-k task; beyond it the rank is found
# by narrowing a value range with quantile sketches and exact counts.
ONE_TASK_TOP = 200_000

# Parts into which a round of the weighted search cuts its value range.
RANGE_CUTS = 16


def kth_largest_distance(assigned: DataFrame, z: int, one_task_top: int = ONE_TASK_TOP) -> DataFrame:
    """One row ``objective``: the ``(z+1)``-th largest ``dist`` of ``assigned``.

    Fails the query when there are ``z`` or fewer rows. Up to
    ``one_task_top`` the rows come from a per-partition top-``(z+1)`` and one
    merge; for larger budgets see :func:`kth_largest_value`.
    """
    if z + 1 > one_task_top:
        value = kth_largest_value(assigned.select("dist"), z + 1, one_task_top)
        return assigned.sparkSession.createDataFrame([(float(value),)], "objective double")
    top = assigned.select("dist").orderBy(F.col("dist").desc()).limit(z + 1)
    agg = top.agg(F.count(F.lit(1)).alias("_n"), F.min("dist").alias("_m"))
    return agg.select(
        F.when(F.col("_n") == F.lit(z + 1), F.col("_m"))
        .otherwise(F.raise_error(F.lit(f"the objective needs more than z={z} points")))
        .alias("objective")
    )


def kth_largest_value(dists: DataFrame, rank: int, one_task_top: int = ONE_TASK_TOP) -> float:
    """The ``rank``-th largest value of column ``dist`` (1-based, ties
    counted separately), exactly, without gathering ``rank`` rows anywhere.

    A value range known to hold the answer is narrowed round by round: a
    quantile sketch over the rows still in range proposes a tighter range
    around the wanted position, and exact counts confirm it (or the margin
    widens and the round is retried). Each round shrinks the range by about
    the sketch's accuracy, so a few passes reach ``one_task_top`` rows, which
    one sorted top-k finishes. Only counts and bounds reach the driver.
    """
    d = dists.select(F.col("dist").cast("double").alias("dist")).persist()
    try:
        n = d.count()
        if rank < 1 or n < rank:
            raise ValueError(f"needs at least {rank} rows, found {n}")
        lo, hi = None, None
        inside, need = n, rank
        margin = 2.0 / QUANTILE_ACCURACY
        while inside > one_task_top:
            rows = _within(d, lo, hi)
            centre = 1.0 - need / inside
            probs = [max(0.0, centre - margin), min(1.0, centre + margin)]
            q = rows.agg(
                F.percentile_approx("dist", F.array(*[F.lit(p) for p in probs]), QUANTILE_ACCURACY)
            ).first()[0]
            new_lo, new_hi = float(q[0]), float(q[1])
            c = rows.agg(
                F.count(F.when(F.col("dist") > F.lit(new_hi), 1)).alias("above"),
                F.count(F.when(F.col("dist").between(new_lo, new_hi), 1)).alias("inside"),
            ).first()
            if not (c["above"] < need <= c["above"] + c["inside"]):
                margin *= 2.0
                continue
            if new_lo == new_hi:
                return new_lo
            if c["inside"] >= inside:
                break
            lo, hi, need, inside = new_lo, new_hi, need - c["above"], c["inside"]
            margin = 2.0 / QUANTILE_ACCURACY
        top = _within(d, lo, hi).orderBy(F.col("dist").desc()).limit(need)
        return float(top.agg(F.min("dist")).first()[0])
    finally:
        d.unpersist()


def _within(d: DataFrame, lo: float | None, hi: float | None) -> DataFrame:
    if lo is None:
        return d
    return d.where(F.col("dist").between(lo, hi))


def kcenter_objective(points: DataFrame, centers, z: int) -> DataFrame:
    """The k-center-with-outliers objective: the ``(z+1)``-th largest
    point-to-nearest-center distance. Weights are ignored; ``z`` counts rows."""
    if z is None or z < 0:
        raise ValueError("z must be >= 0")
    return kth_largest_distance(assign_nearest(points.select("point_id", "coords"), centers), z)


def _farthest_batches(sets: list[np.ndarray], dim: int, count: int):
    """Arrow function giving the ``count`` largest nearest-center distances of
    each batch to each center set."""

    def run(batches):
        for batch in batches:
            x = [batch.column(f"_x{i}").to_numpy(zero_copy_only=False) for i in range(dim)]
            for number, centers in enumerate(sets):
                dist = np.full(batch.num_rows, np.inf)
                for center in centers:
                    dist = np.minimum(dist, _squared(x, center))
                if count < len(dist):
                    dist = np.partition(dist, -count)[-count:]
                numbers = pa.array(np.full(len(dist), number, np.int32))
                yield pa.RecordBatch.from_arrays([numbers, pa.array(np.sqrt(dist))], ["set", "dist"])

    return run


def kcenter_objectives(points: DataFrame, center_sets: Sequence, z: int) -> list[float]:
    """The objective of each of several center sets, all from one pass over the points.

    Budgets too large to gather in one place take one pass a set.
    """
    sets = [center_list(centers) for centers in center_sets]
    if z + 1 > ONE_TASK_TOP:
        return [kcenter_objective(points, cl, z).first()["objective"] for cl in sets]
    base, _ = with_coordinates(points.select("coords"), F.col("coords"), sets[0].dim)
    arrays = [np.array([c for _, c in cl.items]) for cl in sets]
    far = base.drop("coords").mapInArrow(_farthest_batches(arrays, sets[0].dim, z + 1), "set int, dist double")
    place = F.row_number().over(Window.partitionBy("set").orderBy(F.desc("dist")))
    last = far.withColumn("place", place).where(F.col("place") <= z + 1).where(F.col("place") == z + 1)
    found = {r["set"]: r["dist"] for r in last.collect()}  # one row a set
    if len(found) < len(sets):
        raise ValueError(f"the objective needs more than z={z} points")
    return [found[number] for number in range(len(sets))]


def objective_by_outlier_budget(points: DataFrame, centers, max_z: int) -> DataFrame:
    """``z, objective`` for every budget ``z = 0..max_z`` below the point count."""
    if max_z is None or max_z < 0:
        raise ValueError("max_z must be >= 0")
    top = (
        assign_nearest(points.select("point_id", "coords"), centers)
        .select("dist")
        .orderBy(F.col("dist").desc())
        .limit(max_z + 1)
    )
    w = Window.orderBy(F.col("dist").desc())
    return (
        top.withColumn("z", (F.row_number().over(w) - 1).cast("int"))
        .select("z", F.col("dist").alias("objective"))
        .orderBy("z")
    )


def weighted_kcenter_objective(
    points: DataFrame, centers, z: int, one_task_top: int = ONE_TASK_TOP
) -> DataFrame:
    """Smallest nearest-center distance ``v`` such that the points farther than
    ``v`` weigh at most ``z`` in total.

    With whole, non-negative weights, any answer other than the smallest
    distance lies among the ``z+1`` farthest points of positive weight, so
    for ordinary budgets one top-``(z+1)`` pass and one global aggregate are
    enough. Larger budgets narrow a value range instead (see
    :func:`weighted_threshold`).
    """
    if z is None or z < 0:
        raise ValueError("z must be >= 0")
    spark = points.sparkSession
    w = F.col("weight")
    guarded = F.when(w >= F.lit(0), w).otherwise(F.raise_error(F.lit("weights must be >= 0")))
    assigned = assign_nearest(points.select("point_id", "coords", guarded.alias("weight")), centers)
    totals = assigned.agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("total"), F.min("dist").alias("min_dist")
    ).collect()[0]
    if totals["min_dist"] is None:
        raise ValueError("the point set is empty")
    positive = assigned.where(F.col("weight") > 0).select("dist", "weight")
    if totals["total"] <= z:
        value = float(totals["min_dist"])
    elif z + 1 <= one_task_top:
        top = positive.orderBy(F.col("dist").desc()).limit(z + 1).collect()
        value = _walk_down(top, 0, z)
    else:
        value = weighted_threshold(positive, z, one_task_top)
    return spark.createDataFrame([(float(value),)], "objective double")


def _walk_down(rows, above: int, z: int) -> float:
    """Over ``(dist, weight)`` rows, with ``above`` weight lying beyond all of
    them: the smallest ``dist`` with at most ``z`` weight strictly beyond it."""
    by_value: dict[float, int] = {}
    for r in rows:
        by_value[r["dist"]] = by_value.get(r["dist"], 0) + int(r["weight"])
    value = None
    for d in sorted(by_value, reverse=True):
        if above <= z:
            value = d
        above += by_value[d]
    return value


def weighted_threshold(rows: DataFrame, z: int, one_task_top: int = ONE_TASK_TOP) -> float:
    """The smallest ``dist`` of ``rows`` (``dist, weight``, weights whole and
    positive, total above ``z``) with at most ``z`` weight strictly beyond it.

    Each round cuts the range that holds the answer at some of its own values,
    about evenly spaced by rows, and weighs the parts exactly. The part in which
    the weight passes ``z`` is the next range. It is a fraction of the last one
    however uneven the weights are; at most ``one_task_top`` rows are collected.
    """
    d = rows.select(F.col("dist").cast("double").alias("dist"), "weight").persist()
    try:
        stats = d.agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w")).first()
        if int(stats["w"] or 0) <= z:
            raise ValueError("the total weight must exceed z")
        part, above, inside = d, 0, stats["n"]
        probs = F.array(*[F.lit(i / RANGE_CUTS) for i in range(1, RANGE_CUTS)])
        while inside > one_task_top:
            cuts = sorted(set(part.agg(F.percentile_approx("dist", probs, QUANTILE_ACCURACY)).first()[0]))
            # slot 2i+1 holds the rows at cut i, slot 2i those between cuts i-1 and i
            slot = F.lit(0)
            for cut in cuts:
                slot = slot + (F.col("dist") >= F.lit(cut)).cast("int") + (F.col("dist") > F.lit(cut)).cast("int")
            parts = part.groupBy(slot.alias("slot")).agg(F.sum("weight").alias("w"), F.count(F.lit(1)).alias("n"))
            for row in sorted(parts.collect(), key=lambda r: -r["slot"]):
                if above + int(row["w"]) > z:
                    break
                above += int(row["w"])
            i, at_cut = divmod(row["slot"], 2)
            if at_cut:
                return float(cuts[i])
            inside = row["n"]
            if i > 0:
                part = part.where(F.col("dist") > F.lit(cuts[i - 1]))
            if i < len(cuts):
                part = part.where(F.col("dist") < F.lit(cuts[i]))
        return _walk_down(part.collect(), above, z)
    finally:
        d.unpersist()


def coverage_test(coords, cl: CenterList, radius: float, boundary: str) -> Column:
    """True when some center lies within ``radius`` (``<=``, or ``<`` if strict)."""
    if boundary not in (INCLUSIVE, STRICT):
        raise ValueError("boundary must be 'inclusive' or 'strict'")
    r = F.lit(float(radius))
    tests = []
    for _, c in cl.items:
        d = F.sqrt(sq_dist_to_literal(coords, c))
        tests.append(d <= r if boundary == INCLUSIVE else d < r)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def uncovered_points(
    points: DataFrame, centers, radius: float, boundary: str = INCLUSIVE
) -> DataFrame:
    """``point_id, weight`` of the points outside every center's ball."""
    if radius is None or radius < 0:
        raise ValueError("radius must be >= 0")
    cl = center_list(centers)
    if is_wide(cl) and boundary in (INCLUSIVE, STRICT):
        nearest = assign_nearest(points.select("point_id", "coords", "weight"), cl)
        outside = F.col("dist") > radius if boundary == INCLUSIVE else F.col("dist") >= radius
        return nearest.where(outside).select("point_id", "weight")
    base, xs = with_coordinates(points.select("point_id", "coords", "weight"), F.col("coords"), cl.dim)
    covered = coverage_test(xs, cl, radius, boundary)
    return base.where(~covered).select("point_id", "weight")


def uncovered_weight(
    points: DataFrame, centers, radius: float, boundary: str = INCLUSIVE
) -> DataFrame:
    """One row: number and total weight of the uncovered points."""
    return uncovered_points(points, centers, radius, boundary).agg(
        F.count(F.lit(1)).cast("long").alias("num_points"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("total_weight"),
    )


def center_ball_weights(points: DataFrame, centers, radius: float) -> DataFrame:
    """``center_idx, num_points, ball_weight``: points within ``radius`` of each
    center (boundary included); a point may count for several centers.

    One global aggregate with two sums per center, so the points are scanned
    once and nothing but partial sums is shuffled. Wide center sets are paired
    in Arrow batches and summed by center.
    """
    if radius is None or radius < 0:
        raise ValueError("radius must be >= 0")
    cl = center_list(centers)
    if is_wide(cl):
        sums = _wide_pairs(points, cl, "weight", float(radius)).groupBy("center_idx").agg(
            F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w")
        )
        return _per_center(points.sparkSession, cl, sums).select(
            "center_idx",
            F.coalesce("n", F.lit(0)).cast("long").alias("num_points"),
            F.coalesce("w", F.lit(0)).cast("long").alias("ball_weight"),
        )
    r = F.lit(float(radius))
    base, xs = with_coordinates(points.select("coords", "weight"), F.col("coords"), cl.dim)
    aggs = []
    for idx, c in cl.items:
        inside = F.sqrt(sq_dist_to_literal(xs, c)) <= r
        aggs.append(F.sum(F.when(inside, F.lit(1)).otherwise(F.lit(0))).alias(f"n{idx}"))
        aggs.append(F.sum(F.when(inside, F.col("weight")).otherwise(F.lit(0))).alias(f"w{idx}"))
    row = base.agg(*aggs)
    entries = [
        F.struct(
            F.lit(idx).cast("int").alias("center_idx"),
            F.coalesce(F.col(f"n{idx}"), F.lit(0)).cast("long").alias("num_points"),
            F.coalesce(F.col(f"w{idx}"), F.lit(0)).cast("long").alias("ball_weight"),
        )
        for idx, _ in cl.items
    ]
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def uniform_dimension(points: DataFrame) -> int:
    """The common coordinate count of ``points``, failing on bad coordinates.

    One aggregate pass over the coordinate column.
    """
    row = points.agg(
        F.min(F.size("coords")).alias("lo"),
        F.max(F.size("coords")).alias("hi"),
        F.sum(F.when(coords_ok(F.col("coords")), 0).otherwise(1)).alias("bad"),
        F.count(F.lit(1)).alias("n"),
    ).collect()[0]
    if row["n"] == 0:
        raise ValueError("the point set is empty")
    if row["bad"]:
        raise ValueError("points must have non-null, finite coordinates")
    if row["lo"] != row["hi"] or row["lo"] < 1:
        raise ValueError("points must all have the same, non-zero dimension")
    return int(row["lo"])


def initial_radius(points: DataFrame, k: int, z: int) -> DataFrame:
    """One row ``radius``: half the smallest distance between two of the first
    ``k+z+1`` points in ``point_id`` order (0 for a single point or a repeat).

    Only the bounded prefix is paired with itself.
    """
    if k is None or k < 1 or z is None or z < 0:
        raise ValueError("need k >= 1 and z >= 0")
    m = k + z + 1
    prefix = points.select("point_id", "coords").orderBy("point_id").limit(m)
    a = prefix.select(F.col("point_id").alias("a_id"), F.col("coords").alias("a_c"))
    b = prefix.select(F.col("point_id").alias("b_id"), F.col("coords").alias("b_c"))
    same = (F.size("a_c") == F.size("b_c")) & coords_ok(F.col("a_c")) & coords_ok(F.col("b_c"))
    d = F.when(same, F.sqrt(sq_dist_expr(F.col("a_c"), F.col("b_c")))).otherwise(
        F.raise_error(F.lit("points must have equal dimensions and finite coordinates"))
    )
    pairs = a.join(b, F.col("a_id") < F.col("b_id")).select(d.alias("d"))
    return pairs.agg((F.coalesce(F.min("d"), F.lit(0.0)) / 2.0).alias("radius"))


def coincident_points(points: DataFrame) -> DataFrame:
    """Groups of two or more points with exactly equal coordinate lists.

    ``-0.0`` and ``0.0`` are made equal by adding ``0.0`` to every entry.
    Grouping on the list is an aggregate with map-side combining, so a list
    shared by a large share of the rows still moves one row per task.
    """
    key = F.transform(F.col("coords"), lambda x: x + F.lit(0.0))
    return (
        points.groupBy(key.alias("_key"))
        .agg(
            F.min("point_id").alias("first_point_id"),
            F.min_by("coords", "point_id").alias("coords"),
            F.count(F.lit(1)).alias("num_points"),
            F.sum("weight").alias("total_weight"),
        )
        .where(F.col("num_points") >= 2)
        .select(
            "first_point_id",
            "coords",
            F.col("num_points").cast("long"),
            F.col("total_weight").cast("long"),
        )
    )


def point_dimension_profile(point_table: DataFrame) -> DataFrame:
    """Per dataset: rows, smallest and largest dimension, total weight and the
    number of points whose coordinates are null, NaN or infinite."""
    size = F.when(F.col("coords").isNotNull(), F.size("coords"))
    bad = ~coords_ok(F.col("coords"))
    return point_table.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("long").alias("num_points"),
        F.min(size).cast("int").alias("min_dim"),
        F.max(size).cast("int").alias("max_dim"),
        F.sum("weight").cast("long").alias("total_weight"),
        F.sum(bad.cast("long")).cast("long").alias("bad_points"),
    )


# Quantile sketches keep ranks within 1/QUANTILE_ACCURACY of the row count,
# ten times tighter than the 0.001 the estimated queries promise.


def approx_distance_quantiles(
    points: DataFrame, centers, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """``p, dist``: estimated quantiles of the nearest-center distances."""
    probs = [float(p) for p in probabilities]
    if not probs or any(not (0.0 < p <= 1.0) for p in probs):
        raise ValueError("probabilities must lie in (0, 1]")
    dists = assign_nearest(points.select("point_id", "coords"), centers).select("dist")
    q = dists.agg(
        F.percentile_approx("dist", F.array(*[F.lit(p) for p in probs]), QUANTILE_ACCURACY).alias("q")
    )
    entries = [
        F.struct(F.lit(p).alias("p"), F.col("q")[i].alias("dist")) for i, p in enumerate(probs)
    ]
    return q.select(F.explode(F.array(*entries)).alias("_e")).select("_e.p", "_e.dist")


def approx_kcenter_objective(points: DataFrame, centers, z: int) -> DataFrame:
    """Estimated ``(z+1)``-th largest nearest-center distance from one quantile
    sketch, for budgets too large for an exact top-``(z+1)``."""
    if z is None or z < 0:
        raise ValueError("z must be >= 0")
    spark = points.sparkSession
    dists = assign_nearest(points.select("point_id", "coords"), centers).select("dist")
    # One distance per point, so the row count needs no distances: the
    # count reads no columns.
    n = points.count()
    if n <= z:
        raise ValueError(f"the objective needs more than z={z} points")
    if 0.001 * n < 1:
        return kth_largest_distance(dists, z)
    p = (n - z) / n
    value = dists.agg(F.percentile_approx("dist", F.lit(p), QUANTILE_ACCURACY).alias("v")).collect()[0]["v"]
    return spark.createDataFrame([(float(value),)], "objective double")
