"""Weight within a radius of every point, found with trees of boxes.

A tree splits the points at medians of their widest coordinate, whichever of all
coordinates that is. Every node knows the box around its points and their summed
weight. A ball that holds a whole box adds its weight at once and looks no further; a
ball that misses the box leaves it out; only where the ball's surface cuts a box are
its two halves looked at.

The top of the tree is small: its leaves, the tiles, are cut by a bounded sample and
then measured on all points. Tasks walk it with the points as centers of balls, and a
ball goes on only to the tiles that its surface cuts. There it meets the points of the
tile, over which the task grows the rest of the tree. Tiles that many balls cut are
handed out in several copies, each for a part of these balls. Points are never
broadcast, and equal coordinates count as one point with their summed weight.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcentric.session import cut_lineage

# Workers may lack this package; the functions below travel with their tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_ROWS = 65_536  # points that the tiles are cut by
MOST_TILES = 8_192
TILE_ROWS = 4_096  # points of a tile, until there are that many tiles
LEAF_ROWS = 512  # points that are compared with balls in one matrix product
BOX_LEAF_ROWS = 32  # points that are compared with boxes one by one
BALLS_AT_ONCE = 50_000  # balls that meet the points of a tile in one task
MOST_PAIRS = 1 << 17  # distances held at once; they fit a core's cache


class BoxTree:
    """Boxes around the rows of ``x``, halved until ``leaf_rows`` or fewer are left."""

    def __init__(self, x: np.ndarray, leaf_rows: int) -> None:
        self.nodes: list[tuple] = []  # (left, right, axis, cut), or (leaf,)
        self.leaves: list[np.ndarray] = []
        self._grow(x, np.arange(len(x)), leaf_rows)

    def _grow(self, x: np.ndarray, rows: np.ndarray, leaf_rows: int) -> int:
        number = len(self.nodes)
        self.nodes.append(())
        own = x[rows]
        axis = int(np.argmax(np.ptp(own, axis=0))) if len(rows) else 0
        values = own[:, axis]
        if len(rows) <= leaf_rows or values.min() == values.max():
            self.nodes[number] = (len(self.leaves),)
            self.leaves.append(rows)
            return number
        cut = np.partition(values, len(values) // 2)[len(values) // 2]
        if cut == values.max():
            cut = values[values < cut].max()
        low = values <= cut
        left = self._grow(x, rows[low], leaf_rows)
        self.nodes[number] = (left, self._grow(x, rows[~low], leaf_rows), axis, float(cut))
        return number

    def measure(self, low: np.ndarray, high: np.ndarray, weight: np.ndarray) -> None:
        """Set the boxes and weights of all nodes from those of the leaves."""
        size = (len(self.nodes), low.shape[1])
        self.low, self.high, self.weight = np.empty(size), np.empty(size), np.zeros(size[0], np.int64)
        for number in reversed(range(len(self.nodes))):  # halves follow their whole
            node = self.nodes[number]
            if len(node) == 1:
                self.low[number], self.high[number], self.weight[number] = low[node[0]], high[node[0]], weight[node[0]]
            else:
                left, right = node[:2]
                self.low[number] = np.minimum(self.low[left], self.low[right])
                self.high[number] = np.maximum(self.high[left], self.high[right])
                self.weight[number] = self.weight[left] + self.weight[right]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf in which each row of ``x`` falls."""
        found = np.zeros(len(x), np.int32)
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            number, rows = waiting.pop()
            node = self.nodes[number]
            if len(node) == 1:
                found[rows] = node[0]
            elif len(rows):
                low = x[rows, node[2]] <= node[3]
                waiting += [(node[0], rows[low]), (node[1], rows[~low])]
        return found

    def walk(
        self, low: np.ndarray, radius: float, held: np.ndarray, high: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Add the weights of boxes inside each ball to ``held``, and give the leaves
        that surfaces of balls cut, with the rows of these balls.

        A ball holds what is within ``radius`` of its center: the point ``low``, or the
        whole box from ``low`` to ``high``. Bounds add squares in
        the order in which distances do, so rounding cannot set a box and its points apart.
        """
        high = low if high is None else high
        waiting = [(0, np.arange(len(low)))]
        while waiting:
            number, rows = waiting.pop()
            near, far = np.zeros(len(rows)), np.zeros(len(rows))
            for axis in range(low.shape[1]):
                own_low, own_high = self.low[number, axis], self.high[number, axis]
                most = np.maximum(np.maximum(low[rows, axis] - own_low, own_high - high[rows, axis]), 0.0)
                far += most * most
                gap = np.maximum(np.maximum(own_low - high[rows, axis], low[rows, axis] - own_high), 0.0)
                near += gap * gap
            whole = np.sqrt(far) <= radius
            held[rows[whole]] += self.weight[number]
            rows = rows[~whole & (np.sqrt(near) <= radius)]
            if len(rows):
                node = self.nodes[number]
                if len(node) == 1:
                    yield node[0], rows
                else:
                    waiting += [(node[0], rows), (node[1], rows)]


def _weight_near(x: np.ndarray, weight: np.ndarray, centers: np.ndarray, radius: float) -> np.ndarray:
    """Summed ``weight`` of the rows of ``x`` within ``radius`` of each center.

    One product of single-precision matrices tells nearly all distances from the
    radius. The few that are too close to it are measured coordinate by coordinate.
    """
    dim, middle = x.shape[1], x.mean(axis=0)
    own, balls = x - middle, centers - middle
    with np.errstate(over="ignore", invalid="ignore"):
        square, away = (own * own).sum(axis=1), (balls * balls).sum(axis=1)
        # |c - x| <= r where 2 c x - |x|^2 >= |c|^2 - r^2
        least = away - radius * radius
        shift = np.abs(middle).max() * 2.0**-50 * (np.sqrt(square.max()) + np.sqrt(away) + radius)
        slack = (dim + 8) * (2.0**-22 * (square.max() + away + radius * radius) + shift) + 1e-30
        surely, maybe = ((least + side * slack).astype(np.float32)[:, None] for side in (1, -1))
        surely[~np.isfinite(surely + maybe)] = maybe[~np.isfinite(surely + maybe)] = np.nan  # too large: all are measured
        left = np.column_stack([balls, np.ones(len(balls))]).astype(np.float32)
        product = left @ np.vstack([2 * own.T, -square]).astype(np.float32)
        inside, outside = product >= surely, product < maybe
    if np.count_nonzero(inside) + np.count_nonzero(outside) < inside.size:
        ball, row = np.divmod(np.flatnonzero(~(inside | outside)), len(x))
        exact = np.zeros(len(ball))
        for axis in range(dim):
            apart = centers[ball, axis] - x[row, axis]
            exact += apart * apart
        inside[ball, row] = np.sqrt(exact) <= radius
    if weight.sum() < 1 << 24:  # whole numbers that single precision holds
        return (inside.astype(np.float32) @ weight.astype(np.float32)).astype(np.int64)
    return inside @ weight


def _weight_near_boxes(x: np.ndarray, weight: np.ndarray, low: np.ndarray, high: np.ndarray, radius: float) -> np.ndarray:
    """Summed ``weight`` of the rows of ``x`` within ``radius`` of each box."""
    square = np.zeros((len(low), len(x)))
    for axis in range(x.shape[1]):
        apart = low[:, axis][:, None] - x[:, axis]
        np.maximum(apart, x[:, axis] - high[:, axis][:, None], out=apart)
        np.maximum(apart, 0.0, out=apart)
        apart *= apart
        square += apart
    return (np.sqrt(square, out=square) <= radius) @ weight


def weights_in_balls(
    x: np.ndarray, weight: np.ndarray, centers: np.ndarray, radius: float, until: np.ndarray | None = None
) -> np.ndarray:
    """Summed ``weight`` of the rows of ``x`` within ``radius`` of each center, or of
    each box from ``centers`` to ``until``."""
    tree = BoxTree(x, LEAF_ROWS if until is None else BOX_LEAF_ROWS)
    low = np.array([x[rows].min(axis=0) for rows in tree.leaves])
    high = np.array([x[rows].max(axis=0) for rows in tree.leaves])
    tree.measure(low, high, np.array([weight[rows].sum() for rows in tree.leaves]))
    held = np.zeros(len(centers), np.int64)
    for leaf, balls in tree.walk(centers, radius, held, until):
        rows = tree.leaves[leaf]
        own, weights = x[rows], weight[rows]
        for start in range(0, len(balls), step := max(1, MOST_PAIRS // len(rows))):
            some = balls[start : start + step]
            if until is None:
                held[some] += _weight_near(own, weights, centers[some], radius)
            else:
                held[some] += _weight_near_boxes(own, weights, centers[some], until[some], radius)
    return held


def _matrix(coords: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    coords = coords.combine_chunks() if isinstance(coords, pa.ChunkedArray) else coords
    return coords.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def cut_tiles(points: DataFrame, dim: int, tile_rows: int = TILE_ROWS) -> BoxTree:
    """A tree whose leaves are tiles for ``points``, cut by a bounded sample."""
    n = points.count()
    sample = points.select("coords").sample(min(1.0, SAMPLE_ROWS / max(1, n))).collect()
    tiles = min(MOST_TILES, -(-n // tile_rows))
    return BoxTree(np.array([r["coords"] for r in sample]).reshape(-1, dim), -(-len(sample) // max(1, tiles)))


def ball_weights_by_tree(points: DataFrame, radius: float, dim: int) -> DataFrame:
    """``point_id, ball_weight`` of every point of ``point_id, coords, weight`` whose
    ball holds any weight; ``radius`` is above 0 and the boundary is included."""
    spark = points.sparkSession
    top = cut_tiles(points, dim)
    cut = spark.sparkContext.broadcast(top)  # SAMPLE_ROWS rows at most

    def place(batches):
        for batch in batches:
            tile = cut.value.leaf_of(_matrix(batch["coords"], dim))
            yield pa.RecordBatch.from_arrays([pa.array(tile), *batch.columns], ["tile", "coords", "weight"])

    merged = points.groupBy("coords").agg(F.sum("weight").cast("long").alias("weight"))
    placed = cut_lineage(merged.mapInArrow(place, "tile int, coords array<double>, weight long"))
    axes = range(dim)
    boxes = placed.groupBy("tile").agg(
        F.sum("weight").alias("weight"),
        F.array(*[F.min(F.col("coords")[i]) for i in axes]).alias("low"),
        F.array(*[F.max(F.col("coords")[i]) for i in axes]).alias("high"),
    ).collect()  # MOST_TILES rows, or little more
    low, high = np.full((len(top.leaves), dim), np.inf), np.full((len(top.leaves), dim), -np.inf)
    weight = np.zeros(len(top.leaves), np.int64)
    for box in boxes:
        low[box["tile"]], high[box["tile"]], weight[box["tile"]] = box["low"], box["high"], box["weight"]
    top.measure(low, high, weight)
    top.leaves = []
    shared = spark.sparkContext.broadcast(top)

    def visit(batches):
        names = ["point_id", "tile", "ball_weight", "coords"]
        for batch in batches:
            centers, held = _matrix(batch["coords"], dim), np.zeros(batch.num_rows, np.int64)
            for tile, balls in shared.value.walk(centers, radius, held):
                some = batch.take(pa.array(balls))
                columns = [pa.array(np.full(len(balls), tile, np.int32)), pa.array(np.zeros(len(balls), np.int64))]
                yield pa.RecordBatch.from_arrays([some["point_id"], *columns, some["coords"]], names)
            whole = batch.filter(pa.array(held > 0))
            nothing = [pa.nulls(len(whole), pa.int32()), pa.array(held[held > 0]), pa.nulls(len(whole), batch["coords"].type)]
            yield pa.RecordBatch.from_arrays([whole["point_id"], *nothing], names)

    visits = points.select("point_id", "coords").mapInArrow(
        visit, "point_id long, tile int, ball_weight long, coords array<double>"
    )
    visits = cut_lineage(visits)
    counts = visits.where("tile IS NOT NULL").groupBy("tile").agg(F.count(F.lit(1)).alias("n")).collect()  # one row a tile
    parts = spark.createDataFrame([(r["tile"], -(-r["n"] // BALLS_AT_ONCE)) for r in counts], "tile int, parts int")
    part = F.pmod(F.hash("point_id"), F.col("parts")).alias("part")
    balls = visits.join(F.broadcast(parts), "tile").select("tile", part, "point_id", "ball_weight", "coords")
    part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    copies = placed.join(F.broadcast(parts), "tile").select("tile", part, "coords", "weight")

    def meet(balls: pa.Table, own: pa.Table) -> pa.Table:
        if not (len(balls) and len(own)):
            return balls.select(["point_id", "ball_weight"]).slice(0, 0)
        x, weight = _matrix(own["coords"], dim), own["weight"].to_numpy()
        held = weights_in_balls(x, weight, _matrix(balls["coords"], dim), radius)
        return pa.table({"point_id": balls["point_id"], "ball_weight": held})

    cut_through = balls.groupBy("tile", "part").cogroup(copies.groupBy("tile", "part")).applyInArrow(
        meet, "point_id long, ball_weight long"
    )
    found = visits.where("tile IS NULL").select("point_id", "ball_weight").unionByName(cut_through)
    return found.groupBy("point_id").agg(F.sum("ball_weight").cast("long").alias("ball_weight"))
