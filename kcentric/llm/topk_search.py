"""Exact top-k search by inner product over a pivot-distance index.

The highest inner products are nearest neighbours once every vector gets one
more component that brings all to the same norm. The index keys each vector by
its nearest pivot and its distance to it: a cell is a ring around a pivot.
Cells are packed into blocks of bounded size, and large ones are split over
several, so any number of equal vectors is spread over tasks.

A search runs in two passes of joins. First each query looks into the cells
around its own place in the index, which gives a lower bound for its k-th
score. Then it visits every other block with a cell that the triangle inequality cannot
rule out under that bound. Scores are integers, computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kcentric.session import cut_lineage
from kcentric.sources.tables import read_table

PIVOTS = 32
PIVOT_SAMPLE = 4096  # vectors the pivots are chosen from
RINGS = 8  # rings around each pivot
BLOCK_ROWS = 8192  # vectors, or queries, that meet in one task
QUERIES_AT_ONCE = 256  # queries of a task that are scored together
SCALE = 256


def whole_components(vectors: DataFrame, id_col: str, vector_col: str, keep_empty: bool = False) -> DataFrame:
    """``vec_id, v``: components as integers, floor(256 x); unusable vectors left out.

    A vector is unusable when it is null or holds a null or non-finite component, and
    when it is empty, unless ``keep_empty``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    wide = F.col(vector_col).cast("array<double>")
    usable = F.forall(wide, finite) & (F.lit(keep_empty) | (F.size(wide) > 0))
    # From 2^52 on, floats are whole, and floor would cut them off at the largest long.
    floor = lambda x: F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)
    whole = F.transform(wide, lambda x: floor(x * SCALE))
    return vectors.where(usable).select(F.col(id_col).alias("vec_id"), whole.alias("v"))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in enumerate(vectors):
        out[row, : len(v)] = v
    return out


@dataclass
class Pivots:
    """Where cells lie: pivots, the edges of the rings around each, and the common norm."""

    points: np.ndarray
    edges: np.ndarray  # pivots x (RINGS - 1) distances
    top: float  # largest squared norm of all vectors

    def distances(self, v: np.ndarray, query: bool = False) -> np.ndarray:
        """Distances to the pivots after one more component is added, which brings
        vectors and pivots to the common norm and is 0 for queries."""
        lift = lambda x: np.sqrt(np.maximum(0.0, self.top - (x * x).sum(axis=1)))
        squares = ((v * v).sum(axis=1)[:, None] + (self.points**2).sum(axis=1)) - 2 * v @ self.points.T
        added = 0.0 if query else lift(v)[:, None]
        return np.sqrt(np.maximum(0.0, squares + (added - lift(self.points)) ** 2))

    def place(self, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell and distance to the pivot of each vector."""
        away = self.distances(v)
        pivot = away.argmin(axis=1)
        distance = away[np.arange(len(v)), pivot]
        ring = (self.edges[pivot] < distance[:, None]).sum(axis=1)
        return pivot * RINGS + ring, distance


def choose_pivots(vectors: DataFrame, width: int, top: float) -> Pivots:
    """Pivots far from each other, and even rings, fitted on a bounded sample by hashed id."""
    order = F.xxhash64(F.lit(1), F.col("vec_id"))
    rows = vectors.orderBy(order, "vec_id").select("v").limit(PIVOT_SAMPLE).collect()
    sample = as_matrix(pd.Series([r.v for r in rows]), width)
    chosen = [0]
    nearest = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(PIVOTS, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    pivots = Pivots(sample[chosen], np.zeros((len(chosen), RINGS - 1)), top)
    away = pivots.distances(sample)
    steps = np.arange(1, RINGS) / RINGS
    for p in range(len(chosen)):
        own = away[away.argmin(axis=1) == p, p]
        pivots.edges[p] = np.quantile(own, steps) if len(own) else 0.0
    return pivots


def build_index(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """``vec_id, v, cell, distance`` for every vector."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)  # PIVOTS rows

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = shared.value.points.shape[1]
        for frame in frames:
            if len(frame):
                cell, distance = shared.value.place(as_matrix(frame["v"], width))
                yield frame.assign(cell=cell, distance=distance)

    return vectors.mapInPandas(place, "vec_id long, v array<double>, cell long, distance double")


def number_blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For cells of these sizes, the first block of each and how many it takes.

    Small neighbouring cells share a block; a cell above ``BLOCK_ROWS`` has several of its own.
    """
    first, parts = np.zeros(len(sizes), np.int64), -(-sizes // BLOCK_ROWS)
    block, held = -1, BLOCK_ROWS
    for cell, size in enumerate(sizes):
        if held + size > BLOCK_ROWS:
            block, held = block + 1, 0
        first[cell] = block
        block, held = block + parts[cell] - 1, held + size
    return first, parts


def _visits(queries: DataFrame, pivots: Pivots, cells: pd.DataFrame, k: int, first: bool) -> DataFrame:
    """``query_id, q, blocks``: the blocks that each query visits.

    Cells are taken by the least distance that any of their vectors can have. The
    first pass stops once they hold more than k vectors. The second takes all blocks
    within the distance that the k-th score so far stands for, but those ``seen``.
    """
    shared = queries.sparkSession.sparkContext.broadcast((pivots, cells))  # PIVOTS * RINGS rows

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots, cells = shared.value
        pivot, size, begin, parts = (cells[c].to_numpy() for c in ("pivot", "n", "block", "parts"))
        width = pivots.points.shape[1]
        slack = 1e-3 + 8 * np.sqrt((width + 8) * 2.0**-52 * pivots.top)  # rounding
        for frame in frames:
            if not len(frame):
                continue
            q = as_matrix(frame["q"], width)
            away = pivots.distances(q, query=True)[:, pivot]
            least = np.maximum(0.0, np.maximum(away - cells["high"].to_numpy(), cells["low"].to_numpy() - away))
            if first:
                order = np.argsort(least, axis=1, kind="stable")
                before = np.cumsum(size[order], axis=1) - size[order]
                go = np.zeros(least.shape, bool)
                np.put_along_axis(go, order, before <= k, axis=1)  # enough even if the query itself is among them
            else:
                reach = (q * q).sum(axis=1) + pivots.top - 2 * frame["bound"].to_numpy()
                go = least <= np.sqrt(np.maximum(0.0, reach))[:, None] * (1 + 1e-9) + slack
            row, cell = np.nonzero(go)
            enters = np.zeros((len(q), int((begin + parts).max())), bool)
            for part in range(parts.max()):
                more = parts[cell] > part
                enters[row[more], begin[cell[more]] + part] = True
            if not first:
                for row, seen in enumerate(frame["seen"]):
                    enters[row, seen] = False
            yield pd.DataFrame({"query_id": frame["query_id"], "q": frame["q"], "blocks": [np.flatnonzero(e) for e in enters]})

    return queries.mapInPandas(visit, "query_id long, q array<double>, blocks array<long>")


def best_scores(q: np.ndarray, query_ids: np.ndarray, v: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """``query_id, vec_id, score``: the k highest inner products of each row of ``q`` with
    the rows of ``v``, which are in order of ``ids``."""
    scores = q @ v.T
    scores[query_ids[:, None] == ids] = -np.inf
    lowest = np.partition(scores, -k, axis=1)[:, -k] if k < len(v) else np.full(len(q), -np.inf)
    most = np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max()
    exact = most.max() < 2.0**52
    if not exact:  # too large for floats to tell all scores apart
        lowest = lowest - 4 * (q.shape[1] + 2) * 2.0**-52 * most
    row, at = np.nonzero((scores >= lowest[:, None]) & (scores > -np.inf))
    score = scores[row, at].astype("int64") if exact else np.array(
        [sum(int(x) * int(y) for x, y in zip(q[i], v[j])) for i, j in zip(row, at)], dtype="int64"
    )
    order = np.lexsort((at, ~score, row))  # ~ turns the order around
    row, at, score = row[order], at[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    best = place < k
    return pd.DataFrame({"query_id": query_ids[row[best]], "vec_id": ids[at[best]], "score": score[best]})


def _scores(visits: DataFrame, index: DataFrame, parts: int, k: int) -> DataFrame:
    """The k best vectors of each visited block for each query: ``query_id, vec_id, score``."""

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("vec_id", kind="stable")
            width = max(vectors["v"].map(len).max(), queries["q"].map(len).max())
            ids, v = vectors["vec_id"].to_numpy(), as_matrix(vectors["v"], width)
            for start in range(0, len(queries), QUERIES_AT_ONCE):
                some = queries.iloc[start : start + QUERIES_AT_ONCE]
                out.append(best_scores(as_matrix(some["q"], width), some["query_id"].to_numpy(), v, ids, k))
        return pd.concat(out)

    keys = ["block", "part"]
    part = F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part")
    visits = visits.select("query_id", "q", F.explode("blocks").alias("block"), part)
    index = index.select("vec_id", "v", "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    pairs = visits.groupBy(*keys).cogroup(index.groupBy(*keys))
    return pairs.applyInPandas(compare, "query_id long, vec_id long, score long")


def top_k_inner_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Columns: ``query_id, rank, vec_id, score``; scores are inner products of the
    components floor(256 x), ties go to the smaller id. ``is_query`` marks the
    rows of ``vectors`` that are queries. Null vectors and those with null or
    non-finite components take no part; shorter vectors, empty ones too, count as
    ending in zeros. Scores beyond 64 bits fail. Rows that repeat an id are candidates of their own for other
    queries; a query is asked once per id, and never finds its own id. No usable
    vector, or no query, gives an empty result.
    """
    queries = whole_components(vectors.where(is_query), id_col, vector_col, keep_empty=True).dropDuplicates(["vec_id"])
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    vectors = whole_components(vectors, id_col, vector_col, keep_empty=True)
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    width, top = vectors.agg(F.max(F.size("v")), F.max(norm)).first()
    if width is None:
        return queries.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)
    if not math.isfinite(top):
        raise ValueError("components are too large: a squared norm is no finite number")
    pivots = choose_pivots(vectors, max(1, width), top)
    index = cut_lineage(build_index(vectors, pivots))
    cells = index.groupBy("cell").agg(F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"))
    cells = cells.toPandas().sort_values("cell", ignore_index=True)  # PIVOTS * RINGS rows
    cells["pivot"] = cells["cell"] // RINGS
    cells["block"], cells["parts"] = number_blocks(cells["n"].to_numpy())
    place = lambda name: F.create_map(*[F.lit(int(x)) for row in cells[["cell", name]].to_numpy() for x in row])[F.col("cell")]
    block = place("block") + F.pmod(F.xxhash64("vec_id"), place("parts"))
    index = index.select("vec_id", "v", block.cast("long").alias("block"))

    parts = max(1, -(-queries.count() // BLOCK_ROWS))
    visits = cut_lineage(_visits(queries, pivots, cells, k, first=True))
    near = cut_lineage(_scores(visits, index, parts, k))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    kth = near.select("query_id", "score", F.row_number().over(place).alias("rank")).where(F.col("rank") == k)
    lowest = F.lit(-1e300)  # fewer than k found: every cell may hold more
    bounded = visits.join(kth, "query_id", "left").select(
        "query_id", "q", F.col("blocks").alias("seen"), F.coalesce(F.col("score").cast("double"), lowest).alias("bound")
    )
    far = _scores(_visits(bounded, pivots, cells, k, first=False), index, parts, k)
    ranked = near.unionByName(far).withColumn("rank", F.row_number().over(place))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k_inner_product_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all ``embeddings`` for each vector whose id is divisible by 50."""
    return top_k_inner_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


TOP_K_INNER_PRODUCT_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v::DOUBLE[], c.v::DOUBLE[])::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank
    FROM scored
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 5
"""
