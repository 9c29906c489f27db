"""Hard negatives for anchors: rows of another label that score nearly as high as a positive.

Scores are inner products. Vectors lie in buckets of similar length, and large
buckets are split into blocks of bounded size. In a block, the components of the
vectors brought to length 1 stand in one sorted list per coordinate. A score that a
row must reach becomes an angle that it may lie away from the anchor, and the angle
becomes a range of values for each coordinate. The rows in the ranges of the
anchor's largest coordinates (its focus) are intersected, and only these are scored.

A first pass finds the positives of each anchor. A second pass finds the negatives:
the weakest positive gives the score that a negative must reach. Each pass brings
anchors and blocks together in one join; blocks that are too short for an anchor are
left out. Scores are integers, computed exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kcentric.llm.topk_search import as_matrix, whole_components
from kcentric.session import cut_lineage

BLOCK_ROWS = 4096  # vectors that meet in one task
ANCHORS_AT_ONCE = 4096  # anchors that meet them
BUCKETS_PER_DOUBLING = 4  # of the length
FOCUS = 4  # coordinates whose ranges are intersected
FIRST_LOOK = 128  # rows scored at once to find out what a positive must reach
EXACT = 2.0**53  # up to which floating-point numbers hold every integer
ROUNDING = 1e-9


class Block:
    """Vectors of similar length with their sorted coordinate lists."""

    def __init__(self, rows: pd.DataFrame) -> None:
        rows = rows.sort_values("vec_id", kind="stable")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = as_matrix(rows["v"], rows["v"].map(len).max())
        lengths = np.linalg.norm(self.vectors, axis=1)
        self.shortest, self.longest = lengths.min(), lengths.max()
        self.units = self.vectors / np.where(lengths > 0, lengths, 1.0)[:, None]
        self.order = np.argsort(self.units, axis=0, kind="stable")
        self.lists = np.take_along_axis(self.units, self.order, axis=0).T.copy()

    def feasible(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Rows that may score ``least`` or more, and few others, in order."""
        everything = np.arange(len(self.ids))
        length = np.linalg.norm(anchor)
        reach = length * (self.longest if least > 0 else self.shortest)
        if reach == 0:
            return everything if least <= 0 else everything[:0]
        cosine = least / reach - ROUNDING
        if cosine <= -1:
            return everything
        if cosine > 1:
            return everything[:0]
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        own, away = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(cosine)
        low = np.cos(np.minimum(np.pi, own + away)) - ROUNDING
        high = np.cos(np.maximum(0, own - away)) + ROUNDING
        starts = [np.searchsorted(self.lists[f], x) for f, x in zip(focus, low)]
        stops = [np.searchsorted(self.lists[f], x, side="right") for f, x in zip(focus, high)]
        narrowest = int(np.argmin(np.subtract(stops, starts)))
        rows = self.order[starts[narrowest] : stops[narrowest], focus[narrowest]]
        values = self.units[np.ix_(rows, focus)]
        return np.sort(rows[((values >= low) & (values <= high)).all(axis=1)])

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact inner products with ``rows``."""
        if np.linalg.norm(anchor) * self.longest < EXACT:
            return (self.vectors[rows] @ anchor).astype(np.int64)
        return self.vectors[rows].astype(np.int64) @ anchor.astype(np.int64)

    def positives(self, anchor_id: int, anchor: np.ndarray, label: object, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best other rows of the same label, and their scores."""
        same = (self.labels == label) & (self.ids != anchor_id)
        first = np.flatnonzero(same)[: max(count, FIRST_LOOK)]
        if len(first) < count:
            rows = first
        else:
            least = np.partition(self.scores(anchor, first), -count)[-count]
            rows = self.feasible(anchor, float(least))
            rows = rows[same[rows]]
        scores = self.scores(anchor, rows)
        best = np.argsort(-scores, kind="stable")[:count]  # ties in order of vec_id
        return self.ids[rows[best]], scores[best]


def _meet(anchors: DataFrame, index: DataFrame, lengths: list, compare, schema: str) -> DataFrame:
    """``compare(anchors, block)`` for every block that has vectors long enough.

    ``least`` is the score that an anchor asks for, or null.
    """
    parts = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    length = F.sqrt(F.aggregate("q", F.lit(0.0), lambda total, x: total + x * x))
    buckets = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in row.items()]) for row in lengths])
    anchors = anchors.withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(parts)))
    visits = anchors.select("*", length.alias("length"), F.explode(buckets).alias("to"))
    enough = F.col("length") * F.col("to.longest") * (1 + ROUNDING) >= F.col("least")
    visits = visits.where(F.col("least").isNull() | (F.col("least") <= 0) | enough)
    block = F.explode(F.sequence(F.lit(0), F.col("to.blocks").cast("int") - 1)).alias("block")
    visits = visits.select(*anchors.columns, F.col("to.bucket").alias("bucket"), block)
    copies = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    keys = [F.col(name).cast("long").alias(name) for name in ("bucket", "block", "part")]

    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = compare(anchors, Block(rows)) if len(anchors) and len(rows) else []
        return pd.DataFrame(found, columns=[field.split()[0] for field in schema.split(", ")])

    return visits.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInPandas(run, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the
    best ``negatives`` rows of other labels that score ``lowest`` to ``highest`` percent
    of the positive.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Scores are inner products of the components floor(256 x) and must
    fit 64 bits; ties go to the smaller id. ``is_anchor`` marks the rows of ``vectors``
    that are anchors. Rows without an id or a label, null and empty vectors and those
    with null or non-finite components take no part; shorter vectors count as ending in
    zeros. Rows that repeat an id are positives and negatives of their own; as an anchor
    an id is asked once, with its least label and vector. A row is never compared with
    its own id. Positives that score below 0 have no negatives. No usable vector, or no
    anchor, gives an empty result.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    row = F.struct(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), is_anchor.alias("is_anchor"))
    rows = whole_components(usable.select(row.alias("row"), F.col(vector_col).alias("vector")), "row", "vector")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    bucket = F.when(F.col("length") > 0, F.floor(F.log2("length") * BUCKETS_PER_DOUBLING)).otherwise(-10_000)
    rows = rows.select("vec_id.*", "v", length.alias("length")).withColumn("bucket", bucket)
    # Stored once, so the numbers that deal rows into blocks stay as they are.
    rows = cut_lineage(rows.withColumn("number", F.monotonically_increasing_id()))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.max("length").alias("longest"))
    lengths = [  # some thousand rows at most, as lengths are floating-point numbers
        {"bucket": r.bucket, "blocks": -(-r.n // BLOCK_ROWS), "longest": r.longest} for r in sizes.collect()
    ] or [{"bucket": 0, "blocks": 1, "longest": 0.0}]
    blocks = F.create_map(*[F.lit(x) for r in lengths for x in (r["bucket"], r["blocks"])])
    index = rows.select("vec_id", "label", "v", "bucket", F.pmod(F.hash("number"), blocks[F.col("bucket")]).alias("block"))

    anchors = rows.where("is_anchor").groupBy(F.col("vec_id").alias("anchor_id"))
    anchors = anchors.agg(F.min(F.struct("label", "v")).alias("own")).select("anchor_id", "own.label", F.col("own.v").alias("q"))

    def find_positives(anchors: pd.DataFrame, block: Block) -> list[tuple]:
        found = []
        for anchor_id, label, q in zip(anchors["anchor_id"], anchors["label"], _fitted(anchors["q"], block)):
            found += [(anchor_id, i, s) for i, s in zip(*block.positives(anchor_id, q, label, positives))]
        return found

    near = _meet(anchors.withColumn("least", F.lit(None).cast("double")), index, lengths, find_positives,
                 "anchor_id long, vec_id long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    near = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct("place", "vec_id", "score")).alias("near"))
    least = (F.array_min("near.score") * (lowest / 100)).alias("least")
    asked = anchors.join(near, "anchor_id").select(
        *anchors.columns, "near.place", F.col("near.vec_id").alias("positive_id"), "near.score", least
    )
    asked = cut_lineage(asked)

    def find_negatives(anchors: pd.DataFrame, block: Block) -> list[tuple]:
        found = []
        for q, row in zip(_fitted(anchors["q"], block), anchors.itertuples()):
            rows = block.feasible(q, row.least)
            rows = rows[(block.labels[rows] != row.label) & (block.ids[rows] != row.anchor_id)]
            scores = block.scores(q, rows)
            order = np.argsort(-scores, kind="stable")  # ties in order of vec_id
            rows, scores = rows[order], scores[order]
            for place, positive, score in zip(row.place, row.positive_id, row.score):
                low, high = -(-lowest * int(score) // 100), highest * int(score) // 100
                fits = np.flatnonzero((scores >= low) & (scores <= high))
                for i in fits[:negatives]:
                    found.append((row.anchor_id, place, positive, score, block.ids[rows[i]], scores[i]))
        return found

    far = _meet(asked, index, lengths, find_negatives,
                "anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = far.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _fitted(anchors: pd.Series, block: Block) -> np.ndarray:
    """Anchors as rows, as wide as the vectors of ``block``."""
    width = block.vectors.shape[1]
    return as_matrix(anchors.map(lambda q: q[:width]), width)
