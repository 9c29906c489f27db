"""Connected components of a graph held in a DataFrame of edges.

Large-star and small-star steps in turn (Kiveris et al., 2014) hang every node
under the smallest node of its component. No adjacency list is ever gathered:
a step is one aggregate and one join, and a node with very many edges is split
over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kcentric.session import cut_lineage


def _hang(pairs: DataFrame) -> DataFrame:
    """For each ``u`` with neighbours ``v``: ``u, v`` and the least of all of them."""
    least = cut_lineage(pairs.groupBy("u").agg(F.min("v").alias("m")))
    return pairs.join(least.withColumn("m", F.least("u", "m")), "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another one.

    ``edges`` has two long columns ``a, b``; order, repeats and loops do not
    matter. The component is its smallest node. No edges, no rows.
    """
    edges = cut_lineage(
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = cut_lineage(large.where("u <> v").distinct())
        small = _hang(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            small.select("u", F.col("m").alias("v"))
        )
        edges = cut_lineage(small.where("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
