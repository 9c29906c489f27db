"""Products that the same customers bought.

Counting shared customers means pairing the products of every customer, and a
customer with many products has a great many pairs. So products are dealt into
lists of a few thousand, and each two lists have one table of counts in one task.
A customer's products reach it as two short arrays, which are counted together
there. Pairs themselves never move, only their counts do, and of these only the
highest where no more are asked for.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kcentric.operators.popularity import popularity_order, product_customer_pairs
from kcentric.session import cut_lineage

# Workers may lack this package; the functions below travel with their tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Products in one list, about; a task counts in a table of its square.
LIST_PRODUCTS = 4096


def _listed_products(pairs: DataFrame, list_products: int) -> tuple[DataFrame, int]:
    """``product_id, customers, list, place`` of each product, its place being that in
    the order of its list, and the number of lists."""
    products = cut_lineage(pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers")))
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    # Few products are spread over enough lists to keep all cores busy.
    lists = max(math.isqrt(2 * cores) + 1, -(-products.count() // list_products))
    listed = products.withColumn("list", F.pmod(F.xxhash64("product_id"), F.lit(lists)).cast("int"))
    place = F.row_number().over(Window.partitionBy("list").orderBy("product_id")) - 1
    return cut_lineage(listed.withColumn("place", place)), lists


def _count_together(most: int | None):
    """How many rows hold each two places, one of ``before`` and one of ``after``; with
    ``most``, only the highest counts of each place before."""

    def run(batches):
        tables: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("list", "other_list", "size", "other_size")))
            sides = []
            for name in ("before", "after"):
                column = batch[name]
                ends = column.offsets.to_numpy()
                sides.append((column.values.to_numpy(), ends[:-1].tolist(), ends[1:].tolist()))
            (x, x_from, x_to), (y, y_from, y_to) = sides
            for i, (one, other, rows, columns) in enumerate(keys):
                if (one, other) not in tables:
                    tables[one, other] = np.zeros((rows, columns), np.int32)
                tables[one, other][x[x_from[i] : x_to[i], None], y[y_from[i] : y_to[i]]] += 1
        for (one, other), table in tables.items():
            if one == other:
                np.fill_diagonal(table, 0)
            for place, counts in enumerate(table):
                found = np.flatnonzero(counts)
                if most is not None and len(found) > most:
                    found = found[np.argsort(-counts[found], kind="stable")[:most]]
                same = lambda value: pa.array(np.full(len(found), value, np.int32))
                columns = [same(one), same(place), same(other), pa.array(found.astype(np.int32)), pa.array(counts[found].astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["list", "place", "other_list", "other_place", "shared_customers"])

    return run


def _shared_both_ways(pairs: DataFrame, products: DataFrame, lists: int, most: int | None = None) -> DataFrame:
    """``product_id, other_product_id, shared_customers`` for every two products that some
    customer bought both, in both orders. With ``most``, products that cannot be among
    the ``most`` others with the highest counts, ties by number, may be left out."""
    sizes = Window.partitionBy("list")
    placed = products.select("product_id", "list", "place", F.count(F.lit(1)).over(sizes).cast("int").alias("size"))
    bought = pairs.join(placed, "product_id").groupBy("customer_id", "list", "size")
    bought = cut_lineage(bought.agg(F.collect_list("place").alias("before")))
    other = bought.select("customer_id", F.col("list").alias("other_list"), F.col("size").alias("other_size"), F.col("before").alias("after"))
    meet = bought.join(other, "customer_id").drop("customer_id")
    # One table a task, or several small ones.
    longest = products.groupBy("list").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    tasks = min(lists**2, max(4 * cores, -(-((lists * longest) ** 2) // LIST_PRODUCTS**2)))
    task = F.pmod(F.col("list") * lists + F.col("other_list"), F.lit(tasks))
    counted = meet.repartitionById(tasks, task).mapInArrow(
        _count_together(most), "list int, place int, other_list int, other_place int, shared_customers long"
    )
    names = products.select("product_id", "list", "place")
    others = names.toDF("other_product_id", "other_list", "other_place")
    return counted.join(names, ["list", "place"]).join(others, ["other_list", "other_place"]).select(
        "product_id", "other_product_id", "shared_customers"
    )


def shared_customers(pairs: DataFrame, list_products: int = LIST_PRODUCTS) -> DataFrame:
    """``product_a, product_b, shared_customers`` for every two products, a before b,
    that some customer bought both; ``pairs`` holds ``product_id, customer_id`` once."""
    pairs = cut_lineage(pairs)
    shared = _shared_both_ways(pairs, *_listed_products(pairs, list_products))
    return shared.where("product_id < other_product_id").toDF("product_a", "product_b", "shared_customers")


def also_bought_products(tx: DataFrame, h: int, list_products: int = LIST_PRODUCTS) -> DataFrame:
    """For each product, the ``h`` other products that most of its customers also
    bought, on whatever invoices: ``product_id, rank, other_product_id,
    shared_customers, share``.

    ``share`` is the part of the product's customers. Ties go to the lower product
    number. A product whose customers bought nothing else has no row.
    """
    if h is None or h < 1:
        raise ValueError("h must be >= 1")
    pairs = cut_lineage(product_customer_pairs(tx))
    products, lists = _listed_products(pairs, list_products)
    shared = _shared_both_ways(pairs, products, lists, h)
    order = Window.partitionBy("product_id").orderBy(F.desc("shared_customers"), "other_product_id")
    top = shared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= h)
    customers = products.select("product_id", "customers")
    return top.join(customers, "product_id").select(
        "product_id", "rank", "other_product_id", "shared_customers",
        (F.col("shared_customers") / F.col("customers")).alias("share"),
    )


def segment_top_products(tx: DataFrame, segments: DataFrame, h: int) -> DataFrame:
    """The ``h`` products bought by most customers of each segment: ``center_idx,
    rank, product_id, popularity, segment_customers, share``.

    ``segments`` names the segment of each customer: ``customer_id, center_idx``.
    """
    if h is None or h < 1:
        raise ValueError("h must be >= 1")
    sizes = segments.groupBy("center_idx").agg(F.count(F.lit(1)).alias("segment_customers"))
    popularity = (
        product_customer_pairs(tx).join(segments.select("customer_id", "center_idx"), "customer_id")
        .groupBy("center_idx", "product_id").agg(F.count(F.lit(1)).alias("popularity"))
    )
    rank = F.row_number().over(Window.partitionBy("center_idx").orderBy(*popularity_order()))
    top = popularity.withColumn("rank", rank).where(F.col("rank") <= h)
    return top.join(sizes, "center_idx").select(
        "center_idx", "rank", "product_id", "popularity", "segment_customers",
        (F.col("popularity") / F.col("segment_customers")).alias("share"),
    )
