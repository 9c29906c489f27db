"""Product popularity: how many distinct customers bought each product.

A purchase is an invoice line with a positive quantity; zero, negative and
null quantities are dropped, not netted. The country filter compares the
raw value exactly (``'Italy'``, ``'italy'`` and ``'Italy '`` differ), and only
the lowercase text ``'all'`` turns it off. A line without a customer is a
guest purchase and never forms a pair.

Distinct counts are computed in two grouping steps: first on
``(product_id, customer_id)``, then on ``product_id``. The first shuffle is
keyed on the pair, so a product that holds a large share of all lines is
spread over many tasks, and map-side partial aggregation collapses repeats
before anything moves. The second step moves one row per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kcentric.operators.ranking import with_position

ALL = "all"

# Relative standard deviation of the HyperLogLog++ sketches used by the
# estimated counts; about 1.2%, so a 5% error is a four-sigma event.
APPROX_RSD = 0.015


def _check_country(country: str) -> None:
    if country is None:
        raise ValueError("country must be a string; use 'all' for every country")


def purchase_condition(country: str = ALL) -> Column:
    """Rows kept by :func:`filter_purchases`, as a boolean column."""
    _check_country(country)
    keep = F.col("quantity") > F.lit(0)
    if country != ALL:
        keep = keep & (F.col("country") == F.lit(country))
    return F.coalesce(keep, F.lit(False))


def filter_purchases(tx: DataFrame, country: str = ALL) -> DataFrame:
    """Invoice lines with a positive quantity and, unless ``country`` is 'all',
    exactly that country. Columns and repeated rows pass unchanged.

    The predicate is left bare (a null comparison drops the row) so that it
    reaches the Parquet scan as a pushed filter.
    """
    _check_country(country)
    keep = F.col("quantity") > F.lit(0)
    if country != ALL:
        keep = keep & (F.col("country") == F.lit(country))
    return tx.where(keep)


def product_customer_pairs(tx: DataFrame, country: str = ALL) -> DataFrame:
    """Distinct ``(product_id, customer_id)`` among purchases with a customer."""
    return (
        filter_purchases(tx, country)
        .where(F.col("customer_id").isNotNull())
        .select("product_id", "customer_id")
        .distinct()
    )


def product_popularity(tx: DataFrame, country: str = ALL) -> DataFrame:
    """``product_id, popularity``: distinct customers per product."""
    return (
        product_customer_pairs(tx, country)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def purchase_summary(tx: DataFrame, country: str = ALL) -> DataFrame:
    """One row: ``num_rows`` before filtering and ``num_pairs`` after it.

    A single scan: rows are grouped on ``(product_id, customer_id)`` with a
    row count and a flag telling whether some row of the group is a kept
    purchase, and a global aggregate adds both up.
    """
    pair_keep = purchase_condition(country) & F.col("customer_id").isNotNull()
    per_pair = tx.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(pair_keep.cast("int")).alias("kept"),
    )
    return per_pair.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("num_rows"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("num_pairs"),
    )


def popularity_order() -> list[Column]:
    """Most customers first; ties by ``product_id`` in binary (UTF-8 byte) order."""
    return [F.col("popularity").desc(), F.col("product_id").asc()]


def rank_products(tx: DataFrame, country: str = ALL) -> DataFrame:
    """``rank, product_id, popularity`` for every product, rank 1 the most popular.

    Ranks are distinct positions, so ties are split by ``product_id``.
    """
    ranked = with_position(product_popularity(tx, country), popularity_order())
    return ranked.select("rank", "product_id", "popularity").orderBy("rank")


def top_products(tx: DataFrame, h: int, country: str = ALL) -> DataFrame:
    """The ``h`` most popular products; ``h = 0`` returns all of them.

    A positive ``h`` is planned as a per-partition top-``h`` followed by one
    merge (``TakeOrderedAndProject``), so no full sort of the products runs.
    """
    if h is None or h < 0:
        raise ValueError("h must be >= 0")
    if h == 0:
        return rank_products(tx, country)
    top = product_popularity(tx, country).orderBy(*popularity_order()).limit(h)
    w = Window.orderBy(*popularity_order())
    return (
        top.withColumn("rank", F.row_number().over(w).cast("int"))
        .select("rank", "product_id", "popularity")
        .orderBy("rank")
    )


def popularity_by_country(tx: DataFrame) -> DataFrame:
    """``country, product_id, popularity`` for every non-null country value."""
    kept = filter_purchases(tx).where(
        F.col("customer_id").isNotNull() & F.col("country").isNotNull()
    )
    return (
        kept.select("country", "product_id", "customer_id")
        .distinct()
        .groupBy("country", "product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def top_products_per_country(tx: DataFrame, h: int) -> DataFrame:
    """The ``h`` most popular products of each country, ranked within it.

    ``row_number() <= h`` lets Spark put a partial per-group limit in front
    of the shuffle, so a big country sends at most ``h`` rows per task.
    """
    if h is None or h < 1:
        raise ValueError("h must be >= 1")
    w = Window.partitionBy("country").orderBy(*popularity_order())
    return (
        popularity_by_country(tx)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= F.lit(h))
        .select("country", "rank", "product_id", "popularity")
    )


def invoice_month() -> Column:
    return F.substring(F.col("invoice_date"), 1, 7)


def popularity_by_month(tx: DataFrame, country: str = ALL) -> DataFrame:
    """``month, product_id, popularity`` with month the ``yyyy-MM`` of the invoice."""
    kept = filter_purchases(tx, country).where(F.col("customer_id").isNotNull())
    return (
        kept.select(invoice_month().alias("month"), "product_id", "customer_id")
        .distinct()
        .groupBy("month", "product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def country_purchase_summary(tx: DataFrame) -> DataFrame:
    """Per raw country value (null is its own group): rows, purchase rows,
    distinct product-customer pairs and distinct products among them."""
    kept = F.coalesce(F.col("quantity") > F.lit(0), F.lit(False))
    pair = kept & F.col("customer_id").isNotNull()
    level1 = tx.groupBy("country", "product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(kept.cast("long")).alias("kept_rows"),
        F.max(pair.cast("int")).alias("is_pair"),
    )
    level2 = level1.groupBy("country", "product_id").agg(
        F.sum("rows").alias("rows"),
        F.sum("kept_rows").alias("kept_rows"),
        F.sum("is_pair").alias("pairs"),
        F.max("is_pair").alias("has_pair"),
    )
    return level2.groupBy("country").agg(
        F.sum("rows").cast("long").alias("num_rows"),
        F.sum("kept_rows").cast("long").alias("kept_rows"),
        F.sum("pairs").cast("long").alias("num_pairs"),
        F.sum("has_pair").cast("long").alias("num_products"),
    )


def popularity_rank_change(tx: DataFrame, month_1: str, month_2: str) -> DataFrame:
    """Ranks of every product in two invoice months and how they moved.

    ``rank_change = rank_1 - rank_2``; a product missing from a month has a
    null rank and popularity 0 there.
    """
    month = invoice_month()
    both = tx.where(month.isin(month_1, month_2))
    pop = popularity_by_month(both).where(F.col("month").isin(month_1, month_2))
    first = with_position(pop.where(F.col("month") == month_1).drop("month"), popularity_order())
    second = with_position(pop.where(F.col("month") == month_2).drop("month"), popularity_order())
    a = first.select("product_id", F.col("rank").alias("rank_1"), F.col("popularity").alias("popularity_1"))
    b = second.select("product_id", F.col("rank").alias("rank_2"), F.col("popularity").alias("popularity_2"))
    return a.join(b, "product_id", "full_outer").select(
        "product_id",
        "rank_1",
        F.coalesce("popularity_1", F.lit(0)).cast("long").alias("popularity_1"),
        "rank_2",
        F.coalesce("popularity_2", F.lit(0)).cast("long").alias("popularity_2"),
        (F.col("rank_1") - F.col("rank_2")).cast("int").alias("rank_change"),
    )


def approx_product_popularity(tx: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``product_id, popularity_estimate``: HyperLogLog++ distinct customers.

    One shuffle of fixed-size sketches instead of one row per distinct pair.
    """
    kept = filter_purchases(tx).where(F.col("customer_id").isNotNull())
    return kept.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("popularity_estimate")
    )


def approx_top_products(tx: DataFrame, h: int, rsd: float = APPROX_RSD) -> DataFrame:
    """About the ``h`` most popular products, ranked by estimated popularity."""
    if h is None or h < 1:
        raise ValueError("h must be >= 1")
    order = [F.col("popularity_estimate").desc(), F.col("product_id").asc()]
    top = approx_product_popularity(tx, rsd).orderBy(*order).limit(h)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "product_id", "popularity_estimate")
        .orderBy("rank")
    )


def approx_distinct_customers_by_country(tx: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``country, customers_estimate`` over purchases with a customer."""
    kept = filter_purchases(tx).where(
        F.col("customer_id").isNotNull() & F.col("country").isNotNull()
    )
    return kept.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")
    )
