"""Popularity jobs over a folder of tables.

Each function takes the session and the folder holding the Parquet tables,
plus the job's parameters, and returns the result DataFrame. They read
``invoice_lines`` and call the operators in :mod:`kcentric.operators.popularity`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.operators import incremental
from kcentric.operators import popularity as pop
from kcentric.session import new_work_dir
from kcentric.sources.tables import invoice_lines


def filter_purchases_job(spark: SparkSession, tables_dir: str, country: str = pop.ALL) -> DataFrame:
    """Invoice lines that are purchases, for one country or all."""
    return pop.filter_purchases(invoice_lines(spark, tables_dir), country)


def product_customer_pairs_job(
    spark: SparkSession, tables_dir: str, country: str = pop.ALL
) -> DataFrame:
    """Distinct product-customer pairs among purchases."""
    return pop.product_customer_pairs(invoice_lines(spark, tables_dir), country)


def product_popularity_job(spark: SparkSession, tables_dir: str, country: str = pop.ALL) -> DataFrame:
    """Distinct customers per product."""
    return pop.product_popularity(invoice_lines(spark, tables_dir), country)


def purchase_summary_job(spark: SparkSession, tables_dir: str, country: str = pop.ALL) -> DataFrame:
    """Row count before filtering and pair count after it."""
    return pop.purchase_summary(invoice_lines(spark, tables_dir), country)


def rank_products_job(spark: SparkSession, tables_dir: str, country: str = pop.ALL) -> DataFrame:
    """Every product ranked by distinct customers."""
    return pop.rank_products(invoice_lines(spark, tables_dir), country)


def top_products_job(
    spark: SparkSession, tables_dir: str, h: int = 10, country: str = pop.ALL
) -> DataFrame:
    """The ``h`` products bought by the most distinct customers."""
    return pop.top_products(invoice_lines(spark, tables_dir), h, country)


def popularity_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers per product for every country value."""
    return pop.popularity_by_country(invoice_lines(spark, tables_dir))


def top_products_per_country_job(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """The ``h`` most popular products of each country."""
    return pop.top_products_per_country(invoice_lines(spark, tables_dir), h)


def popularity_by_month_job(spark: SparkSession, tables_dir: str, country: str = pop.ALL) -> DataFrame:
    """Distinct customers per product per invoice month."""
    return pop.popularity_by_month(invoice_lines(spark, tables_dir), country)


def country_purchase_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, purchases, pairs and products per country value."""
    return pop.country_purchase_summary(invoice_lines(spark, tables_dir))


def popularity_rank_change_job(
    spark: SparkSession, tables_dir: str, month_1: str = "2026-03", month_2: str = "2026-04"
) -> DataFrame:
    """How product ranks moved between two invoice months."""
    return pop.popularity_rank_change(invoice_lines(spark, tables_dir), month_1, month_2)


def approx_product_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per product."""
    return pop.approx_product_popularity(invoice_lines(spark, tables_dir))


def approx_top_products_job(spark: SparkSession, tables_dir: str, h: int = 10) -> DataFrame:
    """About the ``h`` most popular products, from estimated counts."""
    return pop.approx_top_products(invoice_lines(spark, tables_dir), h)


def approx_distinct_customers_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per country value."""
    return pop.approx_distinct_customers_by_country(invoice_lines(spark, tables_dir))


def merge_popularity_increment_job(
    spark: SparkSession,
    tables_dir: str,
    cutoff: datetime = datetime(2026, 10, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Popularity kept current by merging the lines received from ``cutoff`` on
    into the pair table stored from the lines before it.

    The increment is merged twice; the second merge must add nothing.
    """
    tx = invoice_lines(spark, tables_dir)
    state_dir = new_work_dir(spark, "popularity-state")
    at = F.lit(cutoff)
    incremental.write_pair_state(tx.where(F.col("received_at") < at), state_dir)
    increment = tx.where(F.col("received_at") >= at)
    incremental.merge_increment(spark, increment, state_dir)
    again = incremental.merge_increment(spark, increment, state_dir)
    if again:
        raise RuntimeError("merging the same increment twice added pairs")
    return incremental.rewrite_popularity(spark, state_dir, cutoff)


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return with their default parameters.

_PAIRS = (
    "SELECT DISTINCT product_id, customer_id FROM invoice_lines "
    "WHERE quantity > 0 AND customer_id IS NOT NULL"
)

FILTER_PURCHASES_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"

PRODUCT_CUSTOMER_PAIRS_SQL = _PAIRS

PRODUCT_POPULARITY_SQL = (
    "SELECT product_id, COUNT(*) AS popularity FROM (" + _PAIRS + ") GROUP BY product_id"
)

PURCHASE_SUMMARY_SQL = (
    "SELECT (SELECT COUNT(*) FROM invoice_lines) AS num_rows, "
    "(SELECT COUNT(*) FROM (" + _PAIRS + ")) AS num_pairs"
)

RANK_PRODUCTS_SQL = (
    "SELECT CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank, "
    "product_id, popularity FROM (" + PRODUCT_POPULARITY_SQL + ")"
)

TOP_PRODUCTS_SQL = "SELECT * FROM (" + RANK_PRODUCTS_SQL + ") WHERE rank <= 10"

POPULARITY_BY_COUNTRY_SQL = """
SELECT country, product_id, COUNT(DISTINCT customer_id) AS popularity
FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL AND country IS NOT NULL
GROUP BY country, product_id
"""

TOP_PRODUCTS_PER_COUNTRY_SQL = """
SELECT country, rank, product_id, popularity FROM (
  SELECT country, product_id, popularity,
         CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY popularity DESC, product_id)
              AS INTEGER) AS rank
  FROM (""" + POPULARITY_BY_COUNTRY_SQL + """)
) WHERE rank <= 5
"""

POPULARITY_BY_MONTH_SQL = """
SELECT substr(invoice_date, 1, 7) AS month, product_id, COUNT(DISTINCT customer_id) AS popularity
FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL
GROUP BY 1, 2
"""

COUNTRY_PURCHASE_SUMMARY_SQL = """
WITH base AS (
  SELECT country, COUNT(*) AS num_rows, COUNT(*) FILTER (WHERE quantity > 0) AS kept_rows
  FROM invoice_lines GROUP BY country
), pairs AS (
  SELECT DISTINCT country, product_id, customer_id FROM invoice_lines
  WHERE quantity > 0 AND customer_id IS NOT NULL
), per_country AS (
  SELECT country, COUNT(*) AS num_pairs, COUNT(DISTINCT product_id) AS num_products
  FROM pairs GROUP BY country
)
SELECT b.country, b.num_rows, b.kept_rows,
       COALESCE(p.num_pairs, 0) AS num_pairs, COALESCE(p.num_products, 0) AS num_products
FROM base b LEFT JOIN per_country p ON b.country IS NOT DISTINCT FROM p.country
"""

POPULARITY_RANK_CHANGE_SQL = """
WITH pop AS (
  SELECT substr(invoice_date, 1, 7) AS m, product_id, COUNT(DISTINCT customer_id) AS pop
  FROM invoice_lines
  WHERE quantity > 0 AND customer_id IS NOT NULL AND substr(invoice_date, 1, 7) IN ('2026-03', '2026-04')
  GROUP BY 1, 2
), ranked AS (
  SELECT m, product_id, pop, ROW_NUMBER() OVER (PARTITION BY m ORDER BY pop DESC, product_id) AS rk
  FROM pop
)
SELECT COALESCE(a.product_id, b.product_id) AS product_id,
       CAST(a.rk AS INTEGER) AS rank_1, COALESCE(a.pop, 0) AS popularity_1,
       CAST(b.rk AS INTEGER) AS rank_2, COALESCE(b.pop, 0) AS popularity_2,
       CAST(a.rk - b.rk AS INTEGER) AS rank_change
FROM (SELECT * FROM ranked WHERE m = '2026-03') a
FULL OUTER JOIN (SELECT * FROM ranked WHERE m = '2026-04') b ON a.product_id = b.product_id
"""

MERGE_POPULARITY_INCREMENT_SQL = """
SELECT product_id, COUNT(*) AS popularity,
       COUNT(*) FILTER (WHERE first_received >= TIMESTAMPTZ '2026-10-01 00:00:00+00') AS new_customers
FROM (
  SELECT product_id, customer_id, MIN(received_at) AS first_received
  FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL
  GROUP BY 1, 2
) GROUP BY product_id
"""
