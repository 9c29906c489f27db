"""Jobs on what the same customers, or customers of one kind, bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kcentric.operators import copurchase as cp
from kcentric.operators import returns
from kcentric.plans.clustering import SHARDS, customer_kcenter_segments_job
from kcentric.sources.tables import invoice_lines


def also_bought_products_job(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """For each product, the ``h`` products that most of its customers also bought."""
    return cp.also_bought_products(invoice_lines(spark, tables_dir), h)


def segment_top_products_job(
    spark: SparkSession, tables_dir: str, k: int = 5, z: int = 20, num_shards: int = SHARDS, h: int = 10
) -> DataFrame:
    """Customers grouped by how they buy, and the ``h`` most popular products of
    each group; outlying customers belong to no group."""
    segments = customer_kcenter_segments_job(spark, tables_dir, k, z, num_shards).where("NOT is_outlier")
    return cp.segment_top_products(invoice_lines(spark, tables_dir), segments, h)


def match_returns_to_purchases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which purchases returned units came from, oldest first, and returns without a purchase."""
    return returns.match_returns_to_purchases(invoice_lines(spark, tables_dir))


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT product_id, customer_id FROM invoice_lines
  WHERE quantity > 0 AND customer_id IS NOT NULL
), shared AS (
  SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS shared_customers
  FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY 1, 2
)
SELECT product_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY shared_customers DESC, other_product_id) AS INTEGER) AS rank,
       other_product_id, shared_customers,
       shared_customers / (SELECT COUNT(*) FROM pairs p WHERE p.product_id = shared.product_id) AS share
FROM shared
QUALIFY rank <= 5
"""
