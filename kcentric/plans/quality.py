"""Data-quality jobs over the invoice history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kcentric.operators import quality as q
from kcentric.session import new_work_dir
from kcentric.sources.tables import invoice_lines


def dedupe_invoice_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated and re-sent lines collapsed to one row each, written as a table."""
    target = os.path.join(new_work_dir(spark, "dedupe-invoice-lines"), "lines")
    q.dedupe_invoice_lines(invoice_lines(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def invoice_line_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that occur more than once, with how often and when."""
    return q.invoice_line_duplicates(invoice_lines(spark, tables_dir))


def late_invoice_lines_job(spark: SparkSession, tables_dir: str, hours: float = 48.0) -> DataFrame:
    """Lines received more than ``hours`` after their invoice time."""
    return q.late_invoice_lines(invoice_lines(spark, tables_dir), hours)


def country_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country values that differ only in case or surrounding spaces."""
    return q.country_name_variants(invoice_lines(spark, tables_dir))


def product_description_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold under more than one description."""
    return q.product_description_variants(invoice_lines(spark, tables_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return with their default parameters.

_LINE = "transaction_id, product_id, description, quantity, invoice_date, unit_price, customer_id, country"

DEDUPE_INVOICE_LINES_SQL = (
    "SELECT " + _LINE + ", MIN(received_at) AS received_at, COUNT(*) AS copies "
    "FROM invoice_lines GROUP BY " + _LINE
)

INVOICE_LINE_DUPLICATES_SQL = (
    "SELECT transaction_id, product_id, quantity, customer_id, COUNT(*) AS copies, "
    "MIN(received_at) AS first_received, MAX(received_at) AS last_received, "
    "COUNT(*) - COUNT(DISTINCT received_at) AS exact_repeats "
    "FROM invoice_lines GROUP BY " + _LINE + " HAVING COUNT(*) >= 2"
)

LATE_INVOICE_LINES_SQL = """
SELECT * FROM (
  SELECT transaction_id, product_id, quantity, customer_id, invoice_date, received_at,
         (epoch_us(received_at) - epoch_us(strptime(invoice_date, '%Y-%m-%d %H:%M:%S')))
           / 3600000000.0 AS delay_hours
  FROM invoice_lines
) WHERE delay_hours > 48
"""

COUNTRY_NAME_VARIANTS_SQL = """
WITH v AS (
  SELECT country, COUNT(*) AS num_rows,
         lower(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) AS normalized
  FROM invoice_lines WHERE country IS NOT NULL GROUP BY country
)
SELECT normalized, country, num_rows FROM v
WHERE normalized IN (SELECT normalized FROM v GROUP BY normalized HAVING COUNT(*) >= 2)
"""

PRODUCT_DESCRIPTION_VARIANTS_SQL = """
WITH v AS (
  SELECT product_id, description, COUNT(*) AS num_rows
  FROM invoice_lines WHERE description IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, description, num_rows,
       COUNT(*) OVER (PARTITION BY product_id) AS num_variants
FROM v QUALIFY COUNT(*) OVER (PARTITION BY product_id) >= 2
"""
