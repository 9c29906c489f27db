"""Streaming jobs over a folder of tables.

Each job streams one of the folder's Parquet tables as its source (the
table stands for the files that arrive over time), runs the stream until
everything available is processed, and returns the table it maintains.
Checkpoints and output tables live in a fresh folder under the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.operators.proximity import center_list
from kcentric.plans.feeds import QUARANTINE_INVOICE_FEED_SQL, QUARANTINE_POINT_FEED_SQL
from kcentric.session import new_work_dir
from kcentric.sources.tables import cluster_centers, table_path
from kcentric.streaming import feeds as sf
from kcentric.streaming import kcenter as sk
from kcentric.streaming import popularity as sp

# Center set used for each dataset by the streaming assignment job.
DEFAULT_CENTER_SETS = {"grid2d": "grid2d_near", "collider7d": "collider7d_ten"}


def stream_product_popularity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct-customer popularity kept current as invoice lines arrive."""
    return sp.stream_product_popularity(
        spark, table_path(tables_dir, "invoice_lines"), new_work_dir(spark, "stream-popularity")
    )


def stream_top_products_job(spark: SparkSession, tables_dir: str, h: int = 10) -> DataFrame:
    """The ``h`` most popular products kept current as invoice lines arrive."""
    return sp.stream_top_products(
        spark, table_path(tables_dir, "invoice_lines"), new_work_dir(spark, "stream-top"), h
    )


def stream_purchase_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running row and pair counts over the invoice stream."""
    return sp.stream_purchase_summary(
        spark, table_path(tables_dir, "invoice_lines"), new_work_dir(spark, "stream-summary")
    )


def stream_daily_popularity_job(
    spark: SparkSession, tables_dir: str, lateness_hours: float = 48.0
) -> DataFrame:
    """Distinct customers per product per invoice day, late lines set aside."""
    return sp.stream_daily_popularity(
        spark,
        table_path(tables_dir, "invoice_lines"),
        new_work_dir(spark, "stream-daily"),
        lateness_hours,
    )


def stream_quarantine_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice feed lines validated as they arrive, each written exactly once."""
    return sf.stream_quarantine_feed(
        spark, table_path(tables_dir, "invoice_feed"), new_work_dir(spark, "stream-quarantine")
    )


def stream_nearest_center_job(
    spark: SparkSession, tables_dir: str, center_sets: dict[str, str] | None = None
) -> DataFrame:
    """Arriving point lines assigned to their dataset's nearest center."""
    names = center_sets or DEFAULT_CENTER_SETS
    sets = {ds: center_list(cluster_centers(spark, tables_dir, cs)) for ds, cs in names.items()}
    return sf.stream_nearest_center(
        spark, table_path(tables_dir, "point_feed"), new_work_dir(spark, "stream-nearest"), sets
    )


def stream_kcenter_outliers_job(
    spark: SparkSession,
    tables_dir: str,
    dataset: str = "grid2d",
    k: int = 9,
    z: int = 200,
    num_shards: int = 4,
) -> DataFrame:
    """Centers of k-center with outliers kept over the point stream with a
    bounded coreset; also reports the coreset size, the number of points it
    stands for, and the radius guesses of the cover."""
    result = sk.stream_kcenter_outliers(
        spark,
        table_path(tables_dir, "point_feed"),
        new_work_dir(spark, "stream-kcenter"),
        dataset,
        k,
        z,
        num_shards,
    )
    return result.centers.select(
        "center_idx",
        "point_id",
        "coords",
        F.lit(result.coreset_rows).cast("long").alias("coreset_rows"),
        F.lit(int(result.timings["points_seen"])).cast("long").alias("points_seen"),
        F.lit(len(result.guesses)).cast("int").alias("num_guesses"),
        F.lit(result.guesses[-1] if result.guesses else None).cast("double").alias("final_guess"),
    )


# Reference SQL (DuckDB) for the daily popularity stream with its default
# 48-hour allowance: a line counts if it arrived by the end of its invoice
# day plus the allowance.
STREAM_DAILY_POPULARITY_SQL = """
SELECT substr(invoice_date, 1, 10) AS day, product_id,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS popularity
FROM invoice_lines
WHERE quantity > 0 AND customer_id IS NOT NULL
  AND received_at <= CAST(TRY_CAST(substr(invoice_date, 1, 10) AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'
                     + INTERVAL 72 HOUR
GROUP BY 1, 2
"""


# Reference SQL (DuckDB) for the feed streams above over the whole feed.

STREAM_QUARANTINE_FEED_SQL = """
WITH t AS (SELECT file_name, line_no, MIN(received_at) AS received_at
           FROM invoice_feed GROUP BY file_name, line_no)
SELECT q.file_name, q.line_no, t.received_at, reason, transaction_id, product_id, description,
       quantity, invoice_date, unit_price, customer_id, country
FROM (""" + QUARANTINE_INVOICE_FEED_SQL + """) q
JOIN t ON q.file_name = t.file_name AND q.line_no = t.line_no
"""

# Nearest center of each valid point line, with grid2d_near for grid2d and
# collider7d_ten for collider7d.
STREAM_NEAREST_CENTER_SQL = """
WITH q AS (SELECT * FROM (""" + QUARANTINE_POINT_FEED_SQL + """) WHERE reason IS NULL),
c AS (SELECT dataset, center_idx, coords FROM cluster_centers
      WHERE (dataset, center_set) IN (('grid2d', 'grid2d_near'), ('collider7d', 'collider7d_ten'))),
dd AS (
  SELECT q.file_name, q.line_no, q.dataset, CAST(c.center_idx AS INTEGER) AS center_idx,
    sqrt(list_sum(list_transform(range(1, len(q.coords) + 1),
      lambda i: (q.coords[i] - c.coords[i]) * (q.coords[i] - c.coords[i])))) AS dist
  FROM q JOIN c ON q.dataset = c.dataset
)
SELECT file_name, line_no, dataset, center_idx, dist FROM dd
QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY dist, center_idx) = 1
"""
