"""Loaders for the Parquet tables of a data folder.

Each loader takes the folder holding ``<name>.parquet`` files and returns a
lazy DataFrame. Filters on ``dataset`` and ``center_set`` sit directly on the
scan, so Parquet row-group statistics can skip the other datasets, and the
callers' column choices prune the read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight positional fields of an invoice line, in file order.
TRANSACTION_FIELDS = [
    "transaction_id",
    "product_id",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice history: the eight transaction fields plus ``received_at``."""
    return read_table(spark, tables_dir, "invoice_lines")


def invoice_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice text lines: ``file_name, line_no, value, received_at``.

    A line delivered more than once (same file and line number) is kept once.
    """
    return read_table(spark, tables_dir, "invoice_feed").dropDuplicates(["file_name", "line_no"])


def point_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw point text lines: ``file_name, line_no, value, received_at``.

    A line delivered more than once (same file and line number) is kept once.
    """
    return read_table(spark, tables_dir, "point_feed").dropDuplicates(["file_name", "line_no"])


def point_sets(spark: SparkSession, tables_dir: str, dataset: str | None = None) -> DataFrame:
    """Parsed points ``point_id, dataset, coords, weight``, optionally one dataset."""
    df = read_table(spark, tables_dir, "point_sets")
    if dataset is not None:
        df = df.where(F.col("dataset") == F.lit(dataset))
    return df


def cluster_centers(
    spark: SparkSession, tables_dir: str, center_set: str | None = None
) -> DataFrame:
    """Proposed center sets ``center_id, center_set, center_idx, dataset, coords``."""
    df = read_table(spark, tables_dir, "cluster_centers")
    if center_set is not None:
        df = df.where(F.col("center_set") == F.lit(center_set))
    return df


def clustering_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run settings ``run_id, dataset, k, z, num_shards``."""
    return read_table(spark, tables_dir, "clustering_runs")
