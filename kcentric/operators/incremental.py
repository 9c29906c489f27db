"""Product popularity kept current by merging new lines into stored pairs.

The stored state is the table of distinct ``(product_id, customer_id)``
purchase pairs, each with the ``received_at`` of its earliest qualifying
line. A batch of newly arrived lines is reduced to its own pairs, and only
the pairs not yet stored are appended (an anti join against the stored
keys). Popularity is then a count over the pair table. Merging the same
batch again finds every pair already stored and appends nothing, so reruns
are harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kcentric.operators.popularity import filter_purchases

PAIR_SCHEMA = "product_id string, customer_id bigint, first_received timestamp"


def first_seen_pairs(tx: DataFrame) -> DataFrame:
    """``product_id, customer_id, first_received`` over purchases with a customer."""
    return (
        filter_purchases(tx)
        .where(F.col("customer_id").isNotNull())
        .groupBy("product_id", "customer_id")
        .agg(F.min("received_at").alias("first_received"))
    )


def _pairs_path(state_dir: str) -> str:
    return os.path.join(state_dir, "pairs")


def stored_pairs(spark: SparkSession, state_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(_pairs_path(state_dir))
    except AnalysisException:
        return spark.createDataFrame([], PAIR_SCHEMA)


def write_pair_state(tx: DataFrame, state_dir: str) -> None:
    """Store the pairs of ``tx`` as the initial state (replacing any)."""
    first_seen_pairs(tx).write.mode("overwrite").parquet(_pairs_path(state_dir))


def merge_increment(spark: SparkSession, increment: DataFrame, state_dir: str) -> int:
    """Append the pairs of ``increment`` not yet stored; returns how many."""
    new = first_seen_pairs(increment).join(
        stored_pairs(spark, state_dir).select("product_id", "customer_id"),
        ["product_id", "customer_id"],
        "left_anti",
    )
    new = new.cache()
    count = new.count()
    if count:
        new.write.mode("append").parquet(_pairs_path(state_dir))
    new.unpersist()
    return count


def popularity_from_pairs(pairs: DataFrame, cutoff) -> DataFrame:
    """``product_id, popularity, new_customers``: pairs per product, and those
    whose first qualifying line arrived at or after ``cutoff``."""
    return pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("popularity"),
        F.sum((F.col("first_received") >= F.lit(cutoff)).cast("long"))
        .cast("long")
        .alias("new_customers"),
    )


def rewrite_popularity(spark: SparkSession, state_dir: str, cutoff) -> DataFrame:
    """Recompute the popularity table from the pair table and store it."""
    path = os.path.join(state_dir, "popularity")
    popularity_from_pairs(stored_pairs(spark, state_dir), cutoff).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
