"""Streaming popularity: invoice lines arrive, popularity stays current.

The input is a stream of invoice-line Parquet files. Pairs of (product,
customer) already seen are kept in the streaming state store by
``dropDuplicates``, so each pair leaves the stateful step exactly once,
however many times or in however many batches it occurs. Each
micro-batch's new pairs are appended, keyed by batch id, to a pair table;
popularity is a count over that table. A restart resumes from the query
checkpoint and a repeated batch overwrites its own partition, so nothing is
counted twice.

For the daily variant, a line is late when it arrives more than the
allowed lateness after the end of its invoice day (midnight UTC). Late lines
go to a side table. Of the others, each batch stores the (day, product,
customer) triples that no earlier batch had, so days may arrive in any order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kcentric.operators.popularity import popularity_order
from kcentric.streaming.sinks import first_seen, read_batches, run_available, stream_source, write_batch

INVOICE_SCHEMA = (
    "transaction_id string, product_id string, description string, quantity bigint, "
    "invoice_date string, unit_price string, customer_id bigint, country string, "
    "received_at timestamp"
)


def invoice_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the invoice-line Parquet files under ``source``."""
    reader = spark.readStream.schema(INVOICE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(source))


def _purchase_pairs(stream: DataFrame) -> DataFrame:
    return stream.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull()).select(
        "product_id", "customer_id"
    )


def run_pair_stream(stream: DataFrame, work_dir: str) -> None:
    """Run the pair-tracking streams: new pairs, and every batch's row count,
    into batch-keyed tables under ``work_dir``."""
    pairs_path = os.path.join(work_dir, "pairs")
    rows_path = os.path.join(work_dir, "rows")

    def handle_pairs(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, pairs_path, batch_id)

    new_pairs = _purchase_pairs(stream).dropDuplicates(["product_id", "customer_id"])
    run_available(
        new_pairs.writeStream.foreachBatch(handle_pairs), os.path.join(work_dir, "checkpoint-pairs")
    )

    def handle_rows(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.agg(F.count(F.lit(1)).cast("long").alias("num_rows")), rows_path, batch_id)

    run_available(
        stream.select("received_at").writeStream.foreachBatch(handle_rows),
        os.path.join(work_dir, "checkpoint-rows"),
    )


def popularity_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """``product_id, popularity`` from the stored new-pair batches."""
    pairs = read_batches(spark, os.path.join(work_dir, "pairs"), "product_id string, customer_id bigint")
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("popularity"))


def stream_product_popularity(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Distinct customers per product over everything the stream delivered."""
    run_pair_stream(invoice_stream(spark, source), work_dir)
    return popularity_table(spark, work_dir)


def stream_top_products(spark: SparkSession, source: str, work_dir: str, h: int) -> DataFrame:
    """The ``h`` most popular products over everything the stream delivered."""
    if h is None or h < 1:
        raise ValueError("h must be >= 1")
    run_pair_stream(invoice_stream(spark, source), work_dir)
    order = popularity_order()
    top = popularity_table(spark, work_dir).orderBy(*order).limit(h)
    return (
        top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "product_id", "popularity")
        .orderBy("rank")
    )


def stream_purchase_summary(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """One row: rows received and distinct purchase pairs, over the stream."""
    run_pair_stream(invoice_stream(spark, source), work_dir)
    rows = read_batches(spark, os.path.join(work_dir, "rows"), "num_rows bigint")
    pairs = read_batches(spark, os.path.join(work_dir, "pairs"), "product_id string, customer_id bigint")
    num_rows = rows.agg(F.coalesce(F.sum("num_rows"), F.lit(0))).first()[0]
    return pairs.agg(F.count(F.lit(1)).cast("long").alias("num_pairs")).select(
        F.lit(num_rows).cast("long").alias("num_rows"), "num_pairs"
    )


def stream_daily_popularity(
    spark: SparkSession, source: str, work_dir: str, lateness_hours: float = 48.0
) -> DataFrame:
    """Distinct customers per product per invoice day, late lines set aside.

    A line is late when it arrives after the end of its invoice day plus
    ``lateness_hours``. Every other line counts, whichever days were processed
    before it.
    """
    stream = invoice_stream(spark, source)
    day = F.substring("invoice_date", 1, 10)
    day_start = F.to_timestamp(F.concat(day, F.lit(" 00:00:00+00:00")), "yyyy-MM-dd HH:mm:ssXXX")
    allowance_us = int(round((24.0 + float(lateness_hours)) * 3600 * 1_000_000))
    closes = F.timestamp_micros(F.unix_micros(day_start) + F.lit(allowance_us))
    tagged = stream.withColumn("day", day).withColumn("day_start", day_start).withColumn(
        "late", F.col("received_at") > closes
    )
    late_path = os.path.join(work_dir, "late")
    triples_path = os.path.join(work_dir, "triples")

    def handle_late(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop("late"), late_path, batch_id)

    late_rows = tagged.where(F.col("late"))
    run_available(
        late_rows.writeStream.foreachBatch(handle_late), os.path.join(work_dir, "checkpoint-late")
    )

    key = ["day", "product_id", "customer_id"]
    purchase = ~F.col("late") & (F.col("quantity") > 0) & F.col("customer_id").isNotNull()
    triples = tagged.where(purchase).select(*key)

    def handle_triples(batch: DataFrame, batch_id: int) -> None:
        first_seen(batch, key, triples_path, batch_id).unpersist()

    run_available(
        triples.writeStream.foreachBatch(handle_triples), os.path.join(work_dir, "checkpoint-days")
    )
    stored = read_batches(spark, triples_path, "day string, product_id string, customer_id bigint")
    return stored.groupBy("day", "product_id").agg(F.count(F.lit(1)).cast("long").alias("popularity"))
