"""Streaming feed jobs: validate arriving invoice and point lines.

Feed lines arrive as Parquet files of ``file_name, line_no, value,
received_at``. A line delivered twice (same file and line number, possibly
at a different time) is kept once, however far apart the deliveries are: the
keys of all lines seen are stored in a table, of which a micro-batch reads the
partitions its own files fall in. Each micro-batch writes its good and bad
lines into batch-keyed tables (see :mod:`kcentric.streaming.sinks`), so with
the query checkpoint every line is written exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.functions.distance import checked_coords
from kcentric.operators.proximity import CenterList, assign_nearest
from kcentric.sources.feeds import quarantine_invoice_feed, quarantine_point_feed
from kcentric.streaming.sinks import first_seen, read_batches, run_available, stream_source, write_batch

FEED_SCHEMA = "file_name string, line_no bigint, value string, received_at timestamp"


def feed_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed lines as delivered, repeats included; see :func:`new_lines`."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(source))


def new_lines(batch: DataFrame, work_dir: str, batch_id: int) -> DataFrame:
    """The lines of ``batch`` that were not delivered before, each once (persisted)."""
    return first_seen(batch, ["file_name", "line_no"], os.path.join(work_dir, "seen"), batch_id)


INVOICE_QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, received_at timestamp, reason string, "
    "transaction_id string, product_id string, description string, quantity bigint, "
    "invoice_date string, unit_price string, customer_id bigint, country string"
)


def stream_quarantine_feed(spark: SparkSession, source: str, work_dir: str) -> DataFrame:
    """Every invoice feed line, once: good lines in a typed table, bad ones
    with reason and raw text in a quarantine table. Returns both, one row
    per line with its reason."""
    valid_path = os.path.join(work_dir, "valid")
    bad_path = os.path.join(work_dir, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = new_lines(batch, work_dir, batch_id)
        checked = quarantine_invoice_feed(batch.drop("received_at")).join(
            batch.select("file_name", "line_no", "received_at", "value"), ["file_name", "line_no"]
        )
        write_batch(checked.where(F.col("reason").isNull()).drop("value"), valid_path, batch_id)
        write_batch(
            checked.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", "received_at", "reason", "value"
            ),
            bad_path,
            batch_id,
        )
        batch.unpersist()

    run_available(
        feed_stream(spark, source).writeStream.foreachBatch(handle),
        os.path.join(work_dir, "checkpoint"),
    )
    cols = [c.split()[0] for c in INVOICE_QUARANTINE_SCHEMA.split(", ")]
    valid = read_batches(spark, valid_path, INVOICE_QUARANTINE_SCHEMA).select(*cols)
    bad = read_batches(
        spark, bad_path, "file_name string, line_no bigint, received_at timestamp, reason string, value string"
    )
    bad = bad.select(
        *[
            F.col(c) if c in ("file_name", "line_no", "received_at", "reason") else F.lit(None).alias(c)
            for c in cols
        ]
    )
    typed = spark.createDataFrame([], INVOICE_QUARANTINE_SCHEMA)
    return valid.unionByName(bad.select([F.col(c).cast(typed.schema[c].dataType) for c in cols]))


def stream_nearest_center(
    spark: SparkSession, source: str, work_dir: str, center_sets: dict[str, CenterList]
) -> DataFrame:
    """Every valid point line with its dataset's nearest center and distance.

    ``center_sets`` maps each dataset to its center list; a valid line of a
    dataset without one fails the query. Bad lines go to a quarantine table.
    """
    out_path = os.path.join(work_dir, "assigned")
    bad_path = os.path.join(work_dir, "quarantine")
    known = list(center_sets)
    missing = F.raise_error(F.concat(F.lit("no center set for dataset "), F.col("dataset")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = new_lines(batch, work_dir, batch_id)
        checked = quarantine_point_feed(batch.drop("received_at")).join(
            batch.select("file_name", "line_no", "value"), ["file_name", "line_no"]
        )
        good = checked.where(F.col("reason").isNull())
        # One scoring pass per dataset, so each projection holds one center
        # set; a valid line of any other dataset fails the batch.
        parts = [
            good.where(~F.col("dataset").isin(known)).select(
                "file_name", "line_no", "dataset", missing.cast("int").alias("center_idx"),
                F.lit(None).cast("double").alias("dist"),
            )
        ]
        for name, cl in center_sets.items():
            rows = good.where(F.col("dataset") == F.lit(name)).select(
                "file_name", "line_no", "dataset", checked_coords(F.col("coords"), cl.dim).alias("coords")
            )
            parts.append(
                assign_nearest(rows, cl).select("file_name", "line_no", "dataset", "center_idx", "dist")
            )
        assigned = parts[0]
        for part in parts[1:]:
            assigned = assigned.unionByName(part)
        write_batch(assigned, out_path, batch_id)
        write_batch(
            checked.where(F.col("reason").isNotNull()).select(
                "file_name", "line_no", "dataset", "reason", "value"
            ),
            bad_path,
            batch_id,
        )
        batch.unpersist()

    run_available(
        feed_stream(spark, source).writeStream.foreachBatch(handle),
        os.path.join(work_dir, "checkpoint"),
    )
    return read_batches(
        spark, out_path, "file_name string, line_no bigint, dataset string, center_idx int, dist double"
    ).select("file_name", "line_no", "dataset", "center_idx", "dist")

