"""Restartable loading of feed files into typed tables.

A target folder holds two Parquet tables:

``lines/``  processed feed lines, partitioned by ``chunk`` and ``kind``:
            ``valid`` lines with their parsed columns, ``bad`` lines with
            their reason and raw text (the quarantine);
``files/``  the log: one row per finished file, with the chunk that holds it.

A run loads the files that the log does not name, in chunks of whole files.
Each chunk is written under a new name, and then logged in a single file. Only
logged chunks are ever read. What a run leaves behind when it stops during a
write is under a name that the log never mentions, so a rerun loads those
files again, whole, and neither loses nor repeats a line.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kcentric.sources.feeds import quarantine_invoice_feed, quarantine_point_feed
from kcentric.sources.tables import TRANSACTION_FIELDS

# Files per append job. Smaller chunks lose less work on a stop.
FILES_PER_CHUNK = 500


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table in ``path``, or None where none was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # nothing was written yet, or a first write did not finish


def _log(spark: SparkSession, target_dir: str) -> DataFrame | None:
    return read_or_none(spark, os.path.join(target_dir, "files"))


def _finished_lines(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """Lines of logged chunks; None before the first chunk is finished."""
    log = _log(spark, target_dir)
    if log is None:
        return None
    lines = spark.read.parquet(os.path.join(target_dir, "lines"))
    return lines.join(log.select("chunk").distinct(), "chunk", "left_semi")


def pending_files(spark: SparkSession, feed: DataFrame, target_dir: str) -> list[tuple[str, object]]:
    """Files of ``feed`` not yet loaded, in ``(received_at, file_name)`` order.

    One row per file reaches the driver.
    """
    files = feed.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    done = _log(spark, target_dir)
    if done is not None:
        files = files.join(done.select("file_name"), "file_name", "left_anti")
    rows = files.orderBy("received_at", "file_name").collect()
    return [(r["file_name"], r["received_at"]) for r in rows]


def _invoice_rows(chunk: DataFrame) -> DataFrame:
    checked = quarantine_invoice_feed(chunk.drop("received_at")).join(
        chunk.select("file_name", "line_no", "received_at", "value"), ["file_name", "line_no"]
    )
    return checked.select(
        "file_name",
        "line_no",
        "received_at",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        *TRANSACTION_FIELDS,
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("bad")).alias("kind"),
    )


def _append(df: DataFrame, target_dir: str, files: list[tuple[str, object]]) -> None:
    """Write the lines of a chunk, then log its files; the log makes them count."""
    spark, chunk = df.sparkSession, f"c{uuid.uuid4().hex}"
    lines = df.withColumn("chunk", F.lit(chunk)).write.mode("append").partitionBy("chunk", "kind")
    lines.parquet(os.path.join(target_dir, "lines"))
    log = spark.createDataFrame(
        [(f, t, chunk) for f, t in files], "file_name string, received_at timestamp, chunk string"
    )
    log.coalesce(1).write.mode("append").parquet(os.path.join(target_dir, "files"))


def ingest_invoice_feed(
    spark: SparkSession, feed: DataFrame, target_dir: str, chunk_files: int = FILES_PER_CHUNK
) -> DataFrame:
    """Load pending invoice feed files into ``target_dir``; returns the valid
    lines table ``file_name, line_no, received_at`` plus the eight fields."""
    todo = pending_files(spark, feed, target_dir)
    for start in range(0, len(todo), chunk_files):
        chunk_list = todo[start : start + chunk_files]
        names = [f for f, _ in chunk_list]
        chunk = feed.where(F.col("file_name").isin(names)).dropDuplicates(["file_name", "line_no"])
        _append(_invoice_rows(chunk), target_dir, chunk_list)
    return loaded_invoice_lines(spark, target_dir)


def loaded_invoice_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    lines = _finished_lines(spark, target_dir)
    cols = ["file_name", "line_no", "received_at", *TRANSACTION_FIELDS]
    if lines is None:
        return spark.createDataFrame(
            [],
            "file_name string, line_no bigint, received_at timestamp, transaction_id string, "
            "product_id string, description string, quantity bigint, invoice_date string, "
            "unit_price string, customer_id bigint, country string",
        )
    return lines.where(F.col("kind") == F.lit("valid")).select(*cols)


def quarantined_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """Bad lines with ``reason`` and raw ``value``."""
    lines = _finished_lines(spark, target_dir)
    if lines is None:
        raise FileNotFoundError(f"nothing has been loaded into {target_dir}")
    return lines.where(F.col("kind") == F.lit("bad")).select(
        "file_name", "line_no", "received_at", "reason", "value"
    )


def first_arrivals(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: copies of a line delivered more
    than once count from their first arrival."""
    return lines.groupBy("file_name", "line_no").agg(
        F.min("received_at").alias("received_at"), F.any_value("value").alias("value")
    )


def with_arrival_number(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``number``, the place of each (from 0) among the lines of its
    dataset in ``(received_at, file_name, line_no)`` order.

    Numbering avoids a window over a whole dataset: lines are counted per
    segment, the lines of one file that arrived at one time (one row per
    segment), running totals over segments in ``(received_at, file_name)``
    order give each segment's first number, and a window inside each segment
    numbers its lines.
    """
    segment = ["dataset", "received_at", "file_name"]
    per_file = lines.groupBy(*segment).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("dataset").orderBy("received_at", "file_name").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_file.select(*segment, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("file_name", "received_at").orderBy("line_no")
    numbered = lines.join(offsets, segment)
    return numbered.withColumn("number", F.col("_offset") + F.row_number().over(within) - 1).drop("_offset")


def _point_rows(chunk: DataFrame, start_ids: dict[str, int]) -> DataFrame:
    """Valid and bad point lines of a chunk; valid ones numbered per dataset in
    order of arrival after ``start_ids``."""
    checked = quarantine_point_feed(chunk.drop("received_at")).join(
        chunk.select("file_name", "line_no", "received_at", "value"), ["file_name", "line_no"]
    )
    base = F.lit(0).cast("long")
    for name, first in start_ids.items():
        base = F.when(F.col("dataset") == F.lit(name), F.lit(first).cast("long")).otherwise(base)
    numbered = with_arrival_number(checked.where(F.col("reason").isNull())).select(
        "file_name",
        "line_no",
        "received_at",
        "dataset",
        F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("value"),
        (base + F.col("number")).cast("long").alias("point_id"),
        "coords",
        F.lit("valid").alias("kind"),
    )
    bad = checked.where(F.col("reason").isNotNull()).select(
        "file_name",
        "line_no",
        "received_at",
        "dataset",
        "reason",
        "value",
        F.lit(None).cast("long").alias("point_id"),
        F.lit(None).cast("array<double>").alias("coords"),
        F.lit("bad").alias("kind"),
    )
    return numbered.unionByName(bad)


def ingest_point_feed(
    spark: SparkSession, feed: DataFrame, target_dir: str, chunk_files: int = FILES_PER_CHUNK
) -> DataFrame:
    """Load pending point feed files into ``target_dir``; returns the point
    table ``dataset, point_id, file_name, line_no, coords``.

    Files are loaded in arrival order, and each chunk's ids continue from
    the largest id already stored for the dataset.
    """
    todo = pending_files(spark, feed, target_dir)
    for start in range(0, len(todo), chunk_files):
        chunk_list = todo[start : start + chunk_files]
        names = [f for f, _ in chunk_list]
        stored = _finished_lines(spark, target_dir)
        start_ids: dict[str, int] = {}
        if stored is not None:
            for r in (
                stored.where(F.col("kind") == F.lit("valid"))
                .groupBy("dataset")
                .agg(F.max("point_id").alias("m"))
                .collect()
            ):
                start_ids[r["dataset"]] = int(r["m"]) + 1
        chunk = first_arrivals(feed.where(F.col("file_name").isin(names)))
        _append(_point_rows(chunk, start_ids), target_dir, chunk_list)
    return loaded_points(spark, target_dir)


def loaded_points(spark: SparkSession, target_dir: str) -> DataFrame:
    lines = _finished_lines(spark, target_dir)
    if lines is None:
        return spark.createDataFrame(
            [],
            "dataset string, point_id bigint, file_name string, line_no bigint, coords array<double>",
        )
    return lines.where(F.col("kind") == F.lit("valid")).select(
        "dataset", "point_id", "file_name", "line_no", "coords"
    )
