"""Exactly-once table writes from ``foreachBatch``.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same input. Every table written here is partitioned
by ``batch`` and written with dynamic partition overwrite, so a repeated
batch replaces its own earlier output instead of adding to it. Together
with the query checkpoint, which records the offsets of every finished
batch, each input row lands exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


# Partitions that stored keys are spread over, so that a batch reads back only
# those its own keys fall in.
KEY_SLOTS = 64


def write_batch(df: DataFrame, path: str, batch_id: int, *within: str) -> None:
    """Write ``df`` as partition ``batch=<batch_id>`` of the table at ``path``,
    partitioned by the columns ``within`` below that."""
    (
        df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch", *within)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All batches written to ``path`` (an empty frame of ``schema`` if none)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema + ", batch bigint")


def first_seen(batch: DataFrame, keys: list[str], path: str, batch_id: int) -> DataFrame:
    """One row of ``batch`` for each key that no earlier batch had.

    The keys of every batch are stored at ``path``, for good: a key is known
    again however late it returns, and nothing is dropped for being old. Rows
    are spread by the first of ``keys``. Keys must not be null. The result is
    persisted; the caller releases it.
    """
    slot = F.pmod(F.hash(keys[0]), F.lit(KEY_SLOTS)).alias("slot")
    rows = batch.select("*", slot).dropDuplicates(keys)
    touched = [r["slot"] for r in batch.select(slot).distinct().collect()]
    types = ", ".join(f"{k} {batch.schema[k].dataType.simpleString()}" for k in keys)
    stored = read_batches(batch.sparkSession, path, types + ", slot int")
    earlier = stored.where((F.col("batch") < int(batch_id)) & F.col("slot").isin(touched))
    fresh = rows.join(earlier.select("slot", *keys), ["slot", *keys], "left_anti").drop("slot").persist()
    write_batch(fresh.select(*keys, slot), path, batch_id, "slot")
    return fresh


def run_available(stream_writer, checkpoint_dir: str) -> None:
    """Start a stream that processes all data available now, and wait for it."""
    query = stream_writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_source(source: str) -> str:
    """The path to stream from. A file stream watches a folder; a single
    Parquet file is named by a glob that matches just that file."""
    if os.path.isfile(source):
        return os.path.join(os.path.dirname(source), "{" + os.path.basename(source) + "}")
    return source
