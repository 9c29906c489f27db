"""k-center with outliers over a stream of points, in bounded memory.

Merge and reduce: every micro-batch of valid point lines is summarised by
its weighted farthest-first coreset (``m = k+z+1`` representatives per
shard). That coreset is united with the stored one, weights kept, and when
the union grows past a bound it is reduced again by a weighted
farthest-first pass over the union. The stored coreset never exceeds
``MERGE_FACTOR * L * m`` rows, however long the stream runs. Centers are the
greedy cover (``alpha = 2``, strict covering) run on the current coreset,
as in the two-round method.

Each version of the stored coreset is written under the id of the batch
that produced it, from the previous version and that batch alone, so a
replayed batch rewrites the same version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kcentric.operators.coreset import weighted_coreset
from kcentric.operators.cover import KCenterResult, weighted_kcenter_outliers
from kcentric.sources.feeds import quarantine_point_feed
from kcentric.streaming.feeds import feed_stream, new_lines
from kcentric.streaming.sinks import read_batches, run_available, write_batch

# The stored coreset is reduced once it holds more than this many times
# L * (k+z+1) rows.
MERGE_FACTOR = 4

CORESET_SCHEMA = "point_id bigint, coords array<double>, weight bigint"


def _latest(stored: DataFrame) -> DataFrame:
    last = stored.agg(F.max("batch")).first()[0]
    if last is None:
        return stored.drop("batch")
    return stored.where(F.col("batch") == F.lit(last)).drop("batch")


def stream_kcenter_outliers(
    spark: SparkSession,
    source: str,
    work_dir: str,
    dataset: str,
    k: int,
    z: int,
    num_shards: int,
    merge_factor: int = MERGE_FACTOR,
) -> KCenterResult:
    """Maintain a bounded weighted coreset of the stream's valid points of
    ``dataset`` and return the centers of the cover run on it. The stored
    coreset is reduced once it exceeds ``merge_factor * num_shards * (k+z+1)``
    rows."""
    m = k + z + 1
    bound = merge_factor * num_shards * m
    path = os.path.join(work_dir, "coreset")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = new_lines(batch, work_dir, batch_id)
        parsed = quarantine_point_feed(batch.drop("received_at")).where(
            F.col("reason").isNull() & (F.col("dataset") == F.lit(dataset))
        )
        points = parsed.select(
            F.xxhash64("file_name", "line_no").alias("point_id"),
            "coords",
            F.lit(1).cast("long").alias("weight"),
        )
        summary = weighted_coreset(points, m, num_shards).select("point_id", "coords", "weight")
        stored = read_batches(spark, path, CORESET_SCHEMA).where(F.col("batch") < F.lit(int(batch_id)))
        merged = _latest(stored).unionByName(summary).persist()
        out = merged
        if merged.count() > bound:
            out = weighted_coreset(merged, m, num_shards, weight="weight").select(
                "point_id", "coords", "weight"
            )
        write_batch(out, path, batch_id)
        merged.unpersist()
        batch.unpersist()

    run_available(feed_stream(spark, source).writeStream.foreachBatch(handle), os.path.join(work_dir, "checkpoint"))
    current = _latest(read_batches(spark, path, CORESET_SCHEMA)).persist()
    rows, seen = current.agg(F.count(F.lit(1)), F.sum("weight")).first()
    result = weighted_kcenter_outliers(
        current, k, z, alpha=2.0, weight="weight", boundary="strict", bounded_rows=rows
    )
    result.coreset_rows = rows
    result.timings["points_seen"] = float(seen or 0)
    current.unpersist()
    return result
