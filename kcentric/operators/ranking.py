"""Dense 1-based positions in a global order, computed without one big task.

``row_number()`` over a window with no partition moves every row into a
single task. Here the rows are range-partitioned on the sort key and sorted
within each partition; ``monotonically_increasing_id`` then carries the
partition index in its upper bits and the position inside the partition in
its lower 33 bits. A small aggregate counts rows per partition, and the
running totals of those counts (one number per partition) turn local
positions into global ones. The sorted frame is checkpointed so that both
passes see the same partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kcentric.session import cut_lineage

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def with_position(
    df: DataFrame,
    order: list[Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus an ``int`` column ``name``: the 1-based position in ``order``.

    ``order`` must be a total order on the rows (add a unique tie-breaker),
    otherwise positions among equal keys are arbitrary.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    counts = (
        ordered.groupBy(F.shiftright(F.col("_mid"), _LOW_BITS).alias("_part"))
        .count()
        .collect()
    )
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[int(row["_part"])] = running
        running += int(row["count"])
    if not offsets:
        return ordered.drop("_mid").withColumn(name, F.lit(None).cast("int"))
    top = max(offsets) + 1
    table = F.array(*[F.lit(offsets.get(p, 0)).cast("long") for p in range(top)])
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit(_LOW_MASK))
    position = F.element_at(table, (part + 1).cast("int")) + local + 1
    return ordered.withColumn(name, position.cast("int")).drop("_mid")
