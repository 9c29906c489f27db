"""Small DataFrame helpers shared by the training-text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table on shared storage and read it back.

    The exchanges behind it are deleted from the executors' disks as soon as
    the table is complete, so a job of many steps needs room for one at a time.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)
