"""Session-level helpers: the shared work folder and checkpoints.

Jobs that checkpoint or write intermediate and result tables put them under
the folder the cluster names in ``spark.checkpoint.dir``, which must be
storage every executor can reach. When that setting is absent, the
session's warehouse folder (``spark.sql.warehouse.dir``, where the cluster
keeps its managed tables) is used instead. Nothing here picks a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and work tables."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return os.path.join(warehouse.rstrip("/"), "kcentric-shared")
    raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "checkpoints"))


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "kcentric-work", f"{job}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df``: written to shared storage, so it survives
    the loss of the executors that computed it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
