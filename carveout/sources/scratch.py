"""Materialization of intermediate results in the cluster's shared folder.

The keep set, the representatives and the parent key sets are reused by many
later joins. Writing each once to Parquet cuts its lineage (no plan is
re-executed per consumer) and gives the planner its real size, so a join can
broadcast it only when the file statistics show that it is small.

The folder is the one the cluster names in ``spark.checkpoint.dir``; a
machine-local temporary folder would not be visible to other executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carveout.sources import fs


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach, "
            "for example on HDFS or an object store"
        )
    return root.rstrip("/")


class Scratch:
    """A run-scoped folder under the checkpoint root.

    Every run takes a fresh folder, so concurrent runs never share files.
    :meth:`cleanup` removes only that folder, which this object created.
    """

    def __init__(self, spark: SparkSession, prefix: str = "carveout"):
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def materialize(self, df: DataFrame, name: str, rebalance: bool = False) -> DataFrame:
        """Write ``df`` once and return a frame that reads the written copy.

        ``rebalance`` first redistributes the rows so that adaptive execution
        writes a few well-sized files; use it for the few survivors of a cut,
        which would otherwise leave one tiny file per input split.
        """
        path = self.table_path(name)
        (df.hint("rebalance") if rebalance else df).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def cleanup(self) -> None:
        if fs.exists(self.spark, self.path):
            fs.delete_own(self.spark, self.path)
