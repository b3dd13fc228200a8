"""Scratch folders for tables a job writes and reads back within one run.

A job that stages tables (a fresh warehouse built for one report, say) writes
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
in a folder of its own. Reading the written Parquet back cuts the lineage, so
a lost executor recomputes at most the table being written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_scratch_root(spark: SparkSession) -> str:
    """The shared folder that the session names for checkpoints.

    Reads ``spark.checkpoint.dir``, then the SparkContext's checkpoint
    folder, then falls back to a folder under ``spark.sql.warehouse.dir``,
    which holds managed tables and so is shared by every executor too. A
    machine-local folder is never picked.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starloom_scratch"
    return root.rstrip("/")


class Staging:
    """Writes intermediate tables of one run to its work folder and reads them back.

    An input used by two jobs (counted, then keyed) is written once instead
    of being computed twice; each table gets a new folder, never reused.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.root}/{label}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """A fresh folder, unique to one job run; nothing in it is overwritten."""

    def __init__(self, spark: SparkSession, root: str | None = None, name: str = "job"):
        base = (root or shared_scratch_root(spark)).rstrip("/")
        self.root = f"{base}/starloom-{name}-{uuid.uuid4().hex}"
