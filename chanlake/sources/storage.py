"""Where jobs keep the tables they write.

Jobs write their outputs, and the intermediate tables that cut long lineages,
under the shared folder the cluster names in ``spark.checkpoint.dir``, so that
every executor can read them back and a lost executor never loses a finished
table. Only a local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="chanlake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{storage_root(spark)}/chanlake/{name}/{uuid.uuid4().hex}"


def range_tasks(df: DataFrame, rows: int = 1_000_000) -> int:
    """Number of range partitions for ``df``: one per core, and more where each would exceed ``rows`` rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once and cut its lineage, as a Parquet table in a fresh shared folder.

    Later reads see fixed data (a lost executor does not make Spark recompute it,
    possibly differently), and, unlike a row checkpoint, read only the columns
    they use.
    """
    spark = df.sparkSession
    path = fresh_location(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
