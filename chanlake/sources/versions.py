"""Versioned tables: each load writes a complete new version folder and readers take the newest finished one.

A version folder is ``<root>/v=<number>[-<label>]``. Spark's job committer writes
``_SUCCESS`` only after every task's output is in place, so a version becomes
visible atomically and a run stopped mid-write leaves an unfinished folder that
readers ignore. New versions always take a number above every existing folder, so
no earlier output is ever overwritten.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)(?:-(.*))?$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """``(number, label, finished)`` of every version folder under ``root``, in number order.

    Two listings in total (the folders, and one glob for their ``_SUCCESS``
    markers), however many versions there are.
    """
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/v=*/_SUCCESS")) or []
    finished = {m.getPath().getParent().getName() for m in markers}
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            found.append((int(m.group(1)), m.group(2) or "", name in finished))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and label of the newest finished version, or None."""
    finished = [(n, label) for n, label, done in list_versions(spark, root) if done]
    return finished[-1] if finished else None


def version_path(root: str, number: int, label: str = "") -> str:
    return f"{root}/v={number:06d}" + (f"-{label}" if label else "")


def next_version_number(spark: SparkSession, root: str) -> int:
    """The number a new version of the table at ``root`` takes."""
    existing = list_versions(spark, root)
    return (existing[-1][0] + 1) if existing else 1


def write_version(df: DataFrame, root: str, label: str = "", number: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its folder.

    ``number`` lets a caller that writes many versions in a row count them itself
    instead of listing the folder before each write.
    """
    if number is None:
        number = next_version_number(df.sparkSession, root)
    target = version_path(root, number, label)
    df.write.mode("errorifexists").parquet(target)
    return target


def read_latest(spark: SparkSession, root: str, empty: DataFrame) -> DataFrame:
    """The newest finished version of the table at ``root``, or ``empty`` when there is none."""
    latest = latest_version(spark, root)
    if latest is None:
        return empty
    return spark.read.schema(empty.schema).parquet(version_path(root, *latest))
