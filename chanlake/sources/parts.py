"""Tables whose versions are lists of file sets, so that a small change writes little.

A write adds one folder of Parquet files under ``<root>/parts`` and a new version of the
list of the folders that make up the table. Folders that a change does not touch are simply
listed again. As the list is a versioned table of its own (:mod:`chanlake.sources.versions`),
a change becomes visible at once or, if the run stops before, not at all.

A table can be cut into ranges of ``width`` possible keys each. As keys are unique, a range has
at most ``width`` rows, whatever the size of the table, and an upsert rewrites only the
ranges that its keys fall in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.sources import versions
from chanlake.sources.storage import range_tasks

#: One row per folder in use: its path below the root, the key range it holds (NULL for any)
#: and the width of the ranges, and the largest key in it, where keys are handed out in order.
LISTED = "path string, key_range bigint, width bigint, last_key bigint"
RANGE = "key_range"


def listed_parts(spark: SparkSession, root: str) -> DataFrame | None:
    """The folders of the newest version of the table at ``root``; None if it has no version yet."""
    if versions.latest_version(spark, f"{root}/list") is None:
        return None
    return versions.read_latest(spark, f"{root}/list", spark.createDataFrame([], LISTED))


def read_parts(spark: SparkSession, root: str, schema: T.StructType, ranges: list[int] | None = None) -> DataFrame:
    """The table at ``root``, or only some of its key ranges; empty if it has no version yet."""
    listed = listed_parts(spark, root)
    if listed is not None and ranges is not None:
        listed = listed.where(F.col(RANGE).isin(ranges))
    # one row per folder, not per file or row
    paths = [] if listed is None else [f"{root}/{row.path}" for row in listed.select("path").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def key_range(key: str, width: int) -> Column:
    """The range that a key falls in, named by its first possible key."""
    return (F.col(key) - F.pmod(F.col(key), F.lit(width))).cast("bigint")


def range_width(spark: SparkSession, root: str) -> int | None:
    """The width that the table's ranges were cut with; None for a table without ranges or versions."""
    listed = listed_parts(spark, root)
    return None if listed is None else listed.agg(F.max("width")).first()[0]


def last_key(spark: SparkSession, root: str) -> int:
    """The largest key handed out so far, 0 for a new table; read from the list alone."""
    listed = listed_parts(spark, root)
    return 0 if listed is None else listed.agg(F.coalesce(F.max("last_key"), F.lit(0))).first()[0]


def _list(spark: SparkSession, root: str, kept: DataFrame | None, added: list[tuple], label: str) -> None:
    new = spark.createDataFrame(added, LISTED)
    versions.write_version((new if kept is None else kept.unionByName(new)).coalesce(1), f"{root}/list", label)


def write_part(rows: DataFrame, root: str, key: str, append: bool = True, label: str = "") -> None:
    """Add ``rows`` to the table, whose files stay where they are; or make them the whole table.

    ``key`` is a column of numbers handed out in order, see :func:`last_key`.
    """
    spark = rows.sparkSession
    kept = listed_parts(spark, root) if append else None
    path = f"parts/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{root}/{path}")
    last = spark.read.schema(rows.schema).parquet(f"{root}/{path}").agg(F.max(key)).first()[0]
    _list(spark, root, kept, [(path, None, None, last)], label)


def write_ranges(
    rows: DataFrame, root: str, key: str, width: int, replaced: list[int] | None = None, label: str = ""
) -> None:
    """Write ``rows`` in ranges of their key, in place of the ranges ``replaced``, or of the whole table."""
    spark = rows.sparkSession
    kept = None if replaced is None else listed_parts(spark, root)
    if kept is not None:
        kept = kept.where(~F.col(RANGE).isin(replaced))
    path = f"parts/{uuid.uuid4().hex}"
    ranged = rows.withColumn(RANGE, key_range(key, width)).repartitionByRange(range_tasks(rows), RANGE, key)
    ranged.write.mode("errorifexists").partitionBy(RANGE).parquet(f"{root}/{path}")
    written = spark.read.schema(f"{key} bigint, {RANGE} bigint").parquet(f"{root}/{path}")
    found = [row[0] for row in written.select(RANGE).distinct().collect()]
    _list(spark, root, kept, [(f"{path}/{RANGE}={number}", number, width, None) for number in found], label)
