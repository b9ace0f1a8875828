"""Stored post images read from a folder with Spark's ``binaryFile`` source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File-name patterns of the images the detector reads (case-sensitive).
IMAGE_GLOB = "*.{jpg,jpeg,png,gif,bmp}"


def read_image_folder(spark: SparkSession, root: str, with_content: bool = True) -> DataFrame:
    """Image files under ``root`` at any depth: ``path`` (relative to ``root``), ``length`` and optionally ``content``.

    Listing only (``with_content=False``) selects no bytes, so the files are not read.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", IMAGE_GLOB)
        .load(root)
    )
    prefix = root.rstrip("/") + "/"
    relative = F.substring_index(F.col("path"), prefix, -1)
    cols = [relative.alias("path"), "modificationTime", "length"]
    if with_content:
        cols.append("content")
    return df.select(*cols).withColumnRenamed("modificationTime", "modification_time")
