"""Schemas and readers of the warehouse's input tables (one Parquet table each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chanlake.functions.detections import DETECTIONS_TYPE

CHANNEL_POSTS = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
        T.StructField("media", T.StructType([T.StructField("photo", T.BooleanType())])),
        T.StructField("views", T.IntegerType()),
        T.StructField("forwards", T.IntegerType()),
        T.StructField("replies", T.StructType([T.StructField("replies", T.IntegerType())])),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

LAKE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)

RAW_MESSAGES = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("message_date", T.TimestampNTZType()),
        T.StructField("message_text", T.StringType()),
        T.StructField("has_media", T.BooleanType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("views", T.IntegerType()),
        T.StructField("forwards", T.IntegerType()),
        T.StructField("replies", T.IntegerType()),
        T.StructField("scraped_at", T.TimestampNTZType()),
        T.StructField("raw_data", T.StringType()),
    ]
)
RAW_MESSAGE_COLUMNS = [f.name for f in RAW_MESSAGES.fields]
MESSAGE_FIELDS = [
    "message_id",
    "channel_name",
    "message_date",
    "message_text",
    "has_media",
    "image_path",
    "views",
    "forwards",
    "replies",
]

IMAGE_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

OBJECT_DETECTIONS = T.StructType(
    [
        T.StructField("image_path", T.StringType()),
        T.StructField("detections", DETECTIONS_TYPE),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("model", T.StringType()),
    ]
)

CHANNEL_LISTS = T.StructType(
    [
        T.StructField("list_id", T.IntegerType()),
        T.StructField("channels", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "channel_posts": CHANNEL_POSTS,
    "lake_files": LAKE_FILES,
    "message_store": RAW_MESSAGES,
    "image_files": IMAGE_FILES,
    "object_detections": OBJECT_DETECTIONS,
    "channel_lists": CHANNEL_LISTS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the schema of table ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])
