"""Result files of image enrichment: CSV with JSON-encoded cells, nested JSON, and the run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.functions.detections import DETECTIONS_TYPE

#: Times in JSON files keep their microseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
#: Cells keep blanks at their ends, and quotes in them are doubled.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
CSV_COLUMNS = [
    "message_id",
    "channel",
    "image_path",
    "category",
    "is_medical",
    "total_detections",
    "object_counts",
    "top_objects_json",
]

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("image_path", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_medical", T.BooleanType()),
        T.StructField("object_counts", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("top_objects", DETECTIONS_TYPE),
        T.StructField("total_detections", T.IntegerType()),
        T.StructField("detections", DETECTIONS_TYPE),
        T.StructField("processed_at", T.TimestampNTZType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("total_images_processed", T.LongType()),
        T.StructField("categories", T.MapType(T.StringType(), T.LongType())),
        T.StructField("medical_images", T.LongType()),
        T.StructField("total_detections", T.LongType()),
        T.StructField("avg_detections_per_image", T.DoubleType()),
    ]
)


def results_csv_frame(enriched: DataFrame) -> DataFrame:
    """Enriched results in the CSV layout: flags as ``True``/``False``, nested cells as JSON text."""
    return enriched.select(
        F.col("message_id").cast("string").alias("message_id"),
        "channel",
        "image_path",
        "category",
        F.when(F.col("is_medical"), F.lit("True")).otherwise(F.lit("False")).alias("is_medical"),
        F.col("total_detections").cast("string").alias("total_detections"),
        F.to_json("object_counts").alias("object_counts"),
        F.to_json("top_objects").alias("top_objects_json"),
    )


def write_results_csv(enriched: DataFrame, path: str) -> None:
    """Write results as CSV with a header; quotes inside cells are doubled so any text round-trips."""
    results_csv_frame(enriched).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a results CSV back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", True)
        .csv(path)
    )


def write_results_json(enriched: DataFrame, path: str) -> None:
    """Write nested results as JSON Lines."""
    enriched.select(*[f.name for f in ENRICHED_SCHEMA.fields]).write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def read_results_json(spark: SparkSession, path: str) -> DataFrame:
    """Read nested results back with their explicit schema."""
    return spark.read.schema(ENRICHED_SCHEMA).options(**JSON_OPTIONS).json(path)


def write_summary_json(summary: DataFrame, path: str) -> None:
    summary.coalesce(1).write.mode("errorifexists").json(path)


def read_summary_json(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).json(path)
