"""Image enrichment: detector output to one enriched result per processed image.

All per-image work is a single projection of higher-order array expressions, so
enrichment is map-only; only the run summary and the detection table's sequential
ids need a shuffle, and both aggregate before shuffling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.functions import detections as det
from chanlake.functions.paths import numeric_stem, parent_dir_name, slash_path
from chanlake.sources.storage import materialize, range_tasks

# Image file endings the detector reads (case-sensitive).
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".gif", ".bmp")


def image_keys(detections: DataFrame) -> DataFrame:
    """Channel (parent folder) and message id (numeric file stem, else NULL) of each image path."""
    path = F.col("image_path")
    return detections.select("image_path", parent_dir_name(path).alias("channel"), numeric_stem(path).alias("message_id"))


def confidence_filter(detections: DataFrame, threshold: float = det.DEFAULT_CONFIDENCE_THRESHOLD) -> DataFrame:
    """Detections above the threshold, in order."""
    return detections.select(
        "image_path", "processed_at", det.keep_confident(F.col("detections"), threshold).alias("detections")
    )


def classify_images(filtered: DataFrame) -> DataFrame:
    return filtered.select("image_path", "processed_at", det.image_category(F.col("detections")).alias("category"))


def medical_flags(filtered: DataFrame) -> DataFrame:
    return filtered.select("image_path", "processed_at", det.has_medical_object(F.col("detections")).alias("is_medical"))


def object_counts(filtered: DataFrame) -> DataFrame:
    return filtered.select(
        "image_path",
        "processed_at",
        det.class_counts(F.col("detections")).alias("object_counts"),
        F.size("detections").alias("total_detections"),
    )


def top_objects(filtered: DataFrame) -> DataFrame:
    return filtered.select("image_path", "processed_at", det.top_detections(F.col("detections")).alias("top_objects"))


def object_classes(filtered: DataFrame) -> DataFrame:
    return filtered.select(
        "image_path", "processed_at", det.distinct_classes(F.col("detections")).alias("object_classes")
    )


ENRICHED_COLUMNS = [
    "image_path",
    "channel",
    "message_id",
    "category",
    "is_medical",
    "object_counts",
    "top_objects",
    "total_detections",
    "detections",
    "processed_at",
]


def _enriched_all(detections: DataFrame, threshold: float) -> DataFrame:
    path = F.col("image_path")
    kept = det.keep_confident(F.col("detections"), threshold)
    staged = detections.select(
        "image_path",
        parent_dir_name(path).alias("channel"),
        numeric_stem(path).alias("message_id"),
        kept.alias("detections"),
        "processed_at",
    )
    d = F.col("detections")
    return staged.select(
        "image_path",
        "channel",
        "message_id",
        det.image_category(d).alias("category"),
        det.has_medical_object(d).alias("is_medical"),
        det.class_counts(d).alias("object_counts"),
        det.top_detections(d).alias("top_objects"),
        F.size(d).alias("total_detections"),
        "detections",
        "processed_at",
    )


def enrich_images(detections: DataFrame, threshold: float = det.DEFAULT_CONFIDENCE_THRESHOLD) -> DataFrame:
    """One enriched result per detector row whose file name is a message id."""
    return _enriched_all(detections, threshold).filter(F.col("message_id").isNotNull())


def enrichment_rejects(detections: DataFrame) -> DataFrame:
    """Detector rows whose file name is not a message id, with the reason."""
    return (
        image_keys(detections)
        .filter(F.col("message_id").isNull())
        .select("image_path", "channel", F.lit("non_numeric_name").alias("reason"))
    )


def detection_summary(enriched: DataFrame) -> DataFrame:
    """Run summary: images, images per category, medical images, detections and mean per image.

    Aggregates per category first (at most a handful of rows), then folds those
    rows into one, so the category map never collects more than one entry per
    category.
    """
    per_category = enriched.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("is_medical"), F.lit(False))).alias("medical"),
        F.sum("total_detections").alias("detections"),
    )
    totals = per_category.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_images_processed"),
        F.map_from_entries(
            F.coalesce(
                F.array_sort(F.collect_list(F.struct(F.col("category"), F.col("n")))),
                F.array().cast("array<struct<category:string,n:bigint>>"),
            )
        ).alias("categories"),
        F.coalesce(F.sum("medical"), F.lit(0)).cast("long").alias("medical_images"),
        F.coalesce(F.sum("detections"), F.lit(0)).cast("long").alias("total_detections"),
    )
    return totals.select(
        "total_images_processed",
        "categories",
        "medical_images",
        "total_detections",
        F.coalesce(
            F.try_divide(F.col("total_detections").cast("double"), F.col("total_images_processed").cast("double")),
            F.lit(0.0),
        ).alias("avg_detections_per_image"),
    )


def detection_labels(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        "image_path",
        "processed_at",
        "category",
        det.category_label(F.col("category")).alias("category_label"),
        det.medical_label(F.col("is_medical")).alias("medical_flag"),
    )


DETECTION_TABLE = T.StructType(
    [
        T.StructField("detection_id", T.LongType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("channel_name", T.StringType()),
        T.StructField("image_path", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("is_medical", T.BooleanType()),
        T.StructField("total_detections", T.IntegerType()),
        T.StructField("object_counts", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("top_objects", det.DETECTIONS_TYPE),
        T.StructField("processed_at", T.TimestampNTZType()),
    ]
)
DETECTION_TABLE_COLUMNS = [f.name for f in DETECTION_TABLE.fields]


def sequential_ids(df: DataFrame, order: list[str], start_after, id_col: str) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` after ``start_after``, without a single-partition window.

    Rows are range-partitioned and sorted on ``order``, and each row's partition
    and place in it are stored with it in a materialized table, so they are fixed
    even if tasks are recomputed; each partition counts its rows, a running sum over
    those counts (one row per partition) gives each partition's offset, and a row's
    id is offset plus its place inside the partition.
    """
    sorted_df = (
        df.repartitionByRange(range_tasks(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    sorted_df = materialize(sorted_df)
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = sorted_df.join(F.broadcast(offsets), on="_part", how="inner")
    return numbered.withColumn(
        id_col, (F.lit(start_after).cast("long") + F.col("_offset") + local_index + F.lit(1)).cast("long")
    ).drop("_part", "_mono", "_offset")


def detection_rows(enriched: DataFrame) -> DataFrame:
    """Enriched results in the detection table's layout, before ids are assigned.

    Aggregates over the detection table (images per category, engagement by image
    type) can use these rows directly and skip the ordering that ids need.
    """
    return enriched.select(
        "message_id",
        F.col("channel").alias("channel_name"),
        "image_path",
        "category",
        "is_medical",
        "total_detections",
        "object_counts",
        "top_objects",
        "processed_at",
    )


def numbered_detections(enriched: DataFrame, last_id: int = 0) -> DataFrame:
    """Enriched results as new rows of the detection table, with the ids after ``last_id``."""
    numbered = sequential_ids(detection_rows(enriched), ["processed_at", "image_path"], last_id, "detection_id")
    return numbered.select(*DETECTION_TABLE_COLUMNS)


def latest_per_image(table: DataFrame) -> DataFrame:
    """Keep, per image path with backslashes read as ``/``, the row with the latest ``processed_at``.

    A max-by aggregate, so a path processed very many times is reduced map-side
    before the shuffle.
    """
    keyed = table.withColumn("_path", slash_path(F.col("image_path")))
    winner = F.max_by(F.struct(*[F.col(c) for c in table.columns]), F.struct("processed_at", "detection_id"))
    return keyed.groupBy("_path").agg(winner.alias("_row")).select("_row.*")


def image_scan(files: DataFrame, extensions=IMAGE_EXTENSIONS) -> DataFrame:
    """Stored image files the detector reads: a known ending (case-sensitive) and a positive length."""
    ending = None
    for ext in extensions:
        hit = F.col("path").endswith(ext)
        ending = hit if ending is None else (ending | hit)
    return files.filter(ending & (F.col("length") > 0)).select("path", "length")


def pending_detection_images(files: DataFrame, detections: DataFrame) -> DataFrame:
    """Scanned images that no detector row names, so a rerun processes only new files.

    A detector path names image ``p`` when it equals ``p`` or ends with ``/p``. Each
    detector path is expanded into its suffixes that start after a ``/`` (a few per
    path), so the match is an equi anti-join on the path instead of a pairwise scan.
    """
    scanned = image_scan(files)
    normalized = detections.select(slash_path(F.col("image_path")).alias("_p"))
    parts = F.split(F.col("_p"), "/")
    suffixes = normalized.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.size(parts)),
                lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + 1), "/"),
            )
        ).alias("path")
    ).distinct()
    return scanned.join(suffixes, on="path", how="left_anti")


DETECTOR_OUTPUT = T.StructType(
    [
        T.StructField("image_path", T.StringType()),
        T.StructField("detections", det.DETECTIONS_TYPE),
        T.StructField("processed_at", T.TimestampNTZType()),
        T.StructField("model", T.StringType()),
    ]
)

Detector = Callable[[bytes], list[dict]]


def detect_objects(
    images: DataFrame, detector_factory: Callable[[], Detector], model_name: str = "detector"
) -> DataFrame:
    """Run a detector over stored images in parallel, one Arrow batch at a time.

    ``images`` has ``path`` and ``content`` (the ``binaryFile`` layout).
    ``detector_factory`` is called once per task to load the model; the detector
    maps image bytes to a list of ``{class_id, class, confidence, bbox}`` dicts.
    An image the detector fails on gets no detections instead of failing the task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = detector_factory()
        for batch in batches:
            found = []
            for content in batch["content"]:
                try:
                    found.append(list(detector(bytes(content))))
                except Exception:
                    found.append([])
            yield pd.DataFrame(
                {
                    "image_path": batch["path"],
                    "detections": found,
                    "processed_at": pd.Timestamp.now(tz="UTC").tz_localize(None),
                    "model": model_name,
                }
            )

    return images.select("path", "content").mapInPandas(run, DETECTOR_OUTPUT)


def image_types_by_channel(enriched: DataFrame) -> DataFrame:
    """Per channel: images by category, medical images and the promotional share in percent.

    Each image counts once, with its latest detector run (paths compared with
    backslashes read as ``/``), so rerunning the detector does not inflate counts.
    One aggregation over the channel after a max-by per image; both aggregate
    map-side first.
    """
    from chanlake.functions.numeric import ratio_half_up

    latest = (
        enriched.withColumn("_path", slash_path(F.col("image_path")))
        .groupBy("_path")
        .agg(F.max_by(F.struct("channel", "category", "is_medical"), F.struct("processed_at", "image_path")).alias("_r"))
        .select("_r.*")
    )
    counts = latest.groupBy("channel").agg(
        F.count(F.lit(1)).alias("images"),
        *[F.count_if(F.col("category") == c).alias(c) for c in ("promotional", "product_display", "lifestyle", "other")],
        F.count_if(F.coalesce(F.col("is_medical"), F.lit(False))).alias("medical_images"),
    )
    return counts.select(
        "channel",
        "images",
        "promotional",
        "product_display",
        "lifestyle",
        "other",
        "medical_images",
        ratio_half_up(F.col("promotional") * F.lit(100), F.col("images")).alias("promotional_share"),
    ).orderBy(F.desc("images"), "channel")
