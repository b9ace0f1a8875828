"""How much of what was exported reached each stage of a run, per channel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.paths import image_channel
from chanlake.functions.text import channel_identity
from chanlake.operators import images, ingest
from chanlake.sources import lake

STAGES = ("exported", "in_lake", "stored")


def load_coverage_by_channel(
    posts: DataFrame, lake_files: DataFrame, raw: DataFrame, image_files: DataFrame, detections: DataFrame
) -> DataFrame:
    """Posts and images of each channel that reached, or miss, each stage.

    All three sources of posts become one table of tagged posts, which a single aggregation
    reduces to one row per post and a second one to one row per channel, instead of a join
    for each pair of sources. A post is missing in the store also when another channel's post
    holds its id. Repeated rows and files change nothing; ids that are NULL or 0 are ignored.
    Channels with neither an exported nor a lake post are left out.
    """

    def tagged(rows: DataFrame, name: Column, message_id: str, stage: str) -> DataFrame:
        return rows.where(F.col(message_id) != 0).select(
            channel_identity(name).alias("channel_name"),
            F.col(message_id).alias("message_id"),
            *[F.lit(stage == s).alias(s) for s in STAGES],
        )

    sources = [
        tagged(posts, F.col("channel_name"), "id", "exported"),
        tagged(lake.scan_lake(lake_files), lake.file_channel(F.col("path")), "message_id", "in_lake"),
        tagged(raw, F.col("channel_name"), "message_id", "stored"),
    ]
    each = reduce(DataFrame.unionByName, sources).groupBy("channel_name", "message_id").agg(*[F.bool_or(s).alias(s) for s in STAGES])
    zero = F.lit(0).cast("long")
    counted = each.groupBy("channel_name").agg(
        F.count_if("exported").alias("exported_posts"),
        F.count_if(F.col("exported") & ~F.col("in_lake")).alias("missing_in_lake"),
        F.count_if("in_lake").alias("lake_posts"),
        F.count_if(F.col("in_lake") & ~F.col("stored")).alias("missing_in_store"),
        zero.alias("images_missing"),
        zero.alias("images_pending"),
    )
    missing = ingest.media_manifest(posts, image_files).select(channel_identity(F.col("channel_name")).alias("channel_name"), F.lit(0).alias("pending"))
    pending = images.pending_detection_images(image_files, detections).select("path").distinct()
    pictures = missing.unionByName(pending.select(channel_identity(image_channel(F.col("path"))).alias("channel_name"), F.lit(1).alias("pending")))
    pictures = pictures.groupBy("channel_name").agg(
        *[zero.alias(c) for c in ("exported_posts", "missing_in_lake", "lake_posts", "missing_in_store")],
        F.count_if(F.col("pending") == 0).alias("images_missing"),
        F.count_if(F.col("pending") == 1).alias("images_pending"),
    )
    sums = [F.sum(c).cast("long").alias(c) for c in counted.columns[1:]]
    return counted.unionByName(pictures).groupBy("channel_name").agg(*sums).where("exported_posts > 0 or lake_posts > 0")
