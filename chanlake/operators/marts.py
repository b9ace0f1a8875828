"""The star schema: channel and date dimensions, the message fact and the image-detection fact.

Dimension keys are MD5 hashes of the values the dimensions are keyed on, so a fact
row's keys are computed from its own columns. The message fact therefore needs no
join with its dimensions at all: the left joins of a classic star build would only
look up the same hash, and every dated staged row's channel and day are in the
dimensions by construction (the relationship checks verify it). That removes two
shuffles or broadcasts from the largest table build.

The image-detection fact joins two large tables on ``message_id``; it projects the
message fact down to the seven columns it needs before the shuffle and relies on
adaptive execution to split a skewed key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.defaults import DEFAULT_AS_OF
from chanlake.functions.dates import ntz_literal, whole_days_between
from chanlake.functions.detections import category_label, medical_label
from chanlake.functions.numeric import mean_half_up, ratio_half_up
from chanlake.operators.staging import (
    channel_key,
    content_category,
    date_key,
    has_text,
    message_key,
    total_engagement,
)


def _cadence(first, last, total_posts):
    days_active = (whole_days_between(first, last) + F.lit(1)).cast("int")
    posts_per_day = F.coalesce(ratio_half_up(total_posts, days_active), total_posts.cast("double"))
    return days_active, posts_per_day


def dim_channels(staged: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per trimmed channel name: type, first and last post, counts, mean views and cadence."""
    per_channel = staged.groupBy("channel_name").agg(
        F.max("channel_type").alias("channel_type"),
        F.min("message_date").alias("first_post_date"),
        F.max("message_date").alias("last_post_date"),
        F.count(F.lit(1)).alias("total_posts"),
        F.sum("views").alias("_views"),
    )
    days_active, posts_per_day = _cadence(
        F.col("first_post_date"), F.col("last_post_date"), F.col("total_posts")
    )
    return per_channel.select(
        channel_key(F.col("channel_name")).alias("channel_key"),
        "channel_name",
        "channel_type",
        "first_post_date",
        "last_post_date",
        "total_posts",
        mean_half_up(F.col("_views"), F.col("total_posts"), default=None).alias("avg_views"),
        days_active.alias("days_active"),
        posts_per_day.alias("posts_per_day"),
        ntz_literal(as_of).alias("updated_at"),
    )


def channel_cadence(dim: DataFrame) -> DataFrame:
    """Active days and posts per active day of each channel of the channel dimension."""
    return dim.select("channel_name", "days_active", "posts_per_day")


def date_spine(staged: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last dated staged message.

    One global min/max aggregate (partial per task), then the days are generated
    from that single row; the output size is the span in days, not the data size.
    """
    bounds = staged.filter(F.col("message_date").isNotNull()).agg(
        F.min(F.to_date("message_date")).alias("lo"), F.max(F.to_date("message_date")).alias("hi")
    )
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_full")
    )


def dim_dates(spine: DataFrame) -> DataFrame:
    """Calendar attributes of every spine day."""
    d = F.col("date_full")
    dow = F.dayofweek(d) - F.lit(1)
    weekend = dow.isin(0, 6)
    return spine.select(
        date_key(d).alias("date_key"),
        d.alias("date_full"),
        (F.unix_date(d).cast("long") * F.lit(86400)).alias("date_epoch"),
        F.dayofyear(d).alias("day_of_year"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_number"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        weekend.alias("is_weekend"),
        F.trunc(d, "month").alias("first_day_of_month"),
        F.last_day(d).alias("last_day_of_month"),
        F.when(weekend, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"),
    )


def fct_messages(staged: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per dated staged message with dimension keys, metrics and content category."""
    dated = staged.filter(F.col("message_date").isNotNull())
    return dated.select(
        message_key(F.col("message_id"), F.col("message_date")).alias("message_key"),
        "message_id",
        channel_key(F.col("channel_name")).alias("channel_key"),
        date_key(F.to_date("message_date")).alias("date_key"),
        "message_text",
        "message_length",
        "views",
        "forwards",
        "replies",
        "has_media",
        "image_path",
        has_text(F.col("message_length")).alias("has_text"),
        total_engagement(F.col("views"), F.col("forwards"), F.col("replies")).alias("total_engagement"),
        content_category(F.col("message_text")).alias("content_category"),
        ntz_literal(as_of).alias("updated_at"),
    )


FCT_IMAGE_DETECTION_COLUMNS = [
    "detection_id",
    "message_id",
    "channel_key",
    "date_key",
    "views",
    "forwards",
    "replies",
    "total_engagement",
    "image_path",
    "image_category",
    "is_medical",
    "total_detections",
    "object_counts",
    "top_objects",
    "category_label",
    "medical_flag",
    "processed_at",
]


def fct_image_detections(detection_table: DataFrame, facts: DataFrame) -> DataFrame:
    """Each detection-table row with its message's keys and engagement (NULL when absent) and labels."""
    engagement = facts.select(
        "message_id", "channel_key", "date_key", "views", "forwards", "replies", "total_engagement"
    )
    joined = detection_table.join(engagement, on="message_id", how="left")
    return joined.select(
        "detection_id",
        "message_id",
        "channel_key",
        "date_key",
        "views",
        "forwards",
        "replies",
        "total_engagement",
        "image_path",
        F.col("category").alias("image_category"),
        "is_medical",
        "total_detections",
        "object_counts",
        "top_objects",
        category_label(F.col("category")).alias("category_label"),
        medical_label(F.col("is_medical")).alias("medical_flag"),
        "processed_at",
    )


def engagement_by_image_type(image_facts: DataFrame) -> DataFrame:
    """Per image category: images, matched images, mean views and engagement, medical images."""
    return (
        image_facts.groupBy("image_category")
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.count("total_engagement").alias("matched_images"),
            F.avg("views").alias("avg_views"),
            F.avg("total_engagement").alias("avg_engagement"),
            F.count_if(F.coalesce(F.col("is_medical"), F.lit(False))).alias("medical_images"),
        )
        .orderBy("image_category")
    )


def refreshed_mart(stored: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """The rows of a mart before and after a refresh, matched by key, with what became of each.

    ``change`` is ``added``, ``removed``, ``changed`` or NULL. Rows are compared on all columns
    but ``updated_at``; an unchanged row keeps the time of the version that is stored. The
    columns of a removed row are those it had.
    """
    values = [c for c in current.columns if c not in (key, "updated_at")]
    has_time = "updated_at" in current.columns

    def packed(table: DataFrame, name: str) -> DataFrame:
        since = F.col("updated_at") if has_time else F.lit(None)
        return table.select(key, F.struct(*values).alias(name), since.alias(f"{name}_since"))

    both = packed(stored, "_old").join(packed(current, "_new"), key, "full")
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    )
    out = both.withColumns({"change": change, "_row": F.coalesce("_new", "_old")})
    since = F.when(change.isNull(), F.col("_old_since")).otherwise(F.col("_new_since"))
    columns = [key, *[F.col(f"_row.{c}").alias(c) for c in values], *([since.alias("updated_at")] if has_time else [])]
    return out.select(*columns, "change")
