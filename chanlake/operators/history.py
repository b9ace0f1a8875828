"""Versions of posts over repeated fetches, with the times between which each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.text import strip_one_at

POST = ["channel_name", "message_id"]
#: The values whose change starts a new version, in the order that decides between fetches of the same time.
VALUES = ["views", "forwards", "replies", "message_date", "message_text", "has_media"]
HISTORY = (
    "channel_name string, message_id bigint, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "message_date timestamp_ntz, message_text string, has_media boolean, views int, forwards int, replies int, "
    "fetched array<timestamp_ntz>"
)


def post_fetches(posts: DataFrame) -> DataFrame:
    """Exported posts as observations: post, ``fetched_at`` and the values seen then."""
    return posts.select(
        strip_one_at(F.col("channel_name")).alias("channel_name"),
        F.col("id").alias("message_id"),
        "fetched_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "forwards")],
        F.coalesce("replies.replies", F.lit(0)).alias("replies"),
        F.col("date").alias("message_date"),
        F.coalesce("text", F.lit("")).alias("message_text"),
        F.col("media").isNotNull().alias("has_media"),
    )


def known_fetches(history: DataFrame) -> DataFrame:
    """The observations that versions were made of; each version lists the times at which it was seen."""
    return history.select(*POST, F.explode("fetched").alias("fetched_at"), *VALUES)


def post_versions(fetches: DataFrame) -> DataFrame:
    """The versions of each post, from all its observations, in any order and with any repeats.

    Of several observations of one time the greatest counts. A version starts where a value
    differs from the observation before, so one that arrives late can split an earlier version.
    """
    seen = F.max(F.struct(*VALUES)).alias("seen")
    # repeats shrink before the shuffle; what is left of a post are its distinct fetch times
    times = fetches.groupBy(*POST, "fetched_at").agg(seen)
    order = Window.partitionBy(*POST).orderBy("fetched_at")
    changed = F.lag("seen").over(order).isNull() | ~F.lag("seen").over(order).eqNullSafe(F.col("seen"))
    numbered = times.withColumn("_new", changed.cast("int")).withColumn("version", F.sum("_new").over(order).cast("int"))
    versions = numbered.groupBy(*POST, "version").agg(
        F.min("fetched_at").alias("valid_from"), F.first("seen").alias("seen"), F.sort_array(F.collect_list("fetched_at")).alias("fetched")
    )
    following = F.lead("valid_from").over(Window.partitionBy(*POST).orderBy("version"))
    return versions.select(
        *POST, "version", "valid_from", following.alias("valid_to"), *[f"seen.{c}" for c in VALUES], "fetched"
    ).select(*[field.split()[0] for field in HISTORY.split(", ")])
