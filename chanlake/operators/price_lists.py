"""Price lists inside posts, as a catalogue of current prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.defaults import DEFAULT_AS_OF
from chanlake.functions.dates import ntz_literal
from chanlake.functions.text import fold_ascii

#: A line that offers an item: list number if any, name, dash between white space, amount in birr.
OFFER_PATTERN = (
    r"(?s)^[ \t]*(?:[0-9]+\.[ \t]+)?([^ \t].*?)(?<![ \t])[ \t]+[-–—][ \t]+"
    r"([0-9](?:,?[0-9]){0,14})[ \t]*(?:[bB][iI][rR][rR]|[eE][tT][bB]|ብር)"
)


def price_list_catalog(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each channel's current price per listed item, next to the item's lowest current price in any channel.

    Every line of a post can offer one item. The current price is that of the channel's latest
    post with the item, the lowest if that post names several; ``posts`` counts the posts with
    it. Items and channels are compared without the case of A-Z and without spare white space.
    Posts that are undated, dated after ``as_of`` or without a channel name are ignored.

    A post's repeated items are merged within its row, so only one shuffle carries offers; the
    second carries one row per item and channel.
    """

    def offer(line):
        name = F.regexp_replace(F.regexp_extract(line, OFFER_PATTERN, 1), "[ \t]+", " ")
        amount = F.regexp_replace(F.regexp_extract(line, OFFER_PATTERN, 2), ",", "")
        return F.struct(fold_ascii(name).alias("item"), amount.try_cast("long").alias("price"))

    offers = F.filter(F.transform(F.split("message_text", "\n"), offer), lambda o: o["price"].isNotNull())
    posts = (
        raw.where(F.col("message_date") <= ntz_literal(as_of))
        .select(fold_ascii(F.trim("channel_name")).alias("channel_name"), "message_date", "message_id", F.sort_array(offers).alias("offers"))
        .where("channel_name != ''")
    )
    # in order of item and price, an item's first offer is its cheapest
    cheapest = F.filter("offers", lambda o, i: (i == 0) | (F.get("offers", i - 1)["item"] != o["item"]))
    latest = F.max(F.struct("message_date", "message_id", (-F.col("price")).alias("discount")))
    return (
        posts.select("channel_name", "message_date", "message_id", F.inline(cheapest))
        .groupBy("item", "channel_name")
        .agg(latest.alias("latest"), F.count("*").alias("posts"))
        .select(
            "item",
            "channel_name",
            (-F.col("latest.discount")).alias("price"),
            F.col("latest.message_date").alias("offered_at"),
            "posts",
        )
        .withColumn("lowest_price", F.min("price").over(Window.partitionBy("item")))
    )
