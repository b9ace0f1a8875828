"""Staging of the raw message table and the per-message derived columns.

Staging keeps rows with an id and a non-empty channel name (tested before
trimming), trims the channel, fills defaults and classifies channel and content.
Everything is a narrow projection: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.dates import sql_timestamp_text
from chanlake.functions.keys import surrogate_key
from chanlake.functions.text import first_matching_label

# Channel type by substrings of the lower-cased channel name; the first matching rule wins.
CHANNEL_TYPE_RULES: Sequence[tuple[str, Sequence[str]]] = (
    ("Medical", ("chemed", "medical")),
    ("Cosmetics", ("lobelia", "cosmetic")),
    ("Pharmaceutical", ("tikvah", "pharma")),
)
CHANNEL_TYPE_DEFAULT = "Other"
CHANNEL_TYPES = ("Medical", "Cosmetics", "Pharmaceutical", "Other")

# Content category by case-insensitive substrings of the message text; the first matching rule wins.
CONTENT_CATEGORY_RULES: Sequence[tuple[str, Sequence[str]]] = (
    ("Pricing", ("price", "birr", "etb")),
    ("Availability", ("available", "stock")),
    ("New Product", ("new", "arrival")),
    ("Promotion", ("discount", "sale", "promo")),
)
CONTENT_CATEGORY_DEFAULT = "General"

STAGED_COLUMNS = [
    "message_id",
    "channel_name",
    "message_date",
    "message_text",
    "has_media",
    "image_path",
    "views",
    "forwards",
    "replies",
    "scraped_at",
    "message_length",
    "channel_type",
]


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a message id and a channel name that is neither NULL nor ``''`` (untrimmed)."""
    return raw.filter(
        F.col("message_id").isNotNull() & F.col("channel_name").isNotNull() & (F.col("channel_name") != "")
    )


def channel_type(name, rules=CHANNEL_TYPE_RULES, default=CHANNEL_TYPE_DEFAULT):
    """Channel type of a channel-name column."""
    return first_matching_label(name, rules, default)


def content_category(text, rules=CONTENT_CATEGORY_RULES, default=CONTENT_CATEGORY_DEFAULT):
    """Content category of a message-text column."""
    return first_matching_label(text, rules, default)


def staged_messages(raw: DataFrame, channel_rules=CHANNEL_TYPE_RULES) -> DataFrame:
    """The staging view: valid rows, trimmed channel, defaults, text length and channel type."""
    trimmed = F.trim(F.col("channel_name"))
    text = F.coalesce(F.col("message_text"), F.lit(""))
    return valid_rows(raw).select(
        "message_id",
        trimmed.alias("channel_name"),
        "message_date",
        text.alias("message_text"),
        F.coalesce(F.col("has_media"), F.lit(False)).alias("has_media"),
        "image_path",
        F.coalesce(F.col("views"), F.lit(0)).alias("views"),
        F.coalesce(F.col("forwards"), F.lit(0)).alias("forwards"),
        F.coalesce(F.col("replies"), F.lit(0)).alias("replies"),
        "scraped_at",
        F.char_length(text).alias("message_length"),
        channel_type(trimmed, channel_rules).alias("channel_type"),
    )


def channel_types(staged: DataFrame) -> DataFrame:
    """One row per distinct staged channel name with its type."""
    return staged.select("channel_name", "channel_type").distinct()


def content_categories(staged: DataFrame) -> DataFrame:
    """Content category of each staged message."""
    return staged.select("message_id", content_category(F.col("message_text")).alias("content_category"))


def has_text(message_length):
    """Whether a message has text: its staged length is positive."""
    return message_length > 0


def total_engagement(views, forwards, replies):
    """Views plus forwards plus replies as a long, NULL counted as 0."""
    return (
        F.coalesce(views, F.lit(0)).cast("long")
        + F.coalesce(forwards, F.lit(0)).cast("long")
        + F.coalesce(replies, F.lit(0)).cast("long")
    )


def message_metrics(staged: DataFrame) -> DataFrame:
    """Per staged message: whether it has text, and total engagement."""
    return staged.select(
        "message_id",
        has_text(F.col("message_length")).alias("has_text"),
        total_engagement(F.col("views"), F.col("forwards"), F.col("replies")).alias("total_engagement"),
    )


def channel_key(channel_name):
    return surrogate_key(channel_name)


def date_key(date_col):
    """Key of a calendar date, hashed from its ``yyyy-MM-dd`` text."""
    return surrogate_key(F.date_format(date_col, "yyyy-MM-dd"))


def message_key(message_id, message_date):
    return surrogate_key(message_id, sql_timestamp_text(message_date))


def surrogate_keys(staged: DataFrame) -> DataFrame:
    """Channel, date and message keys of each dated staged message."""
    dated = staged.filter(F.col("message_date").isNotNull())
    return dated.select(
        "message_id",
        message_key(F.col("message_id"), F.col("message_date")).alias("message_key"),
        channel_key(F.col("channel_name")).alias("channel_key"),
        date_key(F.to_date("message_date")).alias("date_key"),
    )
