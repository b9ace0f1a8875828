"""Reports over the raw message table.

Every report is one lazy plan: a scan with pushed filters and pruned columns, at
most one aggregation shuffle (partial aggregation first, so a channel holding a
large share of the rows never lands whole in one task), and a top-k or a small
final ordering. Ranking windows only ever run over already-aggregated rows whose
number is bounded by the term list or the number of days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chanlake.defaults import DEFAULT_AS_OF, DEFAULT_DAYS
from chanlake.functions.dates import ntz_literal
from chanlake.functions.numeric import mean_half_up, ratio_half_up
from chanlake.functions.text import contains_ascii_ci, fold_ascii, fold_ascii_text, matches_search

# Product terms of the product reports, in tie-break order.
PRODUCT_TERMS = (
    "Paracetamol",
    "Ibuprofen",
    "Amoxicillin",
    "Vitamin",
    "Omega",
    "Lotion",
    "Shampoo",
    "Cream",
    "Serum",
    "Antibiotic",
    "Painkiller",
    "Multivitamin",
)
# The terms counted by the keyword summary.
MAIN_PRODUCT_TERMS = PRODUCT_TERMS[:7]

# A price: digits, optionally grouped in thousands by commas, then optional spaces and a currency (birr, ETB or ብር).
PRICE_PATTERN = r"(\d{1,3}(?:,\d{3})+|\d+) *(?i:birr|etb|ብር)"


def _check_range(name: str, value: int, low: int, high: int) -> None:
    if not isinstance(value, int) or not low <= value <= high:
        raise ValueError(f"{name} must be an integer from {low} to {high}, got {value!r}")


def _window_start(as_of: dt.datetime, days: int) -> dt.datetime:
    """Midnight of the day ``days`` before the as-of date: the inclusive lower bound of a trailing window."""
    first_day = as_of.date() - dt.timedelta(days=days)
    return dt.datetime.combine(first_day, dt.time())


def trailing_days(raw: DataFrame, days: int = DEFAULT_DAYS, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Messages dated on or after the date of ``as_of`` minus ``days``, with no upper bound.

    The bound is a timestamp literal on ``message_date`` itself, so it reaches the
    Parquet scan as a pushed filter.
    """
    _check_range("days", days, 1, 30)
    return raw.filter(F.col("message_date") >= ntz_literal(_window_start(as_of, days))).select(
        "message_id", "message_date"
    )


def keyword_filter(raw: DataFrame, q: str, channel: str | None = None, literal: bool = False) -> DataFrame:
    """Messages whose text matches the search ``q`` (``%`` and ``_`` wildcards unless ``literal``), optionally in one channel."""
    if not q:
        raise ValueError("q must be non-empty")
    cond = matches_search(F.col("message_text"), q, literal)
    if channel:
        cond = (F.col("channel_name") == F.lit(channel)) & cond
    return raw.filter(cond).select("message_id", "channel_name")


def message_stats(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Totals with and without media, mean views (half-up, 2 places) and the report time."""
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.sum(F.coalesce(F.col("has_media"), F.lit(False)).cast("int")).cast("long").alias("with_media"),
        F.sum("views").alias("views_sum"),
        F.count("views").alias("views_n"),
    )
    return agg.select(
        "total_messages",
        "with_media",
        (F.col("total_messages") - F.col("with_media")).alias("without_media"),
        mean_half_up(F.col("views_sum"), F.col("views_n")).alias("average_views"),
        ntz_literal(as_of).alias("last_updated"),
    )


def channel_counts(raw: DataFrame) -> DataFrame:
    """Rows per channel name as stored, largest first."""
    return raw.groupBy("channel_name").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc("channel_name")
    )


def channel_summary(raw: DataFrame) -> DataFrame:
    """Per channel name: rows, unrounded mean views and media rows, largest first."""
    return (
        raw.groupBy("channel_name")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.avg("views").alias("avg_views"),
            F.count_if(F.coalesce(F.col("has_media"), F.lit(False))).alias("media_count"),
        )
        .orderBy(F.desc("count"), F.asc("channel_name"))
    )


def term_mentions(raw: DataFrame, terms: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (message, matching term): ``position``, ``product`` and the ``extra`` columns.

    Every term is tested in one pass over the rows; a message counts once per term.
    """
    folded = fold_ascii(F.col("message_text"))
    candidates = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(t).alias("product"), F.lit(fold_ascii_text(t)).alias("needle"))
            for i, t in enumerate(terms)
        ]
    )
    hits = F.filter(candidates, lambda t: F.coalesce(F.contains(F.col("_folded"), t["needle"]), F.lit(False)))
    return (
        raw.select(*extra, folded.alias("_folded"))
        .filter(F.col("_folded").isNotNull())
        .select(*extra, F.explode(hits).alias("_term"))
        .select(F.col("_term.position").alias("position"), F.col("_term.product").alias("product"), *extra)
    )


def mention_totals(raw: DataFrame, terms: Sequence[str] = PRODUCT_TERMS, by: Sequence[str] = ()) -> DataFrame:
    """Mentions and views of each term, for all rows or per value of the columns ``by``."""
    mentions = term_mentions(raw, terms, ["views", *by]).groupBy("position", "product", *by)
    return mentions.agg(F.count(F.lit(1)).alias("mentions"), F.sum("views").alias("_s"), F.count("views").alias("_n"))


def ranked_products(totals: DataFrame, limit: int, by: Sequence[str] = ()) -> DataFrame:
    """The most mentioned terms of :func:`mention_totals`, ranked within each value of ``by``."""
    _check_range("limit", limit, 1, 50)
    # At most one row per term reaches each window.
    ranking = Window.partitionBy(*by).orderBy(F.desc("mentions"), F.asc("position"))
    return totals.select(
        *by,
        F.row_number().over(ranking).alias("rank"),
        "product",
        "mentions",
        mean_half_up(F.col("_s"), F.col("_n")).alias("avg_views"),
        F.count(F.lit(1)).over(Window.partitionBy(*by)).cast("int").alias("total_products_mentioned"),
    ).filter(F.col("rank") <= limit)


def top_products(
    raw: DataFrame, limit: int = 10, channel: str | None = None, terms: Sequence[str] = PRODUCT_TERMS
) -> DataFrame:
    """Most mentioned product terms with mean views of the mentioning posts."""
    source = raw.filter(F.col("channel_name") == F.lit(channel)) if channel else raw
    return ranked_products(mention_totals(source, terms), limit).orderBy("rank")


def keyword_mentions(raw: DataFrame, terms: Sequence[str] = MAIN_PRODUCT_TERMS) -> DataFrame:
    """Post counts of the main product terms, in list order, zero counts omitted."""
    return (
        term_mentions(raw, terms)
        .groupBy("position", "product")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .select(F.col("position").cast("int").alias("position"), "product", "mentions")
        .orderBy("position")
    )


def product_engagement(raw: DataFrame, terms: Sequence[str] = PRODUCT_TERMS) -> DataFrame:
    """Per product term: mentions, mean views and mean forwards (half-up, 2 places) of the mentioning posts."""
    return (
        term_mentions(raw, terms, ["views", "forwards"])
        .groupBy("position", "product")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.sum("views").alias("_vs"),
            F.count("views").alias("_vn"),
            F.sum("forwards").alias("_fs"),
            F.count("forwards").alias("_fn"),
        )
        .orderBy("position")
        .select(
            "product",
            "mentions",
            mean_half_up(F.col("_vs"), F.col("_vn")).alias("avg_views"),
            mean_half_up(F.col("_fs"), F.col("_fn")).alias("avg_forwards"),
        )
    )


def first_price(text: Column) -> Column:
    """The first advertised amount in a text as a long, NULL when there is none."""
    amount = F.regexp_extract(text, PRICE_PATTERN, 1)
    return F.when(amount != "", F.regexp_replace(amount, ",", "").try_cast("long"))


def product_prices_by_channel(raw: DataFrame, terms: Sequence[str] = PRODUCT_TERMS) -> DataFrame:
    """Per product term and channel: priced mentioning posts and their min, mean and max price."""
    priced = raw.select("channel_name", "message_text", first_price(F.col("message_text")).alias("price")).filter(
        F.col("price").isNotNull()
    )
    return (
        term_mentions(priced, terms, ["channel_name", "price"])
        .groupBy("position", "product", "channel_name")
        .agg(
            F.count(F.lit(1)).alias("priced_posts"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("avg_price"),
            F.max("price").alias("max_price"),
        )
        .orderBy("position", "channel_name")
        .select("product", "channel_name", "priced_posts", "min_price", "avg_price", "max_price")
    )


def price_changes_by_product(raw: DataFrame, terms: Sequence[str] = PRODUCT_TERMS) -> DataFrame:
    """Per product term and channel name: first and latest advertised price and the change in percent.

    Over dated posts naming the term with a price (as in the price report). First
    and latest are by post date, ties by message id; ``change_pct`` is
    ``100 * (latest - first) / first`` rounded half-up to 2 places, NULL when the
    first price is 0. One aggregation, partial per task.
    """
    priced = raw.filter(F.col("message_date").isNotNull()).select(
        "channel_name", "message_text", "message_date", "message_id", first_price(F.col("message_text")).alias("price")
    ).filter(F.col("price").isNotNull())
    order = F.struct(F.col("message_date"), F.col("message_id"))
    per_term = (
        term_mentions(priced, terms, ["channel_name", "message_date", "message_id", "price"])
        .groupBy("position", "product", "channel_name")
        .agg(
            F.count(F.lit(1)).alias("priced_posts"),
            F.min("message_date").alias("first_date"),
            F.max("message_date").alias("latest_date"),
            F.min_by("price", order).alias("first_price"),
            F.max_by("price", order).alias("latest_price"),
        )
    )
    change = F.col("latest_price") - F.col("first_price")
    return per_term.orderBy("position", "channel_name").select(
        "product",
        "channel_name",
        "priced_posts",
        "first_date",
        "first_price",
        "latest_date",
        "latest_price",
        change.alias("change"),
        ratio_half_up(change * F.lit(100), F.col("first_price")).alias("change_pct"),
    )


def _messages_on(raw: DataFrame, days: int, as_of: dt.datetime) -> DataFrame:
    _check_range("days", days, 1, 30)
    return raw.filter(F.col("message_date") >= ntz_literal(_window_start(as_of, days)))


def daily_activity(raw: DataFrame, days: int, as_of: dt.datetime, by: Sequence[str] = ()) -> DataFrame:
    """Posts and unrounded mean views per day of the trailing window, for all rows or per value of ``by``."""
    daily = _messages_on(raw, days, as_of).groupBy(*by, F.to_date("message_date").alias("date"))
    return daily.agg(F.count(F.lit(1)).alias("messages"), F.avg("views").alias("avg_views"))


def channel_daily_activity(
    raw: DataFrame, channel: str, days: int = DEFAULT_DAYS, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One channel's posts and unrounded mean views per day in the trailing window, newest first."""
    return daily_activity(raw.filter(F.col("channel_name") == F.lit(channel)), days, as_of).orderBy(F.desc("date"))


def channel_activity_summary(raw: DataFrame, channel: str) -> DataFrame:
    """All-time summary of one channel; no rows for an unknown channel."""
    return activity_summaries(raw.filter(F.col("channel_name") == F.lit(channel)))


def activity_summaries(raw: DataFrame) -> DataFrame:
    """All-time summary of every channel name."""
    return (
        raw.groupBy("channel_name")
        .agg(
            F.count(F.lit(1)).alias("total_messages"),
            F.sum("views").alias("_s"),
            F.count("views").alias("_n"),
            F.max("views").alias("_max"),
            F.count_if(F.coalesce(F.col("has_media"), F.lit(False))).alias("media_count"),
        )
        .select(
            F.col("channel_name").alias("channel"),
            "total_messages",
            mean_half_up(F.col("_s"), F.col("_n")).alias("avg_views"),
            F.coalesce(F.col("_max"), F.lit(0)).alias("max_views"),
            "media_count",
        )
    )


def visual_overall(raw: DataFrame) -> DataFrame:
    """Counts and mean views of posts with and without media (NULL media counts as without)."""
    media = F.coalesce(F.col("has_media"), F.lit(False))
    views_with = F.when(media, F.col("views"))
    views_without = F.when(~media, F.col("views"))
    agg = raw.agg(
        F.count_if(media).alias("with_media"),
        F.count_if(~media).alias("without_media"),
        F.sum(views_with).alias("_ws"),
        F.count(views_with).alias("_wn"),
        F.sum(views_without).alias("_os"),
        F.count(views_without).alias("_on"),
        F.sum("views").alias("_as"),
        F.count("views").alias("_an"),
    )
    return agg.select(
        "with_media",
        "without_media",
        mean_half_up(F.col("_ws"), F.col("_wn")).alias("avg_views_with_media"),
        mean_half_up(F.col("_os"), F.col("_on")).alias("avg_views_without_media"),
        mean_half_up(F.col("_as"), F.col("_an")).alias("avg_views_all"),
    )


def visual_by_channel(raw: DataFrame) -> DataFrame:
    """Per channel name: rows, media rows and media share in percent, highest share first."""
    return (
        raw.groupBy("channel_name")
        .agg(
            F.count(F.lit(1)).alias("total_messages"),
            F.count_if(F.coalesce(F.col("has_media"), F.lit(False))).alias("with_media"),
        )
        .select(
            "channel_name",
            "total_messages",
            "with_media",
            ratio_half_up(F.col("with_media") * F.lit(100), F.col("total_messages")).alias("media_percentage"),
        )
        .orderBy(F.desc("media_percentage"), F.asc("channel_name"))
    )


def daily_trends(raw: DataFrame, days: int = DEFAULT_DAYS, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Posts and unrounded mean views per day in the trailing window, oldest first, with the period total."""
    daily = daily_activity(raw, days, as_of)
    # One row per calendar day reaches this window.
    return daily.select(
        "date", "messages", "avg_views", F.sum("messages").over(Window.partitionBy()).alias("total_messages")
    ).orderBy("date")


def weekly_trends(raw: DataFrame) -> DataFrame:
    """Posts, distinct channels and unrounded mean views per ISO week."""
    day = F.to_date("message_date")
    return (
        raw.filter(F.col("message_date").isNotNull())
        .select(
            F.extract(F.lit("YEAROFWEEK"), day).alias("iso_year"),
            F.weekofyear(day).alias("iso_week"),
            F.trunc(day, "week").alias("week_start"),
            "channel_name",
            "views",
        )
        .groupBy("iso_year", "iso_week", "week_start")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("channel_name").alias("channels"),
            F.avg("views").alias("avg_views"),
        )
        .orderBy("week_start")
    )


def weekly_trends_by_channel(raw: DataFrame) -> DataFrame:
    """Posts and unrounded mean views per channel name (as stored) and ISO week, for per-channel trend lines."""
    day = F.to_date("message_date")
    return (
        raw.filter(F.col("message_date").isNotNull())
        .select(
            "channel_name",
            F.extract(F.lit("YEAROFWEEK"), day).alias("iso_year"),
            F.weekofyear(day).alias("iso_week"),
            F.trunc(day, "week").alias("week_start"),
            "views",
        )
        .groupBy("channel_name", "iso_year", "iso_week", "week_start")
        .agg(F.count(F.lit(1)).alias("messages"), F.avg("views").alias("avg_views"))
        .orderBy("channel_name", "week_start")
    )


def channel_reach(raw: DataFrame) -> DataFrame:
    """Per channel name: dated posts, mean engagement per post, and view growth in its latest active week.

    Engagement is views plus forwards plus replies (NULL as 0). The latest week is
    the channel's last ISO week with posts; growth compares its views (NULL as 0)
    with the calendar week just before it, ``NULL`` when that week had no posts or
    no views. Weekly totals are joined to themselves shifted by seven days, so no
    window spans a channel's history. Ordered by mean engagement, highest first.
    """
    dated = raw.filter(F.col("message_date").isNotNull())
    engagement = (
        F.coalesce(F.col("views"), F.lit(0)).cast("long")
        + F.coalesce(F.col("forwards"), F.lit(0)).cast("long")
        + F.coalesce(F.col("replies"), F.lit(0)).cast("long")
    )
    per_channel = dated.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("posts"), F.avg(engagement).alias("avg_engagement")
    )
    weekly = dated.groupBy("channel_name", F.trunc(F.to_date("message_date"), "week").alias("week_start")).agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("week_views")
    )
    latest = weekly.groupBy("channel_name").agg(
        F.max_by(F.struct("week_start", "week_views"), F.col("week_start")).alias("_l")
    ).select("channel_name", F.col("_l.week_start").alias("latest_week_start"), F.col("_l.week_views").alias("latest_week_views"))
    previous = weekly.select(
        "channel_name",
        F.date_add("week_start", 7).alias("latest_week_start"),
        F.col("week_views").alias("previous_week_views"),
    )
    growth = ratio_half_up(
        (F.col("latest_week_views") - F.col("previous_week_views")) * F.lit(100), F.col("previous_week_views")
    )
    return (
        per_channel.join(latest, on="channel_name")
        .join(previous, on=["channel_name", "latest_week_start"], how="left")
        .select(
            "channel_name",
            "posts",
            "avg_engagement",
            "latest_week_start",
            "latest_week_views",
            "previous_week_views",
            growth.alias("views_growth_pct"),
        )
        .orderBy(F.desc("avg_engagement"), "channel_name")
    )


def _top_by_views(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` most viewed rows, NULL views last, ties by message id; ranked 1..k."""
    order = [F.desc_nulls_last("views"), F.asc("message_id")]
    top = rows.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def search_messages(
    raw: DataFrame, query: str, channel: str | None = None, limit: int = 20, literal: bool = False
) -> DataFrame:
    """The most viewed messages matching ``query``, optionally in one channel."""
    if not query:
        raise ValueError("query must be non-empty")
    _check_range("limit", limit, 1, 100)
    cond = matches_search(F.col("message_text"), query, literal)
    if channel:
        cond = (F.col("channel_name") == F.lit(channel)) & cond
    ranked = _top_by_views(
        raw.filter(cond).select("message_id", "channel_name", "message_date", "message_text", "views"), limit
    )
    return ranked.select(
        "rank",
        "message_id",
        "channel_name",
        "message_date",
        "message_text",
        "views",
        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("total_results"),
    ).orderBy("rank")


# Longest text shown whole in the most-viewed report.
PREVIEW_CHARS = 50


def most_viewed(raw: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed messages with text, long texts cut to 50 characters plus ``...``."""
    rows = raw.filter(F.col("message_text").isNotNull() & (F.col("message_text") != "")).select(
        "message_id", "channel_name", "views", "message_text"
    )
    text = F.col("message_text")
    preview = F.when(F.char_length(text) <= PREVIEW_CHARS, text).otherwise(
        F.concat(F.substring(text, 1, PREVIEW_CHARS), F.lit("..."))
    )
    return (
        _top_by_views(rows, k)
        .select("rank", "message_id", "channel_name", "views", preview.alias("text_preview"))
        .orderBy("rank")
    )


def media_sample(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` posts with media and the smallest message ids."""
    return (
        raw.filter(F.col("has_media"))
        .select("message_id", "channel_name")
        .orderBy("message_id")
        .limit(k)
    )


# Relative accuracy parameter of the quantile sketch (error about 1 / accuracy of the rank).
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def views_quantiles_by_channel(raw: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per channel name, from mergeable sketches."""
    return (
        raw.filter(F.col("views").isNotNull())
        .groupBy("channel_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("views", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
        )
        .select(
            "channel_name",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def distinct_texts_by_channel(raw: DataFrame) -> DataFrame:
    """Per channel name: rows and the approximate number of distinct message texts (HyperLogLog++)."""
    return raw.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("message_text", DISTINCT_RSD).alias("distinct_texts"),
    )


def image_analysis(detection_table: DataFrame) -> DataFrame:
    """Images and medical images per category of the detection table, with the grand total."""
    per_category = detection_table.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_images"),
        F.count_if(F.coalesce(F.col("is_medical"), F.lit(False))).alias("medical_images"),
    )
    # One row per category reaches this window.
    return per_category.select(
        "category",
        "total_images",
        "medical_images",
        F.col("total_images").alias("count"),
        F.sum("total_images").over(Window.partitionBy()).alias("grand_total"),
    ).orderBy("category")


def shared_ads(raw: DataFrame) -> DataFrame:
    """Ads found in at least two channels: how often, in how many, who posted them first, and when last.

    Two posts carry the same ad if their texts have the same letters, A-Z without case.
    Digests of the letters are grouped, first within a channel, so that neither long texts
    nor the posts of an ad that runs everywhere are shuffled; the letters come back from one
    post of each shared ad. Posts without letters or without a channel name are ignored.
    """
    letters = fold_ascii(F.regexp_replace("message_text", r"\P{L}+", ""))
    ads = raw.select(
        F.when(letters != "", F.sha2(letters, 256)).alias("_ad"),
        fold_ascii(F.trim("channel_name")).alias("_channel"),
        "message_date",
        "message_id",
    ).where(F.col("_ad").isNotNull() & (F.col("_channel") != ""))
    dated = F.when(F.col("message_date").isNotNull(), F.struct("message_date", "message_id", "_channel"))
    by_channel = ads.groupBy("_ad", "_channel").agg(
        F.count("*").alias("_posts"), F.min(dated).alias("_first"), F.max("message_date").alias("_last"), F.min("message_id").alias("_example")
    )
    shared = by_channel.groupBy("_ad").agg(
        F.sum("_posts").alias("posts"),
        F.count("*").alias("channels"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("last_date"),
        F.min("_example").alias("message_id"),
    )
    texts = raw.select("message_id", letters.alias("ad"))
    return texts.join(shared.where("channels > 1"), "message_id").select(
        "ad", "posts", "channels", F.col("_first._channel").alias("first_channel"), F.col("_first.message_date").alias("first_date"), "last_date"
    )


#: Phrases that say whether a product can be had; those of the first line win.
UNAVAILABLE = ("out of stock", "unavailable", "not available")
AVAILABLE = ("available", "stock")


def product_availability_by_channel(
    raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, terms: Sequence[str] = PRODUCT_TERMS
) -> DataFrame:
    """Per product term and channel: posts that call it available or not, and what the latest dated one says.

    Posts dated after ``as_of`` and posts without such a phrase are ignored; undated ones
    count, but are never the latest.
    """

    def says(phrases: Sequence[str]) -> Column:
        return F.greatest(*[contains_ascii_ci(F.col("message_text"), phrase) for phrase in phrases])

    status = F.when(says(UNAVAILABLE), "unavailable").when(says(AVAILABLE), "available")
    known = raw.where(F.col("message_date").isNull() | (F.col("message_date") <= ntz_literal(as_of))).withColumn("status", status)
    dated = F.when(F.col("message_date").isNotNull(), F.struct("message_date", "message_id", "status"))
    return (
        term_mentions(known.where(F.col("status").isNotNull()), terms, ["channel_name", "message_date", "message_id", "status"])
        .groupBy("product", "channel_name")
        .agg(
            F.count_if(F.col("status") == "available").alias("available_posts"),
            F.count_if(F.col("status") == "unavailable").alias("unavailable_posts"),
            F.max(dated).alias("_last"),
        )
        .select(
            "product",
            "channel_name",
            "available_posts",
            "unavailable_posts",
            F.col("_last.status").alias("last_status"),
            F.col("_last.message_date").alias("last_date"),
        )
    )


def health_topic_trends(facts: DataFrame, channels: DataFrame, dates: DataFrame, topics: Sequence[str] = PRODUCT_TERMS) -> DataFrame:
    """Posts on health topics per week, channel type and topic, with the subtotals over any of them.

    A post that names several topics counts for each, and once where topics are added up. A
    column that is added up is NULL. Both dimensions are joined on their keys; adaptive
    execution broadcasts them once it has measured them.
    """
    posts = (
        facts.join(channels.select("channel_key", "channel_type"), "channel_key")
        .join(dates.select("date_key", F.to_date(F.date_trunc("week", "date_full")).alias("week_start")), "date_key")
        .select("message_text", "message_id", "week_start", "channel_type", "channel_key", "total_engagement")
    )
    columns = ["message_id", "week_start", "channel_type", "channel_key", "total_engagement"]
    named = term_mentions(posts, topics, columns).withColumnRenamed("product", "topic")
    counts = [
        F.count("*").alias("posts"), F.count_distinct("channel_key").alias("channels"), F.sum("total_engagement").alias("engagement")
    ]
    # a post's first topic stands for all of them where topics are added up
    once = F.min("position").over(Window.partitionBy("message_id"))
    whole = named.withColumn("_first", once).where("position = _first").cube("week_start", "channel_type").agg(*counts)
    by_topic = named.cube("week_start", "channel_type", "topic").agg(*counts).where(F.col("topic").isNotNull())
    return by_topic.unionByName(whole.withColumn("topic", F.lit(None).cast("string")))


def channel_posting_hours(raw: DataFrame) -> DataFrame:
    """Dated posts and unrounded mean views per channel name (as stored) and hour of the day in UTC."""
    dated = raw.where(F.col("message_date").isNotNull()).groupBy("channel_name", F.hour("message_date").alias("hour"))
    return dated.agg(F.count("*").alias("posts"), F.avg("views").alias("avg_views"))


#: The widest requests that the reports answer.
MAX_PRODUCTS, MAX_DAYS = 50, 30


def _metrics(report: str, rows: DataFrame, key: str | None = None, channel: str | None = None) -> DataFrame:
    """One row per row and numeric column of a report."""
    numbers = [field.name for field in rows.schema if isinstance(field.dataType, NumericType)]
    values = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value")) for name in numbers])
    item, owner = ((F.col(name) if name else F.lit(None)).cast("string") for name in (key, channel))
    return rows.select(F.lit(report).alias("report"), owner.alias("channel"), item.alias("item"), F.inline(values))


def all_reports(raw: DataFrame, mentions: DataFrame, detection_table: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every report on all channels and on each one, as ``(report, channel, item, metric, value)``.

    ``mentions`` are the :func:`mention_totals` of ``raw`` by ``channel_name``. Reports per
    channel are grouped by it, so their number of jobs does not grow with the channels.
    ``channel`` is NULL for reports on everything, and ``item`` for reports of one row. Posts
    with an empty channel name count in the former only.
    """
    named = F.col("channel_name") != ""
    overall = mentions.groupBy("position", "product").agg(*[F.sum(c).alias(c) for c in ("mentions", "_s", "_n")])
    by_channel = ["channel_name"]
    parts = [
        _metrics("message_stats", message_stats(raw, as_of)),
        _metrics("channel_counts", channel_counts(raw), "channel_name"),
        _metrics("top_products", ranked_products(overall, MAX_PRODUCTS), "product"),
        _metrics("visual_overall", visual_overall(raw)),
        _metrics("visual_by_channel", visual_by_channel(raw), "channel_name"),
        _metrics("daily_trends", daily_trends(raw, MAX_DAYS, as_of), "date"),
        _metrics("image_analysis", image_analysis(detection_table), "category"),
        _metrics("top_products", ranked_products(mentions.where(named), MAX_PRODUCTS, by_channel), "product", "channel_name"),
        _metrics("channel_activity_summary", activity_summaries(raw.where(named)), "channel", "channel"),
        _metrics("channel_daily_activity", daily_activity(raw.where(named), MAX_DAYS, as_of, by_channel), "date", "channel_name"),
    ]
    return reduce(DataFrame.unionByName, parts)
