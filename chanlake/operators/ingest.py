"""Ingest: channel lists, exported posts, the lake merge, coercion, rejects and upserts.

Deduplication is always an aggregate (``min_by`` / ``max_by`` over an ordering
struct) rather than a window, so repeated copies of one key are reduced map-side
before the shuffle and a hot key never sorts in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.defaults import DEFAULT_AS_OF, DEFAULT_COLLECT_LIMIT
from chanlake.functions.dates import iso_date_prefix, iso_utc_text, ntz_literal, parse_iso_utc
from chanlake.functions.text import strip_one_at
from chanlake.sources.lake import LAKE_RECORD_FIELDS, file_channel
from chanlake.sources.storage import materialize
from chanlake.sources.tables import MESSAGE_FIELDS, RAW_MESSAGE_COLUMNS

# Longest channel name the raw table accepts.
MAX_CHANNEL_CHARS = 100


def normalize_channels(lists: DataFrame) -> DataFrame:
    """Configured comma-separated channel entries as ordered bare names: ``list_id, pos, channel``.

    Items are stripped of surrounding white space; blanks are dropped; an item with
    ``t.me/`` becomes the name after it (dropped when empty). Order and repeats stay.
    """
    items = lists.select("list_id", F.posexplode(F.split("channels", ",")).alias("_at", "_item"))
    stripped = F.regexp_replace(F.col("_item"), r"^\s+|\s+$", "")
    link_name = F.regexp_extract(stripped, r"t\.me/([^/]*)", 1)
    channel = F.when(stripped.contains("t.me/"), link_name).otherwise(stripped)
    kept = items.select("list_id", "_at", channel.alias("channel")).filter(F.col("channel") != "")
    # Channel lists are configuration: a list is one short text, so this window is small.
    order = Window.partitionBy("list_id").orderBy("_at")
    return kept.select("list_id", (F.row_number().over(order) - 1).cast("int").alias("pos"), "channel")


def normalize_messages(posts: DataFrame) -> DataFrame:
    """Exported posts flattened to the nine-field lake record, plus ``fetched_at``."""
    return posts.select(
        F.col("id").alias("message_id"),
        "channel_name",
        iso_utc_text(F.col("date")).alias("message_date"),
        F.coalesce(F.col("text"), F.lit("")).alias("message_text"),
        F.col("media").isNotNull().alias("has_media"),
        F.lit(None).cast("string").alias("image_path"),
        F.coalesce(F.col("views"), F.lit(0)).alias("views"),
        F.coalesce(F.col("forwards"), F.lit(0)).alias("forwards"),
        F.coalesce(F.col("replies.replies"), F.lit(0)).alias("replies"),
        "fetched_at",
    )


def listed_channels(lists: DataFrame, list_id: int) -> DataFrame:
    """Distinct channel names of one list, one leading ``@`` removed."""
    return (
        normalize_channels(lists.filter(F.col("list_id") == F.lit(list_id)))
        .select(strip_one_at(F.col("channel")).alias("channel"))
        .distinct()
    )


def first_fetches(posts: DataFrame) -> DataFrame:
    """One row per post ``(channel without @, id)``: the fetch with the earliest ``fetched_at``."""
    keyed = posts.withColumn("_channel", strip_one_at(F.col("channel_name")))
    others = [c for c in posts.columns]
    first = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct("fetched_at", "views", "date"))
    return keyed.groupBy("_channel", "id").agg(first.alias("_row")).select(
        F.col("_channel").alias("channel"), *[F.col(f"_row.{c}").alias(c) for c in others if c != "id"], "id"
    )


def latest_per_channel(
    posts: DataFrame,
    lists: DataFrame,
    list_id: int,
    limit: int = DEFAULT_COLLECT_LIMIT,
    after: dt.datetime | None = None,
    before: dt.datetime | None = None,
) -> DataFrame:
    """Newest ``limit`` posts of each channel of a list, optionally bounded by post date.

    The list is one configuration row, so its channels are broadcast. Only distinct post
    ids are ranked, whatever the limit; the posts themselves are joined to the ids that
    stay, so a large channel never has its texts sorted in one task.
    """
    if limit < 1:
        raise ValueError("limit must be positive")
    chosen = posts
    if after is not None:
        chosen = chosen.filter(F.col("date") > ntz_literal(after))
    if before is not None:
        chosen = chosen.filter(F.col("date") < ntz_literal(before))
    channels = listed_channels(lists, list_id)
    matched = chosen.join(
        F.broadcast(channels), strip_one_at(chosen["channel_name"]) == channels["channel"], "left_semi"
    )
    channel = strip_one_at(F.col("channel_name"))
    order = Window.partitionBy("_channel").orderBy(F.desc("_id"))
    newest = (
        matched.select(channel.alias("_channel"), F.col("id").alias("_id"))
        .distinct()
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= limit)
    )
    # a post without an id ranks last
    kept = matched.join(newest, (channel == F.col("_channel")) & F.col("id").eqNullSafe(F.col("_id")))
    others = [c for c in posts.columns if c != "id"]
    return first_fetches(kept.select(*posts.columns, "rank")).select("channel", *others, "id", "rank")


def image_file_path(channel: Column, message_id: Column) -> Column:
    """Where a post's photo is stored: ``images/<channel>/<id>.jpg``."""
    return F.concat(F.lit("images/"), channel, F.lit("/"), message_id.cast("string"), F.lit(".jpg"))


def media_manifest(posts: DataFrame, image_files: DataFrame) -> DataFrame:
    """Photo posts whose image is not stored yet, with the path to store it under."""
    photos = (
        posts.filter(F.col("media.photo"))
        .select(strip_one_at(F.col("channel_name")).alias("channel_name"), F.col("id").alias("message_id"))
        .distinct()
        .withColumn("image_path", image_file_path(F.col("channel_name"), F.col("message_id")))
    )
    stored = image_files.select(F.col("path").alias("image_path"))
    return photos.join(stored, on="image_path", how="left_anti").select("channel_name", "message_id", "image_path")


def attach_media(messages: DataFrame, image_files: DataFrame) -> DataFrame:
    """Set ``image_path`` (and ``has_media``) of flattened posts whose photo is stored."""
    candidate = image_file_path(strip_one_at(F.col("channel_name")), F.col("message_id"))
    keyed = messages.withColumn("_candidate", candidate)
    stored = image_files.select(F.col("path").alias("_candidate"), F.lit(True).alias("_stored"))
    joined = keyed.join(stored, on="_candidate", how="left")
    found = F.coalesce(F.col("_stored"), F.lit(False))
    replaced = {
        "image_path": F.when(found, F.col("_candidate")).otherwise(F.col("image_path")),
        "has_media": F.when(found, F.lit(True)).otherwise(F.col("has_media")),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in messages.columns])


def lake_day(message_date_text: Column) -> Column:
    """Lake day folder of a record: the date its ISO text starts with, else ``unknown``."""
    return F.coalesce(iso_date_prefix(message_date_text), F.lit("unknown"))


_ORDER = "struct<src:int,path:string,pos:bigint,fetched_at:timestamp_ntz,seq:bigint>"


def order_key(src: int, path=None, pos=None, fetched_at=None, seq=None) -> Column:
    """A common ordering key for records of different origins (smaller comes first)."""

    def lit_or(c, t):
        return F.lit(None).cast(t) if c is None else c.cast(t)

    return F.struct(
        F.lit(src).alias("src"),
        lit_or(path, "string").alias("path"),
        lit_or(pos, "bigint").alias("pos"),
        lit_or(fetched_at, "timestamp_ntz").alias("fetched_at"),
        lit_or(seq, "bigint").alias("seq"),
    )


def first_wins(records: DataFrame, keys: list[str], order: str = "_order") -> DataFrame:
    """Per key, the record with the smallest ``order``; valid ids only (NULL and 0 dropped)."""
    others = [c for c in records.columns if c not in keys and c != order]
    valid = records.filter(F.col("message_id").isNotNull() & (F.col("message_id") != 0))
    winner = F.min_by(F.struct(*[F.col(c) for c in others]), F.col(order))
    return valid.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others])


def lake_merge_first_wins(existing_scan: DataFrame, new_messages: DataFrame) -> DataFrame:
    """Merge new flattened posts into collected lake files: per day and channel the first record of each id wins.

    Existing records (ordered by path and position) precede new ones (ordered by
    ``fetched_at`` then id).
    """
    existing = existing_scan.select(
        F.col("day"),
        file_channel(F.col("path")).alias("channel_name"),
        "message_id",
        F.lit("existing").alias("source"),
        order_key(0, path=F.col("path"), pos=F.col("pos")).alias("_order"),
    )
    new = new_messages.select(
        lake_day(F.col("message_date")).alias("day"),
        strip_one_at(F.col("channel_name")).alias("channel_name"),
        "message_id",
        F.lit("new").alias("source"),
        order_key(1, fetched_at=F.col("fetched_at"), seq=F.col("message_id")).alias("_order"),
    )
    return first_wins(existing.unionByName(new), ["day", "channel_name", "message_id"])


def lake_records_from_messages(messages: DataFrame, day: Column | None = None) -> DataFrame:
    """Flattened posts as lake records with ``day``, ``channel_name`` (no leading @) and an order key."""
    return messages.select(
        (lake_day(F.col("message_date")) if day is None else day).alias("day"),
        strip_one_at(F.col("channel_name")).alias("channel_name"),
        *[c for c in LAKE_RECORD_FIELDS],
        order_key(1, fetched_at=F.col("fetched_at"), seq=F.col("message_id")).alias("_order"),
    )


def merge_into_lake(existing_records: DataFrame, new_records: DataFrame) -> DataFrame:
    """Stored lake records first, then new ones; per (day, channel, id) the first record wins."""
    existing = existing_records.select(
        "day", "channel_name", *LAKE_RECORD_FIELDS, order_key(0).alias("_order")
    )
    return first_wins(existing.unionByName(new_records.select(*existing.columns)), ["day", "channel_name", "message_id"])


def coerce_raw(scan: DataFrame) -> DataFrame:
    """Typed raw-table rows from lake records, keeping ``path``, ``pos`` and the record as ``raw_data``.

    A missing key takes its default (``''``, false or 0); an explicit null stays
    NULL; a value of the wrong kind becomes NULL.
    """
    # of a repeated key the last value counts
    v = F.from_json("record", ", ".join(f"{name} variant" for name in MESSAGE_FIELDS))

    def field(key):
        return F.col("_v")[key]

    def present(key):
        return field(key).isNotNull()

    def kind(key):
        return F.schema_of_variant(field(key))

    def as_text(key):
        return F.when(kind(key) == "STRING", F.try_variant_get(field(key), "$", "string"))

    def counter(key):
        digits = as_text(key)
        value = (
            F.when(kind(key) == "BIGINT", F.try_variant_get(field(key), "$", "int"))
            .when(digits.rlike(r"^[0-9]+$"), digits.try_cast("int"))
        )
        return F.when(~present(key), F.lit(0)).otherwise(value)

    flag_text = F.lower(as_text("has_media"))
    flag = (
        F.when(kind("has_media") == "BOOLEAN", F.try_variant_get(field("has_media"), "$", "boolean"))
        .when((kind("has_media") == "BIGINT") & field("has_media").cast("string").isin("0", "1"),
              field("has_media").cast("string") == "1")
        .when(flag_text.isin("true", "false"), flag_text == "true")
    )
    text = F.when(kind("message_text") == "STRING", as_text("message_text")).when(
        ~F.is_variant_null(field("message_text")), field("message_text").cast("string")
    )
    return scan.withColumn("_v", v).select(
        "path",
        "pos",
        "message_id",
        F.when(kind("channel_name") == "STRING", as_text("channel_name")).alias("channel_name"),
        parse_iso_utc(as_text("message_date")).alias("message_date"),
        F.when(~present("message_text"), F.lit("")).otherwise(text).alias("message_text"),
        F.when(~present("has_media"), F.lit(False)).otherwise(flag).alias("has_media"),
        as_text("image_path").alias("image_path"),
        counter("views").alias("views"),
        counter("forwards").alias("forwards"),
        counter("replies").alias("replies"),
        F.col("record").alias("raw_data"),
    )


def reject_reason(message_id: Column, channel_name: Column, max_chars: int = MAX_CHANNEL_CHARS) -> Column:
    """Why a coerced record cannot be loaded, NULL when it can."""
    return (
        F.when(message_id.isNull(), F.lit("null_id"))
        .when(channel_name.isNull(), F.lit("null_channel"))
        .when(F.char_length(channel_name) > max_chars, F.lit("channel_too_long"))
    )


def load_rejects(coerced: DataFrame) -> DataFrame:
    """Coerced records the raw table refuses, with the reason."""
    return coerced.select(
        "path", "pos", "message_id", "channel_name", reject_reason(F.col("message_id"), F.col("channel_name")).alias("reason")
    ).filter(F.col("reason").isNotNull())


def loadable(coerced: DataFrame) -> DataFrame:
    """Coerced records the raw table accepts."""
    return coerced.filter(reject_reason(F.col("message_id"), F.col("channel_name")).isNull())


def last_per_id(batch: DataFrame, order: Column, keys: Sequence[str] = ("message_id",)) -> DataFrame:
    """Per key (``message_id`` by default), the batch row that comes last in ``order``.

    Returns the nine message columns and ``raw_data``.
    """
    others = [c for c in MESSAGE_FIELDS + ["raw_data"] if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), order)
    return batch.groupBy(*keys).agg(winner.alias("_w")).select(
        *[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in others]
    ).select(*MESSAGE_FIELDS, "raw_data")


def upsert(
    target: DataFrame,
    winners: DataFrame,
    as_of: dt.datetime,
    replace: bool = False,
    keys: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Apply one row per message id to the raw table.

    Upsert (default): the incoming row replaces the nine message columns and
    ``raw_data``, NULLs included, and the stored ``scraped_at`` is kept (``as_of``
    for a new id). Replace: the incoming row replaces the whole stored row, with
    ``scraped_at = as_of`` and a NULL media flag read as false. Untouched rows
    stay as they are. Presence is taken from a marker column, never from NULLs.
    ``keys`` names the columns that identify a row (``message_id`` by default).

    The plan is a left join of the table with the incoming rows plus the incoming
    rows whose id the table lacks. Unlike a full outer join, both joins can keep the
    large table in place: when the batch is small, adaptive execution broadcasts it
    (after measuring it), and finding new ids reads only the table's id column.
    """
    keys = list(keys)
    values = [c for c in MESSAGE_FIELDS + ["raw_data"] if c not in keys]
    w = winners.select(*MESSAGE_FIELDS, "raw_data").withColumn("_w", F.lit(True))
    incoming = w.select(*keys, "_w", *[F.col(c).alias(f"_in_{c}") for c in values])
    stored = target.select(*RAW_MESSAGE_COLUMNS).join(incoming, on=keys, how="left")
    hit = F.coalesce(F.col("_w"), F.lit(False))

    def pick(c):
        if c in keys:
            return F.col(c)
        if replace and c == "has_media":
            return F.when(hit, F.coalesce(F.col(f"_in_{c}"), F.lit(False))).otherwise(F.col(c))
        return F.when(hit, F.col(f"_in_{c}")).otherwise(F.col(c))

    scraped = F.when(hit, ntz_literal(as_of)).otherwise(F.col("scraped_at")) if replace else F.col("scraped_at")
    updated = stored.select(
        *[pick(c).alias(c) for c in MESSAGE_FIELDS],
        scraped.alias("scraped_at"),
        pick("raw_data").alias("raw_data"),
    )
    known = target.select(*keys).join(w.select(*keys), on=keys, how="left_semi")
    fresh = w.join(known, on=keys, how="left_anti")
    added = fresh.select(
        *[
            (F.coalesce(F.col(c), F.lit(False)) if replace and c == "has_media" else F.col(c)).alias(c)
            for c in MESSAGE_FIELDS
        ],
        ntz_literal(as_of).alias("scraped_at"),
        "raw_data",
    )
    return updated.unionByName(added)


def batch_from_posts(messages: DataFrame, order: str = "fetched_at") -> DataFrame:
    """Flattened posts as raw-table candidates: dates parsed, the record kept as JSON, and the column ``order``."""
    record = F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})
    return messages.select(
        "message_id",
        "channel_name",
        parse_iso_utc(F.col("message_date")).alias("message_date"),
        *[c for c in MESSAGE_FIELDS[3:]],
        record.alias("raw_data"),
        order,
    )


def posts_order() -> Column:
    """Collection order of fetched posts: by ``fetched_at``, ties by larger views later."""
    return F.struct(F.col("fetched_at"), F.col("views"), F.col("raw_data"))


def upsert_messages(
    target: DataFrame,
    messages: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    keys: Sequence[str] = ("message_id",),
) -> DataFrame:
    """Upsert flattened posts into the raw table: last fetch wins per key, first load time kept.

    The key is ``message_id`` alone by default, as the raw table's primary key;
    platform ids repeat across channels, so ``keys=("channel_name", "message_id")``
    keeps posts of different channels apart.
    """
    batch = batch_from_posts(messages)
    # the upsert reads the winners in three branches
    return upsert(target, materialize(last_per_id(batch, posts_order(), keys)), as_of, keys=keys)


def replace_messages(target: DataFrame, messages: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Load flattened posts by whole-row replacement: every loaded id gets ``scraped_at = as_of``."""
    batch = batch_from_posts(messages)
    return upsert(target, materialize(last_per_id(batch, posts_order())), as_of, replace=True)


def lake_load_order() -> Column:
    """Load order of collected lake records: day folder (``unknown`` after dates), file path, array position."""
    return F.struct((F.col("day") == "unknown").alias("_late"), F.col("day"), F.col("path"), F.col("pos"))
