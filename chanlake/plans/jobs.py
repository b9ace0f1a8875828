"""Batch jobs: collection into the lake, loading the raw table, the star schema, image enrichment and the full run.

Jobs write every output as a new version folder (see
:mod:`chanlake.sources.versions`) or as lake partitions, then return the written
data read back, so a finished stage never depends on recomputing its inputs.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.defaults import DEFAULT_AS_OF, DEFAULT_COLLECT_LIMIT, DEFAULT_RANGE_WIDTH
from chanlake.functions.paths import image_channel, parent_dir_name
from chanlake.functions.text import channel_identity
from chanlake.operators import history, images, ingest, marts, quality, reports, staging
from chanlake.sources import lake, parts, results, versions
from chanlake.sources.storage import materialize
from chanlake.sources.tables import MESSAGE_FIELDS, RAW_MESSAGES


log = logging.getLogger(__name__)


class FailedChecks(RuntimeError):
    """Raised by a strict check run when any check has failing rows, after these were stored."""


class RejectedRecords(RuntimeError):
    """Raised by a strict load when any record would be rejected; nothing has been written."""


# ---------------------------------------------------------------- raw table loads


def upsert_lake_records(coerced: DataFrame, target: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The raw table after upserting coerced lake records in (day, path, position) order."""
    accepted = ingest.loadable(coerced).withColumn("day", parent_dir_name(F.col("path")))
    # The upsert reads the winners in three branches; compute them once.
    winners = materialize(ingest.last_per_id(accepted, ingest.lake_load_order()))
    return ingest.upsert(target, winners, as_of)


def _load(
    scan: DataFrame,
    target: DataFrame,
    table_root: str,
    as_of: dt.datetime,
    rejects_root: str | None,
    strict: bool,
    label: str = "",
) -> DataFrame:
    spark = scan.sparkSession
    # Parse and coerce once; rejects and the upsert both read the materialized records.
    coerced = materialize(ingest.coerce_raw(scan))
    rejects = ingest.load_rejects(coerced)
    if strict and rejects.limit(1).count() > 0:
        raise RejectedRecords("lake records would be rejected; nothing was written")
    if rejects_root is not None:
        versions.write_version(rejects, rejects_root, label)
    written = versions.write_version(upsert_lake_records(coerced, target, as_of), table_root, label)
    return spark.read.schema(RAW_MESSAGES).parquet(written)


def load_lake_to_store(
    files: DataFrame,
    target: DataFrame,
    table_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    rejects_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load every lake file into the raw table and write the result as a new table version.

    Unparseable files are skipped (see :func:`chanlake.sources.lake.corrupt_lake_files`),
    invalid records go to ``rejects_root`` with a reason, valid ones are upserted
    by ``message_id``. Loading the same files again gives the same table.
    """
    return _load(lake.scan_lake(files), target, table_root, as_of, rejects_root, strict)


def upsert_ranges(
    winners: DataFrame,
    initial: DataFrame,
    table_root: str,
    as_of: dt.datetime,
    width: int = DEFAULT_RANGE_WIDTH,
    label: str = "",
) -> DataFrame:
    """Upsert one row per message id into the table at ``table_root``, rewriting only the id ranges that change.

    The first call starts the table from ``initial`` and cuts it into ranges of ``width``
    ids; later calls read and write the ranges of the incoming ids alone.
    """
    spark = winners.sparkSession
    stored_width = parts.range_width(spark, table_root)
    if stored_width is None:
        parts.write_ranges(ingest.upsert(initial, winners, as_of), table_root, "message_id", width, label=label)
    else:
        # one number per range, not per row
        touched = winners.select(parts.key_range("message_id", stored_width)).distinct().collect()
        ranges = [row[0] for row in touched]
        if ranges:
            stored = parts.read_parts(spark, table_root, RAW_MESSAGES, ranges)
            changed = ingest.upsert(stored, winners, as_of)
            parts.write_ranges(changed, table_root, "message_id", stored_width, ranges, label)
    return parts.read_parts(spark, table_root, RAW_MESSAGES)


def incremental_day_load(
    files: DataFrame,
    initial: DataFrame,
    day: str,
    table_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    rejects_root: str | None = None,
    width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Load one day folder of the lake into the raw table at ``table_root``, labelled with the day.

    The table is started from ``initial`` when it does not exist yet. After that a day costs
    the id ranges of its own posts, not a copy of the table. An absent day loads nothing. A
    rerun, or a rerun after a stop before the write finished, gives the same table.
    """
    coerced = materialize(ingest.coerce_raw(lake.scan_lake_day(files, day)))
    if rejects_root is not None:
        versions.write_version(ingest.load_rejects(coerced), rejects_root, day)
    accepted = ingest.loadable(coerced).withColumn("day", F.lit(day))
    winners = materialize(ingest.last_per_id(accepted, ingest.lake_load_order()))
    return upsert_ranges(winners, initial, table_root, as_of, width, day)


def lake_days(files: DataFrame) -> dict[str, str]:
    """Day folders present in the lake, in load order (dates ascending, ``unknown`` last), with a digest of their files.

    One value per calendar day, so collecting them is bounded.
    """
    digest = F.sum(F.xxhash64("path", "body").cast("decimal(38,0)")).cast("string")
    days = files.groupBy(parent_dir_name(F.col("path")).alias("day")).agg(digest.alias("digest")).collect()
    return {row.day: row.digest for row in sorted(days) if row.day}


def _day_versions(spark: SparkSession, changes_root: str) -> dict[str, tuple[int, str]]:
    """Number and label of each day's newest finished change set; labels are ``<day>~<digest of its files>``."""
    finished = [(n, label) for n, label, done in versions.list_versions(spark, changes_root) if done]
    return {label.partition("~")[0]: (n, label) for n, label in sorted(finished)}


def day_winners(accepted: DataFrame) -> DataFrame:
    """Per day folder and message id, the loadable record that comes last in (path, position) order."""
    fields = [c for c in MESSAGE_FIELDS + ["raw_data"] if c != "message_id"]
    winner = F.max_by(F.struct(*[F.col(c) for c in fields]), F.struct(F.col("path"), F.col("pos")))
    return accepted.groupBy("day", "message_id").agg(winner.alias("_w")).select(
        "day", "message_id", *[F.col(f"_w.{c}").alias(c) for c in fields]
    )


def day_changes(staged: DataFrame, day: str) -> DataFrame:
    """One day's change set from the staged day winners (a pruned partition read)."""
    return staged.filter(F.col("day") == F.lit(day)).select(*MESSAGE_FIELDS, "raw_data", "day")


def backfill_by_day(
    files: DataFrame,
    initial: DataFrame,
    table_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replay the lake one day folder at a time, in day order, as repeated upserts.

    The table is kept log-structured: each day's upsert is written as that day's
    change set (one version per day, labelled with the day), and the table after
    day ``k`` is the initial table with the change sets up to ``k`` applied in day
    order. Writing a day costs that day's data instead of a full table copy. A later
    run, also after a stop, does the days that have no finished change set of the files
    they now hold. The final table is written once as ``<table_root>/table``.
    """
    spark = files.sparkSession
    changes_root = f"{table_root}/days"
    done = {label for _, label in _day_versions(spark, changes_root).values()}
    days = {day: digest for day, digest in lake_days(files).items() if f"{day}~{digest}" not in done}
    if days:
        # Parse, coerce and pick each day's winners once, partitioned by day folder,
        # so each day's change set is a read of its own partition.
        staged_root = f"{table_root}/parsed/{uuid.uuid4().hex}"
        accepted = ingest.loadable(ingest.coerce_raw(lake.scan_lake(files))).withColumn(
            "day", parent_dir_name(F.col("path"))
        ).filter(F.col("day").isin(list(days)))
        winners = day_winners(accepted)
        winners.write.mode("errorifexists").partitionBy("day").parquet(staged_root)
        staged = spark.read.schema(winners.schema).parquet(staged_root)
        number = versions.next_version_number(spark, changes_root)
        for offset, (day, digest) in enumerate(days.items()):
            versions.write_version(day_changes(staged, day), changes_root, f"{day}~{digest}", number=number + offset)
    return table_after_days(spark, initial, table_root, as_of)


def table_after_days(
    spark: SparkSession, initial: DataFrame, table_root: str, as_of: dt.datetime, through: str | None = None
) -> DataFrame:
    """The table after applying the finished day change sets (up to day ``through``) to ``initial``; written once."""
    changes_root = f"{table_root}/days"
    paths = [
        versions.version_path(changes_root, n, label)
        for day, (n, label) in _day_versions(spark, changes_root).items()
        if through is None or day <= through
    ]
    if not paths:
        return initial
    changes = spark.read.parquet(*paths)
    winners = materialize(ingest.last_per_id(changes, F.col("day")))
    written = versions.write_version(ingest.upsert(initial, winners, as_of), f"{table_root}/table")
    return spark.read.schema(RAW_MESSAGES).parquet(written)


# ---------------------------------------------------------------- star schema


# One row per mart: where a release has it.
RELEASE = "model string, path string"
MART_NAMES = ("dim_channels", "dim_dates", "fct_messages")


def star_schema(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Staging and the three marts of the raw table, as lazy DataFrames."""
    staged = staging.staged_messages(raw)
    return {
        "stg_messages": staged,
        "dim_channels": marts.dim_channels(staged, as_of),
        "dim_dates": marts.dim_dates(marts.date_spine(staged)),
        "fct_messages": marts.fct_messages(staged, as_of),
    }


def build_star_schema(raw: DataFrame, marts_root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the marts from the raw table, each as a new full version; returns ``(model, row_count)``.

    Staging is registered as the temporary view ``stg_messages``.
    """
    spark = raw.sparkSession
    models = star_schema(raw, as_of)
    models["stg_messages"].createOrReplaceTempView("stg_messages")
    counts = []
    for name in MART_NAMES:
        written = versions.write_version(models[name], f"{marts_root}/{name}")
        counts.append(
            spark.read.parquet(written).groupBy().count().select(F.lit(name).alias("model"), F.col("count").alias("row_count"))
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_mart(spark: SparkSession, marts_root: str, name: str) -> DataFrame:
    """The newest finished version of a mart."""
    latest = versions.latest_version(spark, f"{marts_root}/{name}")
    if latest is None:
        raise FileNotFoundError(f"mart {name} has not been built under {marts_root}")
    return spark.read.parquet(versions.version_path(f"{marts_root}/{name}", *latest))


# ---------------------------------------------------------------- lake writes


def _touched(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Stored records of the (day, channel) partitions that ``new`` writes to."""
    keys = new.select("day", "channel_name").distinct()
    return existing.join(keys, on=["day", "channel_name"], how="left_semi")


def lake_write_by_day(messages: DataFrame, lake_root: str) -> DataFrame:
    """File flattened posts under their own day and channel, merging with stored records (first wins).

    Only the touched (day, channel) partitions are rewritten. Writing the same
    posts again leaves the lake unchanged.
    """
    spark = messages.sparkSession
    new = ingest.lake_records_from_messages(messages)
    existing = lake.read_written_lake(spark, lake_root)
    merged = ingest.merge_into_lake(_touched(existing, new), new)
    lake.write_lake(materialize(merged), lake_root)
    return lake.read_written_lake(spark, lake_root)


def lake_write_snapshot(messages: DataFrame, lake_root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """File one collection run under the collection day, replacing that day's channel partitions."""
    spark = messages.sparkSession
    day = as_of.strftime("%Y-%m-%d")
    records = ingest.lake_records_from_messages(messages, day=F.lit(day)).drop("_order")
    lake.write_lake(records, lake_root)
    return lake.read_written_lake(spark, lake_root).filter(F.col("day") == day)


def collect_to_lake(
    lists: DataFrame,
    posts: DataFrame,
    image_files: DataFrame,
    lake_root: str,
    list_id: int,
    limit: int = DEFAULT_COLLECT_LIMIT,
) -> DataFrame:
    """Collect the newest posts of a configured channel list into the lake; returns the whole lake.

    Channels are parsed from the list, each post counts once (earliest fetch), the
    ``limit`` highest ids per channel are flattened, photos are attached where
    stored, and records merge into the lake per day and channel, first copy wins.
    Running twice on the same input gives the same lake.
    """
    spark = posts.sparkSession
    chosen = ingest.latest_per_channel(posts, lists, list_id, limit)
    flat = ingest.normalize_messages(
        chosen.drop("channel_name").withColumnRenamed("channel", "channel_name")
    )
    attached = ingest.attach_media(flat, image_files)
    new = ingest.lake_records_from_messages(attached)
    existing = lake.read_written_lake(spark, lake_root)
    merged = ingest.merge_into_lake(_touched(existing, new), new)
    lake.write_lake(materialize(merged), lake_root)
    return lake.read_written_lake(spark, lake_root)


def load_written_lake(
    spark: SparkSession,
    lake_root: str,
    target: DataFrame,
    table_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    day: str | None = None,
    rejects_root: str | None = None,
) -> DataFrame:
    """Upsert the lake that the lake writers keep into the raw table, as a new table version.

    Days apply in order, ``unknown`` last, so the latest day's record of a message id
    wins. With ``day`` only that day's partition is opened. Records without an id or
    with a channel name too long for the table go to ``rejects_root`` with the reason.
    """
    records = ingest.batch_from_posts(lake.read_written_lake(spark, lake_root, day), order="day")
    if rejects_root is not None:
        reason = ingest.reject_reason(F.col("message_id"), F.col("channel_name"))
        versions.write_version(records.withColumn("reason", reason).where("reason is not null"), rejects_root, day or "")
    batch = ingest.loadable(records)
    # dates sort before "unknown"
    winners = materialize(ingest.last_per_id(batch, F.struct("day", "channel_name", "raw_data")))
    written = versions.write_version(ingest.upsert(target, winners, as_of), table_root, day or "")
    return spark.read.schema(RAW_MESSAGES).parquet(written)


# ---------------------------------------------------------------- images


def append_detections(enriched: DataFrame, table_root: str, latest_only: bool = False) -> DataFrame:
    """Append enriched images to the detection table at ``table_root``; returns the whole table.

    New rows get the ids after the last one. They are written as files of their own, and
    those of earlier runs stay in place. With ``latest_only`` the table is written anew, with
    the latest result of each image.
    """
    spark = enriched.sparkSession
    new = images.numbered_detections(enriched, parts.last_key(spark, table_root))
    if latest_only:
        new = images.latest_per_image(parts.read_parts(spark, table_root, images.DETECTION_TABLE).unionByName(new))
    parts.write_part(new, table_root, "detection_id", append=not latest_only)
    return parts.read_parts(spark, table_root, images.DETECTION_TABLE)


def enrich_images_job(
    detections: DataFrame,
    raw: DataFrame,
    out_root: str,
    threshold: float = images.det.DEFAULT_CONFIDENCE_THRESHOLD,
    mode: str = "replace",
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Detector output to the detection table, result files, run summary and image fact.

    Results are written once as a table, and every other output of the run is derived from
    it, under the same version name. ``mode='append'`` adds rows on every run; ``'replace'`` keeps the latest
    ``processed_at`` per image path. Returns the detection table as written.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    spark = detections.sparkSession
    written = versions.write_version(images.enrich_images(detections, threshold), f"{out_root}/results")
    enriched = spark.read.schema(results.ENRICHED_SCHEMA).parquet(written)
    run = written.rpartition("/")[2]
    results.write_results_json(enriched, f"{out_root}/results_json/{run}")
    versions.write_version(images.enrichment_rejects(detections), f"{out_root}/rejects")
    results.write_results_csv(enriched, f"{out_root}/results_csv/{run}")
    results.write_summary_json(images.detection_summary(enriched), f"{out_root}/summary_json/{run}")

    table = append_detections(enriched, f"{out_root}/detection_table", latest_only=mode == "replace")
    facts = marts.fct_messages(staging.staged_messages(raw), as_of)
    versions.write_version(marts.fct_image_detections(table, facts), f"{out_root}/fct_image_detections")
    return table


# ---------------------------------------------------------------- data checks and the full run


def run_checks(
    raw: DataFrame,
    out_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    models: dict[str, DataFrame] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the check suite on the star schema of ``raw``, storing every check's failing rows.

    Each run adds a version of the failures and of the summary. With ``strict``, failing
    rows raise :class:`FailedChecks` once they are stored.

    The four models are computed once (written as Parquet under ``out_root``, or
    taken from ``models`` when the marts were just written) and every check reads
    only the columns it tests, instead of each of the thirty checks recomputing
    staging and the marts from the raw table.
    """
    spark = raw.sparkSession
    if models is None:
        models = {}
        for name, df in star_schema(raw, as_of).items():
            # Parquet, so each check reads only the columns it tests.
            written = versions.write_version(df, f"{out_root}/models/{name}")
            models[name] = spark.read.schema(df.schema).parquet(written)
    _, failing = quality.check_suite(models, as_of)
    # All failing rows in one job, as one table partitioned by check; each row is
    # kept whole as JSON, since the checks have different columns.
    stored_rows = None
    for name, rows in failing.items():
        part = rows.select(F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("row"), F.lit(name).alias("check_name"))
        stored_rows = part if stored_rows is None else stored_rows.unionByName(part)
    failures_root = f"{out_root}/failures"
    failures_path = versions.version_path(failures_root, versions.next_version_number(spark, failures_root))
    stored_rows.write.mode("errorifexists").partitionBy("check_name").parquet(failures_path)
    stored = spark.read.schema("row string, check_name string").parquet(failures_path)
    counts = stored.groupBy("check_name").agg(F.count(F.lit(1)).alias("n"))
    # The thirty check names are fixed configuration, not data.
    names = spark.createDataFrame([(name,) for name in failing], "check_name string")
    summary = names.join(counts, on="check_name", how="left").select(
        "check_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("failures"),
        (F.coalesce(F.col("n"), F.lit(0)) == 0).alias("passed"),
    )
    summary = spark.read.parquet(versions.write_version(summary, f"{out_root}/summary"))
    if strict and not summary.where("not passed").isEmpty():
        raise FailedChecks(f"checks have failing rows; see {failures_path}")
    return summary


def publish_checked_marts(raw: DataFrame, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build the marts from the clean raw rows and publish them if every data check passes.

    Rows with a fault are written to ``<root>/quarantine`` with all their reasons. The marts
    of the others are written beside the published ones and checked there. A failing check
    raises :class:`FailedChecks` once its rows are stored, and readers keep seeing the marts
    of the last good run: a release lists the folders of all marts, so they change together.

    Returns one row per raw row: ``message_id``, ``reasons`` and, for clean ones, ``message_key``.
    """
    spark = raw.sparkSession
    judged = raw.withColumn("reasons", quality.quarantine_reasons(as_of))
    is_clean = F.size("reasons") == 0
    versions.write_version(judged.where(~is_clean), f"{root}/quarantine")
    clean = judged.where(is_clean).drop("reasons")
    folders = {name: versions.write_version(df, f"{root}/candidates/{name}") for name, df in star_schema(clean, as_of).items()}
    run_checks(clean, f"{root}/checks", as_of, {name: spark.read.parquet(path) for name, path in folders.items()}, strict=True)
    versions.write_version(spark.createDataFrame(list(folders.items()), RELEASE), f"{root}/releases")
    key = staging.message_key(F.col("message_id"), F.col("message_date"))
    return judged.select("message_id", "reasons", F.when(is_clean, key).alias("message_key"))


def read_published_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart of the last release under ``root``."""
    release = versions.read_latest(spark, f"{root}/releases", spark.createDataFrame([], RELEASE))
    # one row per mart
    found = release.where(F.col("model") == name).first()
    if found is None:
        raise FileNotFoundError(f"mart {name} has not been published under {root}")
    return spark.read.parquet(found.path)


def publish_reports(raw: DataFrame, detection_table: DataFrame, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Compute every report, for all channels and for each, and store them for lookups; returns the stored rows.

    All reports come from the same files of ``raw`` and become visible together, as one new
    version; until then readers get the earlier one. Texts are searched for products once.
    Rows are stored by report and channel, so that a lookup reads little.
    """
    mentions = materialize(reports.mention_totals(raw, by=["channel_name"]), "mention_totals")
    rows = reports.all_reports(raw, mentions, detection_table, as_of)
    by_report = rows.repartition("report", "channel").sortWithinPartitions("report", "channel", "item")
    return raw.sparkSession.read.schema(rows.schema).parquet(versions.write_version(by_report, root))


def read_report(spark: SparkSession, root: str, report: str, channel: str | None = None) -> DataFrame:
    """``(item, metric, value)`` of a stored report, on one channel or on everything."""
    latest = versions.latest_version(spark, root)
    if latest is None:
        raise FileNotFoundError(f"no reports have been published under {root}")
    stored = spark.read.parquet(versions.version_path(root, *latest))
    owner = F.col("channel").isNull() if channel is None else F.col("channel") == channel
    return stored.where((F.col("report") == report) & owner).select("item", "metric", "value")


def refresh_marts_after_load(
    files: DataFrame,
    initial: DataFrame,
    root: str,
    day: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
    width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Load lake files, of one day or all, and bring the marts up to date; returns each mart row that changed.

    The raw table and the message fact are kept in ranges of message ids, and only the ranges
    that the loaded posts fall in are read, compared and written again. The two dimensions
    are small and made anew from the whole table. Before the first run the marts are those
    of ``initial``. As the marts are compared with the raw table itself, a run that follows
    one that stopped in between finds what that one left undone.
    """
    spark = files.sparkSession
    coerced = materialize(ingest.coerce_raw(lake.scan_lake(files) if day is None else lake.scan_lake_day(files, day)))
    versions.write_version(ingest.load_rejects(coerced), f"{root}/rejects", day or "")
    accepted = ingest.loadable(coerced).withColumn("day", parent_dir_name(F.col("path")))
    winners = materialize(ingest.last_per_id(accepted, ingest.lake_load_order()))
    facts_root = f"{root}/fct_messages"
    ranges = None
    stored_width = parts.range_width(spark, facts_root)
    if stored_width is not None:
        ranges = [row[0] for row in winners.select(parts.key_range("message_id", stored_width)).distinct().collect()]
    raw = upsert_ranges(winners, initial, f"{root}/raw_messages", as_of, width, day or "")
    before, after = star_schema(initial, as_of), star_schema(raw, as_of)
    changes = []
    for name, key in (("dim_channels", "channel_key"), ("dim_dates", "date_key")):
        stored = versions.read_latest(spark, f"{root}/{name}", before[name].limit(0))
        if versions.latest_version(spark, f"{root}/{name}") is None:
            stored = before[name]
        rows = materialize(marts.refreshed_mart(stored, after[name], key))
        versions.write_version(_current(rows), f"{root}/{name}")
        changes.append((name, key, rows))
    if ranges is None:
        stored, current = before["fct_messages"], after["fct_messages"]
    else:
        stored = parts.read_parts(spark, facts_root, before["fct_messages"].schema, ranges)
        touched = parts.read_parts(spark, f"{root}/raw_messages", RAW_MESSAGES, ranges)
        current = star_schema(touched, as_of)["fct_messages"]
    rows = materialize(marts.refreshed_mart(stored, current, "message_key"))
    if ranges != []:
        parts.write_ranges(_current(rows), facts_root, "message_id", stored_width or width, ranges, day or "")
    changes.append(("fct_messages", "message_key", rows))
    return reduce(
        DataFrame.unionByName,
        [
            rows.where(F.col("change").isNotNull()).select(F.lit(name).alias("mart"), F.col(key).alias("row_key"), "change")
            for name, key, rows in changes
        ],
    )


def _current(refreshed: DataFrame) -> DataFrame:
    """The rows that a mart has after a refresh."""
    return refreshed.where("change is null or change != 'removed'").drop("change")


def compact_lake(files: DataFrame, root: str) -> DataFrame:
    """Merge the lake's files into one per day and channel; returns the new lake's records.

    The new lake is written whole as a version of ``<root>/files`` and the old files stay.
    Those that are no JSON array go to ``<root>/set_aside``, unchanged and with the reason.
    """
    spark = files.sparkSession
    versions.write_version(files.join(lake.corrupt_lake_files(files), "path"), f"{root}/set_aside")
    new = spark.read.parquet(versions.write_version(lake.compacted_files(files), f"{root}/files"))
    return lake.scan_lake(new).select("day", lake.file_channel(F.col("path")).alias("channel_name"), "pos", "record")


def remove_channels(tables: dict[str, DataFrame], lists: DataFrame, list_id: int, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write each table without the rows of a list's channels, and the marts of what remains.

    ``tables`` are the exports, lake files, raw table, image files and detections by name.
    Returns how many rows of each were removed and kept. Each table is a new version under
    ``root``, so a run that stopped can simply be repeated.
    """
    spark = lists.sparkSession
    named = ingest.normalize_channels(lists.where(F.col("list_id") == list_id))
    # the channels of one list, a short text
    listed = F.broadcast(named.select(channel_identity(F.col("channel")).alias("_channel")).distinct().withColumn("_listed", F.lit(True)))
    owner = {
        "channel_posts": F.col("channel_name"),
        "lake_files": lake.file_channel(F.col("path")),
        "message_store": F.col("channel_name"),
        "image_files": image_channel(F.col("path")),
        "object_detections": image_channel(F.col("image_path")),
    }
    counts = []
    for name, table in tables.items():
        judged = table.withColumn("_channel", channel_identity(owner[name])).join(listed, "_channel", "left")
        removed = F.col("_listed").isNotNull()
        versions.write_version(judged.where(~removed).select(*table.columns), f"{root}/{name}")
        counts.append(
            judged.agg(F.count_if(removed).alias("removed"), F.count_if(~removed).alias("kept")).select(F.lit(name).alias("table_name"), "*")
        )
    build_star_schema(versions.read_latest(spark, f"{root}/message_store", tables["message_store"]), f"{root}/marts", as_of)
    return reduce(DataFrame.unionByName, counts)


def update_post_history(posts: DataFrame, root: str, width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Add fetched posts to the history table at ``root``; returns the whole history.

    Only the id ranges of the incoming posts are read and written again. Every version keeps
    the times at which it was seen, so posts fetched long ago can arrive in any run and the
    history is the one that a single run over all fetches gives.
    """
    spark = posts.sparkSession
    schema = T.StructType.fromDDL(history.HISTORY)
    fetches = history.post_fetches(posts)
    stored_width, ranges = parts.range_width(spark, root), None
    if stored_width is not None:
        width = stored_width
        # one number per range, not per post
        ranges = [row[0] for row in fetches.select(parts.key_range("message_id", width)).distinct().collect()]
        fetches = fetches.unionByName(history.known_fetches(parts.read_parts(spark, root, schema, ranges)))
    if ranges != []:
        parts.write_ranges(materialize(history.post_versions(fetches)), root, "message_id", width, ranges)
    return parts.read_parts(spark, root, schema).drop("fetched")


def full_refresh_run(
    files: DataFrame,
    raw: DataFrame,
    detections: DataFrame,
    out_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the lake, build the star schema, enrich images and run all checks; one status row per stage.

    A failed load stops the run; later stages report failure and the run goes on.
    The check stage fails when any check has failing rows.
    """
    spark = files.sparkSession
    stages: list[tuple[str, str, int]] = []
    try:
        table = load_lake_to_store(files, raw, f"{out_root}/raw_messages", as_of, f"{out_root}/load_rejects")
        stages.append(("load", "ok", table.count()))
    except Exception:
        log.exception("the load stage failed")
        stages.append(("load", "failed", 0))
        return spark.createDataFrame(stages, "stage string, status string, row_count bigint")
    try:
        built = build_star_schema(table, f"{out_root}/marts", as_of)
        fct_rows = built.filter(F.col("model") == "fct_messages").first()["row_count"]
        stages.append(("transform", "ok", fct_rows))
    except Exception:
        log.exception("the transform stage failed")
        stages.append(("transform", "failed", 0))
    try:
        det_table = enrich_images_job(detections, table, f"{out_root}/images", as_of=as_of)
        stages.append(("enrich", "ok", det_table.count()))
    except Exception:
        log.exception("the enrich stage failed")
        stages.append(("enrich", "failed", 0))
    try:
        marts_root = f"{out_root}/marts"
        models = {name: read_mart(spark, marts_root, name) for name in MART_NAMES}
        staged = versions.write_version(staging.staged_messages(table), f"{out_root}/checks/models/stg_messages")
        models["stg_messages"] = spark.read.parquet(staged)
    except Exception:
        log.exception("the written marts cannot be read; the checks build their own")
        models = None
    try:
        summary = run_checks(table, f"{out_root}/checks", as_of, models)
        failures = summary.agg(F.coalesce(F.sum("failures"), F.lit(0))).first()[0]
        stages.append(("test", "ok" if failures == 0 else "failed", failures))
    except Exception:
        log.exception("the test stage failed")
        stages.append(("test", "failed", 0))
    return spark.createDataFrame(stages, "stage string, status string, row_count bigint")


def normalized_lake_view(lake_df: DataFrame) -> DataFrame:
    """Lake records in the column order of the collection reports."""
    return lake_df.select(
        "day", "message_id", "channel_name", "message_date", "message_text", "has_media", "image_path", "views", "forwards", "replies"
    )


__all__ = [
    "RejectedRecords",
    "backfill_by_day",
    "build_star_schema",
    "collect_to_lake",
    "enrich_images_job",
    "full_refresh_run",
    "incremental_day_load",
    "lake_write_by_day",
    "lake_write_snapshot",
    "load_lake_to_store",
    "load_written_lake",
    "run_checks",
]
