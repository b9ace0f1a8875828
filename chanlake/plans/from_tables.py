"""Each report and operator run over a folder of input tables with default parameters.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the lazy result DataFrame. They are the
command-line and scheduler entry points of the library; parameters other than the
folder take the defaults of :mod:`chanlake.defaults`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import defaults as D
from chanlake.operators import coverage, images, ingest, marts, price_lists, quality, reports, staging
from chanlake.plans import jobs
from chanlake.sources import lake, results, versions
from chanlake.sources.storage import fresh_location
from chanlake.sources.tables import CHANNEL_POSTS, LAKE_FILES, read_table
from chanlake.streaming import jobs as streams


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "message_store")


def message_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the raw table with and without media, mean views and the report time."""
    return reports.message_stats(_raw(spark, tables_dir), as_of=D.DEFAULT_AS_OF)


def channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per channel name as stored, largest first."""
    return reports.channel_counts(_raw(spark, tables_dir))


def channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel name: rows, mean views and media posts, largest first."""
    return reports.channel_summary(_raw(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most mentioned product terms with mean views of the posts naming them."""
    return reports.top_products(_raw(spark, tables_dir), limit=10)


def keyword_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post counts of the seven main product terms, in list order."""
    return reports.keyword_mentions(_raw(spark, tables_dir))


def product_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product term: posts naming it, with their mean views and forwards."""
    return reports.product_engagement(_raw(spark, tables_dir))


def product_prices_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advertised prices per product term and channel: priced posts, lowest, mean and highest price."""
    return reports.product_prices_by_channel(_raw(spark, tables_dir))


def channel_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily posts and mean views of the default channel over the trailing week."""
    return reports.channel_daily_activity(
        _raw(spark, tables_dir), D.DEFAULT_CHANNEL, days=D.DEFAULT_DAYS, as_of=D.DEFAULT_AS_OF
    )


def channel_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time posts, mean and top views and media posts of the default channel."""
    return reports.channel_activity_summary(_raw(spark, tables_dir), D.DEFAULT_CHANNEL)


def visual_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean views with and without media across the raw table."""
    return reports.visual_overall(_raw(spark, tables_dir))


def visual_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel name: posts, media posts and media share, highest share first."""
    return reports.visual_by_channel(_raw(spark, tables_dir))


def daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily posts and mean views over the trailing week, with the period total."""
    return reports.daily_trends(_raw(spark, tables_dir), days=D.DEFAULT_DAYS, as_of=D.DEFAULT_AS_OF)


def weekly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, active channels and mean views per ISO week."""
    return reports.weekly_trends(_raw(spark, tables_dir))


def trailing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages dated in the trailing week of the report time, later dates included."""
    return reports.trailing_days(_raw(spark, tables_dir), days=D.DEFAULT_DAYS, as_of=D.DEFAULT_AS_OF)


def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages matching the default search text, with LIKE wildcards."""
    return reports.keyword_filter(_raw(spark, tables_dir), D.DEFAULT_QUERY)


def search_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most viewed messages matching the default search text."""
    return reports.search_messages(_raw(spark, tables_dir), D.DEFAULT_QUERY, limit=20)


def most_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most viewed messages with text, long texts shortened."""
    return reports.most_viewed(_raw(spark, tables_dir))


def media_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty media posts with the smallest ids."""
    return reports.media_sample(_raw(spark, tables_dir))


def views_quantiles_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per channel name."""
    return reports.views_quantiles_by_channel(_raw(spark, tables_dir))


def distinct_texts_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct texts per channel name, to gauge repeated ads."""
    return reports.distinct_texts_by_channel(_raw(spark, tables_dir))


# ---------------------------------------------------------------- staging and marts



def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.staged_messages(_raw(spark, tables_dir))


def stg_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that staging keeps: an id and a non-empty channel name."""
    return staging.valid_rows(_raw(spark, tables_dir)).select("message_id", "channel_name")


def stg_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view of the raw table."""
    return _staged(spark, tables_dir)


def channel_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type of each staged channel name."""
    return staging.channel_types(_staged(spark, tables_dir))


def content_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content category of each staged message."""
    return staging.content_categories(_staged(spark, tables_dir))


def message_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged message: whether it has text and its total engagement."""
    return staging.message_metrics(_staged(spark, tables_dir))


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message, channel and date keys of each dated staged message."""
    return staging.surrogate_keys(_staged(spark, tables_dir))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table version in a fresh folder and return it read back."""
    spark = df.sparkSession
    path = versions.write_version(df, fresh_location(spark, name))
    return spark.read.schema(df.schema).parquet(path)


def dim_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and writes the channel dimension."""
    return _written(marts.dim_channels(_staged(spark, tables_dir), D.DEFAULT_AS_OF), "dim_channels")


def channel_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active days and posts per active day of each channel."""
    return marts.channel_cadence(marts.dim_channels(_staged(spark, tables_dir), D.DEFAULT_AS_OF))


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last dated message."""
    return marts.date_spine(_staged(spark, tables_dir))


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and writes the date dimension."""
    return _written(marts.dim_dates(marts.date_spine(_staged(spark, tables_dir))), "dim_dates")


def fct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and writes the message fact table."""
    return _written(marts.fct_messages(_staged(spark, tables_dir), D.DEFAULT_AS_OF), "fct_messages")


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds and writes all marts; returns each mart's row count."""
    return jobs.build_star_schema(_raw(spark, tables_dir), fresh_location(spark, "marts"), D.DEFAULT_AS_OF)


def materialize_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds the marts as fresh versions and exposes staging as a view; returns row counts."""
    return jobs.build_star_schema(_raw(spark, tables_dir), fresh_location(spark, "marts"), D.DEFAULT_AS_OF)


# ---------------------------------------------------------------- data checks


def _models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return jobs.star_schema(_raw(spark, tables_dir), D.DEFAULT_AS_OF)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values repeated in columns declared unique."""
    return quality.check_unique(_models(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in columns declared not NULL."""
    return quality.check_not_null(_models(spark, tables_dir))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys missing from their dimension."""
    m = _models(spark, tables_dir)
    return quality.check_relationships(m["fct_messages"], m["dim_channels"], m["dim_dates"])


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with negative views or forwards."""
    return quality.check_accepted_range(_models(spark, tables_dir)["fct_messages"])


def check_channel_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels whose type is not one of the known labels."""
    return quality.check_channel_types(_models(spark, tables_dir)["dim_channels"])


def check_no_future(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged messages dated after the report time."""
    return quality.check_no_future(_staged(spark, tables_dir), D.DEFAULT_AS_OF)


def check_non_negative_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged messages with negative views."""
    return quality.check_non_negative_views(_staged(spark, tables_dir))


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs every declared check, stores failing rows and returns failure counts."""
    return jobs.run_checks(_raw(spark, tables_dir), fresh_location(spark, "checks"), D.DEFAULT_AS_OF)


# ---------------------------------------------------------------- images


def _detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "object_detections")


def _filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.confidence_filter(_detections(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.enrich_images(_detections(spark, tables_dir))


def image_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel and message id read from each detector row's image path."""
    return images.image_keys(_detections(spark, tables_dir))


def confidence_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections above the confidence threshold."""
    return _filtered(spark, tables_dir)


def classify_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of each processed image from its detected classes."""
    return images.classify_images(_filtered(spark, tables_dir))


def medical_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each processed image shows a medical object."""
    return images.medical_flags(_filtered(spark, tables_dir))


def object_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per class and in total for each processed image."""
    return images.object_counts(_filtered(spark, tables_dir))


def top_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most confident detections of each processed image."""
    return images.top_objects(_filtered(spark, tables_dir))


def object_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct detected classes of each processed image."""
    return images.object_classes(_filtered(spark, tables_dir))


def enrich_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enriched result per processed image named by a message id."""
    return _enriched(spark, tables_dir).select(*images.ENRICHED_COLUMNS)


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summary of image enrichment."""
    return images.detection_summary(_enriched(spark, tables_dir))


def detection_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable category and medical labels of each enriched image."""
    return images.detection_labels(_enriched(spark, tables_dir))


def _detection_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.numbered_detections(_enriched(spark, tables_dir))


def append_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detection table after appending this run's results with sequential ids (written)."""
    table = jobs.append_detections(_enriched(spark, tables_dir), fresh_location(spark, "detection_table"))
    return table.select(
        "detection_id",
        "message_id",
        "channel_name",
        "image_path",
        "category",
        "is_medical",
        "total_detections",
        "object_counts",
        "processed_at",
    )


def image_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Images and medical images per category of the detection table."""
    return reports.image_analysis(images.detection_rows(_enriched(spark, tables_dir)))


def _image_facts(spark: SparkSession, tables_dir: str, with_ids: bool = True) -> DataFrame:
    facts = marts.fct_messages(_staged(spark, tables_dir), D.DEFAULT_AS_OF)
    if with_ids:
        table = _detection_table(spark, tables_dir)
    else:
        table = images.detection_rows(_enriched(spark, tables_dir)).withColumn("detection_id", F.lit(None).cast("long"))
    return marts.fct_image_detections(table, facts)


def fct_image_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and writes the image-detection fact."""
    return _written(_image_facts(spark, tables_dir), "fct_image_detections")


def engagement_by_image_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement of posts by the category of their image."""
    return marts.engagement_by_image_type(_image_facts(spark, tables_dir, with_ids=False))


def image_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored image files the detector reads."""
    return images.image_scan(read_table(spark, tables_dir, "image_files"))


def pending_detection_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored images no detector run has processed yet."""
    return images.pending_detection_images(
        read_table(spark, tables_dir, "image_files"), _detections(spark, tables_dir)
    )


def detections_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes enrichment results as CSV and reads them back."""
    path = fresh_location(spark, "results_csv")
    results.write_results_csv(_enriched(spark, tables_dir), path)
    return results.read_results_csv(spark, path)


def detections_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes enrichment results and the run summary as JSON and reads the results back."""
    root = fresh_location(spark, "results_json")
    enriched = _enriched(spark, tables_dir)
    results.write_results_json(enriched, f"{root}/results")
    back = results.read_results_json(spark, f"{root}/results")
    results.write_summary_json(images.detection_summary(back), f"{root}/summary")
    return back.select(
        "image_path", "channel", "message_id", "category", "is_medical", "object_counts", "total_detections"
    )


def enrich_images_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs image enrichment end to end; returns the detection table."""
    return jobs.enrich_images_job(
        _detections(spark, tables_dir), _raw(spark, tables_dir), fresh_location(spark, "enrich_images"), as_of=D.DEFAULT_AS_OF
    )


# ---------------------------------------------------------------- ingest


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_posts")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lake_files")


def normalize_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured channel lists as ordered bare channel names."""
    return ingest.normalize_channels(read_table(spark, tables_dir, "channel_lists"))


def normalize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported posts flattened to lake records."""
    return ingest.normalize_messages(_posts(spark, tables_dir))


def latest_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest posts of each channel of the default channel list."""
    ranked = ingest.latest_per_channel(
        _posts(spark, tables_dir), read_table(spark, tables_dir, "channel_lists"), D.DEFAULT_LIST_ID, D.DEFAULT_COLLECT_LIMIT
    )
    return ranked.select(F.col("channel").alias("channel_name"), "id", "date", "views", F.col("rank").cast("int").alias("rank"))


def media_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photo posts whose image is not stored yet, with the path to store it under."""
    return ingest.media_manifest(_posts(spark, tables_dir), read_table(spark, tables_dir, "image_files"))


def attach_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened posts with the image path set where the photo is stored."""
    flat = ingest.normalize_messages(_posts(spark, tables_dir))
    return ingest.attach_media(flat, read_table(spark, tables_dir, "image_files")).select(
        "channel_name", "message_id", "has_media", "image_path", "fetched_at"
    )


def lake_merge_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which record of each message id the lake keeps when new posts merge into it."""
    return ingest.lake_merge_first_wins(
        lake.scan_lake(_files(spark, tables_dir)), ingest.normalize_messages(_posts(spark, tables_dir))
    )


def coerce_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake records typed for the raw table."""
    return ingest.coerce_raw(lake.scan_lake(_files(spark, tables_dir)))


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake records the raw table refuses, with the reason (written)."""
    rejects = ingest.load_rejects(ingest.coerce_raw(lake.scan_lake(_files(spark, tables_dir))))
    return _written(rejects, "load_rejects")


def upsert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after upserting the exported posts."""
    return ingest.upsert_messages(
        _raw(spark, tables_dir), ingest.normalize_messages(_posts(spark, tables_dir)), D.DEFAULT_AS_OF
    )


def replace_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table after loading the exported posts by whole-row replacement."""
    return ingest.replace_messages(
        _raw(spark, tables_dir), ingest.normalize_messages(_posts(spark, tables_dir)), D.DEFAULT_AS_OF
    )


# ---------------------------------------------------------------- lake


def lake_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object record of every lake file, with file, position and message id."""
    return lake.scan_lake(_files(spark, tables_dir))


def lake_scan_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake records of the default day folder."""
    return lake.scan_lake_day(_files(spark, tables_dir), D.DEFAULT_DAY)


def lake_scan_corrupt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake files that are not JSON arrays, with the reason."""
    return lake.corrupt_lake_files(_files(spark, tables_dir))


def lake_file_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lake files and the first three paths."""
    return lake.lake_file_count(_files(spark, tables_dir))


def _lake_ordered_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.normalize_messages(_posts(spark, tables_dir))


def lake_write_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the exported posts into a lake by post day and channel; returns the lake."""
    written = jobs.lake_write_by_day(_lake_ordered_posts(spark, tables_dir), fresh_location(spark, "lake"))
    return written.select("day", "channel_name", "message_id", "message_date", "views")


def lake_write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the exported posts as one collection-day snapshot; returns that day."""
    written = jobs.lake_write_snapshot(
        _lake_ordered_posts(spark, tables_dir), fresh_location(spark, "lake"), D.DEFAULT_AS_OF
    )
    return written.select("day", "channel_name", "message_id", "message_date", "views")


def collect_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collects the default channel list's newest posts into a lake; returns the lake."""
    written = jobs.collect_to_lake(
        read_table(spark, tables_dir, "channel_lists"),
        _posts(spark, tables_dir),
        read_table(spark, tables_dir, "image_files"),
        fresh_location(spark, "lake"),
        D.DEFAULT_LIST_ID,
        D.DEFAULT_COLLECT_LIMIT,
    )
    return jobs.normalized_lake_view(written)


def collect_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collects the default channel list's newest posts into a lake, then loads that lake into the raw table."""
    root = fresh_location(spark, "collect_and_load")
    jobs.collect_to_lake(
        read_table(spark, tables_dir, "channel_lists"),
        _posts(spark, tables_dir),
        read_table(spark, tables_dir, "image_files"),
        f"{root}/lake",
        D.DEFAULT_LIST_ID,
        D.DEFAULT_COLLECT_LIMIT,
    )
    return jobs.load_written_lake(
        spark, f"{root}/lake", _raw(spark, tables_dir), f"{root}/table", D.DEFAULT_AS_OF, rejects_root=f"{root}/rejects"
    )


def load_lake_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every lake file into the raw table as a new version; returns it."""
    root = fresh_location(spark, "raw_messages")
    return jobs.load_lake_to_store(
        _files(spark, tables_dir), _raw(spark, tables_dir), f"{root}/table", D.DEFAULT_AS_OF, f"{root}/rejects"
    )


def incremental_day_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the default day folder into the raw table as a new version; returns it."""
    root = fresh_location(spark, "raw_messages")
    return jobs.incremental_day_load(
        _files(spark, tables_dir), _raw(spark, tables_dir), D.DEFAULT_DAY, f"{root}/table", D.DEFAULT_AS_OF, f"{root}/rejects"
    )


def backfill_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays the lake day by day into the raw table; returns the final table."""
    root = fresh_location(spark, "raw_messages")
    return jobs.backfill_by_day(_files(spark, tables_dir), _raw(spark, tables_dir), f"{root}/table", D.DEFAULT_AS_OF)


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs load, star schema, enrichment and checks; one status row per stage."""
    return jobs.full_refresh_run(
        _files(spark, tables_dir),
        _raw(spark, tables_dir),
        _detections(spark, tables_dir),
        fresh_location(spark, "full_refresh"),
        D.DEFAULT_AS_OF,
    )


# ---------------------------------------------------------------- streaming



def lake_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams lake files into the raw table; returns the table after all files."""
    root = fresh_location(spark, "lake_stream_load")
    source = streams.file_stream(spark, tables_dir, LAKE_FILES, "lake_files.parquet")
    return streams.lake_stream_load(
        source, _raw(spark, tables_dir), f"{root}/table", f"{root}/checkpoint", D.DEFAULT_AS_OF, f"{root}/rejects"
    )


def posts_stream_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams exported posts into a lake; returns the lake."""
    root = fresh_location(spark, "posts_stream_to_lake")
    source = streams.file_stream(spark, tables_dir, CHANNEL_POSTS, "channel_posts.parquet")
    written = streams.posts_stream_to_lake(source, read_table(spark, tables_dir, "image_files"), f"{root}/lake", f"{root}/checkpoint")
    return jobs.normalized_lake_view(written)


def channel_daily_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams exported posts into live per-channel daily counts."""
    root = fresh_location(spark, "channel_daily_counts_stream")
    source = streams.file_stream(spark, tables_dir, CHANNEL_POSTS, "channel_posts.parquet")
    return streams.channel_daily_counts_stream(source, f"{root}/state", f"{root}/checkpoint")


def image_types_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: images by category, medical images and promotional share."""
    return images.image_types_by_channel(_enriched(spark, tables_dir))


def weekly_trends_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean views per channel name and ISO week."""
    return reports.weekly_trends_by_channel(_raw(spark, tables_dir))


def price_changes_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest advertised price per product term and channel, with the change in percent."""
    return reports.price_changes_by_product(_raw(spark, tables_dir))


def channel_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: posts, mean engagement per post and view growth in its latest active week."""
    return reports.channel_reach(_raw(spark, tables_dir))


def shared_ads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ads that run in several channels, with who posted them first."""
    return reports.shared_ads(_raw(spark, tables_dir))


def load_coverage_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and images of each channel that reached, or miss, each stage of a run."""
    return coverage.load_coverage_by_channel(
        _posts(spark, tables_dir),
        _files(spark, tables_dir),
        _raw(spark, tables_dir),
        read_table(spark, tables_dir, "image_files"),
        _detections(spark, tables_dir),
    )


def publish_checked_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the marts of the clean raw rows after checking them; returns every row's faults or key."""
    return jobs.publish_checked_marts(_raw(spark, tables_dir), fresh_location(spark, "checked_marts"), D.DEFAULT_AS_OF)


def post_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every version of each exported post, with the times between which it was valid."""
    return jobs.update_post_history(_posts(spark, tables_dir), fresh_location(spark, "post_history"))


def product_availability_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which channels call each product available or unavailable, and what their latest post says."""
    return reports.product_availability_by_channel(_raw(spark, tables_dir), D.DEFAULT_AS_OF)


def health_topic_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly posts on health topics by topic and channel type, with all subtotals."""
    models = _models(spark, tables_dir)
    return reports.health_topic_trends(models["fct_messages"], models["dim_channels"], models["dim_dates"])


def lake_format_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and kinds of values of lake records, and when each was first and last written."""
    return lake.lake_format_drift(_files(spark, tables_dir))


def compact_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the lake's files into one per day and channel; returns the new lake's records."""
    return jobs.compact_lake(_files(spark, tables_dir), fresh_location(spark, "compact_lake"))


def remove_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removes the default list's channels from all tables; returns removed and kept rows per table."""
    names = ("channel_posts", "lake_files", "message_store", "image_files", "object_detections")
    return jobs.remove_channels(
        {name: read_table(spark, tables_dir, name) for name in names},
        read_table(spark, tables_dir, "channel_lists"),
        D.DEFAULT_LIST_ID,
        fresh_location(spark, "remove_channels"),
        D.DEFAULT_AS_OF,
    )


def refresh_marts_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all lake files and brings the marts up to date; returns each mart row that changed."""
    return jobs.refresh_marts_after_load(
        _files(spark, tables_dir), _raw(spark, tables_dir), fresh_location(spark, "refresh_marts"), as_of=D.DEFAULT_AS_OF
    )


def price_list_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's current price per item of its price lists, next to the lowest in any channel."""
    return price_lists.price_list_catalog(_raw(spark, tables_dir), D.DEFAULT_AS_OF)


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Computes and stores every report, for all channels and for each; returns the stored rows."""
    detections = images.detection_rows(_enriched(spark, tables_dir))
    return jobs.publish_reports(_raw(spark, tables_dir), detections, fresh_location(spark, "reports"), D.DEFAULT_AS_OF)


def channel_posting_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mean views per channel and hour of the day."""
    return reports.channel_posting_hours(_raw(spark, tables_dir))
