"""Every query runs on the odd tables (NULLs, repeated rows, repeated keys) and keeps its key unique."""

import os

import pytest

from chanlake.plans import from_tables

QUERIES = [
    "message_stats", "channel_counts", "channel_summary", "top_products", "keyword_mentions", "product_engagement",
    "product_prices_by_channel", "channel_daily_activity", "channel_activity_summary", "visual_overall",
    "visual_by_channel", "daily_trends", "weekly_trends", "trailing_days", "keyword_filter", "search_messages",
    "most_viewed", "media_sample", "views_quantiles_by_channel", "distinct_texts_by_channel", "stg_valid_rows",
    "stg_messages", "channel_type", "content_category", "message_metrics", "surrogate_keys", "dim_channels",
    "channel_cadence", "date_spine", "dim_dates", "fct_messages", "check_unique", "check_not_null",
    "check_relationships", "check_accepted_range", "check_channel_types", "check_no_future",
    "check_non_negative_views", "image_keys", "confidence_filter", "classify_image", "medical_flag", "object_counts",
    "top_objects", "object_classes", "enrich_images", "detection_summary", "detection_labels", "append_detections",
    "image_analysis", "fct_image_detections", "engagement_by_image_type", "image_scan", "pending_detection_images",
    "normalize_channels", "normalize_messages", "latest_per_channel", "media_manifest", "attach_media",
    "lake_merge_first_wins", "coerce_raw", "load_rejects", "upsert_messages", "replace_messages", "lake_scan",
    "lake_scan_corrupt", "lake_file_count", "collect_to_lake", "load_lake_to_store", "image_types_by_channel", "weekly_trends_by_channel", "price_changes_by_product", "channel_reach",
    "shared_ads", "load_coverage_by_channel", "post_history", "product_availability_by_channel", "health_topic_trends",
    "lake_format_drift", "compact_lake", "publish_checked_marts", "price_list_catalog", "channel_posting_hours",
]
KEYS = {
    "shared_ads": ["ad"],
    "price_list_catalog": ["item", "channel_name"],
    "channel_posting_hours": ["channel_name", "hour"],
    "load_coverage_by_channel": ["channel_name"],
    "post_history": ["channel_name", "message_id", "version"],
    "health_topic_trends": ["week_start", "channel_type", "topic"],
    "compact_lake": ["day", "channel_name", "pos"],
    "channel_counts": ["channel_name"],
    "dim_channels": ["channel_name"],
    "dim_dates": ["date_full"],
    "fct_messages": ["message_id"],
    "append_detections": ["detection_id"],
    "upsert_messages": ["message_id"],
    "replace_messages": ["message_id"],
    "load_lake_to_store": ["message_id"],
    "lake_merge_first_wins": ["day", "channel_name", "message_id"],
    "collect_to_lake": ["day", "channel_name", "message_id"],
    "latest_per_channel": ["channel_name", "id"],
    "lake_scan": ["path", "pos"],
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_odd_tables(spark, data_root, name):
    df = getattr(from_tables, name)(spark, os.path.join(data_root, "odd"))
    rows = df.collect()
    if name in KEYS:
        keys = [tuple(r[k] for k in KEYS[name]) for r in rows]
        assert len(keys) == len(set(keys))
