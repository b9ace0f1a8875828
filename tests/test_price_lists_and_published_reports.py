"""The catalogue of listed prices, and the stored copy of every report."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chanlake.operators import reports
from chanlake.operators.price_lists import price_list_catalog
from chanlake.plans import from_tables, jobs
from chanlake.sources import versions
from chanlake.sources.tables import read_table

AS_OF = dt.datetime(2024, 6, 1)


def test_price_list_lines(spark):
    # posts made up for the test
    day = dt.datetime(2024, 5, 1)
    rows = [
        (1, " Shop ", day, "Prices\n1. Vitamin  C - 1,250 birr\n2.\tSoap — 80ETB each\nsoap - 70 birr"),
        (2, "SHOP", day, "vitamin c – 900 ብር"),
        (3, "other", day, "Vitamin C - 800 Birr\nA - B - 5 birr\nGel- 5 birr\nGel - 5 usd\n - 7 birr\nGel - 1,,2 birr"),
        (4, "other", None, "vitamin c - 1 birr"),
        (5, "other", AS_OF + dt.timedelta(days=1), "vitamin c - 1 birr"),
        (6, "  ", day, "vitamin c - 1 birr"),
        (7, None, day, "vitamin c - 1 birr"),
        (8, "other", day, None),
        (9, "other", day, "Gel - 1234567890123456 birr\nGel" + " " * 100_000 + "- 3 birr"),
    ]
    raw = spark.createDataFrame(rows, "message_id long, channel_name string, message_date timestamp_ntz, message_text string")
    found = price_list_catalog(raw, AS_OF).drop("offered_at").collect()
    assert sorted(map(tuple, found)) == [
        ("a - b", "other", 5, 1, 5),
        ("gel", "other", 3, 1, 3),
        ("soap", "shop", 70, 1, 70),
        ("vitamin c", "other", 800, 1, 800),
        ("vitamin c", "shop", 900, 2, 800),
    ]
    assert price_list_catalog(raw.where("false"), AS_OF).isEmpty()


def _metrics(report, channel, rows, key):
    return {
        (report, channel, str(row[key]) if key else None, name): float(value) if value is not None else None
        for row in rows.collect()
        for name, value in row.asDict().items()
        if name != key and not isinstance(value, (str, dt.datetime))
    }


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_published_reports_equal_single_ones(spark, data_root, scratch, tables):
    folder = os.path.join(data_root, tables)
    raw = read_table(spark, folder, "message_store").cache()
    images = from_tables.image_analysis(spark, folder)
    expected = (
        _metrics("message_stats", None, reports.message_stats(raw, AS_OF), None)
        | _metrics("channel_counts", None, reports.channel_counts(raw), "channel_name")
        | _metrics("top_products", None, reports.top_products(raw, 50), "product")
        | _metrics("visual_overall", None, reports.visual_overall(raw), None)
        | _metrics("visual_by_channel", None, reports.visual_by_channel(raw), "channel_name")
        | _metrics("daily_trends", None, reports.daily_trends(raw, 30, AS_OF), "date")
        | _metrics("image_analysis", None, images, "category")
    )
    channels = [r[0] for r in raw.select("channel_name").where("channel_name != ''").distinct().orderBy(F.rand(1)).limit(4).collect()]
    for channel in channels:
        expected |= _metrics("top_products", channel, reports.top_products(raw, 50, channel), "product")
        expected |= _metrics("channel_activity_summary", channel, reports.channel_activity_summary(raw, channel), "channel")
        expected |= _metrics("channel_daily_activity", channel, reports.channel_daily_activity(raw, channel, 30, AS_OF), "date")
    published = from_tables.publish_reports(spark, folder)
    rows = [tuple(r) for r in published.collect()]
    assert len(rows) == len({r[:4] for r in rows})
    assert {r[:4]: r[4] for r in rows if r[1] is None or r[1] in channels} == pytest.approx(expected)
    assert {r[1] for r in rows} == {None} | {r[0] for r in raw.select("channel_name").where("channel_name != ''").distinct().collect()}


def test_reports_are_replaced_together(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    raw, detections = read_table(spark, folder, "message_store"), from_tables.image_analysis(spark, folder)
    detections = detections.selectExpr("category", "medical_images > 0 as is_medical")
    before = jobs.publish_reports(raw, detections, scratch, AS_OF).count()
    nothing = jobs.publish_reports(raw.where("false"), detections.where("false"), scratch, AS_OF)
    assert {r.report for r in nothing.collect()} == {"message_stats", "visual_overall"}
    assert [done for _, _, done in versions.list_versions(spark, scratch)] == [True, True]
    assert before > nothing.count()
    stats = {r.metric: r.value for r in jobs.read_report(spark, scratch, "message_stats").collect()}
    assert stats["total_messages"] == 0
    assert jobs.read_report(spark, scratch, "top_products", "no such channel").isEmpty()
