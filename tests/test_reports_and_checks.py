"""Reports without SQL statements (sketches) against brute force, and the check suite against its checks."""

import math

from pyspark.sql import functions as F

from chanlake.defaults import DEFAULT_AS_OF
from chanlake.operators import quality, reports
from chanlake.plans import jobs
from chanlake.sources.tables import read_table


def test_views_quantiles_within_rank_tolerance(spark, sf001):
    raw = read_table(spark, sf001, "message_store")
    got = {r.channel_name: r for r in reports.views_quantiles_by_channel(raw).collect()}
    pdf = raw.select("channel_name", "views").toPandas()
    for channel, group in pdf.dropna(subset=["views"]).groupby("channel_name"):
        values = sorted(int(v) for v in group["views"])
        n = len(values)
        row = got[channel]
        assert row.n == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_texts_within_five_percent(spark, sf001):
    raw = read_table(spark, sf001, "message_store")
    got = {r.channel_name: r for r in reports.distinct_texts_by_channel(raw).collect()}
    exact = {
        r.channel_name: (r.posts, r.n)
        for r in raw.groupBy("channel_name").agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("message_text").alias("n")).collect()
    }
    for channel, (posts, n) in exact.items():
        assert got[channel].posts == posts
        assert abs(got[channel].distinct_texts - n) <= max(1, 0.05 * n) if n else got[channel].distinct_texts == 0


def test_check_suite_counts_match_checks(spark, sf001, scratch):
    raw = read_table(spark, sf001, "message_store")
    models = jobs.star_schema(raw, DEFAULT_AS_OF)
    summary, failing = quality.check_suite(models, DEFAULT_AS_OF)
    counts = {r.check_name: r.failures for r in summary.collect()}
    assert len(counts) == 30
    for name, rows in failing.items():
        assert counts[name] == rows.count(), name
    not_null = quality.check_not_null(models).groupBy("model", "column_name").count().collect()
    for r in not_null:
        assert counts[f"not_null_{r.model}_{r.column_name}"] == r["count"]
    assert counts["assert_no_future_messages"] == quality.check_no_future(models["stg_messages"]).count()


def test_star_schema_laws(spark, sf001, scratch):
    raw = read_table(spark, sf001, "message_store")
    built = {r.model: r.row_count for r in jobs.build_star_schema(raw, f"{scratch}/marts").collect()}
    models = jobs.star_schema(raw)
    assert built["fct_messages"] == models["stg_messages"].filter(F.col("message_date").isNotNull()).count()
    assert quality.check_relationships(models["fct_messages"], models["dim_channels"], models["dim_dates"]).count() == 0
    days = [r.date_full for r in models["dim_dates"].orderBy("date_full").collect()]
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    # A second build on changed input keeps none of the first build's rows.
    smaller = raw.filter(F.col("channel_name") == "addis_pharma_hub")
    rebuilt = {r.model: r.row_count for r in jobs.build_star_schema(smaller, f"{scratch}/marts").collect()}
    assert rebuilt["dim_channels"] == 1
    assert jobs.read_mart(spark, f"{scratch}/marts", "dim_channels").count() == 1


def test_top_products_parameters(spark, sf001):
    raw = read_table(spark, sf001, "message_store")
    one = reports.top_products(raw, limit=1).collect()
    assert len(one) == 1 and one[0].rank == 1
    by_channel = reports.top_products(raw, limit=50, channel="addis_pharma_hub").collect()
    assert all(r.total_products_mentioned == len(by_channel) for r in by_channel)
    for bad in (0, 51):
        try:
            reports.top_products(raw, limit=bad)
        except ValueError:
            pass
        else:
            raise AssertionError("limit out of range must fail")


def test_first_price(spark):
    # Advert texts made up for the test.
    texts = [
        ("Paracetamol 1,250 birr, then 300 birr", 1250),
        ("Price: 12,50 birr", 50),
        ("ETB 500 only", None),
        ("Serum 500ETB", 500),
        ("ክሬም 300 ብር", 300),
        ("Lotion 45 Birr", 45),
        ("no price here", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(reports.first_price(F.col("t"))).collect()]
    assert got == [p for _, p in texts]


def test_stored_check_failures_match_the_suite(spark, sf001, scratch):
    raw = read_table(spark, sf001, "message_store")
    job = {r.check_name: (r.failures, r.passed) for r in jobs.run_checks(raw, f"{scratch}/checks").collect()}
    summary, _ = quality.check_suite(jobs.star_schema(raw, DEFAULT_AS_OF), DEFAULT_AS_OF)
    assert job == {r.check_name: (r.failures, r.passed) for r in summary.collect()}
    stored = spark.read.parquet(f"{scratch}/checks/failures/v=000001")
    assert stored.count() == sum(f for f, _ in job.values())


def test_empty_inputs(spark):
    from chanlake.operators import images
    from chanlake.sources.results import ENRICHED_SCHEMA
    from chanlake.sources.tables import RAW_MESSAGES

    summary = images.detection_summary(spark.createDataFrame([], ENRICHED_SCHEMA)).collect()
    assert [tuple(r) for r in summary] == [(0, {}, 0, 0, 0.0)]
    raw = spark.createDataFrame([], RAW_MESSAGES)
    stats = reports.message_stats(raw).first()
    assert (stats.total_messages, stats.with_media, stats.without_media, stats.average_views) == (0, None, None, 0.0)
    assert tuple(reports.visual_overall(raw).first()) == (0, 0, 0.0, 0.0, 0.0)
    assert reports.top_products(raw).count() == 0
    assert reports.channel_activity_summary(raw, "x").count() == 0
    assert reports.image_analysis(images.detection_rows(spark.createDataFrame([], ENRICHED_SCHEMA))).count() == 0
