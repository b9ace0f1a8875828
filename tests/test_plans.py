"""Plan shape and partitioning independence of the main queries."""

from pyspark.sql import functions as F

from chanlake.defaults import DEFAULT_AS_OF
from chanlake.operators import images, ingest, marts, reports, staging
from chanlake.sources import lake
from chanlake.sources.tables import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_product_report_scans_once_and_prunes_columns(spark, sf001):
    plan = _plan(reports.top_products(read_table(spark, sf001, "message_store")))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<message_text:string,views:int>" in plan


def test_trailing_window_reaches_the_scan(spark, sf001):
    plan = _plan(reports.trailing_days(read_table(spark, sf001, "message_store"), 7, DEFAULT_AS_OF))
    assert "PushedFilters: [IsNotNull(message_date), GreaterThanOrEqual(message_date," in plan


def test_enrichment_runs_without_python_or_shuffle(spark, sf001):
    plan = _plan(images.enrich_images(read_table(spark, sf001, "object_detections")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "Exchange"):
        assert node not in plan


def test_message_fact_needs_no_join_or_shuffle(spark, sf001):
    staged = staging.staged_messages(read_table(spark, sf001, "message_store"))
    plan = _plan(marts.fct_messages(staged))
    assert "Join" not in plan and "Exchange" not in plan


def test_newest_posts_rank_ids_only(spark, sf001):
    posts, lists = read_table(spark, sf001, "channel_posts"), read_table(spark, sf001, "channel_lists")
    plan = _plan(ingest.latest_per_channel(posts, lists, 18, 2000))
    windows = [line for line in plan.splitlines() if " Window [row_number()" in line]
    below = plan[plan.index(windows[0]) :]
    assert "text" not in below[below.index("FileScan") :].split("ReadSchema: ")[1].splitlines()[0]


def _rows(df, drop=()):
    return sorted((tuple(r[c] for c in df.columns if c not in drop) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "message_store")
    posts = read_table(spark, sf001, "channel_posts")
    lists = read_table(spark, sf001, "channel_lists")
    files = read_table(spark, sf001, "lake_files")
    detections = read_table(spark, sf001, "object_detections")

    def run():
        return {
            "top_products": _rows(reports.top_products(raw)),
            "dim_channels": _rows(marts.dim_channels(staging.staged_messages(raw))),
            "latest": _rows(ingest.latest_per_channel(posts, lists, 18, 100)),
            "merge": _rows(ingest.lake_merge_first_wins(lake.scan_lake(files), ingest.normalize_messages(posts))),
            "upsert": _rows(ingest.upsert_messages(raw, ingest.normalize_messages(posts))),
            "detections": _rows(images.numbered_detections(images.enrich_images(detections)), drop=("detection_id",)),
        }

    baseline = run()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        raw, posts, files, detections = (
            raw.repartition(5, F.rand(1)),
            posts.repartition(7, F.rand(2)),
            files.repartition(4, F.rand(3)),
            detections.repartition(6, F.rand(4)),
        )
        assert run() == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
