"""Batch jobs: collection reruns, snapshots, enrichment modes and the full run's stage handling."""

import datetime as dt

from chanlake.plans import jobs
from chanlake.sources import lake, versions
from chanlake.sources.tables import CHANNEL_LISTS, CHANNEL_POSTS, IMAGE_FILES, LAKE_FILES, OBJECT_DETECTIONS, RAW_MESSAGES
from chanlake.operators import ingest

AS_OF = dt.datetime(2024, 6, 1)
T0 = dt.datetime(2024, 5, 1, 12)


def _post(channel, pid, views, fetched, photo=None, date=dt.datetime(2024, 5, 1, 10)):
    media = None if photo is None else {"photo": photo}
    return (channel, pid, date, "t", media, views, 1, {"replies": None}, fetched)


def test_collect_to_lake_rerun_gives_same_lake(spark, scratch):
    lists = spark.createDataFrame([(1, "@a, t.me/b", T0)], CHANNEL_LISTS)
    posts = spark.createDataFrame(
        [
            _post("a", 1, 5, T0, photo=True),
            _post("@a", 1, 9, T0 + dt.timedelta(hours=1)),
            _post("a", 2, 5, T0, date=None),
            _post("b", 3, 5, T0),
            _post("b", 4, 5, T0),
            _post("z", 5, 5, T0),
        ],
        CHANNEL_POSTS,
    )
    files = spark.createDataFrame([("images/a/1.jpg", T0, 3, b"abc")], IMAGE_FILES)
    root = f"{scratch}/lake"
    first = jobs.normalized_lake_view(jobs.collect_to_lake(lists, posts, files, root, 1, limit=1)).collect()
    second = jobs.normalized_lake_view(jobs.collect_to_lake(lists, posts, files, root, 1, limit=1)).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    got = {(r.channel_name, r.message_id): (r.day, r.views, r.image_path, r.has_media) for r in first}
    # Per channel only the highest id is collected; the earliest fetch of a post counts.
    assert got == {("a", 2): ("unknown", 5, None, False), ("b", 4): ("2024-05-01", 5, None, False)}
    more = jobs.collect_to_lake(lists, posts, files, root, 1, limit=2)
    got = {(r.channel_name, r.message_id): (r.views, r.image_path, r.has_media) for r in more.collect()}
    assert got[("a", 1)] == (5, "images/a/1.jpg", True)
    assert len(got) == 4


def test_collected_lake_loads_into_the_raw_table(spark, scratch):
    lists = spark.createDataFrame([(1, "a, b", T0)], CHANNEL_LISTS)
    later = dt.datetime(2024, 5, 3, 10)
    posts = spark.createDataFrame(
        [
            _post("a", 1, 5, T0, photo=True),
            _post("@a", 1, 9, T0 + dt.timedelta(hours=1)),
            _post("a", 2, 6, T0, date=None),
            _post("b", 2, 7, T0, date=later),
            _post("b", 3, 8, T0, date=later),
        ],
        CHANNEL_POSTS,
    )
    images = spark.createDataFrame([("images/a/1.jpg", T0, 3, b"abc")], IMAGE_FILES)
    stored = spark.createDataFrame(
        [(i, "old", T0, "x", False, None, 0, 0, 0, T0, "{}") for i in (1, 9)], RAW_MESSAGES
    )
    root = f"{scratch}/lake"
    jobs.collect_to_lake(lists, posts, images, root, 1, limit=5)
    # a channel name that the raw table has no room for
    long_name = spark.createDataFrame([(8, None, "x", False, None, 1, 0, 0, "2024-05-03", "c" * 101)], lake.WRITTEN_LAKE)
    lake.write_lake(long_name, root)
    table = jobs.load_written_lake(spark, root, stored, f"{scratch}/table", AS_OF, rejects_root=f"{scratch}/rejects")
    rejects = spark.read.parquet(versions.version_path(f"{scratch}/rejects", 1))
    assert [(r.message_id, r.reason) for r in rejects.collect()] == [(8, "channel_too_long")]
    got = {r.message_id: (r.channel_name, r.message_date, r.views, r.image_path, r.scraped_at) for r in table.collect()}
    # the stored load time stays; of two posts with one id the undated one is loaded last
    assert got == {
        1: ("a", dt.datetime(2024, 5, 1, 10), 5, "images/a/1.jpg", T0),
        2: ("a", None, 6, None, AS_OF),
        3: ("b", later, 8, None, AS_OF),
        9: ("old", T0, 0, None, T0),
    }
    day = jobs.load_written_lake(spark, root, stored, f"{scratch}/day", AS_OF, day="2024-05-03")
    assert {r.message_id: r.channel_name for r in day.collect()} == {1: "old", 2: "b", 3: "b", 9: "old"}
    plan = lake.read_written_lake(spark, root, "2024-05-03")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_lake_write_snapshot_replaces_day_partition(spark, scratch):
    posts = spark.createDataFrame([_post("a", 1, 5, T0), _post("a", 1, 6, T0), _post("b", 2, 7, T0)], CHANNEL_POSTS)
    root = f"{scratch}/lake"
    first = jobs.lake_write_snapshot(ingest.normalize_messages(posts), root, AS_OF).collect()
    assert sorted((r.channel_name, r.message_id, r.views) for r in first) == [
        ("a", 1, 5), ("a", 1, 6), ("b", 2, 7)
    ]
    again = spark.createDataFrame([_post("a", 9, 1, T0)], CHANNEL_POSTS)
    second = jobs.lake_write_snapshot(ingest.normalize_messages(again), root, AS_OF)
    assert sorted((r.channel_name, r.message_id) for r in second.collect()) == [("a", 9), ("b", 2)]


def _detections(spark, rows):
    return spark.createDataFrame(rows, OBJECT_DETECTIONS)


def _det(cls, conf):
    return {"class_id": 0, "class": cls, "confidence": conf, "bbox": [0.0, 0.0, 1.0, 1.0]}


def test_enrich_images_job_modes(spark, scratch):
    raw = spark.createDataFrame(
        [(7, "chan", dt.datetime(2024, 5, 1), "x", True, None, 10, 2, 1, T0, "{}")], RAW_MESSAGES
    )
    rows = [
        ("data/raw/images/chan/7.jpg", [_det("person", 0.9)], dt.datetime(2024, 7, 1), "m"),
        ("data\\raw\\images\\chan\\7.jpg", [_det("bottle", 0.9)], dt.datetime(2024, 7, 2), "m"),
        ("data/raw/images/chan/8.jpg", [], dt.datetime(2024, 7, 1), "m"),
        ("data/raw/images/chan/notes.jpg", [], dt.datetime(2024, 7, 1), "m"),
    ]
    out = f"{scratch}/enrich"
    table = jobs.enrich_images_job(_detections(spark, rows), raw, out, mode="replace", as_of=AS_OF)
    got = {r.message_id: r.category for r in table.collect()}
    assert got == {7: "product_display", 8: "other"}
    appended = jobs.enrich_images_job(_detections(spark, rows), raw, f"{scratch}/enrich2", mode="append", as_of=AS_OF)
    assert sorted(r.detection_id for r in appended.collect()) == [1, 2, 3]
    again = jobs.enrich_images_job(_detections(spark, rows), raw, f"{scratch}/enrich3", mode="append", as_of=AS_OF)
    assert again.count() == 3
    facts = spark.read.parquet(f"{out}/fct_image_detections")
    joined = {r.message_id: (r.views, r.total_engagement) for r in facts.collect()}
    assert joined == {7: (10, 13), 8: (None, None)}


def test_full_run_stops_when_load_fails(spark, scratch):
    broken = spark.createDataFrame([("b/2024-05-01/c.json", "[]", T0)], LAKE_FILES).withColumnRenamed("body", "content")
    raw = spark.createDataFrame([], RAW_MESSAGES)
    detections = _detections(spark, [])
    stages = jobs.full_refresh_run(broken, raw, detections, f"{scratch}/run", AS_OF).collect()
    assert [(r.stage, r.status) for r in stages] == [("load", "failed")]


def test_full_run_on_small_lake(spark, scratch):
    body = '[{"message_id": 1, "channel_name": "chan", "message_date": "2024-05-01T10:00:00Z", "views": 5}]'
    files = spark.createDataFrame([("b/2024-05-01/chan.json", body, T0)], LAKE_FILES)
    raw = spark.createDataFrame([], RAW_MESSAGES)
    detections = _detections(spark, [("data/raw/images/chan/1.jpg", [_det("pill", 0.9)], T0, "m")])
    stages = {r.stage: (r.status, r.row_count) for r in jobs.full_refresh_run(files, raw, detections, f"{scratch}/run", AS_OF).collect()}
    assert stages == {"load": ("ok", 1), "transform": ("ok", 1), "enrich": ("ok", 1), "test": ("ok", 0)}
