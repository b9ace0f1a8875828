"""Ingest operators and jobs on small hand-built rows, with odd rows and the stated laws."""

import datetime as dt
import json

from pyspark.sql import functions as F

from chanlake.operators import images, ingest
from chanlake.plans import jobs
from chanlake.sources import lake
from chanlake.sources.tables import CHANNEL_LISTS, CHANNEL_POSTS, LAKE_FILES, RAW_MESSAGES

AS_OF = dt.datetime(2024, 6, 1)
T0 = dt.datetime(2024, 5, 1, 10, 0)


def files_df(spark, files):
    return spark.createDataFrame([(p, b, T0) for p, b in files], LAKE_FILES)


def rec(mid, channel="chan", date="2024-05-01T10:00:00+00:00", **extra):
    # Post records made up for the test.
    r = {"message_id": mid, "channel_name": channel, "message_date": date, "message_text": f"post {mid}",
         "has_media": False, "image_path": None, "views": 10, "forwards": 1, "replies": 0}
    r.update(extra)
    return r


def test_normalize_channels(spark):
    lists = spark.createDataFrame(
        [(1, " a , https://t.me/bname/12 ,t.me/c,\tt.me/ , @d,,a ,https://x.invalid/joinchat", T0), (2, "", T0)],
        CHANNEL_LISTS,
    )
    rows = [tuple(r) for r in ingest.normalize_channels(lists).orderBy("list_id", "pos").collect()]
    assert rows == [
        (1, 0, "a"),
        (1, 1, "bname"),
        (1, 2, "c"),
        (1, 3, "@d"),
        (1, 4, "a"),
        (1, 5, "https://x.invalid/joinchat"),
    ]


def test_scan_and_corrupt_files(spark):
    good = json.dumps([rec(1), rec("2"), 5, rec(3, extra_key=1)])
    files = files_df(
        spark,
        [
            ("b/2024-05-01/chan.json", good),
            ("b/unknown/chan.json", "[]"),
            ("b/2024-05-02/x.json", ""),
            ("b/2024-05-02/y.json", "null"),
            ("b/2024-05-02/z.json", "[{\"message_id\": 1"),
            ("b/2024-05-02/w.json", "not json"),
            ("b/2024-05-02/v.json", "{\"a\": 1}"),
        ],
    )
    scanned = lake.scan_lake(files).orderBy("path", "pos").collect()
    assert [(r.path, r.pos, r.day, r.message_id) for r in scanned] == [
        ("b/2024-05-01/chan.json", 0, "2024-05-01", 1),
        ("b/2024-05-01/chan.json", 1, "2024-05-01", None),
        ("b/2024-05-01/chan.json", 3, "2024-05-01", 3),
    ]
    assert json.loads(scanned[0].record) == rec(1)
    bad = {r.path: r.reason for r in lake.corrupt_lake_files(files).collect()}
    assert bad == {
        "b/2024-05-02/x.json": "empty",
        "b/2024-05-02/y.json": "not_array",
        "b/2024-05-02/z.json": "invalid_json",
        "b/2024-05-02/w.json": "invalid_json",
        "b/2024-05-02/v.json": "not_array",
    }
    assert lake.scan_lake_day(files, "2030-01-01").count() == 0


def test_coerce_missing_null_and_strings(spark):
    records = [
        {"message_id": 1, "channel_name": "c"},
        {"message_id": 2, "channel_name": "c", "message_text": None, "has_media": None, "views": None},
        {"message_id": 3, "channel_name": "c", "has_media": 1, "views": "42", "forwards": -3, "replies": 2.5},
        {"message_id": 4, "channel_name": "c", "has_media": "TRUE", "message_date": "2024-05-01T01:00:00+03:00"},
        {"message_id": 5, "channel_name": "c", "has_media": "yes", "message_date": "2024-13-01"},
    ]
    files = files_df(spark, [("b/2024-05-01/c.json", json.dumps(records))])
    rows = {r.message_id: r for r in ingest.coerce_raw(lake.scan_lake(files)).collect()}
    assert (rows[1].message_text, rows[1].has_media, rows[1].views, rows[1].replies) == ("", False, 0, 0)
    assert (rows[2].message_text, rows[2].has_media, rows[2].views) == (None, None, None)
    assert (rows[3].has_media, rows[3].views, rows[3].forwards, rows[3].replies) == (True, 42, -3, None)
    assert rows[4].has_media is True and rows[4].message_date == dt.datetime(2024, 4, 30, 22, 0)
    assert rows[5].has_media is None and rows[5].message_date is None


def test_load_rejects_reasons(spark):
    records = [rec(None), rec(7, channel=None), rec(8, channel="x" * 101), rec(9, channel="x" * 100)]
    files = files_df(spark, [("b/2024-05-01/c.json", json.dumps(records))])
    coerced = ingest.coerce_raw(lake.scan_lake(files))
    reasons = sorted(r.reason for r in ingest.load_rejects(coerced).collect())
    assert reasons == ["channel_too_long", "null_channel", "null_id"]
    assert [r.message_id for r in ingest.loadable(coerced).collect()] == [9]


def raw_row(mid, views, scraped=dt.datetime(2024, 1, 1), text="old"):
    return (mid, "chan", dt.datetime(2024, 4, 1), text, True, None, views, 1, 0, scraped, "{}")


def posts_df(spark, rows):
    return spark.createDataFrame(rows, CHANNEL_POSTS)


def post(pid, views, fetched, channel="chan", text="new", date=dt.datetime(2024, 5, 1, 10)):
    return (channel, pid, date, text, None, views, 2, None, fetched)


def test_upsert_and_replace(spark):
    target = spark.createDataFrame([raw_row(1, 5), raw_row(2, 6)], RAW_MESSAGES)
    batch = ingest.normalize_messages(
        posts_df(spark, [post(1, 50, T0), post(1, None, T0 + dt.timedelta(hours=1), text=None), post(3, 7, T0)])
    )
    up = {r.message_id: r for r in ingest.upsert_messages(target, batch, AS_OF).collect()}
    assert set(up) == {1, 2, 3}
    # The later fetch wins with its text defaulted to '' and views 0 (flattening defaults).
    assert (up[1].views, up[1].message_text, up[1].scraped_at) == (0, "", dt.datetime(2024, 1, 1))
    assert up[2].views == 6 and up[3].scraped_at == AS_OF
    again = ingest.upsert_messages(ingest.upsert_messages(target, batch, AS_OF), batch, AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, ingest.upsert_messages(target, batch, AS_OF).collect()))
    rep = {r.message_id: r for r in ingest.replace_messages(target, batch, AS_OF).collect()}
    assert rep[1].scraped_at == AS_OF and rep[2].scraped_at == dt.datetime(2024, 1, 1)


def test_upsert_null_wins(spark):
    target = spark.createDataFrame([raw_row(1, 5)], RAW_MESSAGES)
    winners = spark.createDataFrame(
        [(1, "chan", None, None, None, None, None, None, None, "{}")],
        "message_id long, channel_name string, message_date timestamp_ntz, message_text string, has_media boolean, "
        "image_path string, views int, forwards int, replies int, raw_data string",
    )
    row = ingest.upsert(target, winners, AS_OF).first()
    assert (row.views, row.message_text, row.scraped_at) == (None, None, dt.datetime(2024, 1, 1))
    replaced = ingest.upsert(target, winners, AS_OF, replace=True).first()
    assert replaced.has_media is False and replaced.scraped_at == AS_OF


def test_lake_merge_first_wins(spark):
    files = files_df(spark, [("b/2024-05-01/chan.json", json.dumps([rec(1001), rec(1001, views=99), rec(0)]))])
    new = ingest.normalize_messages(
        posts_df(spark, [post(1001, 500, T0, channel="@chan"), post(1002, 5, T0, channel="@chan")])
    )
    rows = sorted(tuple(r) for r in ingest.lake_merge_first_wins(lake.scan_lake(files), new).collect())
    assert rows == [("2024-05-01", "chan", 1001, "existing"), ("2024-05-01", "chan", 1002, "new")]


def test_latest_per_channel_matches_brute_force(spark):
    lists = spark.createDataFrame([(1, "@a, t.me/b/3, c", T0)], CHANNEL_LISTS)
    rows = []
    for ch in ["a", "@a", "b", "z"]:
        for i in range(1, 8):
            rows.append(post(i, i * 10, T0 + dt.timedelta(minutes=i), channel=ch))
            rows.append(post(i, i * 10 + 1, T0 + dt.timedelta(days=1), channel=ch))
    posts = posts_df(spark, rows)
    got = sorted(
        (r.channel, r.id, r.views, r.rank)
        for r in ingest.latest_per_channel(posts, lists, 1, limit=3).collect()
    )
    want = []
    for ch in ["a", "b"]:
        for rank, i in enumerate([7, 6, 5], start=1):
            want.append((ch, i, i * 10, rank))
    assert got == sorted(want)


def test_sequential_detection_ids(spark):
    enriched = spark.createDataFrame(
        [(f"p{i % 7}", "c", i, "other", False, {}, [], 0, [], T0 + dt.timedelta(minutes=i % 5)) for i in range(50)],
        images._enriched_all(spark.createDataFrame([], "image_path string, detections "
                                                    + images.det.DETECTIONS_TYPE.simpleString()
                                                    + ", processed_at timestamp_ntz"), 0.25).schema,
    )
    rows = images.numbered_detections(enriched).collect()
    assert sorted(r.detection_id for r in rows) == list(range(1, 51))
    ordered = sorted(rows, key=lambda r: r.detection_id)
    keys = [(r.processed_at, r.image_path) for r in ordered]
    assert keys == sorted(keys)
    again = images.numbered_detections(enriched, last_id=50)
    assert sorted(r.detection_id for r in again.collect()) == list(range(51, 101))


def test_lake_write_by_day_is_idempotent(spark, scratch):
    posts = posts_df(
        spark,
        [post(1, 5, T0), post(1, 9, T0 + dt.timedelta(hours=2)), post(2, 5, T0, date=None), post(0, 1, T0)],
    )
    flat = ingest.normalize_messages(posts)
    root = f"{scratch}/lake"
    first = sorted(tuple(r) for r in jobs.lake_write_by_day(flat, root).collect())
    second = sorted(tuple(r) for r in jobs.lake_write_by_day(flat, root).collect())
    assert first == second
    by_id = {(r[-2], r[0]): r for r in first}
    assert by_id[("2024-05-01", 1)][5] == 5  # first fetch kept
    assert ("unknown", 2) in by_id and all(r[0] != 0 for r in first)


def test_backfill_equals_full_load(spark, scratch):
    files = files_df(
        spark,
        [
            ("b1/2024-05-01/chan.json", json.dumps([rec(1, views=1), rec(2, views=2)])),
            ("b1/2024-05-02/chan.json", json.dumps([rec(1, views=3), rec(3, views=4)])),
            ("b2/unknown/chan.json", json.dumps([rec(3, date="bad", views=5)])),
            ("b2/2024-05-02/other.json", "not json"),
        ],
    )
    target = spark.createDataFrame([raw_row(2, 0), raw_row(9, 9)], RAW_MESSAGES)
    full = jobs.load_lake_to_store(files, target, f"{scratch}/full", AS_OF)
    back = jobs.backfill_by_day(files, target, f"{scratch}/back", AS_OF)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, back.collect()))
    views = {r.message_id: r.views for r in full.collect()}
    assert views == {1: 3, 2: 2, 3: 5, 9: 9}
    # A rerun resumes after the last finished day and changes nothing.
    again = jobs.backfill_by_day(files, target, f"{scratch}/back", AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, back.collect()))


def test_upsert_with_channel_in_the_key(spark):
    target = spark.createDataFrame([raw_row(1, 5)], RAW_MESSAGES)
    batch = ingest.normalize_messages(
        posts_df(spark, [post(1, 50, T0, channel="other"), post(1, 70, T0, channel="chan")])
    )
    by_id = ingest.upsert_messages(target, batch, AS_OF).collect()
    assert len(by_id) == 1
    both = {(r.channel_name, r.message_id): r.views for r in
            ingest.upsert_messages(target, batch, AS_OF, keys=("channel_name", "message_id")).collect()}
    assert both == {("chan", 1): 70, ("other", 1): 50}


def test_coerced_dates_agree_with_python_iso_parser(spark, sf001):
    from chanlake.sources.tables import read_table

    rows = ingest.coerce_raw(lake.scan_lake(read_table(spark, sf001, "lake_files"))).select("raw_data", "message_date").collect()
    for r in rows:
        text = json.loads(r.raw_data).get("message_date")
        try:
            want = dt.datetime.fromisoformat(text) if isinstance(text, str) else None
        except ValueError:
            want = None
        if want is not None and want.tzinfo is not None:
            want = want.astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert r.message_date == want, text
