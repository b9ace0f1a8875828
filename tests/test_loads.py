"""Raw-table loads: idempotent reruns, resume after a stopped write, strict mode, and lake folders on disk."""

import datetime as dt
import json
import os

import pytest

from chanlake.operators import images
from chanlake.plans import jobs
from chanlake.sources import lake, versions
from chanlake.sources.tables import LAKE_FILES, RAW_MESSAGES, read_table

AS_OF = dt.datetime(2024, 6, 1)
T0 = dt.datetime(2024, 5, 1)


def _rec(mid, views, channel="chan"):
    # Post records made up for the test.
    return {"message_id": mid, "channel_name": channel, "message_date": "2024-05-01T10:00:00+03:00", "views": views}


def _files(spark):
    return spark.createDataFrame(
        [
            ("b/2024-05-01/chan.json", json.dumps([_rec(1, 1), _rec(2, 2), _rec(None, 3)]), T0),
            ("b/2024-05-02/chan.json", json.dumps([_rec(1, 5)]), T0),
            ("b/unknown/chan.json", "truncated [", T0),
        ],
        LAKE_FILES,
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_load_is_idempotent(spark, scratch):
    files = _files(spark)
    start = spark.createDataFrame([(2, "chan", None, "old", False, None, 0, 0, 0, T0, "{}")], RAW_MESSAGES)
    once = jobs.load_lake_to_store(files, start, f"{scratch}/t", AS_OF, f"{scratch}/rejects")
    twice = jobs.load_lake_to_store(files, once, f"{scratch}/t", AS_OF)
    assert _rows(once) == _rows(twice)
    got = {r.message_id: (r.views, r.scraped_at, r.message_date) for r in once.collect()}
    assert got == {1: (5, AS_OF, dt.datetime(2024, 5, 1, 7)), 2: (2, T0, dt.datetime(2024, 5, 1, 7))}
    rejects = spark.read.parquet(versions.version_path(f"{scratch}/rejects", *versions.latest_version(spark, f"{scratch}/rejects")))
    assert [r.reason for r in rejects.collect()] == ["null_id"]


def test_incremental_day_load_resumes_after_stopped_write(spark, scratch):
    files = _files(spark)
    start = spark.createDataFrame([], RAW_MESSAGES)
    root = f"{scratch}/t"
    clean = _rows(jobs.incremental_day_load(files, start, "2024-05-01", f"{scratch}/clean", AS_OF))
    # A run that stopped mid-write leaves unfinished files, or an unfinished list of them, behind.
    os.makedirs(os.path.join(root, "parts", "stopped", "_temporary"))
    os.makedirs(os.path.join(root, "list", "v=000001-2024-05-01", "_temporary"))
    resumed = jobs.incremental_day_load(files, start, "2024-05-01", root, AS_OF)
    assert _rows(resumed) == clean
    rerun = jobs.incremental_day_load(files, resumed, "2024-05-01", root, AS_OF)
    assert _rows(rerun) == clean
    absent = jobs.incremental_day_load(files, resumed, "2030-01-01", root, AS_OF)
    assert _rows(absent) == clean


def test_strict_load_fails_before_writing(spark, scratch):
    files = _files(spark)
    start = spark.createDataFrame([], RAW_MESSAGES)
    with pytest.raises(jobs.RejectedRecords):
        jobs.load_lake_to_store(files, start, f"{scratch}/t", AS_OF, f"{scratch}/r", strict=True)
    assert versions.list_versions(spark, f"{scratch}/t") == []
    assert versions.list_versions(spark, f"{scratch}/r") == []


def test_lake_folder_on_disk_matches_table_scan(spark, scratch):
    root = os.path.join(scratch, "lake")
    contents = {
        "2024-05-01/chan.json": json.dumps([_rec(1, 1), _rec(2, 2)]),
        "unknown/chan.json": json.dumps([_rec(3, 3)]),
        "2024-05-02/bad.json": "not json",
        "2024-05-02/notes.txt": "ignored",
    }
    for rel, body in contents.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as fh:
            fh.write(body)
    from_disk = lake.read_lake_folder(spark, root)
    assert sorted(r.path for r in from_disk.collect()) == ["2024-05-01/chan.json", "2024-05-02/bad.json", "unknown/chan.json"]
    scanned = sorted((r.path, r.pos, r.day, r.message_id) for r in lake.scan_lake(from_disk).collect())
    assert scanned == [("2024-05-01/chan.json", 0, "2024-05-01", 1), ("2024-05-01/chan.json", 1, "2024-05-01", 2), ("unknown/chan.json", 0, "unknown", 3)]
    assert [r.path for r in lake.corrupt_lake_files(from_disk).collect()] == ["2024-05-02/bad.json"]
    assert lake.read_lake_folder(spark, os.path.join(scratch, "missing")).count() == 0
    one_day = lake.read_lake_folder(spark, root, day="2024-05-01")
    assert [f.rpartition("/lake/")[2] for f in one_day.inputFiles()] == ["2024-05-01/chan.json"]
    assert [r.path for r in one_day.collect()] == ["2024-05-01/chan.json"]
    assert lake.read_lake_folder(spark, root, day="2030-01-01").isEmpty()


def _written_files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/parts") for name in names if name.endswith(".parquet")}


def test_day_load_rewrites_only_the_ranges_of_its_ids(spark, scratch):
    stored = [(i, "chan", T0, "old", False, None, 0, 0, 0, T0, "{}") for i in range(0, 100, 2)]
    start = spark.createDataFrame(stored, RAW_MESSAGES)
    days = {"2024-05-01": [_rec(i, 1) for i in range(5, 15)], "2024-05-02": [_rec(11, 2), _rec(12, 2), _rec(205, 2)]}
    files = spark.createDataFrame([(f"b/{day}/chan.json", json.dumps(records), T0) for day, records in days.items()], LAKE_FILES)
    root = f"{scratch}/t"
    jobs.incremental_day_load(files, start, "2024-05-01", root, AS_OF, width=10)
    before = _written_files(root)
    table = jobs.incremental_day_load(files, start, "2024-05-02", root, AS_OF)
    new = _written_files(root) - before
    assert {os.path.basename(os.path.dirname(path)) for path in new} == {"key_range=10", "key_range=200"}
    assert _rows(table) == _rows(jobs.load_lake_to_store(files, start, f"{scratch}/full", AS_OF))
    # an absent day writes nothing
    jobs.incremental_day_load(files, start, "2030-01-01", root, AS_OF)
    assert _written_files(root) == before | new


def test_detections_are_added_as_new_files(spark, sf001, scratch):
    enriched = images.enrich_images(read_table(spark, sf001, "object_detections").limit(60))
    first = jobs.append_detections(enriched, scratch).count()
    before = _written_files(scratch)
    table = jobs.append_detections(enriched, scratch)
    assert before < _written_files(scratch)
    assert before <= {path.removeprefix("file://") for path in table.inputFiles()}
    assert sorted(r.detection_id for r in table.collect()) == list(range(1, 2 * first + 1))
    latest = jobs.append_detections(enriched, scratch, latest_only=True)
    assert latest.groupBy("image_path").count().where("count > 1").isEmpty() and not latest.isEmpty()
