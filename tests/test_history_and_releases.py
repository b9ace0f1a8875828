"""Jobs that add to what earlier runs wrote: post histories and releases of checked marts."""

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chanlake.operators import coverage, reports
from chanlake.plans import jobs
from chanlake.sources import versions
from chanlake.sources.tables import CHANNEL_POSTS, LAKE_FILES, RAW_MESSAGES, empty_table

T0 = dt.datetime(2024, 5, 1)
AS_OF = dt.datetime(2024, 6, 1)


def _fetch(channel, pid, views, hour, text="t"):
    return (channel, pid, T0, text, None, views, None, None, T0 + dt.timedelta(hours=hour))


def plain_history(rows):
    """Versions by walking over each post's fetches in order."""
    fetches = defaultdict(dict)
    for channel, pid, _, text, _, views, _, _, fetched in rows:
        seen = fetches[channel.removeprefix("@"), pid]
        seen[fetched] = max(seen.get(fetched, (-1, "")), (views or 0, text or ""))
    found = []
    for post, seen in fetches.items():
        runs = [(value, next(times)[0]) for value, times in itertools.groupby(sorted(seen.items()), lambda item: item[1])]
        ends = [start for _, start in runs[1:]] + [None]
        found += [(*post, n, start, end, *value) for n, ((value, start), end) in enumerate(zip(runs, ends), 1)]
    return sorted(found, key=str)


def test_history_of_several_runs_equals_one_run(spark, scratch):
    rng = random.Random(4)
    rows = [
        _fetch(rng.choice(["a", "@a", "b"]), rng.randrange(30), rng.choice([None, 0, 1, 2]), rng.randrange(8), rng.choice(["t", None]))
        for _ in range(400)
    ]
    rows += rows[:20]
    expected = plain_history(rows)
    # fetches of all times are spread over the runs, so late ones split earlier versions
    for start in range(3):
        part = spark.createDataFrame(rows[start::3], CHANNEL_POSTS)
        history = jobs.update_post_history(part, f"{scratch}/runs", width=10)
    columns = ["channel_name", "message_id", "version", "valid_from", "valid_to", "views", "message_text"]
    assert sorted(map(tuple, history.select(columns).collect()), key=str) == expected
    before = {name for _, _, names in os.walk(f"{scratch}/runs/parts") for name in names}
    again = jobs.update_post_history(spark.createDataFrame(rows[:1], CHANNEL_POSTS), f"{scratch}/runs")
    assert sorted(map(tuple, again.select(columns).collect()), key=str) == expected
    new = [f for f, _, names in os.walk(f"{scratch}/runs/parts") for name in names if name not in before and name.endswith(".parquet")]
    assert {os.path.basename(folder) for folder in new} == {f"key_range={rows[0][1] // 10 * 10}"}
    assert jobs.update_post_history(empty_table(spark, "channel_posts"), f"{scratch}/none").isEmpty()


def _raw(mid, date=T0, channel="chan", views=1, forwards=0):
    return (mid, channel, date, "x", False, None, views, forwards, 0, T0, "{}")


def test_failed_checks_leave_the_published_marts(spark, scratch):
    rows = [_raw(1), _raw(2, None, ""), _raw(3, AS_OF + dt.timedelta(days=1), views=-1, forwards=-1), _raw(4, views=None)]
    judged = {r.message_id: r for r in jobs.publish_checked_marts(spark.createDataFrame(rows, RAW_MESSAGES), scratch, AS_OF).collect()}
    assert {i: r.reasons for i, r in judged.items()} == {
        1: [], 2: ["no_channel", "no_date"], 3: ["future_date", "negative_forwards", "negative_views"], 4: [],
    }
    facts = jobs.read_published_mart(spark, scratch, "fct_messages")
    assert {(r.message_id, r.message_key) for r in facts.collect()} == {(i, judged[i].message_key) for i in (1, 4)}
    # the same id twice breaks a check
    with pytest.raises(jobs.FailedChecks):
        jobs.publish_checked_marts(spark.createDataFrame([_raw(7), _raw(7)], RAW_MESSAGES), scratch, AS_OF)
    facts = jobs.read_published_mart(spark, scratch, "fct_messages")
    assert sorted(r.message_id for r in facts.collect()) == [1, 4]
    latest = versions.version_path(f"{scratch}/checks/failures", *versions.latest_version(spark, f"{scratch}/checks/failures"))
    assert not spark.read.parquet(latest).isEmpty()
    with pytest.raises(FileNotFoundError):
        jobs.read_published_mart(spark, f"{scratch}/other", "fct_messages")


def test_shared_ads(spark):
    texts = [(1, " A ", T0, "Big SALE, 10%"), (2, "b", None, "big sale: 20"), (3, "a", T0, "bigsale"), (4, "b", T0, "12"), (5, "", T0, "big sale"), (6, "c", T0, "Élan"), (7, "d", T0, "élan")]
    columns = {"has_media": False, "image_path": None, "views": 0, "forwards": 0, "replies": 0, "raw_data": None}
    raw = spark.createDataFrame(texts, "message_id long, channel_name string, message_date timestamp_ntz, message_text string")
    found = reports.shared_ads(raw.withColumns({c: F.lit(v) for c, v in columns.items()})).collect()
    assert [tuple(r) for r in found] == [("bigsale", 3, 2, "a", T0, T0)]


def test_coverage_counts_each_post_once(spark):
    posts = spark.createDataFrame([_fetch(c, i, 1, 0) for c, i in [("@A", 1), ("a", 1), (" a ", 2), ("b", 3), ("b", 0)]], CHANNEL_POSTS)
    body = '[{"message_id": 1}, {"message_id": 9}, {"message_id": null}]'
    files = spark.createDataFrame([(f"{run}/2024-05-01/a.json", body, T0) for run in (1, 2)], LAKE_FILES)
    raw = spark.createDataFrame([_raw(1, channel="A"), _raw(9, channel="b")], RAW_MESSAGES)
    tables = [posts, files, raw, empty_table(spark, "image_files"), empty_table(spark, "object_detections")]
    expected = [("a", 2, 1, 2, 1, 0, 0), ("b", 1, 1, 0, 0, 0, 0)]
    assert sorted(map(tuple, coverage.load_coverage_by_channel(*tables).collect())) == expected
    twice = [table.unionAll(table) for table in tables]
    assert sorted(map(tuple, coverage.load_coverage_by_channel(*twice).collect())) == expected
