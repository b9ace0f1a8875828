"""Jobs that keep lake and marts in order: refresh after a load, compaction, format drift and removal of channels."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chanlake.plans import jobs
from chanlake.sources import lake, versions
from chanlake.sources.parts import read_parts
from chanlake.sources.tables import CHANNEL_LISTS, LAKE_FILES, RAW_MESSAGES, read_table

AS_OF = dt.datetime(2024, 6, 1)
LATER = dt.datetime(2024, 6, 2)
T0 = dt.datetime(2024, 5, 1)
TABLES = ("channel_posts", "lake_files", "message_store", "image_files", "object_detections")


def _same(a, b):
    columns = [c for c in a.columns if c != "updated_at"]
    return sorted(map(str, a.select(columns).collect())) == sorted(map(str, b.select(columns).collect()))


def test_marts_after_day_loads_equal_a_rebuild(spark, sf001, scratch):
    files, initial = read_table(spark, sf001, "lake_files"), read_table(spark, sf001, "message_store")
    changes = {}
    for number, (day, as_of) in enumerate([("2024-04-02", AS_OF), ("2024-05-20", LATER), ("2024-05-20", LATER), ("2030-01-01", LATER)]):
        found = jobs.refresh_marts_after_load(files, initial, scratch, day, as_of, width=1000)
        changes[number] = Counter((r.mart, r.change) for r in found.collect())
    assert sum(changes[0].values()) > 0 and sum(changes[1].values()) > 0
    # a repeated day and an absent one change nothing
    assert not changes[2] and not changes[3]
    raw = read_parts(spark, f"{scratch}/raw_messages", RAW_MESSAGES)
    rebuilt = jobs.star_schema(raw, LATER)
    facts = read_parts(spark, f"{scratch}/fct_messages", rebuilt["fct_messages"].schema)
    assert _same(facts, rebuilt["fct_messages"])
    for name in ("dim_channels", "dim_dates"):
        assert _same(versions.read_latest(spark, f"{scratch}/{name}", rebuilt[name].limit(0)), rebuilt[name])
    # only rows that changed carry the time of the later load
    touched = changes[1]["fct_messages", "added"] + changes[1]["fct_messages", "changed"]
    assert facts.where(F.col("updated_at") == F.lit(LATER)).count() == touched


def test_post_with_a_new_date_moves_in_the_facts(spark, scratch):
    initial = spark.createDataFrame([(1, "a", T0, "x", False, None, 1, 0, 0, T0, "{}")], RAW_MESSAGES)
    body = json.dumps([{"message_id": 1, "channel_name": "a", "message_date": "2024-05-03T00:00:00Z"}])
    files = spark.createDataFrame([("b/2024-05-03/a.json", body, T0)], LAKE_FILES)
    found = jobs.refresh_marts_after_load(files, initial, scratch, as_of=AS_OF)
    assert Counter((r.mart, r.change) for r in found.collect()) == {
        ("fct_messages", "added"): 1, ("fct_messages", "removed"): 1, ("dim_channels", "changed"): 1,
        ("dim_dates", "added"): 1, ("dim_dates", "removed"): 1,
    }


def test_compacted_lake_keeps_every_record(spark, sf001, scratch):
    files = read_table(spark, sf001, "lake_files")
    new = jobs.compact_lake(files, scratch)
    old = lake.scan_lake(files).select("path", "pos", "day", "record").collect()
    expected = Counter()
    groups = {}
    for row in sorted(old, key=lambda r: (r.path.encode(), r.pos)):
        group = row.day, row.path.rpartition("/")[2].removesuffix(".json")
        expected[*group, groups.get(group, 0), row.record] += 1
        groups[group] = groups.get(group, 0) + 1
    assert Counter(map(tuple, new.collect())) == expected
    compacted = spark.read.parquet(versions.version_path(f"{scratch}/files", *versions.latest_version(spark, f"{scratch}/files")))
    assert compacted.count() == len(groups)
    again = jobs.compact_lake(compacted, f"{scratch}/again")
    assert Counter(map(tuple, again.collect())) == expected
    aside = versions.version_path(f"{scratch}/set_aside", *versions.latest_version(spark, f"{scratch}/set_aside"))
    assert spark.read.parquet(aside).count() == lake.corrupt_lake_files(files).count() > 0


def test_format_drift_counts_kinds_of_values(spark):
    # made up for the test: records of a writer that changes its format
    bodies = ['[{"message_id":1,"views":"5","extra":[1]},{"message_id":2.5,"views":null}]', '[{"message_id":3,"extra":{}}]']
    files = spark.createDataFrame([(f"b/2024-05-0{i}/a.json", body, T0 + dt.timedelta(days=i)) for i, body in enumerate(bodies)], LAKE_FILES)
    found = {(r.field, r.kind): (r.records, r.channels, r.first_written.day, r.last_written.day) for r in lake.lake_format_drift(files).collect()}
    assert found["message_id", "number"] == (3, 1, 1, 2)
    assert found["views", "string"] == found["views", "null"] == found["extra", "array"] == (1, 1, 1, 1)
    assert found["extra", "object"] == found["views", "missing"] == (1, 1, 2, 2)
    assert found["channel_name", "missing"] == (3, 1, 1, 2)
    assert ("extra", "missing") not in found


@pytest.mark.parametrize("entries", ["@Addis_Pharma_Hub, t.me/chemed_supply", " , "])
def test_removed_channels_are_gone_everywhere(spark, sf001, scratch, entries):
    tables = {name: read_table(spark, sf001, name) for name in TABLES}
    lists = spark.createDataFrame([(1, entries, T0)], CHANNEL_LISTS)
    counts = {r.table_name: (r.removed, r.kept) for r in jobs.remove_channels(tables, lists, 1, scratch).collect()}
    listed = {"addis_pharma_hub", "chemed_supply"} if "t.me" in entries else set()

    def owner(name, row):
        path = row.path if name in ("lake_files", "image_files") else row.image_path if name == "object_detections" else None
        if name == "lake_files":
            found = path.rpartition("/")[2].removesuffix(".json")
        elif path is not None:
            folders = path.replace("\\", "/").split("/")[:-1]
            found = (folders[folders.index("images") + 1 :] or [""])[0] if "images" in folders else ""
        else:
            found = row.channel_name
        return found.strip(" ").removeprefix("@").lower()

    for name, table in tables.items():
        columns = [c for c in ("path", "image_path", "channel_name") if c in table.columns]
        rows = [owner(name, row) in listed for row in table.select(columns if name != "message_store" else ["channel_name"]).collect()]
        assert counts[name] == (sum(rows), len(rows) - sum(rows))
        assert sum(rows) > 0 or not listed
    remaining = {name: versions.read_latest(spark, f"{scratch}/{name}", table) for name, table in tables.items()}
    again = jobs.remove_channels(remaining, lists, 1, f"{scratch}/again")
    assert all(r.removed == 0 and r.kept == counts[r.table_name][1] for r in again.collect())
