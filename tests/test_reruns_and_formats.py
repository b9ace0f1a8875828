"""Jobs that run again on the same folder, values that files must keep, and results in other time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chanlake.functions.dates import iso_utc_text, sql_timestamp_text, whole_days_between
from chanlake.operators import images, ingest, reports
from chanlake.plans import jobs
from chanlake.sources import lake, results
from chanlake.sources.tables import empty_table, read_table

AS_OF = dt.datetime(2024, 6, 1)


def test_lake_bodies(spark):
    # made up for the test: bodies as broken writers leave them
    bodies = {
        "a": '[{"message_id":1,"views":1,"views":2},{"message_id":2}]',
        "b": '[{"message_id":1}] garbage',
        "c": '[{"message_id":1}],[{"message_id":2}]',
        "d": "123 abc",
        "e": '[1],"x":2',
        "f": '{"message_id":1}',
        "g": " \n",
        "h": '[{"message_id":1}',
        "i": "[]",
        "j": '[{"message_id":1}]} garbage',
        "k": '[{"message_id":1}]] garbage',
        "l": '{"message_id":1}] garbage',
        "m": '[{"message_id":1}]} garbage ]',
        "n": '["{\\"message_id\\":5}", {"message_id":6,"message_text":"{"}, "\\u007b", 7, null]',
    }
    files = spark.createDataFrame([(f"b/2024-01-01/{k}.json", v) for k, v in bodies.items()], "path string, body string")
    scan = lake.scan_lake(files)
    assert sorted((r.path[-6], r.pos, r.message_id) for r in scan.collect()) == [("a", 0, 1), ("a", 1, 2), ("n", 1, 6)]
    assert [r.views for r in ingest.coerce_raw(scan.where("path like '%a.json'")).orderBy("pos").collect()] == [2, 0]
    reasons = {r.path[-6]: r.reason for r in lake.corrupt_lake_files(files).collect()}
    invalid = dict.fromkeys("bcdehjklm", "invalid_json")
    assert reasons == invalid | {"f": "not_array", "g": "empty"}


def test_lake_file_above_the_variant_limit(spark):
    record = F.concat(F.lit('{"message_id":1,"message_text":"'), F.repeat(F.lit("x"), (F.col("id") + 1_000_000).cast("int")), F.lit('"}'))
    body = F.concat(F.lit("["), F.repeat(F.concat(record, F.lit(",")), 139), record, F.lit("]"))
    files = spark.range(1).select(F.lit("b/2024-01-01/a.json").alias("path"), body.alias("body"))
    assert lake.scan_lake(files).select("pos", "message_id").count() == 140


def test_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = (
            spark.sql("select timestamp_ntz'2024-03-10 02:30:00.12' a, timestamp_ntz'2024-03-11 02:30:00.12' b")
            .select(iso_utc_text(F.col("a")), sql_timestamp_text(F.col("a")), whole_days_between(F.col("a"), F.col("b")))
            .first()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2024-03-10T02:30:00.120000+00:00", "2024-03-10 02:30:00.12", 1)


def test_enrichment_appends_on_every_run(spark, sf001, scratch):
    detections = read_table(spark, sf001, "object_detections").limit(200)
    raw = read_table(spark, sf001, "message_store")
    first = jobs.enrich_images_job(detections, raw, scratch, mode="append").count()
    second = jobs.enrich_images_job(detections, raw, scratch, mode="append")
    assert second.count() == 2 * first > 0
    assert second.select("detection_id").distinct().count() == 2 * first


def test_result_files_keep_values(spark, sf001, scratch):
    enriched = images.enrich_images(read_table(spark, sf001, "object_detections")).limit(3)
    exact = enriched.withColumns(
        {"processed_at": F.lit("2024-01-01 10:00:00.123456").cast("timestamp_ntz"), "channel": F.lit(" padded ")}
    )
    results.write_results_json(exact, f"{scratch}/json")
    results.write_results_csv(exact, f"{scratch}/csv")
    assert {r.processed_at.microsecond for r in results.read_results_json(spark, f"{scratch}/json").collect()} == {123456}
    assert {r.channel for r in results.read_results_csv(spark, f"{scratch}/csv").collect()} == {" padded "}


def test_backfill_takes_late_files(spark, scratch):
    body = '[{{"message_id":{},"channel_name":"a","views":{}}}]'
    rows = [("b/2024-01-01/a.json", body.format(1, 1)), ("b/2024-01-02/a.json", body.format(2, 1))]
    late = [("b/2024-01-01/b.json", body.format(3, 5)), ("b/unknown/a.json", body.format(1, 9))]
    raw = empty_table(spark, "message_store")
    schema = "path string, body string"
    jobs.backfill_by_day(spark.createDataFrame(rows, schema), raw, f"{scratch}/back", AS_OF)
    files = spark.createDataFrame(rows + late, schema)
    again = jobs.backfill_by_day(files, raw, f"{scratch}/back", AS_OF)
    full = jobs.load_lake_to_store(files, raw, f"{scratch}/full", AS_OF)
    assert sorted(map(str, again.collect())) == sorted(map(str, full.collect()))
    assert {r.message_id: r.views for r in again.collect()} == {1: 9, 2: 1, 3: 5}


def test_strict_checks_raise_after_storing(spark, sf001, scratch):
    raw = read_table(spark, sf001, "message_store")
    with pytest.raises(jobs.FailedChecks):
        jobs.run_checks(raw, scratch, strict=True)
    assert jobs.run_checks(raw, scratch).where("not passed").count() > 0


def test_media_flags_that_are_all_null(spark):
    raw = spark.createDataFrame([(1, None)], "message_id long, has_media boolean")
    full = empty_table(spark, "message_store").unionByName(raw, allowMissingColumns=True)
    assert reports.message_stats(full).first().with_media == 0


def test_channel_without_a_name_stays_in_the_lake(spark, scratch):
    row = (1, None, "text", False, None, 1, 0, 0, "2024-01-01", "")
    lake.write_lake(spark.createDataFrame([row], lake.WRITTEN_LAKE), scratch)
    assert [r.channel_name for r in lake.read_written_lake(spark, scratch).collect()] == [""]
