"""Sources and sinks: image folder listing, result files round trips, versioned tables."""

import datetime as dt
import json
import os

from chanlake.operators import images
from chanlake.sources import results, versions
from chanlake.sources.images import read_image_folder


def test_image_folder_listing(spark, scratch):
    root = os.path.join(scratch, "images")
    # Bytes made up for the test.
    files = {"chan/1.jpg": b"\xff\xd8a", "chan/2.JPG": b"\xff\xd8b", "chan/2024/3.png": b"\x89PNG", "chan/4.webp": b"RIFF"}
    for rel, content in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(content)
    listed = read_image_folder(spark, root)
    assert sorted(r.path for r in listed.collect()) == ["chan/1.jpg", "chan/2024/3.png"]
    assert sorted(r.path for r in images.image_scan(listed).collect()) == ["chan/1.jpg", "chan/2024/3.png"]


def _enriched(spark):
    det = {"class_id": 1, "class": 'bottle, "big"', "confidence": 0.9, "bbox": [1.0, 2.0, 3.0, 4.0]}
    rows = [
        ("p/a,b.jpg", 'chan "x"', 1, "product_display", True, {'bottle, "big"': 1}, [det], 1, [det], dt.datetime(2024, 7, 1)),
        ("p/line\nbreak.jpg", "chan", 2, "other", False, {}, [], 0, [], dt.datetime(2024, 7, 2)),
    ]
    return spark.createDataFrame(rows, results.ENRICHED_SCHEMA)


def test_results_csv_round_trip(spark, scratch):
    enriched = _enriched(spark)
    path = os.path.join(scratch, "csv")
    results.write_results_csv(enriched, path)
    back = {r.message_id: r for r in results.read_results_csv(spark, path).collect()}
    assert back["1"].channel == 'chan "x"' and back["1"].is_medical == "True"
    assert json.loads(back["1"].object_counts) == {'bottle, "big"': 1}
    assert json.loads(back["1"].top_objects_json)[0]["class"] == 'bottle, "big"'
    assert back["2"].image_path == "p/line\nbreak.jpg" and back["2"].is_medical == "False"


def test_results_json_round_trip(spark, scratch):
    enriched = _enriched(spark)
    path = os.path.join(scratch, "json")
    results.write_results_json(enriched, path)
    assert sorted(map(tuple, results.read_results_json(spark, path).collect())) == sorted(map(tuple, enriched.collect()))


def test_versions_switch_only_when_finished(spark, scratch):
    root = os.path.join(scratch, "table")
    empty = spark.createDataFrame([], "x int")
    assert versions.read_latest(spark, root, empty).count() == 0
    versions.write_version(spark.createDataFrame([(1,)], "x int"), root)
    os.makedirs(os.path.join(root, "v=000005"))  # an unfinished write
    assert [r.x for r in versions.read_latest(spark, root, empty).collect()] == [1]
    second = versions.write_version(spark.createDataFrame([(2,)], "x int"), root)
    assert second.endswith("v=000006")
    assert [r.x for r in versions.read_latest(spark, root, empty).collect()] == [2]


def _stub_detector():
    # A made-up detector for the test: bytes starting with b"bad" make it fail.
    def detect(content):
        if content.startswith(b"bad"):
            raise ValueError("cannot decode")
        return [{"class_id": 1, "class": "bottle", "confidence": len(content) / 10.0, "bbox": [0.0, 0.0, 1.0, 1.0]}]

    return detect


def test_detect_objects_batches_and_tolerates_failures(spark):
    files = spark.createDataFrame(
        [("images/a/1.jpg", b"abc"), ("images/a/2.jpg", b"bad bytes"), ("images/b/3.jpg", b"abcdefg")],
        "path string, content binary",
    ).repartition(2)
    rows = {r.image_path: r for r in images.detect_objects(files, _stub_detector, model_name="stub").collect()}
    assert set(rows) == {"images/a/1.jpg", "images/a/2.jpg", "images/b/3.jpg"}
    assert rows["images/a/2.jpg"].detections == []
    assert [(d["class"], d["confidence"]) for d in rows["images/b/3.jpg"].detections] == [("bottle", 0.7)]
    assert all(r.model == "stub" and r.processed_at is not None for r in rows.values())
