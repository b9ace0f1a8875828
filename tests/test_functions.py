"""Column functions on small hand-built rows, checked against plain Python."""

import datetime as dt
import random
from fractions import Fraction
from math import floor

from pyspark.sql import functions as F

from chanlake.functions.dates import iso_utc_text, parse_iso_utc, sql_timestamp_text, whole_days_between
from chanlake.functions.detections import (
    DETECTIONS_TYPE,
    class_counts,
    distinct_classes,
    has_medical_object,
    image_category,
    keep_confident,
    top_detections,
)
from chanlake.functions.numeric import ratio_half_up
from chanlake.functions.paths import numeric_stem, parent_dir_name
from chanlake.functions.text import matches_search


def test_ratio_half_up_is_exact(spark):
    rng = random.Random(7)
    pairs = [(201, 200), (1, 8), (5, 2), (0, 3), (2**40 + 1, 3)] + [
        (rng.randint(0, 10**9), rng.randint(1, 10**6)) for _ in range(300)
    ]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    want = [floor(Fraction(200 * n + d, 2 * d)) / 100 for n, d in pairs]
    assert got == want
    assert got[0] == 1.01


def test_ratio_half_up_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "n long, d long")
    assert df.select(ratio_half_up(F.col("n"), F.col("d"))).first()[0] is None


def test_parse_iso_utc(spark):
    cases = [
        ("2026-06-28T01:00:00+03:00", dt.datetime(2026, 6, 27, 22, 0)),
        ("2024-01-06T12:48:19Z", dt.datetime(2024, 1, 6, 12, 48, 19)),
        ("2024-01-06 12:48:19", dt.datetime(2024, 1, 6, 12, 48, 19)),
        ("2024-01-06T12:48:19.250000-01:30", dt.datetime(2024, 1, 6, 14, 18, 19, 250000)),
        ("2024-01-06", dt.datetime(2024, 1, 6)),
        ("2024-02-30T10:00:00", None),
        ("2026", None),
        ("yesterday", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_iso_utc(F.col("s"))).collect()]
    assert got == [w for _, w in cases]


def test_timestamp_texts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 3, 4, 5),), (dt.datetime(2024, 1, 2, 3, 4, 5, 120000),), (None,)], "t timestamp_ntz"
    )
    iso = [r[0] for r in df.select(iso_utc_text(F.col("t"))).collect()]
    sql = [r[0] for r in df.select(sql_timestamp_text(F.col("t"))).collect()]
    assert iso == ["2024-01-02T03:04:05+00:00", "2024-01-02T03:04:05.120000+00:00", None]
    assert sql[:2] == ["2024-01-02 03:04:05", "2024-01-02 03:04:05.12"]


def test_whole_days_between(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)), (dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 3, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(whole_days_between(F.col("a"), F.col("b"))).collect()] == [0, 2]


def test_search_wildcards_and_folding(spark):
    # Texts made up for the test.
    texts = ["50% off", "a_b", "path\\x", "CAFÉ", "café", "plain", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")

    def hits(q):
        return [r[0] for r in df.filter(matches_search(F.col("t"), q)).collect()]

    assert hits("%") == ["50% off", "a_b", "path\\x", "CAFÉ", "café", "plain"]
    assert hits("a_b") == ["a_b"]
    assert hits("\\") == ["path\\x"]
    assert hits("é") == ["café"]
    assert hits("CAF") == ["CAFÉ", "café"]


def test_path_keys(spark):
    paths = [
        "data/raw/images/chan/123.jpg",
        "data\\raw\\images\\chan\\456.png",
        "data/raw/images/chan/2024/789.jpg",
        "data/raw/images/chan/ 12.jpg",
        "data/raw/images/chan/abc.jpg",
        "lonely.jpg",
        "data/raw/images/chan/99999999999999999999999.jpg",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select(parent_dir_name(F.col("p")), numeric_stem(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [
        ("chan", 123),
        ("chan", 456),
        ("2024", 789),
        ("chan", None),
        ("chan", None),
        (None, None),
        ("chan", None),
    ]


def _det(cls, conf, cid=0):
    return {"class_id": cid, "class": cls, "confidence": conf, "bbox": [0.0, 0.0, 1.0, 1.0]}


def test_detection_functions(spark):
    images = [
        [_det("person", 0.9), _det("cup", 0.8)],
        [_det("pill", 0.7)],
        [],
        [_det("person", 0.5), _det("bottle", 0.4)],
        [_det(None, 0.9), _det("box", 0.25), _det("box", None)],
        [_det("mask", 0.3, i) for i in range(6)],
    ]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(images)], f"i int, d {DETECTIONS_TYPE.simpleString()}")
    kept = df.select("i", keep_confident(F.col("d")).alias("d"))
    rows = kept.select(
        "i",
        image_category(F.col("d")),
        has_medical_object(F.col("d")),
        class_counts(F.col("d")),
        F.size("d"),
        distinct_classes(F.col("d")),
        F.transform(top_detections(F.col("d")), lambda x: x["class_id"]),
    ).collect()
    by_image = {r[0]: tuple(r)[1:] for r in rows}
    assert by_image[0][:2] == ("lifestyle", False)
    assert by_image[1][:2] == ("other", True)
    assert by_image[2] == ("other", False, {}, 0, [], [])
    assert by_image[3][0] == "promotional" and by_image[3][1] is True
    # NULL class kept in the total, ignored in counts; 0.25 and NULL confidence dropped.
    assert by_image[4][2:5] == ({}, 1, [])
    assert by_image[5][5] == [0, 1, 2, 3, 4]


def test_literal_search(spark):
    # Texts made up for the test.
    df = spark.createDataFrame([("50% off",), ("500 off",), ("a_b",), ("axb",)], "t string")

    def hits(q, literal):
        return sorted(r[0] for r in df.filter(matches_search(F.col("t"), q, literal)).collect())

    assert hits("50%", False) == ["50% off", "500 off"]
    assert hits("50%", True) == ["50% off"]
    assert hits("a_b", False) == ["a_b", "axb"]
    assert hits("a_b", True) == ["a_b"]
