"""Property tests: generated inputs checked against Python's own date parsing and exact fractions."""

import datetime as dt
from fractions import Fraction
from math import floor

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chanlake.functions.dates import parse_iso_utc
from chanlake.functions.numeric import ratio_half_up
from chanlake.operators import ingest
from chanlake.sources.tables import CHANNEL_POSTS, RAW_MESSAGES

two = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
# ISO texts as the lake writes them: a date, optionally a time HH:MM[:SS[.ffffff]] and a zone.
iso_texts = st.builds(
    lambda y, mo, d, sep, hh, mm, ss, frac, zone: f"{y:04d}-{mo}-{d}"
    + (f"{sep}{hh}:{mm}{ss}{frac if ss else ''}{zone}" if sep else ""),
    st.integers(min_value=1900, max_value=2100),
    st.integers(min_value=0, max_value=13).map(lambda v: f"{v:02d}"),
    st.integers(min_value=0, max_value=32).map(lambda v: f"{v:02d}"),
    st.sampled_from(["", "T", " "]),
    st.integers(min_value=0, max_value=24).map(lambda v: f"{v:02d}"),
    two,
    st.one_of(st.just(""), two.map(lambda v: f":{v}")),
    st.one_of(st.just(""), st.integers(min_value=0, max_value=999999).map(lambda v: f".{v:06d}")),
    st.one_of(st.just(""), st.just("Z"), st.builds(lambda s, h, m: f"{s}{h:02d}:{m:02d}", st.sampled_from("+-"), st.integers(0, 14), st.sampled_from([0, 30, 45]))),
)


def python_utc(text):
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


@settings(max_examples=20, deadline=None)
@given(st.lists(iso_texts, min_size=50, max_size=50))
def test_parse_iso_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_utc(F.col("s"))).collect()]
    for text, value in zip(texts, got):
        assert value == python_utc(text), text


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**7)), min_size=50, max_size=50))
def test_ratio_half_up_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [floor(Fraction(200 * n + d, 2 * d)) / 100 for n, d in pairs]


AS_OF = dt.datetime(2024, 6, 1)
STORED_AT = dt.datetime(2024, 1, 1)
post_rows = st.lists(
    st.tuples(
        st.integers(1, 6),  # id
        st.one_of(st.none(), st.integers(0, 500)),  # views
        st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),  # text
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=12, deadline=None)
@given(post_rows, st.sets(st.integers(1, 6), max_size=4))
def test_upsert_matches_brute_force_and_is_idempotent(spark, rows, stored_ids):
    # Posts and stored rows made up for the test; fetch times are distinct and increasing.
    posts = [
        ("chan", pid, dt.datetime(2024, 5, 1), text, None, views, 0, None, dt.datetime(2024, 5, 2) + dt.timedelta(minutes=i))
        for i, (pid, views, text) in enumerate(rows)
    ]
    stored = [(pid, "chan", None, "old", True, None, -1, 0, 0, STORED_AT, "{}") for pid in sorted(stored_ids)]
    target = spark.createDataFrame(stored, RAW_MESSAGES)
    batch = ingest.normalize_messages(spark.createDataFrame(posts, CHANNEL_POSTS))
    once = ingest.upsert_messages(target, batch, AS_OF)
    got = {r.message_id: (r.views, r.message_text, r.scraped_at) for r in once.collect()}
    want = {pid: (-1, "old", STORED_AT) for pid in stored_ids}
    for pid, views, text in rows:  # later fetches overwrite earlier ones
        want[pid] = (views or 0, text or "", STORED_AT if pid in stored_ids else AS_OF)
    assert got == want
    twice = ingest.upsert_messages(once, batch, AS_OF)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
