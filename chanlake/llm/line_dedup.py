"""Deleting passages that earlier documents already hold, by winnowing over line hashes.

A window is a shortest run of whole lines that holds enough words, counted from any line
forwards or backwards. Each window selects its smallest line hash: a choice that depends on
the window alone, so copies of a passage select the same lines. Only these fingerprints are
joined. Around each one that stands in two places, the match grows both ways over its
windows for as long as an earlier place holds them, and the later copy goes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.sources.storage import materialize

FINGERPRINTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("fingerprint", pa.int64()),
        ("windows", pa.list_(pa.int64())),
        ("lows", pa.list_(pa.int32())),
        ("highs", pa.list_(pa.int32())),
    ]
)


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _words(line: str) -> list[bytes]:
    return line.encode("utf-8", "surrogatepass").split()


def fingerprints(text: str | None, min_words: int) -> Iterator[tuple[int, list[int], list[int], list[int]]]:
    """The selected lines of a text: hash, and the windows that select it as hashes, first lines and ends.

    Lines are counted without blank ones. Of equal smallest hashes in a window, the first is selected.
    """
    lines = [words for line in (text or "").split("\n") if (words := _words(line))]
    hashes = [_hash(b" ".join(words)) for words in lines]
    packed = np.array(hashes, np.int64).tobytes()
    total = np.cumsum([0, *map(len, lines)])
    ends = np.searchsorted(total, total[:-1] + min_words).tolist()
    starts = (np.searchsorted(total, total[1:] - min_words, side="right") - 1).tolist()
    windows = {(low, high) for low, high in enumerate(ends) if high <= len(lines)}
    windows |= {(low, high) for high, low in enumerate(starts, 1) if low >= 0}
    selected = defaultdict(list)
    for low, high in sorted(windows):
        smallest = min(hashes[low:high])
        selected[hashes.index(smallest, low)].append((_hash(packed[8 * low : 8 * high]), low, high))
    for line, around in selected.items():
        yield hashes[line], *map(list, zip(*around, strict=True))


def _select(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc, text_hash, *found)
                for doc, text_hash, text in zip(*(column.to_pylist() for column in batch.columns), strict=True)
                for found in fingerprints(text, min_words)
            ]
            columns = zip(*rows, strict=True) if rows else [[]] * len(FINGERPRINTS)
            arrays = [pa.array(column, field.type) for column, field in zip(columns, FINGERPRINTS, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=FINGERPRINTS)

    return run


def repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``(doc_id, text_hash, lows, highs)``: ranges of non-blank lines, from 0, that repeat an earlier passage.

    A passage is a run of whole lines with at least ``min_words`` words that stands in an
    earlier document (by ``doc_id``) or wholly before this one in the same document; white
    space within lines does not count. Every line of every such run is in a range: a line of
    a repeated run is also in a repeated window. The selected lines are written once, so the
    texts are read once.
    """
    schema = "doc_id long, text_hash long, fingerprint long, windows array<long>, lows array<int>, highs array<int>"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    selected = materialize(texts.mapInArrow(_select(min_words), schema), "line_fingerprints")
    shared = selected.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    around = (
        selected.join(shared, "fingerprint", "left_semi")
        .select("doc_id", "text_hash", F.inline(F.arrays_zip("windows", "lows", "highs")))
        .toDF("doc_id", "text_hash", "window", "low", "high")
    )
    # one comparison with the earliest place stands for those with all earlier ones
    earliest = F.min(F.struct("doc_id", "text_hash", "low", "high")).alias("first")
    first = around.groupBy("window").agg(earliest, F.count("*").alias("places")).where("places > 1")
    document = F.struct("doc_id", "text_hash")
    first_document = F.struct("first.doc_id", "first.text_hash")
    later = (document > first_document) | (document.eqNullSafe(first_document) & (F.col("low") >= F.col("first.high")))
    return (
        around.join(first, "window")
        .where(later)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
        .select("doc_id", "text_hash", F.col("ranges.low").alias("lows"), F.col("ranges.high").alias("highs"))
    )


def _without_lines(texts: pd.Series, lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
    kept, removed = [], []
    for text, low, high in zip(texts, lows, highs, strict=True):
        if text is None:
            kept.append(None)
            removed.append(0)
            continue
        lines = text.split("\n")
        filled = np.array([bool(_words(line)) for line in lines])
        depth = np.zeros(filled.sum() + 1, int)
        np.add.at(depth, low, 1)
        np.add.at(depth, high, -1)
        # the kept lines with words, between two edges that count as deleted
        good = np.concatenate([[False], np.cumsum(depth)[:-1] == 0, [False]])
        before = np.cumsum(filled)
        keep = np.where(filled, good[before], good[before] | good[np.minimum(before + 1, len(good) - 1)])
        kept.append("\n".join(line for line, stays in zip(lines, keep, strict=True) if stays))
        removed.append(int((filled & ~keep).sum()))
    return pd.DataFrame({"text": kept, "removed": removed})


def without_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents with later copies of repeated passages deleted from ``text``.

    ``documents`` needs ``doc_id`` and ``text``. Adds ``removed_lines``, the number of
    lines deleted; all other columns stay, and so does every row. The first copy of each
    passage stays whole, in the document with the smallest ``doc_id``; a document without
    an id comes before all others. A blank line goes only if the lines on both its sides do.

    Texts that are NULL, empty or blank stay as they are; a text that repeats an earlier
    one wholly becomes empty. Rows that repeat both ``doc_id`` and text count as one
    place and keep their lines. An empty table gives no rows.
    """
    spans = repeated_lines(documents, min_words).toDF("_doc", "_hash", "_lows", "_highs")
    here = F.col("doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    # only texts that lose lines go to Python
    shortened = F.pandas_udf(_without_lines, "text string, removed int")
    # else a filter on the result would shorten every text a second time, in Python workers of its own
    shortened = shortened.asNondeterministic()
    changed = shortened(F.when(F.col("_hash").isNotNull(), F.col("text")), "_lows", "_highs")
    columns = [c for c in documents.columns if c.lower() != "removed_lines"]
    return (
        documents.select(columns)
        .join(spans, here, "left")
        .withColumn("_changed", changed)
        .select(
            *(F.coalesce("_changed.text", "text").alias(c) if c == "text" else F.col(c) for c in columns),
            F.col("_changed.removed").alias("removed_lines"),
        )
    )
