"""Near-duplicate documents by MinHash signatures, exact confirmation and connected components.

Equal shingle sets are one class and take part once. Each class gets many universal
hash minima; bands of them put similar classes into common buckets. Every member of a
bucket is first compared with one member that the band picks, which joins large groups
of near copies with work in proportion to their size. Whatever a bucket still holds in
separate components is then compared in blocks, so that no link is lost. Pairs pass a
check of their signatures and are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.components import connected_components
from chanlake.sources.storage import materialize

#: 40 bands of 6 minima: two sets of similarity 0.8 share no band once in 200,000 pairs.
BANDS, ROWS = 40, 6
#: Estimated similarity may fall this far below the threshold (five standard errors of 240 minima).
MARGIN = 0.13
#: Members of a bucket that are compared as one block.
BLOCK = 512
#: Hash values worked on at once, so that very long texts need no more memory than others.
_CHUNK = 4096

_draws = np.random.default_rng(20240601)
_FACTORS = (_draws.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _draws.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]
_MIX = _draws.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles of a text.

    Words are separated by ASCII white space and A-Z count as lower case. A text of
    fewer words gives its whole word sequence as one shingle; one without words gives none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    count = len(tokens) - size + 1
    mixed = reduce(np.add, (hashed[i : i + count] * _MIX[i % 64] for i in range(size)))
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX[63]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the universal hash functions over a set of hashes."""
    values = hashes.astype(np.uint32)
    parts = [(values[i : i + _CHUNK] * _FACTORS + _SHIFTS).min(axis=1) for i in range(0, len(values), _CHUNK)]
    return reduce(np.minimum, parts)


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands, signatures = [], [], [], []
            for text in batch.column(1):
                found = shingle_hashes(text.as_py(), words)
                counts.append(len(found))
                if not len(found):
                    digests.append(None)
                    bands.append(None)
                    signatures.append(None)
                    continue
                lowest = minima(found)
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                bands.append(
                    [
                        xxhash.xxh3_64_intdigest(lowest[i * ROWS : (i + 1) * ROWS].tobytes(), i) - 2**63
                        for i in range(BANDS)
                    ]
                )
                signatures.append(lowest.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest", "bands", "signature"],
            )

    return run


def _shingle_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text.as_py(), words).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return run


def _similar_signatures(threshold: float):
    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
        right = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)
        return pd.Series((left == right).mean(axis=1) >= threshold - MARGIN)

    return similar


def _similar_sets(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(left.as_py(), np.uint64), np.frombuffer(right.as_py(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures are similar enough."""
    signatures = classes.select("id", "signature")
    return (
        pairs.join(signatures.toDF("a", "left"), "a")
        .join(signatures.toDF("b", "right"), "b")
        .where(_similar_signatures(percent / 100)("left", "right"))
        .select("a", "b")
    )


def _confirmed(likely: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    full = likely.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return full.select("a", "b", "left", "right").mapInArrow(_similar_sets(percent), "a long, b long")


def _changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What sets a shingle set apart from that of its bucket's main component."""
    for batch in batches:
        changed, lacking, size = [], [], []
        for own, main in zip(batch.column(2), batch.column(3), strict=True):
            a, b = np.frombuffer(own.as_py(), np.uint64), np.frombuffer(main.as_py(), np.uint64)
            differing = np.setxor1d(a, b, assume_unique=True)
            changed.append(differing.tobytes())
            lacking.append((len(differing) + len(b) - len(a)) // 2)
            size.append(len(b))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(changed, pa.binary()), pa.array(lacking, pa.int64()), pa.array(size, pa.int64())],
            names=["id", "main", "changed", "lacking", "main_size"],
        )


def _linked(x: int, others: np.ndarray, changes: list[np.ndarray], lacking: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Which of the others are similar enough to ``x``, from what sets each apart from one common set."""
    if not len(others):
        return others
    lengths = np.array([len(changes[y]) for y in others])
    alike = np.isin(np.concatenate([changes[y] for y in others]), changes[x])
    both = np.bincount(np.repeat(np.arange(len(others)), lengths), alike, len(others)).astype(int)
    common = size - lacking[x] - lacking[others] + both
    total = 2 * size + len(changes[x]) - 2 * lacking[x] + lengths - 2 * lacking[others]
    return others[100 * common >= percent * (total - common)]


def _between_components(percent: int):
    """Pairs of one block that lie in different components and may be similar enough.

    Members of large buckets are mostly near copies of one text. They come with their
    changes from it, which are few and give exact similarities here; one link to each
    other component is then enough. Elsewhere signatures choose the pairs to confirm.
    """
    threshold = percent / 100

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["bucket", "i", "j"], kind="stable")
        signature = np.frombuffer(b"".join(frame["signature"]), np.uint8).reshape(len(frame), -1)
        bands = np.stack(frame["bands"].to_numpy())
        ids, component = frame["id"].to_numpy(), frame["component"].to_numpy()
        asks, answers = frame["asks"].to_numpy(), frame["answers"].to_numpy()
        main, band = frame["main"].to_numpy(), frame["band"].to_numpy()
        exact, lacking, main_size = frame["changed"].notna().to_numpy(), frame["lacking"].to_numpy(), frame["main_size"].to_numpy()
        changes = [np.frombuffer(c, np.uint64) if c is not None else None for c in frame["changed"]]
        keys = frame[["bucket", "i", "j"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        found = []
        for start, end in zip(starts, np.r_[starts[1:], len(frame)], strict=True):
            others = start + np.flatnonzero(answers[start:end])
            for x in start + np.flatnonzero(asks[start:end]):
                # two members outside the main component meet twice; the smaller id asks
                y = others[(component[others] != component[x]) & ((component[others] == main[x]) | (ids[others] > ids[x]))]
                y = y[(signature[y] == signature[x]).mean(axis=1) >= threshold - MARGIN]
                # members that share several buckets are reported in the first of them
                y = y[(bands[y] == bands[x]).argmax(axis=1) == band[x]]
                if exact[x]:
                    y = _linked(x, y, changes, lacking.astype(int), int(main_size[x]), percent)
                    y = y[np.unique(component[y], return_index=True)[1]]
                found.append(np.stack([np.full(len(y), ids[x]), ids[y]], axis=1))
        pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _remaining_pairs(
    members: DataFrame, classes: DataFrame, sets: DataFrame, components: DataFrame, percent: int
) -> DataFrame:
    """Likely pairs of bucket members that are still in different components."""
    placed = members.join(components.toDF("id", "found"), "id", "left").select(
        "bucket", "band", "id", F.coalesce("found", "id").alias("component")
    )
    mixed = (
        placed.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(F.max_by("component", F.struct("size", "component")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    asks = F.col("component") != F.col("main")

    def role(i: Column, j: Column, asking: Column, answering: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), asking.alias("asks"), answering.alias("answers"))

    each = F.sequence(F.lit(0), blocks - 1)
    roles = F.when(blocks == 1, F.array(role(F.lit(0), F.lit(0), asks, F.lit(True)))).otherwise(
        F.concat(
            F.transform(each, lambda i: role(i, own, F.lit(False), F.lit(True))),
            F.when(asks, F.transform(each, lambda j: role(own, j, F.lit(True), F.lit(False)))).otherwise(F.array()),
        )
    )
    dealt = materialize(
        placed.join(mixed, "bucket").select("bucket", "band", "id", "component", "main", "size", F.inline(roles)), "blocks"
    )
    cells = dealt.count() // BLOCK + 1
    # small buckets share a cell; each block of a large one has its own
    cell = F.when(F.col("size") <= BLOCK // 8, F.pmod(F.xxhash64("bucket"), F.lit(cells))).otherwise(F.xxhash64("bucket", "i", "j"))
    large = dealt.where(F.col("size") > BLOCK).select("id", "main").distinct()
    compared = large.join(sets.toDF("id", "own"), "id").join(sets.toDF("main", "other"), "main")
    changes = compared.select("id", "main", "own", "other").mapInArrow(
        _changes, "id long, main long, changed binary, lacking long, main_size long"
    )
    # small buckets are told apart by a NULL key
    near = dealt.withColumn("main_of", F.when(F.col("size") > BLOCK, F.col("main")))
    return (
        near.join(changes.withColumnRenamed("main", "main_of"), ["id", "main_of"], "left")
        .fillna(0, ["lacking", "main_size"])
        .join(classes.select("id", "signature", "bands"), "id")
        .withColumn("cell", cell)
        .groupBy("cell")
        .applyInPandas(_between_components(percent), "a long, b long")
    )


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Two
    documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` (true for that document).

    A text that is NULL or has no words has no shingles and is a component of its own.
    Rows that repeat a ``doc_id`` count as one document. A row without ``doc_id`` takes
    the component of equal texts that have one, else NULL, and then it is kept. An
    empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(
        texts.mapInArrow(
            _sketch(words), "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"
        ),
        "sketches",
    )
    classes = materialize(
        sketches.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature")),
        "classes",
    )
    banded = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min_by("id", F.xxhash64("id", "band")).alias("centre")
    )
    members = materialize(banded.join(shared.where("size > 1"), "bucket"), "buckets")
    sets = materialize(
        texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id").mapInArrow(
            _shingle_sets(words), "id long, shingles binary"
        ),
        "shingles",
    )
    near = members.where("id != centre").select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b"))
    first = connected_components(_confirmed(_likely(near.distinct(), classes, percent), sets, percent))
    rest = _confirmed(_remaining_pairs(members, classes, sets, first, percent), sets, percent)
    of = first.toDF("node", "root")
    between = (
        rest.join(of.toDF("a", "left"), "a", "left")
        .join(of.toDF("b", "right"), "b", "left")
        .select(F.coalesce("left", "a").alias("a"), F.coalesce("right", "b").alias("b"))
    )
    later = connected_components(between).toDF("root", "component")
    joined = classes.select("digest", "id").join(first.toDF("id", "first"), "id", "left")
    placed = joined.select("digest", F.coalesce("first", "id").alias("root")).join(later, "root", "left")
    component = F.coalesce("component", "root", "doc_id")
    return sketches.join(placed, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of each group of near copies, in their own columns."""
    dropped = near_duplicates(documents, words, percent).where("not kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
