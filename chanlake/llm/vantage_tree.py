"""Approximate nearest vectors by inner product, with a vantage-point tree in every shard.

Each node of a tree splits its vectors at the median distance from one of them. By the
triangle inequality a side can hold nothing better when the query lies further from the
median than its k-th best neighbour so far. That test is relaxed by a factor: higher
factors skip more, and factor one restores the exact search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.vectors import best_of, extent, lifted, matrix, ranked, usable_vectors

#: Vectors of a tree's leaf, which are compared at once.
LEAF = 128


class _Search:
    """The best scores of all queries over one shard, found by walking its tree with many queries at once."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, factor: float):
        self.points, self.ids, self.queries, self.own, self.factor = points, ids, queries, own, factor
        self.longest = (points[0] ** 2).sum()
        self.lengths = (queries**2).sum(axis=1)
        self.best = np.full((len(queries), k), -np.inf)
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def tree(self, rows: np.ndarray):
        """Nested ``(vantage point, median distance, inside, outside)``, with the rows themselves as leaves."""
        if len(rows) <= LEAF:
            return rows
        vantage = rows[0]
        distance = ((self.points[rows] - self.points[vantage]) ** 2).sum(axis=1)
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        median = np.sqrt(distance[order[half]])
        return vantage, median, self.tree(rows[order[:half]]), self.tree(rows[order[half:]])

    def scan(self, rows: np.ndarray, asking: np.ndarray) -> None:
        # rounding keeps equal vectors equal, wherever they stand in the product
        scores = np.round(self.queries[asking] @ self.points[rows].T, 12)
        scores[self.own[asking][:, None] == self.ids[rows]] = -np.inf
        row, column = np.nonzero((scores >= self.best[asking, :1]) & (scores > -np.inf))
        self.found.append((asking[row], rows[column], scores[row, column]))
        k = self.best.shape[1]
        self.best[asking] = np.partition(np.hstack([self.best[asking], scores]), len(rows), axis=1)[:, -k:]

    def walk(self, node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            self.scan(node, asking)
            return
        vantage, median, inside, outside = node
        squared = self.lengths[asking] + self.longest - 2 * self.queries[asking] @ self.points[vantage]
        gap = np.sqrt(np.maximum(squared, 0)) - median
        for side, near in ((inside, gap < 0), (outside, gap >= 0)):
            self.walk(side, asking[near])
        for side, far in ((inside, gap >= 0), (outside, gap < 0)):
            rest = asking[far]
            reach = np.sqrt(np.maximum(self.lengths[rest] + self.longest - 2 * self.best[rest, 0], 0))
            self.walk(side, rest[np.abs(gap[far]) * self.factor <= reach + 1e-9])


def _search_shard(width: int, longest: float, k: int, factor: float):
    def run(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, asked = matrix(data["vector"], width), matrix(queries["vector"], width)
        own, ids = queries["id"].to_numpy(), data["id"].to_numpy()
        search = _Search(
            lifted(vectors, longest), ids, np.column_stack([asked, np.zeros(len(asked))]), own, k, factor
        )
        search.walk(search.tree(np.arange(len(ids))), np.arange(len(own)))
        row, column, score = (np.concatenate(part) for part in zip(*search.found, strict=True))
        best = best_of(row, ids[column], score, k)
        row, column = row[best], column[best]
        return pd.DataFrame(
            {"query_id": own[row], "vec_id": ids[column], "score": (asked[row] * vectors[column]).sum(axis=1)}
        )

    return run


def nearest_by_vantage_trees(
    queries: DataFrame,
    data: DataFrame,
    k: int = 20,
    factor: float = 5.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 4096,
) -> DataFrame:
    """About the ``k`` data rows with the largest inner product for each query.

    Both tables need an id and a vector column; other columns are ignored. Every data row
    is indexed: a hash of its id deals it to a shard of about ``shard_rows``, and every
    query searches every shard. A query's own id is never its neighbour. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner product of the
    original vectors); equal scores go to the smaller id.

    ``factor`` 1 gives exact results. How much a higher one misses depends on the data: 5
    finds over nine tenths among vectors of 64 components and equal length, and far less
    among short vectors of very different lengths. Measure it on a few queries.

    Zero vectors and unusable ones (NULL, empty, or with a NULL or non-finite component)
    take no part; vectors of unequal length are compared as if filled up with zeros; rows
    that repeat an id and vector count once; an empty table gives no rows.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    asked = usable_vectors(queries, id_column, vector_column).where(nonzero).distinct()
    searched = usable_vectors(data, id_column, vector_column).where(nonzero).distinct()
    count, width, longest = extent(searched)
    width = max(width, extent(asked)[1])
    shards = max(1, -(-count // shard_rows))
    asking = asked.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    answering = searched.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    found = (
        asking.groupBy("shard")
        .cogroup(answering.groupBy("shard"))
        .applyInPandas(_search_shard(width, longest, k, factor), "query_id long, vec_id long, score double")
    )
    return ranked(found, k)
