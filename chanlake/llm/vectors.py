"""Shared parts of the vector searches: clean rows, matrices, and the best rows per query."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows with an id whose vector is whole and finite, as doubles.

    Rows without an id, and vectors that are NULL, empty or hold a NULL, NaN or infinite
    component, take no part in a search.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return table.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )


def extent(vectors: DataFrame) -> tuple[int, int, float]:
    """Number of vectors, largest number of components and largest squared length."""
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, width, longest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(squared)).first()
    return count, width or 0, longest or 0.0


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros, which changes no inner product."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives them all the same length.

    Among them, and for queries whose added component is zero, a larger inner product
    means a smaller distance, so that bounds of distances hold for inner products.
    """
    rest = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def best_of(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best candidates of each query: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, queries))
    grouped = queries[order]
    starts = np.flatnonzero(np.r_[True, grouped[1:] != grouped[:-1]]) if len(order) else np.empty(0, int)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def ranked(candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the candidates ``(query_id, vec_id, score)`` of each query, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
