"""Exact search for the vectors with the largest inner products, as a Voronoi join.

Queries and data fall into the cells of a few pivots. A summary of each cell bounds how
far the k-th neighbour of any query of a group can be, and with it the distances from a
pivot at which data can still matter. Only those data rows are copied to the group, in
blocks, and each block is solved by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.llm.vectors import best_of, extent, lifted, matrix, ranked, usable_vectors
from chanlake.sources.storage import materialize


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squared = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squared, 0))


def _nearest_pivot(pivots: np.ndarray, width: int, longest: float | None):
    """Cell and distance to its pivot; data (with ``longest``) is lifted, queries get a zero."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = matrix(frame["vector"], width)
            placed = np.column_stack([vectors, np.zeros(len(vectors))]) if longest is None else lifted(vectors, longest)
            distances = _distances(placed, pivots)
            cell = distances.argmin(axis=1)
            yield frame.assign(cell=cell, distance=distances[np.arange(len(cell)), cell])

    return run


def _solve(width: int, k: int):
    def run(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values("id")
        left, right = queries["id"].to_numpy(), data["id"].to_numpy()
        scores = matrix(queries["vector"], width) @ matrix(data["vector"], width).T
        scores[left[:, None] == right] = -np.inf
        if k < len(right):
            floor = np.partition(scores, len(right) - k, axis=1)[:, len(right) - k]
        else:
            floor = np.full(len(left), -np.inf)
        row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        values = scores[row, column]
        best = best_of(row, right[column], values, k)
        return pd.DataFrame({"query_id": left[row[best]], "vec_id": right[column[best]], "score": values[best]})

    return run


def _groups(sizes: np.ndarray, between: np.ndarray, most: int) -> list[tuple[list[int], int]]:
    """Query cells that are searched together, nearest cells first, and the parts a full cell is split into."""
    left, found = set(np.flatnonzero(sizes)), []
    while left:
        first = min(left)
        group, total = [], 0
        for cell in sorted(left, key=lambda c: between[first, c]):
            if group and total + sizes[cell] > most:
                break
            group.append(cell)
            total += int(sizes[cell])
        left -= set(group)
        found.append((group, -(-total // most)))
    return found


def _each(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def nearest_by_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int = 64,
    group_rows: int = 1024,
    block_rows: int = 2048,
) -> DataFrame:
    """The ``k`` data rows with the largest inner product for each query, exactly.

    Both tables need an id and a vector column; other columns are ignored. A query's own
    id is never its neighbour. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (double); equal scores go to the smaller id, and a query with fewer than
    ``k`` candidates gets all of them. Integer components give exact scores while sums
    stay below 2**53.

    Unusable vectors (NULL, empty, or with a NULL or non-finite component) take no part;
    vectors of unequal length are compared as if filled up with zeros; rows that repeat
    an id and vector count once; an empty table gives no rows. ``pivots`` data rows, drawn by a hash
    of their id, are the only vectors that the driver reads.
    """
    spark = data.sparkSession
    asked = usable_vectors(queries, id_column, vector_column).distinct()
    searched = usable_vectors(data, id_column, vector_column).distinct()
    count, width, longest = extent(searched)
    width = max(width, extent(asked)[1])
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not count:
        return empty
    drawn = [row.vector for row in searched.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    centres = lifted(matrix(pd.Series(drawn), width), longest)
    schema = "id long, vector array<double>, cell int, distance double"
    asked = materialize(asked.mapInPandas(_nearest_pivot(centres, width, None), schema), "queries")
    searched = materialize(searched.mapInPandas(_nearest_pivot(centres, width, longest), schema), "vectors")

    between = _distances(centres, centres)
    radius, sizes = np.zeros(len(centres)), np.zeros(len(centres), int)
    for row in asked.groupBy("cell").agg(F.max("distance").alias("far"), F.count("*").alias("size")).collect():
        radius[row.cell], sizes[row.cell] = row.far, row.size
    if not sizes.any():
        return empty
    closest = searched.withColumn("n", F.row_number().over(Window.partitionBy("cell").orderBy("distance")))
    summary = closest.where(F.col("n") <= k + 1).select("cell", "distance").toPandas()
    # k + 1 rows lie within this distance of every query of a cell, and one may be the query itself
    reach = [np.sort(between[i, summary["cell"]] + summary["distance"])[: k + 1] + radius[i] for i in range(len(centres))]
    bound = np.array([r[-1] if len(r) > k else np.inf for r in reach])
    slack = 1e-6 * (1 + np.sqrt(longest) + radius.max())
    groups = _groups(sizes, between, group_rows)
    needed, of_cell = [], []
    for number, (cells, parts) in enumerate(groups):
        of_cell += [(int(cell), number, parts) for cell in cells]
        spread = (radius + bound)[cells][:, None] + slack
        low, high = (between[cells] - spread).min(axis=0), (between[cells] + spread).max(axis=0)
        needed += [(cell, number, parts, float(low[cell]), float(high[cell])) for cell in range(len(centres))]

    # both tables have at most one row per pair of pivots
    wanted = F.broadcast(spark.createDataFrame(needed, "cell int, number int, parts int, low double, high double"))
    groups_of = F.broadcast(spark.createDataFrame(of_cell, "cell int, number int, parts int"))
    blocks = -(-count // block_rows)
    asking = (
        asked.join(groups_of, "cell")
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .select("id", "vector", "number", "part", _each(F.lit(blocks)).alias("block"))
    )
    answering = (
        searched.join(wanted, "cell")
        .where("distance between low and high")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
        .select("id", "vector", "number", "block", _each(F.col("parts")).alias("part"))
    )
    keys = ["number", "part", "block"]
    solved = (
        asking.groupBy(*keys)
        .cogroup(answering.groupBy(*keys))
        .applyInPandas(_solve(width, k), "query_id long, vec_id long, score double")
    )
    return ranked(solved, k)
