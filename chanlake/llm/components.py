"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.sources.storage import materialize


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` with ``m``, the smallest of ``u`` and all its neighbours.

    The minimum is aggregated and joined back, so no node's neighbours are ever
    gathered in one place.
    """
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return edges.join(smallest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Repeated edges stay: the small star that follows removes them."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = _with_smallest(edges)
    kept = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return kept.union(joined.select("u", F.col("m").alias("v"))).where("u != v").distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node points at one smaller node that points at none."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out")).union(edges.select("v", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.count("*").alias("all"))
    return nodes.where("out > 1 or (out = 1 and all > 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node of ``edges(a, b)``, by alternating large-star and small-star.

    Returns ``(node, component)`` for nodes with at least one edge to another node.
    Self-loops, repeated edges and edges with a NULL end change nothing; no edges give
    no rows. Each pass is written to the shared storage folder, which cuts the
    lineage, and the passes end when every node points at the smallest node of its
    component.
    """
    current = materialize(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    while not _only_stars(current):
        current = materialize(_small_star(_large_star(current)), "components")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
