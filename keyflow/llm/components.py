"""Connected components of an edge table by alternating star contractions.

Every step is a min-aggregation and a join, so a vertex with very many edges is
combined before it is shuffled and never gathered in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keyflow.session import materialize, work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a vertex on the vertex's smallest neighbour."""
    near = _both_ways(edges)
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (near.where("b > a").join(least, "a").where("b != m")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every smaller neighbour of a vertex, and itself, on its smallest neighbour."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges`` ``(a, b)``; component is the smallest id reachable.

    Edges with a null end or from a vertex to itself are ignored, repeated edges
    count once, and an empty edge table gives an empty result.
    """
    spark = edges.sparkSession
    edges = materialize(edges.where("a != b").select("a", "b").distinct(), work_dir(spark, "edges"))
    seen = None
    while True:
        written = Observation()
        contracted = _small_star(_large_star(edges)).observe(
            written, F.count("*").alias("edges"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest"))
        edges = materialize(contracted, work_dir(spark, "edges"))
        if written.get == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = written.get


def as_edges(components: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect the same vertices as ``components`` ``(id, component)``."""
    return components.select(F.col("id").alias("a"), F.col("component").alias("b"))


def block_components(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges ``(id, smallest id reachable)`` that connect what a boolean link matrix connects.

    There is one edge at most for each row and column, however many links there are.
    """
    rows_on, columns_on = linked.any(axis=1), linked.any(axis=0)
    linked, rows, columns = linked[rows_on][:, columns_on], rows[rows_on], columns[columns_on]
    top = np.iinfo(np.int64).max
    left, right = rows.copy(), columns.copy()
    while len(rows):
        before = left, right
        left = np.minimum(left, [np.where(x, right, top).min() for x in linked])
        right = np.minimum(right, [np.where(x, left, top).min() for x in linked.T])
        if (left == before[0]).all() and (right == before[1]).all():
            break
    ids, least = np.concatenate((rows, columns)), np.concatenate((left, right))
    return ids[ids != least], least[ids != least]
