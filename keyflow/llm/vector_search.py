"""Nearest neighbours by stable random projections, a kd-tree and a chi-square stopping test.

Vectors are projected to a few dimensions with Gaussian (2-stable) weights, so a projected
squared distance over the true one follows a chi-square distribution. A kd-tree gives the
neighbours of a query in order of projected distance. Each is verified on the full vectors,
until the test says that a closer one would almost surely have come up already.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.vectors import is_usable, matrix, unit
from keyflow.session import materialize, work_dir

#: Projected dimensions (even), rows of a kd-tree leaf, and rows of one tree.
DIMENSIONS, LEAF_ROWS, BLOCK_ROWS = 12, 64, 16_384


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value below which ``share`` of a chi-square distribution lies; ``freedom`` is even."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        term = total = exp(-middle / 2)
        for k in range(1, freedom // 2):
            term *= middle / 2 / k
            total += term
        low, high = (middle, high) if 1 - total < share else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree over the projections of unit vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.weights = np.random.default_rng(3).normal(size=(rows.shape[1], DIMENSIONS))
        self.points = rows @ self.weights
        self.leaves, todo = [], [np.arange(len(rows))]
        while todo:
            part = todo.pop()
            if len(part) <= LEAF_ROWS:
                self.leaves.append(part)
                continue
            spread = self.points[part]
            widest = np.ptp(spread, axis=0).argmax()
            order = np.argpartition(spread[:, widest], len(part) // 2)
            todo += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        self.low = np.stack([self.points[x].min(axis=0) for x in self.leaves])
        self.high = np.stack([self.points[x].max(axis=0) for x in self.leaves])

    def neighbours(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows in order of projected distance, and the squared distance that all later ones exceed."""
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        bounds = (outside ** 2).sum(axis=1)
        order = np.argsort(bounds)
        waiting, apart = np.empty(0, np.int64), np.empty(0)
        for at in range(0, len(order), 8):
            fresh = np.concatenate([self.leaves[k] for k in order[at:at + 8]])
            waiting = np.concatenate((waiting, fresh))
            apart = np.concatenate((apart, ((self.points[fresh] - point) ** 2).sum(axis=1)))
            bound = bounds[order[at + 8]] if at + 8 < len(order) else np.inf
            ready = apart < bound
            if ready.any():
                yield waiting[ready], bound
                waiting, apart = waiting[~ready], apart[~ready]

    def search(self, own_id: int, row: np.ndarray, nearest: int, stop: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``nearest`` rows found, ties to the smaller id."""
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for fresh, bound in self.neighbours(row @ self.weights):
            fresh = fresh[self.ids[fresh] != own_id]
            ids = np.concatenate((ids, self.ids[fresh]))
            scores = np.concatenate((scores, (self.rows[fresh] * row).sum(axis=1)))
            best = np.lexsort((ids, -scores))[:nearest]
            ids, scores = ids[best], scores[best]
            if len(ids) == nearest and bound > stop * max(2 - 2 * scores[-1], 1e-12):
                break
        return ids, scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 5, certainty: float = 0.98) -> DataFrame:
    """For each row of ``queries`` its nearest rows of ``vectors``: ``query_id, rank, vec_id, score``.

    ``score`` is the cosine in double precision and ``rank`` starts at 1; ties go to the
    smaller ``vec_id``. A neighbour is missed with a chance of about ``1 - certainty``. A query
    never finds its own id. Null or zero vectors, those with null or non-finite components
    and rows with a null id take no part; of rows with one id only the smallest vector
    does. Vectors of different lengths are never compared.

    Vectors are hashed into blocks, each with a tree of its own, and queries go to all of them.
    """
    spark = vectors.sparkSession

    def entries(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("vec_id").isNotNull() & is_usable("embedding"))
                .groupBy(F.col("vec_id").cast("long")).agg(F.min("embedding").alias("embedding")))

    indexed = materialize(entries(vectors), work_dir(spark, "vectors"))
    blocks = max(1, -(-indexed.count() // BLOCK_ROWS))
    dealt = (indexed.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"), "*")
             .union(entries(queries).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                            F.lit(1).alias("asks"), "*"))
             .select(F.size("embedding").alias("size"), "*"))
    stop = chi_square_quantile(certainty, DIMENSIONS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, tree = None, [], None
        for batch in batches:
            place = np.stack([np.asarray(batch[c]) for c in ("size", "block", "asks")], axis=1)
            cuts = [0, *(np.flatnonzero((place[1:] != place[:-1]).any(axis=1)) + 1), len(batch)]
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                if (place[low, 0], place[low, 1]) != now:
                    now, held, tree = (place[low, 0], place[low, 1]), [], None
                part = batch.slice(low, high - low)
                ids, rows = np.asarray(part["vec_id"]), unit(matrix(part["embedding"]))
                if not place[low, 2]:
                    held.append((ids, rows))
                    continue
                if held:
                    tree, held = ProjectedTree(*(np.concatenate(x) for x in zip(*held))), []
                if tree:
                    found = [(own, *tree.search(own, row, nearest, stop)) for own, row in zip(ids, rows)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                         pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                        ["query_id", "vec_id", "score"])

    found = (dealt.repartition("size", "block").sortWithinPartitions("size", "block", "asks")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, nearest)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.s")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every row whose ``vec_id`` is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
