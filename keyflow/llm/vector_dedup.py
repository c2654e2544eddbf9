"""Near-duplicate embeddings: spherical k-means cells, compared in blocks of cosine products.

Every vector has a home cell, that of the centroid with the largest cosine. It also visits
each cell whose border is near enough for a neighbour to lie behind it, so no pair at the
threshold is lost to a border between cells. The centroids are fitted on at most
``SAMPLE_ROWS`` vectors; they change the amount of work, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import block_components, connected_components
from keyflow.llm.vectors import is_usable, matrix, unit
from keyflow.session import materialize, work_dir

SAMPLE_ROWS, BLOCK_ROWS = 20_000, 2048


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit ``rows``; fewer than ``cells`` if there are fewer rows."""
    centroids = rows[np.random.default_rng(5).permutation(len(rows))[:cells]]
    for _ in range(rounds):
        home = (rows @ centroids.T).argmax(axis=1)
        sums = np.stack([rows[home == k].sum(axis=0) for k in range(len(centroids))])
        filled = np.linalg.norm(sums, axis=1) > 0
        centroids[filled] = unit(sums[filled])
    return np.unique(centroids, axis=0)


def _visits(rows: np.ndarray, centroids: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each row, and the cells it visits as a matrix of truth values."""
    near = rows @ centroids.T
    home = near.argmax(axis=1)
    gaps = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)[home]
    reach = np.sqrt(1 - threshold ** 2) + 1e-9
    visited = near.max(axis=1, keepdims=True) - near <= reach * gaps
    visited[np.arange(len(rows)), home] = True
    return home, visited


def _block_links(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the residents and the visitors of one block of a cell.

    Gives ``(a, null, n)`` with the number of links of visitor ``a`` and ``(a, b, null)`` edges
    that connect what the links connect.
    """
    node, weight, resident = (table[c].to_numpy() for c in ("node", "weight", "resident"))
    rows = unit(matrix(table["embedding"]))
    homes, guests = np.flatnonzero(resident), np.flatnonzero(~resident)
    linked = [np.zeros((0, len(homes)), bool)]
    for at in range(0, len(guests), 512):
        x = guests[at:at + 512]
        linked.append((rows[x] @ rows[homes].T >= threshold) & (node[x][:, None] != node[homes][None]))
    linked = np.concatenate(linked)
    counts = linked @ weight[homes]
    a, b = block_components(linked, node[guests], node[homes])
    some = counts > 0
    return pa.table({"a": np.concatenate((node[guests][some], a)),
                     "b": pa.array([None] * int(some.sum()) + b.tolist(), pa.int64()),
                     "n": pa.array(counts[some].tolist() + [None] * len(b), pa.int64())})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, cells: int = 16) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Two rows are linked when their ``label`` is equal and not null and their cosine in
    double precision is at least ``threshold``. ``component_id`` is the smallest ``vec_id``
    reachable over links, and that row is ``kept``. Null labels, null or zero vectors and
    vectors with null or non-finite components link with nothing; vectors of different
    lengths are never compared. Rows with a null ``vec_id`` are left out, other columns are
    ignored, and an empty table gives an empty result. Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long"), "embedding", "label")
    usable = rows.where(is_usable("embedding") & F.col("label").isNotNull())
    nodes = materialize(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")),
                        work_dir(spark, "vectors"))
    sample = nodes.select("embedding").orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).toArrow()["embedding"].to_pylist()
    centroids = {}
    for size in {len(x) for x in sample}:
        centroids[size] = spherical_kmeans(unit(np.array([x for x in sample if len(x) == size], np.float64)), cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch["embedding"].value_lengths())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                home, visited = np.zeros(len(part), np.int64), np.ones((len(part), 1), bool)
                if size in centroids:
                    home, visited = _visits(unit(matrix(part["embedding"])), centroids[size], threshold)
                row, cell = np.nonzero(visited)
                moved = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [*moved.columns, pa.array(np.full(len(row), size, np.int32)), pa.array(cell.astype(np.int32)),
                     pa.array(home[row] == cell)], [*moved.schema.names, "size", "cell", "resident"])

    placed = materialize(nodes.mapInArrow(place, nodes.schema.simpleString()[7:-1].replace(":", " ")
                                          + ", size int, cell int, resident boolean"), work_dir(spark, "cells"))
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy(cell).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("wide"),
        F.ceil(F.count_if("resident") / BLOCK_ROWS).cast("int").alias("high")).where("high > 0")
    dealt = placed.join(blocks, cell).withColumn("h", F.xxhash64("node"))
    i, j = F.pmod("h", "high").cast("int"), F.pmod("h", "wide").cast("int")
    residents = dealt.where("resident").withColumn("i", i).withColumn("j", F.explode(F.sequence(F.lit(0), F.col("wide") - 1)))
    guests = (dealt.withColumn("j", j).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("high") - 1)))
              .withColumn("resident", F.lit(False)))
    columns = [*cell, "i", "j", "node", "weight", "resident", "embedding"]
    found = materialize(residents.select(columns).union(guests.select(columns)).groupBy(*cell, "i", "j")
                        .applyInArrow(lambda table: _block_links(table, threshold), "a long, b long, n long"),
                        work_dir(spark, "links"))
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    parts = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    grouped = (nodes.join(counts, "node", "left").join(parts, F.col("node") == F.col("id"), "left")
               .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                       F.coalesce("component", "node").alias("component_id")))
    return (rows.join(grouped, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
