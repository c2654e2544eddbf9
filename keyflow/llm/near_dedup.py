"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each document gets 40 MinHash values of its five-word shingles. They are split into
10 chunks of 4, and every chunk is looked up with each one of its values left out. By
the pigeonhole principle two signatures that differ in at most 19 values differ in at
most one value of some chunk, so they always meet. At a similarity of 0.75 two
documents fail to meet about once in a million cases.

Documents that meet are candidates. A 512-bit sketch (4 bits of each of 128 MinHash
values) drops the distant ones, and the rest are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import as_edges, block_components, connected_components
from keyflow.llm.hashing import shingle_sets, text_slices
from keyflow.session import materialize, work_dir

CHUNKS, CHUNK_VALUES, SKETCH_VALUES = 10, 4, 128
#: Differing 4-bit values of 128 that candidates may have: 5 standard deviations over the mean at similarity 0.75.
SKETCH_DISTANCE = 56
#: Size of the filter that picks documents by id without a shuffle of texts; at most 1/64 as many rows are broadcast.
FILTER_BITS = 1 << 26
#: Rows of a bucket that meet in one task, and partners that each of them is first compared with.
BLOCK_ROWS, NEAREST = 2048, 3

_RANDOM = np.random.default_rng(23)
_FACTORS = _RANDOM.integers(1, 1 << 32, SKETCH_VALUES, dtype=np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 1 << 32, SKETCH_VALUES, dtype=np.uint32)
_KEY_STEPS = _RANDOM.integers(1, 1 << 63, (CHUNKS, CHUNK_VALUES), dtype=np.uint64) | np.uint64(1)

SIGNATURE = "doc_id long, n_shingles long, set_id binary, keys array<long>, sketch array<long>"


def _minhash(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row of 128 for each non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((flat ^ m) * f, starts) for f, m in zip(_FACTORS, _MASKS)], axis=1)


def _index_keys(values: np.ndarray) -> np.ndarray:
    """A key for each chunk and each value of it that may differ."""
    chunks = values[:, :CHUNKS * CHUNK_VALUES].reshape(-1, CHUNKS, CHUNK_VALUES).astype(np.uint64) + np.uint64(1)
    chunks = chunks * _KEY_STEPS
    chunks ^= chunks >> np.uint64(31)
    chunks *= _KEY_STEPS[::-1]
    return (chunks.sum(axis=2, keepdims=True) - chunks).reshape(len(values), CHUNKS * CHUNK_VALUES).view(np.int64)


def _sketches(values: np.ndarray) -> np.ndarray:
    nibbles = ((values * np.uint32(0x9E3779B1)) >> np.uint32(28)).astype(np.uint8)
    return np.ascontiguousarray(nibbles[:, ::2] | (nibbles[:, 1::2] << 4)).view(np.int64)


def _lists(rows: np.ndarray, filled: np.ndarray) -> pa.Array:
    """An Arrow list column: the rows of a matrix where ``filled``, null elsewhere."""
    offsets = np.concatenate(([0], np.cumsum(filled * rows.shape[1]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()), mask=pa.array(~filled))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in text_slices(batch.column(1)):
            sets = shingle_sets(batch.column(1)[low:high])
            filled = np.array([len(s) > 0 for s in sets])
            full = [s for s in sets if len(s)]
            values = _minhash(full) if full else np.empty((0, SKETCH_VALUES), np.uint32)
            digests = [hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[low:high], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 _lists(_index_keys(values), filled), _lists(_sketches(values), filled)],
                ["doc_id", "n_shingles", "set_id", "keys", "sketch"])


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in text_slices(batch.column(1)):
            sets = shingle_sets(batch.column(1)[low:high])
            lists = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], lists], ["doc_id", "shingles"])


def signatures(docs: DataFrame) -> DataFrame:
    """Shingle count, set digest, index keys and sketch of every document with an id."""
    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(_sign, SIGNATURE)


def _compare(node: np.ndarray, part: np.ndarray, side: np.ndarray, sides: tuple[int, int], sketch: np.ndarray,
             nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Near sketches of one pair of blocks that lie in different parts.

    With ``nearest`` above 0 these are pairs of each row and its nearest partners, else
    edges that connect all rows with near sketches.
    """
    rows, others = (np.flatnonzero(side == x) for x in sides)
    near, pairs = [], [(np.empty(0, np.int64),) * 2]
    for at in range(0, len(rows), 256):
        x = rows[at:at + 256]
        apart = np.zeros((len(x), len(others)), np.uint8)
        for k in range(sketch.shape[1]):
            bits = sketch[x, k][:, None] ^ sketch[others, k][None]
            bits |= bits >> np.uint64(2)
            bits |= bits >> np.uint64(1)
            apart += np.bitwise_count(bits & np.uint64(0x1111111111111111))
        apart[part[x][:, None] == part[others][None]] = SKETCH_VALUES + 1
        if nearest:
            best = np.argsort(apart, axis=1, kind="stable")[:, :nearest]
            close = np.take_along_axis(apart, best, 1).ravel() <= SKETCH_DISTANCE
            pairs.append((np.repeat(node[x], best.shape[1])[close], node[others[best.ravel()]][close]))
        else:
            near.append(apart <= SKETCH_DISTANCE)
    if near:
        pairs.append(block_components(np.concatenate(near), node[rows], node[others]))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    return np.minimum(a, b), np.maximum(a, b)


def _compare_sorted(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pa.RecordBatch]:
    """``_compare`` for each pair of blocks in rows sorted by them; only an unfinished pair is held back."""
    held = None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = pa.concat_tables([held, pa.table(batch)]) if held else pa.table(batch)
        if not held:
            continue
        held = held.combine_chunks()
        key, i, j, side, node, part = (held[c].to_numpy() for c in ("key", "i", "j", "side", "node", "part"))
        sketch = held["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        new = (key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])
        bounds = [0, *(np.flatnonzero(new) + 1).tolist(), *([len(node)] if batch is None else [])]
        found = [_compare(node[x:y], part[x:y], side[x:y], (i[x], j[x]), sketch[x:y], nearest)
                 for x, y in zip(bounds, bounds[1:]) if (part[x:y] != part[x]).any()]
        held = held.slice(bounds[-1])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])


def _bucket_pairs(members: DataFrame, parts: DataFrame, sketches: DataFrame, nearest: int) -> DataFrame:
    """What ``_compare`` finds in the buckets that hold several components.

    A large bucket is split into blocks of about ``BLOCK_ROWS`` rows, and each pair of
    blocks is compared on its own, so no comparison grows with the bucket.
    """
    placed = (members.where("members > 2").join(parts, members.node == parts.id, "left")
              .select("key", "node", "members", F.coalesce("component", "node").alias("part")))
    mixed = placed.groupBy("key").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p != q").select("key")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    dealt = (placed.join(mixed, "key", "left_semi").join(sketches, "node")
             .withColumn("side", F.pmod(F.xxhash64("node"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"i": F.least("side", "other"), "j": F.greatest("side", "other")}))
    return (dealt.select("key", "i", "j", "side", "node", "part", "sketch").repartition("key", "i", "j")
            .sortWithinPartitions("key", "i", "j")
            .mapInArrow(lambda batches: _compare_sorted(batches, nearest), "a long, b long").distinct())


def _exact_links(table: pa.Table) -> pa.Table:
    """Links between the lesser rows and all rows of one block, one for each row and part it links to."""
    node, part, lesser = (table[c].to_numpy() for c in ("node", "part", "lesser"))
    sets = [np.asarray(x.values) for x in table["shingles"]]
    sizes = np.array([len(x) for x in sets])
    all_rows = np.flatnonzero(~lesser)
    flat = np.concatenate([np.empty(0, np.int64), *(sets[k] for k in all_rows)])
    owner = np.repeat(np.arange(len(all_rows)), sizes[all_rows])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    found = []
    for x in np.flatnonzero(lesser):
        low, high = np.searchsorted(flat, sets[x], "left"), np.searchsorted(flat, sets[x], "right")
        hits = [owner[p:q] for p, q in zip(low.tolist(), high.tolist()) if q > p]
        shared = np.bincount(np.concatenate(hits), minlength=len(all_rows)) if hits else np.zeros(len(all_rows), int)
        linked = 100 * shared >= 75 * (sizes[x] + sizes[all_rows] - shared)
        linked = all_rows[linked & (part[all_rows] != part[x])]
        found += [(node[x], node[y]) for y in linked[np.unique(part[linked], return_index=True)[1]]]
    return pa.table({"a": pa.array([min(p) for p in found], pa.int64()), "b": pa.array([max(p) for p in found], pa.int64())})


def _remaining_links(candidates: DataFrame, parts: DataFrame, docs: DataFrame) -> DataFrame:
    """Every link between different components of ``parts`` within a cluster of ``candidates``.

    The rows outside a cluster's largest component are compared with all its rows, block
    by block, on their full shingle sets.
    """
    spark = docs.sparkSession
    clusters = connected_components(candidates.union(as_edges(parts))).withColumnRenamed("component", "cluster")
    clusters = clusters.union(clusters.select("cluster", "cluster").distinct())  # a smallest id has no row of its own
    placed = clusters.join(parts, "id", "left").select(
        F.col("id").alias("node"), "cluster", F.coalesce("component", "id").alias("part"))
    sizes = placed.groupBy("cluster", "part").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy("cluster").agg(F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("n"),
                                          F.max("n").alias("most")).where("most < n"))
    placed = materialize(placed.join(mixed, "cluster"), work_dir(spark, "clusters"))
    wide, high = (F.ceil(x / BLOCK_ROWS).cast("int") for x in (F.col("n"), F.col("n") - F.col("most")))
    i, j = F.pmod(F.xxhash64("node"), high), F.pmod(F.xxhash64("node"), wide)
    lesser = placed.where("part != main").select(
        "cluster", "node", "part", F.lit(True).alias("lesser"), i.cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), wide - 1)).alias("j"))
    everyone = placed.select("cluster", "node", "part", F.lit(False).alias("lesser"),
                             F.explode(F.sequence(F.lit(0), high - 1)).alias("i"), j.cast("int").alias("j"))
    return (lesser.union(everyone).join(_shingled(docs, placed.select(F.col("node").alias("doc_id"))),
                                        F.col("node") == F.col("doc_id")).drop("doc_id")
            .groupBy("cluster", "i", "j").applyInArrow(_exact_links, "a long, b long"))


def _with_maybe(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with a column ``_maybe``: true for all whose ``doc_id`` is in ``ids`` and for a few others.

    The ids become bits of a filter of limited size, which is broadcast, so texts need no shuffle.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    place, bit = F.shiftright(slot, 6), F.expr("shiftleft(1L, CAST(_slot & 63 AS INT))")
    filled = (ids.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_place")).agg(F.bit_or(bit).alias("_bits")))
    found = docs.withColumn("_slot", slot).join(F.broadcast(filled), place == F.col("_place"), "left")
    return found.withColumn("_maybe", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).drop("_slot", "_place", "_bits")


def _shingled(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full shingle sets of the documents whose ``doc_id`` is in ``ids``, and of a few others."""
    texts = _with_maybe(docs.select(F.col("doc_id").cast("long"), "text"), ids).where("_maybe").drop("_maybe")
    return materialize(texts.mapInArrow(_shingle, "doc_id long, shingles array<long>"), work_dir(docs.sparkSession, "shingles"))


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets have a similarity of 0.75 or more."""
    spark = docs.sparkSession
    pairs = materialize(pairs, work_dir(spark, "pairs"))
    sets = _shingled(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= 75 * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _with_near_sketches(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches differ in ``SKETCH_DISTANCE`` values at most; sketches are far smaller than texts."""
    left, right = (sketches.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}")) for end in ("a", "b"))

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x1111111111111111)))

    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", differing), F.lit(0), lambda total, n: total + n)
    return pairs.join(left, "a").join(right, "b").where(apart <= SKETCH_DISTANCE).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when 100 * shared shingles >= 75 * all their shingles, and
    ``component_id`` is the smallest ``doc_id`` reachable over links. Only that document
    is ``kept``. Texts that are null or have no words link with nothing. Rows with a null
    ``doc_id`` are left out; a repeated row comes back once for each time it is given.
    Other columns are ignored.

    Equal shingle sets are merged first. In each index bucket every document is then
    compared with the bucket's smallest and largest id, then with its nearest sketches in
    other components, which joins nearly all of a large group of copies. What is still
    outside the largest component of its cluster is then compared with the whole cluster.
    """
    spark = docs.sparkSession
    signed = materialize(signatures(docs), work_dir(spark, "signatures"))
    groups = materialize(signed.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("node")),
                         work_dir(spark, "nodes"))
    nodes = signed.join(groups, [signed.set_id == groups.set_id, signed.doc_id == groups.node], "left_semi")
    keyed = nodes.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    buckets = (keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                        F.count("*").alias("members")).where("low != high"))
    members = materialize(keyed.join(buckets, "key"), work_dir(spark, "buckets"))
    sketches = materialize(nodes.select(F.col("doc_id").alias("node"), "sketch").dropDuplicates(["node"])
                           .join(members.select("node").distinct(), "node", "left_semi"), work_dir(spark, "sketches"))

    stars = (members.select(F.col("node").alias("b"), F.explode(F.array("low", "high")).alias("a")).where("a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    parts = connected_components(confirmed(_with_near_sketches(stars, sketches), docs))
    nearest = _bucket_pairs(members, parts, sketches, NEAREST)
    parts = connected_components(as_edges(parts).union(confirmed(nearest, docs)))
    candidates = _bucket_pairs(members, parts, sketches, 0)
    merged = connected_components(as_edges(parts).union(_remaining_links(candidates, parts, docs)))

    named = groups.join(merged, groups.node == merged.id, "left").select(
        "set_id", F.coalesce("component", "node").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def deduplicate(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies; rows without an id stay."""
    copies = materialize(near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), work_dir(docs.sparkSession, "copies"))
    marked = _with_maybe(docs, copies)
    checked = marked.where("_maybe").join(copies, "doc_id", "left_anti")
    return marked.where("NOT _maybe").select(*docs.columns).union(checked.select(*docs.columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
