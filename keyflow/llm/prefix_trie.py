"""The trie of conversations that begin alike, with what sharing each beginning would save.

A conversation becomes a path of turn digests. Paths are sorted and dealt out by range, so all
conversations under a node lie side by side. In each partition the common depth of two neighbours is
an edge between them; edges are joined with union-find from the deepest up, and every join makes a
branching node, with the nodes of single children below it.

Only beginnings of a partition's first and last path can go on in other partitions. These few nodes are
merged by their digests, and for each seam between two partitions what both have counted is taken off.
So no node, however common, needs its conversations in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize, work_dir

TURN = 16  # bytes of a turn's digest
WORD = r"[^\x20\x09-\x0D]+"
NOBODY = hashlib.sha256(b"").hexdigest()

_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: Rows are nodes, or with ``first`` the outer paths of a partition. Nodes with an ``id`` may go on in others;
#: their ``ends`` are the ids of conversations that end there, else a digest of them.
_FOREST = pa.schema([
    ("part", pa.int32()), ("id", pa.binary()), ("parent", pa.binary()), ("parent_conv_id", pa.int64()), ("conv_id", pa.int64()),
    ("depth", pa.int64()), *((c, pa.int64()) for c in _SUMS), ("ends", pa.string()),
    ("first", pa.list_(pa.binary())), ("last", pa.list_(pa.binary())), ("last_words", pa.list_(pa.int64()))])
_FOREST_SQL = ("part int, id binary, parent binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, ends string, first array<binary>, last array<binary>, last_words array<long>")
_SEAM = pa.schema([("id", pa.binary()), *((c, pa.int64()) for c in _SUMS)])


def gathered(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows ``(conv_id, turn, role, text)``: turns by ``turn``, ties by role and text, nulls first.

    Null roles and texts are empty; rows without a ``conv_id`` are left out.
    """
    said = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    sorted_turns = F.array_sort(F.collect_list(said))
    return turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.transform(sorted_turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _node_id(path: bytes, depth: int) -> bytes:
    return hashlib.blake2b(path[:TURN * depth], digest_size=16).digest()


def _common(a: bytes, b: bytes) -> int:
    """The number of turns with which both paths begin."""
    depth, most = 0, min(len(a), len(b))
    while depth < most and a[depth:depth + TURN] == b[depth:depth + TURN]:
        depth += TURN
    return depth // TURN


class _Forest:
    """The trie of one partition's sorted paths; its nodes are kept as columns."""

    def __init__(self, convs: list[int], paths: list[bytes], words: list[list[int]]):
        self.convs, self.paths, self.words = convs, paths, words
        self.depth, self.low, self.high, self.least = [], [], [], []
        self.parent = []  # -1 for none, and -2 - k for a node that has moved into node k
        self.ends, self.children, self.leaves, self.saved = [], [], [], []
        self.top = self._joined()

    def _node(self, depth: int, low: int, high: int, least: int, ends: int = 0, leaves: int = 0, saved: int = 0) -> int:
        """A node over the rows from ``low`` to ``high``; its own words are added once it is complete."""
        for column, value in zip((self.depth, self.parent, self.low, self.high, self.least, self.ends, self.children, self.leaves, self.saved),
                                 (depth, -1, low, high, least, ends, 0, leaves, saved)):
            column.append(value)
        return len(self.depth) - 1

    def _complete(self, node: int) -> None:
        depth, low = self.depth[node], self.low[node]
        self.leaves[node] += not self.children[node]
        if depth:
            self.saved[node] += (self.high[node] - low) * self.words[low][depth - 1]

    def _hang(self, node: int, above: int) -> None:
        """Make the complete ``node`` a child of ``above``."""
        self.parent[node] = above
        self.children[above] += 1
        self.leaves[above] += self.leaves[node]
        self.saved[above] += self.saved[node]

    def _lifted(self, node: int, depth: int) -> int:
        """The ancestor of ``node`` at ``depth``, with every node between; ``node`` itself if it lies there."""
        while self.depth[node] > depth:
            self._complete(node)
            above = self._node(self.depth[node] - 1, self.low[node], self.high[node], self.least[node])
            self._hang(node, above)
            node = above
        return node

    def _joined(self) -> int:
        n = len(self.paths)
        tops = [self._node(len(path) // TURN, k, k, conv, 1) for k, (path, conv) in enumerate(zip(self.paths, self.convs))]
        group = list(range(n))

        def find(k: int) -> int:
            while group[k] != k:
                group[k] = k = group[group[k]]
            return k

        common = np.array([_common(a, b) for a, b in zip(self.paths, self.paths[1:])], np.int64)
        for k in np.argsort(-common, kind="stable").tolist():
            left, right = find(k), find(k + 1)
            a, b = (self._lifted(tops[x], int(common[k])) for x in (left, right))
            # Both now are the same node: what hangs on the second one moves to the first.
            self.high[a], self.least[a] = self.high[b], min(self.least[a], self.least[b])
            for column in (self.ends, self.children, self.leaves, self.saved):
                column[a] += column[b]
            self.parent[b] = -2 - a
            group[right], tops[left] = left, a
        top = self._lifted(tops[find(0)], 0)
        self._complete(top)
        return top

    def _above(self, node: int) -> int:
        """The parent of ``node`` after all moves, -1 for the root."""
        above = self.parent[node]
        while above >= 0 and self.parent[above] < -1:
            self.parent[node] = above = -2 - self.parent[above]
        return above

    def rows(self, part: int) -> Iterator[tuple]:
        last = len(self.paths) - 1
        for node, depth in enumerate(self.depth):
            if self.parent[node] < -1:
                continue  # has moved into another node
            low, above = self.low[node], self._above(node)
            outer = low == 0 or self.high[node] == last
            over = above >= 0 and (self.low[above] == 0 or self.high[above] == last)
            ends = ",".join(map(str, self.convs[low:low + self.ends[node]]))
            yield (part, _node_id(self.paths[low], depth) if outer else None, _node_id(self.paths[low], depth - 1) if over else None,
                   self.least[above] if above >= 0 and not over else None, self.least[node], depth, self.high[node] - low + 1,
                   self.children[node], self.leaves[node], self.saved[node],
                   ends if outer else hashlib.sha256(ends.encode()).hexdigest(), None, None, None)


def _batches(rows: list[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 8192):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at:at + 8192]), schema.types)], schema=schema)


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one partition of sorted paths, and a row with its first and last path."""
    table = [batch.to_pydict() for batch in batches if len(batch)]
    if not table:
        return
    convs, paths, words = ([x for batch in table for x in batch[c]] for c in ("conv_id", "path", "words"))
    part = TaskContext.get().partitionId()
    first, last = ([_node_id(path, d + 1) for d in range(len(path) // TURN)] for path in (paths[0], paths[-1]))
    yield from _batches([*_Forest(convs, paths, words).rows(part), (part, *[None] * 10, first, last, words[-1])], _FOREST)


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring partitions have both counted, for each node that goes on from one into the next."""
    before, words, rows = None, [], []
    for row in (row for batch in batches for row in batch.to_pylist()):
        if before is not None:
            common = sum(a == b for a, b in zip(before, row["first"]))  # each digest covers all turns before it
            extended = common == len(before)
            saved = 0
            for depth in range(common, -1, -1):
                saved += words[depth - 1] if depth else 0
                rows.append((before[depth - 1] if depth else _node_id(b"", 0), 0, -(depth < common), -extended, saved))
        before, words = row["last"], row["last_words"]
    yield from _batches(rows, _SEAM)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each node's ids, which come in order; they are read as a stream and never held together."""
    node, digest, rows = None, None, []
    for batch in batches:
        for key, ends in zip(batch["id"].to_pylist(), batch["ends"]):
            if key == node:
                digest.update(b",")
            else:
                rows += [(node, digest.hexdigest())] if digest else []
                node, digest = key, hashlib.sha256()
            digest.update(ends.as_py().encode())
    rows += [(node, digest.hexdigest())] if digest else []
    yield from _batches(rows, pa.schema([("id", pa.binary()), ("ends_sha256", pa.string())]))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning (node) of ``conversations`` ``(conv_id, turns array<struct<role, text>>)``.

    ``conv_id`` is the node's smallest conversation and ``depth`` its number of turns; both name the node.
    ``parent_conv_id`` is that of the beginning one turn shorter, null for the root, which has no turns.
    ``n_convs`` conversations begin so. ``n_leaves`` and ``saved_tokens`` cover the node and all below it: nodes
    without children, and the words of repeated turns that a shared cache would not read again. ``ends_sha256``
    is a digest of the ids of conversations that end here.

    Null or no turns make a conversation that ends at the root; null roles and texts count as empty. Repeated rows
    count one by one, rows without a ``conv_id`` are left out, and an empty table has no nodes. Other columns are ignored.
    """
    spark = conversations.sparkSession
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    digests = F.transform(turns, lambda t: F.md5(F.concat_ws(":", F.length(role(t)), role(t), text(t))))
    paths = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join(digests, "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(text(t), F.lit(WORD)).cast("long")).alias("words"))
    order = ["path", "conv_id"]
    found = materialize(paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_grow, _FOREST_SQL), work_dir(spark, "trie"))

    outer = found.where("id IS NOT NULL")
    # One row for each partition.
    seams = found.where("first IS NOT NULL").select("part", "first", "last", "last_words").repartition(1).sortWithinPartitions("part").mapInArrow(
        _seams, "id binary, " + ", ".join(f"{c} long" for c in _SUMS))
    ends = (outer.where("ends != ''").select("id", "part", "ends").repartition("id").sortWithinPartitions("id", "part")
            .mapInArrow(_digest_ends, "id binary, ends_sha256 string"))
    merged = materialize(
        outer.select("id", "parent", "conv_id", "depth", *_SUMS).unionByName(seams, allowMissingColumns=True).groupBy("id")
        .agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in _SUMS))
        .join(ends, "id", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOBODY))), work_dir(spark, "trie"))
    columns = ["parent", "conv_id", "depth", *_SUMS, "ends_sha256"]
    inner = found.where("id IS NULL AND depth IS NOT NULL").withColumnRenamed("ends", "ends_sha256")
    hanging = inner.where("parent IS NOT NULL").select(*columns).union(merged.select(*columns))
    over = merged.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    names = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    return hanging.join(over, "parent", "left").select(*names).union(inner.where("parent IS NULL").select(*names))
