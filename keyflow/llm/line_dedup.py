"""Lines that repeat across documents, found in one sorted pass over their hashes.

Lines are range-partitioned by hash, then document (largest first) and position. A task
streams them: the first document of a hash keeps its lines, the others lose them once
enough documents are seen. A hash that a partition begins or ends with may go on in the
next one, so its rows stay open; each partition names a few documents of its two outer
hashes, and these settle the open rows. A very common line may therefore lie in any
number of partitions. What comes out are compressed bitmaps, not texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from keyflow.session import materialize, work_dir

#: Characters that don't count at either end of a line.
SPACES = " \t\n\x0b\x0c\r"
#: A line of at least so many characters is dropped if at least so many documents hold it.
LEAST_CHARS, LEAST_DOCUMENTS = 20, 3

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["h1", "h2"]
_DROPPED, _OPEN, _EDGE = 0, 1, 2
_FOUND = "h1 long, h2 long, doc_id long, text_id long, line int, state int"
_NOTHING = pa.table({"h1": pa.array([], pa.int64())})


def line_hashes(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """A 128-bit hash of every line long enough, without its outer spaces and with ``A``-``Z`` in lower case."""
    lines = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("line", "said"))
    key = F.translate(F.trim("said", F.lit(SPACES)), _UPPER, _UPPER.lower())
    return lines.select("doc_id", "text_id", "line", key.alias("key")).where(F.length("key") >= least_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"), "doc_id", "text_id", "line")


def _marked(rows: pa.Table, state: int) -> list[pa.RecordBatch]:
    states = pa.array(np.full(len(rows), state, np.int32))
    return pa.table([*rows.columns, states], [*rows.column_names, "state"]).to_batches()


def _edge(key: tuple[int, int], documents: list[int]) -> list[pa.RecordBatch]:
    """The first documents of a hash that may lie in several partitions."""
    n = len(documents)
    columns = [[key[0]] * n, [key[1]] * n, documents, [None] * n, [None] * n]
    names = [c.split()[0] for c in _FOUND.split(", ")][:-1]
    types = [pa.int64()] * 4 + [pa.int32()]
    return _marked(pa.table([pa.array(c, t) for c, t in zip(columns, types)], names), _EDGE)


def _repeats(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Repeated lines among rows sorted by hash, and by document downwards.

    Held back are only the rows of a hash that fewer than ``least`` documents have shown so far.
    """
    run, state = None, _OPEN  # a hash whose further rows all get one state; the first one is open
    documents, held = [], None
    for batch in chain(batches, [None]):
        rows = pa.concat_tables([x for x in (held, batch and pa.table(batch)) if x] or [_NOTHING])
        if not len(rows):
            continue
        h1, h2, doc = (rows[c].to_numpy() for c in (*_HASH, "doc_id"))
        if run is None and state == _OPEN:
            run = int(h1[0]), int(h2[0])
        lead = 0
        if run:
            other = np.flatnonzero((h1 != run[0]) | (h2 != run[1]))
            lead = int(other[0]) if len(other) else len(rows)
            yield from _marked(rows.slice(0, lead), state)
            documents = np.union1d(documents, doc[:lead]).astype(np.int64)[::-1][:least].tolist()
            if lead == len(rows):
                continue
            if state == _OPEN:
                yield from _edge(run, documents)
        rows, h1, h2, doc = rows.slice(lead), h1[lead:], h2[lead:], doc[lead:]
        new = np.concatenate(([True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])))
        starts, number = np.flatnonzero(new), np.cumsum(new) - 1
        nth = np.cumsum(new | np.concatenate(([True], doc[1:] != doc[:-1])))  # document within its hash, from 0
        nth -= nth[starts][number]
        many = (np.maximum.reduceat(nth, starts) >= least - 1)[number]
        yield from _marked(rows.filter(pa.array(many & (nth > 0))), _DROPPED)
        last, key = int(starts[-1]), (int(h1[-1]), int(h2[-1]))
        documents = np.unique(doc[last:])[::-1][:least].tolist()
        run, state, held = key if many[-1] else None, _DROPPED, None
        if not many[-1] and batch is not None:
            held = rows.slice(last)
        elif not many[-1]:
            yield from _marked(rows.slice(last).filter(pa.array(nth[last:] > 0)), _OPEN)
            yield from _edge(key, documents)
    if run:
        yield from _edge(run, documents)


@F.arrow_udf(BinaryType())
def _bitmap(dropped: pa.Array) -> pa.Array:
    maps = []
    for lines in dropped:
        lines = lines.values.to_numpy()
        keep = np.ones((lines.max() // 8 + 1) * 8, np.uint8)  # lines that share the last byte stay
        keep[lines] = 0
        maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
    return pa.array(maps, pa.binary())


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``doc_id, text_id, n_dropped, keep`` for every document that loses lines.

    A line found in ``least_documents`` documents or more stays in the one with the largest ``doc_id`` only.
    ``keep`` holds a bit per line, zlib-compressed; lines beyond its last bit stay. ``text_id`` is
    ``xxhash64(text)``. Rows with one ``doc_id`` are one document. Rows without a ``doc_id``, null texts
    and shorter lines lose nothing and count nowhere. Other columns are ignored.
    """
    spark = docs.sparkSession
    order = [*_HASH, F.desc("doc_id"), "text_id", "line"]
    found = materialize(line_hashes(docs, least_chars).repartitionByRange(*order).sortWithinPartitions(*order)
                        .mapInArrow(lambda batches: _repeats(batches, least_documents), _FOUND), work_dir(spark, "lines"))
    # Two hashes at most for each partition, so this side stays small.
    settled = F.broadcast(found.where(F.col("state") == _EDGE).select(*_HASH, "doc_id").distinct().groupBy(*_HASH)
                          .agg(F.max("doc_id").alias("keeper"), F.count("*").alias("n")).where(F.col("n") >= least_documents))
    place = ["doc_id", "text_id", "line"]
    dropped = found.where(F.col("state") == _DROPPED).select(*place).union(
        found.where(F.col("state") == _OPEN).join(settled, _HASH).where("doc_id != keeper").select(*place))
    lines = dropped.groupBy("doc_id", "text_id").agg(F.collect_set("line").alias("lines"))
    return lines.select("doc_id", "text_id", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep"))


@F.arrow_udf(StringType())
def _without(text: pa.Array, keep: pa.Array) -> pa.Array:
    kept = []
    for words, bits in zip(text.to_pylist(), keep.to_pylist()):
        if bits is not None:
            lines = words.split("\n")
            stays = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), bitorder="little")[:len(lines)]
            words = "\n".join([x for x, k in zip(lines, stays) if k] + lines[len(stays):])
        kept.append(words)
    return pa.array(kept, pa.string())


def kept_text(text: str, keep: str) -> Column:
    """The text without the lines that its bitmap drops; only texts that have a bitmap go through Python."""
    changed = F.col(keep).isNotNull()
    return F.when(changed, _without(F.when(changed, F.col(text)), keep)).otherwise(F.col(text))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and after, and a digest of the text that stays, for every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_lines(docs)
    joined = docs.withColumn("text_id", F.xxhash64("text")).join(found, ["doc_id", "text_id"], "left")
    return joined.select("doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"), F.sha2(kept_text("text", "keep"), 256).alias("kept_sha256"))
