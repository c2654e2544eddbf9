"""Importance resampling of documents towards the words of a target collection.

Every run of one to three words falls into one of 10,000 buckets by its CRC-32. A bucket's
gain is the log of how much more often the target fills it than the documents do. A
document's weight is the sum of its gains; with Gumbel noise added, the highest scores are a
sample without replacement. The checksums of word runs are combined from those of single
words, so no run is ever put together. Scores are ranked by :mod:`keyflow.llm.radix`.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.hashing import text_slices
from keyflow.llm.radix import radix_ranks
from keyflow.session import materialize, work_dir

BUCKETS = 10_000
#: Documents with fewer words are never drawn; of the others this many per cent are.
LEAST_WORDS, DRAWN_PERCENT = 20, 5
SEED = 42

# Word characters are ASCII letters, which count in lower case, digits and all non-ASCII characters.
_WORDS = bytes(k if chr(k).isalnum() or k > 127 else 32 for k in range(256)).lower()
_WEIGHTS = "doc_id long, n_words long, n_features long, weight long"


def _carry(length: int) -> np.ndarray:
    """Four tables of 256 that tell how ``length`` further bytes change a CRC-32, per byte of it."""
    zeros = bytes(length)
    none = zlib.crc32(zeros)
    bits = np.array([zlib.crc32(zeros, 1 << k) ^ none for k in range(32)], np.uint32).reshape(4, 8)
    chosen = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.uint32)
    return np.bitwise_xor.reduce(chosen * bits[:, None, :], axis=2)


def feature_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of one to three words, which text each is of, and each text's number of words."""
    said, counts = [], []
    for text in texts:
        words = text.translate(_WORDS).split()
        said += words
        counts.append(len(words))
    counts = np.array(counts, np.int64)
    code = {word: k for k, word in enumerate(dict.fromkeys(said))}
    at = np.fromiter(map(code.__getitem__, said), np.int64, len(said))
    alone = np.array([zlib.crc32(word) for word in code], np.uint32)
    after = np.array([zlib.crc32(b" " + word) for word in code], np.uint32)
    lengths, slot = np.unique([len(word) + 1 for word in code], return_inverse=True)
    tables = np.stack([_carry(n) for n in lengths.tolist()]) if len(lengths) else None
    owner = np.repeat(np.arange(len(texts)), counts)
    run = alone[at]
    buckets, owners = [run % BUCKETS], [owner]
    for more in (1, 2):
        last, run = at[more:], run[:-1]
        if not len(last):
            break
        table = slot[last]
        run = (tables[table, 0, run & 255] ^ tables[table, 1, run >> 8 & 255] ^ tables[table, 2, run >> 16 & 255]
               ^ tables[table, 3, run >> 24] ^ after[last])
        within = owner[more:] == owner[:-more]
        buckets.append(run[within] % BUCKETS)
        owners.append(owner[more:][within])
    return np.concatenate(buckets), np.concatenate(owners), counts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[bytes]]]:
    for batch in batches:
        for low, high in text_slices(batch.column(1)):
            yield batch.column(0)[low:high], batch.column(1)[low:high].cast(pa.large_binary()).fill_null(b"").to_pylist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for _, texts in _slices(batches):
        totals += np.bincount(feature_buckets(texts)[0], minlength=BUCKETS)
    filled = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(totals[filled])], ["bucket", "n"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = docs.select(F.lit(0), "text").mapInArrow(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in counts.collect():  # one row per bucket at most
        totals[bucket] = n
    return totals


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over its share in the documents, rounded down."""
    s_all, t_all = int(docs.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
                     for s, t in zip(docs.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _slices(batches):
            buckets, owner, words = feature_buckets(texts)
            order = np.argsort(owner, kind="stable")
            sums = np.concatenate(([0], np.cumsum(gains[buckets[order]])))
            features = np.bincount(owner, minlength=len(texts))
            ends = np.cumsum(features)
            yield pa.RecordBatch.from_arrays([ids, pa.array(words), pa.array(features), pa.array(sums[ends] - sums[ends - features])],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, _WEIGHTS)


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``, drawn towards the texts of ``target``.

    Of the rows with at least ``LEAST_WORDS`` words, ``percent`` per cent (rounded down) have a rank: the highest
    scores, ties by smaller ``doc_id``. Null and empty texts have no features and weight 0. Rows without a
    ``doc_id`` count as documents but get no score and no rank. Repeated rows are ranked one by one, in any
    order. An empty target or table is allowed. Other columns are ignored.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((number.cast("double") + 0.5) / 4294967296)))
    scored = materialize(importance_weights(docs, gains).withColumn("score", (F.col("weight") + noise).cast("long")),
                         work_dir(spark, "scores"))
    able = (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()
    drawn = percent * scored.where(able).count() // 100
    ranked = radix_ranks(scored.where(able).withColumn("low", -F.col("score")), ["low", "doc_id"])
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
            .union(scored.where(~able).select(*columns, F.lit(None).cast("long"))))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` resampled towards the texts of ``benchmark``."""
    return resample(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
