"""Byte-level BPE encoding and decoding with a hierarchical-bitmap queue of merge ranks.

Each pre-token is a linked list of parts. A pair that can merge waits in the bucket of
its rank; two levels of bitmaps tell which buckets are filled, so the lowest rank is
found by its first set bit. Entries whose parts have changed meanwhile are skipped.
The cost grows with the length of a pre-token times its logarithm, so very long ones
are no trouble.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.hashing import text_slices

#: The split pattern of the vocabulary's own tokenizer; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a task remembers; longer ones are always merged anew.
CACHED, CACHED_CHARS = 500_000, 40
#: Characters of text whose ids leave a task in one batch.
BATCH_CHARS = 1 << 20


@lru_cache(maxsize=4)
def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines ``base64-token rank`` of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the lowest-ranked pair merges first, the leftmost of equals."""
    rank_of = ranks.get
    if (whole := rank_of(piece)) is not None:
        return [whole]
    size = len(piece)
    ends, before = list(range(1, size + 1)), list(range(-1, size - 1))  # of the part starting at each position
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    top = 0
    fresh: Iterable[int] = range(size - 1)
    while True:
        for at in fresh:
            middle = ends[at]
            if middle < size and (rank := rank_of(piece[at:ends[middle]])) is not None:
                if rank in buckets:
                    heappush(buckets[rank], at)
                else:
                    buckets[rank] = [at]
                    word = rank >> 8
                    words[word] = words.get(word, 0) | 1 << (rank & 255)
                    top |= 1 << word
        if not top:
            break
        word = (top & -top).bit_length() - 1
        bits = words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        at = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[word] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
        middle = ends[at]
        fresh = ()
        if middle and middle < size and rank_of(piece[at:ends[middle]]) == rank:
            ends[at] = after = ends[middle]
            ends[middle] = 0
            if after < size:
                before[after] = at
            fresh = (at, before[at]) if at else (at,)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


class Encoder:
    """Encodes whole texts, remembering the ids of short pre-tokens."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = read_ranks(rank_lines)
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, piece: str) -> bytes:
        ids = np.array(merge_pairs(piece.encode(), self.ranks), np.int32).tobytes()
        if len(piece) <= CACHED_CHARS:
            if len(self.known) >= CACHED:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        known = self.known.get
        return np.frombuffer(b"".join([known(piece) or self._learn(piece) for piece in self.split(text)]), np.int32)


@lru_cache(maxsize=2)
def _encoder(rank_lines: bytes, pattern: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that they share what it remembers."""
    return Encoder(rank_lines, pattern)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Keys and texts in pieces of about ``BATCH_CHARS`` characters."""
    for batch in batches:
        for low, high in text_slices(batch.column(1), BATCH_CHARS):
            yield batch.column(0)[low:high], batch.column(1)[low:high].to_pylist()


def _int_lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))


def encode_texts(docs: DataFrame, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the token ids of its whole ``text``.

    A null or empty text has no ids. Other columns are ignored, repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_lines)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, pattern)
        for keys, texts in _text_batches(batches):
            yield pa.RecordBatch.from_arrays([keys, _int_lists([encoder.encode(t or "") for t in texts])], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_lines: bytes) -> DataFrame:
    """``encoded`` ``(doc_id, ids)`` with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_lines)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(shared.value)
        tokens = [None] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.binary())
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                ids = part.column(1).fill_null([])
                sizes = np.asarray(pc.list_value_length(ids), dtype=np.int32)
                parts = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]).astype(np.int32)), tokens.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(parts, b"")], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Per document its number of tokens and digests of its ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(docs, rank_lines), rank_lines)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text of ``documents`` and decode it again, with digests of both.

    ``tokenizer_dir`` holds the rank file and defaults to the environment's ``TOKENIZER_DIR``.
    """
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), default_ranks(tokenizer_dir))


def default_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The 50,000-token rank file of ``tokenizer_dir``, read where the session's program runs."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return lines.read()
