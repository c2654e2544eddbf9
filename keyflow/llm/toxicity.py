"""Toxic passages by maximum-scoring segments of word log-odds.

Words get log-odds between toxic and clean documents with a Dirichlet prior. A word that is too
rare for odds of its own takes those of its stem, its first letters; all others share one small
negative score. A linear scan finds every maximal scoring segment of a text. As scores are
log-likelihood ratios, the best of ``n`` chance segments exceeds ``ln(K n) + x`` with a probability
of about ``exp(-x)`` (extreme-value law). The law for the sum of the ``r`` best ones, which takes
``r ln(K n) - ln(r!)`` off, also counts insults that are scattered over a long text. A fitted logistic
curve turns this evidence into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.hashing import LETTERS, text_slices, word_hashes
from keyflow.session import materialize, work_dir

#: Labelled documents that the model is fitted on (about, at most).
LABELLED_ROWS = 50_000
#: Bytes at the start of a word that are its stem.
STEM_BYTES = 4
#: Least log-odds and z-score of a word that gets a score of its own.
LEAST_ODDS, LEAST_Z = 1.5, 3.0
#: Weight of the Dirichlet prior in words (a tenth of all counted words at most), and the K of the extreme-value law.
PRIOR_WORDS, CHANCE_K = 1000.0, 0.1
#: Share of a document that the prior gives every word in each class, so that words never seen in one can be significant.
LEAST_PRIOR = 0.5


@dataclass(frozen=True)
class Model:
    """Sorted hashes of words and stems with their scores, the score of all other words, and the logistic curve.

    The curve of an unfitted model gives every text the lowest score.
    """

    words: np.ndarray
    scores: np.ndarray
    other: float
    slope: float = 0.0
    offset: float = -30.0


def maximal_segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)``, words counted from 0, in linear time.

    ``places`` are the positions of words with scores of their own; each word between them scores ``other``.
    """
    kept: list[tuple[float, float, int, int, int]] = []  # total before and after, first and last word, last one that began lower
    total, past = 0.0, -1
    for place, score in zip(places, scores):
        total += other * (place - past - 1)
        past = place
        before, total = total, total + score
        if score <= 0:
            continue
        first, k = place, len(kept) - 1
        while True:
            while k >= 0 and kept[k][0] >= before:
                k = kept[k][4]
            if k < 0 or kept[k][1] >= total:
                break
            before, first = kept[k][0], kept[k][2]
            k, start = kept[k][4], k
            del kept[start:]
        kept.append((before, total, first, place, k))
    return [(first, last, after - before) for before, after, first, last, _ in kept]


def _summed_excess(scores: list[float], words: int) -> float:
    """By how much the best segments of a text exceed what its length gives by chance, 0 at least."""
    chance = max(0.0, log(CHANCE_K * words))
    best = total = 0.0
    for r, score in enumerate(sorted(scores, reverse=True), 1):
        total += score - chance
        best = max(best, total + lgamma(r + 1))
    return best


def _places(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted ``known``, -1 for those that don't."""
    if not len(known):
        return np.full(len(hashes), -1)
    spot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[spot] == hashes, spot, -1)


def _evidence(column: pa.Array, known: np.ndarray, scores: np.ndarray, other: float) -> tuple[np.ndarray, list[list[dict]]]:
    """Each text's evidence, and its segments that are significant by themselves."""
    words, counts, stems = word_hashes(column, LETTERS, STEM_BYTES)
    spot = _places(known, words)
    rare = np.flatnonzero(spot < 0)
    spot[rare] = _places(known, stems[rare])
    own = np.flatnonzero(spot >= 0)
    ends = np.cumsum(counts)
    cuts = np.searchsorted(own, ends)
    evidence, passages, low = np.zeros(len(counts)), [], 0
    for row, high in enumerate(cuts.tolist()):
        found = []
        if high > low:
            mine = own[low:high]
            segments = maximal_segments((mine - (ends[row] - counts[row])).tolist(), scores[spot[mine]].tolist(), other)
            evidence[row] = _summed_excess([score for _, _, score in segments], counts[row])
            found = [{"first_word": first, "last_word": last, "score": score} for first, last, score in segments
                     if score > log(CHANCE_K * counts[row])]
        passages.append(found)
        low = high
    return evidence, passages


RESULT = "score double, passages array<struct<first_word: int, last_word: int, score: double>>"
_ARROW_RESULT = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
    [("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())])))])


def toxicity(text: str, model: Model) -> Column:
    """A struct of ``score`` (0 to 1, higher is more likely toxic) and the significant ``passages``.

    Whole texts are scored; a null or empty text has no passages and the lowest score.
    """
    shared = SparkSession.active().sparkContext.broadcast((model.words, model.scores, model.other))
    slope, offset = model.slope, model.offset

    @F.arrow_udf(RESULT)
    def score(column: pa.Array) -> pa.Array:
        parts = []
        for low, high in text_slices(column):
            evidence, passages = _evidence(column[low:high], *shared.value)
            scores = 1 / (1 + np.exp(-(slope * np.log1p(evidence) + offset)))
            parts.append(pa.array([{"score": s, "passages": p} for s, p in zip(scores, passages)], _ARROW_RESULT))
        return pa.concat_arrays(parts) if parts else pa.array([], _ARROW_RESULT)

    return score(text)


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct words and stems with its label."""
    for batch in batches:
        for low, high in text_slices(batch["text"]):
            words, counts, stems = word_hashes(batch["text"][low:high], LETTERS, STEM_BYTES)
            rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
            pairs = np.unique(np.stack([np.tile(rows, 2), np.concatenate([words, stems])], axis=1), axis=0)
            labels = np.asarray(batch["toxic"][low:high])[pairs[:, 0].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1].view(np.int64)), pa.array(labels.astype(np.int32))], ["word", "toxic"])


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, lightly regularised."""
    rows, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (y - p) - 1e-2 * weights
        weights = weights + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
    return float(weights[0]), float(weights[1])


def fit(labelled: DataFrame) -> Model:
    """A model from all rows of ``labelled`` ``(doc_id, text, toxic)``.

    Rows with another label than 0 or 1 are ignored. Unless both labels occur nothing can be learnt, and every
    text gets the lowest score.
    """
    sample = materialize(labelled.where("toxic IN (0, 1)").select("doc_id", "text", F.col("toxic").cast("int")),
                         work_dir(labelled.sparkSession, "labelled"))
    if sample.select("toxic").distinct().count() < 2:
        return Model(np.empty(0, np.uint64), np.empty(0), 0.0)
    counts = (sample.mapInArrow(_document_words, "word long, toxic int").groupBy("word")
              .agg(F.sum("toxic").cast("double").alias("bad"), F.sum(1 - F.col("toxic")).cast("double").alias("good")))
    totals = F.broadcast(counts.agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good")))
    counted = F.col("all_bad") + F.col("all_good")
    weight = F.least(F.lit(PRIOR_WORDS), counted / 10)
    prior = LEAST_PRIOR + weight * (F.col("bad") + F.col("good")) / counted
    bad, good = ((F.col(x) + prior) / (F.col(f"all_{x}") + weight) for x in ("bad", "good"))
    odds, spread = F.log(bad / good), F.sqrt(1 / (F.col("bad") + prior) + 1 / (F.col("good") + prior))
    kept = (counts.crossJoin(totals).select("word", odds.alias("odds"), (odds / spread).alias("z"), bad.alias("bad"), good.alias("good"))
            .where((F.col("odds") >= LEAST_ODDS) & (F.col("z") >= LEAST_Z)).toPandas())
    words = kept["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    other = min(-1e-3, float(np.log((1 - min(0.99, kept["bad"].sum())) / (1 - min(0.99, kept["good"].sum())))))
    scores = kept["odds"].to_numpy(np.float64)[order]
    shared = sample.sparkSession.sparkContext.broadcast((words[order], scores, other))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(_evidence(batch["text"][low:high], *shared.value)[0]),
                                                  batch["toxic"][low:high]], ["evidence", "toxic"])

    seen = sample.mapInArrow(weigh, "evidence double, toxic int").toPandas()
    slope, offset = _logistic(np.log1p(seen["evidence"].to_numpy(np.float64)), seen["toxic"].to_numpy(np.float64))
    return Model(words[order], scores, other, slope, offset)


def is_held_out(doc_id: str) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents that are not held out.

    Of more than ``LABELLED_ROWS`` labels about that many are used, chosen by a hash of ``doc_id``.
    That bounds their size, so they are sent to the texts.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out("doc_id")).select("doc_id", "toxic")
    share = LABELLED_ROWS / max(LABELLED_ROWS, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every row of ``documents``, learnt from ``labels`` of rows not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"), toxicity("text", model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         "found.passages")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more; all of them where ``labels`` teach nothing.

    Null and empty texts stay. Columns and repeated rows stay as they are.
    """
    return docs.where(toxicity("text", fit_on_labels(docs, labels))["score"] < 0.5)
