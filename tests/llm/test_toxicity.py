"""Toxic passages and the model behind them."""

import random

import pytest
from pyspark.sql import functions as F

from keyflow.llm import toxicity

SCHEMA = "doc_id long, text string, found string"


def _segments(scores):
    """Maximal segments by their definition: the best one, then those left and right of it."""
    spans = [(sum(scores[a:b + 1]), -(b - a), a, b) for a in range(len(scores)) for b in range(a, len(scores))]
    best = max(spans, default=(0,))
    if best[0] <= 0:
        return []
    _, _, a, b = best
    return _segments(scores[:a]) + [(a, b)] + [(x + b + 1, y + b + 1) for x, y in _segments(scores[b + 1:])]


def test_segments_equal_their_definition():
    draw = random.Random(5)
    for _ in range(300):
        scores = [draw.choice([-4.01, -1.3, 2.07, 3.11, None, None]) for _ in range(14)]
        places = [k for k, s in enumerate(scores) if s is not None]
        found = toxicity.maximal_segments(places, [scores[k] for k in places], -0.5)
        assert [(a, b) for a, b, _ in found] == _segments([-0.5 if s is None else s for s in scores])
        assert all(abs(sum(-0.5 if s is None else s for s in scores[a:b + 1]) - total) < 1e-9 for a, b, total in found)


@pytest.mark.parametrize("labels", [[], [0] * 20, [1] * 20, [None] * 20])
def test_nothing_is_dropped_without_both_labels(spark, labels):
    docs = spark.createDataFrame([(k, f"plain text {k}", "clash") for k in range(20)] + [(20, None, None)], SCHEMA)
    marked = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    assert sorted(r.doc_id for r in toxicity.drop_toxic(docs, marked).collect()) == list(range(21))


def test_scattered_and_inflected_insults_in_long_texts(spark):
    # Made-up insults with many endings, far apart in long texts.
    draw = random.Random(3)
    plain = [f"{a}{b}" for a in "ba ke li mo nu sa te vi".split() for b in "dor fen gil ham jup kos".split()]
    texts = []
    for k in range(600):
        words = draw.choices(plain, k=draw.choice([40, 400]))
        for _ in range(4 if k % 5 == 0 else 0):
            words[draw.randrange(len(words))] = "zorg" + "".join(draw.choices("aeiou", k=4))
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], SCHEMA)
    model = toxicity.fit(docs.where("doc_id < 400").withColumn("toxic", (F.col("doc_id") % 5 == 0).cast("int")))
    scored = docs.where("doc_id >= 400").select("doc_id", toxicity.toxicity("text", model)["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored)
