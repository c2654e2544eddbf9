"""License notices in texts: exact phrases, and set-similarity with notice templates.

A text matches a template when some window of it, half as long again as the template, holds at
least ``CONTAINMENT`` of the template's distinct words. Windows run over line breaks, so a wrapped
notice is found, and words scattered over a long line do not add up. Words are ordered by how few
documents hold them. A window that matches must hold one of a template's first, rarest words, so
only the windows around those words are compared.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases whose words must stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual wordings of license notices, with their labels.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
}
CONTAINMENT = 0.9
#: Words of a window for each word of its template. The rest leaves room for words put between those of the notice.
WINDOW = 1.5
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _plain(text: str | Column) -> Column:
    """The words of a text with a single space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), SEPARATORS, " ")


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def _places(phrase: str) -> Column:
    """Number, first and last word position of a phrase in ``plain_text``; null without any."""
    gaps = F.split("plain_text", f"(?i) {phrase}(?= )", -1)
    words = len(phrase.split())
    before = _spaces(F.array_join(F.slice(gaps, 1, F.size(gaps) - 1), ""))
    found = F.struct((F.size(gaps) - 1).alias("n"), _spaces(gaps[0]).alias("first"),
                     (before + words * (F.size(gaps) - 2)).alias("last"))
    return F.when(F.contains("lower_text", F.lit(f" {phrase} ")) & (F.size(gaps) > 1), found)


def rare_first(docs: DataFrame) -> dict[str, list[str]]:
    """The distinct words of each template, those in the fewest documents first."""
    words = sorted({w for t in TEMPLATES for w in t.split()})
    held = F.array_intersect(F.split(F.lower(_plain("text")), " "), F.array(*map(F.lit, words)))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return {t: sorted(set(t.split()), key=lambda w: (counts.get(w, 0), w)) for t in TEMPLATES}


def _prefix(words: list[str]) -> list[str]:
    """The first of a template's ordered ``words``, of which every match holds one."""
    return words[:len(words) - ceil(CONTAINMENT * len(words)) + 1]


def _best_containment(template: str, words: list[str]) -> Column:
    """The largest share of ``words`` that a window of the text holds, or 0 where it is under the threshold."""
    width = ceil(WINDOW * len(template.split()))

    def share(first: Column, length: Column | int) -> Column:
        return F.size(F.array_intersect(F.slice("words", first, length), F.array(*map(F.lit, words)))) / F.lit(float(len(words)))

    def best(anchor: Column) -> Column:
        first = F.greatest(anchor["at"] - width + 1, F.lit(1))
        return F.when(share(first, anchor["at"] - first + width) >= CONTAINMENT,
                      F.array_max(F.transform(F.sequence(first, anchor["at"]), lambda at: share(at, width))))

    near = F.transform(F.filter("anchors", lambda x: x["word"].isin(_prefix(words))), best)
    return F.coalesce(F.array_max(F.filter(near, lambda x: x >= CONTAINMENT)), F.lit(0.0))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.

    ``n_base`` counts the places of all phrases; ``first_word`` and ``last_word`` are the smallest
    and largest of their positions, null without any. ``labels`` adds those of templates
    found in a window. ``score`` is 1 with a phrase, else the best containment found. Null and
    empty texts have no words; other columns are ignored.
    """
    ordered = rare_first(docs)
    rare = sorted({w for words in ordered.values() for w in _prefix(words)})
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("whole_text")).withColumn("plain_text", _plain("whole_text"))
    text = text.withColumn("lower_text", F.lower("plain_text"))
    words = F.when(F.col("lower_text").rlike(f" ({'|'.join(rare)}) "), F.split(F.trim("lower_text"), " "))
    anchors = F.filter(F.transform("words", lambda w, k: F.when(w.isin(rare), F.struct((k + 1).alias("at"), w.alias("word")))),
                       lambda x: x.isNotNull())
    found = text.select("doc_id", F.greatest(_spaces(F.col("plain_text")) - 1, F.lit(0)).cast("long").alias("n_words"),
                        F.array(*map(_places, PHRASES)).alias("places"), words.alias("words")).withColumn("anchors", anchors)
    shares = [_best_containment(t, words) for t, words in ordered.items()]
    found = found.select("doc_id", "n_words", "places", F.array(*shares).alias("shares"))
    base = F.array_compact(F.array(*(F.when(F.col("places")[k].isNotNull(), label) for k, label in enumerate(PHRASES.values()))))
    more = F.array_compact(F.array(*(F.when(F.col("shares")[k] > 0, TEMPLATES[t]) for k, t in enumerate(ordered))))
    held = F.array_compact("places")
    return found.select(
        "doc_id", "n_words", F.aggregate(held, F.lit(0), lambda s, x: s + x["n"]).cast("long").alias("n_base"),
        F.array_min(F.transform(held, lambda x: x["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(held, lambda x: x["last"])).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, more))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.array_max("shares")).alias("score"))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every row of ``documents``."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
