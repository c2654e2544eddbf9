"""Personal data against plain Python, and redaction of long texts and unusual tables."""

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from keyflow.llm import mixing, private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_exact_kinds_equal_a_plain_search(spark):
    # Made-up fragments that touch each other in every order.
    parts = ["a.b@c.de", "@x.y", "1.2.3.4", "300.1.1.1", "007.8.9.10.11", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567",
             "+1", " ", "-", ".", "é", "😀", "0", "\n", "x@", "5500005555555559", "word"]
    dice = random.Random(7)
    texts = ["".join(dice.choices(parts, k=dice.randint(0, 12))) for _ in range(1500)] + [None, ""]
    rows = {r.doc_id: r for r in private_data.find_private_data(_docs(spark, texts)).collect()}
    for k, text in enumerate(texts):
        want = sorted((m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PLAIN.items())
                      for m in re.finditer(pattern, text or "") if _valid(kind, m[0]))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in want)
        assert rows[k].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text


def test_long_quoted_passwords_are_redacted_whole(spark):
    # A made-up pass phrase of several hundred characters.
    phrase = "correct horse 7 battery staple! " * 20
    assert private_data.redact(_docs(spark, [f'password = "{phrase}" end'])).first().text == 'password = "[PASSWORD]" end'


def test_time_grows_in_step_with_the_keys(spark):
    # Made-up keys, all in one text.
    def seconds(keys):
        text = " ".join(hashlib.sha1(str(k).encode()).hexdigest() for k in range(keys))
        start = time.perf_counter()
        assert private_data.find_private_data(_docs(spark, [text])).count() == 1
        return time.perf_counter() - start

    seconds(10)
    assert seconds(4000) < 3 * seconds(2000) + 2


def test_columns_of_any_name_are_kept(spark):
    names = ["whole_text", "base_found", "given", "spans", "row", "clean", "copies", "place", "mixed_sums", "a.b"]
    docs = _docs(spark, ["mail a@b.cd", None, "", "plain", "plain"]).select("*", F.lit("s").alias("source"), *(F.lit(n).alias(n) for n in names))
    clean = private_data.redact(docs)
    assert clean.columns == docs.columns and private_data.redact(docs.limit(0)).count() == 0
    rows = sorted(clean.collect(), key=lambda r: r.doc_id)
    assert [r.text for r in rows] == ["mail [EMAIL]", None, "", "plain", "plain"] and all(list(r[3:]) == names for r in rows)
    mixed = mixing.mix_sources(docs.withColumn("copy", F.lit("old")))
    assert mixed.columns == [*docs.columns, "copy"] and all(list(r[3:-1]) == names and r.copy_no >= 0
                                                            for r in mixed.withColumnRenamed("copy", "copy_no").collect())


def test_given_weights_set_the_shares(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("equal").alias("text"),
                                    F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").otherwise("c").alias("source"))
    counts = dict(mixing.mix_sources(docs, weights={"a": 3.0, "b": 1.0}).groupBy("source").count().collect())
    assert set(counts) == {"a", "b"} and abs(counts["a"] - 4500) < 300 and abs(counts["b"] - 1500) < 200
