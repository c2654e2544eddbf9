"""Text operators against plain Python on small rows, odd ones included."""

import hashlib
import itertools
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from keyflow.llm import (byte_pairs, chat_digests, chat_template, licenses, mixing, near_dedup, private_data, sharding,
                         toxicity)

SCHEMA = "doc_id long, text string, source string, key string"


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(k, t, source, "clash") for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n ", "one", "One TWO three", "é😀 ß", "a" * 5000]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _shingles(text):
    words = _words(text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(words[:k] + [f"x{k}"] + words[k + 1:]) for k in range(0, 60, 4)] + [" ".join(words)] * 3
    texts += [" ".join(words[:40] + [f"y{n}-{k}" for k in range(20)]) for n in range(5)] + ODD + ["one", "ONE"]
    sets = [_shingles(t) for t in texts]
    part = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                part[a] = part[b] = min(part[a], part[b])
    rows = near_dedup.near_duplicates(_docs(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (k, len(s), part[k], part[k] == k) for k, s in enumerate(sets)]


def test_texts_are_picked_by_id_without_a_shuffle(spark):
    docs = _docs(spark, [f"text {k}" for k in range(2000)]).union(spark.createDataFrame([(None, "no id", "s", "clash")], SCHEMA))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        marked = near_dedup._with_maybe(docs, spark.range(0, 2000, 7).select(F.col("id").alias("doc_id")))
        plan = marked._jdf.queryExecution().executedPlan().toString()
        found = {r.doc_id for r in marked.where("_maybe").collect()}
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" not in plan and marked.columns == [*docs.columns, "_maybe"]
    assert set(range(0, 2000, 7)) <= found and len(found) < 400


def test_deduplicate_keeps_one_of_each_group_and_rows_without_id(spark):
    docs = _docs(spark, ["a b c d e f"] * 3 + ["g h i j k l", None, None]).union(
        spark.createDataFrame([(None, "a b c d e f", "s", "clash")], SCHEMA))
    rows = near_dedup.deduplicate(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.key) for r in rows) == [(k, "clash") for k in (-1, 0, 3, 4, 5)]


def test_remaining_links_reach_the_smallest_document(spark):
    words = [f"w{k}" for k in range(60)]
    family = [" ".join(words[:44] + [f"y{n}-{k}" for k in range(16)]) for n in range(6)]
    docs = _docs(spark, [" ".join(words), *family, " ".join(words + ["end"]), "a b c d e f", "a b c d e f g"])
    edges = "a long, b long"
    candidates = spark.createDataFrame([(0, k) for k in range(1, 8)] + [(8, 9)], edges)
    parts = spark.createDataFrame([(k, 1) for k in range(2, 7)], "id long, component long")
    found = near_dedup._remaining_links(candidates, parts, docs).distinct().collect()
    assert {(r.a, r.b) for r in found} == {(0, 7)}


def test_pairs_with_distant_sketches_are_dropped(spark):
    sketches = {0: [-1, 0], 1: [-1, 0], 2: [~0x1, 0], 3: [0x0123456789ABCDEF, -1], 4: [-(1 << 63), 1 << 60]}
    rows = spark.createDataFrame([(k, v * 4) for k, v in sketches.items()], "node long, sketch array<long>")
    pairs = list(itertools.combinations(range(5), 2))

    def apart(a, b):
        return sum(f"{x & (1 << 64) - 1:016x}"[k] != f"{y & (1 << 64) - 1:016x}"[k] for x, y in zip(sketches[a] * 4, sketches[b] * 4) for k in range(16))

    found = near_dedup._with_near_sketches(spark.createDataFrame(pairs, "a long, b long"), rows).collect()
    assert {tuple(r) for r in found} == {p for p in pairs if apart(*p) <= near_dedup.SKETCH_DISTANCE}


def test_tokens_match_reference_library_and_decode(spark):
    ranks = byte_pairs.default_ranks()
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    texts = ODD + ["aaaa" * 700, "It's 12345  tabs\t\tand\n\nlines ", "<|endoftext|>"]
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(_docs(spark, texts), ranks), ranks).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert list(row.ids) == own.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_private_data_in_made_up_text(spark):
    # Made-up contact data and a made-up key.
    text = "é😀 mail a.b@c.example.com ip 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111 call +1 (555) 010-9999"
    rows = private_data.find_private_data(_docs(spark, [text, *ODD])).orderBy("doc_id").collect()
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (1, 1, 1, 1)
    spans = [s.split(":") for s in rows[0].spans.split(",")]
    assert [text[int(a):int(b)] for _, a, b in spans] == ["a.b@c.example.com", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert all(r.spans == "" for r in rows[1:])
    clean = private_data.redact(_docs(spark, [text])).first()
    assert clean.text == "é😀 mail [EMAIL] ip 10.0.0.256 [IP] card [CARD] call [PHONE]" and clean.key == "clash"


def test_private_data_without_exact_patterns(spark):
    # Made-up credentials, names and addresses.
    private = {
        "password = {}": "hunter2", "password: {} ok": "S3cr3t!pass#word", "aws_secret_access_key = {}": "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
        "the token {} was used": "sk-live-4242-a1b2c3d4e5f6", '{{"api_key": "{}", "n": 1}}': "k#9", "we met {} there": "Maria van Dyke",
        "ask Mr. {} about it": "Xu", "she lives at {}.": "12 Old Mill Road, Springfield, IL 62704", "er wohnt in der {}": "Lindenstraße 5a",
        "il habite {}": "12 rue de la Paix"}
    plain = ["password: required", "max_token = 512", "The token: a word", "Rose Garden and Victoria Station", "Chapter 12 The Road", "in 2024 Apache Spark"]
    strong = ['token = "' + hashlib.sha1(str(k).encode()).hexdigest() + '"' for k in range(50)]
    texts = [k.format(v) for k, v in private.items()] + plain + strong
    rows = private_data.find_private_data(_docs(spark, texts)).orderBy("doc_id").collect()
    found = [[texts[r.doc_id][int(a):int(b)] for _, a, b in (x.split(":") for x in r.spans.split(",") if x)] for r in rows]
    assert found == [[v] for v in private.values()] + [[]] * len(plain) + [[t[9:-1]] for t in strong]
    assert private_data.redact(_docs(spark, texts[:1])).first().text == "password = [PASSWORD]"


def test_licenses_in_text(spark):
    texts = ["x\nLicensed under the Apache License, Version 2.0.\nmit-LICENSE", *ODD]
    rows = licenses.find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word) == (11, 2, 4, 9)
    assert rows[0].base_labels == "apache,mit" and "apache-2.0" in rows[0].labels and rows[0].score == 1.0
    assert [(r.n_words, r.n_base, r.labels) for r in rows[1:4]] == [(0, 0, "")] * 3


def test_license_notices_across_lines_but_not_from_scattered_words(spark):
    wrapped = {
        "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and more",
        "bsd-text": " * Redistribution and use in source and binary forms, with or without\r\n * modification, are permitted",
        "mpl-2.0": "This Source Code Form is subject to the terms of\nthe Mozilla Public License",
    }
    scattered = " ".join(f"{w} and then we went on with other things" for w in
                         "this source code form is subject to the terms of public license mozilla".split())
    texts = [*wrapped.values(), *(f"{'before ' * 50}{t}{' after' * 50}" for t in wrapped.values()), scattered]
    rows = licenses.find_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == [*wrapped, *wrapped, ""]
    assert [r.score for r in rows] == [1.0] * 6 + [0.0]


def test_toxicity_on_documents_it_has_not_seen(spark):
    # Made-up insults mark the toxic documents.
    texts = [f"plain words {k % 7} about nothing much " * 5 + ("you vile toad " if k % 3 == 0 else "") for k in range(300)]
    labelled = _docs(spark, texts).withColumn("toxic", (F.col("doc_id") % 3 == 0).cast("int"))
    model = toxicity.fit(labelled.where("doc_id < 200"))
    scored = labelled.where("doc_id >= 200").select("toxic", toxicity.toxicity("text", model)["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    odd = _docs(spark, ODD).select(toxicity.toxicity("text", model)["score"].alias("score")).collect()
    assert all(0 <= r.score < 0.5 for r in odd)


def test_maximal_segments_match_definition():
    found = toxicity.maximal_segments([0, 1, 2, 4, 5], [4.0, -5.0, 3.0, -3.0, 1.0], -1.0)
    assert found == [(0, 0, 4.0), (2, 2, 3.0), (5, 5, 1.0)]


def test_mix_reaches_target_shares(spark):
    docs = _docs(spark, ["same size text"] * 3000, "big").union(_docs(spark, ["same size text"] * 1000, None))
    mixed = mixing.mix_sources(docs.withColumn("doc_id", F.monotonically_increasing_id()), power=0.0)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n - 2000) < 250 for n in counts.values()) and set(counts) == {"big", None}
    assert mixing.mix_sources(_docs(spark, ["x"]).limit(0)).count() == 0


def test_shards_grow_only_into_the_new_one(spark):
    rows = sharding.assign_shards(_docs(spark, ODD * 100)).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}


def test_conversations_read_back_from_their_format(spark):
    # Made-up turns, some holding control strings.
    turns = [(1, 1, "assistant", "<|end|> <\\|text|>"), (1, 0, "user", None), (2, 0, None, "<<|turn|>"), (2, 1, "assistant", "é😀")]
    rows = {r.conv_id: r for r in chat_digests.conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    said = "user\n\nassistant\n<|end|> <\\|text|>\n"
    assert rows[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert rows[2].loss_sha256 == hashlib.sha256("é😀".encode()).hexdigest() and rows[2].loss_chars == 2


def test_templates_fold_constants_and_reject_errors():
    tree = chat_template.fold(chat_template.parse("a{{ 'b' | upper }}{% if 'x' == 'x' %}c{% else %}d{% endif %}"))
    assert [(n.tag, n.words) for n in tree] == [("text", ["aBc"])]
    for source in ("{% for x in y %}", "{{ x.__class__() }}", "{% endif %}"):
        with pytest.raises(ValueError):
            chat_template.parse(source)


