"""Line deduplication, resampling and the trie of conversations against plain Python, odd rows included."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyflow.llm import line_dedup, prefix_trie, radix, resampling

SPACES = " \t\n\x0b\x0c\r"
DOCS = "doc_id long, text string, line string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _line_texts():
    common, seen_twice = "  This very line stands in many texts\r", "this line stands in two texts only"
    texts = [f"{common}\nown line {k} with many words\n{common.upper() if k % 2 else 'short'}" for k in range(40)]
    texts += [seen_twice, seen_twice + "\n", None, "", "\n\n", "é😀" * 12 + "\n" + "x" * 200_000]
    return texts + ["é😀" * 12] * 2 + [f"row {k % 9} of a longer table\n" * 3 for k in range(30)]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_repeated_lines_stay_in_the_last_document_only(spark, partitions):
    texts = _line_texts()
    rows = [(k, t, "clash") for k, t in enumerate(texts)] + [(3, texts[3], "again"), (None, texts[0], None)]
    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[_lower(line.strip(SPACES))].add(k)
    gone = {line for line, ids in holders.items() if len(line) >= 20 and len(ids) >= 3}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = spark.createDataFrame(rows, DOCS)
        found = {(r.doc_id): r for r in docs.withColumn("text_id", F.xxhash64("text")).join(
            line_dedup.repeated_lines(docs), ["doc_id", "text_id"]).select("doc_id", "n_dropped", line_dedup.kept_text("text", "keep").alias("kept")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if (key := _lower(x.strip(SPACES))) not in gone or max(holders[key]) == k]
        assert (k in found) == (len(kept) < len(lines))
        if k in found:
            assert (found[k].n_dropped, found[k].kept) == (len(lines) - len(kept), "\n".join(kept))
    assert None not in found


def test_no_lines(spark):
    assert line_dedup.repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_follows_the_formula(spark):
    texts = [" ".join(f"w{(k * j) % 37}" for j in range(k % 50)) for k in range(300)] + [None, "", "é" * 3000 + " One-two_3", "A b"]
    target = ["w1 w2 w3", "w4 w8 W12 é", None]
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    counted, wanted = Counter(b for t in texts for b in _features(t)[1]), Counter(b for t in target for b in _features(t)[1])
    s, t = sum(counted.values()), sum(wanted.values())
    scores = {}
    for k, text in enumerate(texts):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((counted[b] + 1) * (t + 10_000)))) for b in _features(text)[1])
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        scores[k] = len(_features(text)[1]), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    able = sorted((k for k in scores if len(_features(texts[k])[0]) >= 20), key=lambda k: (-scores[k][2], k))
    ranks = {k: n + 1 for n, k in enumerate(able[:5 * len(able) // 100])}
    docs, goal = spark.createDataFrame(rows, "doc_id long, text string, score string"), spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.resample(docs, goal).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == {k: (*scores[k], ranks.get(k)) for k in scores} and ranks
    assert resampling.resample(docs.limit(0), goal).count() == 0
    assert resampling.resample(docs, goal.limit(0)).count() == len(rows)


def test_radix_ranks_are_those_of_a_plain_sort(spark):
    least, most = -(1 << 63), (1 << 63) - 1
    rows = [((k * 7919) % 13 - 6, (k * 104_729) % 1009 * 10**9, k) for k in range(500)] + [(0, least, -1), (0, most, -2), (0, most, -3)]
    found = radix.radix_ranks(spark.createDataFrame(rows, "a long, b long, id long"), ["a", "b"]).orderBy("rank").collect()
    assert [(r.a, r.b) for r in found] == [r[:2] for r in sorted(rows)]
    assert [r["rank"] for r in found] == list(range(1, len(rows) + 1)) and len({r.id for r in found}) == len(rows)


def _trie(paths):
    """Nodes by plain Python, for ``paths`` from conversation to its turns."""
    members, below, sums = defaultdict(list), defaultdict(list), {}
    for conv, turns in sorted(paths, key=lambda p: p[0]):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, len(turns) == depth))
    for node in sorted(members, key=len, reverse=True):
        leaves, saved = (sum(sums[child][i] for child in below[node]) for i in (0, 1))
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        sums[node] = leaves or 1, saved + (len(members[node]) - 1) * words
        if node:
            below[node[:-1]].append(node)
    return sorted((m[0][0], len(node), members[node[:-1]][0][0] if node else -1, len(m), len(below[node]), *sums[node],
                   hashlib.sha256(",".join(str(c) for c, ends in m if ends).encode()).hexdigest()) for node, m in members.items())


@pytest.mark.parametrize("partitions", ["1", "5", "40"])
def test_trie_of_made_up_conversations(spark, partitions):
    # Made-up turns: copies, openings of each other, one very common opening and a long conversation.
    turn = [("user", f"say {k} again") for k in range(4)] + [("user:", ""), ("user", ":")]
    paths = [(k, tuple(turn[(k // 3**d) % 3] for d in range(k % 5))) for k in range(120)]
    paths += [(200 + k, (turn[0], turn[1])) for k in range(60)] + [(300, tuple(turn[k % 6] for k in range(400))), (301, (turn[4],)), (302, (turn[5],))]
    rows = [(conv, [dict(role=r, text=t) for r, t in turns] or None, 1) for conv, turns in paths]
    rows += [(None, [dict(role="user", text="nobody")], 2)]
    schema = "conv_id long, turns array<struct<role: string, text: string>>, path int"
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()
        assert prefix_trie.prefix_trie(spark.createDataFrame([], schema)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == _trie(paths)


def test_turns_are_gathered_in_order(spark):
    # Made-up turns.
    turns = [(1, 2, "b", "z"), (1, None, None, "first"), (1, 2, "a", None), (None, 1, "x", "y")]
    rows = prefix_trie.gathered(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in rows] == [(1, [("", "first"), ("a", ""), ("b", "z")])]
