"""Lines and words of files that several tasks read."""

import random
from collections import Counter

import pytest

from keyflow.plans import words


@pytest.fixture
def small_splits(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "2000")
    yield
    spark.conf.set(name, before)


def test_word_index_of_a_split_file(spark, tmp_path, small_splits):
    lines = [f"w{k % 7} w{k % 7}  é{k % 3}," for k in range(2000)] + ["", " w1"]
    (tmp_path / "archive.txt").write_text("\n".join(lines))
    found = {(r.word, r.line_no): r.hits for r in words.index_archive(spark, str(tmp_path / "archive.txt")).collect()}
    assert found == Counter((w, n) for n, line in enumerate(lines, 1) for w in line.split())
