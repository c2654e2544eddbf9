import datetime as dt
import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions.text import content_lines, line_tokens
from keyflow.operators.ingest import Field, parse_delimited
from keyflow.plans import temperature
from keyflow.sinks.tables import append_once, read_table
from tests.conftest import data_dir


def test_append_once_never_writes_a_commit_twice(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "alarms")
    rows = spark.createDataFrame([("A", "HOOD_OPENED", 60000)], "plate string, alarm_type string, ms long").select(
        "plate", "alarm_type", F.timestamp_millis("ms").alias("created_at"))
    assert append_once(rows, table, "seed")
    assert append_once(rows, table, "batch-1")
    assert not append_once(rows, table, "batch-1")  # a replayed batch adds nothing
    assert read_table(spark, table, schemas.ALARM_ROW).count() == 2


def test_line_and_token_rules(spark):
    contents = ["a\r\nb\n", "a\rb", "", "x\n\ny", "\n"]
    df = spark.createDataFrame([(c,) for c in contents], "c string")
    got = [r[0] for r in df.select(content_lines(F.col("c"))).collect()]
    assert got == [["a", "b"], ["a\rb"], [], ["x", "", "y"], [""]]
    # A no-break space (U+00A0) is a token character, not whitespace.
    lines = [" a", "a  ", "", " ", "\tb\u00a0c d"]
    df = spark.createDataFrame([(x,) for x in lines], "l string")
    got = [r[0] for r in df.select(line_tokens(F.col("l"))).collect()]
    assert got == [["", "a"], ["a"], [""], [], ["", "b\u00a0c", "d"]]


def test_half_written_attempt_is_not_read(spark, tmp_path):
    table = str(tmp_path / "alarms")
    rows = spark.range(2)
    rows.write.parquet(f"{table}/commit=7/try=lost")  # a crash came before this attempt was published
    assert append_once(rows, table, "7")
    assert read_table(spark, table, rows.schema).count() == 2


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_temperature_profile_is_within_its_error(spark, folder):
    groups = defaultdict(list)
    for r in temperature.readings(spark, data_dir(folder)).collect():
        if 0 <= r.timestamp <= temperature.LAST_AUDITED_MS and not math.isnan(r.temperature):
            at = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.timestamp)
            day = at.replace(hour=0, minute=0, second=0, microsecond=0)
            for period, start in (("hour", day.replace(hour=at.hour)), ("day", day), ("week", day - dt.timedelta(days=day.weekday()))):
                groups[r.city, period, start].append(r.temperature)
    rows = temperature.climate_profile(spark, data_dir(folder)).collect()
    assert {(r.city, r.period, r.period_start): r.readings for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        values = groups[r.city, r.period, r.period_start]
        for p, value in ((0.05, r.low), (0.5, r.median), (0.95, r.high)):
            assert value in values and sum(v < value for v in values) <= (p + 0.01) * len(values)
            assert sum(v <= value for v in values) >= (p - 0.01) * len(values)


def test_each_field_is_converted_without_the_fields_before_it(spark):
    given = []

    def number(text):
        given.append(str(text))
        return text.try_cast("int")

    lines = spark.createDataFrame([("1,2,3",), ("1,x,3",), ("1,2",), (None,)], "line string")
    fields = [Field(name, k, number) for k, name in enumerate("abc", 1)]
    rows = parse_delimited(lines, "line", ",", fields, 3, []).collect()
    assert [r._ok for r in rows] == [True, False, False, False] and tuple(rows[0])[1:4] == (1, 2, 3)
    assert len(given) == 3 and not any("cast" in text.lower() for text in given)
