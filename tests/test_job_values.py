"""Jobs over number feeds, text lines and user functions against plain Python over the raw tables."""

import glob
import json
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from keyflow.operators import udfs
from keyflow.plans import hooks, numbers, pairs, temperature, vehicle, words
from keyflow.sinks.tables import append_once
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _integer(text):
    """A 32-bit integer with an optional sign and digits of any script, or None."""
    digits = (text or "")[1:] if (text or "")[:1] in ("+", "-") else text or ""
    if not digits or any(unicodedata.category(c) != "Nd" for c in digits):
        return None
    value = int(digits) * (-1 if text[0] == "-" else 1)
    return value if -2 ** 31 <= value < 2 ** 31 else None


@pytest.fixture(scope="module")
def integers(spark, folder):
    feed = spark.read.parquet(f"{folder}/number_feeds.parquet").collect()
    return [(r.row_id, r.feed, _integer(r.value_text)) for r in feed]


def test_union_keeps_good_rows_and_sets_others_aside(spark, folder, integers, tmp_path):
    got = numbers.number_feed_union(spark, folder, str(tmp_path))
    assert _rows(got) == Counter(r for r in integers if r[2] is not None)
    rejects = [json.loads(line)["row_id"] for file in glob.glob(f"{tmp_path}/*.json") for line in open(file)]
    assert sorted(rejects) == sorted(r[0] for r in integers if r[2] is None)


def test_threshold_is_strict_and_a_parameter(spark, folder, integers):
    for limit in (5, -3):
        got = numbers.number_threshold_filter(spark, folder, limit)
        assert _rows(got) == Counter(r for r in integers if r[2] is not None and r[2] > limit)


def test_odd_numbers_go_to_the_side(spark, folder, integers, tmp_path):
    want = {True: Counter(), False: Counter()}
    for row_id, _, value in integers:
        if value is not None:
            odd = value > 0 and value % 2 == 1
            want[odd][row_id, "side" if odd else "main", f"SIDE OUTPUT {value}" if odd else f"main output {value}"] += 1
    assert _rows(numbers.odd_even_routing(spark, folder, str(tmp_path))) == want[True] + want[False]
    for odd, name in ((True, "side"), (False, "main")):
        written = Counter(r.value for r in spark.read.text(f"{tmp_path}/{name}").collect())
        assert written == Counter(text for (_, _, text), n in want[odd].items() for _ in range(n))


def test_upper_case_lines_are_written(spark, folder, tmp_path):
    got = words.upper_case_text_sink(spark, folder, str(tmp_path)).collect()
    lines = Counter((r.file_name, r.line_no, r.line.upper()) for r in words.text_scan(spark, folder).collect())
    assert Counter(map(tuple, got)) == lines
    assert Counter(r.value for r in spark.read.option("lineSep", "\n").text(f"{tmp_path}/lines").collect()) == Counter(r.text for r in got)


def test_counter_equals_the_tokens(spark, folder):
    counter = Observation("seen")
    got = words.upper_case_counter(spark, folder, counter).collect()
    assert Counter(map(tuple, got)) == Counter((*r[:3], r.token.upper()) for r in words.tokens(spark, folder).select(
        "file_name", "line_no", "position", "token").collect())
    assert counter.get["tokens"] == len(got)


def test_alarms_are_appended_once_to_earlier_ones(spark, folder, tmp_path):
    table = str(tmp_path / "alarms")
    earlier = spark.read.parquet(f"{folder}/alarm_log.parquet").select("plate", "alarm_type", "created_at")
    append_once(earlier, table, "earlier")
    fired = vehicle.alarm_rows(vehicle.fire_alarms(vehicle.parse_telemetry(spark.read.parquet(f"{folder}/telemetry_feed.parquet"))))
    for _ in range(2):
        assert _rows(vehicle.alarm_table_append(spark, folder, table, "today")) == _rows(earlier) + _rows(fired)


def test_keys_stay_in_one_partition(spark, folder):
    placed = pairs.pair_key_by(spark, folder).select("key", F.spark_partition_id().alias("p")).distinct().collect()
    assert len(placed) == len({r.key for r in placed}) > 0


def test_user_functions_on_rows(spark, folder, integers):
    rows = pairs.pairs(spark, folder).collect()
    assert _rows(hooks.udf_scalar(spark, folder)) == Counter((r.line_id, r.key, r.value, r.value * 10) for r in rows if r.value >= 0)
    lines = words.text_scan(spark, folder).collect()
    assert _rows(hooks.udtf_flat_map(spark, folder)) == Counter(
        (r.file_name, r.line_no, k, word, 1) for r in lines for k, word in enumerate(r.line.split(), 1))
    assert _rows(hooks.udf_process(spark, folder)) == Counter(
        (i, "side" if v > 0 and v % 2 else "main", v) for i, _, v in integers if v is not None)
    kept = hooks.udf_lifecycle(spark, folder, threshold=7).collect()
    assert Counter(tuple(r)[:3] for r in kept) == Counter(r for r in integers if r[2] is not None and r[2] > 7)


def test_resources_are_closed_after_a_failure(spark, tmp_path):
    def broken(resource, rows):
        raise ValueError("broken user function")

    def leave_note(resource):
        open(resource, "w").close()

    df = udfs.map_with_lifecycle(spark.range(1).coalesce(1), lambda params, task: f"{params['folder']}/closed-{task}", broken, leave_note,
                                 {"folder": str(tmp_path)}, "id long")
    with pytest.raises(Exception, match="broken user function"):
        df.collect()
    assert len(list(tmp_path.iterdir())) == 1


def test_user_function_on_windows(spark, folder):
    windows = defaultdict(list)
    for r in temperature.readings(spark, folder).collect():
        if abs(r.timestamp) <= 9223372036854775:
            windows[r.city, r.timestamp // 60_000].append(r.temperature)
    got = hooks.udf_window(spark, folder).select("city", F.unix_millis("window_start").alias("ms"), "median_temperature", "readings").collect()
    assert {(r.city, r.ms // 60_000): r.readings for r in got} == {k: len(v) for k, v in windows.items()} and len(got) == len(windows)
    for r in got:
        values = windows[r.city, r.ms // 60_000]
        if all(v == v for v in values):
            assert r.median_temperature == pytest.approx(statistics.median(values), abs=1e-4)


def test_user_sink_gets_every_alarm(spark, folder, tmp_path):
    receipts = hooks.udf_sink(spark, folder, str(tmp_path)).collect()
    sent = Counter((r["plate"], r["alarm_type"], r["timestamp"]) for file in glob.glob(f"{tmp_path}/*.jsonl") for r in map(json.loads, open(file)))
    feed = spark.read.parquet(f"{folder}/telemetry_feed.parquet")
    assert sent == _rows(vehicle.fire_alarms(vehicle.parse_telemetry(feed))) and sum(r.rows for r in receipts) == sent.total() > 0
