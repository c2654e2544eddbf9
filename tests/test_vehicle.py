import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyflow.functions.telemetry_json import parse_telemetry_lines
from keyflow.plans import temperature, vehicle
from keyflow.sources.tables import read_feed
from tests import brute
from tests.conftest import data_dir

FIELDS = ["plate", "engine_warning", "airbag_warning", "hood_open", "speed", "engine_temperature", "fuel_level",
          "parse_ok"]

# Made-up telemetry lines covering each accepted and rejected JSON shape.
ODD_LINES = [
    '{"plate": "A1", "engineWarning": true, "airbagWarning": false, "hoodOpen": false, "speed": 150, '
    '"engineTemperature": 110, "fuelLevel": 2}',
    '  {"plate":"A1","speed":"150","hoodOpen":"true","fuelLevel":4.9} trailing text',
    '{"plate": "A1", "speed": 150.7, "hoodOpen": 1, "airbagWarning": 0}',
    '{"plate": "A1", "speed": -0.5}',
    '{"plate": "A1", "speed": 1e2}',
    '{"plate": " a1", "firmware": "1.0"}',
    "{'plate': 'A1'}",
    '{"plate": null}', '{}', '[]', 'null', '', 'PING', '{"plate": "A1", "speed": "fast"}',
    '{"plate": "A1", "speed": "12.5"}', '{"plate": "A1", "hoodOpen": "yes"}', '{"plate": "A1", "hoodOpen": 1.5}',
    '{"plate": "A1", "speed": 99999999999}', '{"plate": "A1", "speed": NaN}', '{"plate": "A1", "engineWarn',
    '{"plate": "", "speed": 3}', '{"plate": "A1"} {"plate": "B2"}', '{"plate": "A1", "speed": null}',
    '{"plate": "A1", "hoodOpen": 1234567890123456789012345678901234567890}', '{"plate": "A1", "hoodOpen": 1e40}',
    '{"plate": "A,1", "engineWarning": true, "airbagWarning": false, "hoodOpen": true, "speed": -1, "engineTemperature": 0, "fuelLevel": 7}',
    '{"plate": "é", "engineWarning": false, "airbagWarning": true, "hoodOpen": true, "speed": 999999999, "engineTemperature": -12, "fuelLevel": 0}',
    '{"plate": "A1", "engineWarning": false, "airbagWarning": true, "hoodOpen": true, "speed": 3999999999, "engineTemperature": 1, "fuelLevel": 0}',
    '{"plate": "A1", "hoodOpen": 12345678901234567890}', '{"plate": 12}', '{"plate": "A1", "hoodOpen": "True"}',
]


def test_parse_matches_rules_on_made_up_lines(spark):
    df = spark.createDataFrame([(line,) for line in ODD_LINES], "line string")
    got = [tuple(r) for r in parse_telemetry_lines(df, "line", []).collect()]
    want = [brute.parse_line(line) for line in ODD_LINES]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_brute_force(spark, folder):
    feed = read_feed(spark, data_dir(folder), "telemetry_feed")
    got = vehicle.parse_telemetry(feed, keep_line=True).select("msg_id", "line", *FIELDS).collect()
    assert len(got) == feed.count()
    for row in got:
        assert tuple(row[f] for f in FIELDS) == brute.parse_line(row["line"]), row["line"]


def _brute_alarms(spark, folder, table="telemetry_feed"):
    feed = read_feed(spark, data_dir(folder), table)
    rows = []
    for r in feed.select("msg_id", F.unix_micros("received_at").alias("u"), "line").collect():
        p = brute.parse_line(r["line"])
        rows.append(dict(zip(FIELDS, p), t_us=r["u"], msg_id=r["msg_id"]))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vehicle_alarms_match_sequential_fold(spark, folder):
    rows = _brute_alarms(spark, folder)
    want = sorted(brute.alarms(rows))
    got = vehicle.vehicle_alarms(spark, data_dir(folder)).collect()
    assert sorted((r.plate, r.alarm_type, r.timestamp) for r in got) == want
    for r in got:
        assert r.created_at == dt.datetime.fromtimestamp(r.timestamp / 1000, dt.timezone.utc).replace(tzinfo=None) \
            or r.created_at.timestamp() * 1000 == pytest.approx(r.timestamp)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_busy_plate_alarms_match_sequential_fold(spark, folder):
    want = sorted(brute.alarms(_brute_alarms(spark, folder, "busy_plate_feed")))
    got = vehicle.alarm_cooldown_split(spark, data_dir(folder)).collect()
    assert sorted((r.plate, r.alarm_type, r.timestamp) for r in got) == want


def test_fleet_report_adds_up(spark):
    alarms = vehicle.vehicle_alarms(spark, data_dir("odd")).collect()
    log = {(r.plate, r.alarm_type, r.created_at) for r in read_feed(spark, data_dir("odd"), "alarm_log").collect()}
    parsed = [r.plate for r in vehicle.parse_telemetry(read_feed(spark, data_dir("odd"), "telemetry_feed")).collect() if r.parse_ok]
    trips = Counter(r.plate for r in vehicle.vehicle_trip_sessions(spark, data_dir("odd")).collect())
    messages, new, earlier = Counter(parsed), Counter(r.plate for r in alarms), Counter(plate for plate, *_ in log)
    types = Counter([(r.plate, r.alarm_type) for r in alarms] + [row[:2] for row in log])
    rows = vehicle.fleet_health_report(spark, data_dir("odd")).collect()
    assert len(rows) == len({*messages, *earlier})
    for r in rows:
        assert (r.messages, r.trips, r.alarms, r.earlier_alarms) == tuple(c[r.plate] for c in (messages, trips, new, earlier))
        assert (r.last_seen is None) == (r.messages == 0)
        ranked = sorted((-n, kind) for (plate, kind), n in types.items() if plate == r.plate and kind is not None)
        assert r.main_alarm == (ranked[0][1] if ranked else None)


@pytest.mark.parametrize("alarm_type", list(vehicle.ALARM_TEXT))
def test_single_rules_match_sequential_fold(spark, alarm_type):
    rows = _brute_alarms(spark, "odd")
    rules = [r for r in brute.RULES if r[0] == alarm_type]
    want = sorted(brute.alarms(rows, rules))
    got = vehicle.single_rule_alarms(spark, data_dir("odd"), alarm_type).collect()
    assert sorted(tuple(r) for r in got) == want


def _telemetry(spark, rows):
    """Made-up telemetry rows: (plate, seconds, flags...)."""
    data = []
    for i, (plate, secs, kw) in enumerate(rows):
        rec = dict(plate=plate, engine_warning=False, airbag_warning=False, hood_open=False, speed=0,
                   engine_temperature=0, fuel_level=50)
        rec.update(kw)
        data.append((i, dt.datetime(2026, 3, 2) + dt.timedelta(seconds=secs), *[rec[f] for f in FIELDS[:-1]], True))
    schema = ("msg_id long, received_at timestamp, plate string, engine_warning boolean, airbag_warning boolean, "
              "hood_open boolean, speed int, engine_temperature int, fuel_level int, parse_ok boolean")
    return spark.createDataFrame(data, schema)


def _fired_secs(spark, rows, alarm_type):
    df = _telemetry(spark, rows)
    base = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
    got = vehicle.fire_alarms(df, [vehicle.rule(alarm_type)]).collect()
    return sorted((r.timestamp - base) / 1000 for r in got)


def test_cooldown_is_inclusive_and_runs_from_last_fired(spark):
    rows = [("A", s, {"hood_open": True}) for s in (0, 30, 59.999, 60, 100, 120)]
    assert _fired_secs(spark, rows, "HOOD_OPENED") == [0, 60, 120]
    rows = [("A", s, {"speed": 140}) for s in (0, 40, 80, 120, 160)]
    assert _fired_secs(spark, rows, "SPEED_EXCEEDED") == [0, 80, 160]


def test_healthy_rows_do_not_clear_cooldown(spark):
    rows = [("A", 0, {"hood_open": True}), ("A", 10, {}), ("A", 20, {"hood_open": True})]
    assert _fired_secs(spark, rows, "HOOD_OPENED") == [0]


def test_thresholds_are_strict(spark):
    rows = [("A", 0, {"speed": 130}), ("B", 0, {"speed": 131})]
    assert _fired_secs(spark, rows, "SPEED_EXCEEDED") == [0]
    rows = [(f"K{v}", 0, {"fuel_level": v}) for v in (-1, 0, 1, 4, 5)]
    assert len(_fired_secs(spark, rows, "FUEL_LEVEL_LOW")) == 2


def test_engine_streak_resets_even_when_suppressed(spark):
    rows = [("A", s, {"engine_warning": True}) for s in (0, 1, 2, 3, 4, 5, 70, 71, 72)]
    assert _fired_secs(spark, rows, "ENGINE_WARNING") == [2, 72]
    rows = [("A", 0, {"engine_warning": True}), ("A", 1, {"engine_warning": True}), ("A", 2, {}),
            ("A", 3, {"engine_warning": True}), ("A", 4, {"engine_warning": True})]
    assert _fired_secs(spark, rows, "ENGINE_WARNING") == []


def test_messages_and_hourly_counts(spark):
    rows = [("A", 0, {"hood_open": True, "speed": 150})]
    alarms = vehicle.fire_alarms(_telemetry(spark, rows))
    msgs = {r.alarm_type: r.msg for r in
            alarms.select("alarm_type", vehicle.alarm_message(F.col("plate"), F.col("alarm_type")).alias("msg")).collect()}
    assert msgs == {"HOOD_OPENED": "ALARM! Plate: A - Hood opened detected!",
                    "SPEED_EXCEEDED": "ALARM! Plate: A - Speed exceeds 130!"}
    counts = vehicle.hourly_alarm_counts(alarms).collect()
    assert sum(r.alarms for r in counts) == 2


def test_numbers_before_a_line_end_and_far_times(spark):
    # Made-up lines: a number followed by a line end, and a time beyond any timestamp.
    lines = [(1, "A,20,1000"), (2, "A,21,1000\n"), (3, "A,22,9223372036854775807")]
    feed = spark.createDataFrame(lines, "line_id long, line string").withColumn("received_at", F.current_timestamp())
    parsed = temperature.parse_readings(feed)
    assert [r.line_id for r in parsed.rejects.collect()] == [2]
    assert [r.temperature for r in temperature.window_max(parsed.rows, "60 seconds").collect()] == [20.0]


def test_given_alarms_table_needs_a_commit_id(spark, tmp_path):
    with pytest.raises(ValueError):
        vehicle.vehicle_alarms(spark, data_dir("odd"), str(tmp_path / "alarms"))
