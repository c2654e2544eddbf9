"""Streaming jobs over feeds with many keys: few states, whatever the number of keys, and the right rows."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pytest

from keyflow import schemas
from keyflow.operators.thinning import thin_out
from keyflow.plans import hooks
from keyflow.session import work_dir
from keyflow.sinks.tables import read_table
from keyflow.streaming import alarms, faults, jobs, mileage
from keyflow.streaming.keyed_state import GROUPS, keyed_values
from keyflow.streaming.sinks import start_table_sink

PLATES, START = 400, dt.datetime(2026, 3, 2)


def _run(spark, start, schema, *parts):
    """Start a query once for each part of its input; the sink's table and the number of states kept."""
    landing, table, checkpoint = (work_dir(spark, name) for name in ("landing", "table", "checkpoint"))
    for rows in parts:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        start(stream, table, checkpoint, trigger={"availableNow": True}).awaitTermination()
    states = spark.read.format("statestore").option("stateVarName", "fold").load(checkpoint).count()
    return table, checkpoint, states


def _messages(minute, **values):
    # Made up for the test: one message of each plate.
    fine = {"engineWarning": False, "airbagWarning": False, "hoodOpen": False, "speed": 60, "engineTemperature": 50, "fuelLevel": 40}
    return [(minute * 1000 + n, "g", START + dt.timedelta(minutes=minute), None, json.dumps({"plate": f"P{n}", **fine, **values}))
            for n in range(PLATES)]


def _feed_rows(rows):
    names = ("msg_id", "gateway", "received_at", "sent_at", "line")
    return [tuple(dict(zip(names, row))[c] for c in schemas.TELEMETRY_FEED.names) for row in rows]


@pytest.mark.parametrize("job", ["alarms", "faults", "top speeds", "charges"])
def test_vehicles_share_states(spark, job):
    start, schema = {"alarms": (alarms.start_vehicle_alarms, "plate string, alarm_type string, created_at timestamp"),
                     "faults": (faults.start_fault_episodes, faults.EPISODE), "top speeds": (hooks.start_top_speeds, hooks.TOP_SPEED),
                     "charges": (mileage.start_distance_charges, mileage.CHARGE)}[job]
    parts = [_feed_rows(_messages(0, speed=700, hoodOpen=True)), _feed_rows(_messages(1, speed=800) + _messages(2))]
    table, checkpoint, states = _run(spark, start, schemas.TELEMETRY_FEED, *parts)
    assert 0 < states <= GROUPS
    rows = read_table(spark, table, schema).collect()
    assert set(Counter(r.plate for r in rows).values()) == {{"alarms": 3, "faults": 2, "top speeds": 2, "charges": 2}[job]}
    assert len({r.plate for r in rows}) == PLATES
    if job == "faults":
        assert faults.fault_episodes(spark, table, checkpoint).count() == 2 * PLATES


def _busy_messages(first, past):
    # Made up for the test: one vehicle sends a message a second.
    fine = {"engineWarning": False, "airbagWarning": False, "hoodOpen": True, "speed": 60, "engineTemperature": 50, "fuelLevel": 40}
    return _feed_rows([(n, "g", START + dt.timedelta(seconds=n), None, json.dumps({"plate": "P", **fine, "engineWarning": 1000 <= n < 2000}))
                       for n in range(first, past)])


def test_messages_of_a_busy_vehicle_reach_its_state_summed_up(spark, monkeypatch):
    def count_rows(values, rows, key):
        return {"plate": [key[0]], "fault": ["none"], "episode_no": [len(rows["u"])], "started": [0], "ended": [0], "messages": [0]}

    table, checkpoint, _ = _run(spark, faults.start_fault_episodes, schemas.TELEMETRY_FEED, _busy_messages(0, 1500), _busy_messages(1500, 3000))
    found = faults.fault_episodes(spark, table, checkpoint).select("fault", "episode_no", "started_at", "ended_at", "messages", "closed").collect()
    at = [START + dt.timedelta(seconds=n) for n in range(3000)]
    assert sorted(map(tuple, found)) == [("ENGINE_WARNING", 1, at[1000], at[1999], 1000, True), ("HOOD_OPENED", 1, at[0], at[2999], 3000, False)]
    monkeypatch.setattr(faults, "_follow", count_rows)
    table, _, _ = _run(spark, faults.start_fault_episodes, schemas.TELEMETRY_FEED, _busy_messages(0, 3000))
    assert [r.episode_no for r in read_table(spark, table, faults.EPISODE).collect()] == [12]


def test_charges_read_each_message_once(spark):
    queries = []

    def start(stream, table, checkpoint, trigger):
        queries.append(mileage.start_distance_charges(stream, table, checkpoint, trigger))
        return queries[-1]

    table, _, _ = _run(spark, start, schemas.TELEMETRY_FEED, _busy_messages(0, 1500), _busy_messages(1500, 3000))
    assert [sum(p.numInputRows for p in query.recentProgress) for query in queries] == [1500, 1500]
    # 60 km/h make 10 km in 600 s.
    assert sorted((r.total_km, r.msg_id) for r in read_table(spark, table, mileage.CHARGE).collect()) == [(10 * k, 600 * k) for k in range(1, 5)]


def test_words_share_states(spark):
    text = " ".join(f"w{n}" for n in range(1000))
    files = [[tuple({"file_name": name, "modified_at": START, "content": text}.get(c) for c in schemas.FILE_TABLE.names)] for name in ("a", "b")]
    table, _, states = _run(spark, jobs.start_word_count, schemas.FILE_TABLE, *files)
    assert states <= GROUPS
    rows = read_table(spark, table, "file_name string, word string, count bigint").collect()
    assert Counter(map(tuple, rows)) == Counter((name, f"w{n}", k) for k, name in ((1, "a"), (2, "b")) for n in range(1000))


def test_groups_of_five_go_on_in_the_next_batch(spark):
    def lines(first, temperatures):
        return [tuple({"line_id": first + n, "received_at": START, "line": f"C{c},{t},{first + n}"}[x] for x in schemas.LINE_FEED.names)
                for n, (c, t) in enumerate((c, t) for t in temperatures for c in range(PLATES))]

    table, _, states = _run(spark, jobs.start_city_every_five, schemas.LINE_FEED, lines(0, [1.5, 9.5, 2.5]), lines(10_000, [3.5, 4.5, 7.5, 8.5]),
                            lines(20_000, [1.5, 2.5, 3.5]))
    assert states <= GROUPS
    rows = read_table(spark, table, "city string, group_no bigint, temperature float, timestamp bigint").collect()
    assert Counter(map(tuple, rows)) == Counter(x for c in range(PLATES) for x in ((f"C{c}", 1, 9.5, c), (f"C{c}", 2, 8.5, 10_000 + 2 * PLATES + c)))


def test_rows_of_each_key_come_and_go_as_arrays(spark):
    def follow(values, rows, key):
        values["seen"] = values.get("seen", 0) + len(rows["n"])
        return {"k": [key[0]], "seen": [values["seen"]], "top": rows["n"][-1:]} if key[0] != "silent" else None

    def start(stream, table, checkpoint, trigger):
        return start_table_sink(keyed_values(stream, ["k"], ["n"], "seen long", follow, "k string, seen long, top long"), table, checkpoint, trigger)

    # Made up for the test: one key ends with a null character.
    keys = ["a", "long key", "b\0", None, "silent"]
    table, _, _ = _run(spark, start, "k string, n long", [(k, n) for n in range(3) for k in keys], [(k, 9) for k in keys])
    rows = read_table(spark, table, "k string, seen long, top long").collect()
    assert Counter(map(tuple, rows)) == Counter((k, *found) for k in keys[:-1] for found in ((3, 2), (4, 9)))


def test_thinning_takes_many_short_histories_in_one_call(spark):
    rows = [(n, START + dt.timedelta(seconds=n), f"P{n % PLATES}", False, False, False, 50 + n % 3, 60, 40) for n in range(5 * PLATES)]
    schema = ("msg_id long, received_at timestamp, plate string, engine_warning boolean, airbag_warning boolean, hood_open boolean, "
              "speed int, engine_temperature int, fuel_level int")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        thinned = thin_out(spark.createDataFrame(rows, schema))
        assert "PythonUDTF" not in thinned._jdf.queryExecution().toString()
        assert sorted(map(tuple, thinned.collect())) == [(*row, 5) for row in rows[:PLATES]]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_state_is_dealt_to_the_cores_not_to_all_shuffle_partitions(spark):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "64")
    try:
        lines = [(k, START, f"city{k % 40},{k}.0,{k}") for k in range(400)]
        table, checkpoint, _ = _run(spark, jobs.start_city_every_five, schemas.LINE_FEED, lines[:203], lines[203:])
        assert spark.conf.get(name) == "64"
    finally:
        spark.conf.set(name, before)
    tasks = [p.name for p in (Path(checkpoint.removeprefix("file:")) / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(tasks) == 2 * spark.sparkContext.defaultParallelism
    rows = read_table(spark, table, "city string, group_no bigint, temperature float, timestamp bigint").collect()
    assert {(r.city, r.group_no, r.temperature, r.timestamp) for r in rows} == {
        (f"city{c}", g + 1, c + 40.0 * (5 * g + 4), c + 200 * g) for c in range(40) for g in range(2)}
