"""Trips against a plain walk through each vehicle's messages, and deliveries that fail half-way."""

from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyflow.plans import vehicle
from keyflow.sinks.delivery import PartWriter, deliver_whole, read_delivery
from tests.brute import alarms, parse_line
from tests.conftest import data_dir

FIELDS = ["plate", "engine_warning", "airbag_warning", "hood_open", "speed", "engine_temperature", "fuel_level", "ok"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_logbook_equals_a_plain_walk(spark, folder):
    feed = spark.read.parquet(f"{data_dir(folder)}/telemetry_feed.parquet")
    rows = [dict(zip(FIELDS, parse_line(r.line)), t_us=r.u, msg_id=r.msg_id)
            for r in feed.select(F.unix_micros("received_at").alias("u"), "msg_id", "line").collect()]
    fired = defaultdict(int)
    for plate, _, ms in alarms(rows):
        fired[plate, ms] += 1
    trips, last = [], None
    for r in sorted((r for r in rows if r["ok"]), key=lambda r: (r["plate"], r["t_us"], r["msg_id"])):
        if last is None or last["plate"] != r["plate"] or r["t_us"] - last["t_us"] > 60_000_000:
            trips.append([r["plate"], r["t_us"], 0, 0, 0, r["speed"], 0])
        else:
            trips[-1][4] += max(last["speed"], 0) * (r["t_us"] // 1000 - last["t_us"] // 1000)
        trip, last = trips[-1], r
        trip[2], trip[3], trip[5] = r["t_us"] + 60_000_000, trip[3] + 1, max(trip[5], r["speed"])
        trip[6] += fired.pop((r["plate"], r["t_us"] // 1000), 0)
    got = vehicle.trip_logbook(spark, data_dir(folder)).withColumn("trip_start", F.unix_micros("trip_start")).withColumn(
        "trip_end", F.unix_micros("trip_end"))
    assert sorted(map(tuple, got.collect())) == sorted((*t[:4], t[4] // 3600, *t[5:]) for t in trips) and not fired


def test_nothing_of_a_failed_delivery_is_seen(spark, tmp_path):
    rows, folder = spark.range(1000).repartition(4), str(tmp_path)
    broken = rows.withColumn("id", F.when(F.col("id") == 999, F.raise_error(F.lit("broken row"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="broken row"):
        deliver_whole(broken, folder, "week")
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, folder, "week")
    assert deliver_whole(rows, folder, "week") and not deliver_whole(rows, folder, "week")
    assert sorted(r.id for r in read_delivery(spark, folder, "week").collect()) == list(range(1000))
    assert deliver_whole(rows.limit(0), folder, "quiet week") and read_delivery(spark, folder, "quiet week").columns == ["id"]


def test_a_retried_task_leaves_each_row_once(spark, tmp_path):
    batch = pa.RecordBatch.from_pydict({"id": [1, 2]})

    def lost():
        yield batch
        raise OSError("connection lost")

    writer = PartWriter(str(tmp_path), "day", spark.range(1).schema)
    with pytest.raises(OSError):
        writer.write(lost())
    writer.write(iter([batch]))  # finished, but its executor was lost before it could say so
    writer.commit([writer.write(iter([batch])), writer.write(iter([]))])
    assert sorted(r.id for r in read_delivery(spark, str(tmp_path), "day").collect()) == [1, 2]
