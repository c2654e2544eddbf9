"""Thinned-out telemetry against a plain loop, as a job and from SQL."""

from itertools import groupby

import pytest

from keyflow.operators.thinning import register_thin_out, thin_out
from keyflow.plans import vehicle
from tests.conftest import data_dir


def _plain(rows, limits):
    out = []
    for _, messages in groupby(sorted(rows, key=lambda r: (r.plate, r.received_at, r.msg_id)), key=lambda r: r.plate):
        kept = None
        for r in messages:
            if kept is None or r[3:6] != kept[3:6] or any(abs(a - b) > x for a, b, x in zip(r[6:9], kept[6:9], limits)):
                kept = r
                out.append([*r[:9], 0])
            out[-1][9] += 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize(("folder", "table"), [("odd", "telemetry_feed"), ("sf0.01", "telemetry_feed"), ("sf0.01", "busy_plate_feed")])
def test_archive_equals_a_plain_loop(spark, folder, table):
    feed = spark.read.parquet(f"{data_dir(folder)}/{table}.parquet")
    messages = vehicle.parse_telemetry(feed).where("parse_ok").select(
        "msg_id", "received_at", "plate", "engine_warning", "airbag_warning", "hood_open", "speed", "engine_temperature", "fuel_level")
    rows = messages.collect()
    assert sorted(map(tuple, thin_out(messages).collect())) == _plain(rows, (20, 5, 5))
    register_thin_out(spark)
    messages.createOrReplaceTempView("messages")
    called = spark.sql("SELECT * FROM thin_out(TABLE(messages) PARTITION BY plate ORDER BY (received_at, msg_id), 50, 10, 0)")
    assert sorted(map(tuple, called.collect())) == _plain(rows, (50, 10, 0))


def test_thinning_again_keeps_every_row(spark):
    once = vehicle.telemetry_archive(spark, data_dir("odd"))
    assert thin_out(once).count() == once.count() > 0
