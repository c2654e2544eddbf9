"""Sequence patterns against a plain scan of each key's rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from keyflow.plans import vehicle
from keyflow.sources.tables import read_feed
from tests.conftest import data_dir


def _holds(rows, needs):
    """Whether ``rows`` hold the conditions ``needs`` in order."""
    for row in rows:
        if needs and needs[0](row):
            needs = needs[1:]
    return not needs


def _matches(rows, steps, within):
    """Matches by their definition; ``rows`` are ``(clock, ...)`` in order and ``steps`` pairs of condition and number."""
    needs, since, found = [c for c, n in steps for _ in range(n)], 0, []
    for i, row in enumerate(rows):
        window = [r for r in rows[since:i] if r[0] >= row[0] - within]
        if needs[-1](row) and _holds(window, needs[:-1]):
            earlier = steps if steps[-1][1] > 1 else steps[:-1]
            found.append((next(r[0] for r in window if needs[0](r)), row[0], [sum(map(c, window)) for c, _ in earlier]))
            since = i + 1
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_breakdowns_match_a_plain_scan(spark, folder):
    feed = vehicle.parse_telemetry(read_feed(spark, data_dir(folder), "busy_plate_feed")).where("parse_ok")
    plates = defaultdict(list)
    for r in feed.select(F.unix_micros("received_at").alias("u"), "msg_id", "plate", "engine_warning", "hood_open").collect():
        if r.engine_warning or r.hood_open:
            plates[r.plate].append((r.u, r.msg_id, r.engine_warning, r.hood_open))
    want = []
    for plate, rows in plates.items():
        found = _matches(sorted(rows), [(lambda r: r[2], 2), (lambda r: r[3], 1)], 300_000_000)
        want += [(plate, n, start, end, counts[0]) for n, (start, end, counts) in enumerate(found, 1)]
    got = vehicle.roadside_breakdowns(spark, data_dir(folder)).select(
        "plate", "breakdown_no", F.unix_micros("first_warning_at"), F.unix_micros("hood_at"), "warnings").collect()
    assert sorted(map(tuple, got)) == sorted(want) and want
