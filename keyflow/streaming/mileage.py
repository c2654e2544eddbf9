"""Distances driven, followed live from speed messages, with a charge at every full 10 km.

A plate's messages are cut into slots of arrival time. Each slot of a micro-batch is summed up by itself; only these
sums go through the plate's state, which answers with the last message and the distance before the slot. So the busiest
plate's messages are shared among tasks, within a micro-batch too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.plans.vehicle import parse_telemetry
from keyflow.streaming.keyed_state import many_keys_fold
from keyflow.streaming.sinks import start_table_sink
from keyflow.streaming.slots import ordered_slots, slot

#: A longer pause between two messages adds no distance.
PAUSE_US = 60_000_000
#: Distances are whole numbers of km/h times milliseconds; a kilometre has this many.
KILOMETRE = 3_600_000
CHARGED_KM = 10

CHARGE = "plate string, total_km bigint, charged_km bigint, msg_id bigint, received_at timestamp"


def driven(clock: str, speed: str, ordered: Window) -> Column:
    """What the message before the present one adds, for columns of microseconds and km/h."""
    before, rate = F.lag(clock).over(ordered), F.greatest(F.lag(speed).over(ordered), F.lit(0))
    millis = F.floor(F.col(clock) / 1000) - F.floor(before / 1000)
    return F.when(F.col(clock) - before <= PAUSE_US, rate * millis).otherwise(0)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last message of each plate and slot, and the distance between them."""
    found = ordered_slots(batches)
    if found is None:
        return
    rows, first = found
    clock, speed = rows["u"].to_numpy(), rows["speed"].to_numpy()
    last = np.append(first[1:], len(clock)) - 1
    millis = np.diff(clock // 1000, prepend=clock[0] // 1000)
    way = np.where(np.diff(clock, prepend=clock[0]) <= PAUSE_US, np.maximum(np.roll(speed, 1), 0) * millis, 0)
    way[first] = 0
    slots = rows.select(["plate", "slot"]).take(first)
    for name, column in (("first_u", clock[first]), ("last_u", clock[last]), ("last_speed", speed[last]), ("way", np.add.reduceat(way, first))):
        slots = slots.append_column(name, pa.array(column))
    yield from slots.to_batches()


def _enter(state, slots: dict[str, np.ndarray], key: tuple):
    """The last message and the distance with which a plate enters each slot."""
    u, speed, way = state or (None, None, 0)
    entries = []
    for slot, first_u, last_u, last_speed, driven_in in zip(*(slots[c].tolist() for c in ("slot", "first_u", "last_u", "last_speed", "way"))):
        entries.append((key[0], slot, u, speed, way))
        if u is not None and first_u - u <= PAUSE_US:
            way += max(speed, 0) * (first_u // 1000 - u // 1000)
        u, speed, way = last_u, last_speed, way + driven_in
    return (u, speed, way), dict(zip(("plate", "slot", "u", "speed", "way"), zip(*entries)))


def distances(telemetry: DataFrame) -> DataFrame:
    """Messages ``plate, slot, u, msg_id, speed``, and rows with the ``way`` driven before each plate and slot."""
    # Both uses of the rows take the same shuffled ones, so each line is read and parsed once. Spark sees that they
    # are the same only while the rows stand second in the union.
    rows = telemetry.select("plate", slot("received_at").alias("slot"), F.unix_micros("received_at").alias("u"), "msg_id",
                            "speed").repartition("plate", "slot")
    slots = rows.mapInArrow(
        _sum_up, "plate string, slot long, first_u long, last_u long, last_speed int, way long")
    entries = many_keys_fold(slots, ["plate"], ["slot"], "u long, speed int, way long", _enter,
                         "plate string, slot long, u long, speed int, way long")
    return entries.unionByName(rows, allowMissingColumns=True)


def charges(batch: DataFrame) -> DataFrame:
    """One row for each message of a micro-batch at which a plate reaches a further multiple of ``CHARGED_KM``."""
    ordered = Window.partitionBy("plate", "slot").orderBy(F.desc(F.col("way").isNotNull()), "u", "msg_id")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = batch.withColumn("added", driven("u", "speed", ordered)).withColumn(
        "driven", F.first("way").over(ordered) + F.sum(F.coalesce("added", F.lit(0))).over(so_far))
    full, before = (F.floor(x / (CHARGED_KM * KILOMETRE)) * CHARGED_KM for x in (F.col("driven"), F.col("driven") - F.coalesce("added", F.lit(0))))
    return steps.where("way IS NULL").select("plate", full.alias("total_km"), (full - before).alias("charged_km"), "msg_id",
                                             F.timestamp_micros("u").alias("received_at")).where("charged_km > 0")


def start_distance_charges(feed_stream: DataFrame, table: str, checkpoint_dir: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append a charge to ``table`` whenever a vehicle has driven a further 10 km; unreadable lines count for none.

    Each plate's messages must arrive in order. A restart charges nothing twice.
    """
    return start_table_sink(distances(parse_telemetry(feed_stream).where("parse_ok")), table, checkpoint_dir, trigger, charges)
