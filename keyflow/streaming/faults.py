"""Fault episodes of vehicles, followed live with named values per plate.

An episode is a longest unbroken run of a plate's messages that show one fault. It is
written once, after a message without the fault has ended it; episodes still open are
read from the query's saved state.

Neighbouring messages of a plate that show the same faults are first joined to one stretch within each slot of
arrival time, so the busiest plate's messages are shared among tasks and only stretches go through its state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.alarms import mask_bits, rule_mask
from keyflow.plans.vehicle import ALARM_TEXT, parse_telemetry, vehicle_rules
from keyflow.sinks.tables import read_table
from keyflow.streaming.keyed_state import keyed_values, read_keyed_values
from keyflow.streaming.sinks import start_table_sink
from keyflow.streaming.slots import ordered_slots, slot

FAULTS = list(ALARM_TEXT)
EPISODE = ("plate string, fault string, episode_no bigint, started_at timestamp, ended_at timestamp, messages bigint, "
           "closed boolean")
_EPISODE_MICROS = "plate string, fault string, episode_no bigint, started bigint, ended bigint, messages bigint"
_VALUES = ", ".join(f"{fault}_{name} bigint" for fault in FAULTS for name in ("no", "started", "ended", "messages"))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last message, and how many there are, of each stretch of messages with the same faults in a slot."""
    found = ordered_slots(batches)
    if found is None:
        return
    rows, begins = found
    mask = rows["mask"].to_numpy()
    first = np.union1d(begins, np.flatnonzero(np.diff(mask)) + 1)
    past = np.append(first[1:], len(mask))
    out = rows.select(["plate", "u", "msg_id", "mask"]).take(first)
    out = out.append_column("ended", pa.array(rows["u"].to_numpy()[past - 1])).append_column("messages", pa.array(past - first))
    yield from out.to_batches()


def _follow(values: dict, rows: dict[str, np.ndarray], key: tuple) -> dict | None:
    """Episodes that end within the stretches ``rows``; ``values`` keeps each fault's last episode, open while it has messages."""
    began, last, ended = rows["u"], rows["ended"], []
    before = np.concatenate(([0], np.cumsum(rows["messages"])))
    for fault, shown in zip(FAULTS, mask_bits(rows["mask"], len(FAULTS))):
        no, start, end, messages = (values.get(f"{fault}_{x}") or 0 for x in ("no", "started", "ended", "messages"))
        if messages and not shown[0]:
            ended.append((key[0], fault, no, start, end, messages))
            messages = 0
        edges = np.flatnonzero(np.diff(np.concatenate(([0], shown, [0]))))
        for first, past in edges.reshape(-1, 2).tolist():
            if not messages:
                no, start = no + 1, int(began[first])
            end, messages = int(last[past - 1]), messages + int(before[past] - before[first])
            if past < len(began):
                ended.append((key[0], fault, no, start, end, messages))
                messages = 0
        values.update({f"{fault}_no": no, f"{fault}_started": start, f"{fault}_ended": end, f"{fault}_messages": messages})
    return dict(zip(("plate", "fault", "episode_no", "started", "ended", "messages"), zip(*ended))) or None


def _episodes(rows: DataFrame, closed: bool) -> DataFrame:
    return rows.select("plate", "fault", "episode_no", F.timestamp_micros("started").alias("started_at"),
                       F.timestamp_micros("ended").alias("ended_at"), "messages", F.lit(closed).alias("closed"))


def start_fault_episodes(feed_stream: DataFrame, table: str, checkpoint_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each fault episode to ``table`` once it has ended; unreadable lines count for no vehicle."""
    rules = {rule.alarm_type: rule for rule in vehicle_rules()}
    rows = parse_telemetry(feed_stream).where("parse_ok").select(
        "plate", slot("received_at").alias("slot"), F.unix_micros("received_at").alias("u"), "msg_id",
        rule_mask([rules[f] for f in FAULTS]).alias("mask"))
    stretches = rows.repartition("plate", "slot").mapInArrow(
        _stretches, "plate string, u long, msg_id long, mask int, ended long, messages long")
    ended = keyed_values(stretches, ["plate"], ["u", "msg_id", "ended"], _VALUES, _follow, _EPISODE_MICROS)
    return start_table_sink(_episodes(ended, True), table, checkpoint_dir, trigger)


def fault_episodes(spark: SparkSession, table: str, checkpoint_dir: str) -> DataFrame:
    """All episodes so far: those in ``table``, and the open ones (``closed`` false) from the saved state."""
    state = read_keyed_values(spark, checkpoint_dir)
    last = F.inline(F.array(*(F.struct(
        F.lit(fault).alias("fault"), *(F.col(f"{fault}_{old}").alias(new) for old, new in (
            ("no", "episode_no"), ("started", "started"), ("ended", "ended"), ("messages", "messages"))))
        for fault in FAULTS)))
    still_open = state.select("plate", last).where("messages > 0")
    return read_table(spark, table, EPISODE).union(_episodes(still_open, False))
