"""Pass each vehicle message on once, although gateways repeat and redeliver messages.

Message ids are remembered for a limited time only. They are dealt to a fixed number of groups, and the state of a
group holds the ids that it passed on within that time, so state grows with the rate of messages, not with the feed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.streaming.keyed_state import keyed_fold
from keyflow.streaming.sinks import start_table_sink

MEMORY_S = 600
_PASSED = "known boolean, id long, u long, gateway string, sent string, line string, msg_id string, received string"


def without_repeats(feed_stream: DataFrame, memory_s: int = MEMORY_S, groups: int = 256) -> DataFrame:
    """Rows of the feed, except those with a ``msg_id`` passed on at most ``memory_s`` seconds earlier.

    Dropped rows don't prolong that time. Rows must arrive in order of ``received_at``; those without an
    id or a time are all passed on.
    """
    known = F.col("msg_id").isNotNull() & F.col("received_at").isNotNull()
    # Numbers that may be missing travel as text: pandas would round them.
    rows = feed_stream.select(
        F.pmod(F.xxhash64("msg_id"), F.lit(groups)).alias("group"), known.alias("known"), F.coalesce("msg_id", F.lit(0)).alias("id"),
        F.coalesce(F.unix_micros("received_at"), F.lit(0)).alias("u"), "gateway", F.unix_micros("sent_at").cast("string").alias("sent"), "line",
        F.col("msg_id").cast("string").alias("msg_id"), F.unix_micros("received_at").cast("string").alias("received"))
    memory = memory_s * 1_000_000

    def step(state, batch: pd.DataFrame, key: tuple):
        passed = {} if state is None else dict(zip(state[0], state[1]))
        new = []
        for is_known, msg, at in zip(batch["known"].tolist(), batch["id"].tolist(), batch["u"].tolist()):
            new.append(not is_known or msg not in passed or at - passed[msg] > memory)
            if is_known and new[-1]:
                passed[msg] = at
        newest = int(batch["u"].max())
        recent = {msg: at for msg, at in passed.items() if newest - at <= memory}
        return (list(recent), list(recent.values())), batch[new].drop(columns="group")

    out = keyed_fold(rows, ["group"], ["u", "id"], "ids array<long>, passed array<long>", step, _PASSED)
    return out.select(F.col("msg_id").cast("long").alias("msg_id"), "gateway", F.timestamp_micros(F.col("received").cast("long")).alias("received_at"),
                      F.timestamp_micros(F.col("sent").cast("long")).alias("sent_at"), "line")


def start_without_repeats(feed_stream: DataFrame, table: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every message to ``table`` once; a restart goes on with the ids remembered."""
    return start_table_sink(without_repeats(feed_stream), table, checkpoint_dir, trigger)
