"""Thin out vehicle messages for long-term storage: keep one only if it differs enough from the last one kept.

:class:`ThinOut` is a table function, so analysts can call it from SQL with limits of their own::

    SELECT * FROM thin_out(TABLE(messages) PARTITION BY plate ORDER BY (received_at, msg_id), 20, 5, 5)
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.sessions import HOUR_US, with_sessions

FLAGS = ["engine_warning", "airbag_warning", "hood_open"]
NUMBERS = ["speed", "engine_temperature", "fuel_level"]
KEPT = ("msg_id bigint, received_at timestamp, plate string, engine_warning boolean, airbag_warning boolean, hood_open boolean, "
        "speed int, engine_temperature int, fuel_level int, stands_for bigint")
_KEPT_MICROS = pa.schema([("msg_id", pa.int64()), ("received_at", pa.int64()), ("plate", pa.string()), *((c, pa.bool_()) for c in FLAGS),
                          *((c, pa.int32()) for c in NUMBERS), ("stands_for", pa.int64())])


class ThinOut:
    """Messages of one vehicle in order; each kept one comes with the number of messages that it stands for.

    A message is kept if any flag differs from the last kept message's, or a number by more than its limit.
    A missing value differs from any other.
    """

    def __init__(self) -> None:
        self.kept, self.count = None, 0

    def eval(self, row: Row, speed: int, engine_temperature: int, fuel_level: int) -> Iterator[tuple]:
        flags, numbers = [row[c] for c in FLAGS], [row[c] for c in NUMBERS]
        if self.kept is not None and flags == self.kept[3:6] and all(
                a == b or (a is not None and b is not None and abs(a - b) <= limit)
                for a, b, limit in zip(numbers, self.kept[6:], (speed, engine_temperature, fuel_level))):
            self.count += 1
            return
        yield from self.terminate()
        self.kept, self.count = [row["msg_id"], row["received_at"], row["plate"], *flags, *numbers], 1

    def terminate(self) -> Iterator[tuple]:
        if self.kept is not None:
            yield (*self.kept, self.count)


def _thin_parts(batches: Iterator[pa.RecordBatch], limits: Sequence[int]) -> Iterator[pa.RecordBatch]:
    """:class:`ThinOut` for each part of each plate's history, in rows sorted by plate, part and time."""
    at, thin = None, ThinOut()
    for batch in chain(batches, [None]):
        kept = []
        for row in batch.to_pylist() if batch else []:
            if at != (at := (row["plate"], row["part"])):
                kept.extend(thin.terminate())
                thin = ThinOut()
            kept.extend(thin.eval(row, *limits))
        kept.extend(thin.terminate() if batch is None else [])
        if kept:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), _KEPT_MICROS.types)], schema=_KEPT_MICROS)


def register_thin_out(spark: SparkSession) -> None:
    """Make the SQL table function ``thin_out`` known to a session."""
    spark.udtf.register("thin_out", F.udtf(ThinOut, returnType=KEPT))


def thin_out(messages: DataFrame, speed: int = 20, engine_temperature: int = 5, fuel_level: int = 5) -> DataFrame:
    """The messages kept per plate, in order of ``received_at``, then ``msg_id``.

    Some messages are kept whatever came earlier: those with other flags than the message just before them, which
    has the flags of the last kept one, and those further from it than twice a limit. A plate's history can
    be cut there, so a busy plate is shared among tasks.
    """
    limits = {"speed": speed, "engine_temperature": engine_temperature, "fuel_level": fuel_level}

    def surely_kept(before: Column, now: Column) -> Column:
        leaps = [F.abs(before[c].cast("long") - now[c]) > 2 * limit for c, limit in limits.items()]
        return reduce(or_, [~before[c].eqNullSafe(now[c]) for c in FLAGS] + [F.coalesce(x, F.lit(False)) for x in leaps])

    rows = messages.select("msg_id", "received_at", "plate", *FLAGS, *NUMBERS, F.unix_micros("received_at").alias("u"))
    cut = with_sessions(rows, "plate", "u", "msg_id", surely_kept, HOUR_US, carry=FLAGS + NUMBERS)
    parts = cut.select("msg_id", F.col("u").alias("received_at"), "plate", *FLAGS, *NUMBERS, F.floor(F.col("session_start") / HOUR_US).alias("part"))
    kept = (parts.repartition("plate", "part").sortWithinPartitions("plate", "part", "received_at", "msg_id")
            .mapInArrow(lambda batches: _thin_parts(batches, list(limits.values())), KEPT.replace("timestamp", "bigint")))
    return kept.withColumn("received_at", F.timestamp_micros("received_at"))
