"""Watch several raw feeds together: lines, bad lines and silence of each one, every five minutes.

The feeds are read as streams of different speed. Each has a watermark of its own, and the slowest one decides when
a window is complete, so no row of a slow feed is lost.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.numbers import unicode_int
from keyflow.operators.ingest import parse_delimited
from keyflow.plans import access, pairs, temperature, vehicle
from keyflow.streaming.keyed_state import keyed_fold
from keyflow.streaming.sinks import start_table_sink

INTAKE = "window_start timestamp, window_end timestamp, source string, lines bigint, rejected bigint, last_line_at timestamp"
_COUNTS = "source string, opens long, closes long, lines long, rejected long, last string"


def _unfit(feed: DataFrame, separator: str, fields: list, fewest: int) -> DataFrame:
    return parse_delimited(feed, "line", separator, fields, fewest, ["received_at"]).select("received_at", (~F.col("_ok")).alias("bad"))


#: For each feed, its rows' ``received_at`` and whether the feed's own job sets the row aside (``bad``).
CHECKS = {
    "telemetry_feed": lambda feed: vehicle.parse_telemetry(feed).select("received_at", (~F.col("parse_ok")).alias("bad")),
    "temperature_feed": lambda feed: _unfit(feed, ",", temperature.READING_FIELDS, 3),
    "access_feed": lambda feed: _unfit(feed, ",", access.VISIT_FIELDS, 3),
    "pair_feed": lambda feed: _unfit(feed, pairs.WHITESPACE_RUN, pairs.PAIR_FIELDS, 2),
    "number_feeds": lambda feed: feed.select("received_at", unicode_int(F.col("value_text")).isNull().alias("bad")),
}


def _remember_last(state, windows: pd.DataFrame, key: tuple):
    """Fill in the last line seen in earlier windows where a feed was silent."""
    seen = pd.concat([pd.Series([state[0] if state else None], dtype=object), windows["last"]]).ffill()
    windows["last"] = seen.iloc[1:].to_numpy()
    return (seen.iloc[-1],), windows


def intake(feeds: dict[str, DataFrame], delay: str = "1 minute") -> DataFrame:
    """Per complete window in which any of ``feeds`` has a row, one row for each feed, silent ones too.

    ``delay`` is how far out of order the rows of one feed may arrive.
    """
    watched = [CHECKS[name](feed).withWatermark("received_at", delay).withColumn("source", F.lit(name)) for name, feed in feeds.items()]

    def counts(name: str) -> Column:
        own = F.col("source") == name
        return F.struct(F.lit(name).alias("source"), F.count_if(own).alias("lines"), F.count_if(own & F.col("bad")).alias("rejected"),
                        F.max(F.when(own, F.unix_micros("received_at"))).cast("string").alias("last"))

    windows = reduce(DataFrame.unionAll, watched).groupBy(F.window("received_at", "5 minutes").alias("w")).agg(
        F.array(*map(counts, feeds)).alias("feeds"))
    rows = windows.select(F.unix_micros("w.start").alias("opens"), F.unix_micros("w.end").alias("closes"), F.explode("feeds").alias("f"))
    rows = rows.select("f.source", "opens", "closes", "f.lines", "f.rejected", "f.last")
    known = keyed_fold(rows, ["source"], ["opens"], "last string", _remember_last, _COUNTS)
    return known.select(F.timestamp_micros("opens").alias("window_start"), F.timestamp_micros("closes").alias("window_end"), "source",
                        "lines", "rejected", F.timestamp_micros(F.col("last").cast("long")).alias("last_line_at"))


def start_intake_monitor(feeds: dict[str, DataFrame], table: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the counts of each window to ``table`` once no feed can change it; a restart goes on where it stopped.

    ``feeds`` maps names of :data:`CHECKS` to raw streams. Leave the session setting
    ``spark.sql.streaming.multipleWatermarkPolicy`` at its default, ``min``, so that slow feeds are waited for.
    """
    return start_table_sink(intake(feeds), table, checkpoint_dir, trigger)
