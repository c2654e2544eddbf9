"""Streaming forms of the window, count-window, word-count and CSV jobs.

Time and session windows use a watermark on the event clock and append mode:
each window is emitted once, after the stream has passed its end by ``delay``,
and never changed. Count windows and running counts keep per-key state in
the fold functions of :mod:`keyflow.streaming.keyed_state`. Every job writes through an
exactly-once table sink with its own checkpoint, so a restart resumes where it
stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.formatting import has_time
from keyflow.plans import access, persons, temperature, words
from keyflow.sinks.tables import append_once
from keyflow.streaming.clock import stamp
from keyflow.streaming.keyed_state import GROUPS, keyed_fold, many_keys_fold
from keyflow.streaming.sinks import start_table_sink

#: What names the occurrences of one word that are numbered together, and the lines of a file that make a part.
PART, PART_LINES = ["word", "m", "file_name", "part"], 10_000


def readings_window_max(feed_stream: DataFrame, size: str, slide: str | None, delay: str) -> DataFrame:
    """Per-city window maxima over a stream of raw temperature lines, emitted when windows close."""
    reads = temperature.parse_readings(feed_stream).rows.where(has_time("timestamp"))
    timed = stamp(reads, F.timestamp_millis("timestamp"), delay)
    win = F.window("ts", size, slide) if slide else F.window("ts", size)
    grouped = timed.groupBy("city", win.alias("w"))
    return grouped.agg(F.max("temperature").alias("temperature"), F.min("timestamp").alias("timestamp")).select(
        "city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "temperature", "timestamp")


def start_city_window_max(feed_stream: DataFrame, table: str, checkpoint_dir: str, size: str = "60 seconds",
                          slide: str | None = None, delay: str = "7 days",
                          trigger: dict | None = None) -> StreamingQuery:
    return start_table_sink(readings_window_max(feed_stream, size, slide, delay), table, checkpoint_dir, trigger)


def access_sessions(feed_stream: DataFrame, gap: str = "60 seconds", delay: str = "7 days") -> DataFrame:
    """Visits per session over a stream of raw access lines, each session emitted once it has closed."""
    visits = access.parse_access_log(feed_stream).rows.where(has_time("timestamp"))
    timed = stamp(visits, F.timestamp_millis("timestamp"), delay)
    grouped = timed.groupBy("session_id", F.session_window("ts", gap).alias("s"))
    return grouped.agg(F.count(F.lit(1)).alias("visits")).select(
        "session_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "visits")


def start_access_sessions(feed_stream: DataFrame, table: str, checkpoint_dir: str, delay: str = "7 days",
                          trigger: dict | None = None) -> StreamingQuery:
    return start_table_sink(access_sessions(feed_stream, delay=delay), table, checkpoint_dir, trigger)


def every_n_max_stream(reads: DataFrame, n: int = 5) -> DataFrame:
    """Per city, on every ``n``-th reading in arrival order, the maximum of those ``n`` readings.

    State per city: readings in the open group, their maximum, the first
    reading's timestamp and the number of groups emitted so far.
    """
    def step(state, rows: dict[str, np.ndarray], key):
        count, top, first_ts, groups = state if state is not None else (0, None, None, 0)
        temps = rows["temperature"].astype(np.float64)
        starts = np.maximum(np.arange(-count, len(temps), n), 0)
        tops, firsts = np.maximum.reduceat(temps, starts), rows["timestamp"][starts]
        if count:
            tops[0], firsts[0] = np.maximum(tops[0], float(top)), first_ts
        full, count = divmod(count + len(temps), n)
        # Exact text of the float: Arrow would turn a NaN in a pandas column into null.
        found = {"city": [key[0]] * full, "group_no": groups + 1 + np.arange(full),
                 "temperature_text": [str(t) for t in tops[:full].astype(np.float32)], "timestamp": firsts[:full]}
        still_open = (str(float(tops[-1])), int(firsts[-1])) if count else (None, None)
        return (count, *still_open, groups + full), found

    folded = many_keys_fold(reads.select("city", "line_id", "temperature", "timestamp"), ["city"], ["line_id"],
                        "count int, top string, first_ts bigint, groups bigint", step,
                        "city string, group_no bigint, temperature_text string, timestamp bigint")
    return folded.select("city", "group_no", F.col("temperature_text").cast("float").alias("temperature"),
                         "timestamp")


def start_city_every_five(feed_stream: DataFrame, table: str, checkpoint_dir: str,
                          trigger: dict | None = None) -> StreamingQuery:
    reads = temperature.parse_readings(feed_stream).rows
    return start_table_sink(every_n_max_stream(reads, 5), table, checkpoint_dir, trigger)


def count_sliding_sum_stream(pair_rows: DataFrame, size: int = 10, every: int = 3) -> DataFrame:
    """On every ``every``-th value of a key, the sum of its last ``size`` values; state keeps the count
    and the last ``size`` values."""
    def step(state, rows: dict[str, np.ndarray], key):
        count, recent = (0, []) if state is None else (state[0], list(state[1] or []))
        out = []
        for v in rows["value"].tolist():
            count += 1
            recent = (recent + [v])[-size:]
            if count % every == 0:
                out.append((key[0], count, sum(recent)))
        return (count, recent), dict(zip(("key", "row_no", "value_sum"), zip(*out))) or None

    return many_keys_fold(pair_rows.select("key", "line_id", "value"), ["key"], ["line_id"],
                      "count bigint, recent array<bigint>", step, "key string, row_no bigint, value_sum bigint")


def start_pair_count_sliding_sum(feed_stream: DataFrame, table: str, checkpoint_dir: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    from keyflow.plans.pairs import parse_pairs

    return start_table_sink(count_sliding_sum_stream(parse_pairs(feed_stream).rows), table, checkpoint_dir, trigger)


def _part_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = pa.table(batch).group_by(PART).aggregate([([], "count_all")])
        yield from counts.rename_columns([*PART, "n"]).to_batches()


def running_word_count_stream(files_stream: DataFrame) -> DataFrame:
    """Every token occurrence, and for each word and part of a file the word's total before that part.

    Only one number per word and part goes through the state, so the occurrences of a very common
    word are never gathered. Words are dealt to groups, whose totals are kept together.
    :func:`count_occurrences` puts both kinds of rows of a micro-batch together.
    """
    toks = words.line_token_rows(words.file_lines(files_stream, keep=("modified_at",)), keep=("modified_at",))
    rows = toks.select(F.col("token").alias("word"), F.unix_micros("modified_at").alias("m"), "file_name",
                       F.floor(F.col("line_no") / PART_LINES).cast("long").alias("part"), "line_no", "position")
    counts = rows.select(*PART).mapInArrow(_part_counts, "word string, m long, file_name string, part long, n long")

    def step(state, found: pd.DataFrame, key):
        totals = {} if state is None else dict(zip(*state))
        parts = found.groupby(PART, sort=True, as_index=False)["n"].sum()
        by_word = parts.groupby("word", sort=False)["n"]
        earlier = parts["word"].map(lambda word: totals.get(word, 0)).astype("int64")
        totals.update((earlier + by_word.transform("sum")).set_axis(parts["word"]).items())
        return (list(totals), list(totals.values())), parts.assign(before=earlier + by_word.cumsum() - parts["n"])[[*PART, "before"]]

    before = keyed_fold(counts.withColumn("group", F.pmod(F.xxhash64("word"), F.lit(GROUPS))), ["group"], [],
                        "words array<string>, totals array<bigint>", step,
                        "word string, m long, file_name string, part long, before long")
    return rows.unionByName(before, allowMissingColumns=True)


def count_occurrences(batch: DataFrame) -> DataFrame:
    """Number the occurrences of each word and part of a file, starting from the total before it."""
    part = Window.partitionBy(*PART).orderBy(F.asc_nulls_first("line_no"), "position")
    count = F.first("before").over(part) + F.row_number().over(part) - 1
    return batch.withColumn("count", count).where("line_no IS NOT NULL").select("file_name", "line_no", "position", "word", "count")


def start_word_count(files_stream: DataFrame, table: str, checkpoint_dir: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Running word counts over files as they appear; looks for new files every 10 seconds by default."""
    return start_table_sink(running_word_count_stream(files_stream), table, checkpoint_dir, trigger, count_occurrences)


def start_person_files(files_stream: DataFrame, table: str, rejects_table: str, checkpoint_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Persons from new CSV files as they appear; rejected lines go to ``rejects_table``."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        parsed = persons.parse_person_files(batch)
        append_once(parsed.rejects, rejects_table, f"{batch_id:012d}")
        append_once(parsed.rows, table, f"{batch_id:012d}")

    writer = files_stream.writeStream.foreachBatch(_write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()
