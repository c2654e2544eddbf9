"""Jobs that run user functions through the hooks of :mod:`keyflow.operators.udfs`.

Each job pairs a hook with a small user function over a feed table, as a
working example of what the hook passes and expects.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.formatting import has_time
from keyflow.operators import udfs
from keyflow.plans import numbers, pairs, temperature, vehicle, words
from keyflow.session import output_dir
from keyflow.sources.folders import arrow_files
from keyflow.sources.tables import read_feed
from keyflow.streaming.keyed_state import keyed_values
from keyflow.streaming.sinks import start_table_sink

TOP_SPEED = "plate string, msg_id bigint, top_speed int, messages bigint"


def udf_scalar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """User value function (value times ten) and keep-or-drop function (non-negative values)."""
    scaled = udfs.scalar(lambda v: v * 10, "bigint")
    rows = pairs.pairs(spark, feed_dir).select("line_id", "key", "value")
    kept = udfs.keep_where(rows, lambda v: v >= 0, "value")
    return kept.withColumn("scaled", scaled("value"))


def udtf_flat_map(spark: SparkSession, feed_dir: str) -> DataFrame:
    """User function from each line to its (word, 1) pairs, zero or more per line."""
    lines = words.text_scan(spark, feed_dir)

    def split_words(row: dict):
        for pos, tok in enumerate(row["line"].split(), start=1):
            yield row["file_name"], row["line_no"], pos, tok, 1

    return udfs.flat_map(lines, split_words, "file_name string, line_no int, position int, word string, n int")


def udf_lifecycle(spark: SparkSession, feed_dir: str, threshold: int = 5) -> DataFrame:
    """Per-task setup and teardown with a job parameter and the task index."""
    rows = numbers.parse_numbers(read_feed(spark, feed_dir, "number_feeds")).rows

    def open_fn(params: dict, task: int):
        return {"threshold": params["threshold"], "task": task}

    def fn(res: dict, pdf: pd.DataFrame) -> pd.DataFrame:
        keep = pdf[pdf["value"] > res["threshold"]]
        return keep.assign(task=np.int32(res["task"]))[["row_id", "feed", "value", "task"]]

    return udfs.map_with_lifecycle(rows, open_fn, fn, lambda res: None, {"threshold": threshold},
                                   "row_id bigint, feed string, value int, task int")


def udf_process(spark: SparkSession, feed_dir: str) -> DataFrame:
    """User function per row writing to two named outputs, ``main`` and ``side``."""
    rows = numbers.parse_numbers(read_feed(spark, feed_dir, "number_feeds")).rows

    def route(pdf: pd.DataFrame) -> pd.DataFrame:
        odd = np.fmod(pdf["value"].to_numpy(), 2) == 1
        return pd.DataFrame({"row_id": pdf["row_id"], "output": np.where(odd, "side", "main"),
                             "value": pdf["value"]})

    return udfs.process(rows, route, "row_id bigint, output string, value int")


def start_top_speeds(feed_stream: DataFrame, table: str, checkpoint_dir: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Per plate in arrival order, named values ``messages`` and ``top_speed``: write each new top speed to ``table``."""
    rows = vehicle.parse_telemetry(feed_stream).where("parse_ok").select("plate", "received_at", "msg_id", "speed")

    def follow(values: dict, found: dict[str, np.ndarray], key: tuple) -> dict:
        speed = found["speed"]
        before = np.maximum.accumulate(np.concatenate(([values.get("top_speed", -(2 ** 31) - 1)], speed)))
        new, seen = np.flatnonzero(speed > before[:-1]), values.get("messages", 0)
        values.update(messages=seen + len(speed), top_speed=int(before[-1]))
        return {"plate": [key[0]] * len(new), "msg_id": found["msg_id"][new], "top_speed": speed[new], "messages": seen + new + 1}

    out = keyed_values(rows, ["plate"], ["received_at", "msg_id"], "messages bigint, top_speed bigint", follow, TOP_SPEED)
    return start_table_sink(out, table, checkpoint_dir, trigger)


def udf_window(spark: SparkSession, feed_dir: str) -> DataFrame:
    """User function over each city's one-minute window: median temperature and reading count."""
    reads = temperature.readings(spark, feed_dir).where(has_time("timestamp")).select("city", "temperature", "timestamp")

    def summarize(key, start, end, rows: dict):
        temps = rows["temperature"]
        yield key[0], start, end, float(np.median(temps)), len(temps)

    window = F.window(F.timestamp_millis("timestamp"), "60 seconds")
    return udfs.window_apply(reads, ["city"], window, summarize,
                             "city string, window_start timestamp, window_end timestamp, "
                             "median_temperature double, readings bigint")


def udf_sink(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """User sink code writing each batch of alarms to its own file under ``out_dir``; returns receipts."""
    target = output_dir(spark, "user-sink", out_dir)
    alarms = vehicle.fire_alarms(vehicle.parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed")))

    def write_batch(pdf: pd.DataFrame) -> None:
        files, folder = arrow_files(target)
        files.create_dir(folder)
        with files.open_output_stream(f"{folder}/{uuid.uuid4().hex}.jsonl") as out:
            out.write(pdf.to_json(orient="records", lines=True).encode())

    return udfs.deliver(alarms, write_batch)
