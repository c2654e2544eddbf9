"""City temperature jobs: parse sensor lines, then time and count windows per city.

Lines are ``city,temperature,timestamp`` with ``timestamp`` in epoch
milliseconds. Windows use the readings' own time, however late a line arrived.
``max`` of a float treats NaN as above every number, as Spark's ``max`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.formatting import float_text, has_time, utc_clock_millis
from keyflow.functions.numbers import strict_float, strict_long
from keyflow.operators.ingest import Field, Parsed, parse_delimited, split_parsed, write_rejects
from keyflow.operators.running import block_of, count_groups, keyed_running
from keyflow.session import materialize, output_dir
from keyflow.sinks.text import write_lines
from keyflow.sources.tables import read_feed

READING_FIELDS = [
    Field("city", 1),
    Field("temperature", 2, strict_float),
    Field("timestamp", 3, strict_long),
]
ARRIVAL_BLOCK = 1 << 20
MINUTE_MS = 60_000
#: Last reading time, in epoch milliseconds, that the lateness audit takes: the end of the year 9999.
LAST_AUDITED_MS = 253_402_300_799_999


def parse_readings(feed: DataFrame) -> Parsed:
    """Readings ``line_id, received_at, city, temperature, timestamp`` and rejected lines."""
    parsed = parse_delimited(feed, "line", ",", READING_FIELDS, min_fields=3, keep=["line_id", "received_at"])
    return split_parsed(parsed, ["line_id"], ["line_id", "received_at", "city", "temperature", "timestamp"])


def readings(spark: SparkSession, feed_dir: str) -> DataFrame:
    return parse_readings(read_feed(spark, feed_dir, "temperature_feed")).rows


def ingest_readings(spark: SparkSession, feed_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed readings; unparseable lines go with their line_id to ``rejects_dir``."""
    parsed = parse_readings(read_feed(spark, feed_dir, "temperature_feed"))
    write_rejects(parsed.rejects, output_dir(spark, "readings-rejects", rejects_dir))
    return parsed.rows


def window_max(reads: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Highest temperature per city and window, with the window's smallest reading timestamp."""
    reads = reads.where(has_time("timestamp"))
    ts = F.timestamp_millis(F.col("timestamp"))
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    grouped = reads.groupBy("city", win.alias("w"))
    return grouped.agg(F.max("temperature").alias("temperature"), F.min("timestamp").alias("timestamp")).select(
        "city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "temperature", "timestamp")


def city_tumbling_max(spark: SparkSession, feed_dir: str, size: str = "60 seconds",
                      out_dir: str | None = None) -> DataFrame:
    """Per-city tumbling maxima, also written as text lines to ``out_dir``."""
    out_dir = output_dir(spark, "city-tumbling-max", out_dir)
    result = materialize(window_max(readings(spark, feed_dir), size), f"{out_dir}/table")
    write_lines(result, f"{out_dir}/lines")
    return result


def city_sliding_max(spark: SparkSession, feed_dir: str, size: str = "60 seconds",
                     slide: str = "30 seconds") -> DataFrame:
    return window_max(readings(spark, feed_dir), size, slide)


def city_max_temperature(spark: SparkSession, feed_dir: str) -> DataFrame:
    return readings(spark, feed_dir).groupBy("city").agg(F.max("temperature").alias("temperature"))


def reading_text(city, temperature, timestamp):
    return F.concat(F.lit("CityTemperature(city="), city, F.lit(", temperature="), float_text(temperature),
                    F.lit(", timestamp="), timestamp.cast("string"), F.lit(")"))


def window_report(reads: DataFrame, size: str = "60 seconds") -> DataFrame:
    """One report line per city and tumbling window: bounds, last millisecond, count, every reading."""
    reads = reads.where(has_time("timestamp"))
    grouped = reads.groupBy("city", F.window(F.timestamp_millis(F.col("timestamp")), size).alias("w"))
    agg = grouped.agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct(
            "timestamp", "line_id",
            reading_text(F.col("city"), F.col("temperature"), F.col("timestamp")).alias("text")))).alias("items"),
    )
    start_ms = F.unix_millis(F.col("w.start"))
    end_ms = F.unix_millis(F.col("w.end"))
    report = F.concat(
        F.lit("key:"), F.col("city"), F.lit(",["), utc_clock_millis(start_ms), F.lit("-"), utc_clock_millis(end_ms),
        F.lit(")maxTimestamp:"), utc_clock_millis(end_ms - 1), F.lit(",count:"), F.col("n").cast("string"),
        F.lit(",["), F.array_join(F.transform("items", lambda it: it["text"]), ", "), F.lit("]"))
    return agg.select("city", F.col("w.start").alias("window_start"), report.alias("report"))


def city_window_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    return window_report(readings(spark, feed_dir))


def temperature_profile(reads: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Number of readings and the temperatures at 5, 50 and 95 per cent, per city and UTC hour, day and week.

    Every task sums up its readings in a quantile sketch, and only sketches are merged, so no period's
    readings ever meet. A temperature's rank is off by ``1 / accuracy`` of the readings at most.
    Readings that are not a number or lie outside the years 1970 to 9999 count nowhere.
    """
    valid = reads.where(F.col("timestamp").between(0, LAST_AUDITED_MS) & ~F.isnan("temperature"))
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, F.timestamp_millis("timestamp")).alias("period_start"))
                                  for p in ("hour", "day", "week"))))
    rows = valid.select("city", "temperature", periods.alias("p"))
    found = rows.groupBy("city", "p.period", "p.period_start").agg(
        F.count("*").alias("readings"), F.percentile_approx("temperature", [0.05, 0.5, 0.95], accuracy).alias("at"))
    return found.select("city", "period", "period_start", "readings",
                        *(F.col("at")[k].alias(name) for k, name in enumerate(("low", "median", "high"))))


def climate_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How cold, typical and warm each city is per hour, day and week."""
    return temperature_profile(readings(spark, feed_dir))


def every_n_max(reads: DataFrame, n: int = 5) -> DataFrame:
    """Per city, consecutive groups of ``n`` readings in arrival order; full groups give their maximum.

    ``timestamp`` is the group's first reading's timestamp.
    """
    positioned = keyed_running(reads.withColumn("_blk", block_of(F.col("line_id"), ARRIVAL_BLOCK)),
                               ["city"], ["_blk"], ["line_id"])
    grouped = count_groups(positioned, ["city"], n).groupBy("city", "group_no")
    return grouped.agg(F.count(F.lit(1)).alias("_n"), F.max("temperature").alias("temperature"),
                       F.min_by("timestamp", "line_id").alias("timestamp")).where(F.col("_n") == n).drop("_n")


def city_max_every_five(spark: SparkSession, feed_dir: str) -> DataFrame:
    return every_n_max(readings(spark, feed_dir), 5)


def with_lateness(reads: DataFrame, delay_ms: int = 1000) -> DataFrame:
    """Readings with ``lag``, the milliseconds they lie behind the clock, and ``lost``.

    The clock is the latest timestamp that arrived before, in any city. A reading is lost
    if its minute had closed ``delay_ms`` before the clock. Arrivals are ordered within
    ten seconds at a time; only the latest timestamp of each such slot meets in one task.
    """
    slotted = reads.withColumn("slot", F.floor(F.unix_micros("received_at") / 10_000_000))
    before = (Window.unboundedPreceding, -1)
    in_slot = Window.partitionBy("slot").orderBy("received_at", "line_id").rowsBetween(*before)
    slots = slotted.groupBy("slot").agg(F.max("timestamp").alias("latest")).select(
        "slot", F.max("latest").over(Window.orderBy("slot").rowsBetween(*before)).alias("earlier"))
    timed = (slotted.withColumn("clock", F.max("timestamp").over(in_slot)).join(slots, "slot")
             .withColumn("clock", F.greatest("clock", "earlier")))
    closes = F.col("timestamp") - F.pmod("timestamp", F.lit(MINUTE_MS)) + MINUTE_MS
    return timed.select(
        *reads.columns, F.greatest(F.coalesce(F.col("clock") - F.col("timestamp"), F.lit(0)), F.lit(0)).alias("lag"),
        F.coalesce(closes <= F.col("clock") - delay_ms, F.lit(False)).alias("lost"))


def lag_bound(timed: DataFrame, percent: int = 99) -> DataFrame:
    """Per city, the smallest ``lag`` that at least ``percent`` of its readings don't exceed.

    The minute that holds it is found from counts per minute, then the lag within that minute.
    """
    lags = timed.groupBy("city", "lag").agg(F.count("*").alias("n")).withColumn("minute", F.floor(F.col("lag") / MINUTE_MS))
    minutes = lags.groupBy("city", "minute").agg(F.sum("n").alias("n"))
    by_city = Window.partitionBy("city")
    minutes = (minutes.withColumn("upto", F.sum("n").over(by_city.orderBy("minute")))
               .withColumn("needed", F.sum("n").over(by_city) * percent)
               .where((F.col("upto") * 100 >= F.col("needed")) & ((F.col("upto") - F.col("n")) * 100 < F.col("needed")))
               .select("city", "minute", (F.col("upto") - F.col("n")).alias("below"), "needed"))
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("city", "minute").orderBy("lag"))
    return (lags.join(minutes, ["city", "minute"]).withColumn("upto", upto)
            .where(F.col("upto") * 100 >= F.col("needed")).groupBy("city").agg(F.min("lag").alias(f"lag_{percent}")))


def lateness_by_city(timed: DataFrame) -> DataFrame:
    """Per city: readings, late and lost ones, the 99% lag, and the minutes whose maximum the lost ones change."""
    minute = F.floor(F.col("timestamp") / MINUTE_MS)
    minutes = timed.groupBy("city", minute.alias("minute")).agg(
        F.count("*").alias("n"), F.count_if(F.col("lag") > 0).alias("late"), F.count_if("lost").alias("lost"),
        F.max("temperature").alias("top"), F.max(F.when(~F.col("lost"), F.col("temperature"))).alias("live_top"))
    cities = minutes.groupBy("city").agg(
        F.sum("n").alias("readings"), F.sum("late").alias("late"), F.sum("lost").alias("lost"),
        F.count_if(~F.col("top").eqNullSafe(F.col("live_top"))).alias("wrong_windows"))
    return cities.join(lag_bound(timed), "city").select("city", "readings", "late", "lost", "lag_99", "wrong_windows")


def late_reading_audit(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """How late each city's readings arrive, and what live one-minute maxima with a second's allowance lose.

    Lost readings go to ``out_dir``/late, readings whose time is out of range to ``out_dir``/rejects.
    """
    out_dir = output_dir(spark, "late-readings", out_dir)
    reads = readings(spark, feed_dir)
    in_range = F.col("timestamp").between(0, LAST_AUDITED_MS)
    write_rejects(reads.where(~in_range), f"{out_dir}/rejects")
    timed = materialize(with_lateness(reads.where(in_range)), f"{out_dir}/timed")
    timed.where("lost").write.parquet(f"{out_dir}/late")
    return lateness_by_city(timed)


# DuckDB SQL computing the same results from the raw ``temperature_feed`` table, used to check the jobs above.
READINGS_SQL = r"""
WITH cut AS (
  SELECT line_id, received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM temperature_feed
), typed AS (
  SELECT line_id, received_at, f[1] AS city,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_text,
         f[3] AS ts_text, len(f) AS n
  FROM cut
)
SELECT line_id, received_at, city,
       TRY_CAST(t_text AS FLOAT) AS temperature, TRY_CAST(ts_text AS BIGINT) AS timestamp
FROM typed
WHERE n >= 3
  AND regexp_full_match(t_text, '[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
  AND regexp_full_match(ts_text, '[+-]?[0-9]+')
  AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
"""

CITY_TUMBLING_MAX_SQL = f"""
WITH readings AS ({READINGS_SQL}),
w AS (SELECT *, timestamp - (((timestamp % 60000) + 60000) % 60000) AS ws FROM readings)
SELECT city, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       max(temperature) AS temperature, min(timestamp) AS timestamp
FROM w GROUP BY city, ws
"""

CITY_SLIDING_MAX_SQL = f"""
WITH readings AS ({READINGS_SQL}),
w AS (SELECT r.*, timestamp - (((timestamp % 30000) + 30000) % 30000) - o.off AS ws
      FROM readings r CROSS JOIN (SELECT unnest([0, 30000]) AS off) o)
SELECT city, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       max(temperature) AS temperature, min(timestamp) AS timestamp
FROM w GROUP BY city, ws
"""

CITY_MAX_TEMPERATURE_SQL = f"""
WITH readings AS ({READINGS_SQL})
SELECT city, max(temperature) AS temperature FROM readings GROUP BY city
"""

CITY_MAX_EVERY_FIVE_SQL = f"""
WITH readings AS ({READINGS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY line_id) AS rn FROM readings)
SELECT city, CAST((rn - 1) // 5 + 1 AS BIGINT) AS group_no, max(temperature) AS temperature,
       arg_min(timestamp, line_id) AS timestamp
FROM n GROUP BY city, (rn - 1) // 5 HAVING count(*) = 5
"""

LATE_READINGS_SQL = f"""
WITH readings AS (SELECT * FROM ({READINGS_SQL}) WHERE timestamp BETWEEN 0 AND {LAST_AUDITED_MS}),
c AS (SELECT *, timestamp // 60000 AS minute,
             max(timestamp) OVER (ORDER BY received_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
      FROM readings),
t AS (SELECT *, greatest(coalesce(clock - timestamp, 0), 0) AS lag,
             coalesce((minute + 1) * 60000 <= clock - 1000, false) AS lost FROM c),
w AS (SELECT city, max(temperature) IS DISTINCT FROM max(temperature) FILTER (NOT lost) AS wrong FROM t GROUP BY city, minute),
r AS (SELECT city, lag, row_number() OVER (PARTITION BY city ORDER BY lag) AS k, count(*) OVER (PARTITION BY city) AS n FROM t)
SELECT city, count(*) AS readings, count(*) FILTER (lag > 0) AS late, count(*) FILTER (lost) AS lost,
       (SELECT min(r.lag) FROM r WHERE r.city = t.city AND 100 * k >= 99 * n) AS lag_99,
       (SELECT count(*) FROM w WHERE w.city = t.city AND wrong) AS wrong_windows
FROM t GROUP BY city
"""
