"""Vehicle telemetry jobs: parsing, the six alarm rules, and fleet reports.

The flagship job reads the telemetry feed, parses each JSON line (unreadable
lines become placeholder rows and are logged), applies six per-vehicle alarm
rules with cooldowns in one keyed pass, and appends the fired alarms to the
alarms table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions.formatting import epoch_millis
from keyflow.functions.telemetry_json import parse_telemetry_lines, unusual_lines
from keyflow.session import output_dir
from keyflow.operators.alarms import Rule, detect
from keyflow.operators.sequences import Step, match_sequences
from keyflow.operators.sessions import HOUR_US, gap_sessions, with_sessions
from keyflow.operators.thinning import thin_out
from keyflow.sinks.delivery import deliver_whole, read_delivery
from keyflow.sinks.tables import append_once, read_table
from keyflow.sources.tables import read_feed

MINUTE_MS = 60_000

# Alarm types and the text of their messages.
ALARM_TEXT = {
    "HOOD_OPENED": "Hood opened detected!",
    "AIRBAG_WARNING": "Airbag warning detected!",
    "SPEED_EXCEEDED": "Speed exceeds 130!",
    "ENGINE_TEMPERATURE_HIGH": "Engine temperature exceeds 80 degrees!",
    "FUEL_LEVEL_LOW": "Fuel level below 5!",
    "ENGINE_WARNING": "Engine warning detected!",
}


def vehicle_rules(speed_limit: int = 130, temperature_limit: int = 80, fuel_low: int = 5,
                  warning_streak: int = 3) -> list[Rule]:
    """The six telemetry alarm rules; value thresholds are strict, cooldowns inclusive."""
    c = F.col
    return [
        Rule("HOOD_OPENED", c("hood_open"), 1 * MINUTE_MS),
        Rule("AIRBAG_WARNING", c("airbag_warning"), 1 * MINUTE_MS),
        Rule("SPEED_EXCEEDED", c("speed") > speed_limit, 1 * MINUTE_MS),
        Rule("ENGINE_TEMPERATURE_HIGH", c("engine_temperature") > temperature_limit, 3 * MINUTE_MS),
        Rule("FUEL_LEVEL_LOW", (c("fuel_level") > 0) & (c("fuel_level") < fuel_low), 5 * MINUTE_MS),
        Rule("ENGINE_WARNING", c("engine_warning"), 1 * MINUTE_MS, every_nth=warning_streak),
    ]


def rule(alarm_type: str) -> Rule:
    return next(r for r in vehicle_rules() if r.alarm_type == alarm_type)


def parse_telemetry(feed: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed telemetry rows, one per feed row; unreadable lines become placeholder rows."""
    parsed = parse_telemetry_lines(feed, "line", ["msg_id", "received_at"] + (["line"] if keep_line else []))
    cols = [c for c in parsed.columns if c != "line"] + (["line"] if keep_line else [])
    return parsed.select(*cols)


def log_unreadable(parsed_with_line: DataFrame, log_dir: str) -> None:
    """Write every unreadable line with its msg_id to ``log_dir`` (JSON lines)."""
    (parsed_with_line.where(~F.col("parse_ok")).select("msg_id", "line")
     .write.mode("append").json(log_dir))


def telemetry_parse(spark: SparkSession, feed_dir: str, log_dir: str | None = None,
                    table: str = "telemetry_feed") -> DataFrame:
    """Typed telemetry with ``parse_ok``; unreadable lines are logged with their msg_id to ``log_dir``.

    Without ``log_dir`` the log goes to a fresh folder under the checkpoint root.
    """
    feed = read_feed(spark, feed_dir, table)
    log_unreadable(parse_telemetry(unusual_lines(feed, "line"), keep_line=True), output_dir(spark, "telemetry-unreadable", log_dir))
    return parse_telemetry(feed)


def fire_alarms(telemetry: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Fired alarms ``(plate, alarm_type, timestamp)`` over parsed telemetry.

    Placeholder rows stay in as rows of plate ``unknown``: they meet no rule's
    condition, so they never alarm, and they end that plate's warning runs only.
    """
    return detect(telemetry, rules or vehicle_rules(), key="plate", clock="received_at", tiebreak="msg_id")


def alarm_rows(alarms: DataFrame) -> DataFrame:
    """Alarms as rows of the alarms table: plate, alarm_type, created_at."""
    return alarms.select("plate", "alarm_type", F.timestamp_millis(F.col("timestamp")).alias("created_at"))


def vehicle_alarms(spark: SparkSession, feed_dir: str, alarms_table: str | None = None, commit_id: str | None = None,
                   log_dir: str | None = None, table: str = "telemetry_feed") -> DataFrame:
    """Flagship job: parse, fire all six rules, append to ``alarms_table`` once per ``commit_id``.

    Returns the alarms of this commit, read back from the table, with
    ``plate, alarm_type, timestamp, created_at``. Without ``alarms_table`` a new
    table is made under the checkpoint root; a given table needs a ``commit_id``, which names
    this run's feed, so that only a repeated run is skipped.
    """
    if alarms_table and not commit_id:
        raise ValueError("appending to a given alarms table needs a commit_id")
    commit_id = commit_id or "run"
    alarms_table = output_dir(spark, "alarms", alarms_table)
    telemetry = telemetry_parse(spark, feed_dir, log_dir, table)
    alarms = fire_alarms(telemetry)
    append_once(alarm_rows(alarms), alarms_table, commit_id)
    written = read_table(spark, alarms_table, schemas.ALARM_ROW, commit_id)
    return written.select("plate", "alarm_type", epoch_millis(F.col("created_at")).alias("timestamp"), "created_at")


def alarm_cooldown_split(spark: SparkSession, feed_dir: str) -> DataFrame:
    """``vehicle_alarms`` over the feed in which one plate sends a third of all messages."""
    return vehicle_alarms(spark, feed_dir, table="busy_plate_feed")


def single_rule_alarms(spark: SparkSession, feed_dir: str, alarm_type: str) -> DataFrame:
    """Alarms of one rule alone: plate, alarm_type, timestamp."""
    telemetry = parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed"))
    return fire_alarms(telemetry, [rule(alarm_type)])


def alarm_message(plate: Column, alarm_type: Column) -> Column:
    """``ALARM! Plate: <plate> - <text>`` for an alarm type."""
    texts = F.create_map(*[F.lit(x) for kv in ALARM_TEXT.items() for x in kv])
    return F.concat(F.lit("ALARM! Plate: "), plate, F.lit(" - "), texts[alarm_type])


def alarm_messages(spark: SparkSession, feed_dir: str) -> DataFrame:
    telemetry = parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed"))
    alarms = fire_alarms(telemetry)
    return alarms.withColumn("message", alarm_message(F.col("plate"), F.col("alarm_type")))


def append_alarms(alarms: DataFrame, alarms_table: str, commit_id: str) -> DataFrame:
    """Append alarms to an existing alarms table once; returns the whole table afterwards."""
    append_once(alarm_rows(alarms), alarms_table, commit_id)
    return read_table(alarms.sparkSession, alarms_table, schemas.ALARM_ROW)


def hourly_alarm_counts(alarms: DataFrame) -> DataFrame:
    """Alarms per type and whole UTC hour, for fleet dashboards."""
    hours = alarms.groupBy("alarm_type", F.window(F.timestamp_millis(F.col("timestamp")), "1 hour").alias("w"))
    return hours.agg(F.count(F.lit(1)).alias("alarms")).select(
        "alarm_type", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "alarms")


def alarm_hourly_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    telemetry = parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed"))
    return hourly_alarm_counts(fire_alarms(telemetry))


def telemetry_parse_quality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Lines, parsed lines and placeholder rows per gateway and UTC hour."""
    feed = read_feed(spark, feed_dir, "telemetry_feed")
    parsed = parse_telemetry_lines(feed, "line", ["gateway", "received_at"])
    grouped = parsed.groupBy("gateway", F.window("received_at", "1 hour").alias("w"))
    ok = F.col("parse_ok").cast("long")
    return grouped.agg(F.count(F.lit(1)).alias("lines"), F.sum(ok).alias("parsed"),
                       F.sum(1 - ok).alias("failed")).select(
        "gateway", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "lines", "parsed", "failed")


def vehicle_speed_sliding_max(spark: SparkSession, feed_dir: str, size: str = "60 seconds",
                              slide: str = "30 seconds") -> DataFrame:
    """Highest speed per plate in sliding windows of the arrival clock; placeholders left out."""
    telemetry = parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed")).where("parse_ok")
    grouped = telemetry.groupBy("plate", F.window("received_at", size, slide).alias("w"))
    return grouped.agg(F.max("speed").alias("max_speed")).select(
        "plate", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "max_speed")


def vehicle_trip_sessions(spark: SparkSession, feed_dir: str, gap_ms: int = MINUTE_MS) -> DataFrame:
    """Trips per plate: a trip ends after ``gap_ms`` without messages; placeholders left out."""
    telemetry = parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed")).where("parse_ok")
    trips = gap_sessions(telemetry.select("plate", "received_at"), ["plate"], "received_at", gap_ms,
                         count_as="messages")
    return trips.select("plate", F.col("session_start").alias("trip_start"),
                        F.col("session_end").alias("trip_end"), "messages")


def trips(telemetry: DataFrame, gap_ms: int = MINUTE_MS) -> DataFrame:
    """One row per trip: bounds and messages as in :func:`vehicle_trip_sessions`, metres driven, top speed and alarms.

    Until the next message of a trip, a vehicle drives at the speed last reported.
    """
    rows = telemetry.where("parse_ok").select("plate", F.unix_micros("received_at").alias("u"), "msg_id", "speed")
    rows = with_sessions(rows, "plate", "u", "msg_id", gap_ms * 1000, HOUR_US, carry=["speed"])
    ms, before = F.floor(F.col("u") / 1000), F.floor(F.col("previous.u") / 1000)
    driven = F.coalesce(F.greatest(F.col("previous.speed"), F.lit(0)) * (ms - before), F.lit(0))
    # Alarms carry whole milliseconds, so each is counted at the first message of its millisecond.
    fired = fire_alarms(telemetry).groupBy("plate", F.col("timestamp").alias("ms")).agg(F.count("*").alias("fired"))
    rows = rows.select("plate", "session_start", "u", "speed", driven.alias("driven"), F.when(~ms.eqNullSafe(before), ms).alias("ms"))
    return rows.join(fired, ["plate", "ms"], "left").groupBy("plate", "session_start").agg(
        F.max("u").alias("last"), F.count("*").alias("messages"), F.sum("driven").alias("driven"), F.max("speed").alias("top_speed"),
        F.coalesce(F.sum("fired"), F.lit(0)).alias("alarms")).select(
        "plate", F.timestamp_micros("session_start").alias("trip_start"), F.timestamp_micros(F.col("last") + gap_ms * 1000).alias("trip_end"),
        "messages", F.expr("driven div 3600").alias("distance_m"), "top_speed", "alarms")


def trip_logbook(spark: SparkSession, feed_dir: str, out_dir: str | None = None, delivery: str = "logbook") -> DataFrame:
    """Every vehicle's trips, delivered whole or not at all as ``delivery`` in ``out_dir`` and read back from there."""
    out_dir = output_dir(spark, "logbook", out_dir)
    deliver_whole(trips(parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed"))), out_dir, delivery)
    return read_delivery(spark, out_dir, delivery)


def telemetry_archive(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The messages worth storing for long, each with the number of messages that it stands for."""
    return thin_out(parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed")).where("parse_ok"))


def breakdowns(telemetry: DataFrame, warnings: int = 2, within_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Openings of a hood soon after engine warnings, per plate, with the first warning and their number."""
    found = match_sequences(telemetry, [Step(F.col("engine_warning"), warnings), Step(F.col("hood_open"))], within_ms)
    return found.select("plate", F.col("match_no").alias("breakdown_no"), F.col("started_at").alias("first_warning_at"),
                        F.col("ended_at").alias("hood_at"), F.col("counts")[0].alias("warnings"))


def roadside_breakdowns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Likely roadside breakdowns on the feed in which one plate sends a third of all messages."""
    return breakdowns(parse_telemetry(read_feed(spark, feed_dir, "busy_plate_feed")).where("parse_ok"))


def fleet_health_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per plate: messages, trips, last message, new and earlier alarms, and the most frequent alarm.

    Earlier alarms are those of the alarm log, each counted once however often it was written.
    Among equally frequent alarms the first by name is reported.
    """
    messages = parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed")).where("parse_ok")
    earlier = read_feed(spark, feed_dir, "alarm_log").select("plate", "alarm_type", "created_at").distinct()
    one = F.lit(1).cast("long")
    facts = [messages.select("plate", one.alias("messages"), F.col("received_at").alias("last_seen")),
             vehicle_trip_sessions(spark, feed_dir).select("plate", one.alias("trips")),
             vehicle_alarms(spark, feed_dir).select("plate", "alarm_type", one.alias("alarms")),
             earlier.select("plate", "alarm_type", one.alias("earlier_alarms"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    counts = ["messages", "trips", "alarms", "earlier_alarms"]
    by_type = rows.groupBy("plate", "alarm_type").agg(
        F.max("last_seen").alias("last_seen"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    rank = F.struct((-F.col("alarms") - F.col("earlier_alarms")).alias("n"), "alarm_type")
    return by_type.groupBy("plate").agg(
        F.max("last_seen").alias("last_seen"), *[F.sum(c).alias(c) for c in counts],
        F.min(F.when(F.col("alarm_type").isNotNull(), rank))["alarm_type"].alias("main_alarm")).select(
        "plate", "messages", "trips", "last_seen", "alarms", "earlier_alarms", "main_alarm")


def alarm_hood(spark: SparkSession, feed_dir: str) -> DataFrame:
    """HOOD_OPENED alarms alone."""
    return single_rule_alarms(spark, feed_dir, "HOOD_OPENED")

def alarm_airbag(spark: SparkSession, feed_dir: str) -> DataFrame:
    """AIRBAG_WARNING alarms alone."""
    return single_rule_alarms(spark, feed_dir, "AIRBAG_WARNING")

def alarm_speed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """SPEED_EXCEEDED alarms alone."""
    return single_rule_alarms(spark, feed_dir, "SPEED_EXCEEDED")

def alarm_temperature(spark: SparkSession, feed_dir: str) -> DataFrame:
    """ENGINE_TEMPERATURE_HIGH alarms alone."""
    return single_rule_alarms(spark, feed_dir, "ENGINE_TEMPERATURE_HIGH")

def alarm_fuel(spark: SparkSession, feed_dir: str) -> DataFrame:
    """FUEL_LEVEL_LOW alarms alone."""
    return single_rule_alarms(spark, feed_dir, "FUEL_LEVEL_LOW")

def alarm_engine_streak(spark: SparkSession, feed_dir: str) -> DataFrame:
    """ENGINE_WARNING alarms alone."""
    return single_rule_alarms(spark, feed_dir, "ENGINE_WARNING")


def alarm_table_append(spark: SparkSession, feed_dir: str, alarms_table: str, commit_id: str) -> DataFrame:
    """Append this run's alarms to an existing alarms table; returns the whole table afterwards.

    Rules start from empty state: earlier rows of the table are not previous firings.
    """
    telemetry = parse_telemetry(read_feed(spark, feed_dir, "telemetry_feed"))
    return append_alarms(fire_alarms(telemetry), alarms_table, commit_id)
