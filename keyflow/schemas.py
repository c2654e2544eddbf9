"""Declared schemas of the raw feeds and of the typed records built from them.

Every reader takes one of these; nothing is inferred from the data.
"""

from pyspark.sql import types as T

# Raw feeds, as they land.
TELEMETRY_FEED = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("gateway", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LINE_FEED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

FILE_TABLE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

NUMBER_FEEDS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value_text", T.StringType()),
])

ALARM_LOG = T.StructType([
    T.StructField("alarm_id", T.LongType()),
    T.StructField("plate", T.StringType()),
    T.StructField("alarm_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# Typed records.
TELEMETRY = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("plate", T.StringType()),
    T.StructField("engine_warning", T.BooleanType()),
    T.StructField("airbag_warning", T.BooleanType()),
    T.StructField("hood_open", T.BooleanType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("engine_temperature", T.IntegerType()),
    T.StructField("fuel_level", T.IntegerType()),
    T.StructField("parse_ok", T.BooleanType()),
])

ALARM = T.StructType([
    T.StructField("plate", T.StringType()),
    T.StructField("alarm_type", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

ALARM_ROW = T.StructType([
    T.StructField("plate", T.StringType()),
    T.StructField("alarm_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PERSON = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

# Column order of the person database table differs from the CSV order.
PERSON_TABLE_COLUMNS = ["id", "age", "name", "address"]
