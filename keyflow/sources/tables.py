"""Read the landed feed tables with declared schemas.

A feed folder holds one Parquet table per feed, ``<folder>/<name>.parquet``.
Reads never infer a schema; Catalyst prunes columns and pushes filters down to
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyflow import schemas

FEED_SCHEMAS: dict[str, StructType] = {
    "telemetry_feed": schemas.TELEMETRY_FEED,
    "busy_plate_feed": schemas.TELEMETRY_FEED,
    "temperature_feed": schemas.LINE_FEED,
    "access_feed": schemas.LINE_FEED,
    "pair_feed": schemas.LINE_FEED,
    "text_files": schemas.FILE_TABLE,
    "busy_word_files": schemas.FILE_TABLE,
    "person_files": schemas.FILE_TABLE,
    "number_feeds": schemas.NUMBER_FEEDS,
    "alarm_log": schemas.ALARM_LOG,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read feed ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(table_path(folder, name))
