"""Clock and bounded disorder for streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stamp(df: DataFrame, clock: Column | None = None, delay: str = "1 second", name: str = "ts") -> DataFrame:
    """Add clock column ``name`` and a watermark allowing ``delay`` of disorder.

    ``clock`` is an event-time column; without one rows are stamped with the
    ingestion time of their micro-batch. Rows arriving after the watermark has
    passed their window are dropped by the stateful operators downstream.
    """
    return df.withColumn(name, clock if clock is not None else F.current_timestamp()).withWatermark(name, delay)
