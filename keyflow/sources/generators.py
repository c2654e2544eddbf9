"""Generated rows: inclusive sequences, indexed records and ranges split per task.

All run as ``spark.range`` plans: rows are produced inside tasks, in parallel,
and never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, first: int, last: int, num_partitions: int | None = None) -> DataFrame:
    """Longs ``first..last`` with both ends included, as column ``value``."""
    return spark.range(first, last + 1, 1, num_partitions).select(F.col("id").alias("value"))


def generate(spark: SparkSession, n: int, make: "callable[[Column], Column]",
             num_partitions: int | None = None) -> DataFrame:
    """Rows ``index, element`` for index ``0..n-1``, ``element = make(index)``."""
    idx = F.col("id")
    return spark.range(0, n, 1, num_partitions).select(idx.alias("index"), make(idx).alias("element"))


def chunk_task(value: Column, start: int, end: int, tasks: int) -> Column:
    """Index of the task covering ``value`` when ``[start, end)`` is cut into ``tasks`` contiguous chunks.

    The chunk is ``max(1, (end - start) // tasks)``; task i covers
    ``[start + i*chunk, start + (i+1)*chunk)`` and the last task runs to ``end``.
    """
    chunk = max(1, (end - start) // tasks)
    return F.least(F.floor((value - F.lit(start)) / F.lit(chunk)), F.lit(tasks - 1)).cast("int")


def partitioned_range(spark: SparkSession, start: int, end: int, tasks: int = 4) -> DataFrame:
    """Rows ``task, value`` for ``start <= value < end``, one contiguous chunk per task.

    Rows are range-partitioned by task so each task's chunk is one partition.
    """
    values = spark.range(start, end, 1, tasks).select(F.col("id").alias("value"))
    with_task = values.select(chunk_task(F.col("value"), start, end, tasks).alias("task"), "value")
    return with_task.repartitionByRange(tasks, "task")
