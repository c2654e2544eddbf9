"""Ranks by a distributed radix sort that starts with the least significant digit.

Each pass is a stable counting sort by one digit. Rows are counted per chunk of the present
order and digit; prefix sums over digits, then chunks, give every row its new place. Neither
a chunk nor a frequent digit is ever sorted as a whole by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.running import block_of, keyed_running
from keyflow.session import materialize, work_dir

DIGIT_BITS, CHUNK_ROWS = 16, 1 << 14

_LEAST = -(1 << 63)


def _digits(key: str, low: int, high: int) -> list[Column]:
    """The digits in which values from ``low`` to ``high`` differ, least significant first."""
    if high - low < 1 << 63:
        value, bits = F.col(key) - low, (high - low).bit_length()
    else:
        value, bits = F.col(key).bitwiseXOR(F.lit(_LEAST)), 64
    return [F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)) for at in range(0, bits, DIGIT_BITS)]


def radix_ranks(rows: DataFrame, keys: list[str], rank_as: str = "rank") -> DataFrame:
    """``rows`` with their place from 1 in ascending order of the long columns ``keys``, the first one deciding first.

    Equal rows get successive ranks in any order. Keys must not be null. ``rank_as`` names a new column.
    """
    spark = rows.sparkSession
    limits = rows.agg(*(f(k) for k in keys for f in (F.min, F.max))).first()
    digits = [d for i in reversed(range(len(keys))) if limits[0] is not None for d in _digits(keys[i], limits[2 * i], limits[2 * i + 1])]
    rows = materialize(rows.withColumn("_place", F.monotonically_increasing_id()), work_dir(spark, "order"))
    for digit in digits or [F.lit(0).cast("long")]:
        dealt = rows.withColumns({"_digit": digit, "_chunk": block_of(F.col("_place"), CHUNK_ROWS)})
        before = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)  # one row per digit value
        starts = dealt.groupBy("_digit").agg(F.count("*").alias("_n")).select(
            "_digit", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
        within = keyed_running(dealt, ["_digit"], ["_chunk"], ["_place"], position_as="_within")
        rows = materialize(within.join(F.broadcast(starts), "_digit")
                           .withColumn("_place", F.col("_start") + F.col("_within") - 1).drop("_digit", "_chunk", "_start", "_within"),
                           work_dir(spark, "order"))
    return rows.withColumn(rank_as, F.col("_place") + 1).drop("_place")
