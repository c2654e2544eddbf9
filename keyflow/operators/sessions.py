"""Gap sessions per key: a session ends after ``gap`` without rows.

Rows exactly ``gap`` apart stay in one session. A session reports its first
time, its end (last time plus ``gap``), a row count and sums.

Planned in two levels so that one very busy key is not cut by a single task:

1. rows are grouped by ``(key, time chunk)`` and cut with ``session_window``,
   giving partial sessions; a chunk bounds the rows any one task sorts;
2. partial sessions of a key are merged with ``session_window`` again, each
   spanning ``[first, last + gap)``, so neighbours closer than the gap join.

Step 2 sees one row per partial session, not one per input row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
#: The slot of rows without a clock, before all others.
NO_SLOT = -2 ** 63


def _interval_us(us: Column) -> Column:
    secs = (us / F.lit(1_000_000)).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.make_interval(zero, zero, zero, zero, zero, zero, secs)


def gap_sessions(df: DataFrame, keys: Sequence[str], time_col: str, gap_ms: int,
                 count_as: str | None = None, sums: dict[str, str] | None = None,
                 chunk_us: int = HOUR_US) -> DataFrame:
    """Sessions per ``keys`` over timestamp column ``time_col``.

    Output: keys, ``session_start``, ``session_end``, then ``count_as`` (row
    count) and one sum per entry of ``sums`` (output name to input column).
    """
    sums = sums or {}
    gap_us = int(gap_ms) * 1000
    gap = _interval_us(F.lit(gap_us))
    keys = list(keys)
    chunk = F.floor(F.unix_micros(F.col(time_col)) / F.lit(chunk_us)).alias("_chunk")
    partial_aggs = [F.min(time_col).alias("_first"), F.max(time_col).alias("_last"),
                    F.count(F.lit(1)).alias("_n")]
    partial_aggs += [F.sum(src).alias(f"_s_{out}") for out, src in sums.items()]
    partial = (df.where(F.col(time_col).isNotNull())
               .groupBy(*keys, chunk, F.session_window(time_col, gap).alias("_sw"))
               .agg(*partial_aggs))
    span = _interval_us(F.unix_micros(F.col("_last")) - F.unix_micros(F.col("_first")) + F.lit(gap_us))
    merged_aggs = [F.min("_first").alias("session_start"), F.max("_last").alias("_last")]
    merged_aggs += [F.sum("_n").alias(count_as)] if count_as else []
    merged_aggs += [F.sum(f"_s_{out}").alias(out) for out in sums]
    merged = (partial.groupBy(*keys, F.session_window(F.col("_first"), span).alias("_sw"))
              .agg(*merged_aggs))
    end = F.timestamp_micros(F.unix_micros(F.col("_last")) + F.lit(gap_us)).alias("session_end")
    out_cols = [*keys, "session_start", end]
    out_cols += [count_as] if count_as else []
    out_cols += list(sums)
    return merged.select(*out_cols)


def with_sessions(df: DataFrame, key: str, clock: str, order: str, starts: int | Callable[[Column, Column], Column], slot: int,
                  carry: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``session_start`` and, except on a session's first row, ``previous``: the row before it.

    A session starts after a gap longer than ``starts``, or where ``starts(row before, row)`` is true.
    ``clock`` is a whole number in the unit of gap and ``slot``, and ``order`` breaks its ties. Both rows and
    ``previous`` hold ``clock`` and the ``carry`` columns. Rows are ordered within one key and slot at a time.
    What a slot needs from those before it, their last row and the running session's start, comes from one
    summary row per slot, so a very busy key is shared among tasks.
    """
    row, at = F.struct(clock, *carry), F.col(clock)

    def opens(before: Column, now: Column) -> Column:
        return F.coalesce(starts(before, now) if callable(starts) else now[clock] - before[clock] > starts, F.lit(False))

    # The slots and the join below take the same shuffled rows, so the input is read and shuffled once. For that, no side may
    # filter them on its own: rows without a clock get a slot too, and are left out only after the join.
    # The number of partitions is given, or Spark would merge them by their size on disk to tasks that sort more rows at a time.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_slot", F.coalesce(F.floor(at / slot), F.lit(NO_SLOT))).repartition(tasks, key, "_slot")
    in_slot = Window.partitionBy(key, "_slot").orderBy(clock, order)
    # Column by column: the lag of a struct would be sorted with a second copy of each row.
    before = F.struct(*(F.lag(c).over(in_slot).alias(c) for c in (clock, *carry)))
    df = (df.withColumn("_before", F.when(F.lag(clock).over(in_slot).isNotNull(), before))
          .withColumn("_opened", F.when(F.col("_before").isNotNull() & opens(F.col("_before"), row), at)))

    slots = df.groupBy(key, "_slot").agg(F.min_by(row, F.struct(clock, order)).alias("_first"), F.max_by(row, F.struct(clock, order)).alias("_last"),
                                         F.max("_opened").alias("_opened"))
    by_slot = Window.partitionBy(key).orderBy("_slot")
    slots = slots.withColumn("_earlier", F.lag("_last").over(by_slot))
    fresh = F.when(F.col("_earlier").isNull() | opens(F.col("_earlier"), F.col("_first")), F.col("_first")[clock])
    slots = slots.withColumn("_fresh", fresh).withColumn("_latest", F.coalesce("_opened", "_fresh"))
    running = F.last("_latest", ignorenulls=True).over(by_slot.rowsBetween(Window.unboundedPreceding, -1))
    slots = slots.select(key, "_slot", "_earlier", "_fresh", F.coalesce("_fresh", running).alias("_entered"))

    so_far = F.max("_opened").over(in_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = df.withColumn("_so_far", so_far).join(slots, [key, "_slot"]).where(at.isNotNull())
    previous = F.when(F.col("_before").isNull(), F.when(F.col("_fresh").isNull(), F.col("_earlier"))).otherwise(
        F.when(F.col("_opened").isNull(), F.col("_before")))
    return joined.withColumn("previous", previous).withColumn("session_start", F.coalesce("_so_far", "_entered")).drop(
        "_slot", "_before", "_opened", "_so_far", "_earlier", "_fresh", "_entered")
