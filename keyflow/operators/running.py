"""Per-key positions and running sums in a total order, split so hot keys scale.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task. Here the order is cut into *chunks* (any columns that order the
chunks, such as a file or a block of arrival numbers):

1. ``row_number`` and running sums are computed inside ``(key, chunk)``;
2. per ``(key, chunk)`` totals (one row per chunk, not per input row) get a
   prefix sum over the key's chunks;
3. the offsets are joined back on ``(key, chunk)``, a join whose big side is
   already partitioned by those columns from step 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyed_running(df: DataFrame, key: Sequence[str], chunk: Sequence[str], order: Sequence[str],
                  value: str | None = None, position_as: str = "pos", sum_as: str = "running_sum") -> DataFrame:
    """Add the 1-based position of each row within its key and, if ``value`` is given, the running sum.

    Rows of a key are ordered by ``chunk`` columns, then ``order`` columns; the
    order must be total for results to be deterministic.
    """
    key, chunk, order = list(key), list(chunk), list(order)
    local_w = Window.partitionBy(*key, *chunk).orderBy(*order)
    local = df.withColumn("_lpos", F.row_number().over(local_w))
    if value is not None:
        local = local.withColumn(
            "_lsum", F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # Totals come from the numbered rows, which are already partitioned by (key, chunk):
    # no new exchange, and the input is scanned once (the exchange is reused).
    totals_aggs = [F.max("_lpos").alias("_cn")]
    if value is not None:
        totals_aggs.append(F.sum(F.coalesce(F.col(value), F.lit(0))).alias("_cs"))
    totals = local.groupBy(*key, *chunk).agg(*totals_aggs)
    before = Window.partitionBy(*key).orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    cols = [*key, *chunk]
    offsets = totals.select(*[F.col(c).alias(f"_o_{i}") for i, c in enumerate(cols)],
                            F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_pn"),
                            *([F.coalesce(F.sum("_cs").over(before), F.lit(0)).alias("_ps")] if value else []))
    # Null-safe equality: a null key or chunk is a group like any other, and no
    # null filter is inferred into one branch only, so both branches share one scan.
    cond = [F.col(c).eqNullSafe(F.col(f"_o_{i}")) for i, c in enumerate(cols)]
    joined = local.join(offsets, on=cond, how="inner").drop(*[f"_o_{i}" for i in range(len(cols))])
    out = joined.withColumn(position_as, F.col("_lpos") + F.col("_pn"))
    if value is not None:
        out = out.withColumn(sum_as, F.col("_lsum") + F.col("_ps"))
    return out.drop("_lpos", "_lsum", "_pn", "_ps")


def block_of(order_value: Column, block_size: int) -> Column:
    """Chunk number of a non-negative arrival number: blocks of ``block_size`` consecutive values."""
    return F.floor(order_value / F.lit(block_size)).cast("bigint")


def count_groups(positioned: DataFrame, key: Sequence[str], size: int, position: str = "pos") -> DataFrame:
    """Group number (from 1) of consecutive groups of ``size`` rows per key."""
    return positioned.withColumn("group_no", F.floor((F.col(position) - 1) / F.lit(size)).cast("bigint") + 1)


def sliding_targets(position: Column, size: int, every: int) -> Column:
    """Output positions n (multiples of ``every``) whose last-``size`` frame holds ``position``.

    A row at position p belongs to the frames ending at n with p <= n <= p + size - 1.
    """
    first = F.ceil(position / F.lit(every)).cast("bigint") * every
    return F.sequence(first, position + (size - 1), F.lit(every).cast("bigint"))
