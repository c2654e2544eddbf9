"""Text renderings of times and numbers, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def utc_clock_millis(epoch_ms: Column) -> Column:
    """``HH:mm:ss.SSS`` of an epoch-millisecond instant in UTC."""
    day_ms = F.pmod(epoch_ms, F.lit(MS_PER_DAY))
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        (day_ms / 3_600_000).cast("int"),
        (F.pmod(day_ms, F.lit(3_600_000)) / 60_000).cast("int"),
        (F.pmod(day_ms, F.lit(60_000)) / 1000).cast("int"),
        F.pmod(day_ms, F.lit(1000)).cast("int"),
    )


def float_text(value: Column) -> Column:
    """Shortest decimal form of a 32-bit float, as Java prints it.

    At least one digit after the point, scientific form (``1.0E-4``) below 0.001
    and from 10^7, ``NaN`` and ``Infinity`` as words. Spark's float-to-string
    cast follows these rules.
    """
    return value.cast("float").cast("string")


def epoch_millis(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp, floored in integer arithmetic."""
    return F.unix_millis(ts)


def has_time(millis: str) -> Column:
    """Whether epoch milliseconds fit a timestamp; rows beyond its range lie in no window or session."""
    return F.col(millis).between(-9223372036854775, 9223372036854775)
