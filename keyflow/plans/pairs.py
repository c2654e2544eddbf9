"""Key/value pair jobs: parse ``key value`` lines, then windows, sessions and count windows per key.

Time windows and sessions use the arrival clock ``received_at``; count windows
and running sums use arrival order ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.numbers import strict_long
from keyflow.operators.ingest import Field, Parsed, parse_delimited, split_parsed, write_rejects
from keyflow.operators.running import block_of, count_groups, keyed_running, sliding_targets
from keyflow.operators.sessions import gap_sessions
from keyflow.session import materialize, output_dir
from keyflow.sinks.text import write_lines
from keyflow.sources.tables import read_feed

PAIR_FIELDS = [Field("key", 1), Field("value", 2, strict_long)]
# Space, tab, LF, vertical tab, form feed and CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
ARRIVAL_BLOCK = 1 << 20


def parse_pairs(feed: DataFrame) -> Parsed:
    parsed = parse_delimited(feed, "line", WHITESPACE_RUN, PAIR_FIELDS, min_fields=2, keep=["line_id", "received_at"])
    return split_parsed(parsed, ["line_id"], ["line_id", "received_at", "key", "value"])


def pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    return parse_pairs(read_feed(spark, feed_dir, "pair_feed")).rows


def ingest_pairs(spark: SparkSession, feed_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed pairs; unparseable lines go with their line_id to ``rejects_dir``."""
    parsed = parse_pairs(read_feed(spark, feed_dir, "pair_feed"))
    write_rejects(parsed.rejects, output_dir(spark, "pair-rejects", rejects_dir))
    return parsed.rows


def key_by(rows: DataFrame, key: str = "key", num_partitions: int | None = None) -> DataFrame:
    """Hash-partition rows by ``key``: every key's rows land in one partition, rows unchanged."""
    return rows.repartition(num_partitions, key) if num_partitions else rows.repartition(key)


def pair_key_by(spark: SparkSession, feed_dir: str) -> DataFrame:
    return key_by(pairs(spark, feed_dir).select("line_id", "key", "value"))


def window_sum(rows: DataFrame, size: str, slide: str | None = None, by_key: bool = True) -> DataFrame:
    win = F.window("received_at", size, slide) if slide else F.window("received_at", size)
    keys = ["key"] if by_key else []
    grouped = rows.groupBy(*keys, win.alias("w"))
    return grouped.agg(F.sum("value").alias("value_sum")).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value_sum")


def pair_tumbling_sum(spark: SparkSession, feed_dir: str, size: str = "30 seconds") -> DataFrame:
    return window_sum(pairs(spark, feed_dir), size)


def pair_sliding_sum(spark: SparkSession, feed_dir: str, size: str = "30 seconds",
                     slide: str = "5 seconds") -> DataFrame:
    return window_sum(pairs(spark, feed_dir), size, slide)


def pair_window_all_sum(spark: SparkSession, feed_dir: str, size: str = "30 seconds") -> DataFrame:
    return window_sum(pairs(spark, feed_dir), size, by_key=False)


def pair_session_sum(spark: SparkSession, feed_dir: str, gap_ms: int = 60_000) -> DataFrame:
    return gap_sessions(pairs(spark, feed_dir).select("key", "received_at", "value"), ["key"], "received_at",
                        gap_ms, sums={"value_sum": "value"})


def _positioned(rows: DataFrame, with_sum: bool = False) -> DataFrame:
    blocked = rows.withColumn("_blk", block_of(F.col("line_id"), ARRIVAL_BLOCK))
    return keyed_running(blocked, ["key"], ["_blk"], ["line_id"], value="value" if with_sum else None,
                         sum_as="value_sum")


def count_tumbling_sum(rows: DataFrame, size: int = 10) -> DataFrame:
    """Sum of each full group of ``size`` consecutive values per key."""
    grouped = count_groups(_positioned(rows), ["key"], size).groupBy("key", "group_no")
    return (grouped.agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("value_sum"))
            .where(F.col("_n") == size).drop("_n"))


def count_sliding_sum(rows: DataFrame, size: int = 10, every: int = 3) -> DataFrame:
    """On every ``every``-th value of a key, the sum of its last ``size`` values (fewer at the start).

    Each row adds its value to the few output positions whose frame holds it;
    a grouped sum (with map-side partial aggregation) then adds them up.
    """
    positioned = _positioned(rows)
    targets = positioned.select("key", "pos", "value",
                                F.explode(sliding_targets(F.col("pos"), size, every)).alias("row_no"))
    grouped = targets.groupBy("key", "row_no")
    return (grouped.agg(F.sum("value").alias("value_sum"), F.max(F.col("pos") == F.col("row_no")).alias("_has"))
            .where("_has").drop("_has"))


def pair_count_tumbling_sum(spark: SparkSession, feed_dir: str) -> DataFrame:
    return count_tumbling_sum(pairs(spark, feed_dir), 10)


def pair_count_sliding_sum(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every-third-value sums of the last ten values, also written as text lines to ``out_dir``."""
    out_dir = output_dir(spark, "pair-count-sliding-sum", out_dir)
    result = materialize(count_sliding_sum(pairs(spark, feed_dir), 10, 3), f"{out_dir}/table")
    write_lines(result, f"{out_dir}/lines")
    return result


def running_sum(rows: DataFrame) -> DataFrame:
    """For every pair, its key's total of values so far in ``line_id`` order."""
    return _positioned(rows, with_sum=True).select("line_id", "key", "value_sum")


def pair_running_sum(spark: SparkSession, feed_dir: str) -> DataFrame:
    return running_sum(pairs(spark, feed_dir))


# DuckDB SQL computing the same results from the raw ``pair_feed`` table, used to check the jobs above.
PAIRS_SQL = r"""
WITH cut AS (
  SELECT line_id, received_at,
         regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+') AS f
  FROM pair_feed
)
SELECT line_id, received_at, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS value
FROM cut
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

PAIR_TUMBLING_SUM_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
w AS (SELECT *, epoch_us(received_at) - epoch_us(received_at) % 30000000 AS ws FROM pairs)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS value_sum
FROM w GROUP BY key, ws
"""

PAIR_SLIDING_SUM_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
w AS (SELECT p.*, epoch_us(received_at) - epoch_us(received_at) % 5000000 - o.off AS ws
      FROM pairs p CROSS JOIN (SELECT unnest(range(0, 30000000, 5000000)) AS off) o)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS value_sum
FROM w GROUP BY key, ws
"""

PAIR_WINDOW_ALL_SUM_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
w AS (SELECT *, epoch_us(received_at) - epoch_us(received_at) % 30000000 AS ws FROM pairs)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS value_sum
FROM w GROUP BY ws
"""

PAIR_SESSION_SUM_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
o AS (SELECT key, value, epoch_us(received_at) AS us,
             CASE WHEN epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY key ORDER BY received_at)
                       <= 60000000 THEN 0 ELSE 1 END AS brk
      FROM pairs),
s AS (SELECT *, sum(brk) OVER (PARTITION BY key ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o)
SELECT key, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 60000000) AS session_end,
       CAST(sum(value) AS BIGINT) AS value_sum
FROM s GROUP BY key, sid
"""

PAIR_COUNT_TUMBLING_SUM_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_id) AS rn FROM pairs)
SELECT key, CAST((rn - 1) // 10 + 1 AS BIGINT) AS group_no, CAST(sum(value) AS BIGINT) AS value_sum
FROM n GROUP BY key, (rn - 1) // 10 HAVING count(*) = 10
"""

PAIR_COUNT_SLIDING_SUM_SQL = f"""
WITH pairs AS ({PAIRS_SQL}),
n AS (SELECT key, row_number() OVER (PARTITION BY key ORDER BY line_id) AS rn,
             sum(value) OVER (PARTITION BY key ORDER BY line_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s
      FROM pairs)
SELECT key, CAST(rn AS BIGINT) AS row_no, CAST(s AS BIGINT) AS value_sum FROM n WHERE rn % 3 = 0
"""

PAIR_RUNNING_SUM_SQL = f"""
WITH pairs AS ({PAIRS_SQL})
SELECT line_id, key, CAST(sum(value) OVER (PARTITION BY key ORDER BY line_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS value_sum
FROM pairs
"""

KEY_BY_SQL = f"""
WITH pairs AS ({PAIRS_SQL}) SELECT line_id, key, value FROM pairs
"""
