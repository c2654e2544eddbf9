"""Web access-log jobs: parse visit lines and count visits per session.

Lines are ``session_id,uri,timestamp`` with ``timestamp`` in epoch
milliseconds. A session of an id ends after one minute without visits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.formatting import has_time
from keyflow.functions.numbers import strict_long
from keyflow.operators.ingest import Field, Parsed, parse_delimited, split_parsed, write_rejects
from keyflow.operators.sessions import gap_sessions, with_sessions
from keyflow.session import materialize, output_dir
from keyflow.sinks.text import write_lines
from keyflow.sources.tables import read_feed

HOUR_MS, DAY_MS = 3_600_000, 86_400_000
#: Last visit time, in epoch milliseconds, that the funnel takes: the end of the year 9999.
LAST_VISIT_MS = 253_402_300_799_999
VISIT_FIELDS = [Field("session_id", 1), Field("uri", 2), Field("timestamp", 3, strict_long)]


def parse_access_log(feed: DataFrame) -> Parsed:
    parsed = parse_delimited(feed, "line", ",", VISIT_FIELDS, min_fields=3, keep=["line_id", "received_at"])
    return split_parsed(parsed, ["line_id"], ["line_id", "received_at", "session_id", "uri", "timestamp"])


def visits(spark: SparkSession, feed_dir: str) -> DataFrame:
    return parse_access_log(read_feed(spark, feed_dir, "access_feed")).rows


def ingest_access_log(spark: SparkSession, feed_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed visits; unparseable lines go with their line_id to ``rejects_dir``."""
    parsed = parse_access_log(read_feed(spark, feed_dir, "access_feed"))
    write_rejects(parsed.rejects, output_dir(spark, "access-rejects", rejects_dir))
    return parsed.rows


def session_counts(visit_rows: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Visits per session id and session; visits exactly ``gap_ms`` apart stay together."""
    timed = visit_rows.where(has_time("timestamp")).select("session_id", F.timestamp_millis(F.col("timestamp")).alias("ts"))
    return gap_sessions(timed, ["session_id"], "ts", gap_ms, count_as="visits")


def access_session_count(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visits per session, also written as text lines to ``out_dir``."""
    out_dir = output_dir(spark, "access-sessions", out_dir)
    result = materialize(session_counts(visits(spark, feed_dir)), f"{out_dir}/table")
    write_lines(result, f"{out_dir}/lines")
    return result


def sessions_of_visits(visit_rows: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Visits ``session_id, t, line_id, page``, each with its session's start and the visit before it in the session."""
    visit = visit_rows.where(has_time("timestamp")).select(
        "session_id", F.col("timestamp").alias("t"), "line_id", F.substring_index("uri", "?", 1).alias("page"))
    return with_sessions(visit, "session_id", "t", "line_id", gap_ms, HOUR_MS, carry=["page"])


def page_moves(visit_rows: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Moves from each page to the next one opened in the same session, one row per pair of pages."""
    moves = sessions_of_visits(visit_rows, gap_ms).where("previous IS NOT NULL").select(
        F.col("previous.page").alias("from_page"), F.col("page").alias("to_page"), "session_id", "session_start")
    pairs = (moves.groupBy("from_page", "to_page", "session_id", "session_start").agg(F.count("*").alias("n"))
             .groupBy("from_page", "to_page").agg(F.sum("n").alias("moves"), F.count("*").alias("sessions")))
    leaving = pairs.groupBy("from_page").agg(F.sum("moves").alias("leaving"))
    return pairs.join(leaving, "from_page").select(
        "from_page", "to_page", "moves", "sessions", (F.col("moves") / F.col("leaving")).alias("share"))


def visitor_page_flow(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Which pages visitors open next from each page, and how often."""
    return page_moves(visits(spark, feed_dir))


def funnel_step(page: str) -> Column:
    """The number of the funnel step that a page belongs to, from 0, or null."""
    path = F.col(page)
    return (F.when((path == "/product") | path.startswith("/product/"), 0).when(path == "/cart", 1).when(path == "/checkout", 2)
            .when((path == "/orders") | path.startswith("/orders/"), 3))


def funnel(visit_rows: DataFrame) -> DataFrame:
    """Sessions per UTC day of their start, and how many reach each step of :func:`funnel_step` in order.

    The visits of a session and hour are turned into a map from the number of steps reached before that
    hour to the number reached after it. A session's few maps are then applied one after another, so
    no task needs all visits of a long session.
    """
    visit = sessions_of_visits(visit_rows.where(F.col("timestamp").between(0, LAST_VISIT_MS))).withColumn("step", funnel_step("page"))
    # A repeated page changes nothing, so runs of one step shrink to their first visit.
    new = F.col("step").isNotNull() & ~F.col("step").eqNullSafe(funnel_step("previous.page"))
    hours = visit.groupBy("session_id", "session_start", F.floor(F.col("t") / HOUR_MS).alias("hour")).agg(
        F.array_sort(F.collect_list(F.when(new, F.struct("t", "line_id", "step")))).alias("steps"))

    def after(reached: int) -> Column:
        return F.aggregate("steps", F.lit(reached), lambda n, x: n + F.when(x["step"] == n, 1).otherwise(0))

    maps = hours.select("session_id", "session_start", F.struct("hour", F.array(*map(after, range(5))).alias("after")).alias("m"))
    sessions = maps.groupBy("session_id", "session_start").agg(F.array_sort(F.collect_list("m")).alias("maps")).select(
        F.date_from_unix_date(F.floor(F.col("session_start") / DAY_MS).cast("int")).alias("day"),
        F.aggregate("maps", F.lit(0), lambda n, m: m["after"][n]).alias("reached"))
    return sessions.groupBy("day").agg(F.count("*").alias("sessions"), *(
        F.count_if(F.col("reached") > k).alias(name) for k, name in enumerate(["products", "carts", "checkouts", "orders"])))


def checkout_funnel(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How many sessions a day get from a product to the cart, the checkout and an order."""
    return funnel(visits(spark, feed_dir))


# DuckDB SQL computing the same results from the raw ``access_feed`` table, used to check the jobs above.
VISITS_SQL = r"""
WITH cut AS (
  SELECT line_id, received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM access_feed
)
SELECT line_id, received_at, f[1] AS session_id, f[2] AS uri, TRY_CAST(f[3] AS BIGINT) AS timestamp
FROM cut
WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""

ACCESS_SESSION_COUNT_SQL = f"""
WITH visits AS ({VISITS_SQL}),
o AS (SELECT session_id, timestamp,
             CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY session_id ORDER BY timestamp) <= 60000
                  THEN 0 ELSE 1 END AS brk
      FROM visits),
s AS (SELECT *, sum(brk) OVER (PARTITION BY session_id ORDER BY timestamp
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT session_id, make_timestamp(min(timestamp) * 1000) AS session_start,
       make_timestamp((max(timestamp) + 60000) * 1000) AS session_end, count(*) AS visits
FROM s GROUP BY session_id, sid
"""

PAGE_FLOW_SQL = f"""
WITH visits AS ({VISITS_SQL}),
o AS (SELECT session_id, timestamp, line_id, string_split(uri, '?')[1] AS page,
             lag(string_split(uri, '?')[1]) OVER w AS from_page,
             coalesce(timestamp - lag(timestamp) OVER w > 60000, true) AS brk
      FROM visits WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, line_id)),
s AS (SELECT *, sum(brk::INT) OVER (PARTITION BY session_id ORDER BY timestamp, line_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
m AS (SELECT from_page, page AS to_page, count(*) AS moves, count(DISTINCT (session_id, sid)) AS sessions
      FROM s WHERE NOT brk GROUP BY ALL)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_page) AS share FROM m
"""

CHECKOUT_FUNNEL_SQL = f"""
WITH visits AS (SELECT *, string_split(uri, '?')[1] AS page FROM ({VISITS_SQL}) WHERE timestamp BETWEEN 0 AND {LAST_VISIT_MS}),
o AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER w > 60000, true) AS brk
      FROM visits WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, line_id)),
s AS (SELECT *, row(timestamp, line_id) AS place, sum(brk::INT) OVER (PARTITION BY session_id ORDER BY timestamp, line_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
a AS (SELECT session_id, sid, min(timestamp) AS start, min(place) FILTER (page = '/product' OR page LIKE '/product/%') AS p FROM s GROUP BY ALL),
b AS (SELECT a.*, (SELECT min(place) FROM s WHERE s.session_id = a.session_id AND s.sid = a.sid AND page = '/cart' AND place > p) AS c FROM a),
d AS (SELECT b.*, (SELECT min(place) FROM s WHERE s.session_id = b.session_id AND s.sid = b.sid AND page = '/checkout' AND place > c) AS k FROM b),
e AS (SELECT d.*, (SELECT min(place) FROM s WHERE s.session_id = d.session_id AND s.sid = d.sid
                     AND (page = '/orders' OR page LIKE '/orders/%') AND place > k) AS r FROM d)
SELECT CAST(make_timestamp(start * 1000) AS DATE) AS day, count(*) AS sessions, count(p) AS products, count(c) AS carts,
       count(k) AS checkouts, count(r) AS orders
FROM e GROUP BY 1
"""
