"""Numeric feed jobs: parse and merge feeds, filter, route, and generated ranges sized by the feed.

``value_text`` is a 32-bit integer: an optional sign and decimal digits of any
script, nothing else. Rows that do not parse go to the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.numbers import unicode_int
from keyflow.operators.ingest import Parsed
from keyflow.session import output_dir
from keyflow.sinks.text import write_lines
from keyflow.sources import generators
from keyflow.sources.tables import read_feed


def parse_numbers(feed: DataFrame) -> Parsed:
    typed = feed.select("row_id", "feed", unicode_int(F.col("value_text")).alias("value"), "value_text")
    rows = typed.where(F.col("value").isNotNull()).select("row_id", "feed", "value")
    rejects = typed.where(F.col("value").isNull()).select("row_id", F.col("value_text").alias("line"))
    return Parsed(rows, rejects)


def number_feed_union(spark: SparkSession, feed_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Integers of every feed merged into one stream of rows, duplicates kept.

    The feeds land in one table, so their union is a single scan; the text feed
    is parsed by the same strict rule as the others.
    """
    parsed = parse_numbers(read_feed(spark, feed_dir, "number_feeds"))
    parsed.rejects.write.mode("append").json(output_dir(spark, "number-rejects", rejects_dir))
    return parsed.rows


def above_threshold(rows: DataFrame, threshold: int = 5) -> DataFrame:
    """Rows with ``value > threshold``; the threshold is one literal shared by every task."""
    return rows.where(F.col("value") > F.lit(threshold))


def number_threshold_filter(spark: SparkSession, feed_dir: str, threshold: int = 5) -> DataFrame:
    return above_threshold(parse_numbers(read_feed(spark, feed_dir, "number_feeds")).rows, threshold)


def route_odd_even(rows: DataFrame) -> DataFrame:
    """Tag each row ``side`` (remainder 1; negative odd values stay main) or ``main`` with its message."""
    odd = (F.col("value") % 2) == 1
    text = F.when(odd, F.concat(F.lit("SIDE OUTPUT "), F.col("value").cast("string"))).otherwise(
        F.concat(F.lit("main output "), F.col("value").cast("string")))
    return rows.select("row_id", F.when(odd, F.lit("side")).otherwise(F.lit("main")).alias("output"),
                       text.alias("text"))


def outputs(routed: DataFrame) -> dict[str, DataFrame]:
    """The routed rows as two separate outputs."""
    return {name: routed.where(F.col("output") == name) for name in ("main", "side")}


def odd_even_routing(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routed rows; the main and side outputs are also written as two text folders under ``out_dir``."""
    routed = route_odd_even(parse_numbers(read_feed(spark, feed_dir, "number_feeds")).rows)
    out_dir = output_dir(spark, "odd-even", out_dir)
    for name, part in outputs(routed).items():
        write_lines(part, f"{out_dir}/{name}", column="text")
    return routed


def feed_rows(spark: SparkSession, feed_dir: str) -> int:
    """Number of rows of ``number_feeds``, every row counting (a single aggregate value)."""
    return read_feed(spark, feed_dir, "number_feeds").select("row_id").count()


def scaled_sequence(spark: SparkSession, first: int, last: int, factor: int) -> DataFrame:
    return generators.sequence(spark, first, last).select((F.col("value") * F.lit(factor)).alias("value"))


def sequence_scale(spark: SparkSession, feed_dir: str, first: int = 10, factor: int = 3,
                   out_dir: str | None = None) -> DataFrame:
    rows = feed_rows(spark, feed_dir)
    scaled = scaled_sequence(spark, first, first + rows - 1, factor)
    write_lines(scaled.select(F.col("value").cast("string").alias("value")),
                output_dir(spark, "sequence-scale", out_dir), column="value")
    return scaled


def element_label(index: Column) -> Column:
    return F.concat(F.lit("Elements-> "), index.cast("string"))


def generated_elements(spark: SparkSession, feed_dir: str) -> DataFrame:
    return generators.generate(spark, feed_rows(spark, feed_dir), element_label)


def partitioned_range(spark: SparkSession, feed_dir: str, start: int = 10, tasks: int = 4) -> DataFrame:
    return generators.partitioned_range(spark, start, start + feed_rows(spark, feed_dir), tasks)


def person_records(numbers: DataFrame) -> DataFrame:
    """Person rows from numbers n: id = age = n, ``name n``, ``address n``."""
    n = F.col("value")
    return numbers.select(n.cast("int").alias("id"), n.cast("int").alias("age"),
                          F.concat(F.lit("name "), n.cast("string")).alias("name"),
                          F.concat(F.lit("address "), n.cast("string")).alias("address"))


def sequence_person_load(spark: SparkSession, feed_dir: str, jdbc_url: str | None = None,
                         properties: dict | None = None) -> DataFrame:
    """Persons 1..R for R rows of ``number_feeds``; appended to table ``person`` when ``jdbc_url`` is given."""
    from keyflow.sinks.jdbc import write_jdbc

    people = person_records(generators.sequence(spark, 1, feed_rows(spark, feed_dir)))
    if jdbc_url is not None:
        write_jdbc(people, jdbc_url, "person", properties or {})
    return people


# DuckDB SQL computing the same results from the raw ``number_feeds`` table, used to check the generated ranges.
GENERATED_ELEMENTS_SQL = """
SELECT i AS index, 'Elements-> ' || CAST(i AS VARCHAR) AS element
FROM range((SELECT count(*) FROM number_feeds)) t(i)
"""

SEQUENCE_SCALE_SQL = """
SELECT n * 3 AS value FROM range(10, 10 + (SELECT count(*) FROM number_feeds)) t(n)
"""

PARTITIONED_RANGE_SQL = """
WITH p AS (SELECT count(*) AS r, greatest(1, count(*) // 4) AS chunk FROM number_feeds)
SELECT CAST(least((v - 10) // chunk, 3) AS INTEGER) AS task, v AS value
FROM p, range(10, 10 + (SELECT r FROM p)) t(v)
"""

SEQUENCE_PERSON_LOAD_SQL = """
SELECT CAST(n AS INTEGER) AS id, CAST(n AS INTEGER) AS age, 'name ' || CAST(n AS VARCHAR) AS name,
       'address ' || CAST(n AS VARCHAR) AS address
FROM range(1, 1 + (SELECT count(*) FROM number_feeds)) t(n)
"""
