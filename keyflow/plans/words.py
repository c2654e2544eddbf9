"""Text jobs: lines of text files, tokens, word counts, upper-casing and token rules.

Reading order is files by ``(modified_at, file_name)``, then line, then token
position. Tokens split at runs of ASCII whitespace and keep case, punctuation,
accents and emoji exactly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import content_lines, line_tokens
from keyflow.operators.running import keyed_running
from keyflow.session import materialize, output_dir
from keyflow.sinks.text import write_lines
from keyflow.sources.folders import numbered_lines
from keyflow.sources.tables import read_feed


def file_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line: ``file_name, line_no, line`` (plus ``keep`` columns)."""
    exploded = files.select("file_name", *keep, F.posexplode(content_lines(F.col("content"))).alias("pos", "line"))
    return exploded.select("file_name", *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def line_token_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``file_name, line_no, position, token`` (plus ``keep`` columns)."""
    exploded = lines.select("file_name", *keep, "line_no",
                            F.posexplode(line_tokens(F.col("line"))).alias("pos", "token"))
    return exploded.select("file_name", *keep, "line_no", (F.col("pos") + 1).cast("int").alias("position"), "token")


def text_scan(spark: SparkSession, feed_dir: str) -> DataFrame:
    return file_lines(read_feed(spark, feed_dir, "text_files"))


def tokens(spark: SparkSession, feed_dir: str, keep: tuple[str, ...] = (), table: str = "text_files") -> DataFrame:
    return line_token_rows(file_lines(read_feed(spark, feed_dir, table), keep), keep)


def word_count(token_rows: DataFrame) -> DataFrame:
    """Occurrences of each exact token (partial counts are combined before the shuffle)."""
    return token_rows.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count_batch(spark: SparkSession, feed_dir: str) -> DataFrame:
    return word_count(tokens(spark, feed_dir))


def running_word_count(token_rows: DataFrame) -> DataFrame:
    """For every token occurrence, that word's total so far in reading order.

    Counting is split by file: each file's occurrences are numbered locally and
    offset by the word's totals in earlier files, so a very common word is not
    numbered by one task.
    """
    rows = token_rows.withColumnRenamed("token", "word")
    counted = keyed_running(rows, ["word"], ["modified_at", "file_name"], ["line_no", "position"],
                            position_as="count")
    return counted.select("file_name", "line_no", "position", "word", "count")


def word_count_running(spark: SparkSession, feed_dir: str) -> DataFrame:
    return running_word_count(tokens(spark, feed_dir, keep=("modified_at",)))


def word_count_hot_word(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Running word count over the folder in which one word makes up a third of the text."""
    return running_word_count(tokens(spark, feed_dir, ("modified_at",), "busy_word_files"))


def upper_lines(lines: DataFrame) -> DataFrame:
    """Lines upper-cased by full Unicode case mapping (``ß`` becomes ``SS``)."""
    return lines.select("file_name", "line_no", F.upper("line").alias("text"))


def upper_case_text_sink(spark: SparkSession, feed_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upper-cased lines, each text also written as one text line to ``out_dir``/lines."""
    out_dir = output_dir(spark, "upper-case-lines", out_dir)
    upper = materialize(upper_lines(text_scan(spark, feed_dir)), f"{out_dir}/table")
    write_lines(upper, f"{out_dir}/lines", column="text")
    return upper


def counted_upper_tokens(token_rows: DataFrame, counter: Observation) -> DataFrame:
    """Upper-cased tokens; ``counter`` reports the number of tokens processed once an action has run."""
    upper = token_rows.select("file_name", "line_no", "position", F.upper("token").alias("word"))
    return upper.observe(counter, F.count(F.lit(1)).alias("tokens"))


def upper_case_counter(spark: SparkSession, feed_dir: str, counter: Observation | None = None) -> DataFrame:
    """Upper-cased tokens; their number is logged, and held by ``counter``, once they are written."""
    counter = counter or Observation("token_counter")
    upper = materialize(counted_upper_tokens(tokens(spark, feed_dir), counter), output_dir(spark, "upper-tokens", None))
    logging.getLogger(__name__).info("tokens processed: %s", counter.get["tokens"])
    return upper


def long_words(token_rows: DataFrame, min_length: int = 5) -> DataFrame:
    """Tokens of at least ``min_length`` Unicode code points."""
    return token_rows.where(F.length("token") >= min_length)


def long_word_filter(spark: SparkSession, feed_dir: str) -> DataFrame:
    return long_words(tokens(spark, feed_dir))


def expand_colors(token_rows: DataFrame) -> DataFrame:
    """``white`` becomes one ``WHITE``; ``black`` becomes two ``black``; other tokens vanish."""
    copies = (F.when(F.col("token") == "white", F.array(F.struct(F.lit(1).alias("copy"), F.lit("WHITE").alias("word"))))
              .when(F.col("token") == "black",
                    F.array(F.struct(F.lit(1).alias("copy"), F.lit("black").alias("word")),
                            F.struct(F.lit(2).alias("copy"), F.lit("black").alias("word")))))
    return (token_rows.where(F.col("token").isin("white", "black"))
            .select("file_name", "line_no", "position", F.inline(copies)))


def color_word_expand(spark: SparkSession, feed_dir: str) -> DataFrame:
    return expand_colors(tokens(spark, feed_dir))


def word_index(lines: DataFrame) -> DataFrame:
    """``word, line_no, hits`` for every token of numbered ``lines``, without empty ones."""
    found = lines.select("line_no", F.explode(line_tokens(F.col("line"))).alias("word")).where("word != ''")
    return found.groupBy("word", "line_no").agg(F.count("*").alias("hits"))


def index_archive(spark: SparkSession, path: str) -> DataFrame:
    """On which lines of one text file, however large, each word stands, and how often."""
    return word_index(numbered_lines(spark, path))


def tokenize(spark: SparkSession, feed_dir: str) -> DataFrame:
    return tokens(spark, feed_dir)


# DuckDB SQL computing the same results from the raw ``text_files`` table, used to check the jobs above.
LINES_SQL = r"""
WITH norm AS (
  SELECT file_name, modified_at, replace(content, chr(13) || chr(10), chr(10)) AS c FROM text_files
), body AS (
  SELECT file_name, modified_at,
         CASE WHEN suffix(c, chr(10)) THEN c[1:length(c) - 1] ELSE c END AS b, length(c) AS n FROM norm
), arr AS (
  SELECT file_name, modified_at, string_split(b, chr(10)) AS ls FROM body WHERE n > 0
)
SELECT file_name, modified_at, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no, unnest(ls) AS line FROM arr
"""

TOKENS_SQL = f"""
WITH lines AS ({LINES_SQL}),
parts AS (
  SELECT file_name, modified_at, line_no, line,
         CASE WHEN line = '' THEN [''] ELSE
           list_filter(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+'),
                       lambda x, i: x <> '' OR (i = 1 AND regexp_matches(line, '[^ \\t\\n\\x0B\\f\\r]')))
         END AS toks
  FROM lines
)
SELECT file_name, modified_at, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position,
       unnest(toks) AS token
FROM parts
"""

TEXT_SCAN_SQL = f"WITH lines AS ({LINES_SQL}) SELECT file_name, line_no, line FROM lines"

TOKENIZE_SQL = f"WITH t AS ({TOKENS_SQL}) SELECT file_name, line_no, position, token FROM t"

WORD_COUNT_BATCH_SQL = f"WITH t AS ({TOKENS_SQL}) SELECT token AS word, count(*) AS count FROM t GROUP BY token"

WORD_COUNT_RUNNING_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT file_name, line_no, position, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY modified_at, file_name, line_no, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM t
"""

LONG_WORD_FILTER_SQL = f"""
WITH t AS ({TOKENS_SQL}) SELECT file_name, line_no, position, token FROM t WHERE length(token) >= 5
"""

COLOR_WORD_EXPAND_SQL = f"""
WITH t AS ({TOKENS_SQL})
SELECT file_name, line_no, position, 1 AS copy, 'WHITE' AS word FROM t WHERE token = 'white'
UNION ALL
SELECT file_name, line_no, position, c AS copy, 'black' AS word
FROM t CROSS JOIN (SELECT unnest([1, 2]) AS c) WHERE token = 'black'
"""

WORD_COUNT_HOT_WORD_SQL = WORD_COUNT_RUNNING_SQL.replace("text_files", "busy_word_files")
