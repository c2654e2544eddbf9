"""Splitting text into lines and tokens with exact, Java-compatible rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace for tokens: space, tab, LF, vertical tab, form feed and CR only;
# other Unicode spaces are token characters.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
HAS_NON_WHITESPACE = r"[^ \t\n\x0B\f\r]"


def content_lines(content: Column) -> Column:
    """Array of the lines of a file's content.

    Lines end at LF; a CR directly before an LF is dropped; a line end at the
    very end does not start another line; empty content has no lines.
    """
    unix = F.regexp_replace(content, "\r\n", "\n")
    body = F.when(unix.endswith("\n"), unix.substr(F.lit(1), F.length(unix) - 1)).otherwise(unix)
    return F.when(F.length(content) == 0, F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def line_tokens(line: Column) -> Column:
    """Array of whitespace-separated tokens of a line.

    A leading run of whitespace gives an empty first token when the line has
    other characters; an empty line gives one empty token; a line of only
    whitespace gives none; trailing whitespace gives no empty token.
    """
    parts = F.split(line, WHITESPACE_RUN, -1)
    has_text = line.rlike(HAS_NON_WHITESPACE)
    return F.when(line == "", F.array(F.lit(""))).otherwise(
        F.filter(parts, lambda tok, i: (tok != "") | ((i == 0) & has_text))
    )


def delimited_fields(line: Column, separator_regex: str) -> Column:
    """Fields of a line cut at every match of ``separator_regex``, trailing empty fields dropped.

    Empty fields in the middle and at the start are kept; this mirrors Java's
    ``String.split`` with its default limit.
    """
    parts = F.split(line, separator_regex, -1)
    nonempty_idx = F.filter(F.sequence(F.lit(1), F.size(parts)), lambda i: F.element_at(parts, i) != "")
    keep = F.coalesce(F.array_max(nonempty_idx), F.lit(0))
    return F.slice(parts, 1, keep)
