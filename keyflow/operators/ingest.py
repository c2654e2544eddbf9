"""Typed records from delimited text lines, with rejected lines kept aside.

Parsing yields one DataFrame carrying the typed fields and an ``_ok`` flag;
:func:`split_parsed` turns it into the good rows and the rejects. Conversions
are strict Column expressions (see :mod:`keyflow.functions.numbers`), so a bad
value never becomes a silent null in a good row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import delimited_fields


@dataclass(frozen=True)
class Field:
    """Output column ``name`` from 1-based field ``index``, converted by ``convert`` (None keeps the text)."""

    name: str
    index: int
    convert: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class Parsed:
    rows: DataFrame
    rejects: DataFrame


def parse_delimited(df: DataFrame, line_col: str, separator_regex: str, fields: Sequence[Field],
                    min_fields: int, keep: Sequence[str], exact_fields: int | None = None,
                    drop_trailing_empty: bool = True) -> DataFrame:
    """Add typed ``fields`` and an ``_ok`` flag; ``keep`` columns are carried along.

    A line is cut at every match of ``separator_regex`` without quoting. With
    ``drop_trailing_empty`` empty fields at the end are dropped first. The line
    needs ``min_fields`` fields (exactly ``exact_fields`` when given); extra
    fields are ignored.
    """
    line = F.col(line_col)
    parts = delimited_fields(line, separator_regex) if drop_trailing_empty else F.split(line, separator_regex, -1)
    cut = df.select(*keep, line.alias("_line"), parts.alias("_parts"))
    line, parts = F.col("_line"), F.col("_parts")
    n = F.size(parts)
    ok = (n == exact_fields) if exact_fields is not None else (n >= min_fields)
    ok = enough = line.isNotNull() & ok
    typed = []
    for f in fields:
        # Not ``ok``, which would repeat the conversions of all fields before this one.
        raw = F.when(enough, F.get(parts, f.index - 1))
        value = f.convert(raw) if f.convert else raw
        ok = ok & value.isNotNull()
        typed.append(value.alias(f.name))
    ok = F.coalesce(ok, F.lit(False))
    # Filters on the fields can't move below a generator, so each line is parsed once.
    return cut.select(*keep, "_line", F.inline(F.array(F.struct(*typed, ok.alias("_ok")))))


def split_parsed(parsed: DataFrame, reject_cols: Sequence[str], out_cols: Sequence[str]) -> Parsed:
    """Good rows (``out_cols``) and rejects (``reject_cols`` plus ``line``)."""
    rows = parsed.where(F.col("_ok")).select(*out_cols)
    rejects = parsed.where(~F.col("_ok")).select(*reject_cols, F.col("_line").alias("line"))
    return Parsed(rows, rejects)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected lines to ``path`` as JSON lines."""
    rejects.write.mode("append").json(path)
