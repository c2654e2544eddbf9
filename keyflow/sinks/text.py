"""Text-line outputs: one record per line, written by Spark to a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_json_line(df: DataFrame) -> Column:
    """A row as one JSON text line; times are written in UTC."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timeZone": "UTC"})


def labelled(text: Column, label: str | None = None) -> Column:
    """Prefix a rendered record with ``label> ``, as console-style output does."""
    return F.concat(F.lit(f"{label}> "), text) if label else text


def write_lines(df: DataFrame, path: str, column: str | None = None, label: str | None = None,
                mode: str = "append") -> None:
    """Write each row as one text line: the string ``column`` if given, else the row as JSON."""
    text = F.col(column) if column else as_json_line(df)
    df.select(labelled(text, label).alias("value")).write.mode(mode).text(path)
