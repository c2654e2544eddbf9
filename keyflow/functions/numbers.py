"""Strict text-to-number conversions as Column expressions.

Spark's own casts trim spaces and accept forms the feeds must reject, so each
conversion first checks the exact text shape with a regular expression and then
uses ``try_cast``, which yields null on overflow instead of failing the job.
A null result always means "does not parse".
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_ASCII_INT = r"^[+-]?[0-9]+\z"
MINUS_ASCII_INT = r"^-?[0-9]+\z"
# A decimal float: digits with optional fraction and exponent, or NaN/Infinity,
# with an optional sign.
FLOAT_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)\z"


def strict_long(text: Column, pattern: str = SIGNED_ASCII_INT) -> Column:
    """64-bit integer from ASCII digits with an optional sign; null otherwise."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def strict_int(text: Column, pattern: str = SIGNED_ASCII_INT) -> Column:
    """32-bit integer from ASCII digits with an optional sign; null otherwise."""
    return F.when(text.rlike(pattern), text.try_cast("int"))


def strip_control_and_spaces(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020, as Java's ``trim`` does."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def strict_float(text: Column) -> Column:
    """32-bit float from a decimal literal, NaN or Infinity; surrounding spaces allowed.

    The text is cast straight to ``float`` so it rounds once, to the nearest float.
    """
    core = strip_control_and_spaces(text)
    return F.when(core.rlike(FLOAT_TEXT), core.try_cast("float"))


@lru_cache(maxsize=1)
def _unicode_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) paired with its ASCII digit."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def unicode_int(text: Column) -> Column:
    """32-bit integer from an optional sign and any Unicode decimal digits.

    Digits of any script count with their digit value; no spaces, fraction or
    exponent. Non-ASCII digits are mapped to ASCII with ``translate`` so the
    whole conversion stays in the JVM.
    """
    src, dst = _unicode_digit_table()
    ascii_text = F.translate(text, src, dst)
    return F.when(text.rlike(r"^[+-]?\p{Nd}+\z"), ascii_text.try_cast("int"))
