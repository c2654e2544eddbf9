"""Typed telemetry records from raw vehicle JSON lines, entirely with JVM expressions.

A line is readable when, after optional leading whitespace, it starts with one
JSON object in double quotes (text after that object is ignored), whose keys
are all known telemetry keys and whose values have accepted JSON types:

* ``plate``: a JSON string, kept exactly; missing or null makes the line unreadable.
* flags: ``true``/``false``, the strings ``"true"``/``"false"``, or an integer
  (0 is false, anything else true); missing means false.
* numbers (32-bit): an integer, a number with a fraction (cut toward zero), or
  a string holding an integer; missing means 0.

Anything else is unreadable and becomes the placeholder row: plate ``unknown``,
flags false, numbers 0, ``parse_ok`` false.

Nearly all lines have one usual form, and their values are cut out of the text. Any
other line is parsed once into a struct of ``variant`` values, which keeps each
value's JSON type; ``schema_of_variant`` then selects the conversion.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACEHOLDER_PLATE = "unknown"

# JSON key on the wire and column name, in record order.
FLAG_FIELDS = [("engineWarning", "engine_warning"), ("airbagWarning", "airbag_warning"), ("hoodOpen", "hood_open")]
NUMBER_FIELDS = [("speed", "speed"), ("engineTemperature", "engine_temperature"), ("fuelLevel", "fuel_level")]
KNOWN_KEYS = ["plate"] + [k for k, _ in FLAG_FIELDS] + [k for k, _ in NUMBER_FIELDS]

#: A line as gateways usually write it: all keys in order, true or false, whole numbers, and no comma in the plate.
USUAL_LINE = (r'^\{"plate": "[^"\\,\x00-\x1F]*", ' + ", ".join(
    [f'"{k}": (true|false)' for k, _ in FLAG_FIELDS] + [f'"{k}": -?(0|[1-9][0-9]{{0,8}})' for k, _ in NUMBER_FIELDS]) + r"\}\z")

_VARIANT_STRUCT = "struct<" + ", ".join(f"{k}: variant" for k in KNOWN_KEYS) + ">"
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _number(v: Column, kind: Column) -> Column:
    """A 32-bit number field held in a variant; null when the value is not acceptable."""
    as_text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull(), F.lit(0))
        .when(kind.isin(_INTEGER_TYPES), F.try_variant_get(v, "$", "int"))
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"),
              F.try_variant_get(v, "$", "double").try_cast("int"))
        .when(kind == "STRING", F.when(as_text.rlike(r"^[+-]?[0-9]+\z"), as_text.try_cast("int")))
    )


def _flag(v: Column, kind: Column, line: Column, key: str) -> Column:
    """A flag field held in a variant; null when the value is not acceptable.

    A variant keeps an integer of more than 38 digits as a double, so its text decides.
    """
    as_text = F.try_variant_get(v, "$", "string")
    return (
        F.when(v.isNull(), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(kind == "STRING", F.when(as_text == "true", F.lit(True)).when(as_text == "false", F.lit(False)))
        .when(kind.isin(_INTEGER_TYPES) | kind.rlike(r"^DECIMAL\(\d+, ?0\)\z"),
              F.try_variant_get(v, "$", "decimal(38,0)") != 0)
        .when((kind == "DOUBLE") & line.rlike(rf'"{key}"\s*:\s*-?[1-9][0-9]{{38,}}\s*[,}}]'), F.lit(True))
    )


def unusual_lines(df: DataFrame, line_col: str) -> DataFrame:
    """Rows whose line is not of the usual form; all unreadable lines are among them."""
    return df.where(~F.coalesce(F.col(line_col).rlike(USUAL_LINE), F.lit(False)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used, and only where the result is needed."""
    return F.transform(F.array(value), use)[0]


def _unusual_fields(line: Column) -> Column:
    """A struct of the fields of a line in any form; a field is null when its value is not acceptable."""
    def kinds(found: Column) -> Column:
        return F.struct(found.alias("values"), *[F.schema_of_variant(found[k]).alias(k) for k in KNOWN_KEYS])

    def convert(kind: Column) -> Column:
        values = kind["values"]
        return F.struct(
            F.when(kind["plate"] == "STRING", F.try_variant_get(values["plate"], "$", "string")).alias("plate"),
            *[_flag(values[k], kind[k], line, k).alias(name) for k, name in FLAG_FIELDS],
            *[_number(values[k], kind[k]).alias(name) for k, name in NUMBER_FIELDS])

    return F.when(F.forall(F.json_object_keys(line), lambda k: k.isin(KNOWN_KEYS)),
                  _once(F.from_json(line, _VARIANT_STRUCT, _JSON_OPTIONS), lambda found: _once(kinds(found), convert)))


def _usual_fields(line: Column) -> list[Column]:
    """The fields of a line of the usual form. No plate there holds a quote, so each quoted key is found once."""
    number = {k: F.substring_index(line, f'"{k}": ', -1) for k, _ in NUMBER_FIELDS}
    return [F.substring_index(F.substring_index(line, '"', 4), '"', -1).alias("plate"),
            *[F.contains(line, F.lit(f'"{k}": true')).alias(name) for k, name in FLAG_FIELDS],
            *[F.rtrim(F.substring_index(number[k], ",", 1), F.lit("}")).cast("int").alias(name) for k, name in NUMBER_FIELDS]]


def parse_telemetry_lines(df: DataFrame, line_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns, then plate, the three flags, the three numbers and ``parse_ok``."""
    names = ["plate", *(name for _, name in FLAG_FIELDS + NUMBER_FIELDS)]
    line, usual, other = F.col("_line"), F.col("_usual"), F.col("_other")
    told = df.select(*keep, F.col(line_col).alias("_line"), F.coalesce(F.col(line_col).rlike(USUAL_LINE), F.lit(False)).alias("_usual"))
    parsed = told.select(*keep, "_line", "_usual", F.when(~usual, _unusual_fields(line)).alias("_other"))
    placeholder = [F.lit(PLACEHOLDER_PLATE), *[F.lit(False)] * len(FLAG_FIELDS), *[F.lit(0)] * len(NUMBER_FIELDS)]
    record = (
        F.when(usual, F.struct(*_usual_fields(line), F.lit(True).alias("parse_ok")))
        .when(reduce(Column.__and__, (other[name].isNotNull() for name in names)),
              F.struct(*(other[name].alias(name) for name in names), F.lit(True).alias("parse_ok")))
        .otherwise(F.struct(*(value.alias(name) for value, name in zip(placeholder, names)), F.lit(False).alias("parse_ok"))))
    # Filters on the fields can't move below a generator, so each line is parsed once.
    return parsed.select(*keep, F.inline(F.array(record)))
