"""Typed access to JSON values held as Spark VARIANT.

Change events are parsed with ``from_json`` into VARIANT leaves, which keep the
JSON type of every member. The helpers here turn a variant into a typed column
following the rules used across the jobs:

* *text*: a JSON string as is; a JSON number as its decimal text (``1.50`` gives
  ``1.5``); any other type is null.
* *number*: only JSON numbers; quoted numbers are null.
* *integer*: only integral JSON numbers (no fraction or exponent).
* *numeric*: a JSON number, or a string that reads wholly as a decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_TYPES = ("DOUBLE", "FLOAT")
#: Whole numbers beyond 64 bits.
LONG_INTEGER_TYPE = r"^DECIMAL\((19|[23]\d),0\)$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def member(v: Column, path: str) -> Column:
    """Sub-value at a JSON path (``$.a.b``; use ``$["$oid"]`` for names with ``$``)."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column) -> Column:
    """JSON type name: null, string, integer, number, boolean, object, array; SQL NULL if absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "STRING", "string")
        .when(s.isin(*INTEGER_TYPES), "integer")
        .when(s.isin(*FLOAT_TYPES) | s.startswith("DECIMAL"), "number")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("other")
    )


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_present(v: Column) -> Column:
    """Member present with a non-null JSON value."""
    return v.isNotNull() & ~F.is_variant_null(v)


def as_string(v: Column) -> Column:
    """A JSON string's value, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """JSON string as is, JSON number as decimal text, anything else null."""
    s = F.schema_of_variant(v)
    return (
        F.when(s == "STRING", F.try_variant_get(v, "$", "string"))
        .when(s.isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint").cast("string"))
        .when(s.rlike(LONG_INTEGER_TYPE), F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
        .when(s.isin(*FLOAT_TYPES) | s.startswith("DECIMAL"), F.try_variant_get(v, "$", "double").cast("string"))
    )


def as_number(v: Column) -> Column:
    """A JSON number as double, else null (quoted numbers are null)."""
    s = F.schema_of_variant(v)
    return F.when(
        s.isin(*INTEGER_TYPES) | s.isin(*FLOAT_TYPES) | s.startswith("DECIMAL"),
        F.try_variant_get(v, "$", "double"),
    )


def as_money(v: Column, precision: int = 38, scale: int = 2) -> Column:
    """A JSON number taken exactly to cents (decimal), else null."""
    s = F.schema_of_variant(v)
    return F.when(
        s.isin(*INTEGER_TYPES) | s.isin(*FLOAT_TYPES) | s.startswith("DECIMAL"),
        F.try_variant_get(v, "$", f"decimal({precision},{scale})"),
    )


def as_integer(v: Column) -> Column:
    """An integral JSON number as bigint, else null."""
    return F.when(F.schema_of_variant(v).isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def as_integer_or_text(v: Column) -> Column:
    """An integral JSON number, or a string of decimal digits, as bigint."""
    s = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(s.isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
        .when((s == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    )


def as_numeric(v: Column) -> Column:
    """A JSON number, or text reading wholly as a decimal number, as double."""
    s = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(s.isin(*INTEGER_TYPES) | s.isin(*FLOAT_TYPES) | s.startswith("DECIMAL"), F.try_variant_get(v, "$", "double"))
        .when((s == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )


def usable_anomaly(value: Column) -> Column:
    """Anomaly readings use NaN and values at or below -999 as missing markers."""
    return F.when(~F.isnan(value) & (value > -999), value)


def to_json_text(v: Column) -> Column:
    """Compact JSON text of a variant (null stays null)."""
    return F.to_json(v)


# Appended after the text when checking it holds exactly one JSON value; the
# parser stops after the first complete value, so text after the value would
# otherwise go unnoticed. The marker is a JSON string with an escaped control
# character, which ordinary text does not contain.
_END_MARKER = '"\\u0001end-of-value\\u0001"'


def strict_json(text: Column) -> Column:
    """The JSON value of ``text`` as VARIANT when ``text`` is exactly one JSON value
    with only white space around it; null for empty text, cut-off JSON or
    anything after the value."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.lit(_END_MARKER), F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    marker_ok = F.try_variant_get(wrapped, "$[1]", "string") == "\u0001end-of-value\u0001"
    return F.when((F.size(items) == 2) & marker_ok, F.try_variant_get(wrapped, "$[0]", "variant"))
