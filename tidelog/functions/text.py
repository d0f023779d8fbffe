"""Text decoding and cleanup of record payloads."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The C0 control characters U+0000-U+001F and DEL (U+007F): deleted by the clean read.
CONTROL_CHARACTERS = "".join(chr(c) for c in range(0x20)) + "\x7f"

# Everything outside printable ASCII (space U+0020 to tilde U+007E): deleted by the scrub.
NON_PRINTABLE_ASCII = "[^ -~]"


def utf8_text(value: Column) -> Column:
    """Bytes read as UTF-8 text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def scrub(text: Column) -> Column:
    """Delete every character outside U+0020-U+007E (tabs, newlines, controls and
    all non-ASCII letters go; nothing is replaced by a space). Idempotent."""
    return F.regexp_replace(text, NON_PRINTABLE_ASCII, "")


def strip_controls(text: Column) -> Column:
    """Delete the control characters U+0000-U+001F and U+007F, keep everything else."""
    return F.translate(text, CONTROL_CHARACTERS, "")


def without_controls(value: Column) -> Column:
    """UTF-8 text of bytes from which 0x00-0x1F and 0x7F are deleted first.

    A control byte inside a character would otherwise split it. Only bytes that are no
    valid UTF-8 need the detour over single bytes; elsewhere the order makes no difference.
    """
    text = value.cast("string")
    bytewise = F.encode(strip_controls(F.decode(value, "ISO-8859-1")), "ISO-8859-1")
    return F.when(F.is_valid_utf8(text), strip_controls(text)).otherwise(utf8_text(bytewise))


def is_blank(text: Column) -> Column:
    """True for empty or all-white-space text (JSON white space after control removal)."""
    return F.trim(text) == ""



@F.pandas_udf(StringType())
def _fold_names(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).lower())


def fold_name(name: Column) -> Column:
    """Name folded for spelling comparison: Unicode white space trimmed at both
    ends, NFC-normalised, lower-cased by Unicode rules.

    Spark has no Unicode normalisation function, so this is a vectorised pandas
    UDF; callers apply it to distinct names (after aggregating), not to every row.
    """
    return _fold_names(name)
