"""Parsing raw dump text into typed values with JVM-side expressions only.

All parsers are total: malformed text becomes NULL instead of raising, so
they are safe with ANSI mode on and keep whole-stage code generation intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dumps write a missing value as a backslash followed by a capital N.
MISSING_MARKER = "\\N"

_INT_TEXT = r"^[0-9]{1,9}\z"
_DECIMAL_TEXT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def present(raw: Column) -> Column:
    """The text itself, or NULL when it is NULL, empty or the missing marker."""
    return F.nullif(F.nullif(raw, F.lit("")), F.lit(MISSING_MARKER))


def parse_int(raw: Column) -> Column:
    """One to nine ASCII digits as an int (leading zeros allowed), else NULL."""
    return F.when(raw.rlike(_INT_TEXT), raw.try_cast("int"))


def parse_double(raw: Column) -> Column:
    """Digits with at most one decimal point as a double, else NULL."""
    return F.when(raw.rlike(_DECIMAL_TEXT), raw.try_cast("double"))


def parse_flag(raw: Column) -> Column:
    """``1`` as true, ``0`` as false, anything else NULL."""
    return F.when(raw == "1", F.lit(True)).when(raw == "0", F.lit(False))


def split_list(raw: Column) -> Column:
    """Split a comma list without trimming; a missing field stays NULL."""
    return F.split(present(raw), ",")


PARSERS = {
    "text": present,
    "int": parse_int,
    "double": parse_double,
    "flag": parse_flag,
    "list": split_list,
}


def is_missing_text(raw: Column) -> Column:
    """True when a raw field is NULL, empty or the missing marker."""
    return raw.isNull() | (raw == "") | (raw == MISSING_MARKER)
