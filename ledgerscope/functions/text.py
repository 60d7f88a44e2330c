"""Whitespace and placeholder handling for exported text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: the White_Space property (space, tab, line breaks,
# no-break spaces), every separator (Zs, Zl, Zp) and the ASCII information
# separators U+001C..U+001F, which Python's str.strip also removes.
WS_CLASS = r"[\p{IsWhite_Space}\p{Z}\x{1C}-\x{1F}]"
# The same set as characters, by rule: every code point Python counts as space.
WS_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Cell texts that exports use for "no value"; read as NULL on ingestion.
NULL_TOKENS = ("N/A", "NA", "NULL", "null", "NaN", "nan", "None", "#N/A")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.btrim(col, F.lit(WS_CHARS))


def collapse_ws(col: Column) -> Column:
    """Replace every run of Unicode whitespace with one space, then strip."""
    return strip_ws(F.regexp_replace(col, rf"{WS_CLASS}+", " "))


def is_blank(col: Column) -> Column:
    """True when the text is NULL or only whitespace."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))


def null_tokens(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL for an empty cell or a cell exactly equal to a placeholder token."""
    return F.when((col == F.lit("")) | col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)
