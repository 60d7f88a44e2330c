"""Vendor name cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscope.functions.text import collapse_ws

# Split points: just before a letter that follows a non-letter.
WORD_START = r"(?<=\P{L})(?=\p{L})"


def title_case(col: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter.

    Every other letter is lower-cased and other characters are unchanged, so
    ``o'brien-smith LLP`` becomes ``O'Brien-Smith Llp`` and ``3m co`` ``3M Co``.
    """
    # Split before changing case: lower-casing a dotted capital I adds a mark
    # that is no letter, and the upper case of a sharp s is two letters.
    def capital(piece: Column) -> Column:
        first, rest = F.upper(F.substring(piece, 1, 1)), F.translate(F.substring(piece, 2, 1 << 30), "\u0130", "i")
        return F.concat(F.substring(first, 1, 1), F.lower(F.substring(first, 2, 2)), F.lower(rest))

    capitalised = F.transform(F.split(col, WORD_START), capital)
    return F.when(col.isNotNull(), F.array_join(capitalised, ""))


def clean_name(col: Column) -> Column:
    """Collapse whitespace runs to one space, trim, then title-case."""
    return title_case(collapse_ws(col))
