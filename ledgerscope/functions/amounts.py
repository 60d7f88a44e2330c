"""Money text to decimal, and decimal back to export-style money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscope.functions.text import strip_ws

# What may remain once currency symbols, thousands separators and parentheses
# are removed: an optionally signed decimal with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(col: Column, precision: int = 18, scale: int = 2, trimmed: bool = False) -> Column:
    """Parse export money text into ``decimal(precision, scale)``.

    Whitespace is trimmed and blank text is NULL.  Text wrapped in parentheses
    is a credit, so the parsed value is negated; the sign is decided before the
    symbols ``£ $ , ( )`` are dropped, which makes ``(-5)`` and ``$(5)`` positive.
    The rest must be a plain or exponent decimal, otherwise NULL.  The value is
    rounded half away from zero to ``scale`` places and is NULL when it does not
    fit the precision.  No binary float is involved at any step.  Pass
    ``trimmed=True`` when the text is already stripped of whitespace.
    """
    text = col if trimmed else strip_ws(col)
    negative = text.startswith("(") & text.endswith(")")
    body = strip_ws(F.translate(text, "£$,()", ""))
    value = F.when(body.rlike(NUMBER_PATTERN), body.try_cast(f"decimal({precision},{scale})"))
    return F.when(text != F.lit(""), F.when(negative, -value).otherwise(value))


def money_text(amount: Column, style: Column | int) -> Column:
    """Render a decimal amount in one of four export styles.

    0 ``£1,234.50``, 1 ``1,234.50``, 2 ``1234.50``, 3 the shortest plain decimal
    with at least one fraction digit (``1234.5``, ``9000.0``).  A negative
    amount puts the minus sign first (``-£1,234.50``).
    """
    style = F.lit(style) if isinstance(style, int) else style
    magnitude = F.abs(amount)
    grouped = F.format_number(magnitude, 2)
    plain = magnitude.cast("decimal(38,2)").cast("string")
    shortest = F.regexp_replace(plain, r"0$", "")
    body = (
        F.when(style == 0, F.concat(F.lit("£"), grouped))
        .when(style == 1, grouped)
        .when(style == 2, plain)
        .otherwise(shortest)
    )
    return F.concat(F.when(amount < 0, F.lit("-")).otherwise(F.lit("")), body)
