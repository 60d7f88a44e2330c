"""Mixed-style date text to timestamp, and timestamp back to export-style text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerscope.functions.text import strip_ws

ISO_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
SLASH_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
NAMED_PATTERN = r"^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$"


def _element(arr: Column, index: int) -> Column:
    return F.try_element_at(arr, F.lit(index))


def parse_date(col: Column, trimmed: bool = False) -> Column:
    """Parse export date text into ``timestamp_ntz``, day first.

    Whitespace is trimmed.  Shapes are tried in order and the first one naming a
    real calendar date wins: ISO ``yyyy-MM-dd`` with an optional ``HH:mm:ss``
    after a space or ``T`` (the time is kept), ``d/M/yyyy``, ``M/d/yyyy`` and
    ``d MMM yyyy`` with an English month in any case.  Years have exactly four
    digits and days and months one or two.  Anything else, including two-digit
    years, a bare year and impossible dates such as 31/02/2024, is NULL.

    A regular expression only checks each shape; the calendar check is Spark's
    own strict date parsing, so the whole parse stays a short native expression.
    Pass ``trimmed=True`` when the text is already stripped of whitespace.
    """
    text = col if trimmed else strip_ws(col)

    parts = F.split(text, "[ T]", 2)
    iso_date = F.try_to_date(_element(parts, 1), "y-M-d")
    clock = F.split(F.coalesce(_element(parts, 2), F.lit("00:00:00")), ":")
    hh, mi, ss = (_element(clock, i).cast("int") for i in (1, 2, 3))
    iso_ok = text.rlike(ISO_PATTERN) & iso_date.isNotNull() & (hh <= 23) & (mi <= 59) & (ss <= 59)
    iso_ts = F.when(
        iso_ok, F.make_timestamp_ntz(F.year(iso_date), F.month(iso_date), F.dayofmonth(iso_date), hh, mi, ss)
    )

    # Day first needs a month in the middle; skip that attempt when it is over 12.
    middle = _element(F.split(text, "/"), 2).cast("int")
    slash_date = F.when(
        text.rlike(SLASH_PATTERN),
        F.coalesce(F.when(middle <= 12, F.try_to_date(text, "d/M/y")), F.try_to_date(text, "M/d/y")),
    )
    named_date = F.when(text.rlike(NAMED_PATTERN), F.try_to_date(text, "d MMM y"))

    return F.coalesce(iso_ts, slash_date.cast("timestamp_ntz"), named_date.cast("timestamp_ntz"))


def parse_date_shapes(text: Column, shapes: tuple[str, ...]) -> Column:
    """Trimmed text read by the first of ``shapes`` that names a real date, as ``timestamp_ntz``.

    Shapes are made of ``d`` and ``M`` (one or two digits), ``MMM`` (English
    month), ``yy`` (exactly two digits, 2000 to 2099), ``yyyy`` and separators.
    """
    fields = {"yyyy": "[0-9]{4}", "yy": "[0-9]{2}", "MMM": "[A-Za-z]{3}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}
    attempts = [F.lit(None).cast("date")]
    for shape in shapes:
        parts = re.findall(r"[A-Za-z]+|[^A-Za-z]+", shape)
        unknown = [p for p in parts if p[0].isalpha() and p not in fields]
        if unknown:
            raise ValueError(f"date shape {shape!r} holds {unknown[0]!r}; use d, M, MMM, yy or yyyy")
        pattern = "".join(fields.get(p) or re.escape(p) for p in parts)
        form = "".join("y" if p == "yyyy" else p for p in parts)
        attempts.append(F.when(text.rlike(f"^{pattern}$"), F.try_to_date(text, form)))
    return F.coalesce(*attempts).cast("timestamp_ntz")


def date_text(ts: Column, style: Column | int) -> Column:
    """Render a timestamp's date in one of four export styles.

    0 ``yyyy-MM-dd``, 1 ``dd/MM/yyyy``, 2 ``dd MMM yyyy`` (English ``Mar``),
    3 ``MM/dd/yyyy``.
    """
    style = F.lit(style) if isinstance(style, int) else style
    return (
        F.when(style == 0, F.date_format(ts, "yyyy-MM-dd"))
        .when(style == 1, F.date_format(ts, "dd/MM/yyyy"))
        .when(style == 2, F.date_format(ts, "dd MMM yyyy"))
        .otherwise(F.date_format(ts, "MM/dd/yyyy"))
    )
