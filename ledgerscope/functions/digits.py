"""Leading digits of exact decimal amounts, for Benford screening."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_digit(amount: Column) -> Column:
    """First significant digit (1..9) of ``|amount|``; NULL for zero or NULL.

    Read from the decimal's own text, never from a binary float, so 0.07
    gives 7 and -95000.00 gives 9.
    """
    digit = F.regexp_extract(F.abs(amount).cast("string"), "[1-9]", 0)
    return F.when(digit != "", digit.cast("int"))


def first_two_digits(amount: Column) -> Column:
    """First two digits (10..99) of the integer part of ``|amount|``; NULL below 10."""
    whole = F.floor(F.abs(amount)).cast("decimal(38,0)").cast("string")
    return F.when(F.abs(amount) >= 10, F.substring(whole, 1, 2).cast("int"))
