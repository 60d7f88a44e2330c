"""Column expressions used by the operators: parsers, cleaners and digit readers.

Each function takes and returns a :class:`pyspark.sql.Column`, so it runs inside
whole-stage code generation on the executors.
"""

from ledgerscope.functions.amounts import parse_amount, money_text
from ledgerscope.functions.dates import parse_date, date_text
from ledgerscope.functions.digits import first_digit, first_two_digits
from ledgerscope.functions.names import clean_name, title_case
from ledgerscope.functions.text import is_blank, null_tokens, strip_ws

__all__ = [
    "clean_name",
    "date_text",
    "first_digit",
    "first_two_digits",
    "is_blank",
    "money_text",
    "null_tokens",
    "parse_amount",
    "parse_date",
    "strip_ws",
    "title_case",
]
