"""Control testing: seed known defects into a copy of a ledger, and render
typed columns as messy export text.

Rules are keyed on the numeric part ``k`` of transaction IDs of the form
``T`` followed by digits, with no randomness, so results do not depend on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import date_text, money_text
from ledgerscope.operators.standardise import CLEAN_COLUMNS

NUMBERED_ID = r"^T([0-9]+)$"


def _with_key(clean: DataFrame) -> DataFrame:
    numbered = clean.where(F.col("transaction_id").rlike(NUMBERED_ID))
    digits = F.regexp_extract("transaction_id", NUMBERED_ID, 1)
    return numbered.withColumn("_k", digits.cast("decimal(38,0)"))


def _mod(m: int):
    return F.pmod(F.col("_k"), F.lit(m)).cast("int")


def inject_defects(clean: DataFrame) -> DataFrame:
    """Overwrite fields and append reposts, reused IDs and exact copies by key rules.

    Overwrites (first matching rule per column): k%251=6 NULL vendor;
    k%127=4 vendor's first character becomes ``X``; k%268=1 NULL invoice;
    k%337=7 NULL date; k%167=5 NULL amount; k%83=8 amount 9500.00; amount rules
    skip accounts starting ``69``.  Copies of the overwritten rows: k%67=1
    (account not ``69``) reposted as ``R`` + digits, dated k%4 days later;
    k%211=2 (account not ``69``, amount present) amount plus 1; k%307=3 an
    exact copy.  Returns the overwritten rows plus the copies.
    """
    keyed = _with_key(clean)
    protected = F.coalesce(F.col("gl_account").startswith("69"), F.lit(False))
    vendor = (
        F.when(_mod(251) == 6, F.lit(None).cast("string"))
        .when(_mod(127) == 4, F.concat(F.lit("X"), F.expr("substring(vendor_id, 2)")))
        .otherwise(F.col("vendor_id"))
    )
    invoice = F.when(_mod(268) == 1, F.lit(None).cast("string")).otherwise(F.col("invoice_number"))
    txn_date = F.when(_mod(337) == 7, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("txn_date"))
    amount = (
        F.when(~protected & (_mod(167) == 5), F.lit(None).cast("decimal(18,2)"))
        .when(~protected & (_mod(83) == 8), F.lit("9500.00").cast("decimal(18,2)"))
        .otherwise(F.col("amount"))
    )
    fields = {"vendor_id": vendor, "invoice_number": invoice, "txn_date": txn_date, "amount": amount}
    base = keyed.select(*[fields.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS], "_k", protected.alias("_protected"))

    def row(**changed):
        return F.struct(*[changed.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS])

    repost = row(
        transaction_id=F.regexp_replace("transaction_id", "^T", "R"),
        txn_date=(F.col("txn_date") + F.make_interval(days=_mod(4))).cast("timestamp_ntz"),
    )
    reused = row(amount=(F.col("amount") + 1).cast("decimal(18,2)"))
    # One pass: each row becomes itself and the copies its key asks for.
    rows = F.array(
        row(),
        F.when(~F.col("_protected") & (_mod(67) == 1), repost),
        F.when(~F.col("_protected") & (_mod(211) == 2) & F.col("amount").isNotNull(), reused),
        F.when(_mod(307) == 3, row()),
    )
    return base.select(F.inline(F.array_compact(rows)))


def render_dirty_export(clean: DataFrame) -> DataFrame:
    """Typed amount and date rendered as export text in rotating styles.

    Money style by k%4 (``£1,234.50``, ``1,234.50``, ``1234.50``, ``1234.5``);
    date style by (k div 4)%4 (``yyyy-MM-dd``, ``dd/MM/yyyy``, ``dd MMM yyyy``,
    ``MM/dd/yyyy``).  Parsing the text back gives the amount, and the date
    except month-first text with a day of 12 or less.
    """
    keyed = _with_key(clean).where(F.col("amount").isNotNull() & F.col("txn_date").isNotNull())
    money_style = _mod(4)
    date_style = F.pmod(F.floor(F.col("_k") / 4), F.lit(4)).cast("int")
    return keyed.select(
        "source_file",
        "line_no",
        "exported_at",
        "transaction_id",
        "amount",
        "txn_date",
        money_text(F.col("amount"), money_style).alias("amount_text"),
        date_text(F.col("txn_date"), date_style).alias("date_text"),
    )
