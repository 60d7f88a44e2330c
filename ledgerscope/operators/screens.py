"""Screens for payments that deserve a second look.

Screens signal rows for investigation; they carry no pass or fail verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.controls import CheckResult

PAYMENT_KEY = ("vendor_id", "invoice_number", "amount")


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> list:
    return [left[k].eqNullSafe(right[k]) for k in keys]


def duplicate_payment_keys(clean: DataFrame, key=PAYMENT_KEY) -> DataFrame:
    """(vendor, invoice, amount) groups held by two or more eligible rows.

    Eligible rows have a vendor and an amount; NULL invoices match each other.
    Returns the key columns and ``occurrences``.
    """
    eligible = clean.where(F.col("vendor_id").isNotNull() & F.col("amount").isNotNull())
    return eligible.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def duplicate_payments(clean: DataFrame, key=PAYMENT_KEY) -> CheckResult:
    """Every eligible row sharing vendor, invoice and amount with another row.

    Dates, IDs and files play no part, so one posting exported twice forms a
    group.  The groups are counted with map-side partial aggregation and joined
    back with a NULL-safe semi join; adaptive execution splits a skewed vendor.
    """
    eligible = clean.where(F.col("vendor_id").isNotNull() & F.col("amount").isNotNull())
    groups = duplicate_payment_keys(clean, key).drop("occurrences")
    rows = eligible.join(groups, on=_null_safe_on(eligible, groups, key), how="left_semi")
    return CheckResult(
        "duplicate_payments", rows.withColumn("__issue", F.lit("duplicate_payment_candidate")), has_verdict=False
    )


def duplicate_payment_groups(clean: DataFrame, limit: int = 10) -> DataFrame:
    """The most repeated (vendor, invoice, amount) groups among rows with an amount.

    Unlike :func:`duplicate_payments`, NULL vendors are kept.  Ties are broken
    by the key ascending with NULLs last, so the top ``limit`` is deterministic;
    Spark runs this as a partial top-k per partition.
    """
    priced = clean.where(F.col("amount").isNotNull())
    groups = priced.groupBy(*PAYMENT_KEY).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return groups.orderBy(
        F.desc("occurrences"), *[F.col(k).asc_nulls_last() for k in PAYMENT_KEY]
    ).limit(limit)


def dated_payments(clean: DataFrame) -> DataFrame:
    """Distinct (ID, vendor, amount, date) of complete postings, with the calendar day as ``_day``."""
    return (
        clean.where(
            F.col("transaction_id").isNotNull()
            & (F.col("transaction_id") != "")
            & F.col("vendor_id").isNotNull()
            & F.col("amount").isNotNull()
            & F.col("txn_date").isNotNull()
        )
        .select("transaction_id", "vendor_id", "amount", "txn_date")
        .distinct()
        .withColumn("_day", F.to_date("txn_date"))
    )


def near_duplicate_payments(clean: DataFrame, window_days: int = 3) -> DataFrame:
    """Pairs of postings to one vendor for the same amount, dated at most
    ``window_days`` apart, under different transaction IDs.

    A range join expressed as an equi-join: days are cut into spans of
    ``window_days`` + 1, so a later partner lies in the same span or the next
    one.  The shuffle key is (vendor, amount, span), each tuple is sent three
    times whatever the window, and no group is paired all-by-all over its whole
    history.  The earlier date comes first; on equal dates the smaller ID does.
    """
    tuples = dated_payments(clean).withColumn("_span", F.floor(F.unix_date("_day") / F.lit(window_days + 1)))
    left = tuples.select(
        F.col("transaction_id").alias("first_id"),
        "vendor_id",
        "amount",
        F.col("txn_date").alias("first_date"),
        F.col("_day").alias("_first_day"),
        F.explode(F.array("_span", F.col("_span") + 1)).alias("_span"),
    )
    right = tuples.select(
        F.col("transaction_id").alias("second_id"),
        "vendor_id",
        "amount",
        F.col("txn_date").alias("second_date"),
        "_day",
        "_span",
    )
    pairs = left.join(right, on=["vendor_id", "amount", "_span"], how="inner").withColumn("_offset", F.datediff("_day", "_first_day")).where(
        (F.col("first_id") != F.col("second_id"))
        & F.col("_offset").between(0, window_days)
        & ((F.col("_offset") > 0) | (F.col("first_id") < F.col("second_id")))
    )
    return pairs.select(
        "vendor_id",
        "amount",
        "first_id",
        "first_date",
        "second_id",
        "second_date",
        F.col("_offset").cast("int").alias("days_apart"),
    )


def late_postings(clean: DataFrame, max_days: int = 30) -> DataFrame:
    """Cut-off test: rows exported more than ``max_days`` after their posting date."""
    days = F.datediff(F.to_date("exported_at"), F.to_date("txn_date"))
    return clean.where(F.col("txn_date").isNotNull() & (days > max_days)).select(
        "source_file",
        "line_no",
        "exported_at",
        "transaction_id",
        "vendor_id",
        "amount",
        "txn_date",
        days.cast("int").alias("days_late"),
    )


COMPARED = ("transaction_id", "vendor_id", "invoice_number", "txn_date", "amount", "currency", "gl_account", "description")


def reexport_changes(postings: DataFrame) -> DataFrame:
    """Lines of a re-exported file whose text changed between first and latest export.

    One grouped pass per (file, line): ``min_by``/``max_by`` pick the earliest
    and latest export's row with partial aggregation, so no line's history is
    gathered in one place.
    """
    row = F.struct(*[F.col(c) for c in COMPARED])
    per_line = postings.groupBy("source_file", "line_no").agg(
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.min_by(row, F.col("exported_at")).alias("_old"),
        F.max_by(row, F.col("exported_at")).alias("_new"),
    )
    changed = F.filter(
        F.array(
            *[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in COMPARED]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        per_line.where(F.col("first_exported_at") < F.col("last_exported_at"))
        .select(
            "source_file",
            F.col("line_no").cast("bigint").alias("line_no"),
            "first_exported_at",
            "last_exported_at",
            changed.alias("changed_columns"),
            F.col("_old.amount").alias("old_amount"),
            F.col("_new.amount").alias("new_amount"),
        )
        .where(F.size("changed_columns") > 0)
    )


def round_amount_payments(clean: DataFrame, unit: int = 100) -> DataFrame:
    """Postings for whole multiples of ``unit`` (at least one unit), a screen for
    estimates and unsupported payments.  ``round_to`` is the largest power of
    ten, from ``unit`` up, that divides the amount."""
    priced = clean.where(F.col("amount").isNotNull() & (F.abs("amount") >= unit) & (F.pmod(F.col("amount"), F.lit(unit)) == 0))
    powers = [unit * 10**i for i in range(0, 8)]
    round_to = F.lit(unit)
    for p in powers[1:]:
        round_to = F.when(F.pmod(F.col("amount"), F.lit(p)) == 0, F.lit(p)).otherwise(round_to)
    return priced.select(
        "source_file", "line_no", "exported_at", "transaction_id", "vendor_id", "gl_account", "amount", "txn_date",
        round_to.cast("bigint").alias("round_to"),
    )


def weekend_postings(clean: DataFrame) -> DataFrame:
    """Postings dated on a Saturday or Sunday, when no payment run is expected."""
    dated = clean.where(F.col("txn_date").isNotNull() & F.dayofweek("txn_date").isin(1, 7))
    return dated.select(
        "source_file", "line_no", "exported_at", "transaction_id", "vendor_id", "gl_account", "amount", "txn_date",
        F.date_format("txn_date", "EEEE").alias("weekday"),
    )
