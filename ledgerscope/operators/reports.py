"""Audit reports: the flagged ledger, exceptions, KPIs and control summaries.

:func:`flag_ledger` adds one boolean column per row-level check to the clean
ledger.  Reports are then single aggregations or one ``explode`` over it,
instead of a separate scan per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.controls import CRITICAL, MONEY, any_null, master_keys, repeated_keys
from ledgerscope.operators.screens import PAYMENT_KEY, duplicate_payment_keys
from ledgerscope.operators.standardise import CLEAN_COLUMNS

# (flag column, __check tag, __issue value) for the row-level checks, in report order.
ROW_CHECKS = (
    ("_missing", "completeness", "missing_critical_field"),
    ("_dup_id", "uniqueness", "duplicate_transaction_id"),
    ("_orphan", "referential_integrity", "orphan_vendor_id"),
    ("_dup_payment", "duplicate_payments", "duplicate_payment_candidate"),
)
RECON_COLUMNS = ("control_total", "actual_total", "variance", "reconciled")
EXCEPTION_COLUMNS = CLEAN_COLUMNS + RECON_COLUMNS + ("__issue", "__check")


def flag_ledger(clean: DataFrame, vendors_clean: DataFrame) -> DataFrame:
    """The clean ledger with ``_missing``, ``_dup_id``, ``_orphan`` and ``_dup_payment``.

    Each flag comes from a left join with a key set that is itself an
    aggregate (repeated IDs, master IDs, repeated payment keys), so no join
    multiplies ledger rows.
    """
    dup_ids = repeated_keys(clean).withColumn("_dup_id", F.lit(True))
    known = master_keys(vendors_clean).withColumn("_known", F.lit(True))
    pay = duplicate_payment_keys(clean).drop("occurrences")
    pay = pay.select(*[F.col(k).alias(f"_p_{k}") for k in PAYMENT_KEY]).withColumn("_dup_payment", F.lit(True))

    flagged = clean.join(dup_ids, on="transaction_id", how="left").join(known, on="vendor_id", how="left")
    pay_on = [flagged[k].eqNullSafe(pay[f"_p_{k}"]) for k in PAYMENT_KEY]
    eligible = F.col("vendor_id").isNotNull() & F.col("amount").isNotNull()
    flagged = flagged.join(pay, on=pay_on, how="left")
    return flagged.select(
        *clean.columns,
        any_null(CRITICAL).alias("_missing"),
        F.coalesce(F.col("_dup_id"), F.lit(False)).alias("_dup_id"),
        (F.col("vendor_id").isNotNull() & F.col("_known").isNull()).alias("_orphan"),
        (eligible & F.coalesce(F.col("_dup_payment"), F.lit(False))).alias("_dup_payment"),
    )


def exceptions_report(flagged: DataFrame, breaks: DataFrame) -> DataFrame:
    """Every failed (row, check) pair plus every unreconciled account.

    A ledger row appears once per check it fails; reconciliation rows carry the
    account columns and a NULL ``__issue``.  The schema is fixed even when
    nothing fails.
    """
    tags = F.filter(
        F.array(
            *[
                F.when(F.col(flag), F.struct(F.lit(issue).alias("issue"), F.lit(check).alias("check")))
                for flag, check, issue in ROW_CHECKS
            ]
        ),
        lambda x: x.isNotNull(),
    )
    ledger_rows = flagged.select(*CLEAN_COLUMNS, F.explode(tags).alias("_t")).select(
        *CLEAN_COLUMNS,
        F.lit(None).cast(MONEY).alias("control_total"),
        F.lit(None).cast(MONEY).alias("actual_total"),
        F.lit(None).cast(MONEY).alias("variance"),
        F.lit(None).cast("boolean").alias("reconciled"),
        F.col("_t.issue").alias("__issue"),
        F.col("_t.check").alias("__check"),
    )
    types = dict(flagged.select(*CLEAN_COLUMNS).dtypes)
    account_rows = breaks.select(
        *[
            (F.col("gl_account") if c == "gl_account" else F.lit(None).cast(types[c])).alias(c)
            for c in CLEAN_COLUMNS
        ],
        *[F.col(c) for c in RECON_COLUMNS],
        F.lit(None).cast("string").alias("__issue"),
        F.lit("reconciliation").alias("__check"),
    )
    return ledger_rows.unionByName(account_rows)


def check_counts(flagged: DataFrame) -> DataFrame:
    """One row: ledger totals and the flagged-row count of each row-level check."""
    return flagged.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_spend"),
        F.countDistinct("vendor_id").alias("distinct_vendors"),
        F.count_if("_missing").alias("missing_field_rows"),
        F.count_if("_dup_id").alias("duplicate_ids"),
        F.count_if("_orphan").alias("orphan_vendor_rows"),
        F.count_if("_dup_payment").alias("duplicate_payment_candidates"),
    )


def kpis(flagged: DataFrame, breaks: DataFrame, benford: DataFrame) -> DataFrame:
    """One row of headline measures for dashboards."""
    n_breaks = breaks.agg(F.count(F.lit(1)).alias("reconciliation_breaks"))
    stats = benford.select(F.col("mad").alias("benford_mad"), F.col("conformity").alias("benford_conformity"))
    return (
        check_counts(flagged)
        .crossJoin(n_breaks)
        .crossJoin(stats)
        .select(
            F.col("total_transactions").cast("bigint"),
            "total_spend",
            F.col("distinct_vendors").cast("bigint"),
            F.col("missing_field_rows").cast("bigint"),
            F.col("duplicate_ids").cast("bigint"),
            F.col("orphan_vendor_rows").cast("bigint"),
            F.col("reconciliation_breaks").cast("bigint"),
            F.col("duplicate_payment_candidates").cast("bigint"),
            "benford_mad",
            "benford_conformity",
        )
    )


def control_summary(flagged: DataFrame, breaks: DataFrame) -> DataFrame:
    """Six rows: verdict and issue count per control and screen, and the exception total."""
    counts = check_counts(flagged).crossJoin(breaks.agg(F.count(F.lit(1)).alias("reconciliation_breaks")))
    entries = [
        ("completeness", "missing_field_rows", True),
        ("uniqueness", "duplicate_ids", True),
        ("referential_integrity", "orphan_vendor_rows", True),
        ("reconciliation", "reconciliation_breaks", True),
        ("duplicate_payments", "duplicate_payment_candidates", False),
    ]
    total = sum(F.col(c) for _, c, _ in entries)
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            (F.col(col) == 0 if verdict else F.lit(None).cast("boolean")).alias("passed"),
            F.col(col).cast("bigint").alias("issue_count"),
        )
        for name, col, verdict in entries
    ]
    rows.append(
        F.struct(
            F.lit("exceptions").alias("check_name"),
            F.lit(None).cast("boolean").alias("passed"),
            total.cast("bigint").alias("issue_count"),
        )
    )
    return counts.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def exception_counts(report: DataFrame) -> DataFrame:
    """Report rows per ``__check`` and per ``__issue`` (NULL issue included), in one grouping-sets pass."""
    grouped = report.groupingSets([["__check"], ["__issue"]], "__check", "__issue").agg(
        F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_gid")
    )
    by_check = F.col("_gid") == 1
    return grouped.select(
        F.when(by_check, F.lit("check")).otherwise(F.lit("issue")).alias("level"),
        F.when(by_check, F.col("__check")).otherwise(F.col("__issue")).alias("name"),
        F.col("rows").cast("bigint"),
    )


def exception_detail(report: DataFrame, checks=None, issues=None, accounts=None, files=None) -> DataFrame:
    """Report rows meeting every given list filter, as dashboard slicers would.

    An absent filter keeps everything; NULL never matches a list.
    """
    out = report
    for col, values in (("__check", checks), ("__issue", issues), ("gl_account", accounts), ("source_file", files)):
        if values is not None:
            out = out.where(F.col(col).isin(list(values)))
    return out.select(
        "transaction_id", "vendor_id", "invoice_number", "txn_date", "amount", "gl_account", "source_file", "__check", "__issue"
    )


def vendor_exception_profile(flagged: DataFrame) -> DataFrame:
    """Per non-NULL vendor ID: postings, spend and rows flagged by each check."""
    return (
        flagged.where(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_txns"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("total_spend"),
            F.count_if("_missing").cast("bigint").alias("missing_rows"),
            F.count_if("_dup_id").cast("bigint").alias("duplicate_id_rows"),
            F.count_if("_dup_payment").cast("bigint").alias("duplicate_payment_rows"),
            F.bool_or("_orphan").alias("is_orphan"),
        )
    )


def account_exception_summary(detail: DataFrame, flagged: DataFrame) -> DataFrame:
    """Reconciliation result per account beside its exception-row counts."""
    per_account = (
        flagged.where(F.col("gl_account").isNotNull())
        .groupBy("gl_account")
        .agg(
            F.count_if("_missing").alias("missing_rows"),
            F.count_if("_dup_id").alias("duplicate_id_rows"),
            F.count_if("_orphan").alias("orphan_rows"),
            F.count_if("_dup_payment").alias("duplicate_payment_rows"),
        )
    )
    counts = ("missing_rows", "duplicate_id_rows", "orphan_rows", "duplicate_payment_rows")
    return detail.join(per_account, on="gl_account", how="left").select(
        "gl_account",
        "control_total",
        "actual_total",
        "variance",
        "reconciled",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
