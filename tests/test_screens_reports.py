"""Screens and reports over a small hand-built clean ledger with odd rows."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerscope.operators import analytics, controls, reports, screens

CLEAN = (
    "transaction_id string, vendor_id string, invoice_number string, txn_date timestamp_ntz, amount decimal(18,2), "
    "currency string, gl_account string, description string, source_file string, line_no bigint, exported_at timestamp_ntz"
)
E = dt.datetime(2024, 3, 1)


def d(day):
    return dt.datetime(2024, 1, day)


def _clean(spark):
    rows = [
        ("T1", "V1", "INV-1", d(1), Decimal("10.00"), "GBP", "6000", "x", "f", 1, E),
        ("T2", "V1", "INV-1", d(3), Decimal("10.00"), "GBP", "6000", "x", "f", 2, E),
        ("T3", "V1", None, d(5), Decimal("20.00"), "GBP", "6100", "x", "f", 3, E),
        ("T4", "V1", None, d(9), Decimal("20.00"), "GBP", "6100", "x", "f", 4, E),
        ("T5", None, "INV-9", d(2), Decimal("30.00"), "GBP", None, "x", "f", 5, E),
        ("T6", None, "INV-9", d(2), Decimal("30.00"), "GBP", "6000", "x", "f", 6, E),
        ("T6", "V9", "INV-7", None, None, "GBP", "6000", "x", "g", 1, E),
        ("", "V2", "INV-3", d(4), Decimal("5.00"), "GBP", "6000", "x", "g", 2, E),
    ]
    return spark.createDataFrame(rows, CLEAN)


def _vendors(spark):
    return spark.createDataFrame([("V1", "One", "IT"), ("V2", "Two", None), (None, "Nil", "IT")], "vendor_id string, vendor_name string, category string")


def test_duplicate_payments_null_invoice_matches(spark):
    rows = screens.duplicate_payments(_clean(spark)).rows.collect()
    assert sorted(r.transaction_id for r in rows) == ["T1", "T2", "T3", "T4"]


def test_duplicate_payment_groups_keep_null_vendors(spark):
    groups = screens.duplicate_payment_groups(_clean(spark)).collect()
    assert [(g.vendor_id, g.invoice_number, g.occurrences) for g in groups] == [
        ("V1", "INV-1", 2), ("V1", None, 2), (None, "INV-9", 2)
    ]


def _near_brute_force(rows, window=3):
    tuples = {(r.transaction_id, r.vendor_id, r.amount, r.txn_date) for r in rows
              if r.transaction_id and r.vendor_id is not None and r.amount is not None and r.txn_date is not None}
    pairs = set()
    for a, b in itertools.permutations(tuples, 2):
        if a[1] == b[1] and a[2] == b[2] and a[0] != b[0]:
            gap = (b[3].date() - a[3].date()).days
            if 0 <= gap <= window and (gap > 0 or a[0] < b[0]):
                pairs.add((a[1], a[2], a[0], a[3], b[0], b[3], gap))
    return pairs


def test_near_duplicates_match_brute_force(spark):
    clean = _clean(spark)
    got = {tuple(r) for r in screens.near_duplicate_payments(clean).collect()}
    assert got == _near_brute_force(clean.collect())
    assert {(p[2], p[4]) for p in got} == {("T1", "T2")}


def test_flagged_ledger_and_exceptions(spark):
    clean, vendors = _clean(spark), _vendors(spark)
    flagged = reports.flag_ledger(clean, vendors)
    detail = controls.reconcile(clean, spark.createDataFrame([("6000", "10.00")], "gl_account string, control_total string"))
    breaks = controls.reconciliation_breaks(detail).rows
    report = reports.exceptions_report(flagged, breaks)
    counts = {(c, i): n for c, i, n in report.groupBy("__check", "__issue").count().collect()}
    expected = {
        ("completeness", "missing_critical_field"): controls.check_completeness(clean).count(),
        ("uniqueness", "duplicate_transaction_id"): controls.check_uniqueness(clean).count(),
        ("referential_integrity", "orphan_vendor_id"): controls.check_referential_integrity(clean, vendors).count(),
        ("duplicate_payments", "duplicate_payment_candidate"): screens.duplicate_payments(clean).count(),
        ("reconciliation", None): breaks.count(),
    }
    assert counts == {k: v for k, v in expected.items() if v}
    t6 = report.where((F.col("transaction_id") == "T6") & (F.col("source_file") == "g")).select("__check").collect()
    assert sorted(r[0] for r in t6) == ["completeness", "referential_integrity", "uniqueness"]


def test_exceptions_report_schema_fixed_when_clean(spark):
    clean = _clean(spark).where("transaction_id = 'T1'")
    vendors = _vendors(spark)
    flagged = reports.flag_ledger(clean, vendors)
    breaks = controls.reconciliation_breaks(controls.reconcile(clean, controls.build_control_totals(clean).withColumn("control_total", F.col("control_total").cast("string")))).rows
    report = reports.exceptions_report(flagged, breaks)
    assert report.count() == 0
    assert report.columns[-2:] == ["__issue", "__check"] and len(report.columns) == 17


def test_kpis_and_summaries(spark):
    clean, vendors = _clean(spark), _vendors(spark)
    flagged = reports.flag_ledger(clean, vendors)
    detail = controls.reconcile(clean, spark.createDataFrame([("6000", "10.00")], "gl_account string, control_total string"))
    breaks = controls.reconciliation_breaks(detail).rows
    stats = spark.createDataFrame([(0.1, "nonconformity")], "mad double, conformity string")
    k = reports.kpis(flagged, breaks, stats).collect()[0]
    assert (k.total_transactions, k.total_spend, k.distinct_vendors) == (8, Decimal("125.00"), 3)
    assert (k.missing_field_rows, k.duplicate_ids, k.orphan_vendor_rows, k.duplicate_payment_candidates) == (3, 2, 1, 4)
    summary = {r.check_name: (r.passed, r.issue_count) for r in reports.control_summary(flagged, breaks).collect()}
    assert summary["completeness"] == (False, 3) and summary["duplicate_payments"] == (None, 4)
    assert summary["exceptions"][1] == 3 + 2 + 1 + 4 + k.reconciliation_breaks
    report = reports.exceptions_report(flagged, breaks)
    counts = reports.exception_counts(report).collect()
    for level in ("check", "issue"):
        assert sum(r.rows for r in counts if r.level == level) == report.count()
    assert all(r.rows > 0 for r in counts)
    assert {r.name for r in counts if r.level == "issue"} >= {None}


def test_exception_detail_filters(spark):
    clean, vendors = _clean(spark), _vendors(spark)
    report = reports.exceptions_report(reports.flag_ledger(clean, vendors), controls.reconciliation_breaks(
        controls.reconcile(clean, spark.createDataFrame([], "gl_account string, control_total string"))).rows)
    picked = reports.exception_detail(report, checks=["uniqueness"], accounts=["6000"]).collect()
    assert {r.transaction_id for r in picked} == {"T6"} and len(picked) == 2


def test_spend_queries(spark):
    clean, vendors = _clean(spark), _vendors(spark)
    top = analytics.top_vendor_spend(clean, vendors).collect()
    assert [(r.vendor_name, r.total_spend, r.n_txns) for r in top] == [("One", Decimal("60.00"), 4), ("Two", Decimal("5.00"), 1)]
    running = analytics.account_running_total(clean).collect()
    assert running[0].gl_account is None and running[-1].running_total == Decimal("125.00")
    monthly = analytics.monthly_spend(clean).collect()
    assert [(r.month, r.total_spend) for r in monthly] == [("2024-01", Decimal("125.00"))]
    cats = {r.category: (r.n_txns, r.n_vendors) for r in analytics.category_spend(clean, vendors).collect()}
    assert cats == {"IT": (4, 1), None: (1, 1)}


def test_late_postings(spark):
    clean = _clean(spark)
    late = screens.late_postings(clean, max_days=58).collect()
    assert {r.transaction_id for r in late} == {"T1", "T5", "T6"} and all(r.days_late > 58 for r in late)
