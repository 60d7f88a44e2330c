"""Controls: the classic single-check cases plus NULL, blank and tolerance edges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerscope.operators import controls

LEDGER = "transaction_id string, vendor_id string, txn_date timestamp_ntz, amount decimal(18,2)"
D1, D2, D3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)


def test_completeness_fails_on_any_unreadable_critical_field(spark):
    whole = spark.createDataFrame([(f"P{i}", "V7", D3, Decimal(i)) for i in range(4)], LEDGER)
    undated = spark.createDataFrame([("P8", "V7", None, Decimal(3)), ("P9", "V8", D1, None)], LEDGER)
    assert controls.check_completeness(whole).passed() is True
    both = controls.check_completeness(whole.union(undated))
    assert both.passed() is False and {r.transaction_id for r in both.rows.collect()} == {"P8", "P9"}


def test_completeness_counts_row_once_and_blank_ids_present(spark):
    df = spark.createDataFrame([("T1", None, None, None), ("", "", D1, Decimal(1))], LEDGER)
    assert controls.check_completeness(df).count() == 1


def test_completeness_profile(spark):
    df = spark.createDataFrame([("T1", "V1", D1, Decimal(10)), ("T2", None, D2, None), ("T3", "V3", None, None)], LEDGER)
    got = {r.column_name: r.completeness_pct for r in controls.completeness_profile(df).collect()}
    assert got == {"transaction_id": 100.0, "vendor_id": 66.67, "txn_date": 66.67, "amount": 33.33}
    empty = spark.createDataFrame([], LEDGER)
    assert {r.completeness_pct for r in controls.completeness_profile(empty).collect()} == {None}


def test_every_posting_of_a_reused_id_is_listed(spark):
    rows = [("P5", f"V{i}", D2, Decimal(i)) for i in range(3)] + [("P6", "V0", D2, Decimal(0)), ("P7", "V0", D2, Decimal(0))]
    flagged = controls.check_uniqueness(spark.createDataFrame(rows, LEDGER)).rows.collect()
    assert sorted((r.transaction_id, r.vendor_id) for r in flagged) == [("P5", "V0"), ("P5", "V1"), ("P5", "V2")]


def test_uniqueness_ignores_null_and_is_case_sensitive(spark):
    rows = [(None, "V", D1, Decimal(1)), (None, "V", D1, Decimal(1)), ("t1", "V", D1, Decimal(1)), ("T1", "V", D1, Decimal(1)),
            ("", "V", D1, Decimal(1)), ("", "V", D2, Decimal(1))]
    flagged = controls.check_uniqueness(spark.createDataFrame(rows, LEDGER)).rows
    assert sorted(r.transaction_id for r in flagged.collect()) == ["", ""]


def test_postings_to_a_listed_vendor_are_no_orphans_however_often_it_is_listed(spark):
    df = spark.createDataFrame([("P1", "V3", D2, Decimal(4)), ("P2", "V3", D3, Decimal(5))], LEDGER)
    master = spark.createDataFrame([("V3", "Birch"), ("V3", "Birch Ltd"), ("V4", "Elm")], "vendor_id string, vendor_name string")
    assert controls.check_referential_integrity(df, master).passed() is True
    assert controls.check_referential_integrity(df, master.limit(0)).count() == 2


def test_referential_integrity_edges(spark):
    rows = [("T1", "v1", D1, Decimal(1)), ("T2", "", D1, Decimal(1)), ("T3", None, D1, Decimal(1)), ("T4", "V1", D1, Decimal(1))]
    master = spark.createDataFrame([("V1", "Acme"), (None, "Nobody")], "vendor_id string, vendor_name string")
    orphans = controls.check_referential_integrity(spark.createDataFrame(rows, LEDGER), master).rows
    assert sorted(r.transaction_id for r in orphans.collect()) == ["T1", "T2"]


def _recon(spark, ledger_rows, control_rows, tolerance="0.01"):
    ledger = spark.createDataFrame(ledger_rows, "gl_account string, amount decimal(18,2)")
    control = spark.createDataFrame(control_rows, "gl_account string, control_total string")
    return {r.gl_account: r for r in controls.reconcile(ledger, control, tolerance).collect()}


def test_variance_is_ledger_less_control(spark):
    detail = _recon(spark, [("7100", Decimal("12.34")), ("7100", Decimal("-2.00")), ("7200", Decimal(9))], [("7100", "10.30"), ("7200", "9")])
    assert (detail["7100"].variance, detail["7100"].reconciled) == (Decimal("0.04"), False)
    assert (detail["7200"].variance, detail["7200"].reconciled) == (Decimal("0.00"), True)


def test_a_control_total_beyond_the_type_is_an_error(spark):
    with pytest.raises(PySparkException, match="too large"):
        _recon(spark, [("7100", Decimal(1))], [("7100", "9" * 17 + ".00")])


def test_reconciliation_tolerance_is_inclusive(spark):
    detail = _recon(spark, [("A", Decimal("100.01")), ("B", Decimal("100.02"))], [("A", "100.00"), ("B", "100.00")])
    assert detail["A"].reconciled is True and detail["B"].reconciled is False


def test_reconciliation_one_side_and_null_account(spark):
    detail = _recon(
        spark,
        [("L", Decimal("5.00")), (None, Decimal("7.00")), ("N", None), ("6100-1 ", Decimal("1.00"))],
        [("C", "-3.50"), ("6100-1", "1.00")],
    )
    assert set(detail) == {"L", "N", "C", "6100-1 ", "6100-1"}
    assert detail["L"].control_total == Decimal("0.00") and detail["L"].actual_total == Decimal("5.00")
    assert detail["N"].actual_total == Decimal("0.00") and detail["N"].reconciled is True
    assert detail["C"].variance == Decimal("3.50")
    assert detail["6100-1"].reconciled is False


def test_reconciliation_repeated_control_account_fails(spark):
    with pytest.raises(PySparkException):
        _recon(spark, [("A", Decimal(1))], [("A", "1.00"), ("A", "2.00")])


def test_control_totals_must_be_plain_decimals(spark):
    for bad in ("1,000.00", "1.234", "abc", "1e3"):
        control = spark.createDataFrame([("A", bad)], "gl_account string, control_total string")
        with pytest.raises(PySparkException):
            controls.read_control_totals_strict(control).collect()
    ok = spark.createDataFrame([("0100", "-12.5"), ("0200", "7")], "gl_account string, control_total string")
    assert {r.gl_account: r.control_total for r in controls.read_control_totals_strict(ok).collect()} == {
        "0100": Decimal("-12.50"),
        "0200": Decimal("7.00"),
    }


def test_build_control_totals_ties_out(spark):
    ledger = spark.createDataFrame(
        [("A", Decimal("1.10")), ("A", Decimal("2.20")), ("B", None), (None, Decimal(9))], "gl_account string, amount decimal(18,2)"
    )
    totals = controls.build_control_totals(ledger).select("gl_account", F.col("control_total").cast("string").alias("control_total"))
    detail = controls.reconcile(ledger, totals)
    assert detail.where(~F.col("reconciled")).count() == 0
    assert detail.count() == 2


def test_check_summary_rows(spark):
    df = spark.createDataFrame([("T1", None, D1, Decimal(1))], LEDGER)
    row = controls.check_completeness(df).summary().collect()[0]
    assert (row.check_name, row.passed, row.issue_count) == ("completeness", False, 1)
