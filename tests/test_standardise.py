"""Standardisation of ledger lines and the vendor master."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerscope.operators import standardise

RAW = (
    "transaction_id string, vendor_id string, invoice_number string, txn_date string, amount string, currency string, "
    "gl_account string, description string, source_file string, line_no bigint, exported_at timestamp_ntz"
)
E1, E2 = dt.datetime(2024, 1, 10), dt.datetime(2024, 2, 10)


def _ledger(spark):
    rows = [
        (" T1", "V1 ", "INV-1", "2024-01-02", "£1,000.00", "GBP", "6000", "a", "f1.csv", 1, E1),
        (" T1", "V1 ", "INV-1", "2024-01-02", "£1,000.00", "GBP", "6000", "a", "f1.csv", 1, E1),
        ("T2", "   ", "INV-2", "TBC", "N/A", "GBP", "6000", "b", "f1.csv", 2, E1),
        ("T2", "   ", "INV-2", "TBC", "N/A", "GBP", "6000", "b", "f1.csv", 2, E2),
        ("T3", None, None, None, None, None, None, None, "f2.csv", 1, E1),
    ]
    return spark.createDataFrame(rows, RAW)


def test_clean_transactions_keeps_bad_rows_and_drops_exact_repeats(spark):
    clean = standardise.clean_transactions(_ledger(spark)).collect()
    assert len(clean) == 4
    first = [r for r in clean if r.transaction_id == "T1"][0]
    assert (first.vendor_id, first.amount, first.txn_date) == ("V1", Decimal("1000.00"), dt.datetime(2024, 1, 2))
    blanks = [r for r in clean if r.transaction_id == "T2"]
    assert len(blanks) == 2 and all(r.vendor_id == "" and r.amount is None and r.txn_date is None for r in blanks)


def test_cleaning_summary(spark):
    row = standardise.cleaning_summary(_ledger(spark)).collect()[0]
    assert row.asDict() == {
        "rows_in": 5, "exact_duplicates_removed": 1, "rows_out": 4, "null_amount": 3, "null_date": 3, "null_vendor_id": 1,
    }
    empty = standardise.cleaning_summary(spark.createDataFrame([], RAW)).collect()[0]
    assert set(empty.asDict().values()) == {0}


def test_trim_keys_keeps_repeats(spark):
    rows = standardise.trim_keys(_ledger(spark)).collect()
    assert len(rows) == 5 and {r.vendor_id for r in rows} == {"V1", "", None}


def test_drop_exact_duplicates_compares_text_exactly(spark):
    df = _ledger(spark).unionByName(
        spark.createDataFrame([("T1", "V1", "INV-1", "2024-01-02", "1000.00", "GBP", "6000", "a", "f1.csv", 1, E1)], RAW)
    )
    assert standardise.drop_exact_duplicates(df).count() == 5


VENDORS = "vendor_id string, vendor_name string, category string, source_file string, line_no bigint"


def test_keep_first_per_key_by_file_then_line(spark):
    rows = [
        ("V1 ", "later name", "IT", "b.csv", 1),
        ("V1", "first name", "IT", "a.csv", 9),
        (None, "x", "IT", "a.csv", 3),
        (None, "y", "IT", "a.csv", 2),
        ("v1", "lower", "IT", "c.csv", 1),
    ]
    got = {r.vendor_id: (r.vendor_name, r.line_no) for r in standardise.keep_first_per_key(spark.createDataFrame(rows, VENDORS)).collect()}
    assert got == {"V1": ("first name", 9), None: ("y", 2), "v1": ("lower", 1)}


def test_clean_vendors_idempotent(spark):
    rows = [("\tV1", "  acme   LTD ", "IT", "a.csv", 1), ("V2", "ACME ltd", "it", "a.csv", 2), ("V1", "other", "IT", "a.csv", 3)]
    once = standardise.clean_vendors(spark.createDataFrame(rows, VENDORS))
    got = sorted(tuple(r) for r in once.collect())
    assert got == [("V1", "Acme Ltd", "IT"), ("V2", "Acme Ltd", "it")]
    again = once.selectExpr("vendor_id", "vendor_name", "category", "'a.csv' as source_file", "1L as line_no")
    assert sorted(tuple(r) for r in standardise.clean_vendors(again).collect()) == got


def test_distinct_standardisation_tables(spark):
    ledger = _ledger(spark)
    amounts = {r.raw_amount: r.amount for r in standardise.standardise_amounts(ledger).collect()}
    assert amounts == {"£1,000.00": Decimal("1000.00"), "N/A": None, None: None}
    dates = {r.raw_date: r.txn_date for r in standardise.standardise_dates(ledger).collect()}
    assert dates == {"2024-01-02": dt.datetime(2024, 1, 2), "TBC": None, None: None}
