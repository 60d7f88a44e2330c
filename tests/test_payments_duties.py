"""Audits from files, settings, duty conflicts and history on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerscope.operators import  standardise
from ledgerscope.plans import jobs

RAW = (
    "transaction_id string, vendor_id string, invoice_number string, txn_date string, amount string, currency string, "
    "gl_account string, description string, source_file string, line_no bigint, exported_at timestamp_ntz"
)
CLEAN = RAW.replace("txn_date string", "txn_date timestamp_ntz").replace("amount string", "amount decimal(18,2)")
JAN = dt.datetime(2024, 1, 31)


def _clean(spark, rows):
    full = [(i, v, "I1", d, Decimal(a), "GBP", "6000", "x", "f", n, JAN) for n, (i, v, d, a) in enumerate(rows)]
    return spark.createDataFrame(full, CLEAN)


def test_settings_impact_lists_only_lines_that_change(spark):
    cases = [("04/03/24", "1"), ("12/25/24", "1"), ("2024-01-02", "1.234,56"), ("2024-01-02", "1234.50"), ("31/02/24", None)]
    rows = [("T", "V", "I", d, a, "GBP", "6", "x", "f", n, JAN) for n, (d, a) in enumerate(cases)]
    postings = spark.createDataFrame(rows, RAW)
    changed = {r.line_no: r for r in standardise.parse_settings_impact(postings, ("d/M/yy",), 4).collect()}
    assert set(changed) == {0, 2}
    assert (changed[0].default_date, changed[0].new_date) == (None, dt.datetime(2024, 3, 4))
    assert (changed[2].default_amount, changed[2].new_amount) == (Decimal("1.23"), Decimal("1.2346"))
    assert standardise.parse_settings_impact(postings).count() == 0
    with pytest.raises(ValueError, match="date shape"):
        standardise.parse_settings_impact(postings, ("d/M/yy HH",))


def test_monthly_spend_reads_only_what_it_needs(spark, small_dir):
    plan = jobs.monthly_spend(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "invoice_number" not in plan
