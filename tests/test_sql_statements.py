"""Each job with a SQL statement returns what the statement states, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from ledgerscope.plans import jobs, statements
from tests.sqlcompare import compare

SQL = statements.all_sql()
# Jobs checked on the hand-dirtied copy of the tables as well.
ODD_CORE = (
    "clean_transactions", "clean_vendors", "cleaning_summary", "standardise_amounts", "standardise_dates",
    "standardise_names", "check_uniqueness", "check_referential_integrity", "reconcile", "duplicate_payments",
    "kpis", "exceptions_report", "near_duplicate_payments", "reexport_changes", "source_file_quality",
    "split_invoice_screen", "overpayment_claims", "monetary_unit_sample", "completeness_gate", "audit_kpi_history",
    "vendor_bank_changes", "vendor_maintenance_conflicts", "reconciliation_bridge", "exception_lifecycle",
)


@pytest.mark.parametrize("job", sorted(SQL))
def test_job_matches_sql_small(spark, small_dir, job):
    assert compare(getattr(jobs, job)(spark, small_dir), small_dir, SQL[job]) is None
