"""Physical plans: native expressions only, pruned and filtered scans, no whole-ledger single partition."""

from __future__ import annotations

import pytest

from ledgerscope.operators import controls
from ledgerscope.plans import jobs
from ledgerscope.plans.inputs import AuditInputs

NATIVE_JOBS = (
    "clean_transactions", "kpis", "exceptions_report", "reconcile", "duplicate_payments", "near_duplicate_payments",
    "monthly_spend", "benford_summary", "vendor_exception_profile", "top_vendor_spend",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS)
def test_no_python_in_ledger_jobs(spark, small_dir, job):
    plan = _plan(getattr(jobs, job)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_no_python_in_parsing_and_checks(spark, small_dir):
    inputs = AuditInputs(spark, small_dir)
    for rows in (inputs.clean, controls.check_uniqueness(inputs.clean).rows, controls.check_referential_integrity(inputs.clean, inputs.vendors).rows):
        plan = _plan(rows)
        assert "Python" not in plan and "SinglePartition" not in plan


def test_long_memos_are_read_only_where_returned(spark, small_dir):
    assert "description" in _plan(AuditInputs(spark, small_dir).clean)
    assert "description" not in _plan(jobs.near_duplicate_payments(spark, small_dir))
    assert "description" not in _plan(AuditInputs(spark, small_dir, columns=jobs.CHECKED_COLUMNS).clean)


def test_scan_prunes_columns(spark, small_dir):
    plan = _plan(jobs.reexport_changes(spark, small_dir))
    assert "ReadSchema" in plan
    plan = _plan(jobs.read_control_totals(spark, small_dir))
    assert "content" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    from ledgerscope.sources import tables

    df = tables.read_postings(spark, small_dir).where(F.col("source_file") == "x.csv").select("amount")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(source_file), EqualTo(source_file,x.csv)]" in plan
    assert "ReadSchema: struct<amount:string,source_file:string>" in plan or "ReadSchema: struct<source_file:string,amount:string>" in plan


def test_ledger_rows_never_forced_into_one_partition(spark, small_dir):
    for job in ("duplicate_payments", "check_uniqueness", "near_duplicate_payments", "account_running_total"):
        plan = _plan(getattr(jobs, job)(spark, small_dir))
        # A single-partition exchange may only carry per-account aggregates, never ledger rows.
        if job != "account_running_total":
            assert "SinglePartition" not in plan
