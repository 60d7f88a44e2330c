"""Published tables and report runs: new versions replace earlier ones for readers."""

from __future__ import annotations

import os

from ledgerscope.operators.controls import check_uniqueness
from ledgerscope.plans import jobs
from ledgerscope.session import checkpoint_root, new_work_dir
from ledgerscope.sources import sinks


def test_publish_twice_reads_newest(spark):
    location = new_work_dir(spark, "publish-test")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    counts = {r.table_name: r.rows for r in sinks.publish_tables(spark, {"t": first}, location).collect()}
    assert counts == {"t": 2}
    sinks.publish_tables(spark, {"t": second}, location)
    assert [r.x for r in sinks.read_published(spark, location, "t").collect()] == [3]
    assert [r.x for r in spark.sql("SELECT x FROM t").collect()] == [3]


def test_reports_keep_header_and_cells_untrimmed(spark):
    location = new_work_dir(spark, "reports-test")
    empty = spark.createDataFrame([], "a string, b int")
    padded = spark.createDataFrame([(" x ", 1)], "a string, b int")
    written = {r.report: r.rows for r in sinks.write_reports(spark, {"exceptions": empty, "kpis": padded}, location).collect()}
    assert written == {"exceptions": 0, "kpis": 1}
    run = sinks.latest_reports(spark, location)
    texts = {}
    for name in ("exceptions", "kpis"):
        folder = os.path.join(run, name)
        texts[name] = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder)) if f.endswith(".csv"))
    assert texts["exceptions"].strip() == "a,b"
    assert texts["kpis"].splitlines() == ["a,b", " x ,1"]


def test_a_check_is_stored_with_its_verdict(spark):
    location = new_work_dir(spark, "check-test")
    ledger = spark.createDataFrame([("T1", 1), ("T1", 2), ("T2", 3)], "transaction_id string, n int")
    assert {r.n for r in sinks.publish_check(check_uniqueness(ledger), location).collect()} == {1, 2}
    assert tuple(sinks.read_published(spark, location, "verdict").first()) == ("uniqueness", False, 2)
    sinks.publish_check(check_uniqueness(ledger.where("n > 1")), location)
    assert tuple(sinks.read_published(spark, location, "verdict").first()) == ("uniqueness", True, 0)


def _newest(spark, purpose: str, table: str):
    """A table that the last job of this kind stored in its work folder."""
    root = checkpoint_root(spark)
    runs = sorted((x for x in os.listdir(root) if x.startswith(f"{purpose}-")), key=lambda x: os.path.getmtime(os.path.join(root, x)))
    return sinks.read_published(spark, f"{root}/{runs[-1]}", table)


def test_jobs_store_verdicts_and_counts(spark, small_dir):
    checks = {"check_completeness": "completeness", "check_uniqueness": "uniqueness", "check_referential_integrity": "referential_integrity",
              "reconciliation_breaks": "reconciliation", "approval_segregation": "approval_segregation", "vendor_maintenance_conflicts": "vendor_maintenance_conflicts"}
    for job, check in checks.items():
        rows = getattr(jobs, job)(spark, small_dir).count()
        assert tuple(_newest(spark, check, "verdict").first()) == (check, rows == 0, rows)
    rows = jobs.clean_transactions(spark, small_dir).count()
    summary = _newest(spark, "clean", "cleaning_summary")
    assert summary.first().rows_out == rows and summary.collect() == jobs.cleaning_summary(spark, small_dir).collect()
    assert jobs.parse_failures(spark, small_dir).count() == _newest(spark, "quarantine", "parse_failures").count() > 0
    rows = jobs.ingest_exports(spark, small_dir).count()
    assert _newest(spark, "ingested", "manifest").where("source_file is null").first().rows == rows
    assert _newest(spark, "ingested", "header_check").count() > 0
