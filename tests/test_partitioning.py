"""Results do not depend on how many partitions the data is spread over."""

from __future__ import annotations

import os
import re

import pytest

from ledgerscope import session
from ledgerscope.plans import jobs
from ledgerscope.sources import tables


@pytest.mark.parametrize("job", ["clean_transactions", "kpis", "duplicate_payments", "near_duplicate_payments", "clean_vendors"])
def test_same_result_for_any_partition_count(spark, small_dir, job):
    results = []
    for partitions in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(sorted((tuple(r) for r in getattr(jobs, job)(spark, small_dir).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_repeated_lines_are_only_reduced_once_together(spark, small_dir):
    """Reducing before the shuffle would hold, and spill, nearly every line for nothing."""
    plan = jobs.drop_exact_duplicates(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "HashAggregate" not in plan[plan.index(exchanges[0]):]


def _most_partitions(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(int(n) for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan))


def test_tasks_hold_no_more_of_a_longer_ledger(spark, small_dir, monkeypatch):
    """One partition for each piece of input, and never fewer than a shuffle has."""
    postings = tables.read_postings(spark, small_dir)
    length = os.path.getsize(f"{small_dir}/ap_postings.parquet")
    monkeypatch.setattr(session, "SPREAD_BYTES", length // 20)
    assert session.input_bytes(postings) == length
    assert session.spread(postings, "line_no").rdd.getNumPartitions() in (20, 21)
    monkeypatch.setattr(session, "SPREAD_BYTES", length)
    assert session.spread(postings, "line_no").rdd.getNumPartitions() == 8
    assert session.spread(spark.createDataFrame([(1,)], "line_no int"), "line_no").rdd.getNumPartitions() == 8


@pytest.mark.parametrize("job", ["vendor_maintenance_conflicts", "approx_heavy_vendors", "approx_distinct_vendors", "benford_by_account", "source_file_quality"])
def test_task_memory_of_jobs_is_bounded(spark, small_dir, monkeypatch, job):
    monkeypatch.setattr(session, "SPREAD_BYTES", os.path.getsize(f"{small_dir}/ap_postings.parquet") // 20)
    monkeypatch.setattr(jobs, "_checked", lambda result: result.rows)
    assert _most_partitions(getattr(jobs, job)(spark, small_dir)) >= 20
