"""Learned and statistical scoring: held-out quality, ranges and row sets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerscope.operators import anomaly, forecast
from ledgerscope.plans import jobs
from ledgerscope.plans.inputs import AuditInputs


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    return AuditInputs(spark, os.path.join(data_root, "sf0.01"), materialize=True)


def test_anomaly_scores_cover_priced_rows(inputs):
    scored = anomaly.posting_anomaly_scores(inputs.clean, inputs.vendors)
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.min("anomaly_score").alias("lo"), F.max("anomaly_score").alias("hi")).collect()[0]
    assert stats.n == inputs.clean.where(F.col("amount").isNotNull()).count()
    assert 0.0 <= stats.lo and stats.hi < 1.0


def test_forecast_after_ledger_end(inputs):
    out = forecast.vendor_spend_forecast(inputs.clean, inputs.vendors)
    last_export = inputs.clean.agg(F.max(F.date_format("exported_at", "yyyy-MM"))).collect()[0][0]
    rows = out.collect()
    assert rows and all(r.month > last_export and r.forecast_spend >= 0 for r in rows)
    assert {r.horizon for r in rows} == {1, 2, 3}


def test_anomaly_scores_use_the_vendor_master(spark):
    """Made-up vendors that always charge the same: one far above its category, one not in the master."""
    rows = [(f"f-{v}", k, f"V{v}", 100_000 if v == 9 else 100 + v) for v in range(12) for k in range(20)]
    clean = spark.createDataFrame(rows, "source_file string, line_no long, vendor_id string, amount long").selectExpr(
        "source_file", "line_no", "timestamp_ntz'2024-02-01' as exported_at", "'T' as transaction_id", "vendor_id", "'6000' as gl_account",
        "cast(amount as decimal(18,2)) as amount", "timestamp_ntz'2024-01-20' as txn_date",
    )
    vendors = spark.createDataFrame([(f"V{v}", "Travel" if v % 2 else " TRAVEL ") for v in range(11)] + [(None, "IT")], "vendor_id string, category string")
    scored = anomaly.posting_anomaly_scores(clean, vendors)
    assert scored.count() == len(rows)
    by_vendor = {r.vendor_id: r for r in scored.where("line_no = 0").collect()}
    ordered = sorted(by_vendor, key=lambda v: -by_vendor[v].anomaly_score)
    assert set(ordered[:2]) == {"V9", "V11"}
    assert by_vendor["V11"].amount_z_category == 0 < by_vendor["V9"].amount_z_category


def test_classifier_leaves_nothing_cached(spark, small_dir):
    cached = spark.sparkContext._jsc.getPersistentRDDs
    before = set(cached().keySet())
    jobs.duplicate_review_classifier(spark, small_dir)
    assert set(cached().keySet()) <= before


def test_postings_are_joined_once_with_what_is_usual(spark):
    """Each further join would shuffle the whole ledger again."""
    clean = spark.createDataFrame(
        [("f", 1, None, "T1", "V1", "6000", 10.0, None)],
        "source_file string, line_no long, exported_at timestamp_ntz, transaction_id string, vendor_id string, gl_account string, amount double, txn_date timestamp_ntz",
    )
    vendors = spark.createDataFrame([("V1", "travel")], "vendor_id string, category string")
    node = anomaly.posting_anomaly_scores(clean, vendors)._jdf.queryExecution().optimizedPlan()
    joins = 0
    while node.children().nonEmpty():
        joins += node.nodeName() == "Join"
        node = node.children().head()
    assert joins == 2  # the other one adds the single row of usual delays
