"""Defect seeding, export rendering and the incrementally merged ledger store."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerscope.functions import parse_amount, parse_date
from ledgerscope.operators import seeding
from ledgerscope.session import new_work_dir
from ledgerscope.sources.ledger_store import LedgerStore

CLEAN = (
    "transaction_id string, vendor_id string, invoice_number string, txn_date timestamp_ntz, amount decimal(18,2), "
    "currency string, gl_account string, description string, source_file string, line_no bigint, exported_at timestamp_ntz"
)


def _numbered(spark, n=1300):
    rows = []
    for k in range(1, n + 1):
        rows.append((f"T{k:06d}", f"V{k % 37:04d}", f"INV-{k}", dt.datetime(2024, 1, 1) + dt.timedelta(days=k % 300),
                     Decimal(k) / 7 + Decimal("0.01") if k % 9 else Decimal(-k), "GBP", "6900-1" if k % 10 == 0 else "6000-1",
                     "d", "f.csv", k, dt.datetime(2024, 12, 1)))
    rows.append(("X1", "V1", "INV-X", dt.datetime(2024, 1, 1), Decimal(1), "GBP", "6000", "d", "f.csv", 99999, dt.datetime(2024, 12, 1)))
    return spark.createDataFrame(rows, CLEAN).withColumn("amount", F.col("amount").cast("decimal(18,2)"))


def test_inject_defects_rules(spark):
    base = _numbered(spark)
    out = seeding.inject_defects(base).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.transaction_id, []).append(r)
    ks = range(1, 1301)
    assert len(by_id[f"T{6:06d}"]) >= 1 and by_id[f"T{6:06d}"][0].vendor_id is None
    assert by_id[f"T{131:06d}"][0].vendor_id.startswith("X")
    assert by_id[f"T{8:06d}"][0].amount == Decimal("9500.00")
    reposts = [k for k in ks if k % 67 == 1 and k % 10 != 0]
    assert all(f"R{k:06d}" in by_id for k in reposts)
    copies = [k for k in ks if k % 307 == 3]
    reused = [k for k in ks if k % 211 == 2 and k % 10 != 0]
    assert len(out) == 1300 + len(reposts) + len(copies) + len(reused)
    assert "X1" not in by_id


def test_render_then_parse_round_trip(spark):
    rendered = seeding.render_dirty_export(_numbered(spark))
    back = rendered.select(
        "amount", "txn_date", "transaction_id",
        parse_amount(F.col("amount_text")).alias("a"), parse_date(F.col("date_text")).alias("d"),
    ).collect()
    assert len(back) == 1300
    for r in back:
        k = int(r.transaction_id[1:])
        assert r.a == r.amount
        if not ((k // 4) % 4 == 3 and r.txn_date.day <= 12):
            assert r.d == r.txn_date


RAW = (
    "transaction_id string, vendor_id string, invoice_number string, txn_date string, amount string, currency string, "
    "gl_account string, description string, source_file string, line_no bigint, exported_at timestamp_ntz"
)


def test_ledger_store_latest_export_wins_and_reapply_is_noop(spark):
    e1, e2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("T1", "V1", "I1", "2024-01-01", "10.00", "GBP", "6000", "a", "f1", 1, e1),
        ("T1", "V1", "I1", "2024-01-01", "10.00", "GBP", "6000", "a", "f1", 1, e1),
        ("T2", "V1", "I2", "2024-01-01", "20.00", "GBP", "6000", "a", "f1", 2, e1),
        ("T2", "V1", "I2", "2024-01-01", "25.00", "GBP", "6000", "a", "f1", 2, e2),
        ("T3", "V2", "I3", "2024-01-05", "30.00", "GBP", "6100", "b", "f2", 1, e1),
    ]
    postings = spark.createDataFrame(rows, RAW)
    store = LedgerStore(spark, new_work_dir(spark, "store-test"))
    store.apply(postings.where(F.col("exported_at") == e1))
    first = {(r.source_file, r.line_no): r.amount for r in store.current().collect()}
    assert first == {("f1", 1): Decimal("10.00"), ("f1", 2): Decimal("20.00"), ("f2", 1): Decimal("30.00")}
    assert store.apply(postings) == 1
    final = {(r.source_file, r.line_no): r.amount for r in store.current().collect()}
    assert final[("f1", 2)] == Decimal("25.00") and len(final) == 3
    assert store.apply(postings) == 0
    assert store.applied().count() == 3
    assert {(r.source_file, r.line_no): r.amount for r in store.current().collect()} == final


def test_compaction_keeps_the_ledger_and_survives_a_stop(spark, monkeypatch):
    e1, e2, e3 = (dt.datetime(2024, month, 1) for month in (1, 2, 3))
    rows = [(f"T{k}", "V1", "I1", "2024-01-01", f"{k}.00", "GBP", "6000", "a", f"f{k % 3}", k, at) for k in range(9) for at in (e1, e2)]
    postings = spark.createDataFrame(rows, RAW)
    store = LedgerStore(spark, new_work_dir(spark, "store-test"))

    def ledger():
        return sorted(tuple(str(v) for v in r) for r in store.current().collect())

    assert store.compact() is None and ledger() == []
    store.apply(postings.where(F.col("exported_at") == e2))
    assert store.compact() is None
    store.apply(postings)
    before, reading = ledger(), store.current()

    def stop(name, replaces):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(store, "_list_snapshot", stop)
        store.compact()
    assert len(store.versions()) == 2 and ledger() == before

    snapshot = store.compact()
    assert store.versions() == [snapshot] and ledger() == before
    assert reading.count() == len(before)
    assert store.apply(postings) == 0
    late = [("T1", "V1", "I1", "2024-01-01", "99.00", "GBP", "6000", "a", "f1", 1, e3)]
    assert store.apply(spark.createDataFrame(late, RAW)) == 1
    after = ledger()
    assert len(after) == len(before) and len(store.versions()) == 2
    assert store.compact() != snapshot and len(store.versions()) == 1 and ledger() == after


def test_a_compacted_ledger_is_read_without_merging(spark):
    """The snapshot alone holds each line once; with a later version, lines are merged again."""
    rows = [(f"T{k}", "V1", "I1", "2024-01-01", "1.00", "GBP", "6000", "a", "f", k, dt.datetime(2024, month, 1)) for k in range(3) for month in (1, 2)]
    postings = spark.createDataFrame(rows, RAW)
    store = LedgerStore(spark, new_work_dir(spark, "store-test"))

    def shuffles():
        return "Exchange" in store.current()._jdf.queryExecution().executedPlan().toString()

    store.apply(postings.where("month(exported_at) = 1"))
    assert shuffles()
    store.apply(postings)
    store.compact()
    assert not shuffles() and store.current().count() == 3
    store.apply(spark.createDataFrame([(*rows[0][:-1], dt.datetime(2024, 3, 1))], RAW))
    assert shuffles() and store.current().count() == 3
