"""Misspelt vendor names against all pairs, and number gaps against a plain scan."""

from __future__ import annotations

import random

from ledgerscope.operators.numbering import BLOCK, posting_number_gaps
from ledgerscope.operators.vendor_names import misspelt_vendor_names
from ledgerscope.plans import jobs


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _pairs(vendors: list[tuple], most: int) -> set[tuple]:
    ids: dict[str, set] = {}
    for vendor_id, name in vendors:
        if vendor_id is not None and name:
            ids.setdefault(name, set()).add(vendor_id)
    out = set()
    for a in ids:
        for b in ids:
            if a.encode() < b.encode() and abs(len(a) - len(b)) <= most and 0 < (d := _distance(a.lower(), b.lower())) <= most:
                out.add((a, b, d, tuple(sorted(ids[a])), tuple(sorted(ids[b]))))
    return out


def test_names_match_all_pairs(spark):
    rng = random.Random(8)
    names = ["", "A", "Bo", "Ab", "O'Brien Ltd", "Obrien Ltd", "Acme Ltd", "Acme Limited", "ACME LTD", "Café Noir", "Cafe Noir", "Cafe Nior", "x" * 300, "x" * 299 + "yz"]
    names += ["".join(rng.choices("abcÉ ", k=rng.randint(1, 7))) for _ in range(300)]
    vendors = [(f"V{i % 350}", name) for i, name in enumerate(names)] + [(None, "Acne Ltd"), ("V7", None), ("V8", "Acme Ltd")]
    df = spark.createDataFrame(vendors, "vendor_id string, vendor_name string").repartition(3)
    for most in (1, 2):
        got = misspelt_vendor_names(df, most).collect()
        assert {(r.first_name, r.second_name, r.distance, tuple(r.first_ids), tuple(r.second_ids)) for r in got} == _pairs(vendors, most)
        assert len(got) == len(_pairs(vendors, most))


def test_shortened_names_are_not_broadcast(spark, small_dir):
    """A small master still has hundreds of shortened forms per name."""
    plan = jobs.misspelt_vendor_names(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_names_of_the_master(spark, small_dir):
    vendors = [(r.vendor_id, r.vendor_name) for r in jobs.clean_vendors(spark, small_dir).collect()]
    got = {(r.first_name, r.second_name, r.distance, tuple(r.first_ids), tuple(r.second_ids)) for r in jobs.misspelt_vendor_names(spark, small_dir).collect()}
    assert got == _pairs(vendors, 2)


def _gaps(exported: set[int], keyed: set[int]) -> set[tuple]:
    ordered = sorted(exported)
    return {
        (f"T{a + 1:012d}", f"T{b - 1:012d}", b - a - 1, sum(a < k < b for k in keyed - exported))
        for a, b in zip(ordered, ordered[1:])
        if b - a > 1
    }


def test_gaps_match_a_plain_scan(spark):
    rng = random.Random(3)
    exported = {rng.randint(BLOCK - 300, BLOCK + 300) for _ in range(500)} | {5 * BLOCK, 5 * BLOCK + 2, 999_999_999_999}
    keyed = {rng.randint(BLOCK - 400, BLOCK + 400) for _ in range(300)} | {3 * BLOCK, 5 * BLOCK + 1, 1}
    odd = [(None,), (" ",), ("t000000000001",), ("T00000000001",), ("T0000000000011",), ("T000000000002\nx",), ("X000000000002",)]
    df = spark.createDataFrame([(f" T{n:012d}\t",) for n in exported for _ in range(n % 3 + 1)] + odd, "transaction_id string").repartition(4)
    entries = spark.createDataFrame([(f"T{n:012d}",) for n in keyed] + odd, "transaction_id string")
    got = posting_number_gaps(df, entries)
    rows = {tuple(r) for r in got.collect()}
    assert rows == _gaps(exported, keyed)
    assert sum(r[2] for r in rows) + len(exported) == max(exported) - min(exported) + 1
    assert posting_number_gaps(df.limit(0), entries).count() == 0


def test_gaps_of_the_tables(spark, small_dir):
    rows = jobs.posting_number_gaps(spark, small_dir).collect()
    assert rows and all(0 <= r.n_keyed <= r.n_missing for r in rows)
