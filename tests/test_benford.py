"""Benford screening: published golden counts, bands, drill-down and errors."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerscope.operators import benford

# First-digit counts of a published 10,090-amount sample, digits 1 to 9.
GOLDEN_COUNTS = (2922, 1783, 1271, 977, 817, 673, 581, 522, 544)


def _amounts(spark, counts):
    rows = []
    for digit, n in zip(range(1, 10), counts):
        rows.extend([(Decimal(f"{digit}23.45"),)] * n)
    return spark.createDataFrame(rows, "amount decimal(18,2)")


def test_golden_summary(spark):
    row = benford.benford_summary(_amounts(spark, GOLDEN_COUNTS)).collect()[0]
    assert (row.n, row.chi_square, row.mad, row.conformity) == (10090, 19.68, 0.00271, "close")


def test_golden_table(spark):
    table = {r.digit: r for r in benford.benford_table(_amounts(spark, GOLDEN_COUNTS)).collect()}
    assert [table[d].observed_count for d in range(1, 10)] == list(GOLDEN_COUNTS)
    assert [table[d].observed_freq for d in range(1, 10)] == [0.2896, 0.1767, 0.126, 0.0968, 0.081, 0.0667, 0.0576, 0.0517, 0.0539]
    assert [table[d].expected_freq for d in range(1, 10)] == [0.301, 0.1761, 0.1249, 0.0969, 0.0792, 0.0669, 0.058, 0.0512, 0.0458]


def test_golden_drilldown_picks_nine(spark):
    digits = {r.digit for r in benford.benford_drilldown(_amounts(spark, GOLDEN_COUNTS)).collect()}
    assert digits == {9}


def _shifted_counts(mad: float, n: int = 1_000_000) -> tuple:
    """Benford-shaped counts with digit 1 moved to digit 2 so the MAD is about ``mad``."""
    counts = [round(n * benford.expected_share(d)) for d in range(1, 10)]
    k = round(mad * 9 * n / 2)
    counts[0] += k
    counts[1] -= k
    return (sum(counts), *counts)


def test_bands(spark):
    cases = {0.0055: "close", 0.0065: "acceptable", 0.0115: "acceptable", 0.0125: "marginal", 0.0145: "marginal", 0.016: "nonconformity"}
    schema = "n long, c1 long, c2 long, c3 long, c4 long, c5 long, c6 long, c7 long, c8 long, c9 long"
    counts = spark.createDataFrame([_shifted_counts(m) for m in cases], schema)
    got = [(r.mad, r.conformity) for r in benford.benford_statistics(counts).collect()]
    assert [label for _, label in got] == list(cases.values())
    assert [round(m, 4) for m, _ in got] == [round(m, 4) for m in cases]


def test_zero_and_null_only_is_an_error(spark):
    df = spark.createDataFrame([(Decimal("0.00"),), (None,)], "amount decimal(18,2)")
    with pytest.raises(PySparkException):
        benford.benford_summary(df).collect()
    with pytest.raises(PySparkException):
        benford.benford_table(df).collect()


def test_counts_sum_to_n_and_groups(spark):
    df = spark.createDataFrame(
        [("A", Decimal("0.07")), ("A", Decimal("-95000.00")), ("B", Decimal("1000.00")), ("B", Decimal("0.00")), (None, Decimal("5.00"))],
        "gl_account string, amount decimal(18,2)",
    )
    table = benford.benford_table(df).collect()
    assert sum(r.observed_count for r in table) == 4
    by_account = {r.gl_account: r.n for r in benford.benford_by_group(df, ["gl_account"]).collect()}
    assert by_account == {"A": 2, "B": 1}


def test_first_two_digits_table(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("-99.99"),), (Decimal("9.99"),), (Decimal("10.00"),)], "amount decimal(18,2)")
    table = {r.dd: r.observed_count for r in benford.benford_first_two_digits(spark, df).collect()}
    assert len(table) == 90 and sum(table.values()) == 3
    assert table[12] == 1 and table[99] == 1 and table[10] == 1
