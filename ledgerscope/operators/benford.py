"""First-digit (Benford) screening of ledger amounts.

Digit counts are gathered with nine conditional counts in one grouped
aggregation, so the whole-ledger test, the per-account and the per-vendor
tests are the same single pass with different grouping keys.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerscope.functions import first_digit, first_two_digits
from ledgerscope.functions.arith import round_ratio_half_even

DIGITS = tuple(range(1, 10))
# Conformity bands on the mean absolute deviation, checked in order with
# strict upper bounds; anything at or above the last bound is nonconformity.
MAD_BANDS = ((0.006, "close"), (0.012, "acceptable"), (0.015, "marginal"))


def expected_share(d: int) -> float:
    """Benford probability of leading digit(s) ``d``: log10(1 + 1/d)."""
    return math.log10(1 + 1 / d)


def tag_first_digit(clean: DataFrame) -> DataFrame:
    """The ledger with ``first_digit`` of each amount (NULL for zero or NULL)."""
    return clean.withColumn("first_digit", first_digit(F.col("amount")))


def digit_counts(clean: DataFrame, group_cols=()) -> DataFrame:
    """Per group: ``n`` and ``c1``..``c9``, the sample's counts per first digit."""
    digit = first_digit(F.col("amount"))
    sample = clean.where(F.col("amount").isNotNull()).select(*group_cols, digit.alias("_d")).where(
        F.col("_d").isNotNull()
    )
    aggs = [F.count(F.lit(1)).alias("n")] + [F.count_if(F.col("_d") == d).alias(f"c{d}") for d in DIGITS]
    if group_cols:
        return sample.groupBy(*group_cols).agg(*aggs)
    return sample.agg(*aggs)


def _require_sample(n):
    return F.when(n > 0, n).otherwise(F.raise_error(F.lit("no amount to test: check that amounts were read and that the selection has postings")))


def benford_statistics(counts: DataFrame, group_cols=(), require_sample: bool = True) -> DataFrame:
    """``n``, ``chi_square`` (2 places), ``mad`` (5 places) and ``conformity``.

    Computed from the unrounded counts; the conformity band uses the unrounded
    MAD.  With ``require_sample`` an empty sample raises an error when the
    result is evaluated.
    """
    n = _require_sample(F.col("n")) if require_sample else F.col("n")
    chi = sum(
        ((F.col(f"c{d}") - n * expected_share(d)) ** 2) / (n * expected_share(d)) for d in DIGITS
    )
    mad = sum(F.abs(F.col(f"c{d}") / n - expected_share(d)) for d in DIGITS) / len(DIGITS)
    band = F.when(F.col("_mad") < MAD_BANDS[0][0], MAD_BANDS[0][1])
    for bound, label in MAD_BANDS[1:]:
        band = band.when(F.col("_mad") < bound, label)
    band = band.otherwise("nonconformity")
    stats = counts.select(*group_cols, n.cast("bigint").alias("n"), chi.alias("_chi"), mad.alias("_mad"))
    return stats.select(
        *group_cols,
        "n",
        F.bround("_chi", 2).alias("chi_square"),
        F.bround("_mad", 5).alias("mad"),
        band.alias("conformity"),
    )


def benford_summary(clean: DataFrame) -> DataFrame:
    """Whole-ledger Benford test: one row of n, chi-square, MAD and conformity."""
    return benford_statistics(digit_counts(clean))


def benford_by_group(clean: DataFrame, group_cols, min_n: int = 1) -> DataFrame:
    """Benford test per group of non-NULL keys, for groups with at least ``min_n`` sample rows."""
    keyed = clean
    for c in group_cols:
        keyed = keyed.where(F.col(c).isNotNull())
    counts = digit_counts(keyed, group_cols).where(F.col("n") >= max(min_n, 1))
    return benford_statistics(counts, group_cols, require_sample=False)


def benford_table(clean: DataFrame) -> DataFrame:
    """Nine rows: observed count, observed frequency and expected frequency per digit.

    Frequencies are rounded to 4 places, observed half to even on the exact
    ratio.  An empty sample raises an error.
    """
    counts = digit_counts(clean)
    n = _require_sample(F.col("n"))
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("digit"), F.col(f"c{d}").alias("observed_count"), F.lit(expected_share(d)).alias("p"))
                for d in DIGITS
            ]
        )
    )
    long = counts.select(n.alias("n"), rows.alias("_r"))
    return long.select(
        F.col("_r.digit").cast("int").alias("digit"),
        round_ratio_half_even(F.col("_r.observed_count"), F.col("n"), 4).alias("observed_freq"),
        F.bround(F.col("_r.p"), 4).alias("expected_freq"),
        F.col("_r.observed_count").cast("bigint").alias("observed_count"),
    )


def most_excess_digit(clean: DataFrame) -> DataFrame:
    """One row with ``digit``: the largest positive excess of observed over
    expected frequency, ties to the smaller digit; no row when none is positive."""
    counts = digit_counts(clean)
    n = _require_sample(F.col("n"))
    rows = F.explode(
        F.array(*[F.struct(F.lit(d).alias("digit"), (F.col(f"c{d}") / n - expected_share(d)).alias("excess")) for d in DIGITS])
    )
    excess = counts.select(rows.alias("_r")).select("_r.*").where(F.col("excess") > 0)
    return excess.agg(F.min_by("digit", F.struct(-F.col("excess"), F.col("digit"))).alias("digit")).where(
        F.col("digit").isNotNull()
    )


def benford_drilldown(clean: DataFrame, digit: int | None = None) -> DataFrame:
    """Ledger rows whose first digit is the most over-represented one (or ``digit``)."""
    tagged = clean.withColumn("digit", first_digit(F.col("amount")))
    if digit is not None:
        return tagged.where(F.col("digit") == digit)
    chosen = most_excess_digit(clean)
    return tagged.join(F.broadcast(chosen), on="digit", how="left_semi").select(*clean.columns, "digit")


def benford_first_two_digits(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """First-two-digit table (10..99) of amounts of 10 or more, 90 rows.

    Counts come from one grouped aggregation; the 90-row spine is joined so
    that unseen pairs count 0.  Frequencies are rounded to 5 places.
    """
    sample = clean.where(F.col("amount").isNotNull() & (F.abs("amount") >= 10)).select(
        first_two_digits(F.col("amount")).alias("dd")
    )
    counts = sample.groupBy("dd").agg(F.count(F.lit(1)).alias("observed_count"))
    spine = spark.range(10, 100).select(F.col("id").cast("int").alias("dd"))
    table = spine.join(F.broadcast(counts), on="dd", how="left").fillna(0, subset=["observed_count"])
    n = F.sum("observed_count").over(Window.partitionBy(F.lit(0)))
    with_n = table.withColumn("_n", n)
    return with_n.select(
        "dd",
        round_ratio_half_even(F.col("observed_count"), _require_sample(F.col("_n")), 5).alias("observed_freq"),
        F.bround(F.log10(1 + 1 / F.col("dd")), 5).alias("expected_freq"),
        F.col("observed_count").cast("bigint").alias("observed_count"),
    )

