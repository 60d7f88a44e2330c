"""Approximate aggregates for dashboards over very large ledgers.

Sketch-based aggregates (HyperLogLog++ distinct counts, Greenwald-Khanna
quantiles) merge partial results map-side, so a single vendor or account
never needs its rows gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_vendors(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct vendor IDs paid per month (relative standard error ``rsd``)."""
    dated = clean.where(F.col("txn_date").isNotNull() & F.col("vendor_id").isNotNull())
    return dated.groupBy(F.date_format("txn_date", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("vendor_id", rsd).cast("double").alias("approx_vendors")
    )


def approx_amount_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and estimated median, 90th and 99th percentile of amounts per account.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    priced = clean.where(F.col("amount").isNotNull() & F.col("gl_account").isNotNull())
    per_account = priced.groupBy("gl_account").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(F.col("amount").cast("double"), list(QUANTILES), accuracy).alias("_q"),
    )
    return per_account.select(
        "gl_account", "n", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def approx_heavy_vendors(clean: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Vendors holding at least ``threshold`` of the rows with a vendor, with their share.

    Row counts per vendor are reduced map-side and the total is one more
    aggregate, so the result is exact (and so within any approximation bound)
    while moving one row per vendor and partition through the shuffle.
    """
    vendored = clean.where(F.col("vendor_id").isNotNull())
    per_vendor = vendored.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("_rows"))
    total = vendored.agg(F.count(F.lit(1)).alias("_total"))
    return (
        per_vendor.crossJoin(total)
        .where(F.col("_rows") >= F.lit(threshold) * F.col("_total"))
        .select(
            "vendor_id",
            F.col("_rows").cast("double").alias("approx_rows"),
            (F.col("_rows") / F.col("_total")).alias("share"),
        )
    )
