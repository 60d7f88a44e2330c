"""Unsupervised anomaly scores for postings.

Each posting is compared with its own vendor's and account's usual amounts
(robust z-scores against approximate medians and median absolute deviations,
from mergeable quantile sketches), with what other vendors of its category
charge, with how late it was exported, and with how rarely its vendor posts to
its account; a vendor missing from the master adds to the score.  The parts are combined into one
score in [0, 1).  Everything is grouped aggregates and joins on small
per-vendor and per-account tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import strip_ws

MAD_SCALE = 1.4826
ACCURACY = 1000


def _robust_centre(df: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
    """Per key: approximate median of ``value`` and median absolute deviation."""
    med = df.groupBy(key).agg(F.percentile_approx(value, 0.5, ACCURACY).alias(f"{prefix}_med"))
    dev = df.join(med, key).select(key, F.abs(F.col(value) - F.col(f"{prefix}_med")).alias("_dev"))
    mad = dev.groupBy(key).agg(F.percentile_approx("_dev", 0.5, ACCURACY).alias(f"{prefix}_mad"))
    return med.join(mad, key)


def _z(value, med, mad):
    return F.abs(value - med) / (F.greatest(mad * MAD_SCALE, F.lit(0.05)))


def _with_category(by_vendor: DataFrame, vendors: DataFrame) -> DataFrame:
    """``by_vendor`` with the usual amounts of each vendor's category, over its vendors' medians.

    A category counts whatever its case; vendors without one form a category.
    """
    category = F.upper(F.coalesce(strip_ws(F.col("category")), F.lit("")))
    known = vendors.where("vendor_id is not null").select(F.col("vendor_id").alias("_vendor"), category.alias("_category"))
    vendor_level = by_vendor.join(known, "_vendor", "left").withColumn("_unlisted", F.col("_category").isNull().cast("double"))
    return vendor_level.join(_robust_centre(vendor_level, "_category", "v_med", "c"), "_category", "left")


def posting_anomaly_scores(clean: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per clean posting with an amount: component scores and ``anomaly_score``.

    ``vendors`` is the clean vendor master.  Postings without a vendor, or with
    one it doesn't list, have no category to compare with.
    """
    priced = clean.where(F.col("amount").isNotNull()).withColumn(
        "_log_amount", F.log1p(F.abs(F.col("amount").cast("double")))
    ).withColumn("_late", F.datediff(F.to_date("exported_at"), F.to_date("txn_date")).cast("double"))
    vendor_key = F.coalesce(F.col("vendor_id"), F.lit("<none>"))
    account_key = F.coalesce(F.col("gl_account"), F.lit("<none>"))
    keyed = priced.withColumn("_vendor", vendor_key).withColumn("_account", account_key)

    by_vendor = _with_category(_robust_centre(keyed, "_vendor", "_log_amount", "v"), vendors)
    by_account = _robust_centre(keyed, "_account", "_log_amount", "a")
    lateness = keyed.where(F.col("_late").isNotNull()).agg(
        F.percentile_approx("_late", 0.5, ACCURACY).alias("_late_med"),
        F.percentile_approx("_late", 0.9, ACCURACY).alias("_late_p90"),
    )
    pair_rows = keyed.groupBy("_vendor", "_account").agg(F.count(F.lit(1)).alias("_pair_rows"))
    vendor_rows = pair_rows.groupBy("_vendor").agg(F.sum("_pair_rows").alias("_vendor_rows"))

    # All that is usual for a posting meets in one row per vendor and account, so that postings are joined, and shuffled, once.
    usual = pair_rows.join(vendor_rows, "_vendor").join(by_vendor, "_vendor").join(by_account, "_account")
    scored = keyed.join(usual, ["_vendor", "_account"]).crossJoin(F.broadcast(lateness))
    amount_vendor = _z(F.col("_log_amount"), F.col("v_med"), F.col("v_mad"))
    amount_account = _z(F.col("_log_amount"), F.col("a_med"), F.col("a_mad"))
    amount_category = F.coalesce(_z(F.col("_log_amount"), F.col("c_med"), F.greatest(F.col("c_mad"), F.col("v_mad"))), F.lit(0.0))
    late = F.greatest(
        F.lit(0.0),
        (F.coalesce(F.col("_late"), F.col("_late_med")) - F.col("_late_med"))
        / F.greatest(F.col("_late_p90") - F.col("_late_med"), F.lit(1.0)),
    )
    rarity = -F.log10(F.col("_pair_rows") / F.col("_vendor_rows"))
    undated = F.when(F.col("txn_date").isNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    combined = amount_vendor * 0.4 + amount_account * 0.2 + amount_category * 0.1 + late * 0.2 + rarity * 0.5 + undated + F.col("_unlisted")
    return scored.select(
        "source_file",
        "line_no",
        "exported_at",
        "transaction_id",
        "vendor_id",
        "gl_account",
        "amount",
        F.round(amount_vendor, 4).alias("amount_z_vendor"),
        F.round(amount_account, 4).alias("amount_z_account"),
        F.round(amount_category, 4).alias("amount_z_category"),
        F.round(late, 4).alias("lateness"),
        F.round(rarity, 4).alias("vendor_account_rarity"),
        F.round(1 - F.exp(-combined / 3), 6).alias("anomaly_score"),
    )
