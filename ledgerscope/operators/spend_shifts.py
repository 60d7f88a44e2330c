"""The month in which a vendor's level of spending changed for good.

Months are compared by rank (Pettitt's change-point test), so one outsized
payment does not look like a new level.  All sums are whole numbers over at
most one row per vendor and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def monthly_levels(ledger: DataFrame) -> DataFrame:
    """Spend per vendor for every month from its first posting to the ledger's last export; idle months are 0.

    A posting dated after its own export is a misread date and left out.
    """
    dated = ledger.where("vendor_id is not null and amount is not null and txn_date <= exported_at")
    month = F.trunc("txn_date", "month")
    spend = dated.groupBy("vendor_id", month.alias("month")).agg(F.sum("amount").alias("spend"))
    last = ledger.agg(F.trunc(F.max("exported_at"), "month").alias("last"))
    months = (
        spend.groupBy("vendor_id")
        .agg(F.min("month").alias("first"))
        .crossJoin(F.broadcast(last))
        .select("vendor_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    )
    return months.join(spend, ["vendor_id", "month"], "left").select("vendor_id", "month", F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend"))


def vendor_spend_shifts(ledger: DataFrame, vendors: DataFrame, significance: float = 0.01) -> DataFrame:
    """Vendors whose monthly spend moved to another level, with the first month at that level.

    ``p_value`` estimates how often months in random order would differ as
    much; shifts above ``significance`` are left out, so a vendor needs about a
    year of history.  Of equally likely months the earliest is taken.
    ``spend_before`` and ``spend_after`` are averages a month.
    """
    vendor = Window.partitionBy("vendor_id")
    by_spend, in_time = vendor.orderBy("spend"), vendor.orderBy("month")
    same = Window.partitionBy("vendor_id", "spend")
    # Twice the middle rank, so that ties stay whole numbers.
    rank = 2 * F.rank().over(by_spend) + F.count(F.lit(1)).over(same) - 1
    summed = (
        monthly_levels(ledger)
        .withColumn("rank", rank)
        .withColumn("n", F.count(F.lit(1)).over(vendor))
        .withColumn("total", F.sum("spend").over(vendor))
        .withColumn("t", F.row_number().over(in_time).cast("long"))
        .withColumn("so_far", F.sum("spend").over(in_time))
        .withColumn("distance", F.abs(F.sum("rank").over(in_time) - F.col("t") * (F.col("n") + 1)))
        .where("t < n")
    )
    best = summed.groupBy("vendor_id").agg(F.max_by(F.struct("month", "t", "n", "so_far", "total", "distance"), F.struct("distance", -F.col("t"))).alias("at"))
    n = F.col("n").cast("double")
    p_value = F.least(F.lit(1.0), 2 * F.exp(-6 * F.col("distance") * F.col("distance") / (n * n * n + n * n)))
    return (
        best.select("vendor_id", "at.*")
        .withColumn("p_value", F.round(p_value, 6))
        .where(F.col("p_value") <= significance)
        .join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "left")
        .select(
            "vendor_id",
            "vendor_name",
            F.date_format(F.add_months("month", 1), "yyyy-MM").alias("month"),
            F.col("t").alias("months_before"),
            (F.col("n") - F.col("t")).alias("months_after"),
            F.round(F.col("so_far") / F.col("t"), 2).cast(MONEY).alias("spend_before"),
            F.round((F.col("total") - F.col("so_far")) / (F.col("n") - F.col("t")), 2).cast(MONEY).alias("spend_after"),
            "p_value",
        )
    )
