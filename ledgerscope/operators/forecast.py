"""Per-vendor monthly spend forecasts from least-squares trends.

A vendor's history runs from its first month with spend to the ledger's last
export month; months without postings count as zero spend.  The sums a linear fit
needs over that range are closed-form in the month index for the zero
months, so the fit is a single grouped aggregation of the vendor's actual
months, with no calendar grid materialised.  The trend is damped towards the
vendor's recent level, and forecasts are never negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 3
RECENT_MONTHS = 3


def _month_index(col):
    return F.year(col) * 12 + F.month(col) - 1


def vendor_spend_forecast(clean: DataFrame, vendors_clean: DataFrame, horizon: int = HORIZON, damping: float = 0.5) -> DataFrame:
    """Forecast spend per vendor for the ``horizon`` months after the ledger's last month."""
    # A posting dated after its own export is a misread date, not future spend.
    dated = clean.where(
        F.col("vendor_id").isNotNull()
        & F.col("txn_date").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("txn_date") <= F.col("exported_at"))
    )
    monthly = dated.groupBy("vendor_id", _month_index(F.col("txn_date")).alias("t")).agg(
        F.sum("amount").cast("double").alias("y")
    )
    # The ledger ends with its last export month.
    last = clean.agg(F.max(_month_index(F.col("exported_at"))).alias("last_t"))
    fitted = monthly.crossJoin(F.broadcast(last)).groupBy("vendor_id", "last_t").agg(
        F.min("t").alias("first_t"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("t")).alias("sty"),
        F.sum(F.when(F.col("t") > F.col("last_t") - RECENT_MONTHS, F.col("y")).otherwise(0.0)).alias("recent"),
        F.count(F.lit(1)).alias("active_months"),
    )
    a, b = F.col("first_t").cast("double"), F.col("last_t").cast("double")
    n = b - a + 1
    st = (a + b) * n / 2
    stt = (b * (b + 1) * (2 * b + 1) - (a - 1) * a * (2 * a - 1)) / 6
    denom = n * stt - st * st
    slope = F.when(denom > 0, (n * F.col("sty") - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * st) / n
    level = F.col("recent") / F.least(n, F.lit(float(RECENT_MONTHS)))
    model = fitted.select(
        "vendor_id", "last_t", n.alias("history_months"), "active_months", slope.alias("slope"), intercept.alias("intercept"), level.alias("level")
    )
    steps = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    t_future = F.col("last_t") + F.col("h")
    trend = F.col("intercept") + F.col("slope") * t_future
    blended = F.greatest(F.lit(0.0), F.lit(damping) * trend + F.lit(1 - damping) * F.col("level"))
    month = F.make_date((t_future / 12).cast("int"), (F.pmod(t_future, F.lit(12)) + 1).cast("int"), F.lit(1))
    out = steps.select(
        "vendor_id",
        F.date_format(month, "yyyy-MM").alias("month"),
        F.col("h").cast("int").alias("horizon"),
        F.round(blended, 2).cast("decimal(38,2)").alias("forecast_spend"),
        F.col("history_months").cast("int").alias("history_months"),
        F.col("active_months").cast("int").alias("active_months"),
    )
    return out.join(vendors_clean.select("vendor_id", "vendor_name"), "vendor_id", "left").select(
        "vendor_id", "vendor_name", "month", "horizon", "forecast_spend", "history_months", "active_months"
    )
