"""Deliveries over time: an acceptance gate for each, and the trend of the audit measures."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.arith import round_ratio_half_even
from ledgerscope.operators.controls import CRITICAL, MONEY, any_null, master_keys
from ledgerscope.operators.screens import PAYMENT_KEY

DELIVERY = ("source_file", "exported_at")


def completeness_gate(clean: DataFrame, min_pct: str = "95", fields: tuple[str, ...] = CRITICAL) -> DataFrame:
    """Accept a delivery when each field is present in more than ``min_pct`` percent of its rows.

    The comparison uses whole counts, so exactly the threshold fails whatever
    the rounding of the reported percentage.
    """
    counts = clean.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(f"_n_{c}") for c in fields])
    share = F.lit(Decimal(min_pct))
    failed = F.array_compact(
        F.array(*[F.when(F.col(f"_n_{c}") * 100 <= F.col("rows") * share, F.lit(c)) for c in fields])
    )
    fewest = F.least(*[F.col(f"_n_{c}") for c in fields]) if len(fields) > 1 else F.col(f"_n_{fields[0]}")
    return counts.select(
        *DELIVERY,
        "rows",
        round_ratio_half_even(fewest, F.col("rows"), 2, scale=100).alias("min_pct"),
        failed.alias("failed_fields"),
        (F.size(failed) == 0).alias("accepted"),
    )


def route_deliveries(clean: DataFrame, gate: DataFrame, location: str) -> None:
    """Write every clean row under ``location``, in ``accepted=true`` or, quarantined, ``accepted=false``."""
    clean.join(gate.select(*DELIVERY, "accepted"), [*DELIVERY]).write.partitionBy("accepted").parquet(location)


def line_versions(clean: DataFrame) -> DataFrame:
    """The versions of each ledger line in the month-end ledgers: ``_row``, from month ``_from`` until before ``_until``.

    A month keeps a line's latest export; the version stays until a later month
    brings another.
    """
    month = F.date_format("exported_at", "yyyy-MM")
    row = F.struct("transaction_id", "vendor_id", "invoice_number", "txn_date", "amount")
    versions = clean.groupBy("source_file", "line_no", month.alias("_from")).agg(F.max_by(row, F.col("exported_at")).alias("_row"))
    line = Window.partitionBy("source_file", "line_no").orderBy("_from")
    return versions.withColumn("_until", F.lead("_from").over(line))


def line_events(clean: DataFrame) -> DataFrame:
    """When each version of a ledger line enters (+1) and leaves (-1) the month-end ledger."""
    spans = line_versions(clean)
    moves = F.array(
        F.struct(F.col("_from").alias("month"), F.lit(1).alias("_change")),
        F.struct(F.col("_until").alias("month"), F.lit(-1).alias("_change")),
    )
    return spans.select("_row.*", F.inline(moves)).where(F.col("month").isNotNull())


def _monthly_change(events: DataFrame, keys: tuple[str, ...], measure, name: str) -> DataFrame:
    """Month by month, the change in the sum over keys of ``measure(rows held by the key)``.

    Rows are counted per key and month before any window, so a key with very
    many rows brings one row a month.
    """
    per_month = events.groupBy(*keys, "month").agg(F.sum("_change").alias("_n"))
    history = Window.partitionBy(*keys).orderBy("month")
    held = per_month.withColumn("_value", measure(F.sum("_n").over(history)))
    change = F.col("_value") - F.coalesce(F.lag("_value").over(history), F.lit(0))
    return held.withColumn("_delta", change).groupBy("month").agg(F.sum("_delta").alias(name))


def kpi_history(events: DataFrame, vendors_clean: DataFrame) -> DataFrame:
    """The headline measures of the ledger as it stood at the end of each export month.

    Works on the changes that :func:`line_events` lists, not on a copy of the
    ledger for each month: every measure is a running sum of monthly changes.
    """
    rows = events.groupBy("month").agg(
        F.sum("_change").alias("total_transactions"),
        F.sum(F.col("amount") * F.col("_change")).cast(MONEY).alias("total_spend"),
        F.sum(F.when(any_null(CRITICAL), F.col("_change"))).alias("missing_field_rows"),
    )
    with_vendor = events.where(F.col("vendor_id").isNotNull())
    orphans = with_vendor.groupBy("vendor_id", "month").agg(F.sum("_change").alias("_n")).join(master_keys(vendors_clean), "vendor_id", "left_anti")

    def repeated(n):
        return F.when(n > 1, n).otherwise(F.lit(0))

    changes = [
        _monthly_change(with_vendor, ("vendor_id",), lambda n: F.when(n > 0, 1).otherwise(0), "distinct_vendors"),
        _monthly_change(events.where(F.col("transaction_id").isNotNull()), ("transaction_id",), repeated, "duplicate_ids"),
        orphans.groupBy("month").agg(F.sum("_n").alias("orphan_vendor_rows")),
        _monthly_change(with_vendor.where(F.col("amount").isNotNull()), PAYMENT_KEY, repeated, "duplicate_payment_candidates"),
    ]
    for change in changes:
        rows = rows.join(change, "month", "left")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    measures = (
        "total_transactions", "total_spend", "distinct_vendors", "missing_field_rows", "duplicate_ids", "orphan_vendor_rows",
        "duplicate_payment_candidates",
    )
    return rows.select(
        "month",
        *[F.coalesce(F.sum(m).over(so_far), F.lit(0)).cast(MONEY if m == "total_spend" else "bigint").alias(m) for m in measures],
    )


def _shared_spans(versions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """When each version shares its ``keys`` with another: the spans of months in which the keys are held twice or more.

    Holders are counted by their changes, so a key brings one row a month at
    most, and only versions of keys that are ever shared are joined.
    """
    moves = F.array(F.struct(F.col("_from").alias("_at"), F.lit(1).alias("_change")), F.struct(F.col("_until").alias("_at"), F.lit(-1).alias("_change")))
    changes = versions.select(*keys, F.inline(moves)).groupBy(*keys, "_at").agg(F.sum("_change").alias("_change"))
    history = Window.partitionBy(*keys).orderBy("_at")
    held = changes.withColumn("_held", F.sum("_change").over(history)).withColumn("_end", F.lead("_at").over(history))
    spans = held.where("_held > 1").select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_at", "_end")
    meet = (F.col("_at") < F.col("_until")) & (F.col("_from") < F.col("_end"))
    for k in keys:
        meet = meet & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return versions.join(spans, meet).select("source_file", "line_no", F.greatest("_from", "_at").alias("_from"), F.least("_until", "_end").alias("_until"))


def exception_lifecycle(versions: DataFrame, vendors_clean: DataFrame) -> DataFrame:
    """For each ledger line and check it ever failed at a month's end: since when, until when, how often, and whether it still does.

    ``versions`` is the stored result of :func:`line_versions`.  Works on spans
    of months; no ledger is copied for each month.  A line can start to fail
    because another one arrives, and stop because either is replaced.
    """
    months = [row[0] for row in versions.select("_from").distinct().orderBy("_from").collect()]
    if not months:
        months = [""]
    names = F.array(*[F.lit(m) for m in months])
    place = {c: F.coalesce(F.array_position(names, F.col(c)), F.lit(len(months) + 1)).cast("int").alias(c) for c in ("_from", "_until")}
    rows = versions.select("source_file", "line_no", "_row.*", *place.values())

    with_vendor = rows.where(F.col("vendor_id").isNotNull())
    failures = {
        "completeness": rows.where(any_null(CRITICAL)),
        "uniqueness": _shared_spans(rows.where(F.col("transaction_id").isNotNull()), ("transaction_id",)),
        "referential_integrity": with_vendor.join(master_keys(vendors_clean), "vendor_id", "left_anti"),
        "duplicate_payments": _shared_spans(with_vendor.where(F.col("amount").isNotNull()), PAYMENT_KEY),
    }
    spans = [df.select("source_file", "line_no", F.lit(check).alias("__check"), "_from", "_until") for check, df in failures.items()]
    together = reduce(DataFrame.unionByName, spans).groupBy("source_file", "line_no", "__check")
    found = together.agg(F.min("_from").alias("_from"), F.max("_until").alias("_until"), F.sum(F.col("_until") - F.col("_from")).alias("n_audits"))
    return found.select(
        "source_file", "line_no", "__check",
        F.element_at(names, F.col("_from")).alias("first_month"),
        F.element_at(names, F.col("_until") - 1).alias("last_month"),
        "n_audits",
        (F.col("_until") > len(months)).alias("is_open"),
    )
