"""Data-quality controls: completeness, uniqueness, referential integrity and
reconciliation of account totals against independent control totals.

Each check returns a :class:`CheckResult` whose ``rows`` are the flagged ledger
rows.  Nothing is evaluated until an action runs, so checks over the same
clean ledger share its scan and, inside one plan, its shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.arith import round_ratio_half_even

CRITICAL = ("transaction_id", "vendor_id", "txn_date", "amount")
DEFAULT_TOLERANCE = "0.01"
CONTROL_TOTAL_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?$"
MONEY = "decimal(38,2)"


@dataclass(frozen=True)
class CheckResult:
    """A control or screen over a table.

    ``rows`` holds the flagged rows.  ``has_verdict`` is false for screens,
    which signal rows for investigation without passing or failing.
    """

    check: str
    rows: DataFrame
    has_verdict: bool = True

    def summary(self) -> DataFrame:
        """One row: ``check_name``, ``passed`` (NULL for screens), ``issue_count``."""
        counted = self.rows.agg(F.count(F.lit(1)).alias("issue_count"))
        passed = (F.col("issue_count") == 0) if self.has_verdict else F.lit(None).cast("boolean")
        return counted.select(F.lit(self.check).alias("check_name"), passed.alias("passed"), "issue_count")

    def count(self) -> int:
        return self.rows.count()

    def passed(self) -> bool | None:
        return (self.count() == 0) if self.has_verdict else None


def any_null(columns) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def completeness_profile(clean: DataFrame, columns=CRITICAL) -> DataFrame:
    """Percentage of non-NULL values per column, rounded half to even to 2 places.

    NULL percentages when the table is empty.  One aggregate pass, then the
    counts are unpivoted into one row per column.
    """
    counts = clean.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    long = counts.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("_n")) for i, c in enumerate(columns)])
        ).alias("_c"),
    )
    return long.select(
        F.col("_c.column_name").alias("column_name"),
        round_ratio_half_even(F.col("_c._n"), F.col("_rows"), 2, scale=100).alias("completeness_pct"),
    )


def check_completeness(clean: DataFrame, critical=CRITICAL) -> CheckResult:
    """Rows missing any critical field, each flagged once as ``missing_critical_field``.

    An empty-string ID counts as present.
    """
    rows = clean.where(any_null(critical)).withColumn("__issue", F.lit("missing_critical_field"))
    return CheckResult("completeness", rows)


def repeated_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Non-NULL key values held by two or more rows (one row per value)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1).select(key)


def check_uniqueness(clean: DataFrame, key: str = "transaction_id") -> CheckResult:
    """Every row whose non-NULL key is shared with another row, as ``duplicate_transaction_id``.

    The repeated keys are found by a grouped count, reduced map-side so a hot
    key does not land whole in one task, and joined back as a semi join.
    """
    rows = clean.join(repeated_keys(clean, key), on=key, how="left_semi").withColumn(
        "__issue", F.lit("duplicate_transaction_id")
    )
    return CheckResult("uniqueness", rows.select(*clean.columns, "__issue"))


def master_keys(vendors: DataFrame, key: str = "vendor_id") -> DataFrame:
    """Distinct non-NULL keys of the vendor master."""
    return vendors.where(F.col(key).isNotNull()).select(key).distinct()


def check_referential_integrity(clean: DataFrame, vendors: DataFrame, key: str = "vendor_id") -> CheckResult:
    """Rows whose non-NULL vendor ID is absent from the master, as ``orphan_vendor_id``.

    Comparison is exact and case-sensitive; the empty string is an orphan and
    NULL IDs on either side match nothing.  An anti join: Spark broadcasts the
    master only when its measured size is under the broadcast threshold.
    """
    rows = (
        clean.where(F.col(key).isNotNull())
        .join(master_keys(vendors, key), on=key, how="left_anti")
        .withColumn("__issue", F.lit("orphan_vendor_id"))
    )
    return CheckResult("referential_integrity", rows.select(*clean.columns, "__issue"))


def read_control_totals_strict(control: DataFrame) -> DataFrame:
    """Control totals typed strictly: account text as is, total as decimal(18,2).

    Evaluation fails with an error, instead of returning rows, when a total is
    not plain decimal text with at most two places, does not fit the type, or an
    account repeats.
    """
    per_account = control.groupBy("gl_account").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("control_total").alias("control_total"),
        F.count_if(~F.col("control_total").rlike(CONTROL_TOTAL_PATTERN) | F.col("control_total").isNull()).alias("_bad"),
    )
    typed = F.col("control_total").try_cast("decimal(18,2)")
    total = (
        F.when(F.col("_n") > 1, F.raise_error(F.concat(F.lit("control account repeats: "), F.col("gl_account"))))
        .when(F.col("_bad") > 0, F.raise_error(F.concat(F.lit("control total is not a number: "), F.col("gl_account"))))
        .otherwise(F.coalesce(typed, F.raise_error(F.concat(F.lit("control total is too large: "), F.col("gl_account")))))
    )
    return per_account.select("gl_account", total.cast("decimal(18,2)").alias("control_total"))


def account_totals(clean: DataFrame, account: str = "gl_account", amount: str = "amount") -> DataFrame:
    """Exact sum of non-NULL amounts per non-NULL account, 0 when all are NULL."""
    return (
        clean.where(F.col(account).isNotNull())
        .groupBy(account)
        .agg(F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("actual_total"))
    )


def build_control_totals(clean: DataFrame) -> DataFrame:
    """Per-account totals of a trusted ledger, kept as control totals for later tie-outs."""
    return account_totals(clean).select("gl_account", F.col("actual_total").alias("control_total"))


def reconcile_totals(actual: DataFrame, control_typed: DataFrame, tolerance: str = DEFAULT_TOLERANCE) -> DataFrame:
    """Tie per-account actual totals to typed control totals.

    One row per account on either side; a missing side counts 0.  ``variance``
    is actual minus control, exact; ``reconciled`` when ``|variance| <= tolerance``.
    """
    joined = actual.join(control_typed, on="gl_account", how="full_outer")
    control_total = F.coalesce(F.col("control_total"), F.lit(0)).cast(MONEY)
    actual_total = F.coalesce(F.col("actual_total"), F.lit(0)).cast(MONEY)
    variance = (actual_total - control_total).cast(MONEY)
    return joined.select(
        "gl_account",
        control_total.alias("control_total"),
        actual_total.alias("actual_total"),
        variance.alias("variance"),
        (F.abs(variance) <= F.lit(tolerance).cast(MONEY)).alias("reconciled"),
    )


def reconcile(clean: DataFrame, control: DataFrame, tolerance: str = DEFAULT_TOLERANCE) -> DataFrame:
    """Reconciliation detail of the clean ledger against raw control totals.

    Totals are aggregated before the join (partial sums map-side), so only one
    row per account is shuffled into the full outer join.
    """
    return reconcile_totals(account_totals(clean), read_control_totals_strict(control), tolerance)


def reconciliation_breaks(detail: DataFrame) -> CheckResult:
    """Accounts that do not reconcile; the check passes when there are none."""
    return CheckResult("reconciliation", detail.where(~F.col("reconciled")))
