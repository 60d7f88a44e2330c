"""Spend analytics and data-quality profiles over the clean ledger and master.

Ledger rows are aggregated before any join with the vendor master, so joins
move one row per vendor rather than one per posting, and a vendor holding a
large share of postings is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import clean_name, is_blank, parse_amount, parse_date, strip_ws
from ledgerscope.operators.standardise import ROW_KEY
from ledgerscope.session import spread

MONEY = "decimal(38,2)"


def _month(col: str = "txn_date"):
    return F.date_format(F.col(col), "yyyy-MM")


def spend_by_vendor(clean: DataFrame) -> DataFrame:
    """Per non-NULL vendor ID: exact spend and row count of rows with an amount."""
    return (
        clean.where(F.col("amount").isNotNull() & F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(F.sum("amount").alias("_spend"), F.count(F.lit(1)).alias("_n"))
    )


def top_vendor_spend(clean: DataFrame, vendors_clean: DataFrame, limit: int = 20) -> DataFrame:
    """Top vendor names by total spend; namesakes under different IDs merge.

    Orphan and NULL vendors drop out in the inner join.  Ties go to more
    postings, then to the name ascending with NULL last.
    """
    joined = spend_by_vendor(clean).join(vendors_clean.select("vendor_id", "vendor_name"), on="vendor_id", how="inner")
    per_name = joined.groupBy("vendor_name").agg(
        F.sum("_spend").cast(MONEY).alias("total_spend"), F.sum("_n").cast("bigint").alias("n_txns")
    )
    return per_name.orderBy(
        F.desc("total_spend"), F.desc("n_txns"), F.col("vendor_name").asc_nulls_last()
    ).limit(limit)


def category_spend(clean: DataFrame, vendors_clean: DataFrame) -> DataFrame:
    """Spend, postings and active vendors per category exactly as written."""
    joined = spend_by_vendor(clean).join(vendors_clean.select("vendor_id", "category"), on="vendor_id", how="inner")
    return joined.groupBy("category").agg(
        F.sum("_spend").cast(MONEY).alias("total_spend"),
        F.sum("_n").cast("bigint").alias("n_txns"),
        F.count("vendor_id").cast("bigint").alias("n_vendors"),
    )


def monthly_spend(clean: DataFrame) -> DataFrame:
    """Exact spend per calendar month (yyyy-MM) of rows with date and amount."""
    dated = clean.where(F.col("txn_date").isNotNull() & F.col("amount").isNotNull())
    return dated.groupBy(_month().alias("month")).agg(F.sum("amount").cast(MONEY).alias("total_spend"))


def monthly_spend_by_account(clean: DataFrame) -> DataFrame:
    """Exact spend and posting count per (month, GL account)."""
    dated = clean.where(F.col("txn_date").isNotNull() & F.col("amount").isNotNull() & F.col("gl_account").isNotNull())
    return dated.groupBy(_month().alias("month"), "gl_account").agg(
        F.sum("amount").cast(MONEY).alias("total_spend"), F.count(F.lit(1)).cast("bigint").alias("n_txns")
    )


def account_running_total(clean: DataFrame) -> DataFrame:
    """Spend per GL account (NULL account its own row) and its running total
    in binary account order with NULL first.

    The running sum is a window over the per-account aggregate, whose size is
    the number of accounts, never over ledger rows.
    """
    per_account = (
        clean.where(F.col("amount").isNotNull())
        .groupBy("gl_account")
        .agg(F.sum("amount").cast(MONEY).alias("account_total"))
    )
    order = Window.orderBy(F.col("gl_account").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return per_account.select(
        "gl_account", "account_total", F.sum("account_total").over(order).cast(MONEY).alias("running_total")
    )


def orphan_sample(orphan_rows: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` orphan rows by ID, vendor and amount (NULLs last)."""
    cols = ("transaction_id", "vendor_id", "amount")
    return orphan_rows.select(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(limit)


def vendor_name_collisions(vendors_clean: DataFrame) -> DataFrame:
    """Cleaned names held by two or more vendor IDs, with those IDs sorted."""
    named = vendors_clean.where(
        F.col("vendor_id").isNotNull() & F.col("vendor_name").isNotNull() & (F.col("vendor_name") != "")
    )
    per_name = named.groupBy("vendor_name").agg(
        F.countDistinct("vendor_id").alias("n_ids"), F.sort_array(F.collect_set("vendor_id")).alias("vendor_ids")
    )
    return per_name.where(F.col("n_ids") > 1).select("vendor_name", F.col("n_ids").cast("bigint"), "vendor_ids")


def vendor_master_conflicts(vendors_raw: DataFrame) -> DataFrame:
    """Vendor IDs on more than one master line: line count, distinct cleaned
    names and the line that wins (first by file, then line)."""
    trimmed = vendors_raw.select(
        strip_ws(F.col("vendor_id")).alias("vendor_id"),
        clean_name(F.col("vendor_name")).alias("name"),
        "source_file",
        "line_no",
    ).where(F.col("vendor_id").isNotNull())
    order = F.struct("source_file", "line_no")
    per_id = trimmed.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("name").alias("n_names"),
        F.min_by(F.struct("source_file", "line_no", "name"), order).alias("_kept"),
    )
    return per_id.where(F.col("n_lines") > 1).select(
        "vendor_id",
        F.col("n_lines").cast("bigint"),
        F.col("n_names").cast("bigint"),
        F.col("_kept.source_file").alias("kept_source_file"),
        F.col("_kept.line_no").cast("bigint").alias("kept_line_no"),
        F.col("_kept.name").alias("kept_name"),
    )


def parse_failures(postings: DataFrame) -> DataFrame:
    """Quarantine list: amount or date text that is present but unparseable.

    One row per distinct (file, line, export time, field); blank or NULL text
    is missing, not a failure.
    """
    def failing(field: str, parser):
        raw = F.col(field)
        return F.when(~is_blank(raw) & parser(raw).isNull(), F.struct(F.lit(field).alias("field"), raw.alias("raw_value")))

    failures = postings.select(
        "source_file",
        "line_no",
        "exported_at",
        "transaction_id",
        F.explode(
            F.filter(F.array(failing("amount", parse_amount), failing("txn_date", parse_date)), lambda x: x.isNotNull())
        ).alias("_f"),
    )
    return failures.select(
        "source_file", "line_no", "exported_at", F.col("_f.field").alias("field"), F.col("_f.raw_value").alias("raw_value"), "transaction_id"
    ).dropDuplicates(["source_file", "line_no", "exported_at", "field"])


def source_file_quality(postings: DataFrame) -> DataFrame:
    """Scorecard per export file over raw lines, repeats counted.

    Rows are first grouped by their full content, then each distinct row
    contributes its multiplicity to its file's counts, so ``repeated_rows``
    needs no second pass.  Lines are brought together by their position before
    that: few repeat, and reducing them earlier would hold nearly all for nothing.
    """
    distinct_rows = spread(postings, *ROW_KEY).groupBy(*postings.columns).agg(F.count(F.lit(1)).alias("_m"))
    amount_missing = is_blank(F.col("amount"))
    date_missing = is_blank(F.col("txn_date"))
    m = F.col("_m")
    zero = F.lit(0)
    return distinct_rows.groupBy("source_file").agg(
        F.sum(m).cast("bigint").alias("rows"),
        F.countDistinct("exported_at").cast("bigint").alias("deliveries"),
        F.sum(F.when(amount_missing, m).otherwise(zero)).cast("bigint").alias("amount_missing"),
        F.sum(F.when(~amount_missing & parse_amount(F.col("amount")).isNull(), m).otherwise(zero)).cast("bigint").alias("amount_invalid"),
        F.sum(F.when(date_missing, m).otherwise(zero)).cast("bigint").alias("date_missing"),
        F.sum(F.when(~date_missing & parse_date(F.col("txn_date")).isNull(), m).otherwise(zero)).cast("bigint").alias("date_invalid"),
        F.sum(F.when(is_blank(F.col("vendor_id")), m).otherwise(zero)).cast("bigint").alias("vendor_missing"),
        (F.sum(m) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )
