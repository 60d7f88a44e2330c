"""Readers for the ledger's stored tables.

Each table is a Parquet dataset in a folder given by the caller.  The readers
select the columns the audit uses by name, so Parquet scans prune everything
else and filters placed later push down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTING_COLUMNS = (
    "transaction_id",
    "vendor_id",
    "invoice_number",
    "txn_date",
    "amount",
    "currency",
    "gl_account",
    "description",
    "source_file",
    "line_no",
    "exported_at",
)
VENDOR_COLUMNS = ("vendor_id", "vendor_name", "category", "source_file", "line_no")
REVIEW_COLUMNS = ("review_id", "transaction_id", "reviewed_at", "outcome", "reviewer", "note")
EXPORT_FILE_COLUMNS = ("file_name", "file_format", "received_at", "content")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ledger lines: all text as exported, plus file, line and export time."""
    df = read_table(spark, tables_dir, "ap_postings")
    return df.select(
        *[F.col(c) for c in POSTING_COLUMNS[:-2]],
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
    )


def read_vendor_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor master as raw text, with each line's file and position.

    Nothing is trimmed, re-cased or de-duplicated here; the position columns
    decide which line wins in :func:`ledgerscope.operators.standardise.keep_first_per_key`.
    """
    df = read_table(spark, tables_dir, "vendor_master")
    return df.select(
        "vendor_id", "vendor_name", "category", "source_file", F.col("line_no").cast("bigint").alias("line_no")
    )


def read_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw control totals: account text and total text."""
    return read_table(spark, tables_dir, "control_totals").select("gl_account", "control_total")


def read_review_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, "review_outcomes")
    return df.select(
        F.col("review_id").cast("bigint").alias("review_id"),
        "transaction_id",
        F.col("reviewed_at").cast("timestamp_ntz").alias("reviewed_at"),
        "outcome",
        "reviewer",
        "note",
    )


def read_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files as delivered: name, format, arrival time and bytes."""
    df = read_table(spark, tables_dir, "export_files")
    return df.select(
        "file_name", "file_format", F.col("received_at").cast("timestamp_ntz").alias("received_at"), "content"
    )


def read_posting_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who keyed each posting into the ledger, and when."""
    df = read_table(spark, tables_dir, "posting_entries")
    return df.select(
        F.col("entry_id").cast("bigint").alias("entry_id"),
        "transaction_id",
        "raised_by",
        F.col("raised_at").cast("timestamp_ntz").alias("raised_at"),
    )


def read_vendor_bank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded state of a vendor's bank details, with who recorded it."""
    df = read_table(spark, tables_dir, "vendor_bank_history")
    return df.select(
        F.col("change_id").cast("bigint").alias("change_id"),
        "vendor_id",
        "bank_account",
        F.col("changed_at").cast("timestamp_ntz").alias("changed_at"),
        "changed_by",
    )
