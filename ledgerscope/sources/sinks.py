"""Writers: published clean tables and headered CSV reports.

Every write goes to a fresh version folder (see
:mod:`ledgerscope.sources.storage`), so a new publication or report run
replaces the earlier one for every reader without deleting anything, and
inputs are never touched.  Row counts are gathered while writing through
Spark's ``Observation`` metrics, so no report is computed twice.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators.controls import CheckResult
from ledgerscope.sources import storage

# Reports with a size bound independent of the ledger: written as one file.
SMALL_REPORTS = ("kpis", "benford", "reconciliation", "control_summary", "cleaning_summary")


def publish_tables(
    spark: SparkSession, tables: dict[str, DataFrame], location: str, register: bool = True
) -> DataFrame:
    """Store each DataFrame as a new version of the Parquet table ``location/<name>``.

    The new version replaces earlier ones for :func:`read_published`; with
    ``register`` each table is made queryable by SQL under its name.  Returns
    ``table_name`` and ``rows`` read from the stored tables.  No keys or
    constraints are enforced.
    """
    counts = []
    for name, df in tables.items():
        path = storage.new_version(f"{location.rstrip('/')}/{name}")
        df.write.parquet(path)
        stored = spark.read.parquet(path)
        if register:
            stored.createOrReplaceTempView(name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_check(result: CheckResult, location: str) -> DataFrame:
    """Store a check's flagged rows as ``location/flagged`` and its verdict and count as ``location/verdict``.

    Returns the stored rows, so the check is worked out once.
    """
    spark = result.rows.sparkSession
    publish_tables(spark, {"flagged": result.rows}, location, register=False)
    rows = read_published(spark, location, "flagged")
    publish_tables(spark, {"verdict": replace(result, rows=rows).summary()}, location, register=False)
    return rows


def read_published(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The newest published version of table ``name``."""
    path = storage.latest_version(spark, f"{location.rstrip('/')}/{name}")
    if path is None:
        raise FileNotFoundError(f"no published version of {name} under {location}")
    return spark.read.parquet(path)


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write one headered CSV report to a new folder ``path``; returns its data rows.

    Cells are written untrimmed, and a report with no rows still gets its
    header.  Only reports of bounded size are merged into a single file.
    """
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if single_file:
        observed = observed.coalesce(1)
    (
        observed.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )
    return int(observation.get["rows"])


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], location: str) -> DataFrame:
    """Write each report as headered CSV into a new run folder under ``location``.

    The run folder (``location/v...``) replaces earlier runs for
    :func:`latest_reports`.  Returns ``report`` and ``rows``.
    """
    run = storage.new_version(location)
    written = []
    for name, df in reports.items():
        rows = write_csv_report(df, f"{run}/{name}", single_file=name in SMALL_REPORTS)
        written.append((name, rows))
    return spark.createDataFrame(written, "report string, rows bigint")


def latest_reports(spark: SparkSession, location: str) -> str | None:
    """Folder of the newest report run under ``location`` whose reports were all written."""
    base = location.rstrip("/")
    for name in reversed(storage.child_dirs(spark, base)):
        run = f"{base}/{name}"
        folders = storage.child_dirs(spark, run)
        if folders and all(storage.complete(spark, f"{run}/{f}") for f in folders):
            return run
    return None
