"""One job per report or query, each taking a session and a folder of tables.

The folder holds the ledger's Parquet tables (``ap_postings``,
``vendor_master``, ``control_totals``, ``export_files``, ``review_outcomes``).
Every job returns a DataFrame.  Most run only once the caller acts on it; those
that store something, such as the verdict of a check, do so when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.operators import (
    analytics,
    anomaly,
    approx,
    benford,
    bridge,
    controls,
    deliveries,
    forecast,
    graph,
    keying,
    learning,
    numbering,
    payments,
    reports,
    review,
    sampling,
    screens,
    seeding,
    segregation,
    spend_shifts,
    standardise,
    vendor_names,
)
from ledgerscope.plans.inputs import AuditInputs
from ledgerscope.plans import audit
from ledgerscope.session import new_work_dir, spread, stored
from ledgerscope.sources import exports, sinks
from ledgerscope.sources.ledger_store import LedgerStore


def _inputs(spark: SparkSession, tables_dir: str) -> AuditInputs:
    return AuditInputs(spark, tables_dir)


def _shared(spark: SparkSession, tables_dir: str, *columns: str) -> AuditInputs:
    """Inputs for jobs that read the clean ledger, or ``columns`` of it, in several branches: it is materialised once."""
    return AuditInputs(spark, tables_dir, materialize=True, **({"columns": columns} if columns else {}))


# What the row-level checks and their counts read of the ledger.
CHECKED_COLUMNS = ("transaction_id", "vendor_id", "invoice_number", "txn_date", "amount", "gl_account")
# What the duplicate screens and the features built on them read of the ledger.
SCREENED_COLUMNS = ("transaction_id", "vendor_id", "invoice_number", "txn_date", "amount")


def _checked(result: controls.CheckResult) -> DataFrame:
    """The rows that a check flags; they are stored with its verdict and count."""
    return sinks.publish_check(result, new_work_dir(result.rows.sparkSession, result.check))


# Standardisation -----------------------------------------------------------


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ledger lines parsed into typed postings, exact repeats removed; stored with the counts of the cleaning."""
    inputs = _inputs(spark, tables_dir)
    location = new_work_dir(spark, "clean")
    sinks.publish_tables(spark, {"transactions": inputs.clean}, location, register=False)
    clean = sinks.read_published(spark, location, "transactions")
    sinks.publish_tables(spark, {"cleaning_summary": standardise.cleaning_summary(inputs.postings, clean)}, location, register=False)
    return clean


def clean_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor master with trimmed IDs, cleaned names, first line per ID."""
    return _inputs(spark, tables_dir).vendors


def standardise_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct money text of the ledger and its parsed amount."""
    return standardise.standardise_amounts(_inputs(spark, tables_dir).postings)


def standardise_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct date text of the ledger and its parsed timestamp."""
    return standardise.standardise_dates(_inputs(spark, tables_dir).postings)


def standardise_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct vendor name of the master and its cleaned form."""
    return standardise.standardise_names(_inputs(spark, tables_dir).vendors_raw)


def trim_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed transaction and vendor IDs of every ledger line."""
    return standardise.trim_keys(_inputs(spark, tables_dir).postings)


def drop_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ledger lines with exact repeats removed."""
    return standardise.drop_exact_duplicates(spread(_inputs(spark, tables_dir).postings, *standardise.ROW_KEY))


def cleaning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rows in, repeats removed, rows out and missing values."""
    inputs = _inputs(spark, tables_dir)
    return standardise.cleaning_summary(inputs.postings, inputs.clean)


def keep_first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest vendor master line per trimmed vendor ID."""
    return standardise.keep_first_per_key(_inputs(spark, tables_dir).vendors_raw)


# Sources --------------------------------------------------------------------


def read_vendor_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor master as raw text with file and line positions."""
    return _inputs(spark, tables_dir).vendors_raw


def read_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals typed strictly; bad totals or repeated accounts fail."""
    return controls.read_control_totals_strict(_inputs(spark, tables_dir).control_raw)


# Controls -------------------------------------------------------------------


def completeness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of populated values per critical ledger column."""
    return controls.completeness_profile(_inputs(spark, tables_dir).ledger(*controls.CRITICAL))


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows missing a critical field."""
    return _checked(controls.check_completeness(_inputs(spark, tables_dir).clean))


def check_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose transaction ID is shared with another row."""
    return _checked(controls.check_uniqueness(_inputs(spark, tables_dir).clean))


def check_referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose vendor ID is absent from the master."""
    inputs = _inputs(spark, tables_dir)
    return _checked(controls.check_referential_integrity(inputs.clean, inputs.vendors))


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account tie-out of ledger totals to control totals."""
    return _inputs(spark, tables_dir).recon_detail


def reconciliation_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that do not tie to their control totals."""
    return _checked(controls.reconciliation_breaks(_inputs(spark, tables_dir).recon_detail))


def reconciliation_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, how much of the gap to the control total is replaced, repeated or duplicated lines."""
    inputs = _shared(spark, tables_dir, *bridge.BRIDGE_COLUMNS)
    return bridge.reconciliation_bridge(inputs.clean, inputs.control_raw)


def posting_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of posting numbers missing from every export, and how many of them were keyed."""
    inputs = _inputs(spark, tables_dir)
    exported = inputs.postings.select("transaction_id").unionByName(exports.read_exports(inputs.export_files).select("transaction_id"))
    return numbering.posting_number_gaps(exported, inputs.posting_entries)


def build_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account totals of the ledger, kept for a later tie-out."""
    return controls.build_control_totals(_inputs(spark, tables_dir).ledger("gl_account", "amount"))


# Screens --------------------------------------------------------------------


def duplicate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows sharing vendor, invoice and amount with another row."""
    return _shared(spark, tables_dir).duplicate_rows


def duplicate_payment_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most repeated vendor, invoice and amount groups."""
    return screens.duplicate_payment_groups(_inputs(spark, tables_dir).ledger("vendor_id", "invoice_number", "amount"))


def near_duplicate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same vendor and amount within three days under different IDs."""
    return _inputs(spark, tables_dir).near_pairs


def late_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings exported more than 30 days after their posting date."""
    return screens.late_postings(_inputs(spark, tables_dir).clean)


def reexport_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of re-exported files whose content changed."""
    return screens.reexport_changes(_inputs(spark, tables_dir).postings)


def tag_first_digit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean ledger with each amount's first significant digit."""
    return benford.tag_first_digit(_inputs(spark, tables_dir).clean)


def benford_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed against expected first-digit frequencies, nine rows."""
    return benford.benford_table(_inputs(spark, tables_dir).ledger("amount"))


def benford_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benford test statistics of the whole ledger."""
    return _inputs(spark, tables_dir).benford


def benford_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows behind the most over-represented first digit."""
    return benford.benford_drilldown(_shared(spark, tables_dir).clean)


def benford_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benford test statistics per GL account."""
    return benford.benford_by_group(_inputs(spark, tables_dir).ledger("gl_account", "amount"), ["gl_account"])


def benford_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benford test statistics per vendor with at least 300 sample rows."""
    return benford.benford_by_group(_inputs(spark, tables_dir).ledger("vendor_id", "amount"), ["vendor_id"], min_n=300)


def benford_first_two_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-two-digit Benford table of amounts of ten or more."""
    return benford.benford_first_two_digits(spark, _inputs(spark, tables_dir).ledger("amount"))


# Analyst queries --------------------------------------------------------------


def top_vendor_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty vendor names by spend."""
    inputs = _inputs(spark, tables_dir)
    return analytics.top_vendor_spend(inputs.ledger("vendor_id", "amount"), inputs.vendors)


def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per calendar month."""
    return analytics.monthly_spend(_inputs(spark, tables_dir).ledger("txn_date", "amount"))


def monthly_spend_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and postings per month and GL account."""
    return analytics.monthly_spend_by_account(_inputs(spark, tables_dir).ledger("txn_date", "gl_account", "amount"))


def account_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per GL account with a running total in account order."""
    return analytics.account_running_total(_inputs(spark, tables_dir).ledger("gl_account", "amount"))


def orphan_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten orphan rows in a fixed order."""
    inputs = _shared(spark, tables_dir)
    return analytics.orphan_sample(controls.check_referential_integrity(inputs.clean, inputs.vendors).rows)


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, postings and vendors per vendor category."""
    inputs = _inputs(spark, tables_dir)
    return analytics.category_spend(inputs.ledger("vendor_id", "amount"), inputs.vendors)


def vendor_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned vendor names held by more than one vendor ID."""
    return analytics.vendor_name_collisions(_inputs(spark, tables_dir).vendors)


def misspelt_vendor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor names one or two characters apart, with the IDs that hold them."""
    return vendor_names.misspelt_vendor_names(_inputs(spark, tables_dir).vendors)


def vendor_master_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor IDs on more than one master line and which line wins."""
    return analytics.vendor_master_conflicts(_inputs(spark, tables_dir).vendors_raw)


def parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and date texts that are present but cannot be parsed, stored as a quarantine table."""
    location = new_work_dir(spark, "quarantine")
    sinks.publish_tables(spark, {"parse_failures": analytics.parse_failures(_inputs(spark, tables_dir).postings)}, location, register=False)
    return sinks.read_published(spark, location, "parse_failures")


def source_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality scorecard per export file."""
    return analytics.source_file_quality(_inputs(spark, tables_dir).postings)


# Reports ----------------------------------------------------------------------


def kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline audit measures."""
    return _shared(spark, tables_dir, *CHECKED_COLUMNS).kpis


def exceptions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed (row, check) pair and every unreconciled account."""
    return _shared(spark, tables_dir).exceptions


def control_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict and issue count per control and screen."""
    inputs = _shared(spark, tables_dir, *CHECKED_COLUMNS)
    return reports.control_summary(inputs.flagged, inputs.breaks)


def exception_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exception counts by check and by issue."""
    return reports.exception_counts(_shared(spark, tables_dir).exceptions)


def exception_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate-payment and orphan exceptions, as a dashboard slicer would show them."""
    return reports.exception_detail(
        _shared(spark, tables_dir).exceptions, checks=["duplicate_payments", "referential_integrity"]
    )


def vendor_exception_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor: postings, spend and flagged rows per check."""
    return reports.vendor_exception_profile(_shared(spark, tables_dir, *CHECKED_COLUMNS).flagged)


def account_exception_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: reconciliation result and exception-row counts."""
    inputs = _shared(spark, tables_dir, *CHECKED_COLUMNS)
    return reports.account_exception_summary(inputs.recon_detail, inputs.flagged)


# Ingestion ----------------------------------------------------------------------


def normalise_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names of every export file, as written and normalised."""
    return exports.normalise_headers(_inputs(spark, tables_dir).export_files)


def read_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of every CSV export, aligned by column name."""
    return exports.read_csv_exports(_inputs(spark, tables_dir).export_files)


def read_excel_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of every workbook export's first sheet, aligned by column name."""
    return exports.read_excel_exports(_inputs(spark, tables_dir).export_files)


def union_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV and workbook records stacked by column name."""
    files = _inputs(spark, tables_dir).export_files
    return exports.union_exports(exports.read_csv_exports(files), exports.read_excel_exports(files))


def ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ingestion job's rows, stored with the record counts and the header check; fails when there is no export file."""
    files = _inputs(spark, tables_dir).export_files
    location = new_work_dir(spark, "ingested")
    rows, _, headers = exports.ingest_exports(files)
    sinks.publish_tables(spark, {"records": rows}, location, register=False)
    records = sinks.read_published(spark, location, "records")
    sinks.publish_tables(spark, {"manifest": exports.ingest_manifest(files, records), "header_check": headers}, location, register=False)
    return records


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per export file and in total."""
    files = _inputs(spark, tables_dir).export_files
    rows = exports.union_exports(exports.read_csv_exports(files), exports.read_excel_exports(files))
    return exports.ingest_manifest(files, rows)


def validate_export_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required and unexpected header columns per export file."""
    return exports.validate_export_schema(_inputs(spark, tables_dir).export_files)


# Stored outputs -------------------------------------------------------------------


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ledger and vendor master stored as tables and registered for SQL."""
    inputs = _inputs(spark, tables_dir)
    location = new_work_dir(spark, "published")
    return sinks.publish_tables(spark, {"transactions": inputs.clean, "vendors": inputs.vendors}, location)


def write_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four audit reports written as headered CSV."""
    inputs = _shared(spark, tables_dir)
    return sinks.write_reports(spark, audit.build_reports(inputs), new_work_dir(spark, "reports"))


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole audit run; returns its KPI row."""
    return audit.run_audit(spark, tables_dir, new_work_dir(spark, "audit")).kpis


def incremental_ledger_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery upserted into a stored ledger, latest export winning."""
    store = LedgerStore(spark, new_work_dir(spark, "ledger-store"))
    postings = _inputs(spark, tables_dir).postings
    store.apply(postings)
    return store.current()


def compact_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored ledger after a first load, a merge of the last month's deliveries, and compaction into one version."""
    store = LedgerStore(spark, new_work_dir(spark, "ledger-store"))
    postings = _inputs(spark, tables_dir).postings
    last_month = postings.agg(F.date_trunc("month", F.max("exported_at")).cast("timestamp_ntz")).first()[0]
    store.apply(postings.where(F.col("exported_at") < F.lit(last_month)))
    store.apply(postings)
    store.compact()
    return store.current()


# Approximate aggregates -----------------------------------------------------------


def approx_distinct_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vendors paid per month."""
    return approx.approx_distinct_vendors(_inputs(spark, tables_dir).ledger("txn_date", "vendor_id"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of amounts per account."""
    return approx.approx_amount_quantiles(_inputs(spark, tables_dir).ledger("gl_account", "amount"))


def approx_heavy_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors holding at least one percent of ledger rows."""
    return approx.approx_heavy_vendors(_inputs(spark, tables_dir).ledger("vendor_id"))


# Control testing --------------------------------------------------------------------


def inject_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the clean ledger with defects seeded by key rules."""
    return seeding.inject_defects(_inputs(spark, tables_dir).clean)


def render_dirty_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed amounts and dates rendered as messy export text."""
    return seeding.render_dirty_export(_inputs(spark, tables_dir).clean)


# Reviews ----------------------------------------------------------------------------


def latest_review_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current auditor decision per reviewed posting."""
    return review.latest_review_outcomes(_inputs(spark, tables_dir).reviews)


def screen_review_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many screened postings auditors reviewed and confirmed."""
    inputs = _shared(spark, tables_dir, *SCREENED_COLUMNS)
    latest = review.latest_review_outcomes(inputs.reviews)
    return review.screen_review_yield(inputs.duplicate_rows, inputs.near_pairs, latest)


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The auditors' work list: flagged postings, less what reviews have settled."""
    inputs = _shared(spark, tables_dir, *CHECKED_COLUMNS)
    pairs = inputs.near_pairs
    conflicts = segregation.vendor_maintenance_conflicts(inputs.clean, inputs.posting_entries, inputs.bank_history)
    screened = {
        "near_duplicate_payments": pairs.select(F.explode(F.array("first_id", "second_id")).alias("transaction_id")),
        "late_postings": screens.late_postings(inputs.clean),
        "split_invoice_screen": payments.split_invoices(inputs.current).select(F.explode("transaction_ids").alias("transaction_id")),
        "vendor_maintenance_conflicts": conflicts.rows,
    }
    return review.review_queue(inputs.flagged, screened, review.latest_review_outcomes(inputs.reviews))


# Clusters ---------------------------------------------------------------------------


def vendor_entity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor IDs linked by shared names or shared invoice and amount."""
    inputs = _shared(spark, tables_dir)
    return graph.vendor_entity_clusters(inputs.clean, inputs.vendors)


def duplicate_payment_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate payments chained into clusters."""
    return graph.duplicate_payment_clusters(_shared(spark, tables_dir, "transaction_id", "vendor_id", "txn_date", "amount").clean)


# Learned and statistical scoring ----------------------------------------------------


def duplicate_review_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-priority scores for duplicate candidates, learned from auditor decisions."""
    inputs = _shared(spark, tables_dir, *SCREENED_COLUMNS)
    work = new_work_dir(spark, "review-model")
    return learning.duplicate_review_classifier(
        inputs.clean,
        inputs.vendors,
        inputs.duplicate_rows,
        inputs.near_pairs,
        review.latest_review_outcomes(inputs.reviews),
        model_path=f"{work}/model",
        scores_path=f"{work}/scores",
    )


def posting_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsupervised anomaly score for every posting with an amount."""
    columns = ("transaction_id", "vendor_id", "txn_date", "amount", "gl_account")
    inputs = _shared(spark, tables_dir, *columns)
    return anomaly.posting_anomaly_scores(inputs.clean, inputs.vendors)


def vendor_spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend forecast per vendor for the months after the ledger ends."""
    inputs = _inputs(spark, tables_dir)
    return forecast.vendor_spend_forecast(inputs.clean, inputs.vendors)


def vendor_spend_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors whose monthly spend moved to another level, and when."""
    inputs = _inputs(spark, tables_dir)
    ledger = stored(standardise.latest_export(inputs.ledger("vendor_id", "txn_date", "amount")), "ledger")
    return spend_shifts.vendor_spend_shifts(ledger, inputs.vendors)


def round_amount_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings for whole multiples of 100."""
    return screens.round_amount_payments(_inputs(spark, tables_dir).clean)


def weekend_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings dated on a weekend."""
    return screens.weekend_postings(_inputs(spark, tables_dir).clean)


# Payments and duties ----------------------------------------------------------------


def split_invoice_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor days whose postings each stay just below the approval threshold but exceed it together."""
    return payments.split_invoices(_inputs(spark, tables_dir).current)


def vendor_bank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed vendor bank accounts followed by large payments."""
    inputs = _inputs(spark, tables_dir)
    return payments.vendor_bank_changes(inputs.current, inputs.bank_history)


def overpayment_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What can be claimed back from vendors for confirmed duplicate payments."""
    inputs = _inputs(spark, tables_dir)
    return payments.overpayment_claims(inputs.current, inputs.vendors, review.latest_review_outcomes(inputs.reviews))


def monetary_unit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The auditor's sample of ledger lines, in proportion to amount."""
    return sampling.monetary_unit_sample(stored(_inputs(spark, tables_dir).current, "ledger"))


def approval_segregation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported postings approved by a person who raised them."""
    inputs = _inputs(spark, tables_dir)
    return _checked(segregation.approval_segregation(exports.read_exports(inputs.export_files), inputs.posting_entries))


def vendor_maintenance_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings raised by the person who last recorded the vendor's bank details."""
    inputs = _inputs(spark, tables_dir)
    ledger = inputs.ledger("transaction_id", "vendor_id")
    return _checked(segregation.vendor_maintenance_conflicts(ledger, inputs.posting_entries, inputs.bank_history))


def keying_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of entries that one person keyed without a longer break."""
    return keying.keying_sessions(_inputs(spark, tables_dir).posting_entries)


# Deliveries over time ---------------------------------------------------------------


def completeness_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per delivery; rows are stored as accepted or quarantined."""
    inputs = _shared(spark, tables_dir)
    gate = deliveries.completeness_gate(inputs.clean)
    deliveries.route_deliveries(inputs.clean, gate, f"{new_work_dir(spark, 'gate')}/deliveries")
    return gate


def audit_kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline measures at the end of each export month."""
    inputs = _inputs(spark, tables_dir)
    ledger = inputs.ledger("transaction_id", "vendor_id", "invoice_number", "txn_date", "amount")
    return deliveries.kpi_history(stored(deliveries.line_events(ledger), "events"), inputs.vendors)


def exception_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Since when and for how many monthly audits each ledger line has failed a check."""
    inputs = _inputs(spark, tables_dir)
    ledger = inputs.ledger("transaction_id", "vendor_id", "invoice_number", "txn_date", "amount")
    return deliveries.exception_lifecycle(stored(deliveries.line_versions(ledger), "versions"), inputs.vendors)


def parse_settings_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines that read differently with two-digit years and four-place amounts."""
    return standardise.parse_settings_impact(_inputs(spark, tables_dir).postings, date_shapes=("d/M/yy",), money_scale=4)


def audit_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole audit from delivered files; returns its KPI row."""
    inputs = _inputs(spark, tables_dir)
    location = new_work_dir(spark, "file-audit")
    return audit.audit_files(spark, inputs.export_files, inputs.vendors_raw, inputs.control_raw, location).kpis
