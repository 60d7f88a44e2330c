"""Shared, lazily built inputs of the audit jobs for one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.operators import benford, controls, reports, screens, standardise
from ledgerscope.session import stored
from ledgerscope.sources import tables


class AuditInputs:
    """Raw tables and the DataFrames derived from them, built on first use.

    Everything is lazy: an attribute is a logical plan, and a job that uses
    several of them is one Spark plan in which identical sub-plans (the clean
    ledger's shuffle in particular) are computed once and reused.  Any attribute
    can be assigned before its first use, for inputs that are not stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str | None,
        clean: DataFrame | None = None,
        vendors: DataFrame | None = None,
        materialize: bool = False,
        columns: tuple[str, ...] = standardise.CLEAN_COLUMNS,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self._clean = clean
        self._vendors = vendors
        self._materialize = materialize
        self._columns = columns

    def over(self, clean: DataFrame, vendors: DataFrame) -> AuditInputs:
        """The same raw inputs with a stored clean ledger and vendor master."""
        stored = AuditInputs(self.spark, self.tables_dir, clean=clean, vendors=vendors)
        stored.control_raw = self.control_raw
        return stored

    @cached_property
    def postings(self) -> DataFrame:
        return tables.read_postings(self.spark, self.tables_dir)

    @cached_property
    def vendors_raw(self) -> DataFrame:
        return tables.read_vendor_master(self.spark, self.tables_dir)

    @cached_property
    def control_raw(self) -> DataFrame:
        return tables.read_control_totals(self.spark, self.tables_dir)

    @cached_property
    def reviews(self) -> DataFrame:
        return tables.read_review_outcomes(self.spark, self.tables_dir)

    @cached_property
    def export_files(self) -> DataFrame:
        return tables.read_export_files(self.spark, self.tables_dir)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean ledger.

        With ``materialize`` it is stored once under the shared checkpoint folder,
        for jobs that read it in several branches: otherwise each branch, with
        its own filters pushed below the de-duplication, would parse the raw
        lines again.  ``columns`` narrows it to what such a job reads.
        """
        if self._clean is not None:
            return self._clean
        clean = standardise.clean_transactions(self.postings, self._columns)
        if self._materialize:
            clean = stored(clean, "ledger")
        return clean

    def ledger(self, *columns: str) -> DataFrame:
        """The clean ledger with only ``columns`` (and each line's position) parsed and shuffled."""
        if self._clean is not None or self._materialize:
            return self.clean
        return standardise.clean_transactions(self.postings, columns)

    @cached_property
    def current(self) -> DataFrame:
        """The clean ledger with only the latest export of every line."""
        return standardise.latest_export(self.clean)

    @cached_property
    def posting_entries(self) -> DataFrame:
        return tables.read_posting_entries(self.spark, self.tables_dir)

    @cached_property
    def bank_history(self) -> DataFrame:
        return tables.read_vendor_bank_history(self.spark, self.tables_dir)

    @cached_property
    def vendors(self) -> DataFrame:
        return self._vendors if self._vendors is not None else standardise.clean_vendors(self.vendors_raw)

    @cached_property
    def recon_detail(self) -> DataFrame:
        return controls.reconcile(self.ledger("gl_account", "amount"), self.control_raw)

    @cached_property
    def breaks(self) -> DataFrame:
        return controls.reconciliation_breaks(self.recon_detail).rows

    @cached_property
    def flagged(self) -> DataFrame:
        return reports.flag_ledger(self.clean, self.vendors)

    @cached_property
    def exceptions(self) -> DataFrame:
        return reports.exceptions_report(self.flagged, self.breaks)

    @cached_property
    def benford(self) -> DataFrame:
        return benford.benford_summary(self.ledger("amount"))

    @cached_property
    def kpis(self) -> DataFrame:
        return reports.kpis(self.flagged, self.breaks, self.benford)

    @cached_property
    def duplicate_rows(self) -> DataFrame:
        return screens.duplicate_payments(self.clean).rows

    @cached_property
    def near_pairs(self) -> DataFrame:
        return screens.near_duplicate_payments(self.ledger("transaction_id", "vendor_id", "txn_date", "amount"))
