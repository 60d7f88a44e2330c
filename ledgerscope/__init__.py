"""ledgerscope: accounts-payable ledger auditing on Apache Spark.

Reads raw ledger exports, standardises money, dates, keys and names while
keeping bad rows, runs completeness, uniqueness, referential-integrity and
reconciliation controls, screens for duplicate payments and first-digit
(Benford) anomalies, and produces exception, KPI and spend reports.  Every
operator is a DataFrame-in, DataFrame-out function built from Spark's own
expressions, so Catalyst plans the work and it scales with the cluster.
"""

__version__ = "0.1.0"
