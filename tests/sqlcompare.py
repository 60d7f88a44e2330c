"""Run a SQL statement in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq

TABLES = ("ap_postings", "vendor_master", "control_totals", "export_files", "review_outcomes", "posting_entries", "vendor_bank_history")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.register(t, pq.read_table(path))
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def compare(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> str | None:
    """None when equal as multisets (or sequences when ``ordered``), else a description."""
    cols, expected = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: sql {cols} spark {spark_df.columns}"
    got = [tuple(normalise(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(normalise(v) for v in r) for r in expected]
    if ordered:
        if got != exp:
            return f"order/content differs: first spark {got[:3]} sql {exp[:3]}"
        return None
    cg, ce = Counter(got), Counter(exp)
    if cg != ce:
        extra = list((cg - ce).elements())[:5]
        missing = list((ce - cg).elements())[:5]
        return f"{len(got)} spark rows vs {len(exp)} sql rows; only spark {extra}; only sql {missing}"
    return None
