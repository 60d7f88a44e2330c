"""Postings without an entry in time: both streams out of step, late entries, and a stop in between."""

from __future__ import annotations

import datetime as dt

from ledgerscope.session import new_work_dir
from ledgerscope.streaming.unentered import first_events, overdue, posting_events, start_unentered_postings

POSTINGS = "transaction_id string, source_file string, line_no long, exported_at timestamp_ntz"
ENTRIES = "transaction_id string, raised_at timestamp_ntz"


def _at(days: float) -> dt.datetime:
    return dt.datetime(2024, 5, 1) + dt.timedelta(days=days)


def _run(spark, work: str) -> list[tuple]:
    """Process what has arrived, then stop; returns all alerts so far."""
    streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/{name}") for name, schema in (("postings", POSTINGS), ("entries", ENTRIES))]
    query = start_unentered_postings(*streams, f"{work}/alerts", f"{work}/checkpoint")
    query.processAllAvailable()
    query.stop()
    return sorted(tuple(r) for r in spark.read.schema("transaction_id string, first_exported_at timestamp_ntz, source_file string, line_no long").parquet(f"{work}/alerts").collect())


def test_alerts_once_and_after_a_restart(spark):
    work = new_work_dir(spark, "unentered")

    def arrive(name: str, schema: str, rows: list[tuple]) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/{name}")

    arrive("entries", ENTRIES, [("early", _at(-40)), (None, _at(0))])
    arrive("postings", POSTINGS, [
        ("early", "b", 1, _at(0)), (" never\t", "b", 2, _at(0)), ("never", "a", 9, _at(0)), ("in time", "b", 3, _at(0)),
        ("too late", "b", 4, _at(0)), (None, "b", 5, _at(0)), (" ", "b", 6, _at(0)), ("again", "b", 7, _at(1)),
    ])
    assert _run(spark, work) == []
    arrive("entries", ENTRIES, [("in time", _at(3)), ("too late", _at(3) + dt.timedelta(microseconds=1))])
    arrive("postings", POSTINGS, [("again", "c", 1, _at(9)), ("never", "c", 2, _at(9))])
    assert _run(spark, work) == []  # the entry log has not got that far
    arrive("entries", ENTRIES, [(None, _at(3.5))])
    arrive("postings", POSTINGS, [(None, "c", 3, _at(9))])
    first = [("never", _at(0), "a", 9), ("too late", _at(0), "b", 4)]
    assert _run(spark, work) == first
    arrive("entries", ENTRIES, [("never", _at(20)), (None, _at(20))])
    arrive("postings", POSTINGS, [("never", "d", 1, _at(20)), (None, "d", 2, _at(20))])
    assert _run(spark, work) == sorted([*first, ("again", _at(1), "b", 7)])


def test_overdue_postings_are_found_without_python_per_posting(spark, capsys):
    postings = spark.createDataFrame([("a", "f", 2, _at(0)), ("a", "f", 1, _at(0)), ("b", "f", 3, _at(0)), ("c", "f", 4, _at(2))], POSTINGS)
    entries = spark.createDataFrame([("b", _at(3)), ("a", _at(4))], ENTRIES)
    late = overdue(first_events(posting_events(postings, entries)), dt.timedelta(days=3), _at(4))
    assert [tuple(r) for r in late.collect()] == [("a", _at(0), "f", 1)]
    late.explain()
    assert "Pandas" not in capsys.readouterr().out
