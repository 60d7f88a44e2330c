"""Exported postings that the entry log does not show in time.

Two streams meet per posting: its exports and its entries.  Once both have
passed the end of the wait that a posting's first export began, every entry
that counts has arrived, and without one the posting is reported, once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.functions import strip_ws
from ledgerscope.sources import storage
from ledgerscope.streaming.history import with_history

ALERTS = "transaction_id string, first_exported_at timestamp_ntz, source_file string, line_no long"


def posting_events(postings: DataFrame, entries: DataFrame) -> DataFrame:
    """Ledger lines and entry-log rows in one stream; IDs are trimmed, and NULL where there is none."""

    def events(df: DataFrame, time: str, exported: bool, source_file: Column, line_no: Column) -> DataFrame:
        posting = F.nullif(strip_ws(F.col("transaction_id")), F.lit("")).alias("transaction_id")
        place = F.struct(F.col(time).alias("first_exported_at"), source_file.alias("source_file"), line_no.cast("long").alias("line_no"))
        return df.where(F.col(time).isNotNull()).select(posting, F.lit(exported).alias("exported"), F.col(time).alias("at"), place.alias("place"))

    exported = events(postings, "exported_at", True, F.col("source_file"), F.col("line_no"))
    return exported.unionByName(events(entries, "raised_at", False, F.lit(""), F.lit(0)))


def first_events(events: DataFrame) -> DataFrame:
    """Per posting its first export and first entry; lines without an ID only tell how far each stream has got."""
    exported = F.col("exported")
    return events.groupBy("transaction_id").agg(
        F.min(F.when(exported, F.col("place"))).alias("first"),
        F.min(F.when(~exported, F.col("at"))).alias("entered_at"),
        F.max(F.when(exported, F.col("at"))).alias("exports_until"),
        F.max(F.when(~exported, F.col("at"))).alias("entries_until"),
    )


def overdue(seen: DataFrame, wait: dt.timedelta, now: dt.datetime) -> DataFrame:
    """Postings whose wait was over before ``now`` without an entry; ``seen`` holds the first events of every batch."""
    postings = seen.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(F.min("first").alias("first"), F.min("entered_at").alias("entered_at"))
    end = F.col("first.first_exported_at") + F.lit(wait)
    late = F.col("entered_at").isNull() | (F.col("entered_at") > end)
    return postings.where((end < F.lit(now).cast("timestamp_ntz")) & late).select("transaction_id", "first.*")


def start_unentered_postings(
    postings: DataFrame, entries: DataFrame, alerts_dir: str, checkpoint_dir: str, wait: dt.timedelta = dt.timedelta(hours=72), lateness: dt.timedelta = dt.timedelta(hours=1)
) -> StreamingQuery:
    """Append alerts for postings without an entry by ``wait`` after their first export to Parquet files in ``alerts_dir``.

    ``postings`` is a stream of ledger lines and ``entries`` one of entry-log
    rows, each at most ``lateness`` out of order by ``exported_at`` and
    ``raised_at``.  Time goes on only as far as both have got, so a stream
    without new rows holds alerts back.  Of a posting's exports at one moment,
    the first by file and line is reported.  A restart with the same folders
    neither loses nor repeats an alert.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = with_history(first_events(batch), batch_id, f"{checkpoint_dir}/postings")
        reached = seen.agg(F.max("exports_until"), F.max("entries_until")).first()
        if None in reached:
            return
        reported = batch.sparkSession.read.schema(ALERTS).parquet(alerts_dir).select("transaction_id")
        overdue(seen, wait, min(reached) - lateness).join(reported, "transaction_id", "left_anti").write.mode("append").parquet(alerts_dir)

    storage.make_dir(postings.sparkSession, alerts_dir)
    return posting_events(postings, entries).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir).start()
