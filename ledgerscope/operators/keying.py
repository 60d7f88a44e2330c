"""Bursts of entries that one person keys into the ledger without a longer break."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.segregation import person


def keying_sessions(entries: DataFrame, idle_minutes: int = 30, min_entries: int = 3) -> DataFrame:
    """Sessions of at least ``min_entries`` entries, each at most ``idle_minutes`` after the one before.

    Entries of one moment are counted first, and sessions are cut day by day, so
    a batch user with a third of the log is spread over as many tasks as there
    are days.  Sessions that run past midnight are then joined up again; for
    that only each person's few sessions a day are looked at.

    Entries by nobody take no part.
    """
    moments = (
        entries.select(person(F.col("raised_by")).alias("user_code"), "raised_at")
        .where("user_code is not null and raised_at is not null")
        .groupBy("user_code", "raised_at")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    of_day = (
        moments.groupBy("user_code", F.to_date("raised_at").alias("day"), F.session_window("raised_at", f"{idle_minutes} minutes"))
        .agg(F.min("raised_at").alias("started_at"), F.max("raised_at").alias("ended_at"), F.sum("entries").alias("entries"))
        .drop("session_window")
    )
    in_order = Window.partitionBy("user_code").orderBy("started_at")
    break_before = F.col("started_at") > F.lag("ended_at").over(in_order) + F.expr(f"interval {idle_minutes} minutes")
    return (
        of_day.withColumn("opens", F.coalesce(break_before, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("opens").over(in_order))
        .groupBy("user_code", "session")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("entries").alias("entries"))
        .where(F.col("entries") >= min_entries)
        .select("user_code", "started_at", "ended_at", "entries")
    )
