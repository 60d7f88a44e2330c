"""Completeness of an extract: posting numbers that no export holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import strip_ws

# Neighbouring numbers that one task sorts; twelve digits make at most a million such blocks.
BLOCK = 1_000_000


def posting_number(transaction_id: Column) -> Column:
    """The number in a posting ID, a capital T and twelve digits; NULL for any other ID."""
    trimmed = strip_ws(transaction_id)
    return F.when(trimmed.rlike(r"^T[0-9]{12}\z"), F.substring(trimmed, 2, 12).cast("long"))


def _posting_id(number: Column) -> Column:
    return F.concat(F.lit("T"), F.lpad(number.cast("string"), 12, "0"))


def posting_number_gaps(exported_ids: DataFrame, entries: DataFrame) -> DataFrame:
    """Longest runs of numbers between exported ones that no export holds, and how many of them were keyed.

    ``exported_ids`` and ``entries`` have a ``transaction_id``.  Numbers are
    sorted in blocks of :data:`BLOCK`, so a long sequence is spread over tasks;
    what came before a block is taken from the largest number of earlier ones.
    """
    numbers = exported_ids.select(posting_number(F.col("transaction_id")).alias("number"), F.lit(True).alias("exported")).unionByName(
        entries.select(posting_number(F.col("transaction_id")).alias("number"), F.lit(False).alias("exported"))
    )
    block = F.floor(F.col("number") / BLOCK).alias("block")
    numbers = numbers.where("number is not null").groupBy("number").agg(F.bool_or("exported").alias("exported")).select("*", block)
    exported = F.when(F.col("exported"), F.col("number"))

    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbers.groupBy("block").agg(F.max(exported).alias("largest")).select("block", F.max("largest").over(earlier).alias("before_block"))
    inside = Window.partitionBy("block").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = numbers.withColumn("inside", F.max(exported).over(inside)).join(blocks, "block")
    placed = placed.withColumn("previous", F.coalesce("inside", "before_block")).where("previous is not null")

    # Every number belongs to the gap after the last exported one; the next exported one ends it.
    gaps = placed.groupBy("previous").agg(F.min(exported).alias("next"), F.count_if(~F.col("exported")).alias("n_keyed"))
    return gaps.where("next - previous > 1").select(
        _posting_id(F.col("previous") + 1).alias("first_id"),
        _posting_id(F.col("next") - 1).alias("last_id"),
        (F.col("next") - F.col("previous") - 1).alias("n_missing"),
        "n_keyed",
    )
