"""Monetary-unit sampling: ledger lines drawn in proportion to their amount."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.controls import MONEY


def monetary_unit_sample(
    current: DataFrame, interval: str = "100000.00", start: str = "50000.00", block_lines: int = 50_000
) -> DataFrame:
    """Lines that hold a selection point ``start + k * interval`` of the running total.

    Lines run in order of file, then line number; only positive amounts count.
    The running total is built in three steps, so no task sorts the ledger or
    one large file: totals of blocks of ``block_lines`` line numbers, their
    running totals within and across files, and the lines within each block.
    ``hits`` counts the points that fall on a line.
    """
    lines = current.where(F.col("amount") > 0).select(
        "source_file", "line_no", "transaction_id", "vendor_id", "amount", F.floor(F.col("line_no") / block_lines).alias("_block")
    )
    blocks = lines.groupBy("source_file", "_block").agg(F.sum("amount").cast(MONEY).alias("_total"))
    files = blocks.groupBy("source_file").agg(F.sum("_total").cast(MONEY).alias("_file_total"))

    def before(total: str, window) -> Column:
        return (F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(total)).cast(MONEY)

    files = files.select("source_file", before("_file_total", Window.orderBy("source_file")).alias("_file_start"))
    blocks = blocks.withColumn("_block_start", before("_total", Window.partitionBy("source_file").orderBy("_block")))
    starts = blocks.join(files, "source_file").select(
        "source_file", "_block", (F.col("_file_start") + F.col("_block_start")).cast(MONEY).alias("_start")
    )
    within = Window.partitionBy("source_file", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    running = lines.withColumn("_within", F.sum("amount").over(within)).join(starts, ["source_file", "_block"])
    running = running.withColumn("cumulative_amount", (F.col("_start") + F.col("_within")).cast(MONEY))

    first, step = F.lit(Decimal(start)), F.lit(Decimal(interval))

    def points_up_to(total: Column) -> Column:
        whole = F.floor((total - first) / step).cast("bigint")
        # Division of wide decimals rounds; settle the last step by multiplication.
        exact = whole - F.when(whole.cast("decimal(20,0)") * step > total - first, 1).otherwise(0)
        return F.when(total >= first, exact + 1).otherwise(F.lit(0))

    hits = points_up_to(F.col("cumulative_amount")) - points_up_to(F.col("cumulative_amount") - F.col("amount"))
    return running.withColumn("hits", hits.cast("bigint")).where(F.col("hits") > 0).select(
        "source_file", "line_no", "transaction_id", "vendor_id", "amount", "cumulative_amount", "hits"
    )
