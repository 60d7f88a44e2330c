"""Row identity, stored intermediate tables and grouped Arrow batches shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, which also survives lost executors."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Texts(NamedTuple):
    """Texts by ``unit``, a number that orders them as their ids do.

    ``ids`` maps units back to ids, one row per input row, and ``keys`` has the
    id and text hash of each unit; both are None where the unit is the id itself.
    """

    texts: DataFrame
    ids: DataFrame | None
    keys: DataFrame | None = None

    def restore(self, result: DataFrame, id_col: str = "doc_id", also: str | None = None) -> DataFrame:
        """``result`` with ids in place of units, in ``also`` too if given."""
        if self.ids is None:
            return result.withColumnRenamed("unit", id_col)
        names = self.ids.withColumnRenamed("id", id_col)
        out = result.join(names, "unit").drop("unit")
        if also:
            first = self.ids.dropDuplicates(["unit"]).select(F.col("unit").alias(also), F.col("id").alias("_id"))
            out = out.join(first, also, "left").withColumn(also, F.col("_id")).drop("_id")
        return out


    def rows_of(self, df: DataFrame, units: DataFrame, how: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """One row of ``df`` for each of the ``units`` (how="left_semi"), or every row whose unit is not among them ("left_anti")."""
        units = units.select(F.col("unit").alias("_unit"))
        if self.keys is None:
            return df.join(units, df[id_col] == F.col("_unit"), how)
        keys = self.keys.select(F.col("unit").alias("_unit"), F.col("id").alias("_id"), "_hash")
        same = df[id_col].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(df[text_col].cast("string")) == F.col("_hash"))
        keys = keys.join(units, "_unit", "left_semi")
        if how == "left_anti":
            return df.join(keys, same, how)
        return df.join(keys, same).dropDuplicates(["_unit"]).drop("_unit", "_id", "_hash")


def number_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Texts:
    """Give every different (id, text) a unit number.

    Ids that are all present and different serve as they are.  Otherwise rows
    are numbered by id, rows without one last, and rows that share an id by a
    hash of their text; rows equal in both are one unit.
    """
    plain = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    odd = plain.groupBy("id").count().where("count > 1 or id is null").limit(1).count()
    if not odd:
        return Texts(plain.withColumnRenamed("id", "unit"), None)
    keyed = plain.withColumn("_hash", F.xxhash64("text"))
    keys = keyed.select("id", "_hash").distinct().orderBy(F.col("id").asc_nulls_last(), "_hash")
    keys = stored(keys.withColumn("unit", F.monotonically_increasing_id()), "units")
    same = keyed["id"].eqNullSafe(keys["id"]) & (keyed["_hash"] == keys["_hash"])
    numbered = stored(keyed.join(keys, same).select("unit", keyed["id"], "text"), "texts")
    return Texts(numbered.select("unit", "text").dropDuplicates(["unit"]), numbered.select("unit", "id"), keys)


def by_size(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows in batches whose texts take about ``limit`` bytes, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < batch.num_rows:
            before = int(ends[row - 1]) if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by a number column, cut only where it changes."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        if pending and pending[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending = []
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*pending, batch.slice(0, cut)]).combine_chunks()
            pending = []
        pending.append(batch.slice(cut))
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()
