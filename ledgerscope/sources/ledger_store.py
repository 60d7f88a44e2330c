"""A stored clean ledger kept current by upserting export deliveries.

A delivery is one export file as exported at one time: the rows sharing
(``source_file``, ``exported_at``).  Applying deliveries cleans their rows in
one pass and appends them as a new version; reading the ledger keeps each
line's latest export.  No stored row is rewritten, so an upsert costs what its
own rows cost, whatever the size of the ledger or of one file in it, and the
order of arrival does not matter.  A version counts only once it is logged: a
stopped run leaves nothing behind that readers see, and its deliveries are
applied by the next run.

Compaction writes the current ledger as one snapshot that stands for the
versions it was read from, so readers no longer open those.  Nothing is ever
deleted: a reader that has begun with the older versions can finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerscope.operators.standardise import CLEAN_COLUMNS, clean_transactions, latest_export
from ledgerscope.sources import storage

LOG_SCHEMA = "source_file string, exported_at timestamp_ntz, version string"
SNAPSHOT_SCHEMA = "version string, replaces array<string>"
DELIVERY = ("source_file", "exported_at")


class LedgerStore:
    """Clean ledger versions under ``location/ledger``, the log under ``location/applied``, snapshots listed under ``location/snapshots``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.ledger_path = f"{self.location}/ledger"
        self.log_path = f"{self.location}/applied"
        self.snapshot_path = f"{self.location}/snapshots"

    def applied(self) -> DataFrame:
        """Deliveries already merged, with the version that holds them."""
        if storage.exists(self.spark, self.log_path):
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def versions(self) -> list[str]:
        """Names of the versions that make up the ledger: one per run of :meth:`apply` since the last snapshot, and that snapshot."""
        logged = self.applied().select("version").distinct()
        if storage.exists(self.spark, self.snapshot_path):
            snapshots = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.snapshot_path)
            replaced = snapshots.select(F.explode("replaces").alias("version"))
            logged = logged.unionByName(snapshots.select("version")).join(replaced, "version", "left_anti")
        return sorted(r.version for r in logged.collect())

    def _is_snapshot(self, version: str) -> bool:
        if not storage.exists(self.spark, self.snapshot_path):
            return False
        return not self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.snapshot_path).where(F.col("version") == version).isEmpty()

    def _rows(self, versions: list[str]) -> DataFrame:
        schema = clean_transactions_schema()
        if not versions:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).parquet(*(f"{self.ledger_path}/version={v}" for v in versions))
        rows = stored.select(*CLEAN_COLUMNS)
        # A snapshot holds each line once: alone, it needs no merging.
        return rows if len(versions) == 1 and self._is_snapshot(versions[0]) else latest_export(rows)

    def current(self) -> DataFrame:
        """The stored ledger: one clean row per (source_file, line_no)."""
        return self._rows(self.versions())

    def compact(self) -> str | None:
        """Merge the ledger's versions into one snapshot; returns its name, or None if there is at most one.

        The snapshot counts from the moment it is listed, which is one file
        appearing.  A run that stops earlier changes nothing for readers.
        Deliveries applied meanwhile keep their own versions, and two runs at a
        time leave two snapshots of the same rows, which readers take as one.
        """
        versions = self.versions()
        if len(versions) < 2:
            return None
        name = storage.version_name()
        self._rows(versions).write.parquet(f"{self.ledger_path}/version={name}")
        self._list_snapshot(name, versions)
        return name

    def _list_snapshot(self, name: str, replaces: list[str]) -> None:
        self.spark.createDataFrame([(name, replaces)], SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(self.snapshot_path)

    def apply(self, postings: DataFrame) -> int:
        """Merge every delivery of ``postings`` not applied before; returns how many there were."""
        fresh = postings
        if storage.exists(self.spark, self.log_path):
            fresh = postings.join(self.applied().select(*DELIVERY), [*DELIVERY], "left_anti")
        version = storage.version_name()
        path = f"{self.ledger_path}/version={version}"
        clean_transactions(fresh).write.parquet(path)
        deliveries = self.spark.read.parquet(path).select(*DELIVERY).distinct()
        count = deliveries.count()
        if count:
            deliveries.withColumn("version", F.lit(version)).write.mode("append").parquet(self.log_path)
        return count


def clean_transactions_schema() -> StructType:
    from pyspark.sql.types import DecimalType, LongType, TimestampNTZType

    fields = {
        "txn_date": TimestampNTZType(),
        "amount": DecimalType(18, 2),
        "line_no": LongType(),
        "exported_at": TimestampNTZType(),
    }
    return StructType([StructField(c, fields.get(c, StringType()), True) for c in CLEAN_COLUMNS])
