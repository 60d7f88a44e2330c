"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (coalescing, skew-join
# splitting), UTC session time so timestamp_ntz formatting is stable, and ANSI
# mode so bad casts fail loudly unless a try_ function is used on purpose.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerscope", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Compressed input for one partition of spread(); ledger lines take some 20 bytes in Parquet files and ten times as many in memory.
SPREAD_BYTES = 8 << 20
# Files whose length is looked up; the others count as their average.
MEASURED_FILES = 200


def input_bytes(df: DataFrame) -> int:
    """About how many bytes the files hold that ``df`` is read from; 0 for rows that come from no file."""
    files = df.inputFiles()
    measured = files[:: -(-len(files) // MEASURED_FILES)] if files else []
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in measured]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths) * len(files) // max(1, len(measured))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` hash-partitioned on ``columns``, into more partitions the more input it is read from.

    There are at least ``spark.sql.shuffle.partitions``, and one for every
    ``SPREAD_BYTES`` of input, so that what one task holds does not grow with
    the ledger.  Adaptive execution merges partitions by their compressed size.
    Rows that compress very well, or grow much in the next step, would then end
    up by the million in one task; partitions of a stated number are left as
    they are.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-input_bytes(df) // SPREAD_BYTES)), *columns)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster names this folder on shared storage and it is used as is.  Only a
    local-mode session without the setting gets a fresh folder of its own,
    which is then registered on the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if not configured:
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerscope jobs")
        configured = tempfile.mkdtemp(prefix="ledgerscope-")
    if current is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run,
    made on whichever file system the path belongs to."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` worked out once and kept as Parquet under the checkpoint root, for jobs that read it several times.

    Each reader then takes only its own columns.  Files are kept short, because
    Spark fills its read tasks by file size and these rows compress well.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.option("maxRecordsPerFile", 250_000).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Stages that run Python on executors (``mapInPandas``, keyed state) need
    the package there.  It is zipped into a temporary folder of the submitting
    process and handed to ``addPyFile``, which serves it to the executors; an
    application that already ships it (for example with ``--py-files``) loses
    nothing.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="ledgerscope-pyfiles-")) / "ledgerscope.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package.rglob("*"):
            if path.suffix in (".py", ".sql") and "__pycache__" not in path.parts:
                zf.write(path, path.relative_to(package.parent).as_posix())
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(app)
