"""Versioned output folders on any Hadoop-compatible file system.

Writers never delete or overwrite: every write goes to a fresh folder named
by a sortable version, and readers pick the newest complete one (the folder
holds Spark's ``_SUCCESS`` marker).  Replacing an output is therefore writing
a newer version; earlier versions stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The file system that ``path`` belongs to, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.mkdirs(p)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def version_name() -> str:
    """A fresh version name that sorts after every earlier one."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_version(location: str) -> str:
    return f"{location.rstrip('/')}/{version_name()}"


def complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def latest_version(spark: SparkSession, location: str, prefix: str = "v") -> str | None:
    """The newest complete version folder under ``location``, or None."""
    base = location.rstrip("/")
    for name in reversed(child_dirs(spark, base)):
        if name.startswith(prefix) and complete(spark, f"{base}/{name}"):
            return f"{base}/{name}"
    return None
