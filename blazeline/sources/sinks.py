"""Versioned Parquet tables.

A table is a folder of version folders ``v=<version>``. A new version is written
next to the old ones and becomes current only when its write committed (Spark's
committer writes ``_SUCCESS`` last), so a failed or interrupted write never
replaces a good table, and a plan may read the old version while the new one is
written. Version names are zero-padded so text order is numeric order.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def version_name(version: int) -> str:
    return f"{VERSION_PREFIX}{version:020d}"


def committed_versions(spark: SparkSession, table_root: str) -> list[int]:
    """Versions of a table whose write completed, in increasing order."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def current_version_path(spark: SparkSession, table_root: str) -> str | None:
    versions = committed_versions(spark, table_root)
    return f"{table_root}/{version_name(versions[-1])}" if versions else None


def write_version(df: DataFrame, table_root: str, version: int | None = None) -> str:
    """Write ``df`` as a new version of the table and return its path.

    Re-writing the same version (a replayed batch) overwrites only that version.
    """
    if version is None:
        version = time.time_ns()
    path = f"{table_root}/{version_name(version)}"
    df.write.mode("overwrite").parquet(path)
    return path


class FailedCheck(ValueError):
    """Rows on their way to a table broke a rule, so the written version was not published."""


def write_checked(df: DataFrame, table_root: str, check: Observation, version: int | None = None) -> str:
    """Write ``df`` as a new version that becomes current only if ``check`` counted nothing.

    ``check`` observes rows somewhere in the plan of ``df``, so the check needs no pass of its
    own. All its values must be zero; otherwise the files stay unpublished and this raises.
    """
    version = time.time_ns() if version is None else version
    path = f"{table_root}/{version_name(version)}"
    (df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(path))
    failures = {name: n for name, n in check.get.items() if n}
    if failures:
        raise FailedCheck(f"not published, {failures}: {path}")
    fs, marker = _fs(df.sparkSession, f"{path}/_SUCCESS")
    fs.create(marker, True).close()
    return path


def write_versions(df: DataFrame, table_root: str, versions: Sequence[int]) -> None:
    """Write several versions at once; ``df`` names the version of each row in column ``version``.

    All of them are written by one job and then committed in increasing order, so an
    interrupted write leaves a gapless beginning. Replaces versions of the same names.
    """
    name = F.lpad(F.col("version").cast("string"), 20, "0")
    (df.withColumn(VERSION_PREFIX[:-1], name).drop("version").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(VERSION_PREFIX[:-1]).parquet(table_root))
    for version in sorted(versions):  # one without rows has no folder yet; the marker makes it
        fs, marker = _fs(df.sparkSession, f"{table_root}/{version_name(version)}/_SUCCESS")
        fs.create(marker, True).close()


def read_current(spark: SparkSession, table_root: str, schema=None) -> DataFrame | None:
    """The table's newest committed version, or None if it has none yet."""
    path = current_version_path(spark, table_root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
