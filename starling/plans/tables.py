"""Versioned parquet tables: atomic replace and resume without deleting anything.

A table is a folder of versions.  Each write goes to a brand-new folder
``<table>/<version>-<attempt>`` and counts once Spark's job commit has left
its ``_SUCCESS`` marker there, so a failed or interrupted write is simply
ignored, and re-running a finished write finds it committed and skips it.
Readers take the newest committed version (snapshot tables) or the union of
all committed versions (append tables, one version per batch).  Versions are
never removed here; clearing old ones is the owner's retention policy.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from starling.session import empty_frame


def new_run_id() -> str:
    """A version name that sorts after every earlier one."""
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath) if st.isDirectory())


def _has_success(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> bool:
    fs, hpath = _fs(spark, f"{folder}/{marker}")
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, table: str, marker: str = "_SUCCESS") -> dict[str, str]:
    """``version -> folder`` for every committed version (first attempt wins).

    ``marker`` is the file whose presence marks a finished write, relative to
    the version folder."""
    found: dict[str, str] = {}
    for name in _children(spark, table):
        version, _, attempt = name.rpartition("-")
        if not version or not attempt or version in found:
            continue
        folder = f"{table}/{name}"
        if _has_success(spark, folder, marker):
            found[version] = folder
    return found


def committed_folder(spark: SparkSession, table: str, version: str, marker: str = "_SUCCESS") -> str | None:
    """The committed attempt folder of one version, or None.

    Looks only at that version's attempt folders (a glob), so the cost does
    not grow with the number of versions the table holds.
    """
    fs, hpath = _fs(spark, f"{table}/{version}-*")
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return None
    for name in sorted(str(st.getPath().getName()) for st in statuses if st.isDirectory()):
        if name.rpartition("-")[0] != version:
            continue
        folder = f"{table}/{name}"
        if _has_success(spark, folder, marker):
            return folder
    return None


def is_committed(spark: SparkSession, table: str, version: str) -> bool:
    return committed_folder(spark, table, version) is not None


def write_version(df: DataFrame, table: str, version: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as ``version`` of ``table`` unless that version is already committed."""
    spark = df.sparkSession
    done = committed_folder(spark, table, version)
    if done is not None:
        return done
    folder = new_attempt_folder(table, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def new_attempt_folder(table: str, version: str) -> str:
    """A fresh folder for one write attempt of ``version``."""
    return f"{table}/{version}-{uuid.uuid4().hex[:12]}"


def read_latest(spark: SparkSession, table: str, version: str | None = None) -> DataFrame:
    """The newest committed version of ``table`` (or the given one)."""
    if version is not None:
        folder = committed_folder(spark, table, version)
        if folder is None:
            raise FileNotFoundError(f"version {version} of {table} is not committed")
        return spark.read.parquet(folder)
    done = committed_versions(spark, table)
    if not done:
        raise FileNotFoundError(f"no committed version of {table}")
    return spark.read.parquet(done[max(done)])


def read_all(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed versions of an append table, as one DataFrame."""
    folders = list(committed_versions(spark, table).values())
    if not folders:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(*folders)
