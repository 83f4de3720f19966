"""Intermediate tables with all-or-nothing publication.

Each write of a table is a version in a folder of its own,
``<root>/<table>/_versions/<version>``, which is never moved or changed.  An
empty file ``<root>/<table>/_published/<version>`` makes a complete version
public; creating it is a single step on every storage.  Readers take the newest
public version.  So a run that stops at any point leaves the old or the new
version readable, a rerun replaces tables instead of adding to them, and
tables that are being read stay as they are.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def new_version_id() -> str:
    """A version id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str, table: str) -> str | None:
    """Path of the newest public version of ``table``, a plain Parquet folder, or None."""
    folder = f"{root.rstrip('/')}/{table}"
    fs, published = _fs(spark, f"{folder}/_published")
    if not fs.exists(published):
        return None
    versions = [marker.getPath().getName() for marker in fs.listStatus(published)]
    return f"{folder}/_versions/{max(versions)}" if versions else None


def write_version(df: DataFrame, root: str, table: str, version: str | None = None) -> str:
    """Write ``df`` as a version of ``table`` that no reader sees yet and return its path."""
    path = f"{root.rstrip('/')}/{table}/_versions/{version or new_version_id()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_table(df: DataFrame, root: str, table: str, version: str | None = None) -> str:
    """Write ``df`` and make it the version of ``table`` that readers see; return its path."""
    path = write_version(df, root, table, version)
    fs, marker = _fs(df.sparkSession, path.replace("/_versions/", "/_published/"))
    fs.create(marker, True).close()
    return path


def read_intermediate(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the newest public version of an intermediate table; later versions don't change what was read."""
    path = latest_version(spark, root, table)
    if path is None:
        raise FileNotFoundError(f"no complete version of {table} under {root}")
    return spark.read.parquet(path)
