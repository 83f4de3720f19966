"""Raw extracts: one file (or folder of files) per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.schemas import TABLE_NAMES
from mallscope.sources.csv import csv_scan


def read_raw(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract as delivered.

    ``fmt="parquet"`` reads ``<root>/<table>.parquet``; ``fmt="csv"`` reads
    ``<root>/<table>_v1.csv`` as Latin-1 text with a header row.  Columns keep
    their delivered names and types; conforming them to the declared schema
    is the job of :func:`mallscope.operators.cleaning.conform`.
    """
    if fmt == "parquet":
        return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
    if fmt == "csv":
        return csv_scan(spark, f"{root.rstrip('/')}/{table}_v1.csv")
    raise ValueError(f"unknown raw format {fmt!r}")


def read_raw_tables(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All seven raw extracts, keyed by table name."""
    return {table: read_raw(spark, root, table, fmt) for table in TABLE_NAMES}
