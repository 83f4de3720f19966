"""Conforming raw extracts to their declared schema and removing repeated rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.functions.missing import normalise_column
from mallscope.schemas import FEEDS, TABLES


def conform(df: DataFrame, table: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Apply ``table``'s declared names and types by position.

    Any width other than the declared one is an error.  Missing tokens and
    NaN become NULL; nothing else changes (text keeps case and padding, dates
    stay text, repeated rows stay).  ``types`` replaces declared types by column name.
    """
    spec = [(name, (types or {}).get(name, dtype)) for name, dtype in (TABLES | FEEDS)[table]]
    if len(df.columns) != len(spec):
        raise ValueError(
            f"{table}: expected {len(spec)} columns, found {len(df.columns)}: {df.columns}"
        )
    fields = df.schema.fields
    return df.select(
        *[
            normalise_column(F.col(f"`{field.name}`"), field.dataType, dtype, name).alias(name)
            for field, (name, dtype) in zip(fields, spec)
        ]
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each row; NULL equals NULL.

    Planned as a partial aggregate on every column before the shuffle, so
    repeats within a task are removed map-side: even a row re-sent so often
    that its copies make up a large share of the table reaches the shuffle
    at most once per task, and rows spread evenly by the hash of the whole
    row.
    """
    return df.dropDuplicates()


def clean(df: DataFrame, table: str) -> DataFrame:
    """Conform a raw extract and keep each distinct row once."""
    return drop_duplicate_rows(conform(df, table))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows that repeat an earlier identical row: a row present n times appears n - 1 times."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return counted.select(
        *cols, F.explode(F.sequence(F.lit(2), F.col("__n").cast("int"))).alias("__copy")
    ).drop("__copy")
