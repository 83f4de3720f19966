"""General table operations: loading layers, renaming, typing, shape, lookups.

These are the small building blocks the reports are made of, usable on any
table: positional renames, type inference for all-text extracts, the table
shape, lookups by key, benchmarks and strict date parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.functions.dates import is_invalid_date_text, parse_day_first
from mallscope.operators.cleaning import clean, conform
from mallscope.operators.common import with_overall
from mallscope.schemas import TABLE_NAMES
from mallscope.sources.layers import read_intermediate
from mallscope.sources.raw import read_raw

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|Infinity)$"


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the header by position; a different column count is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by name."""
    return df.withColumnsRenamed(mapping)


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows with NULL in any of ``subset``."""
    return df.na.drop(subset=list(subset))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``columns`` of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).alias("columns"))


def column_kinds(df: DataFrame) -> dict[str, tuple[str, str]]:
    """Kind and storage type of each text column, from all its values.

    ``integer``: every value is a whole number without a decimal point, of any
    size; ``float``: every other value is a decimal number, with or without an
    exponent, or there are no values; else ``text``.  NULLs do not vote.  Whole
    numbers are stored as ``bigint`` if all fit, else as ``decimal(38,0)``, and
    beyond 38 digits as text.  One aggregate counts the values that speak
    against each kind.  Text such as ``5F`` or ``12d`` stays text (a plain
    ``try_cast`` would read ``5F`` as a number).
    """
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not names:
        return {}
    aggs = []
    for i, name in enumerate(names):
        col = F.col(f"`{name}`")
        whole = col.rlike(_INTEGER_TEXT)
        aggs += [
            F.count(col).alias(f"all{i}"),
            F.count_if(~whole).alias(f"broken{i}"),
            F.count_if(~col.rlike(_FLOAT_TEXT)).alias(f"other{i}"),
            F.count_if(whole & col.try_cast("bigint").isNull()).alias(f"long{i}"),
            F.count_if(whole & col.try_cast("decimal(38,0)").isNull()).alias(f"longer{i}"),
        ]
    found = df.agg(*aggs).first()  # five counts per column
    kinds = {}
    for i, name in enumerate(names):
        if not found[f"all{i}"] or (found[f"broken{i}"] and not found[f"other{i}"]):
            kinds[name] = ("float", "double")
        elif found[f"broken{i}"]:
            kinds[name] = ("text", "string")
        else:
            stored = "string" if found[f"longer{i}"] else "decimal(38,0)" if found[f"long{i}"] else "bigint"
            kinds[name] = ("integer", stored)
    return kinds


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to the storage type that :func:`column_kinds` finds for it."""
    casts = {name: F.col(f"`{name}`").cast(stored) for name, (_, stored) in column_kinds(df).items() if stored != "string"}
    return df.withColumns(casts) if casts else df


def lookup_join(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, value: str) -> DataFrame:
    """Add ``lookup[value]`` by key; every left row stays, unmatched ones get NULL.

    The lookup is reduced to one row per key first (its greatest value), so
    a key repeated in the lookup never multiplies rows.
    """
    unique = lookup.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("__k")).agg(
        F.max(value).alias(value)
    )
    return df.join(unique, df[left_key] == unique["__k"], "left").drop("__k")


def with_benchmark(per_mall: DataFrame, metric: str, name: str = "benchmark") -> DataFrame:
    """Add the unweighted mean of ``metric`` over all rows (a mean of per-mall values)."""
    return with_overall(per_mall, F.avg(metric).alias(name))


def parse_dates(df: DataFrame, column: str = "date", strict: bool = True) -> DataFrame:
    """Parse day-first date text in ``column``; missing stays missing.

    ``strict`` fails the query on invalid text (naming the value); otherwise
    invalid text becomes NULL.
    """
    dtype = df.schema[column].dataType
    parsed = parse_day_first(F.col(column), dtype)
    if strict:
        bad = is_invalid_date_text(F.col(column), dtype)
        parsed = F.when(bad, F.raise_error(F.concat(F.lit("invalid date: "), F.col(column)))).otherwise(parsed)
    return df.withColumn(column, parsed.cast("date"))


def time_index(fact_malls: DataFrame) -> DataFrame:
    """Rows with dates parsed (invalid text as NULL), in date order with NULLs last, then mall."""
    return parse_dates(fact_malls, strict=False).orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("mall_id"))


def load_tables(
    spark: SparkSession, root: str, layer: str = "raw", fmt: str = "parquet", register: bool = True
) -> dict[str, DataFrame]:
    """The seven tables of one layer, keyed by name, optionally registered as temp views.

    ``raw`` conforms the extracts (repeats kept), ``clean`` also deduplicates
    them, and ``intermediate`` reads the newest complete version written by
    the cleaning job under ``root``.
    """
    tables = {}
    for table in TABLE_NAMES:
        if layer == "raw":
            tables[table] = conform(read_raw(spark, root, table, fmt), table)
        elif layer == "clean":
            tables[table] = clean(read_raw(spark, root, table, fmt), table)
        elif layer == "intermediate":
            tables[table] = read_intermediate(spark, root, table)
        else:
            raise ValueError(f"unknown layer {layer!r}")
        if register:
            tables[table].createOrReplaceTempView(table)
    return tables
