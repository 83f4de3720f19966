"""Loading the raw extracts at the layer a report needs.

``raw``     declared names and types, missing tokens and NaN as NULL, repeats kept;
``cleaned`` the same with exact repeated rows kept once (the intermediate layer).

Reports whose result cannot change when a row is repeated (distinct counts,
minima, maxima, existence) read ``raw`` and skip the deduplication shuffle;
everything that sums, counts or averages rows reads ``cleaned``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.operators.cleaning import clean, conform
from mallscope.sources.raw import read_raw


def raw(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Raw extract under its declared schema, repeated rows kept."""
    return conform(read_raw(spark, root, table, fmt), table)


def cleaned(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Raw extract conformed and deduplicated, as the cleaning job writes it."""
    return clean(read_raw(spark, root, table, fmt), table)
