"""Declared schemas of the seven shopping-centre tables.

Columns are applied by position: a raw extract may carry other header names,
but it must have exactly the declared width.  Types are Spark SQL type names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared column names and types, in positional order, per table.
TABLES: dict[str, list[tuple[str, str]]] = {
    "dim_blocks": [
        ("mall_id", "bigint"),
        ("block_id", "bigint"),
        ("block_type", "string"),
        ("store_code", "bigint"),
        ("store_name", "string"),
        ("retailer_code", "bigint"),
        ("bl1_label", "string"),
        ("bl2_label", "string"),
        ("bl3_label", "string"),
        ("gla", "double"),
        ("gla_category", "string"),
    ],
    "dim_malls": [
        ("id", "bigint"),
        ("country", "string"),
        ("mall_name", "string"),
        ("opening_hour", "string"),
        ("closing_hour", "string"),
    ],
    "fact_stores": [
        ("date", "string"),
        ("mall_id", "bigint"),
        ("block_id", "bigint"),
        ("store_code", "bigint"),
        ("retailer_id", "bigint"),
        ("people_in", "bigint"),
        ("people_window_flow", "bigint"),
        ("store_average_dwell_time", "double"),
        ("store_median_dwell_time", "double"),
        ("shopping_average_dwell_time", "double"),
        ("average_visited_stores", "double"),
    ],
    "fact_malls": [
        ("date", "string"),
        ("mall_id", "bigint"),
        ("people_in", "bigint"),
        ("average_dwell_time", "double"),
        ("dwell_time_sample", "bigint"),
        ("median_dwell_time", "double"),
    ],
    "fact_sri_scores": [
        ("store_code", "bigint"),
        ("sri_score", "double"),
    ],
    "store_financials": [
        ("codstr", "bigint"),
        ("cur_code", "string"),
        ("sales_r12m", "double"),
        ("total_costs_r12m", "double"),
    ],
    "cross_visits": [
        ("store_code_1", "bigint"),
        ("store_code_2", "bigint"),
        ("total_cross_visits", "bigint"),
    ],
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLES)

# Sales feeds delivered beside the seven extracts, described in the same way.
FEEDS: dict[str, list[tuple[str, str]]] = {
    "store_daily_sales": [
        ("date", "string"),
        ("mall_id", "bigint"),
        ("store_code", "bigint"),
        ("cur_code", "string"),
        ("sales", "double"),
    ],
    "exchange_rates": [
        ("date", "string"),
        ("cur_code", "string"),
        ("units_per_eur", "double"),
        ("revision", "bigint"),
    ],
}

# Text values that mean "missing": the empty string plus the default
# missing-value tokens of the original CSV tooling, matched exactly
# (case-sensitive, untrimmed).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Columns holding day-first date text.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "fact_stores": ("date",),
    "fact_malls": ("date",),
}

_TYPE_OBJECTS = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def column_names(table: str) -> list[str]:
    """Declared column names of ``table`` in positional order."""
    return [name for name, _ in TABLES[table]]


def struct_type(table: str) -> T.StructType:
    """Declared schema of ``table`` as a nullable ``StructType``."""
    return T.StructType(
        [T.StructField(name, _TYPE_OBJECTS[dtype], True) for name, dtype in TABLES[table]]
    )


def ddl(table: str) -> str:
    """Declared schema of ``table`` as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in TABLES[table])
