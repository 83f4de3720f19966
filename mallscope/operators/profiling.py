"""Table profiles and data-quality checks.

Every check reduces its table with one distributed aggregate (partial per
task, merged after the shuffle) to a handful of counters, then reshapes the
counters into rows; no table is collected and no row-level data meets
another table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallscope.functions.dates import is_invalid_date_text
from mallscope.operators.common import attach_single_row, exact_quantiles
from mallscope.schemas import DATE_COLUMNS, MISSING_TOKENS, TABLES
from mallscope.session import ensure_checkpoint_dir


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def table_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: position, name, type and non-null count, with the table's row,
    column and repeated-row counts on every row.

    A row present n times adds n - 1 repeated rows (NULL equals NULL).
    """
    cols = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.col(f"`{c}`")).alias(f"__nn_{i}") for i, c in enumerate(cols)],
    )
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("__distinct"))
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("column_position"),
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"__nn_{i}").alias("non_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return attach_single_row(stats, distinct).select(
        F.lit(table).alias("table_name"),
        F.explode(entries).alias("e"),
        "row_count",
        F.lit(len(cols)).alias("column_count"),
        (F.col("row_count") - F.col("__distinct")).alias("duplicate_rows"),
    ).select(
        "table_name",
        F.col("e.column_position").cast("int").alias("column_position"),
        "e.column_name",
        "e.data_type",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        "row_count",
        F.col("column_count").cast("int").alias("column_count"),
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
    )


def profile_all_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`table_profile` of every table, stacked."""
    return _union_all([table_profile(df, name) for name, df in tables.items()])


# Nominal ranges: columns that must not be negative, and bounded scores.
NON_NEGATIVE = (
    "people_in", "people_window_flow", "dwell_time_sample", "total_cross_visits", "gla",
    "sales_r12m", "total_costs_r12m", "store_average_dwell_time", "store_median_dwell_time",
    "shopping_average_dwell_time", "average_dwell_time", "median_dwell_time",
)
BOUNDED = {"sri_score": (0.0, 100.0)}


def _missing(c, dtype: T.DataType):
    missing = c.isNull()
    if isinstance(dtype, T.StringType):
        missing = missing | c.isin(*MISSING_TOKENS)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        missing = missing | F.isnan(c)
    return missing


def _numeric(c, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.when(~c.isin(*MISSING_TOKENS), c).try_cast("double")
    return F.when(~F.isnan(c.cast("double")), c.cast("double"))


def schema_report(df: DataFrame, table: str) -> DataFrame:
    """Check a raw table against its declared schema, column by column, without changing it.

    Columns are matched by position.  ``missing`` counts NULL, NaN and
    missing tokens; ``out_of_range`` counts present values outside the
    column's nominal range; ``invalid_dates`` counts present date text that is
    not a valid day-first calendar day.  Counters of a declared column the
    table lacks are NULL.
    """
    spec = TABLES[table]
    fields = df.schema.fields
    aggs, entries = [], []
    for i, (name, dtype) in enumerate(spec):
        field = fields[i] if i < len(fields) else None
        if field is None:
            entries.append((i, name, None, None, None, None, None))
            continue
        c = F.col(f"`{field.name}`")
        present = ~_missing(c, field.dataType)
        aggs.append(F.count_if(_missing(c, field.dataType)).alias(f"__m{i}"))
        if name in NON_NEGATIVE:
            aggs.append(F.count_if(present & (_numeric(c, field.dataType) < 0)).alias(f"__r{i}"))
        elif name in BOUNDED:
            lo, hi = BOUNDED[name]
            v = _numeric(c, field.dataType)
            aggs.append(F.count_if(present & ((v < lo) | (v > hi))).alias(f"__r{i}"))
        else:
            aggs.append(F.lit(0).alias(f"__r{i}"))
        if name in DATE_COLUMNS.get(table, ()):
            aggs.append(F.count_if(present & is_invalid_date_text(c, field.dataType)).alias(f"__d{i}"))
        else:
            aggs.append(F.lit(0).alias(f"__d{i}"))
        entries.append((i, name, field.name, field.dataType.simpleString() == dtype, f"__m{i}", f"__r{i}", f"__d{i}"))
    counters = df.agg(*aggs) if aggs else df.sparkSession.range(1).select(F.lit(0).alias("__none"))
    structs = []
    for i, name, actual, type_ok, m, r, d in entries:
        structs.append(
            F.struct(
                F.lit(i + 1).alias("column_position"),
                F.lit(name).alias("declared_name"),
                F.lit(actual).cast("string").alias("actual_name"),
                (F.lit(actual) == F.lit(name)).alias("name_matches") if actual is not None else F.lit(False).alias("name_matches"),
                F.lit(bool(type_ok)).alias("type_matches"),
                (F.col(m) if m else F.lit(None)).cast("bigint").alias("missing"),
                (F.col(r) if r else F.lit(None)).cast("bigint").alias("out_of_range"),
                (F.col(d) if d else F.lit(None)).cast("bigint").alias("invalid_dates"),
            )
        )
    return counters.select(F.lit(table).alias("table_name"), F.explode(F.array(*structs)).alias("e")).select(
        "table_name",
        F.col("e.column_position").cast("int").alias("column_position"),
        "e.declared_name", "e.actual_name", "e.name_matches", "e.type_matches",
        "e.missing", "e.out_of_range", "e.invalid_dates",
    )


# Measure columns profiled per table.
MEASURES = {
    "dim_blocks": ("gla",),
    "fact_stores": (
        "people_in", "people_window_flow", "store_average_dwell_time", "store_median_dwell_time",
        "shopping_average_dwell_time", "average_visited_stores",
    ),
    "fact_malls": ("people_in", "average_dwell_time", "dwell_time_sample", "median_dwell_time"),
    "fact_sri_scores": ("sri_score",),
    "store_financials": ("sales_r12m", "total_costs_r12m"),
    "cross_visits": ("total_cross_visits",),
}


def profile_columns(tables: dict[str, DataFrame], measures=MEASURES) -> DataFrame:
    """Missing share, moments, exact quartiles and 1.5 IQR outliers of each measure column.

    Each table is stacked into ``(table, column, value)`` rows and reduced
    to one count per distinct value; moments (from weighted power sums),
    exact quartiles (ranks within value ranges) and outliers (counts against the
    per-column fences) all read that reduced table.
    """
    long = _union_all(
        [
            tables[t].select(
                F.lit(t).alias("table_name"),
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
                ).alias("e"),
            ).select("table_name", "e.column_name", "e.v")
            for t, cols in measures.items()
        ]
    )
    # One aggregate over the stacked rows: a count per distinct value (NULL
    # included), so every statistic below reads this reduced table.
    ensure_checkpoint_dir(long.sparkSession)
    counts = long.groupBy("table_name", "column_name", "v").agg(F.count(F.lit(1)).alias("__c")).checkpoint()
    present = F.col("v").isNotNull()
    moments = counts.groupBy("table_name", "column_name").agg(
        F.sum("__c").alias("rows"),
        F.sum(F.when(present, F.col("__c")).otherwise(F.lit(0))).alias("__n"),
        F.sum(F.col("v") * F.col("__c")).alias("__s1"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = exact_quantiles(
        counts, ["table_name", "column_name"], "v", [0.25, 0.5, 0.75], out="__q", count="__c"
    )
    n = F.col("__n")
    mean = F.when(n > 0, F.col("__s1") / n)
    stats = moments.join(quartiles, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "rows", "__n", mean.alias("mean"), "min", "max",
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("v") < F.col("q1") - 1.5 * iqr) | (F.col("v") > F.col("q3") + 1.5 * iqr)
    fences = stats.select("table_name", "column_name", "mean", "q1", "q3")
    outliers = counts.where(present).join(fences, ["table_name", "column_name"]).groupBy(
        "table_name", "column_name"
    ).agg(F.sum(F.when(outside, F.col("__c")).otherwise(F.lit(0))).alias("outliers"),
        # Distances from the mean keep the digits that a difference of large squares would lose.
        F.sum(F.pow(F.col("v") - F.col("mean"), F.lit(2)) * F.col("__c")).alias("__squares"),
    )
    return stats.join(outliers, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "rows",
        ((F.col("rows") - F.col("__n")) / F.col("rows")).alias("missing_share"),
        "mean", F.when(F.col("__n") > 1, F.sqrt(F.col("__squares") / (F.col("__n") - 1))).alias("stddev"), "min", "q1", "median", "q3", "max",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
    )


# Foreign keys: (child table, child column, parent table, parent column).
RELATIONS = (
    ("dim_blocks", "mall_id", "dim_malls", "id"),
    ("fact_stores", "mall_id", "dim_malls", "id"),
    ("fact_malls", "mall_id", "dim_malls", "id"),
    ("fact_stores", "block_id", "dim_blocks", "block_id"),
    ("fact_stores", "store_code", "dim_blocks", "store_code"),
    ("fact_sri_scores", "store_code", "dim_blocks", "store_code"),
    ("store_financials", "codstr", "dim_blocks", "store_code"),
    ("cross_visits", "store_code_1", "dim_blocks", "store_code"),
    ("cross_visits", "store_code_2", "dim_blocks", "store_code"),
    ("fact_stores", "retailer_id", "dim_blocks", "retailer_code"),
)


def _key_counts(df: DataFrame, columns: list[str], tag: str) -> DataFrame:
    """``(column, k, n)``: rows per value of each listed column, in one pass over ``df``.

    The columns are stacked into (column, value) pairs and counted with one
    aggregate, aggregated map-side, so a table with several foreign keys is
    scanned and shuffled once however many relations it takes part in.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(tag), F.col(c).cast("bigint").alias("k")) for c in columns])
        ).alias("e")
    ).select(f"e.{tag}", "e.k")
    return stacked.groupBy(tag, "k").agg(F.count(F.lit(1)).alias("n"))


def join_coverage(tables: dict[str, DataFrame], relations=RELATIONS) -> DataFrame:
    """Matched, orphaned and NULL child keys, and repeated parent keys, per foreign key.

    Child and parent tables are each reduced, in one stacked aggregate per
    table, to one row per (column, key) with a row count; the relations are
    then a join between key sets, never between fact rows.
    """
    parents: dict[str, list[str]] = {}
    children: dict[str, list[str]] = {}
    for child, ccol, parent, pcol in relations:
        parents.setdefault(parent, [])
        if pcol not in parents[parent]:
            parents[parent].append(pcol)
        children.setdefault(child, [])
        if ccol not in children[child]:
            children[child].append(ccol)
    pkeys = _union_all(
        [
            _key_counts(tables[t], cols, "pcol").where(F.col("k").isNotNull()).select(
                F.concat(F.lit(f"{t}."), F.col("pcol")).alias("parent"), "k", F.col("n").alias("pn")
            )
            for t, cols in parents.items()
        ]
    )
    ckeys = _union_all(
        [
            _key_counts(tables[t], cols, "ccol").select(
                F.concat(F.lit(f"{t}."), F.col("ccol")).alias("child"), "k", F.col("n").alias("cn")
            )
            for t, cols in children.items()
        ]
    )
    df_relations = tables[next(iter(tables))].sparkSession.createDataFrame(
        [(f"{c}.{cc}", f"{p}.{pc}", f"{c}.{cc} -> {p}.{pc}") for c, cc, p, pc in relations],
        "child string, parent string, relation string",
    )
    pstats = pkeys.groupBy("parent").agg(
        F.count(F.lit(1)).alias("parent_keys"), F.count_if(F.col("pn") > 1).alias("repeated_parent_keys")
    )
    linked = ckeys.join(F.broadcast(df_relations), "child").join(pkeys, ["parent", "k"], "left")
    matched = F.col("pn").isNotNull()
    orphan = F.col("k").isNotNull() & ~matched
    cstats = linked.groupBy("relation", "parent").agg(
        F.sum("cn").alias("child_rows"),
        F.sum(F.when(F.col("k").isNull(), F.col("cn")).otherwise(F.lit(0))).alias("null_keys"),
        F.sum(F.when(matched, F.col("cn")).otherwise(F.lit(0))).alias("matched_rows"),
        F.sum(F.when(orphan, F.col("cn")).otherwise(F.lit(0))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )
    out = df_relations.join(cstats, ["relation", "parent"], "left").join(pstats, "parent", "left")
    return out.select(
        "relation",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("child_rows", "null_keys", "matched_rows", "orphan_rows", "orphan_keys",
                      "parent_keys", "repeated_parent_keys")
        ],
    )


def table_head(df: DataFrame, order_by: list[str] | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (ascending, NULLs first), with positions 1..n.

    ``orderBy(...).limit(n)`` is planned as a per-task top-n, so only n rows
    per task are shuffled.  Without ``order_by`` every column is used, which
    makes the preview repeatable.
    """
    order_by = list(order_by or df.columns)
    top = df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)
    w = Window.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    return top.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)

