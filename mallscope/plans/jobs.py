"""The cleaning job and table-level reports over the raw and intermediate layers."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallscope.operators import cleaning
from mallscope.operators import discovery
from mallscope.operators import profiling
from mallscope.operators.common import attach_single_row
from mallscope.operators.tables import column_kinds
from mallscope.schemas import TABLE_NAMES, TABLES, column_names
from mallscope.session import shared_dir
from mallscope.sources.csv import csv_scan, lines_are_rows
from mallscope.sources.layers import new_version_id, publish_table, read_intermediate
from mallscope.sources.raw import read_raw
from mallscope.plans.tables import cleaned, raw

INTERMEDIATE_CONF = "spark.mallscope.intermediateDir"
PROCESSED_CONF = "spark.mallscope.processedDir"


def _clean_query(table: str):
    def query(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
        out_dir = out_dir or default_intermediate_dir(spark)
        publish_table(cleaned(spark, root, table), out_dir, table)
        return read_intermediate(spark, out_dir, table)

    query.__name__ = f"clean_{table}"
    query.__doc__ = f"Write {table} to the intermediate layer, typed, missing tokens nulled, repeats removed; return it."
    return query


clean_dim_blocks = _clean_query("dim_blocks")
clean_dim_malls = _clean_query("dim_malls")
clean_fact_stores = _clean_query("fact_stores")
clean_fact_malls = _clean_query("fact_malls")
clean_fact_sri_scores = _clean_query("fact_sri_scores")
clean_store_financials = _clean_query("store_financials")
clean_cross_visits = _clean_query("cross_visits")


def duplicate_rows(spark: SparkSession, root: str, table: str = "dim_blocks") -> DataFrame:
    """Repeated rows of a raw table (a row present n times appears n - 1 times)."""
    return cleaning.duplicate_rows(raw(spark, root, table))


def default_intermediate_dir(spark: SparkSession) -> str:
    """Where the cleaning job writes when no folder is given.

    ``spark.mallscope.intermediateDir`` if set, else a folder inside the
    session's shared checkpoint folder.
    """
    return spark.conf.get(INTERMEDIATE_CONF, None) or f"{shared_dir(spark)}/mallscope/intermediate"


def default_processed_dir(spark: SparkSession) -> str:
    """Where model-ready tables go: ``spark.mallscope.processedDir``, else inside the shared checkpoint folder."""
    return spark.conf.get(PROCESSED_CONF, None) or f"{shared_dir(spark)}/mallscope/processed"


def raw_to_intermediate(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str | None = None,
    fmt: str = "parquet",
    publish: Callable[[DataFrame, str, str, str], str] = publish_table,
) -> DataFrame:
    """Clean the seven raw extracts into the intermediate layer and report row counts.

    Each table is read, conformed by position (a wrong width fails before
    anything is written), deduplicated and published as a new complete
    version by ``publish``.  A stopped run leaves each table in its old or its
    new version, so a rerun never doubles or loses rows.
    Rows are counted in the files' footers, which a repeated task can't
    change.  Returns ``(table_name, rows_in, rows_out, duplicates_removed)``.
    """
    out_dir = out_dir or default_intermediate_dir(spark)
    version = new_version_id()
    # Conforming is lazy but checks every table's width before any write.
    conformed = {t: cleaning.conform(read_raw(spark, raw_dir, t, fmt), t) for t in TABLE_NAMES}

    def clean_table(table: str) -> tuple[str, int, int, int]:
        path = publish(cleaning.drop_duplicate_rows(conformed[table]), out_dir, table, version)
        rows_in = read_raw(spark, raw_dir, table, fmt).count()
        rows_out = spark.read.parquet(path).count()
        return table, rows_in, rows_out, rows_in - rows_out

    # The seven writes are independent Spark jobs; submitting them from
    # threads lets small dimension tables run beside the fact tables.  The
    # threads inherit the caller's job group, so cancelling it stops them all.
    with ThreadPoolExecutor(max_workers=len(conformed)) as pool:
        counts = list(pool.map(inheritable_thread_target(spark)(clean_table), conformed))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("rows_in", T.LongType()),
            T.StructField("rows_out", T.LongType()),
            T.StructField("duplicates_removed", T.LongType()),
        ]
    )
    return spark.createDataFrame(counts, schema)


def csv_to_intermediate(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the seven extracts as delivered, in CSV, into the intermediate layer and report what each column holds.

    ``<csv_dir>/<table>_v1.csv`` is a Latin-1 file or a folder of such files,
    with quoted text that may span lines.  Tables without such text are split
    among tasks however large their files are.  A file of a table with line
    breaks in its text is read by one task, so deliver it as several files if
    it is large.  Rows may lack their last fields; a row longer than the header
    fails the job.

    Types are inferred from all values and reported; tables are cleaned and
    written under their declared types as by :func:`raw_to_intermediate`, but a
    column of whole numbers beyond 64 bits keeps them as ``decimal(38,0)``, or
    as text beyond 38 digits.  Returns ``(table_name, column_position,
    column_name, inferred_type, rows, non_null)``, the last two counted in the
    written tables.
    """
    out_dir = out_dir or default_intermediate_dir(spark)
    version = new_version_id()
    paths = {t: f"{csv_dir.rstrip('/')}/{t}_v1.csv" for t in TABLE_NAMES}
    read = {t: csv_scan(spark, path, multiline=not lines_are_rows(spark, path)) for t, path in paths.items()}
    texts = {t: cleaning.conform(df, t, dict.fromkeys(column_names(t), "string")) for t, df in read.items()}

    def clean_table(table: str) -> list[tuple[str, int, str, str, int, int]]:
        kinds = column_kinds(texts[table])
        wide = {name: stored for name, (kind, stored) in kinds.items() if kind == "integer" and stored != "bigint"}
        types = {name: stored for name, stored in wide.items() if dict(TABLES[table])[name] == "bigint"}
        typed = cleaning.conform(read[table], table, types)
        written = spark.read.parquet(publish_table(cleaning.drop_duplicate_rows(typed), out_dir, table, version))
        rows, *counts = written.agg(F.count(F.lit(1)), *[F.count(f"`{c}`") for c in written.columns]).first()
        return [
            (table, i + 1, name, kinds[name][0], rows, count) for i, (name, count) in enumerate(zip(written.columns, counts))
        ]

    with ThreadPoolExecutor(max_workers=len(read)) as pool:
        found = list(pool.map(inheritable_thread_target(spark)(clean_table), read))
    schema = "table_name string, column_position int, column_name string, inferred_type string, rows long, non_null long"
    return spark.createDataFrame([row for rows in found for row in rows], schema)


def intermediate_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows and distinct rows of each table's newest complete intermediate version."""
    frames = []
    for table in TABLE_NAMES:
        df = read_intermediate(spark, out_dir, table).select(*column_names(table))
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows_out"))
            .transform(lambda one: attach_single_row(one, df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))))
            .select(F.lit(table).alias("table_name"), "rows_out", "distinct_rows")
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def profile_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of every raw table."""
    return profiling.profile_all_tables({t: raw(spark, root, t) for t in TABLE_NAMES})


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Declared-schema validation of every raw table."""
    frames = [profiling.schema_report(read_raw(spark, root, t), t) for t in TABLE_NAMES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Numeric profile of the measure columns of the cleaned tables."""
    return profiling.profile_columns({t: cleaned(spark, root, t) for t in profiling.MEASURES})


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key coverage between the cleaned tables."""
    return profiling.join_coverage({t: cleaned(spark, root, t) for t in TABLE_NAMES})


def table_head(spark: SparkSession, root: str) -> DataFrame:
    """First five cleaned mall rows in a stated order."""
    return profiling.table_head(cleaned(spark, root, "dim_malls"), column_names("dim_malls"), 5)


def category_label_variants(spark: SparkSession, root: str) -> DataFrame:
    """Labels and names of malls and stores that probably mean the same but are spelled differently."""
    return discovery.label_variants({t: cleaned(spark, root, t) for t in discovery.LABELS})


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the leased store units determine others, but for at most 2 % of the rows."""
    units = cleaned(spark, root, "dim_blocks").where(F.col("store_code").isNotNull())
    return discovery.column_dependencies(units.drop("gla"), max_share=0.02)
