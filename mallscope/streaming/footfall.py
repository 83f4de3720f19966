"""Streaming footfall tables that equal their batch counterparts.

Both jobs read a landing folder of footfall files as a stream, null missing
tokens, drop rows without keys or with invalid dates (kept aside in a
quarantine folder), count a re-sent row (identical in every column to an
earlier one) once, and never drop a row for arriving late: there is no
watermark, so late rows update the day or week they belong to.  Each
micro-batch updates a keyed table (see :mod:`mallscope.streaming.upsert`);
the checkpoint makes a restarted query resume from its last committed batch
without loss or double counting.

The rows seen, which exact detection of re-sent rows needs, lie in files beside
the table rather than in a state store: a first delivery of years of rows is
then aggregated like any batch, and no executor has to hold them in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mallscope.functions.dates import parse_day_first
from mallscope.operators.cleaning import conform
from mallscope.streaming.upsert import read_latest, rows_of_touched_keys, write_batch

STORE_DAILY_KEYS = ["mall_id", "store_code", "date"]
STORE_DAILY_SCHEMA = (
    "mall_id bigint, store_code bigint, date date, people_in bigint, window_flow bigint, blocks bigint, rows bigint"
)
MALL_WEEKLY_KEYS = ["mall_id", "week_start"]
MALL_WEEKLY_SCHEMA = "mall_id bigint, week_start date, people_in bigint, days bigint, avg_dwell_time double"


def _source(spark: SparkSession, path: str, table: str, files_per_batch: int | None) -> DataFrame:
    # The files' own schema, since columns are taken by position.
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.parquet(path), table)


def _split(rows: DataFrame, keys: list[str]):
    """(valid rows with a parsed ``day``, rows set aside)."""
    day = parse_day_first(F.col("date"))
    ok = day.isNotNull()
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    return rows.where(ok).withColumn("day", day), rows.where(~ok)


def _start(
    valid: DataFrame,
    quarantine: DataFrame,
    totals: Callable[[DataFrame], DataFrame],
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool,
    keys: list[str],
    schema: str,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both streams; ``totals`` makes the table's rows from all rows of some keys, the last of which is a date."""

    def trig(writer):
        return writer.trigger(availableNow=True) if available_now else writer

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = rows_of_touched_keys(batch, batch_id, table_dir, keys, keys[-1])
        write_batch(totals(rows), batch_id, table_dir, keys, schema)

    main = trig(valid.writeStream.option("checkpointLocation", f"{checkpoint_dir}/table").foreachBatch(update)).start()
    aside = trig(
        quarantine.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .option("path", f"{table_dir}/quarantine")
    ).start()
    return main, aside


def store_daily_footfall_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the daily (mall, store, date) footfall table over a stream of fact_stores files."""
    rows = _source(spark, source, "fact_stores", files_per_batch)
    valid, aside = _split(rows, ["mall_id", "store_code"])
    # The date text counts when rows are compared: 1/2/2023 and 01/02/2023 make two rows of one day.
    valid = valid.withColumnsRenamed({"date": "date_text", "day": "date"})

    def daily(rows: DataFrame) -> DataFrame:
        # Copies are gone before rows meet by key, so a row that was re-sent very often makes no large task.
        return rows.dropDuplicates().repartition(*STORE_DAILY_KEYS).groupBy(*STORE_DAILY_KEYS).agg(
            F.sum("people_in").alias("people_in"),
            F.sum("people_window_flow").alias("window_flow"),
            F.count_distinct("block_id").alias("blocks"),
            F.count(F.lit(1)).alias("rows"),
        )

    return _start(valid, aside, daily, table_dir, checkpoint_dir, available_now, STORE_DAILY_KEYS, STORE_DAILY_SCHEMA)


def mall_weekly_footfall_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the weekly (Monday-to-Sunday) mall footfall table over a stream of fact_malls files.

    The tumbling week of a row is the Monday on or before its date.
    """
    rows = _source(spark, source, "fact_malls", files_per_batch)
    valid, aside = _split(rows, ["mall_id"])
    valid = valid.withColumn("week_start", F.trunc("day", "week"))

    def weekly(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates().groupBy(*MALL_WEEKLY_KEYS).agg(
            F.sum("people_in").alias("people_in"),
            F.count_distinct("day").alias("days"),
            F.avg("average_dwell_time").alias("avg_dwell_time"),
        )

    return _start(valid, aside, weekly, table_dir, checkpoint_dir, available_now, MALL_WEEKLY_KEYS, MALL_WEEKLY_SCHEMA)


def store_daily_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current contents of the daily store footfall table."""
    return read_latest(spark, table_dir, STORE_DAILY_KEYS, STORE_DAILY_SCHEMA)


def mall_weekly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current contents of the weekly mall footfall table."""
    return read_latest(spark, table_dir, MALL_WEEKLY_KEYS, MALL_WEEKLY_SCHEMA)
