"""Run the streaming footfall jobs over a table folder until it is fully read."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from mallscope.session import shared_dir
from mallscope.streaming import footfall as jobs


def run_to_end(queries) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_dir(spark)}/mallscope/streams/{name}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def table_source(root: str, table: str) -> str:
    """Stream source for a table: its file, or every part file of its folder."""
    return f"{root.rstrip('/')}/{table}.parquet*"


def stream_store_daily_footfall(spark: SparkSession, root: str) -> DataFrame:
    """Stream fact_stores to the end and return the daily (mall, store, date) table."""
    base = _run_dir(spark, "store_daily_footfall")
    run_to_end(
        jobs.store_daily_footfall_stream(
            spark, table_source(root, "fact_stores"), f"{base}/table", f"{base}/checkpoint"
        )
    )
    return jobs.store_daily_table(spark, f"{base}/table")


def stream_weekly_mall_footfall(spark: SparkSession, root: str) -> DataFrame:
    """Stream fact_malls to the end and return the weekly (mall, week) table."""
    base = _run_dir(spark, "mall_weekly_footfall")
    run_to_end(
        jobs.mall_weekly_footfall_stream(
            spark, table_source(root, "fact_malls"), f"{base}/table", f"{base}/checkpoint"
        )
    )
    return jobs.mall_weekly_table(spark, f"{base}/table")
