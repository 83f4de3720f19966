"""Sales reports over the daily sales feed and the exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.operators import sales as ops
from mallscope.plans.jobs import default_intermediate_dir
from mallscope.plans.tables import cleaned
from mallscope.sources.layers import publish_table


def mall_revenue_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Monthly sales per mall in euros with ranks; rows that can't be counted are written to a table of their own."""
    split = ops.split_sales(cleaned(spark, root, "store_daily_sales"))
    publish_table(split.set_aside, out_dir or default_intermediate_dir(spark), "store_daily_sales_set_aside")
    return ops.mall_revenue(split.counted, cleaned(spark, root, "exchange_rates"))


def sales_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and month sales indices per mall and currency."""
    return ops.sales_seasonality(ops.split_sales(cleaned(spark, root, "store_daily_sales")).counted)
