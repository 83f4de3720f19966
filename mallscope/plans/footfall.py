"""Footfall over time: parsed dates, totals, seasonality, autocorrelation, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.operators import changes
from mallscope.operators import footfall as ops
from mallscope.operators import quantiles
from mallscope.operators.stores import store_blocks_summary
from mallscope.operators.timeseries import acf_pacf
from mallscope.plans.jobs import default_intermediate_dir
from mallscope.plans.tables import cleaned
from mallscope.sources.layers import new_version_id, publish_table, read_intermediate


def parse_fact_dates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write mall footfall rows with parsed dates, and those with invalid date text to a quarantine; return the first."""
    out_dir = out_dir or default_intermediate_dir(spark)
    split = ops.parse_fact_dates(cleaned(spark, root, "fact_malls"))
    publish_table(split.quarantine, out_dir, "fact_malls_quarantine")
    publish_table(split.valid, out_dir, "fact_malls_dated")
    dated = read_intermediate(spark, out_dir, "fact_malls_dated")
    return dated.orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("mall_id"))


def fact_dates_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Mall footfall rows whose date text is not a valid day-first date."""
    return ops.parse_fact_dates(cleaned(spark, root, "fact_malls")).quarantine


def daily_avg_footfall(spark: SparkSession, root: str) -> DataFrame:
    """Mean footfall per date across reporting malls."""
    return ops.daily_avg_footfall(cleaned(spark, root, "fact_malls"))


def total_footfall_daily(spark: SparkSession, root: str) -> DataFrame:
    """Total footfall per mall and day."""
    return ops.total_footfall_daily(cleaned(spark, root, "fact_malls"))


def total_footfall_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Total footfall per mall and month with reporting days."""
    return ops.total_footfall_monthly(cleaned(spark, root, "fact_malls"))


def footfall_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and month seasonal indices per mall."""
    return ops.footfall_seasonality(cleaned(spark, root, "fact_malls"))


def footfall_temporal_analysis(spark: SparkSession, root: str) -> DataFrame:
    """ACF and PACF of the all-mall daily mean footfall series."""
    series = ops.daily_avg_footfall(cleaned(spark, root, "fact_malls"))
    return acf_pacf(series, time="date", value="avg_people_in")


def mall_footfall_acf_pacf(spark: SparkSession, root: str) -> DataFrame:
    """ACF and PACF of each mall's own daily mean footfall series."""
    rows = ops.mall_daily_means(cleaned(spark, root, "fact_malls"))
    return acf_pacf(rows, time="date", value="x", keys=["mall_id"])


def forecast_footfall(spark: SparkSession, root: str) -> DataFrame:
    """28-day footfall forecast per mall from trend and weekday effects."""
    return ops.forecast_footfall(cleaned(spark, root, "fact_malls"), horizon=28)


def category_trends(spark: SparkSession, root: str) -> DataFrame:
    """Like-for-like monthly footfall per top-level category against a year earlier."""
    stores = store_blocks_summary(cleaned(spark, root, "dim_blocks"))
    return ops.category_trends(cleaned(spark, root, "fact_stores"), stores)


def footfall_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days between lasting changes of each mall's footfall level."""
    facts = cleaned(spark, root, "fact_malls")
    return changes.change_points(changes.deseasonalised(ops.mall_daily_means(facts), ops.footfall_seasonality(facts)))


def footfall_quantile_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Add the store footfall to the stored monthly summaries of a new folder, and read all spans' quantiles from them."""
    out_dir = out_dir or f"{default_intermediate_dir(spark)}/{new_version_id()}"
    quantiles.add_to_summaries(cleaned(spark, root, "fact_stores"), out_dir)
    return quantiles.span_quantiles(read_intermediate(spark, out_dir, quantiles.TABLE))
