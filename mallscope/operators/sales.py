"""Store sales over time: seasonal indices per currency, and monthly revenue in euros."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.functions.dates import parse_day_first
from mallscope.operators.common import ratio
from mallscope.operators.footfall import with_valid_dates


class SalesSplit(NamedTuple):
    """Sales rows that can be counted (dates parsed), and the others as delivered."""

    counted: DataFrame
    set_aside: DataFrame


def currency(code: Column) -> Column:
    """Currency code without surrounding spaces, in upper case."""
    return F.upper(F.trim(code))


def split_sales(store_daily_sales: DataFrame) -> SalesSplit:
    """Set aside rows without a mall, an amount or a valid date."""
    day = parse_day_first(F.col("date"), store_daily_sales.schema["date"].dataType)
    usable = F.col("mall_id").isNotNull() & F.col("sales").isNotNull() & day.isNotNull()
    counted = store_daily_sales.where(usable).withColumns({"date": day, "cur_code": currency(F.col("cur_code"))})
    return SalesSplit(counted, store_daily_sales.where(~usable))


def rates_on(days: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """``(cur_code, date, rate)``: units per euro that hold on each currency and date of ``days``.

    The latest positive rate on or before the date holds; of several on one
    date, the highest revision, then the greatest rate.  A euro is always 1.
    Both sides are reduced to one row per currency and calendar day before they
    are put in order.
    """
    published = (
        with_valid_dates(exchange_rates)
        .where(F.col("units_per_eur") > 0)
        .groupBy(currency(F.col("cur_code")).alias("cur_code"), "date")
        .agg(F.max(F.struct("revision", "units_per_eur"))["units_per_eur"].alias("rate"))
    )
    timeline = (
        days.select("cur_code", "date", F.lit(None).cast("double").alias("rate"))
        .unionByName(published)
        .where(F.col("cur_code").isNotNull())
        .groupBy("cur_code", "date")
        .agg(F.max("rate").alias("rate"))
    )
    latest = F.last("rate", ignorenulls=True).over(Window.partitionBy("cur_code").orderBy("date"))
    return timeline.select("cur_code", "date", F.when(F.col("cur_code") == "EUR", 1.0).otherwise(latest).alias("rate"))


def mall_revenue(sales: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Monthly sales per mall in euros, with the mall's rank in the month.

    ``sales`` holds the counted rows of :func:`split_sales`.  They are summed
    per mall, currency and day before they meet the rates.  Rows without a rate
    are counted in ``unconverted_rows`` and add nothing to ``sales_eur``.
    """
    month = F.trunc("date", "month").alias("month")
    amounts = sales.groupBy("mall_id", "cur_code", "date").agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("rows")
    )
    monthly = (
        amounts.join(rates_on(amounts, exchange_rates), ["cur_code", "date"], "left")
        .groupBy("mall_id", month)
        .agg(
            F.sum(F.col("sales") / F.col("rate")).alias("sales_eur"),
            F.sum(F.when(F.col("rate").isNull(), F.col("rows")).otherwise(0)).alias("unconverted_rows"),
        )
    )
    stores = sales.groupBy("mall_id", month).agg(F.count_distinct("store_code").alias("stores"))
    rank = F.rank().over(Window.partitionBy("month").orderBy(F.desc_nulls_last("sales_eur")))
    return monthly.join(stores, ["mall_id", "month"]).select(
        "mall_id", "month", "sales_eur", "unconverted_rows", "stores",
        F.when(F.col("sales_eur").isNotNull(), rank).alias("month_rank"),
    )


def sales_seasonality(sales: DataFrame) -> DataFrame:
    """Weekday (1 = Monday) and month means of daily sales relative to the overall daily mean.

    ``sales`` holds the counted rows of :func:`split_sales`; rows without a
    currency are left out, and currencies are never added together.
    """
    keys = ["mall_id", "cur_code"]
    daily = sales.where(F.col("cur_code").isNotNull()).groupBy(*keys, "date").agg(F.sum("sales").alias("sales"))
    periods = F.array(
        F.struct(F.lit("weekday").alias("period"), (F.weekday("date") + 1).alias("period_value")),
        F.struct(F.lit("month").alias("period"), F.month("date").alias("period_value")),
    )
    means = (
        daily.select(*keys, "sales", F.inline(periods))
        .groupBy(*keys, "period", "period_value")
        .agg(F.avg("sales").alias("mean_sales"))
    )
    overall = daily.groupBy(*keys).agg(F.avg("sales").alias("daily_mean"))
    return means.join(overall, keys).select(
        *keys, "period", "period_value", "mean_sales",
        ratio(F.col("mean_sales"), F.col("daily_mean")).alias("seasonal_index"),
    )
