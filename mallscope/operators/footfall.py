"""Footfall over time: date parsing, daily and monthly totals, seasonality, forecasts.

Day-level work starts by reducing rows to one per (mall, date) with a partial
aggregate, so every later step (weekday means, trends, forecasts) runs on
data bounded by malls x calendar days rather than by raw row counts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.functions.dates import is_invalid_date_text, parse_day_first
from mallscope.functions.labels import mall_label
from mallscope.operators.common import ratio
from mallscope.operators.malls import mall_names

# Day numbers of the forecast model count from this date.
DAY_ZERO = "2023-01-01"


class DateSplit(NamedTuple):
    """Rows with a valid or missing date (parsed) and rows set aside for invalid text."""

    valid: DataFrame
    quarantine: DataFrame


def parse_fact_dates(df: DataFrame, column: str = "date") -> DateSplit:
    """Parse day-first date text; invalid text goes to a quarantine with its original text.

    ``valid`` keeps every row whose date is valid or NULL, with the date as a
    DATE, in date order (NULLs last) then mall id.  ``quarantine`` holds the
    other rows unchanged.
    """
    dtype = df.schema[column].dataType
    parsed = df.withColumn("__date", parse_day_first(F.col(column), dtype))
    bad = is_invalid_date_text(F.col(column), dtype)
    valid = (
        parsed.where(~bad)
        .withColumn(column, F.col("__date"))
        .drop("__date")
        .orderBy(F.asc_nulls_last(column), F.asc_nulls_last("mall_id"))
    )
    quarantine = parsed.where(bad).drop("__date")
    return DateSplit(valid, quarantine)


def with_valid_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Rows whose date text is a valid day-first date, with ``column`` as DATE."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, parse_day_first(F.col(column), dtype)).where(
        F.col(column).isNotNull()
    )


def daily_avg_footfall(fact_malls: DataFrame) -> DataFrame:
    """Mean footfall per date over the reporting rows; no gap filling."""
    return (
        with_valid_dates(fact_malls)
        .where(F.col("people_in").isNotNull())
        .groupBy("date")
        .agg(
            F.avg("people_in").alias("avg_people_in"),
            F.count(F.lit(1)).alias("reporting_rows"),
        )
    )


def mall_daily_means(fact_malls: DataFrame) -> DataFrame:
    """``(mall_id, date, x)``: each mall's footfall series, the mean of its rows per valid date."""
    return (
        with_valid_dates(fact_malls)
        .where(F.col("mall_id").isNotNull() & F.col("people_in").isNotNull())
        .groupBy("mall_id", "date")
        .agg(F.avg("people_in").alias("x"))
    )


def total_footfall_daily(fact_malls: DataFrame) -> DataFrame:
    """Total footfall per mall and valid date, with the number of rows behind it."""
    return (
        with_valid_dates(fact_malls)
        .where(F.col("mall_id").isNotNull())
        .groupBy("mall_id", "date")
        .agg(F.sum("people_in").alias("people_in"), F.count(F.lit(1)).alias("rows"))
    )


def total_footfall_monthly(fact_malls: DataFrame) -> DataFrame:
    """Total footfall per mall and calendar month, with the number of reporting days."""
    daily = (
        with_valid_dates(fact_malls)
        .where(F.col("mall_id").isNotNull() & F.col("people_in").isNotNull())
        .groupBy("mall_id", "date")
        .agg(F.sum("people_in").alias("people_in"))
    )
    return daily.groupBy("mall_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("people_in").alias("people_in"), F.count(F.lit(1)).alias("days")
    )


def footfall_seasonality(fact_malls: DataFrame) -> DataFrame:
    """Weekday (1 = Monday) and month footfall means relative to each mall's overall mean."""
    daily = (
        with_valid_dates(fact_malls)
        .where(F.col("mall_id").isNotNull() & F.col("people_in").isNotNull())
        .groupBy("mall_id", "date")
        .agg(F.sum("people_in").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    periods = daily.select(
        "mall_id",
        "s",
        "n",
        F.explode(
            F.array(
                F.struct(F.lit("weekday").alias("period"), (F.weekday("date") + 1).alias("period_value")),
                F.struct(F.lit("month").alias("period"), F.month("date").alias("period_value")),
            )
        ).alias("p"),
    ).select("mall_id", "s", "n", "p.period", "p.period_value")
    means = periods.groupBy("mall_id", "period", "period_value").agg(
        (F.sum("s") / F.sum("n")).alias("mean_people_in")
    )
    overall = daily.groupBy("mall_id").agg((F.sum("s") / F.sum("n")).alias("__mean"))
    return means.join(overall, "mall_id").select(
        "mall_id",
        "period",
        F.col("period_value").cast("int").alias("period_value"),
        "mean_people_in",
        F.when(F.col("__mean") != 0, F.col("mean_people_in") / F.col("__mean")).alias("seasonal_index"),
    )


def mall_footfall_series(fact_malls: DataFrame, dim_malls: DataFrame, mall_id) -> DataFrame:
    """One mall's footfall rows with valid dates, in date order, with the mall's label.

    ``mall_id`` is a value or a one-row DataFrame with a ``mall_id`` column.
    """
    rows = with_valid_dates(fact_malls).select("mall_id", "date", "people_in")
    if isinstance(mall_id, DataFrame):
        chosen = mall_id.select("mall_id")
        rows = rows.join(F.broadcast(chosen), "mall_id", "left_semi")
    else:
        rows = rows.where(F.col("mall_id") == F.lit(mall_id))
    names = mall_names(dim_malls)
    return (
        rows.join(names, "mall_id", "left")
        .select("date", "people_in", mall_label(F.col("mall_id"), F.col("mall_name")).alias("mall_label"))
        .orderBy("date")
    )


def default_mall(fact_malls: DataFrame) -> DataFrame:
    """One-row table holding the smallest non-null mall id of ``fact_malls``."""
    return fact_malls.agg(F.min("mall_id").alias("mall_id")).where(F.col("mall_id").isNotNull())


def forecast_footfall(fact_malls: DataFrame, horizon: int = 28) -> DataFrame:
    """Daily footfall forecast per mall: least-squares trend plus mean weekday residual.

    y is the mall's daily total on each valid date with footfall; x counts
    days from ``DAY_ZERO``.  Malls with fewer than two dates are skipped.
    """
    daily = (
        with_valid_dates(fact_malls)
        .where(F.col("mall_id").isNotNull() & F.col("people_in").isNotNull())
        .groupBy("mall_id", "date")
        .agg(F.sum("people_in").cast("double").alias("y"))
        .withColumn("x", F.datediff("date", F.lit(DAY_ZERO).cast("date")).cast("double"))
    )
    fit = (
        daily.groupBy("mall_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.max("date").alias("last_date"),
        )
        .where(F.col("n") >= 2)
    )
    effects = (
        daily.join(fit, "mall_id")
        .groupBy("mall_id", F.weekday("date").alias("wd"))
        .agg(F.avg(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))).alias("effect"))
    )
    future = fit.select(
        "mall_id",
        "slope",
        "intercept",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("date"),
    ).withColumn("wd", F.weekday("date"))
    x = F.datediff("date", F.lit(DAY_ZERO).cast("date")).cast("double")
    return future.join(effects, ["mall_id", "wd"], "left").select(
        "mall_id",
        "date",
        (F.col("intercept") + F.col("slope") * x + F.coalesce(F.col("effect"), F.lit(0.0))).alias("forecast"),
    )


def category_trends(fact_stores: DataFrame, stores: DataFrame) -> DataFrame:
    """Like-for-like footfall per top-level category and month, against a year earlier.

    A store's level in a month is its mean daily entries over the dates it
    reports.  Only stores with a level in both months are compared, so openings
    and closures don't count as growth or decline.
    """
    keys = ["mall_id", "store_code"]
    daily = (
        with_valid_dates(fact_stores)
        .where(F.col("people_in").isNotNull())
        .groupBy(*keys, "date")
        .agg(F.sum("people_in").alias("people_in"))
    )
    levels = daily.groupBy(*keys, F.trunc("date", "month").alias("month")).agg(F.avg("people_in").alias("level"))
    earlier = levels.select(
        *keys, F.add_months("month", 12).alias("month"), F.col("level").alias("level_year_earlier")
    )
    labels = stores.where(F.col("bl1_label").isNotNull()).select(*keys, "bl1_label")
    return (
        levels.join(earlier, [*keys, "month"])
        .join(labels, keys)
        .groupBy("bl1_label", "month")
        .agg(
            F.count(F.lit(1)).alias("stores"),
            F.sum("level").alias("level"),
            F.sum("level_year_earlier").alias("level_year_earlier"),
        )
        .withColumn("trend", ratio(F.col("level"), F.col("level_year_earlier")))
    )
