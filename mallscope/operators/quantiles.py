"""Stored quantile summaries: one small sketch per mall and month answers for any span of months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators.footfall import with_valid_dates
from mallscope.sources.layers import latest_version, publish_table

TABLE = "store_footfall_summaries"
#: Sketch size.  Ranks are off by about 0.1 % of the values, well within the 1 % that reports promise.
SIZE = 4096
QUANTILES = (0.25, 0.5, 0.75, 0.95)


def summaries(fact_stores: DataFrame) -> DataFrame:
    """``(mall_id, month, sketch)`` of the store footfall in rows with a mall, a footfall and a valid date."""
    rows = with_valid_dates(fact_stores).where(F.col("mall_id").isNotNull() & F.col("people_in").isNotNull())
    month = F.trunc("date", "month").alias("month")
    return rows.groupBy("mall_id", month).agg(F.kll_sketch_agg_bigint("people_in", F.lit(SIZE)).alias("sketch"))


def merged(sketches: DataFrame, *keys: str) -> DataFrame:
    """One sketch per ``keys`` for the values of all its sketches."""
    return sketches.groupBy(*keys).agg(F.kll_merge_agg_bigint("sketch", F.lit(SIZE)).alias("sketch"))


def add_to_summaries(fact_stores: DataFrame, out_dir: str) -> None:
    """Add a delivery of store footfall to the summaries stored in ``out_dir``, in any order and without reading earlier facts.

    The delivery must hold no rows that were added before.  The summaries are
    replaced as a whole, so a stop leaves the old ones or the new ones; rerun
    the delivery if it was stopped.
    """
    spark, new = fact_stores.sparkSession, summaries(fact_stores)
    stored = latest_version(spark, out_dir, TABLE)
    if stored:
        new = merged(spark.read.parquet(stored).unionByName(new), "mall_id", "month")
    publish_table(new, out_dir, TABLE)


def span_quantiles(sketches: DataFrame) -> DataFrame:
    """``(mall_id, span, span_start, quantile, n, value)`` for each month, quarter and year with values, from summaries alone."""
    spans = F.array(*[F.struct(F.lit(s).alias("span"), F.trunc("month", s).alias("span_start")) for s in ("month", "quarter", "year")])
    spread = sketches.select("mall_id", "sketch", F.inline(spans))
    whole = merged(spread, "mall_id", "span", "span_start")
    each = F.explode(F.array(*[F.struct(F.lit(q).alias("quantile"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias("value")) for q in QUANTILES]))
    found = whole.select("mall_id", "span", "span_start", F.kll_sketch_get_n_bigint("sketch").alias("n"), each.alias("q"))
    return found.select("mall_id", "span", "span_start", "q.quantile", "n", "q.value")
