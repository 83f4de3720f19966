"""Model-ready store features, with gaps filled from similar stores."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators.common import attach_single_row, exact_quantiles, ratio
from mallscope.operators.stores import LEVELS

#: Features that may be missing and are then filled with a median.
FILLED = ("gla", "daily_people_in", "capture_rate", "dwell_time", "sri_score")
#: Where the median comes from, most specific first; ``all`` spans every store.
FILL_LEVELS = ("bl3_label", "bl1_label", "all")


def category_medians(rows: DataFrame) -> DataFrame:
    """``(level, label, <features>)``: median of each feature's known values per category and overall."""
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FILLED])
    groups = F.array(
        *[
            F.struct(F.lit(level).alias("level"), (F.lit("") if level == "all" else F.col(level)).alias("label"))
            for level in FILL_LEVELS
        ]
    )
    long = (
        rows.select(groups.alias("groups"), F.inline(values))
        .where(F.col("value").isNotNull())
        .select("feature", "value", F.inline("groups"))
        .where(F.col("label").isNotNull())
    )
    medians = exact_quantiles(long, ["feature", "level", "label"], "value", [0.5], out="median")
    return medians.groupBy("level", "label").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("median")[0])).alias(f) for f in FILLED]
    )


def store_features(stores: DataFrame, degree: DataFrame) -> DataFrame:
    """One row per store: size, traffic, engagement, sustainability, network and competition.

    ``stores`` is the output of :func:`mallscope.operators.scoring.store_components`
    and is read several times, so pass a checkpointed table; ``degree`` has a
    ``degree`` per ``store_code``.  A missing feature takes the median of stores
    of the same fine category, else of the same top-level category, else of all
    stores; ``imputed`` counts the features filled or left missing.  Sales are
    never filled.
    """
    rows = stores.select(
        "mall_id", "store_code", *LEVELS, "gla",
        ratio(F.col("people_in"), F.col("days")).alias("daily_people_in"),
        "capture_rate",
        F.col("weighted_dwell_time").alias("dwell_time"),
        "sri_score", "cur_code", "sales_per_sqm",
    )
    medians = category_medians(rows).checkpoint(eager=True)  # one row per category
    filled = rows
    for level in FILL_LEVELS:
        part = medians.where(F.col("level") == level)
        if level == "all":
            filled = attach_single_row(filled, part.agg(*[F.max(f).alias(f"{level}_{f}") for f in FILLED]))
        else:
            part = part.select(F.col("label").alias(level), *[F.col(f).alias(f"{level}_{f}") for f in FILLED])
            filled = filled.join(part, level, "left")
    rivals = (
        rows.where(F.col("bl3_label").isNotNull())
        .groupBy("mall_id", "bl3_label")
        .agg((F.count(F.lit(1)) - 1).alias("rivals"))
    )
    return (
        filled.join(rivals, ["mall_id", "bl3_label"], "left")
        .join(degree.select("store_code", "degree"), "store_code", "left")
        .select(
            "mall_id", "store_code", *LEVELS,
            *[F.coalesce(f, *[f"{level}_{f}" for level in FILL_LEVELS]).alias(f) for f in FILLED],
            reduce(add, [F.col(f).isNull().cast("int") for f in FILLED]).alias("imputed"),
            F.coalesce("degree", F.lit(0).cast("bigint")).alias("degree"),
            F.coalesce("rivals", F.lit(0).cast("bigint")).alias("rivals"),
            "cur_code", "sales_per_sqm",
        )
    )
