"""Tenant-mix reports: rule checks, category gaps against peers, Pareto-optimal malls."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.operators.common import attach_single_row, ratio
from mallscope.operators.stores import ANCHOR_MIN_GLA
from mallscope.session import ensure_checkpoint_dir

# Mix rules: (rule, lower bound, upper bound); None means unbounded.
MIX_RULES = (
    ("min_anchor_stores", 1.0, None),
    ("min_bl1_categories", 6.0, None),
    ("max_category_store_share", None, 0.35),
    ("min_mean_sri", 50.0, None),
    ("min_occupancy_rate", 0.9, None),
)


def mix_constraint_report(
    stores: DataFrame, occupancy: DataFrame, min_gla: float = ANCHOR_MIN_GLA, rules=MIX_RULES
) -> DataFrame:
    """Per mall and rule: the measured value, its bounds and whether it passes."""
    per_mall = stores.groupBy("mall_id").agg(
        F.count_if(F.col("gla") >= F.lit(min_gla)).cast("double").alias("min_anchor_stores"),
        F.count_distinct("bl1_label").cast("double").alias("min_bl1_categories"),
        F.avg("sri_score").alias("min_mean_sri"),
    )
    shares = (
        stores.where(F.col("bl1_label").isNotNull())
        .groupBy("mall_id", "bl1_label")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("mall_id")
        .agg(ratio(F.max("n"), F.sum("n")).alias("max_category_store_share"))
    )
    occ = occupancy.select("mall_id", F.col("occupancy_rate").alias("min_occupancy_rate"))
    wide = per_mall.join(shares, "mall_id", "left").join(occ, "mall_id", "left")
    entries = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.col(rule).cast("double").alias("value"),
                F.lit(lower).cast("double").alias("lower"),
                F.lit(upper).cast("double").alias("upper"),
            )
            for rule, lower, upper in rules
        ]
    )
    long = wide.select("mall_id", F.explode(entries).alias("r")).select("mall_id", "r.*")
    ok = F.lit(True)
    ok = ok & (F.col("lower").isNull() | (F.col("value") >= F.col("lower")))
    ok = ok & (F.col("upper").isNull() | (F.col("value") <= F.col("upper")))
    return long.withColumn("passed", F.when(F.col("value").isNotNull(), ok))


def category_mix_gap(stores: DataFrame, level: str = "bl1_label") -> DataFrame:
    """Each category's GLA share in a mall minus its mean share in the other malls.

    Absent categories count as 0.  The category list is one row of a
    global aggregate (bounded by the label taxonomy), broadcast and exploded
    per mall; peer means come from per-category share totals:
    ``peer = (sum of shares over all malls - own share) / (malls - 1)``.
    """
    counted = stores.where(F.col(level).isNotNull() & (F.col("gla") > 0))
    per_cat = counted.groupBy("mall_id", level).agg(F.sum("gla").alias("cat_gla"))
    per_mall = counted.groupBy("mall_id").agg(F.sum("gla").alias("mall_gla"))
    shares = per_cat.join(per_mall, "mall_id").select(
        "mall_id", level, (F.col("cat_gla") / F.col("mall_gla")).alias("share")
    )
    cats = counted.agg(F.array_sort(F.collect_set(level)).alias("__cats"))
    grid = attach_single_row(per_mall.select("mall_id"), cats).select(
        "mall_id", F.explode("__cats").alias(level)
    )
    filled = grid.join(shares, ["mall_id", level], "left").select(
        "mall_id", level, F.coalesce(F.col("share"), F.lit(0.0)).alias("gla_share")
    )
    totals = filled.groupBy(level).agg(F.sum("gla_share").alias("__sum"))
    n_malls = per_mall.agg(F.count(F.lit(1)).alias("__malls"))
    out = attach_single_row(filled.join(totals, level), n_malls)
    peer = F.when(F.col("__malls") > 1, (F.col("__sum") - F.col("gla_share")) / (F.col("__malls") - 1))
    return out.select("mall_id", level, "gla_share", peer.alias("peer_share")).withColumn(
        "gap", F.col("gla_share") - F.col("peer_share")
    )


# Objectives for the Pareto front: (column, True when higher is better).
PARETO_OBJECTIVES = (
    ("avg_people_in", True),
    ("occupancy_rate", True),
    ("mean_ocr", False),
    ("entropy", True),
    ("mean_sri", True),
)


def _dominated(values: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Which rows of ``values`` have a rival that is nowhere worse and somewhere better."""
    return np.array([((rivals >= v).all(axis=1) & (rivals > v).any(axis=1)).any() for v in values], bool)


def pareto_front(df: DataFrame, key: str, objectives=PARETO_OBJECTIVES, tile_rows: int = 10_000) -> DataFrame:
    """Rows of ``df`` that no other row dominates on ``objectives``; equal rows don't dominate each other.

    Rows with a NULL objective do not compete.  Rows are dealt into tiles of
    about ``tile_rows``, and each tile keeps its own front.  Dominance is
    transitive, so only these survivors can still dominate each other: if there
    are several tiles, every two of them meet in a task of their own, which
    returns the keys that lose.  No task holds more than two tiles.
    """
    names = [name for name, _ in objectives]
    signs = np.array([1.0 if higher else -1.0 for _, higher in objectives])
    ensure_checkpoint_dir(df.sparkSession)
    competing = df.where(F.greatest(*[F.col(n).isNull().cast("int") for n in names]) == 0).select(key, *names).checkpoint()
    tiles = 1 + competing.count() // tile_rows
    tiled = competing.withColumn("__tile", F.pmod(F.xxhash64(key), F.lit(tiles)))

    def front(pdf: pd.DataFrame) -> pd.DataFrame:
        values = pdf[names].to_numpy(dtype=float) * signs
        return pdf[~_dominated(values, values)]

    local = tiled.groupBy("__tile").applyInPandas(front, tiled.schema)
    if tiles == 1:
        return local.drop("__tile")
    local = local.checkpoint()

    def losers(pdf: pd.DataFrame) -> pd.DataFrame:
        values, first = pdf[names].to_numpy(dtype=float) * signs, (pdf["__tile"] == pdf["__low"]).to_numpy()
        lost = np.zeros(len(pdf), bool)
        lost[first], lost[~first] = _dominated(values[first], values[~first]), _dominated(values[~first], values[first])
        return pdf.loc[lost, [key]]

    other = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("__other")
    pairs = local.select("*", other).where("__other <> __tile").select(
        *local.columns, F.least("__tile", "__other").alias("__low"), F.greatest("__tile", "__other").alias("__high")
    )
    lost = pairs.groupBy("__low", "__high").applyInPandas(losers, competing.select(key).schema)
    return local.join(lost.distinct(), key, "left_anti").select(key, *names)

