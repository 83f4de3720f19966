"""Mall-level comparisons: area, footfall, dwell time, tenant counts and labels.

Every per-mall metric is reduced to one row per mall before it meets another
table, so the only shuffles over block- or day-level rows are the partial
aggregates of the group-bys, which are immune to a dominant mall.  Rows with
a NULL mall id never form a group.  Benchmarks are plain means of the
per-mall values (a mean of means, not a row-weighted mean).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.functions.labels import mall_label
from mallscope.operators.common import ratio, with_overall

LABEL_LEVELS = ("bl1_label", "bl2_label", "bl3_label")


def mall_names(dim_malls: DataFrame) -> DataFrame:
    """``(mall_id, mall_name)``: one row per non-null id, its greatest non-null name.

    An id delivered twice with two spellings still gives one row, so joining
    labels never multiplies rows.
    """
    return (
        dim_malls.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("mall_id"))
        .agg(F.max("mall_name").alias("mall_name"))
    )


def label_malls(dim_malls: DataFrame) -> DataFrame:
    """``(mall_id, mall_name, mall_label)`` for each distinct mall id."""
    names = mall_names(dim_malls)
    return names.select(
        "mall_id", "mall_name", mall_label(F.col("mall_id"), F.col("mall_name")).alias("mall_label")
    )


def with_mall_label(df: DataFrame, dim_malls: DataFrame, key: str = "mall_id") -> DataFrame:
    """Add ``mall_label`` to a mall-grain table; unknown ids fall back to ``'Mall <id>'``."""
    names = mall_names(dim_malls).withColumnRenamed("mall_id", key)
    return df.join(names, key, "left").withColumn(
        "mall_label", mall_label(F.col(key), F.col("mall_name"))
    ).drop("mall_name")


def named_malls(dim_malls: DataFrame) -> DataFrame:
    """Distinct ``(id, mall_name)`` pairs with both present; spellings stay apart."""
    return (
        dim_malls.select("id", "mall_name")
        .where(F.col("id").isNotNull() & F.col("mall_name").isNotNull())
        .distinct()
    )


def mall_ids(fact_malls: DataFrame) -> DataFrame:
    """Distinct non-null mall ids ascending; the smallest is the default mall."""
    ids = fact_malls.where(F.col("mall_id").isNotNull()).select("mall_id").distinct()
    with_min = with_overall(ids, F.min("mall_id").alias("__min"))
    return with_min.select(
        "mall_id", (F.col("mall_id") == F.col("__min")).alias("is_default")
    ).orderBy("mall_id")


def total_gla(dim_blocks: DataFrame) -> DataFrame:
    """``(mall_id, total_gla)``: GLA summed over every block row; 0 when all are NULL."""
    return (
        dim_blocks.where(F.col("mall_id").isNotNull())
        .groupBy("mall_id")
        .agg(F.coalesce(F.sum("gla"), F.lit(0.0)).alias("total_gla"))
    )


def total_gla_per_mall(dim_malls: DataFrame, dim_blocks: DataFrame) -> DataFrame:
    """Total GLA of each known mall that has blocks, with the all-mall mean."""
    known = mall_names(dim_malls)
    per_mall = total_gla(dim_blocks).join(known, "mall_id", "inner")
    labelled = per_mall.select(
        "mall_id", mall_label(F.col("mall_id"), F.col("mall_name")).alias("mall_label"), "total_gla"
    )
    return with_overall(labelled, F.avg("total_gla").alias("benchmark_gla"))


def mall_traffic(fact_malls: DataFrame) -> DataFrame:
    """``(mall_id, avg_people_in, avg_dwell_time)``: plain means over the mall's rows, in one aggregate."""
    return (
        fact_malls.where(F.col("mall_id").isNotNull())
        .groupBy("mall_id")
        .agg(F.avg("people_in").alias("avg_people_in"), F.avg("average_dwell_time").alias("avg_dwell_time"))
    )


def avg_footfall(fact_malls: DataFrame) -> DataFrame:
    """``(mall_id, avg_people_in)``: mean of non-null footfall over the mall's rows."""
    return mall_traffic(fact_malls).select("mall_id", "avg_people_in")


def avg_footfall_per_mall(fact_malls: DataFrame, dim_malls: DataFrame) -> DataFrame:
    """Mean daily footfall per mall with the unweighted all-mall benchmark."""
    per_mall = with_mall_label(avg_footfall(fact_malls), dim_malls)
    return with_overall(per_mall, F.avg("avg_people_in").alias("benchmark")).select(
        "mall_id", "mall_label", "avg_people_in", "benchmark"
    )


def avg_dwell(fact_malls: DataFrame) -> DataFrame:
    """``(mall_id, avg_dwell_time)``: plain mean, not weighted by sample size."""
    return mall_traffic(fact_malls).select("mall_id", "avg_dwell_time")


def avg_dwell_per_mall(fact_malls: DataFrame, dim_malls: DataFrame) -> DataFrame:
    """Mean mall dwell time per mall with the all-mall benchmark."""
    per_mall = with_mall_label(avg_dwell(fact_malls), dim_malls)
    return with_overall(per_mall, F.avg("avg_dwell_time").alias("benchmark")).select(
        "mall_id", "mall_label", "avg_dwell_time", "benchmark"
    )


def retailers(dim_blocks: DataFrame) -> DataFrame:
    """``(mall_id, nb_retailers)``: exact distinct non-null retailer codes per mall."""
    return (
        dim_blocks.where(F.col("mall_id").isNotNull())
        .groupBy("mall_id")
        .agg(F.count_distinct("retailer_code").alias("nb_retailers"))
    )


def retailers_per_mall(dim_blocks: DataFrame, dim_malls: DataFrame) -> DataFrame:
    """Distinct retailers per mall with the all-mall benchmark."""
    per_mall = with_mall_label(retailers(dim_blocks), dim_malls)
    return with_overall(per_mall, F.avg("nb_retailers").alias("benchmark")).select(
        "mall_id", "mall_label", "nb_retailers", "benchmark"
    )


def approx_retailers_per_mall(dim_blocks: DataFrame, lg_k: int = 14) -> DataFrame:
    """Sketch-based estimate of distinct retailers per mall.

    The sketch holds small sets as they are, so small malls are counted almost
    exactly; beyond that, 2 ** ``lg_k`` registers give a standard error of 0.7 %
    at 14.  Sketches merge, so order, repeats and partitioning don't matter.
    """
    return (
        dim_blocks.where(F.col("mall_id").isNotNull())
        .groupBy("mall_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("retailer_code", F.lit(lg_k))).cast("double").alias("estimated_retailers"))
    )


def label_long(dim_blocks: DataFrame) -> DataFrame:
    """``(mall_id, level, label)``: the three label columns stacked into rows."""
    return dim_blocks.where(F.col("mall_id").isNotNull()).select(
        "mall_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(level).alias("level"), F.col(level).alias("label"))
                    for level in LABEL_LEVELS
                ]
            )
        ).alias("l"),
    ).select("mall_id", "l.level", "l.label")


def categories(dim_blocks: DataFrame) -> DataFrame:
    """``(mall_id, level, nb_categories)``: distinct non-null labels per mall and level."""
    return (
        label_long(dim_blocks)
        .groupBy("mall_id", "level")
        .agg(F.count_distinct("label").alias("nb_categories"))
    )


def categories_per_mall(dim_blocks: DataFrame, dim_malls: DataFrame) -> DataFrame:
    """Distinct categories per mall at each label level, with the per-level benchmark."""
    per_mall = categories(dim_blocks)
    bench = per_mall.groupBy("level").agg(F.avg("nb_categories").alias("benchmark"))
    return (
        with_mall_label(per_mall, dim_malls)
        .join(F.broadcast(bench), "level")
        .select("mall_id", "level", "mall_label", "nb_categories", "benchmark")
    )


def mall_profile(dim_malls: DataFrame, dim_blocks: DataFrame, fact_malls: DataFrame) -> DataFrame:
    """One row per mall id found in any table, with its metrics side by side."""
    names = mall_names(dim_malls).withColumn("in_dim_malls", F.lit(True))
    blocks = dim_blocks.where(F.col("mall_id").isNotNull()).groupBy("mall_id").agg(
        F.coalesce(F.sum("gla"), F.lit(0.0)).alias("total_gla"),
        F.count_distinct("retailer_code").alias("nb_retailers"),
        F.count_distinct("bl1_label").alias("nb_bl1"),
        F.count_distinct("bl2_label").alias("nb_bl2"),
        F.count_distinct("bl3_label").alias("nb_bl3"),
    )
    traffic = mall_traffic(fact_malls)
    joined = names.join(blocks, "mall_id", "full").join(traffic, "mall_id", "full")
    return joined.select(
        "mall_id",
        mall_label(F.col("mall_id"), F.col("mall_name")).alias("mall_label"),
        F.coalesce(F.col("in_dim_malls"), F.lit(False)).alias("in_dim_malls"),
        "total_gla",
        "avg_people_in",
        "avg_dwell_time",
        "nb_retailers",
        "nb_bl1",
        "nb_bl2",
        "nb_bl3",
    )


def mall_comparison_report(
    dim_malls: DataFrame, dim_blocks: DataFrame, fact_malls: DataFrame
) -> DataFrame:
    """Long table ``(metric, mall_id, mall_label, value, benchmark)`` of all mall metrics.

    total_gla covers malls of ``dim_malls`` with blocks; footfall and dwell
    cover malls of ``fact_malls``; retailer and category counts cover malls
    of ``dim_blocks``.  Each benchmark is the mean of the metric's non-null
    values.
    """
    known = mall_names(dim_malls).select("mall_id")
    gla = total_gla(dim_blocks).join(known, "mall_id", "left_semi")
    traffic = mall_traffic(fact_malls).select(
        "mall_id",
        F.explode(
            F.array(
                F.struct(F.lit("avg_footfall").alias("metric"), F.col("avg_people_in").alias("value")),
                F.struct(F.lit("avg_dwell_time").alias("metric"), F.col("avg_dwell_time").alias("value")),
            )
        ).alias("m"),
    ).select("m.metric", "mall_id", "m.value")
    parts = [
        gla.select(F.lit("total_gla").alias("metric"), "mall_id", F.col("total_gla").alias("value")),
        traffic,
        retailers(dim_blocks).select(
            F.lit("nb_retailers").alias("metric"), "mall_id", F.col("nb_retailers").cast("double").alias("value")
        ),
        categories(dim_blocks).select(
            F.concat(F.lit("nb_categories_"), F.substring("level", 1, 3)).alias("metric"),
            "mall_id",
            F.col("nb_categories").cast("double").alias("value"),
        ),
    ]
    long = parts[0]
    for part in parts[1:]:
        long = long.unionByName(part)
    bench = long.groupBy("metric").agg(F.avg("value").alias("benchmark"))
    return (
        with_mall_label(long, dim_malls)
        .join(F.broadcast(bench), "metric")
        .select("metric", "mall_id", "mall_label", "value", "benchmark")
    )


def mall_weighted_dwell(fact_malls: DataFrame) -> DataFrame:
    """Mall dwell time weighted by sampled visits; rows with no positive sample are skipped."""
    counted = (
        F.col("average_dwell_time").isNotNull()
        & F.col("dwell_time_sample").isNotNull()
        & (F.col("dwell_time_sample") > 0)
    )
    agg = (
        fact_malls.where(F.col("mall_id").isNotNull())
        .groupBy("mall_id")
        .agg(
            F.sum(F.when(counted, F.col("dwell_time_sample")).otherwise(F.lit(0))).alias("samples"),
            F.sum(F.when(counted, F.col("average_dwell_time") * F.col("dwell_time_sample"))).alias("__w"),
        )
    )
    return agg.select(
        "mall_id",
        F.col("samples").cast("bigint").alias("samples"),
        F.when(F.col("samples") > 0, F.col("__w") / F.col("samples")).alias("weighted_dwell_time"),
    )


def occupancy_rate(dim_blocks: DataFrame) -> DataFrame:
    """Leased share of each mall's GLA; a block is leased when it holds a store."""
    agg = (
        dim_blocks.where(F.col("mall_id").isNotNull())
        .groupBy("mall_id")
        .agg(
            F.sum("gla").alias("total_gla"),
            F.coalesce(
                F.sum(F.when(F.col("store_code").isNotNull(), F.col("gla"))),
                F.when(F.count("gla") > 0, F.lit(0.0)),
            ).alias("leased_gla"),
        )
    )
    return agg.select(
        "mall_id",
        "total_gla",
        "leased_gla",
        F.when(F.col("total_gla") != 0, ratio(F.col("leased_gla"), F.col("total_gla"))).alias("occupancy_rate"),
    )


def blocks_per_store(fact_stores: DataFrame) -> DataFrame:
    """Distinct blocks per store, largest first, then by store code."""
    return (
        fact_stores.where(F.col("store_code").isNotNull())
        .groupBy("store_code")
        .agg(F.count_distinct("block_id").alias("nb_blocks"))
        .orderBy(F.desc("nb_blocks"), F.asc("store_code"))
    )


def widest_store(dim_blocks: DataFrame) -> DataFrame:
    """One-row table with the store spanning the most distinct blocks (lowest code on ties)."""
    per_store = (
        dim_blocks.where(F.col("store_code").isNotNull())
        .groupBy("store_code")
        .agg(F.count_distinct("block_id").alias("n"))
    )
    return per_store.agg(
        F.min_by("store_code", F.struct(-F.col("n"), F.col("store_code"))).alias("store_code")
    )


def store_blocks(dim_blocks: DataFrame, store_code) -> DataFrame:
    """Every block row of one store.

    ``store_code`` is a value, or a one-row DataFrame with a ``store_code``
    column (for a store chosen by another query), which is broadcast.
    """
    if isinstance(store_code, DataFrame):
        chosen = F.broadcast(store_code.select("store_code"))
        return dim_blocks.join(chosen, "store_code", "left_semi").select(*dim_blocks.columns)
    return dim_blocks.where(F.col("store_code") == F.lit(store_code))
