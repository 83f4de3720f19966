"""Store-grain table and retail KPIs.

``build_store_master`` reduces every source to one row per store *before*
joining: blocks to (mall, store), daily traffic to (mall, store), financials
and sustainability scores to store code.  Joining sales onto blocks instead
would count a multi-block store's sales once per block.  All joins are then
between store-grain tables, never between a fact table and a dimension.

Money is never added or ranked across currencies: annual amounts are undated,
so no exchange rate fits them, and ``cur_code`` is part of every monetary grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.functions.dates import parse_day_first
from mallscope.operators.common import count_below, exact_quantiles, ratio

# Label columns from coarse to fine.
LEVELS = ("bl1_label", "bl2_label", "bl3_label")
# Default GLA (m2) from which a store counts as an anchor.
ANCHOR_MIN_GLA = 2000.0


def store_blocks_summary(dim_blocks: DataFrame) -> DataFrame:
    """(mall_id, store_code) -> blocks, summed GLA and the labels of the store's main block.

    The main block is the first by GLA descending, then block_id,
    retailer_code and bl3_label ascending, NULLs last throughout.
    """
    order_key = F.struct(
        F.col("gla").isNull(), -F.col("gla"),
        F.col("block_id").isNull(), F.col("block_id"),
        F.col("retailer_code").isNull(), F.col("retailer_code"),
        F.col("bl3_label").isNull(), F.col("bl3_label"),
        F.col("bl1_label").isNull(), F.col("bl1_label"),
        F.col("bl2_label").isNull(), F.col("bl2_label"),
    )
    main = F.min_by(F.struct("retailer_code", *LEVELS), order_key)
    return (
        dim_blocks.where(F.col("mall_id").isNotNull() & F.col("store_code").isNotNull())
        .groupBy("mall_id", "store_code")
        .agg(
            F.count_distinct("block_id").alias("n_blocks"),
            F.sum("gla").alias("gla"),
            main.alias("__main"),
        )
        .select("mall_id", "store_code", "n_blocks", "gla", "__main.*")
    )


def store_traffic(fact_stores: DataFrame) -> DataFrame:
    """(mall_id, store_code) -> every traffic measure the store reports need, in one pass.

    Columns: ``people_in`` and ``window_flow`` (sums of non-null values),
    ``days`` (distinct valid dates), ``cap_people_in`` / ``cap_window_flow``
    (sums over rows with both counts, for capture rates), ``visitors`` and
    ``dwell_weight`` (entries and entry-weighted dwell over rows with
    positive entries and a dwell time).  Pass deduplicated rows: every row
    counts.  Rows are reduced first to (mall, store, delivered date) and then
    to (mall, store); both levels aggregate map-side, so a dominant mall does
    not make a hot task, and one pass over the fact table serves all store
    KPIs.
    """
    dtype = fact_stores.schema["date"].dataType
    pin, flow = F.col("people_in"), F.col("people_window_flow")
    both = pin.isNotNull() & flow.isNotNull()
    dwell_ok = F.col("store_average_dwell_time").isNotNull() & pin.isNotNull() & (pin > 0)
    # First level keyed by the date as delivered; the day itself is parsed
    # on the reduced rows.
    per_day = (
        fact_stores.where(F.col("mall_id").isNotNull() & F.col("store_code").isNotNull())
        .groupBy("mall_id", "store_code", "date")
        .agg(
            F.sum(pin).alias("people_in"),
            F.sum(flow).alias("window_flow"),
            F.sum(F.when(both, pin).otherwise(F.lit(0))).alias("cap_people_in"),
            F.sum(F.when(both, flow).otherwise(F.lit(0))).alias("cap_window_flow"),
            F.sum(F.when(dwell_ok, pin).otherwise(F.lit(0))).alias("visitors"),
            F.sum(F.when(dwell_ok, F.col("store_average_dwell_time") * pin)).alias("dwell_weight"),
        )
    )
    # A store's distinct days are bounded by the calendar, so the day set is a
    # small, mergeable buffer.
    return per_day.groupBy("mall_id", "store_code").agg(
        F.sum("people_in").alias("people_in"),
        F.sum("window_flow").alias("window_flow"),
        F.size(F.collect_set(parse_day_first(F.col("date"), dtype))).cast("bigint").alias("days"),
        F.sum("cap_people_in").cast("bigint").alias("cap_people_in"),
        F.sum("cap_window_flow").cast("bigint").alias("cap_window_flow"),
        F.sum("visitors").cast("bigint").alias("visitors"),
        F.sum("dwell_weight").alias("dwell_weight"),
    )


def store_financials_summary(store_financials: DataFrame) -> DataFrame:
    """store_code -> greatest non-null currency, sales and costs of the store's rows."""
    return (
        store_financials.where(F.col("codstr").isNotNull())
        .groupBy(F.col("codstr").alias("store_code"))
        .agg(
            F.max("cur_code").alias("cur_code"),
            F.max("sales_r12m").alias("sales_r12m"),
            F.max("total_costs_r12m").alias("total_costs_r12m"),
        )
    )


def store_sri(fact_sri_scores: DataFrame) -> DataFrame:
    """store_code -> greatest non-null sustainability score."""
    return (
        fact_sri_scores.where(F.col("store_code").isNotNull())
        .groupBy("store_code")
        .agg(F.max("sri_score").alias("sri_score"))
    )


def build_store_master(
    dim_blocks: DataFrame,
    fact_stores: DataFrame,
    store_financials: DataFrame,
    fact_sri_scores: DataFrame,
    traffic: DataFrame | None = None,
) -> DataFrame:
    """One row per (mall_id, store_code) of the blocks, with area, labels, traffic, money and score.

    ``traffic`` may pass a precomputed :func:`store_traffic` result so that
    reports needing more store KPIs scan the fact table once.
    """
    traffic = traffic if traffic is not None else store_traffic(fact_stores)
    return (
        store_blocks_summary(dim_blocks)
        .join(traffic.select("mall_id", "store_code", "people_in", "window_flow", "days"), ["mall_id", "store_code"], "left")
        .join(store_financials_summary(store_financials), "store_code", "left")
        .join(store_sri(fact_sri_scores), "store_code", "left")
        .select(
            "mall_id", "store_code", "n_blocks", "gla", "retailer_code", *LEVELS,
            "people_in", "window_flow", "days", "cur_code", "sales_r12m", "total_costs_r12m", "sri_score",
        )
    )


def capture_rate_from(traffic: DataFrame) -> DataFrame:
    """Capture rate from :func:`store_traffic` output."""
    return traffic.select(
        "mall_id", "store_code",
        F.col("cap_people_in").alias("people_in"),
        F.col("cap_window_flow").alias("window_flow"),
        F.when(F.col("cap_window_flow") != 0, ratio(F.col("cap_people_in"), F.col("cap_window_flow"))).alias(
            "capture_rate"
        ),
    )


def capture_rate(fact_stores: DataFrame) -> DataFrame:
    """Entries over window passers per store, as a ratio of sums over rows with both counts."""
    return capture_rate_from(store_traffic(fact_stores))


def store_dwell_from(traffic: DataFrame) -> DataFrame:
    """Entry-weighted dwell time from :func:`store_traffic` output."""
    return traffic.select(
        "mall_id", "store_code", "visitors",
        F.when(F.col("visitors") > 0, F.col("dwell_weight") / F.col("visitors")).alias("weighted_dwell_time"),
    )


def store_dwell_time(fact_stores: DataFrame) -> DataFrame:
    """Store dwell time weighted by daily entries, over rows with positive entries."""
    return store_dwell_from(store_traffic(fact_stores))


def sales_per_sqm(stores: DataFrame) -> DataFrame:
    """Annual sales per m2 of each store, in its own currency; NULL without a positive area."""
    return stores.select(
        "mall_id", "store_code", "cur_code",
        F.when(F.col("gla") > 0, ratio(F.col("sales_r12m"), F.col("gla"))).alias("sales_per_sqm"),
    )


def occupancy_cost_ratio(stores: DataFrame) -> DataFrame:
    """Occupancy costs over sales per store; NULL without non-zero sales."""
    return stores.select(
        "mall_id", "store_code", "cur_code",
        F.when(F.col("sales_r12m") != 0, ratio(F.col("total_costs_r12m"), F.col("sales_r12m"))).alias("ocr"),
    )


def sales_density(stores: DataFrame) -> DataFrame:
    """Total sales over total GLA per mall and currency, over stores reporting sales with area."""
    counted = stores.where(
        F.col("cur_code").isNotNull() & F.col("sales_r12m").isNotNull() & (F.col("gla") > 0)
    )
    return (
        counted.groupBy("mall_id", "cur_code")
        .agg(
            F.count(F.lit(1)).alias("stores"),
            F.sum("sales_r12m").alias("total_sales"),
            F.sum("gla").alias("total_gla"),
        )
        .withColumn("sales_density", ratio(F.col("total_sales"), F.col("total_gla")))
    )


def sustainability_rank(stores: DataFrame) -> DataFrame:
    """Competition rank of each store's score within its top-level category, with leader/laggard role."""
    scored = stores.where(F.col("sri_score").isNotNull() & F.col("bl1_label").isNotNull()).select(
        "mall_id", "store_code", "bl1_label", "sri_score", (-F.col("sri_score")).alias("__neg")
    )
    ranked = count_below(scored, ["bl1_label"], "__neg", below="__higher", size="stores_in_category")
    pct = F.when(
        F.col("stores_in_category") > 1,
        F.col("__higher") / (F.col("stores_in_category") - 1),
    ).otherwise(F.lit(0.0))
    return ranked.select(
        "mall_id", "store_code", "bl1_label", "sri_score", "stores_in_category",
        (F.col("__higher") + 1).cast("bigint").alias("sri_rank"),
        pct.alias("percentile"),
    ).withColumn(
        "role",
        F.when(F.col("percentile") <= 0.25, "leader").when(F.col("percentile") >= 0.75, "laggard").otherwise("middle"),
    )


def store_labels_long(stores: DataFrame) -> DataFrame:
    """(mall_id, store_code, level, label) for the three label levels."""
    return stores.select(
        "mall_id", "store_code",
        F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), F.col(lv).alias("label")) for lv in LEVELS])).alias("l"),
    ).select("mall_id", "store_code", "l.level", "l.label")


def category_diversity(stores: DataFrame) -> DataFrame:
    """Shannon entropy of store shares per category, per mall and label level.

    Uses ``H = ln S - (1/S) * sum_c n_c ln n_c`` over category counts n_c
    summing to S, so one aggregate over the category counts suffices.
    """
    counts = (
        store_labels_long(stores)
        .where(F.col("label").isNotNull())
        .groupBy("mall_id", "level", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = counts.groupBy("mall_id", "level").agg(
        F.sum("n").alias("stores"),
        F.count(F.lit(1)).alias("categories"),
        F.sum(F.col("n") * F.log(F.col("n").cast("double"))).alias("__nlogn"),
    )
    return agg.select(
        "mall_id", "level", "stores", "categories",
        F.greatest(F.lit(0.0), F.log(F.col("stores").cast("double")) - F.col("__nlogn") / F.col("stores")).alias("entropy"),
    )


def anchor_satellite_ratio(stores: DataFrame, min_gla: float = ANCHOR_MIN_GLA) -> DataFrame:
    """Anchors (GLA >= ``min_gla``) against satellites per mall, by count and by area."""
    anchor = F.col("gla") >= F.lit(min_gla)
    agg = (
        stores.where(F.col("gla").isNotNull())
        .groupBy("mall_id")
        .agg(
            F.count_if(anchor).alias("anchors"),
            F.count_if(~anchor).alias("satellites"),
            F.coalesce(F.sum(F.when(anchor, F.col("gla"))), F.lit(0.0)).alias("anchor_gla"),
            F.coalesce(F.sum(F.when(~anchor, F.col("gla"))), F.lit(0.0)).alias("satellite_gla"),
        )
    )
    return agg.select(
        "mall_id", "anchors", "satellites",
        F.when(F.col("satellites") != 0, ratio(F.col("anchors"), F.col("satellites"))).alias("count_ratio"),
        "anchor_gla", "satellite_gla",
        F.when(F.col("satellite_gla") != 0, ratio(F.col("anchor_gla"), F.col("satellite_gla"))).alias("gla_ratio"),
    )


def sustainability_mix(stores: DataFrame) -> DataFrame:
    """Per mall: score coverage, GLA-weighted mean score and score quartiles."""
    weighted = F.col("sri_score").isNotNull() & (F.col("gla") > 0)
    agg = stores.groupBy("mall_id").agg(
        F.count(F.lit(1)).alias("stores"),
        F.count("sri_score").alias("scored"),
        F.sum(F.when(weighted, F.col("sri_score") * F.col("gla"))).alias("__sw"),
        F.sum(F.when(weighted, F.col("gla"))).alias("__w"),
    )
    quart = exact_quantiles(stores, ["mall_id"], "sri_score", [0.25, 0.5, 0.75])
    return agg.join(quart, "mall_id", "left").select(
        "mall_id", "stores", "scored",
        ratio(F.col("scored"), F.col("stores")).alias("coverage"),
        F.when(F.col("__w") > 0, F.col("__sw") / F.col("__w")).alias("weighted_sri"),
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )


def impute_by_category(stores: DataFrame, level: str = "bl3_label") -> DataFrame:
    """Fill a missing store GLA with the median GLA of its category across all malls."""
    medians = exact_quantiles(
        stores.where(F.col(level).isNotNull()), [level], "gla", [0.5], out="__m"
    ).select(level, F.col("__m")[0].alias("__median"))
    joined = stores.join(medians, level, "left")
    return joined.select(
        "mall_id", "store_code", level,
        F.coalesce(F.col("gla"), F.col("__median")).alias("gla_filled"),
        (F.col("gla").isNull() & F.col("__median").isNotNull()).alias("imputed"),
    )


def segment_performance(stores: DataFrame) -> DataFrame:
    """Store KPIs by category hierarchy with subtotals per level and a grand total."""
    both = F.col("people_in").isNotNull() & F.col("window_flow").isNotNull()
    agg = stores.rollup(*LEVELS).agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("stores"),
        F.sum("gla").alias("total_gla"),
        F.sum("people_in").alias("people_in"),
        F.sum(F.when(both, F.col("people_in"))).alias("__pin"),
        F.sum(F.when(both, F.col("window_flow"))).alias("__flow"),
    )
    level = (
        F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).when(F.col("__gid") == 3, 2).otherwise(3)
    )
    return agg.select(
        level.cast("int").alias("grouping_level"), *LEVELS, "stores", "total_gla",
        F.col("people_in").cast("bigint").alias("people_in"),
        F.when(F.col("__flow") != 0, ratio(F.col("__pin"), F.col("__flow"))).alias("capture_rate"),
    )


def ocr_health(stores: DataFrame) -> DataFrame:
    """Each store's OCR percentile within its top-level category, flagging the outer quartiles."""
    with_ocr = occupancy_cost_ratio(stores).join(
        stores.select("mall_id", "store_code", "bl1_label"), ["mall_id", "store_code"]
    ).where(F.col("ocr").isNotNull() & F.col("bl1_label").isNotNull())
    ranked = count_below(with_ocr, ["bl1_label"], "ocr", below="__below", size="__n")
    pct = F.when(F.col("__n") > 1, F.col("__below") / (F.col("__n") - 1)).otherwise(F.lit(0.0))
    return ranked.select("mall_id", "store_code", "bl1_label", "ocr", pct.alias("ocr_percentile")).withColumn(
        "flag",
        F.when(F.col("ocr_percentile") > 0.75, "high").when(F.col("ocr_percentile") < 0.25, "low").otherwise("normal"),
    )


def approx_footfall_quantiles(
    fact_stores: DataFrame, probs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of daily store footfall per mall (rank error about 1/accuracy).

    Each task builds a mergeable quantile summary per mall, so the mall that
    holds most rows is summarised in parallel rather than in one task.
    """
    agg = (
        fact_stores.where(F.col("mall_id").isNotNull() & F.col("people_in").isNotNull())
        .groupBy("mall_id")
        .agg(F.percentile_approx("people_in", list(probs), accuracy).alias("__v"))
    )
    return agg.select(
        "mall_id",
        F.posexplode("__v").alias("__i", "value"),
    ).select(
        "mall_id",
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("__i") + 1).alias("quantile"),
        F.col("value").cast("bigint").alias("value"),
    )
