"""Composite store scores, underperformers and tenant suggestions.

Percentiles are "share of the group's other values strictly below", from
:func:`mallscope.operators.common.count_below`, which splits a large group
(a mall holding many stores) into value ranges instead of ordering it in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallscope.operators.common import count_below, exact_quantiles, ranked_distinct, ratio, row_numbers

# Score components: (name, percentile group beyond the mall, sign applied to the value).
COMPONENTS = (
    ("sales_per_sqm", ["cur_code"], 1.0),
    ("capture_rate", [], 1.0),
    ("weighted_dwell_time", [], 1.0),
    ("ocr", [], -1.0),
    ("sri_score", [], 1.0),
)
DEFAULT_WEIGHTS = {name: 0.2 for name, _, _ in COMPONENTS}


def store_components(stores: DataFrame, traffic: DataFrame) -> DataFrame:
    """Store master rows with the five score inputs as columns.

    Sales per m2 and cost ratio are expressions over the store row; capture
    rate and dwell time come from the same store-grain traffic aggregate the
    master was built from, joined once.
    """
    keys = ["mall_id", "store_code"]
    kpis = traffic.select(
        *keys,
        F.when(F.col("cap_window_flow") != 0, ratio(F.col("cap_people_in"), F.col("cap_window_flow"))).alias(
            "capture_rate"
        ),
        F.when(F.col("visitors") > 0, F.col("dwell_weight") / F.col("visitors")).alias("weighted_dwell_time"),
    )
    return (
        stores.join(kpis, keys, "left")
        .withColumn("sales_per_sqm", F.when(F.col("gla") > 0, ratio(F.col("sales_r12m"), F.col("gla"))))
        .withColumn(
            "ocr", F.when(F.col("sales_r12m") != 0, ratio(F.col("total_costs_r12m"), F.col("sales_r12m")))
        )
    )


def store_score(components: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted mean of within-mall percentiles of the present components.

    A component's percentile is the share of the group's other non-null
    values strictly below it (0.5 when the value is alone in its group);
    cost ratio counts inversely.  Weights are renormalised over the parts a
    store has; ``parts`` counts them and ``score`` is NULL when none.
    """
    weights = weights or DEFAULT_WEIGHTS
    keys = ["mall_id", "store_code"]
    # Stack the components into one long table so a single ranking pass
    # serves all five; the percentile group is (component, mall[, currency]).
    long = components.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("component"),
                        (F.col("cur_code") if extra else F.lit(None).cast("string")).alias("sub_group"),
                        (F.lit(sign) * F.col(name)).cast("double").alias("v"),
                    )
                    for name, extra, sign in COMPONENTS
                ]
            )
        ).alias("c"),
    ).select(*keys, "c.component", "c.sub_group", "c.v")
    ranked = count_below(long, ["component", "mall_id", "sub_group"], "v", below="__b", size="__m")
    weight = F.element_at(
        F.create_map(*[x for name, _, _ in COMPONENTS for x in (F.lit(name), F.lit(float(weights[name])))]),
        F.col("component"),
    )
    pct = F.when(F.col("__m") > 1, F.col("__b") / (F.col("__m") - 1)).otherwise(F.lit(0.5))
    present = F.col("v").isNotNull()
    agg = ranked.groupBy(*keys).agg(
        F.sum(F.when(present, weight * pct)).alias("__num"),
        F.sum(F.when(present, weight)).alias("__den"),
        F.count_if(present).alias("parts"),
    )
    return agg.select(
        *keys,
        F.when(F.col("__den") > 0, F.col("__num") / F.col("__den")).alias("score"),
        F.col("parts").cast("int").alias("parts"),
    )


def underperformers(scores: DataFrame, stores: DataFrame, fraction: float = 0.5) -> DataFrame:
    """Stores scoring below ``fraction`` of their top-level category's median score."""
    labelled = scores.join(stores.select("mall_id", "store_code", "bl1_label"), ["mall_id", "store_code"]).where(
        F.col("score").isNotNull() & F.col("bl1_label").isNotNull()
    )
    medians = exact_quantiles(labelled, ["bl1_label"], "score", [0.5], out="__m").select(
        "bl1_label", F.col("__m")[0].alias("category_median")
    )
    return (
        labelled.join(medians, "bl1_label")
        .where(F.col("score") < F.lit(fraction) * F.col("category_median"))
        .select("mall_id", "store_code", "bl1_label", "score", "category_median")
    )


def tenant_candidates(stores: DataFrame, scores: DataFrame, k: int = 5) -> DataFrame:
    """Per mall, the k best-scoring retailers absent from it.

    A retailer absent from mall M has all its stores elsewhere, so its score
    for M is the mean over all its scored stores and one global ranking of
    retailers serves every mall.  For each mall the answer is the first k
    global ranks not taken by its own retailers: the j-th free rank equals
    ``j + #{present ranks p_i with p_i - i < j}``, where ``p_i`` is the i-th
    smallest rank present in the mall.  This needs only per-mall counts over
    the mall's own retailers, never a malls x retailers grid.
    """
    scored_rows = stores.select("mall_id", "store_code", "retailer_code").join(
        scores.where(F.col("score").isNotNull()), ["mall_id", "store_code"]
    ).where(F.col("retailer_code").isNotNull())
    per_retailer = scored_rows.groupBy("retailer_code").agg(
        F.avg("score").alias("retailer_score"), F.count(F.lit(1)).alias("stores_elsewhere")
    )
    ranked = row_numbers(per_retailer, F.desc("retailer_score"), F.asc("retailer_code"), name="grank")
    malls = stores.select("mall_id").distinct()
    present = (
        stores.where(F.col("retailer_code").isNotNull())
        .select("mall_id", "retailer_code")
        .distinct()
        .join(ranked.select("retailer_code", "grank"), "retailer_code")
    )
    # The ranks of a large mall are ordered in ranges and reduced to k counts before the malls meet them.
    gap = F.col("grank") - F.col("below") - 1
    gaps = ranked_distinct(present, ["mall_id"], "grank").groupBy("mall_id").agg(
        F.array(*[F.count_if(gap < j) for j in range(1, k + 1)]).alias("__before")
    )
    none = F.array(*[F.lit(0).cast("long")] * k)
    taken = malls.join(gaps, "mall_id", "left").select(
        "mall_id", F.posexplode(F.coalesce("__before", none)).alias("j", "__before")
    ).select("mall_id", (F.col("j") + 1).alias("j"), (F.col("j") + 1 + F.col("__before")).alias("grank"))
    return taken.join(ranked, "grank").select(
        "mall_id",
        F.col("j").cast("int").alias("rank"),
        "retailer_code",
        "retailer_score",
        F.col("stores_elsewhere").cast("bigint").alias("stores_elsewhere"),
    )


def replacement_plan(under: DataFrame, stores: DataFrame, scores: DataFrame) -> DataFrame:
    """For each underperforming store, a better retailer of its category that the mall lacks.

    Within a mall and category the weakest store is paired with the best
    absent retailer, the next with the second best, and so on; a pair stands
    only if the retailer scores higher.  An absent retailer has all its stores
    elsewhere, so one ranking per category serves every mall, and the n-th
    absent retailer follows from the ranks that the mall's own retailers take:
    it is n plus the number of own ranks p_i with p_i - i < n.  Scores are
    rounded to nine decimals before they are compared.
    """
    group = ["mall_id", "bl1_label"]
    scored = stores.join(scores.select("mall_id", "store_code", "score"), ["mall_id", "store_code"]).where(
        F.col("score").isNotNull() & F.col("retailer_code").isNotNull() & F.col("bl1_label").isNotNull()
    )
    best_first = Window.partitionBy("bl1_label").orderBy(F.desc("candidate_score"), "retailer_code")
    ranked = (
        scored.groupBy("bl1_label", "retailer_code")
        .agg(F.round(F.avg("score"), 9).alias("candidate_score"))
        .withColumn("rank", F.row_number().over(best_first))
    )
    weakest_first = Window.partitionBy(*group).orderBy(F.round("score", 9), "store_code")
    placed = under.select(*group, "store_code", "score", F.row_number().over(weakest_first).alias("place"))
    own = (
        stores.select("mall_id", "retailer_code").distinct()
        .join(ranked.select("bl1_label", "retailer_code", "rank"), "retailer_code")
        .join(under.select(*group).distinct(), group, "left_semi")
    )
    gaps = own.select(*group, (F.col("rank") - F.row_number().over(Window.partitionBy(*group).orderBy("rank"))).alias("at"))
    # Stores and own ranks in one order, a store before the ranks that don't move it.
    mixed = placed.select(*group, F.col("place").alias("at"), F.lit(0).alias("own"), "store_code", "score").unionByName(
        gaps.withColumn("own", F.lit(1)), allowMissingColumns=True
    )
    before = F.sum("own").over(
        Window.partitionBy(*group).orderBy("at", "own").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    paired = (
        mixed.withColumn("rank", F.col("at") + before)
        .where(F.col("own") == 0)
        .join(ranked, ["bl1_label", "rank"], "left")
    )
    stands = F.col("candidate_score") > F.round("score", 9)
    return paired.select(
        "mall_id", "store_code", "bl1_label", "score",
        F.when(stands, F.col("retailer_code")).alias("retailer_code"),
        F.when(stands, F.col("candidate_score")).alias("candidate_score"),
    )
