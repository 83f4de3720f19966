"""Co-visit network: the undirected store graph and measures over it.

Edges are one row per unordered store pair ``(src < dst, weight)``.  Store
attributes come from the store-grain block summary: a store's home is the
row with the smallest mall id, which also supplies its area and labels.

Graph work is expressed as joins and aggregations over edge lists:
neighbourhood sums are a join of edges with vertex attributes followed by a
group-by (aggregated map-side, so hub stores do not make hot tasks), and
iterative algorithms run level by level or round by round, cutting lineage
with ``checkpoint()`` in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallscope.operators.common import ratio, with_overall
from mallscope.session import ensure_checkpoint_dir

# Default GLA (m2) from which a store counts as an anchor.
ANCHOR_MIN_GLA = 2000.0


def covisit_edges(cross_visits: DataFrame) -> DataFrame:
    """Undirected weighted edges: one per pair, no loops or NULL ends, the larger weight kept.

    The result does not change when a row is repeated or mirrored, so the
    input need not be deduplicated first.
    """
    a, b = F.col("store_code_1"), F.col("store_code_2")
    return (
        cross_visits.where(a.isNotNull() & b.isNotNull() & F.col("total_cross_visits").isNotNull() & (a != b))
        .groupBy(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"))
        .agg(F.max("total_cross_visits").alias("weight"))
    )


def incident(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: ``(store_code, partner, weight)``."""
    return edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("store_code"), F.col("dst").alias("partner"), "weight"),
                F.struct(F.col("dst").alias("store_code"), F.col("src").alias("partner"), "weight"),
            )
        ).alias("e")
    ).select("e.*")


def store_home(store_summary: DataFrame) -> DataFrame:
    """store_code -> home mall (smallest mall id) with that row's GLA, retailer and labels."""
    attrs = F.struct("mall_id", "gla", "retailer_code", "bl1_label", "bl2_label", "bl3_label")
    return (
        store_summary.groupBy("store_code")
        .agg(F.min_by(attrs, F.col("mall_id")).alias("h"))
        .select("store_code", "h.*")
    )


def cross_visit_index(edges: DataFrame) -> DataFrame:
    """Average co-visits per observed partner, per store."""
    return (
        incident(edges)
        .groupBy("store_code")
        .agg(F.count(F.lit(1)).alias("partners"), F.sum("weight").alias("total_visits"))
        .withColumn("cross_visit_index", ratio(F.col("total_visits"), F.col("partners")))
    )


def degree_centrality(edges: DataFrame, store_summary: DataFrame) -> DataFrame:
    """Degree, weighted degree and degree relative to the other stores of the home mall."""
    home = store_home(store_summary).select("store_code", "mall_id")
    mall_sizes = store_summary.groupBy("mall_id").agg(F.count(F.lit(1)).alias("stores_in_mall"))
    deg = incident(edges).groupBy("store_code").agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").alias("weighted_degree")
    )
    out = deg.join(home, "store_code", "left").join(mall_sizes, "mall_id", "left")
    return out.select(
        "store_code", "mall_id", "degree", "weighted_degree", "stores_in_mall",
        F.when(
            F.col("mall_id").isNotNull() & (F.col("stores_in_mall") > 1),
            F.col("degree") / (F.col("stores_in_mall") - 1),
        ).alias("normalized_degree"),
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def betweenness_centrality(edges: DataFrame, pairs_at_once: int = 1_000_000_000) -> DataFrame:
    """Exact betweenness of every store in the unweighted, undirected graph (Brandes, 2001).

    All stores are sources, taken in batches of at most about ``pairs_at_once``
    (source, store) pairs.  Only per-store sums outlive a batch; with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes a
    finished batch's checkpoints.  Pairs are unordered, so the ordered-pair
    sum is halved.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    adj = _checkpointed(
        incident(edges).select(F.col("store_code").alias("v"), F.col("partner").alias("w"))
    )
    vertices = _checkpointed(adj.select("v").distinct())
    adj = adj.hint("merge")
    batches = 1 + vertices.count() ** 2 // pairs_at_once
    sums = vertices.select("v", F.lit(0.0).alias("delta"))
    for batch in range(batches):
        sources = vertices.where(F.pmod(F.xxhash64("v"), F.lit(batches)) == batch)
        sums = sums.unionByName(_dependencies(adj, sources)).groupBy("v").agg(F.sum("delta").alias("delta"))
        if batch < batches - 1:
            sums = _checkpointed(sums)
    return sums.select(F.col("v").alias("store_code"), (F.col("delta") / 2.0).alias("betweenness"))


def _dependencies(adj: DataFrame, sources: DataFrame) -> DataFrame:
    """``(v, delta)``: how much the shortest paths from ``sources`` depend on each vertex, in partial sums.

    All sources advance level by level.  Forward: the frontier at distance d
    is joined with the adjacency list and summed per (source, vertex) to count
    shortest paths; in an undirected graph a neighbour of a level-d vertex
    lies at level d - 1, d or d + 1, so new vertices are found by an anti-join
    with the last two levels only.  Backward: dependencies flow from level
    d + 1 to level d by a join on the adjacency list.  Each level is
    checkpointed.  All joins are sort-merge joins: broadcasts in every level
    would send the graph through Spark's driver again and again.
    """
    levels = [_checkpointed(sources.select(F.col("v").alias("s"), "v", F.lit(1.0).alias("sigma")))]
    while True:
        step = (
            levels[-1].join(adj, "v")
            .groupBy("s", F.col("w").alias("v"))
            .agg(F.sum("sigma").alias("sigma"))
        )
        for seen in levels[-2:]:
            step = step.join(seen.select("s", "v").hint("merge"), ["s", "v"], "left_anti")
        step = _checkpointed(step)
        if step.isEmpty():
            break
        levels.append(step)

    sums = levels[0].select("v", F.lit(0.0).alias("delta"))
    dependency = None
    for level in levels[:0:-1]:
        if dependency is None:
            dependency = level.select("s", "v", F.lit(0.0).alias("delta"), "sigma")
            continue
        pulled = (
            dependency.select("s", F.col("v").alias("w"), ((1.0 + F.col("delta")) / F.col("sigma")).alias("c"))
            .join(adj.select(F.col("v").alias("w"), F.col("w").alias("v")), "w")
            .groupBy("s", "v")
            .agg(F.sum("c").alias("c"))
        )
        dependency = _checkpointed(
            level.join(pulled.hint("merge"), ["s", "v"], "left").select(
                "s", "v", (F.col("sigma") * F.coalesce(F.col("c"), F.lit(0.0))).alias("delta"), "sigma"
            )
        )
        sums = sums.unionByName(dependency.groupBy("v").agg(F.sum("delta").alias("delta")))
    return sums


def store_communities(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Weighted label propagation (Raghavan et al., 2007), synchronous, ``rounds`` rounds.

    Each round joins the previous labels onto the adjacency list, sums edge
    weight per (store, neighbour label) and keeps the heaviest label, the
    smallest on ties.  Labels are checkpointed every round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    adj = _checkpointed(incident(edges))
    labels = _checkpointed(adj.select("store_code").distinct().withColumn("label", F.col("store_code")))
    adj = adj.hint("merge")  # no round sends a copy of the labels through Spark's driver
    for _ in range(rounds):
        votes = (
            adj.join(labels.select(F.col("store_code").alias("partner"), "label"), "partner")
            .groupBy("store_code", "label")
            .agg(F.sum("weight").alias("w"))
        )
        labels = _checkpointed(
            votes.groupBy("store_code").agg(
                F.max(F.struct(F.col("w").alias("w"), (-F.col("label")).alias("neg"))).alias("best")
            ).select("store_code", (-F.col("best.neg")).alias("label"))
        )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.join(sizes.hint("merge"), "label").select(
        "store_code", F.col("label").alias("community"), "community_size"
    )


def _with_ends(edges: DataFrame, home: DataFrame, cols: list[str]) -> DataFrame:
    """Edges with the given home attributes of both ends as ``<col>_src`` / ``<col>_dst``."""
    src = home.select(F.col("store_code").alias("src"), *[F.col(c).alias(f"{c}_src") for c in cols])
    dst = home.select(F.col("store_code").alias("dst"), *[F.col(c).alias(f"{c}_dst") for c in cols])
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def strengths(edges: DataFrame) -> DataFrame:
    """store_code -> total weight of its edges."""
    return incident(edges).groupBy("store_code").agg(F.sum("weight").alias("strength"))


def top_synergy_pairs(edges: DataFrame, store_summary: DataFrame, k: int = 10) -> DataFrame:
    """Per mall, the k pairs with the highest ``w / sqrt(strength_a * strength_b)``.

    Only ``row_number() <= k`` survives the window, which Spark plans as a
    per-task group limit before the shuffle, so a dominant mall ships k rows
    per task instead of all its edges.
    """
    home = store_home(store_summary)
    st = strengths(edges)
    ends = _with_ends(edges, home, ["mall_id"]).where(F.col("mall_id_src") == F.col("mall_id_dst"))
    scored = (
        ends.join(st.select(F.col("store_code").alias("src"), F.col("strength").alias("s_src")), "src")
        .join(st.select(F.col("store_code").alias("dst"), F.col("strength").alias("s_dst")), "dst")
        .select(
            F.col("mall_id_src").alias("mall_id"), "src", "dst", "weight",
            ratio(F.col("weight"), F.sqrt(F.col("s_src").cast("double") * F.col("s_dst"))).alias("synergy"),
        )
    )
    w = Window.partitionBy("mall_id").orderBy(F.desc("synergy"), "src", "dst")
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("mall_id", F.col("rank").cast("int").alias("rank"), "src", "dst", "weight", "synergy")
    )


def category_affinity(edges: DataFrame, store_summary: DataFrame, level: str = "bl2_label") -> DataFrame:
    """Co-visits per category pair and their lift over the category margins."""
    home = store_home(store_summary).select("store_code", F.col(level).alias("cat"))
    kept = _with_ends(edges, home, ["cat"]).where(F.col("cat_src").isNotNull() & F.col("cat_dst").isNotNull())
    margins = (
        kept.select(F.explode(F.array(F.col("cat_src"), F.col("cat_dst"))).alias("cat"), "weight")
        .groupBy("cat")
        .agg(F.sum("weight").cast("double").alias("m"))  # products of totals pass the range of integers
    )
    pairs = kept.groupBy(
        F.least("cat_src", "cat_dst").alias("cat_1"), F.greatest("cat_src", "cat_dst").alias("cat_2")
    ).agg(F.sum("weight").alias("co_visits"))
    pairs = with_overall(pairs, F.sum("co_visits").alias("__W"))
    m1 = margins.select(F.col("cat").alias("cat_1"), F.col("m").alias("m1"))
    m2 = margins.select(F.col("cat").alias("cat_2"), F.col("m").alias("m2"))
    out = pairs.join(m1, "cat_1").join(m2, "cat_2")
    expected = F.when(
        F.col("cat_1") == F.col("cat_2"), F.col("m1") * F.col("m1") / (4.0 * F.col("__W"))
    ).otherwise(F.col("m1") * F.col("m2") / (2.0 * F.col("__W")))
    return out.select("cat_1", "cat_2", F.col("co_visits").cast("bigint").alias("co_visits"), expected.alias("expected")).withColumn(
        "lift", ratio(F.col("co_visits"), F.col("expected"))
    )


def _partner_view(edges: DataFrame, home: DataFrame, cols: list[str]) -> DataFrame:
    """Incident edges with the store's and the partner's home attributes."""
    me = home.select("store_code", *cols)
    them = home.select(F.col("store_code").alias("partner"), *[F.col(c).alias(f"p_{c}") for c in cols])
    return incident(edges).join(me, "store_code", "left").join(them, "partner", "left")


def cannibalization_risk(edges: DataFrame, store_summary: DataFrame) -> DataFrame:
    """Share of a store's co-visits going to other retailers in its own fine category."""
    home = store_home(store_summary)
    view = _partner_view(edges, home, ["mall_id", "retailer_code", "bl3_label"]).where(F.col("mall_id").isNotNull())
    same = (
        F.col("bl3_label").isNotNull()
        & (F.col("bl3_label") == F.col("p_bl3_label"))
        & F.col("retailer_code").isNotNull()
        & F.col("p_retailer_code").isNotNull()
        & (F.col("retailer_code") != F.col("p_retailer_code"))
    )
    agg = view.groupBy("store_code", "mall_id").agg(
        F.sum("weight").alias("total_visits"),
        F.coalesce(F.sum(F.when(same, F.col("weight"))), F.lit(0)).alias("same_category_visits"),
    )
    return agg.select(
        "store_code", "mall_id",
        F.col("total_visits").cast("bigint").alias("total_visits"),
        F.col("same_category_visits").cast("bigint").alias("same_category_visits"),
        F.when(F.col("total_visits") != 0, ratio(F.col("same_category_visits"), F.col("total_visits"))).alias("risk"),
    )


def anchor_halo(edges: DataFrame, store_summary: DataFrame, min_gla: float = ANCHOR_MIN_GLA) -> DataFrame:
    """Per non-anchor store: co-visits with anchor stores and their share of its co-visits."""
    home = store_home(store_summary)
    view = _partner_view(edges, home, ["mall_id", "gla"]).where(
        F.col("gla").isNotNull() & (F.col("gla") < F.lit(min_gla))
    )
    is_anchor = F.col("p_gla") >= F.lit(min_gla)
    agg = view.groupBy("store_code", "mall_id").agg(
        F.count_if(is_anchor).alias("anchor_partners"),
        F.coalesce(F.sum(F.when(is_anchor, F.col("weight"))), F.lit(0)).alias("anchor_visits"),
        F.sum("weight").alias("total_visits"),
    )
    return agg.select(
        "store_code", "mall_id",
        F.col("anchor_partners").cast("bigint").alias("anchor_partners"),
        F.col("anchor_visits").cast("bigint").alias("anchor_visits"),
        F.col("total_visits").cast("bigint").alias("total_visits"),
        F.when(F.col("total_visits") != 0, ratio(F.col("anchor_visits"), F.col("total_visits"))).alias("anchor_share"),
    )


def synergy_score(edges: DataFrame, store_summary: DataFrame) -> DataFrame:
    """Per mall: co-visits and edges between its own stores relative to possible pairs."""
    home = store_home(store_summary).select("store_code", "mall_id")
    internal = (
        _with_ends(edges, home, ["mall_id"])
        .where(F.col("mall_id_src") == F.col("mall_id_dst"))
        .groupBy(F.col("mall_id_src").alias("mall_id"))
        .agg(F.count(F.lit(1)).alias("internal_edges"), F.sum("weight").alias("internal_visits"))
    )
    stores = store_summary.groupBy("mall_id").agg(F.count(F.lit(1)).alias("stores"))
    out = stores.join(internal, "mall_id", "left").select(
        "mall_id", "stores",
        (F.col("stores") * (F.col("stores") - 1) / 2).cast("bigint").alias("possible_pairs"),
        F.coalesce(F.col("internal_edges"), F.lit(0)).cast("bigint").alias("internal_edges"),
        F.coalesce(F.col("internal_visits"), F.lit(0)).cast("bigint").alias("internal_visits"),
    )
    return out.withColumn(
        "synergy", F.when(F.col("possible_pairs") > 0, ratio(F.col("internal_visits"), F.col("possible_pairs")))
    ).withColumn(
        "density", F.when(F.col("possible_pairs") > 0, ratio(F.col("internal_edges"), F.col("possible_pairs")))
    )


def most_common_retailer(store_summary: DataFrame) -> DataFrame:
    """One-row table: the retailer with the most store rows, lowest code on ties."""
    counts = (
        store_summary.where(F.col("retailer_code").isNotNull())
        .groupBy("retailer_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.agg(
        F.min_by("retailer_code", F.struct(-F.col("n"), F.col("retailer_code"))).alias("retailer_code")
    ).where(F.col("retailer_code").isNotNull())


def removal_exposure(edges: DataFrame, store_summary: DataFrame, retailer) -> DataFrame:
    """Per remaining store: co-visits shared with the stores of a departing retailer.

    ``retailer`` is a retailer code or a one-row DataFrame holding one.
    """
    if isinstance(retailer, DataFrame):
        chosen = retailer.select("retailer_code")
    else:
        chosen = store_summary.sparkSession.createDataFrame([(int(retailer),)], "retailer_code bigint")
    removed = (
        store_summary.join(F.broadcast(chosen), "retailer_code", "left_semi")
        .select(F.col("store_code").alias("partner"))
        .distinct()
        .withColumn("__removed", F.lit(True))
    )
    view = incident(edges).join(removed, "partner", "left")
    remaining = view.join(
        removed.select(F.col("partner").alias("store_code")), "store_code", "left_anti"
    )
    is_removed = F.col("__removed").isNotNull()
    agg = remaining.groupBy("store_code").agg(
        F.count_if(is_removed).alias("removed_partners"),
        F.coalesce(F.sum(F.when(is_removed, F.col("weight"))), F.lit(0)).alias("exposed_visits"),
        F.sum("weight").alias("total_visits"),
    ).where(F.col("removed_partners") > 0)
    return agg.select(
        "store_code",
        F.col("removed_partners").cast("bigint").alias("removed_partners"),
        F.col("exposed_visits").cast("bigint").alias("exposed_visits"),
        F.col("total_visits").cast("bigint").alias("total_visits"),
        F.when(F.col("total_visits") != 0, ratio(F.col("exposed_visits"), F.col("total_visits"))).alias("exposed_share"),
    )
