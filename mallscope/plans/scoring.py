"""Scores, tenant-mix reports and models built on the store table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.operators import malls as mall_ops
from mallscope.operators import mix
from mallscope.operators import features
from mallscope.operators import models
from mallscope.operators import network
from mallscope.operators import scoring
from mallscope.operators import stores as store_ops
from mallscope.plans.jobs import default_processed_dir
from mallscope.plans.stores import store_master
from mallscope.plans.tables import cleaned, raw
from mallscope.session import ensure_checkpoint_dir
from mallscope.sources.layers import publish_table, read_intermediate


def _inputs(spark: SparkSession, root: str, materialise: bool = True):
    """(cleaned blocks, store-grain traffic, store table with the score inputs).

    With ``materialise`` the store table is checkpointed in the session's
    shared folder: it is store grain (small next to the fact tables), and
    most reports below rank it, aggregate it and join it back several times,
    which would otherwise re-derive it from the fact rows each time.
    """
    blocks = cleaned(spark, root, "dim_blocks")
    traffic = store_ops.store_traffic(cleaned(spark, root, "fact_stores"))
    master = store_ops.build_store_master(
        blocks,
        None,
        cleaned(spark, root, "store_financials"),
        cleaned(spark, root, "fact_sri_scores"),
        traffic=traffic,
    )
    stores = scoring.store_components(master, traffic)
    if materialise:
        ensure_checkpoint_dir(spark)
        stores = stores.checkpoint(eager=True)
    return blocks, traffic, stores


def _scores(spark: SparkSession, root: str):
    """(store table, store scores), the scores checkpointed for reuse."""
    _, _, stores = _inputs(spark, root)
    return stores, scoring.store_score(stores).checkpoint(eager=True)


def store_score(spark: SparkSession, root: str) -> DataFrame:
    """Composite within-mall percentile score per store."""
    _, _, stores = _inputs(spark, root)
    return scoring.store_score(stores)


def underperformers(spark: SparkSession, root: str) -> DataFrame:
    """Stores below half their category's median score."""
    master, scores = _scores(spark, root)
    return scoring.underperformers(scores, master, fraction=0.5)


def tenant_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Five best-scoring absent retailers per mall."""
    master, scores = _scores(spark, root)
    return scoring.tenant_candidates(master, scores, k=5)


def replacement_plan(spark: SparkSession, root: str) -> DataFrame:
    """A better-scoring absent retailer for each underperforming store."""
    master, scores = _scores(spark, root)
    under = scoring.underperformers(scores, master, fraction=0.5).checkpoint(eager=True)
    return scoring.replacement_plan(under, master, scores)


def mix_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    """Tenant-mix rule checks per mall."""
    blocks, master = cleaned(spark, root, "dim_blocks"), store_master(spark, root)
    return mix.mix_constraint_report(master, mall_ops.occupancy_rate(blocks))


def category_mix_gap(spark: SparkSession, root: str) -> DataFrame:
    """Top-level category GLA share against peer malls."""
    return mix.category_mix_gap(store_master(spark, root))


def mall_objectives(spark: SparkSession, root: str) -> DataFrame:
    """Per-mall footfall, occupancy, mean OCR, bl1 diversity and mean sustainability score."""
    blocks, master = cleaned(spark, root, "dim_blocks"), store_master(spark, root)
    footfall = mall_ops.avg_footfall(cleaned(spark, root, "fact_malls"))
    occupancy = mall_ops.occupancy_rate(blocks).select("mall_id", "occupancy_rate")
    ocr = store_ops.occupancy_cost_ratio(master).groupBy("mall_id").agg(F.avg("ocr").alias("mean_ocr"))
    entropy = (
        store_ops.category_diversity(master).where(F.col("level") == "bl1_label").select("mall_id", "entropy")
    )
    sri = master.groupBy("mall_id").agg(F.avg("sri_score").alias("mean_sri"))
    return (
        footfall.join(occupancy, "mall_id", "full")
        .join(ocr, "mall_id", "full")
        .join(entropy, "mall_id", "full")
        .join(sri, "mall_id", "full")
    )


def pareto_malls(spark: SparkSession, root: str) -> DataFrame:
    """Malls on the Pareto front of the five mall objectives."""
    return mix.pareto_front(mall_objectives(spark, root), "mall_id")


def performance_drivers(spark: SparkSession, root: str) -> DataFrame:
    """OLS of log sales per m2 on size, traffic, dwell, sustainability, degree and category."""
    blocks, traffic, master = _inputs(spark, root)
    comps = master
    degree = network.degree_centrality(
        network.covisit_edges(raw(spark, root, "cross_visits")), store_ops.store_blocks_summary(blocks)
    ).select("store_code", F.col("degree").alias("__deg"))
    eligible = comps.where(
        (F.col("sales_per_sqm") > 0)
        & F.col("cur_code").isNotNull()
        & F.col("gla").isNotNull()
        & F.col("capture_rate").isNotNull()
        & F.col("weighted_dwell_time").isNotNull()
        & F.col("sri_score").isNotNull()
        & F.col("bl1_label").isNotNull()
    )
    currency = (
        eligible.groupBy("cur_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.min_by("cur_code", F.struct(-F.col("n"), F.col("cur_code"))).alias("cur_code"))
    )
    rows = eligible.join(F.broadcast(currency), "cur_code", "left_semi").join(degree, "store_code", "left")
    # Category names form the label taxonomy (a short list), not data rows.
    labels = sorted(r[0] for r in rows.select("bl1_label").distinct().collect())
    # Columns are numbered: labels may differ only in case or hold a full stop.
    categories = {f"category_{i}": label for i, label in enumerate(labels[1:])}
    dummies = [(F.col("bl1_label") == F.lit(label)).cast("double").alias(name) for name, label in categories.items()]
    design = rows.select(
        F.log("sales_per_sqm").alias("y"),
        F.log("gla").alias("ln_gla"),
        "capture_rate",
        F.col("weighted_dwell_time").alias("dwell_time"),
        "sri_score",
        F.coalesce(F.col("__deg"), F.lit(0)).cast("double").alias("degree"),
        *dummies,
    )
    terms = ["ln_gla", "capture_rate", "dwell_time", "sri_score", "degree", *categories]
    return models.ols_report(design, "y", terms, {name: f"bl1={label}" for name, label in categories.items()})


def segment_stores(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """k-means store segments on standardised size, traffic, dwell, capture, cost ratio and score."""
    _, traffic, master = _inputs(spark, root)
    comps = master
    features = comps.select(
        "mall_id", "store_code",
        F.col("gla").alias("size"),
        F.col("people_in").alias("traffic"),
        F.col("weighted_dwell_time").alias("dwell"),
        F.col("capture_rate").alias("capture"),
        F.col("ocr").alias("cost_ratio"),
        F.col("sri_score").alias("sustainability"),
    )
    return models.kmeans_segments(
        features, ["mall_id", "store_code"], ["size", "traffic", "dwell", "capture", "cost_ratio", "sustainability"], k
    )


def segment_malls(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """k-means mall segments on standardised area, footfall, dwell, diversity, occupancy and score."""
    blocks, master = cleaned(spark, root, "dim_blocks"), store_master(spark, root)
    malls = cleaned(spark, root, "fact_malls")
    area = mall_ops.total_gla(blocks)
    traffic = mall_ops.avg_footfall(malls).join(mall_ops.avg_dwell(malls), "mall_id", "full")
    diversity = store_ops.category_diversity(master).where(F.col("level") == "bl1_label").select("mall_id", "entropy")
    occupancy = mall_ops.occupancy_rate(blocks).select("mall_id", "occupancy_rate")
    sri = master.groupBy("mall_id").agg(F.avg("sri_score").alias("mean_sri"))
    known = mall_ops.mall_names(raw(spark, root, "dim_malls")).select("mall_id")
    profile = (
        known.join(area, "mall_id", "full")
        .join(traffic, "mall_id", "full")
        .join(diversity, "mall_id", "full")
        .join(occupancy, "mall_id", "full")
        .join(sri, "mall_id", "full")
        .select(
            "mall_id",
            F.col("total_gla").alias("area"),
            F.col("avg_people_in").alias("footfall"),
            F.col("avg_dwell_time").alias("dwell"),
            F.col("entropy").alias("diversity"),
            F.col("occupancy_rate").alias("occupancy"),
            F.col("mean_sri").alias("sustainability"),
        )
    )
    return models.kmeans_segments(
        profile, ["mall_id"], ["area", "footfall", "dwell", "diversity", "occupancy", "sustainability"], k
    )


def intermediate_to_processed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the model-ready store features to the processed layer and return them."""
    out_dir = out_dir or default_processed_dir(spark)
    blocks, _, stores = _inputs(spark, root)
    degree = network.degree_centrality(
        network.covisit_edges(raw(spark, root, "cross_visits")), store_ops.store_blocks_summary(blocks)
    )
    publish_table(features.store_features(stores, degree), out_dir, "store_features")
    return read_intermediate(spark, out_dir, "store_features")


def predict_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Predicted annual sales per m2 of stores that report none or are held out."""
    return models.predict_sales(intermediate_to_processed(spark, root))


def driver_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each store feature for predicting sales, beside a made-up control feature without meaning."""
    return models.driver_importance(intermediate_to_processed(spark, root), {"control": F.col("store_code") * 7919 % 1000})
