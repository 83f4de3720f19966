"""Store-grain reports: the store table and retail KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.operators import stores as ops
from mallscope.plans.jobs import default_intermediate_dir
from mallscope.plans.tables import cleaned
from mallscope.sources.layers import publish_table, read_intermediate


def store_master(spark: SparkSession, root: str) -> DataFrame:
    """One row per mall and store from the cleaned tables."""
    return ops.build_store_master(
        cleaned(spark, root, "dim_blocks"),
        cleaned(spark, root, "fact_stores"),
        cleaned(spark, root, "store_financials"),
        cleaned(spark, root, "fact_sri_scores"),
    )


def build_store_master(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the store table (area, labels, traffic, financials and score per mall and store) and return it."""
    out_dir = out_dir or default_intermediate_dir(spark)
    publish_table(store_master(spark, root), out_dir, "store_master")
    return read_intermediate(spark, out_dir, "store_master")


def capture_rate(spark: SparkSession, root: str) -> DataFrame:
    """Capture rate per mall and store."""
    return ops.capture_rate(cleaned(spark, root, "fact_stores"))


def store_dwell_time(spark: SparkSession, root: str) -> DataFrame:
    """Entry-weighted store dwell time per mall and store."""
    return ops.store_dwell_time(cleaned(spark, root, "fact_stores"))


def sales_per_sqm(spark: SparkSession, root: str) -> DataFrame:
    """Annual sales per m2 per store, in its own currency."""
    return ops.sales_per_sqm(store_master(spark, root))


def occupancy_cost_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy cost ratio per store."""
    return ops.occupancy_cost_ratio(store_master(spark, root))


def sales_density(spark: SparkSession, root: str) -> DataFrame:
    """Sales over leasable area per mall and currency."""
    return ops.sales_density(store_master(spark, root))


def sustainability_rank(spark: SparkSession, root: str) -> DataFrame:
    """Sustainability rank of each store within its top-level category."""
    return ops.sustainability_rank(store_master(spark, root))


def category_diversity(spark: SparkSession, root: str) -> DataFrame:
    """Shannon entropy of the tenant mix per mall and label level."""
    return ops.category_diversity(store_master(spark, root))


def anchor_satellite_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Anchor against satellite stores per mall."""
    return ops.anchor_satellite_ratio(store_master(spark, root))


def sustainability_mix(spark: SparkSession, root: str) -> DataFrame:
    """Area-weighted sustainability score and quartiles per mall."""
    return ops.sustainability_mix(store_master(spark, root))


def impute_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Store GLA with gaps filled by the fine-category median."""
    return ops.impute_by_category(store_master(spark, root))


def segment_performance(spark: SparkSession, root: str) -> DataFrame:
    """Store KPIs rolled up the category hierarchy."""
    return ops.segment_performance(store_master(spark, root))


def ocr_health(spark: SparkSession, root: str) -> DataFrame:
    """OCR percentile within the top-level category, with quartile flags."""
    return ops.ocr_health(store_master(spark, root))


def approx_footfall_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of daily store footfall per mall."""
    return ops.approx_footfall_quantiles(cleaned(spark, root, "fact_stores"))
