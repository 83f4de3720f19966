"""Mall comparison reports: area, footfall, dwell time, tenants and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.operators import footfall as ff
from mallscope.operators import malls as ops
from mallscope.plans.tables import cleaned, raw


def total_gla_per_mall(spark: SparkSession, root: str) -> DataFrame:
    """Total leasable area per mall with blocks, with the all-mall mean as benchmark."""
    return ops.total_gla_per_mall(raw(spark, root, "dim_malls"), cleaned(spark, root, "dim_blocks"))


def avg_footfall_per_mall(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily footfall per mall with the unweighted benchmark."""
    return ops.avg_footfall_per_mall(cleaned(spark, root, "fact_malls"), raw(spark, root, "dim_malls"))


def avg_dwell_per_mall(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean dwell time per mall with the benchmark."""
    return ops.avg_dwell_per_mall(cleaned(spark, root, "fact_malls"), raw(spark, root, "dim_malls"))


def retailers_per_mall(spark: SparkSession, root: str) -> DataFrame:
    """Distinct retailers per mall (repeats cannot change a distinct count)."""
    return ops.retailers_per_mall(raw(spark, root, "dim_blocks"), raw(spark, root, "dim_malls"))


def categories_per_mall(spark: SparkSession, root: str) -> DataFrame:
    """Distinct categories per mall and label level, with per-level benchmarks."""
    return ops.categories_per_mall(raw(spark, root, "dim_blocks"), raw(spark, root, "dim_malls"))


def approx_retailers_per_mall(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct retailer count per mall."""
    return ops.approx_retailers_per_mall(raw(spark, root, "dim_blocks"))


def mall_profile(spark: SparkSession, root: str) -> DataFrame:
    """All mall metrics side by side, one row per mall id in any table."""
    return ops.mall_profile(
        raw(spark, root, "dim_malls"), cleaned(spark, root, "dim_blocks"), cleaned(spark, root, "fact_malls")
    )


def mall_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Every mall metric against its all-mall benchmark, in long form."""
    return ops.mall_comparison_report(
        raw(spark, root, "dim_malls"), cleaned(spark, root, "dim_blocks"), cleaned(spark, root, "fact_malls")
    )


def mall_weighted_dwell(spark: SparkSession, root: str) -> DataFrame:
    """Dwell time weighted by sampled visits, per mall."""
    return ops.mall_weighted_dwell(cleaned(spark, root, "fact_malls"))


def occupancy_rate(spark: SparkSession, root: str) -> DataFrame:
    """Leased share of each mall's leasable area."""
    return ops.occupancy_rate(cleaned(spark, root, "dim_blocks"))


def named_malls(spark: SparkSession, root: str) -> DataFrame:
    """Malls that have a name, as distinct (id, name) pairs."""
    return ops.named_malls(raw(spark, root, "dim_malls"))


def label_malls(spark: SparkSession, root: str) -> DataFrame:
    """Display label per mall id."""
    return ops.label_malls(raw(spark, root, "dim_malls"))


def mall_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct mall ids of the mall footfall table, the smallest flagged as default."""
    return ops.mall_ids(raw(spark, root, "fact_malls"))


def blocks_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Distinct blocks per store, largest first."""
    return ops.blocks_per_store(raw(spark, root, "fact_stores"))


def store_blocks(spark: SparkSession, root: str) -> DataFrame:
    """All block rows of the store spanning the most blocks."""
    blocks = cleaned(spark, root, "dim_blocks")
    return ops.store_blocks(blocks, ops.widest_store(blocks))


def mall_footfall_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily footfall rows of the default (smallest-id) mall, in date order."""
    malls = cleaned(spark, root, "fact_malls")
    return ff.mall_footfall_series(malls, raw(spark, root, "dim_malls"), ff.default_mall(malls))
