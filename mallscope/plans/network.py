"""Co-visit network reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mallscope.operators import communities, graph
from mallscope.operators import network as ops
from mallscope.operators.stores import store_blocks_summary
from mallscope.plans.tables import cleaned, raw


def edges(spark: SparkSession, root: str) -> DataFrame:
    """The undirected co-visit graph (repeats cannot change it, so raw rows are read)."""
    return ops.covisit_edges(raw(spark, root, "cross_visits"))


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store-grain block summary (the block columns of the store table)."""
    return store_blocks_summary(cleaned(spark, root, "dim_blocks"))


def covisit_edges(spark: SparkSession, root: str) -> DataFrame:
    """One weighted edge per store pair."""
    return edges(spark, root)


def degree_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Degree measures per store."""
    return ops.degree_centrality(edges(spark, root), store_summary(spark, root))


def betweenness_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Exact unweighted betweenness per store."""
    return ops.betweenness_centrality(edges(spark, root))


def store_communities(spark: SparkSession, root: str) -> DataFrame:
    """Label-propagation communities after ten rounds."""
    return ops.store_communities(edges(spark, root), rounds=10)


def top_synergy_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-synergy pairs per mall."""
    return ops.top_synergy_pairs(edges(spark, root), store_summary(spark, root), k=10)


def category_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Co-visit lift between mid-level categories."""
    return ops.category_affinity(edges(spark, root), store_summary(spark, root))


def cannibalization_risk(spark: SparkSession, root: str) -> DataFrame:
    """Share of co-visits with competing retailers of the same fine category."""
    return ops.cannibalization_risk(edges(spark, root), store_summary(spark, root))


def anchor_halo(spark: SparkSession, root: str) -> DataFrame:
    """Co-visits of non-anchor stores with anchors."""
    return ops.anchor_halo(edges(spark, root), store_summary(spark, root))


def cross_visit_index(spark: SparkSession, root: str) -> DataFrame:
    """Average co-visits per observed partner."""
    return ops.cross_visit_index(edges(spark, root))


def synergy_score(spark: SparkSession, root: str) -> DataFrame:
    """Internal co-visits relative to possible pairs per mall."""
    return ops.synergy_score(edges(spark, root), store_summary(spark, root))


def removal_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Exposure of remaining stores if the most widespread retailer left."""
    summary = store_summary(spark, root)
    return ops.removal_exposure(edges(spark, root), summary, ops.most_common_retailer(summary))


def synergy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Tightness and group of each pair of stores that share visitors."""
    return graph.synergy_groups(edges(spark, root))


def anchor_distance(spark: SparkSession, root: str) -> DataFrame:
    """Distance of each store to the nearest anchor store in the co-visit network."""
    return graph.anchor_distance(edges(spark, root), store_summary(spark, root))


def network_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Stores by their central place in the co-visit network, beside the view by area."""
    return graph.network_anchors(edges(spark, root), store_summary(spark, root))


def community_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Store communities at several levels, each merging those of the one below."""
    return communities.community_hierarchy(edges(spark, root))
