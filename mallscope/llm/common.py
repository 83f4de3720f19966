"""Shared helpers: text columns, sized broadcasts, work folders and connected components."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.session import ensure_checkpoint_dir, shared_dir

#: A table is broadcast only below this many rows (of at most a few hundred bytes each).
BROADCAST_ROWS = 100_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and whole ``text`` of every document; a null text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path for one run, inside the folder that all executors share."""
    return f"{shared_dir(spark)}/mallscope/{name}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def materialised(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later jobs reread it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def sized_broadcast(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is for a shuffled join.

    The count reads ``df`` once, so pass a materialised table.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest reachable id of every id that has an edge: ``(id, component_id)``.

    Alternates the two star operations of MapReduce component search: each
    node's larger neighbours, then its smaller ones, are re-linked to the
    smallest neighbour, until every edge points at its component's smallest
    id.  The number of passes grows with the logarithm of the component size.
    Minima are pre-aggregated before each shuffle; a node with very many
    edges only meets one row in the join, which adaptive execution may split.
    """
    pairs = edges.select(
        F.greatest(F.col(a), F.col(b)).cast("long").alias("u"), F.least(F.col(a), F.col(b)).cast("long").alias("v")
    )
    pairs = materialised(pairs.where("u > v").distinct())
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u > v").distinct()
        root = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(root, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        new = materialised(smaller.unionByName(root.select("u", F.col("m").alias("v"))).where("u > v").distinct())
        # Stars only: no id is both a leaf and a centre, and no leaf has two centres.
        tangled = new.groupBy("u").count().where("count > 1").select("u").unionByName(
            new.select("u").join(new.select(F.col("v").alias("u")), "u", "left_semi")
        )
        pairs = new
        if tangled.isEmpty():
            break
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        pairs.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    )
