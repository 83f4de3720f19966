"""Store communities at several levels, by modularity, in the co-visit network."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallscope.operators.graph import visited
from mallscope.operators.network import incident
from mallscope.session import written

#: Moves that raise modularity by less than this are not made.
LEAST_GAIN = 1e-10


def _moves(ways: DataFrame, placed: DataFrame, total: float) -> DataFrame:
    """Each node's best move to a neighbouring community, if modularity rises: ``(node, s, c, to, gain, to_sum)``."""
    sums = placed.groupBy("c").agg(F.sum("s").alias("c_sum"))
    partner = placed.select(F.col("node").alias("partner"), F.col("c").alias("to"))
    near = ways.join(partner.hint("merge"), "partner").groupBy("node", "to").agg(F.sum("weight").alias("k"))
    offers = near.join(placed.join(sums.hint("merge"), "c").hint("merge"), "node")
    offers = offers.join(sums.select(F.col("c").alias("to"), F.col("c_sum").alias("to_sum")).hint("merge"), "to")
    value = F.col("k") / total - F.col("s") * F.col("to_sum") / (2 * total**2)
    other = F.when(F.col("to") != F.col("c"), F.struct(value.alias("value"), "to_sum", (-F.col("to")).alias("minus")))
    inside = F.coalesce(F.sum(F.when(F.col("to") == F.col("c"), F.col("k"))), F.lit(0.0))
    best = offers.groupBy("node", "s", "c", "c_sum").agg(F.max(other).alias("best"), inside.alias("inside"))
    stay = F.col("inside") / total - F.col("s") * (F.col("c_sum") - F.col("s")) / (2 * total**2)
    gains = best.select("node", "s", "c", (-F.col("best.minus")).alias("to"), (F.col("best.value") - stay).alias("gain"), "best.to_sum")
    return gains.where(F.col("gain") > LEAST_GAIN)


def _together(moves: DataFrame, total: float) -> DataFrame:
    """Moves that raise modularity when all are made at once: ``(node, to)``.

    In one round a community either gives or takes nodes, whichever its best
    move does.  Two nodes that leave or enter the same community then disturb
    each other by at most the product of their strengths, so a move is made
    if its gain exceeds that for all better moves.  The best move always is.
    """
    key = F.struct("gain", "to_sum", "node")
    gives = moves.groupBy("c").agg(F.max(key).alias("gives"))
    takes = moves.groupBy(F.col("to").alias("c")).agg(F.max(key).alias("takes"))
    roles = gives.join(takes.hint("merge"), "c", "full").select("c", F.coalesce(F.col("takes") > F.col("gives"), F.col("gives").isNull()).alias("taker"))
    taker = roles.where("taker").select(F.col("c").alias("to"))
    ready = moves.join(roles.where("not taker").select("c").hint("merge"), "c", "left_semi")
    ready = ready.join(taker.hint("merge"), "to", "left_semi")

    def before(community: str):
        better = Window.partitionBy(community).orderBy(F.desc("gain"), F.desc("to_sum"), F.desc("node"))
        return F.coalesce(F.sum("s").over(better.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))

    disturbed = ready.withColumn("left", before("c")).withColumn("entered", before("to"))
    return disturbed.where(F.col("gain") > F.col("s") * (F.col("left") + F.col("entered")) / (2 * total**2)).select("node", "to")


def _settled(ways: DataFrame, nodes: DataFrame, total: float) -> DataFrame:
    """``(node, s, community)`` once no node's move raises modularity; a community is named by its smallest node."""
    placed = nodes.withColumn("c", F.col("node"))
    while not (moves := _moves(ways, placed, total).transform(written)).isEmpty():
        moved = placed.join(_together(moves, total).hint("merge"), "node", "left")
        placed = moved.select("node", "s", F.coalesce("to", "c").alias("c")).transform(written)
    names = placed.groupBy("c").agg(F.min("node").alias("community"))
    return placed.join(names.hint("merge"), "c").select("node", "s", "community").transform(written)


def community_hierarchy(edges: DataFrame) -> DataFrame:
    """``(level, store_code, community, modularity)``: communities from small tight groups up to whole quarters.

    The modularity of a split is the sum over its communities of the share of
    all weight inside, less the square of the share of all edge ends.  On level
    1 stores move between communities until no single move raises it.  Each
    further level treats the communities below as nodes and moves those, until
    no merger of two communities raises it.  A community is named by its
    smallest store code.  Edges without visits don't count; without edges there are no rows.
    """
    ways = incident(visited(edges)).select("store_code", "partner", F.col("weight").cast("double").alias("weight"))
    ways = ways.withColumnRenamed("store_code", "node").transform(written)
    nodes = ways.groupBy("node").agg(F.sum("weight").alias("s")).transform(written)
    total = (ways.agg(F.sum("weight")).first()[0] or 2.0) / 2
    stores, size, levels = nodes.select(F.col("node").alias("store_code"), "node"), nodes.count(), []
    while True:
        settled = _settled(ways, nodes, total)
        nodes = settled.groupBy(F.col("community").alias("node")).agg(F.sum("s").alias("s")).transform(written)
        below, size = size, nodes.count()
        if levels and size == below:
            return reduce(DataFrame.unionByName, levels)
        names = settled.select("node", "community")
        stores = stores.join(names.hint("merge"), "node").select("store_code", F.col("community").alias("node")).transform(written)
        ends = names.select(F.col("node").alias("partner"), F.col("community").alias("b"))
        between = ways.join(names.hint("merge"), "node").join(ends.hint("merge"), "partner").where("community != b")
        ways = between.groupBy(F.col("community").alias("node"), F.col("b").alias("partner")).agg(F.sum("weight").alias("weight"))
        ways = ways.transform(written)
        crossing = ways.agg(F.sum("weight")).first()[0] or 0.0
        squares = nodes.agg(F.sum((F.col("s") / (2 * total)) ** 2)).first()[0] or 0.0
        modularity = F.lit(1 - crossing / (2 * total) - squares).alias("modularity")
        level = F.lit(len(levels) + 1).alias("level")
        levels.append(stores.select(level, "store_code", F.col("node").alias("community"), modularity))
