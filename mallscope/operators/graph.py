"""Groups, distances and central stores in the co-visit network.

Edges are those of :func:`mallscope.operators.network.covisit_edges`; only
edges with visits (``weight > 0``) count here.  Each algorithm runs in rounds
of joins and aggregates over the whole edge list, and a table written to
the session's shared folder ends each round.  Sums and minima are taken before
each shuffle, so a store with very many partners sends few rows per task.
Joins are sort-merge joins: a broadcast in every round would send the network
through Spark's driver again and again.
"""

from __future__ import annotations

from math import ceil, log, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallscope.operators.common import attach_single_row
from mallscope.operators.network import ANCHOR_MIN_GLA, incident, store_home
from mallscope.session import written

#: Distances that differ by less than this share count as equal.
TIE = 1e-9


def visited(edges: DataFrame) -> DataFrame:
    """Edges with visits, written once for the rounds that read them."""
    return edges.where("weight > 0").transform(written)


def triangles(edges: DataFrame) -> DataFrame:
    """``(x, y, z)`` with ``x < y < z``: every three stores that all share edges, once.

    Each edge points from the end with fewer partners to the other one (the
    smaller code on ties), and only edges that leave the same store are
    paired.  In a graph of m edges no store has more than about sqrt(2 m)
    edges that leave it, so a store with very many partners makes no large group.
    """
    degree = incident(edges).groupBy("store_code").agg(F.count(F.lit(1)).alias("degree")).transform(written)
    end = lambda name: degree.select(F.col("store_code").alias(name), F.struct("degree", "store_code").alias(f"rank_{name}")).hint("merge")
    ranked = edges.join(end("src"), "src").join(end("dst"), "dst")
    first = F.col("rank_src") < F.col("rank_dst")
    leaving = ranked.select(
        F.when(first, F.col("src")).otherwise(F.col("dst")).alias("a"),
        F.when(first, F.col("dst")).otherwise(F.col("src")).alias("b"),
    ).transform(written)
    pairs = leaving.join(leaving.select("a", F.col("b").alias("c")).hint("merge"), "a").where("b < c")
    closing = edges.select(F.col("src").alias("b"), F.col("dst").alias("c")).hint("merge")
    corners = F.array_sort(F.array("a", "b", "c"))
    return pairs.join(closing, ["b", "c"], "left_semi").select(*[corners[i].alias(n) for i, n in enumerate("xyz")])


def edge_tightness(edges: DataFrame) -> DataFrame:
    """``(src, dst, tightness)``: the greatest k for which the edge lies in a set of edges
    that each lie in at least k - 2 triangles within the set.

    An edge starts with its number of triangles.  In each round every triangle
    offers each of its edges the smaller value of the other two, and an edge
    takes the greatest h of which it has h offers of at least h.  Values only
    fall, and when none does, they are the edges' tightness less two.
    """
    corners = triangles(edges).transform(written)
    sides = [("x", "y"), ("x", "z"), ("y", "z")]
    ends = F.explode(F.array(*[F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in sides])).alias("e")
    values = corners.select(ends).groupBy("e.src", "e.dst").agg(F.count(F.lit(1)).alias("h")).transform(written)
    while True:
        found = corners
        for a, b in sides:
            known = values.select(F.col("src").alias(a), F.col("dst").alias(b), F.col("h").alias(a + b))
            found = found.join(known.hint("merge"), [a, b])
        offers = F.explode(
            F.array(
                F.struct(F.col("x").alias("src"), F.col("y").alias("dst"), F.least("xz", "yz").alias("offer")),
                F.struct(F.col("x").alias("src"), F.col("z").alias("dst"), F.least("xy", "yz").alias("offer")),
                F.struct(F.col("y").alias("src"), F.col("z").alias("dst"), F.least("xy", "xz").alias("offer")),
            )
        ).alias("o")
        counted = found.select(offers).select("o.*").groupBy("src", "dst", "offer").agg(F.count(F.lit(1)).alias("n"))
        falling = Window.partitionBy("src", "dst").orderBy(F.desc("offer")).rowsBetween(Window.unboundedPreceding, 0)
        reached = counted.withColumn("reached", F.least("offer", F.sum("n").over(falling)))
        taken = reached.groupBy("src", "dst").agg(F.max("reached").alias("taken"))
        changed = values.join(taken.hint("merge"), ["src", "dst"]).select("src", "dst", "h", F.least("h", "taken").alias("new")).transform(written)
        values = changed.select("src", "dst", F.col("new").alias("h"))
        if changed.where("new < h").isEmpty():
            break
    tightness = (F.coalesce("h", F.lit(0)) + 2).cast("int").alias("tightness")
    return edges.join(values.hint("merge"), ["src", "dst"], "left").select("src", "dst", tightness)


def components(links: DataFrame, groups: list[str]) -> DataFrame:
    """``(groups..., node, root)``: the smallest node that can be reached from each node over its group's links ``(a, b)``.

    In each round every root joins its smallest neighbour if that is smaller,
    chains of joined roots are cut short, and links between roots of the
    same tree are dropped.  At least half of the linked roots vanish each
    time, so a long chain of stores takes few rounds.
    """
    both = lambda df: df.unionByName(df.select(*groups, F.col("b").alias("a"), F.col("a").alias("b")))
    live = links.select(*groups, "a", "b").transform(written)
    nodes = both(live).select(*groups, F.col("a").alias("node")).distinct().withColumn("root", F.col("node")).transform(written)
    live = live.where("a != b")
    while not live.isEmpty():
        up = both(live).groupBy(*groups, "a").agg(F.min("b").alias("b")).select(*groups, "a", F.least("a", "b").alias("up")).transform(written)
        while True:
            above = up.select(*groups, F.col("a").alias("up"), F.col("up").alias("top"))
            higher = up.join(above.hint("merge"), [*groups, "up"]).select(*groups, "a", "up", "top").transform(written)
            up = higher.select(*groups, "a", F.col("top").alias("up"))
            if higher.where("top < up").isEmpty():
                break
        joined = nodes.join(up.withColumnRenamed("a", "root").hint("merge"), [*groups, "root"], "left")
        nodes = joined.select(*groups, "node", F.coalesce("up", "root").alias("root")).transform(written)
        moved = live.join(up.hint("merge"), [*groups, "a"]).select(*groups, F.col("up").alias("a"), "b")
        moved = moved.join(up.select(*groups, F.col("a").alias("b"), "up").hint("merge"), [*groups, "b"]).select(*groups, "a", F.col("up").alias("b"))
        live = moved.where("a != b").distinct().transform(written)
    return nodes


def synergy_groups(edges: DataFrame) -> DataFrame:
    """``(src, dst, tightness, group_id, group_size)``: how tightly knit each edge's surroundings are, and its group.

    :func:`edge_tightness` defines ``tightness``; ``group_id`` is the smallest
    store that can be reached from the edge over edges of at least its
    tightness, ``group_size`` the number of such stores.  Weights play no
    further part, and no edges give no rows.
    """
    edges = visited(edges)
    tight = edge_tightness(edges).transform(written)
    levels = attach_single_row(tight, tight.agg(F.collect_set("tightness").alias("levels")))
    links = levels.select(F.col("src").alias("a"), F.col("dst").alias("b"), "levels", F.col("tightness").alias("own"))
    links = links.select("a", "b", F.explode(F.filter("levels", lambda k: k <= F.col("own"))).alias("tightness"))
    nodes = components(links, ["tightness"])
    sizes = nodes.groupBy("tightness", "root").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        tight.join(nodes.withColumnRenamed("node", "src").hint("merge"), ["tightness", "src"])
        .join(sizes.hint("merge"), ["tightness", "root"])
        .select("src", "dst", "tightness", F.col("root").alias("group_id"), "group_size")
    )


def anchor_distance(edges: DataFrame, store_summary: DataFrame, min_gla: float = ANCHOR_MIN_GLA) -> DataFrame:
    """``(store_code, mall_id, distance, anchor_code)``: the shortest way from each store with edges to an anchor.

    An edge is ``1 / weight`` long.  Anchors are stores of at least ``min_gla``
    square metres.  All anchors start at once, and in each round only stores
    that have come nearer pass their distance on.  Of anchors that are
    equally near, up to one part in a billion, the smallest code wins.
    """
    edges = visited(edges)
    ways = incident(edges).select("store_code", "partner", (1.0 / F.col("weight")).alias("length")).transform(written)
    home = store_home(store_summary).select("store_code", "mall_id", "gla")
    stores = ways.select("store_code").distinct().join(home, "store_code", "left").transform(written)
    moved = stores.where(F.col("gla") >= min_gla).select("store_code", F.lit(0.0).alias("distance"), F.col("store_code").alias("anchor"))
    known = moved = moved.transform(written)
    while not moved.isEmpty():
        offers = moved.join(ways.hint("merge"), "store_code").select(
            F.col("partner").alias("store_code"), (F.col("distance") + F.col("length")).alias("distance"), "anchor"
        )
        # One row per store and anchor at most, however many partners make an offer.
        offers = known.unionByName(offers).groupBy("store_code", "anchor").agg(F.min("distance").alias("distance")).transform(written)
        least = offers.groupBy("store_code").agg(F.min("distance").alias("least"))
        near = offers.join(least.hint("merge"), "store_code").where(F.col("distance") <= F.col("least") * (1 + TIE))
        best = near.groupBy("store_code").agg(F.min("least").alias("distance"), F.min("anchor").alias("anchor"))
        before = known.select("store_code", F.col("distance").alias("old"), F.col("anchor").alias("old_anchor"))
        nearer = F.col("old").isNull() | (F.col("distance") < F.col("old") * (1 - TIE)) | (F.col("anchor") < F.col("old_anchor"))
        after = best.join(before.hint("merge"), "store_code", "left").withColumn("nearer", nearer).transform(written)
        known, moved = (df.select("store_code", "distance", "anchor") for df in (after, after.where("nearer")))
    return stores.join(known.hint("merge"), "store_code", "left").select(
        "store_code", "mall_id", "distance", F.col("anchor").alias("anchor_code")
    )


def network_anchors(
    edges: DataFrame, store_summary: DataFrame, damping: float = 0.85, precision: float = 1e-11, min_gla: float = ANCHOR_MIN_GLA
) -> DataFrame:
    """``(store_code, mall_id, score, large, mall_rank)``: stores by their central place in the network.

    A visitor starts at a random store and goes on along an edge, in
    proportion to its weight, with probability ``damping``, else to a random
    store; from a store without edges always to a random one.  ``score`` is the
    share of visits that a store gets in the long run; scores sum to 1.
    ``large`` tells whether the store is an anchor by area.

    Stores without edges all have the same score, which a formula gives.  The
    others are found by power iteration with Chebyshev weights: as visitors
    may take each edge both ways, the error falls by 0.557 per round instead
    of 0.85, which sets the number of rounds.
    """
    edges = visited(edges)
    ways = incident(edges)
    strength = ways.groupBy("store_code").agg(F.sum("weight").alias("strength")).transform(written)
    shares = ways.join(strength.withColumnsRenamed({"store_code": "partner", "strength": "s"}).hint("merge"), "partner").select(
        "store_code", "partner", (damping * F.col("weight") / F.col("s")).alias("share")
    ).transform(written)
    home = store_home(store_summary).select("store_code", "mall_id", "gla")
    stores = home.select("store_code").unionByName(strength.select("store_code")).distinct()
    stores = stores.join(home, "store_code", "left").join(strength, "store_code", "left").transform(written)
    n, alone = stores.agg(F.count(F.lit(1)), F.count_if(F.col("strength").isNull())).first()
    base = (1 - damping) / max(n, 1) / (1 - damping * alone / max(n, 1))
    scores = strength.select("store_code", F.lit(base).alias("score"), F.lit(0.0).alias("last"))
    rate, weight = damping / (1 + sqrt(1 - damping**2)), 1.0
    for step in range(ceil(log(precision) / log(rate))):
        weight = 1.0 if step == 0 else 1 / (1 - damping**2 / 2) if step == 1 else 1 / (1 - damping**2 * weight / 4)
        given = shares.join(scores.select(F.col("store_code").alias("partner"), "score").hint("merge"), "partner")
        given = given.groupBy("store_code").agg(F.sum(F.col("share") * F.col("score")).alias("given"))
        new = F.lit(weight) * (F.col("given") + base - F.col("last")) + F.col("last")
        scores = scores.join(given.hint("merge"), "store_code").select("store_code", new.alias("new"), F.col("score").alias("last"))
        scores = scores.withColumnRenamed("new", "score").transform(written)
    ranked = stores.join(scores.select("store_code", "score").hint("merge"), "store_code", "left").select(
        "store_code", "mall_id", F.coalesce("score", F.lit(base)).alias("score"), (F.col("gla") >= min_gla).alias("large")
    )
    rank = F.row_number().over(Window.partitionBy("mall_id").orderBy(F.desc("score"), "store_code"))
    return ranked.withColumn("mall_rank", F.when(F.col("mall_id").isNotNull(), rank))
