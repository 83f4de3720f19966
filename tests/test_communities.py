"""Communities of several levels against the laws of modularity, on invented networks."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from mallscope.operators.communities import community_hierarchy


def modularity(weights: dict, community: dict) -> float:
    total, inside, ends = sum(weights.values()), 0, defaultdict(int)
    for (a, b), w in weights.items():
        inside += w * (community[a] == community[b])
        ends[community[a]] += w
        ends[community[b]] += w
    return inside / total - sum((s / (2 * total)) ** 2 for s in ends.values())


def splits(nodes: list):
    """Every split of the nodes into communities."""
    if not nodes:
        yield {}
        return
    for rest in splits(nodes[1:]):
        used = set(rest.values())
        for name in [*used, nodes[0]]:
            yield rest | {nodes[0]: name}


def invented(kind: str) -> dict[tuple[int, int], int]:
    rng = random.Random(8)
    if kind == "hub":  # equal weights, so that many moves tie
        return {(1, i): 1 for i in range(2, 30)} | {p: 1 for p in combinations(range(20, 25), 2)}
    if kind == "cliques":
        cliques = {p: 3 for c in range(6) for p in combinations(range(10 * c, 10 * c + 5), 2)}
        return cliques | {(10 * c + 4, 10 * c + 10): 1 for c in range(5)}
    return {p: rng.randint(1, 9) for p in combinations(range(1, 9), 2) if rng.random() < 0.5}


@pytest.mark.parametrize("kind", ["hub", "cliques", "small"])
def test_communities_keep_the_laws_of_modularity(spark, kind):
    weights = invented(kind)
    rows = [(a, b, w) for (a, b), w in weights.items()] + [(3, 99, 0)]  # an edge without visits is none
    levels, stated = defaultdict(dict), {}
    for r in community_hierarchy(spark.createDataFrame(rows, "src long, dst long, weight long")).collect():
        levels[r.level][r.store_code], stated[r.level] = r.community, r.modularity
    stores = {s for pair in weights for s in pair}
    for level, found in levels.items():
        assert set(found) == stores and stated[level] == pytest.approx(modularity(weights, found), abs=1e-9)
        assert all(c == min(s for s in found if found[s] == c) for c in set(found.values()))
        if level > 1:
            assert stated[level] > stated[level - 1]
            assert len(set(zip(levels[level - 1].values(), map(found.get, levels[level - 1])))) == len(set(levels[level - 1].values()))
    first, last = levels[1], levels[max(levels)]
    for store in stores:
        for other in set(first.values()):
            assert modularity(weights, first | {store: other}) <= stated[1] + 1e-9
    for a, b in combinations(set(last.values()), 2):
        assert modularity(weights, {s: a if c == b else c for s, c in last.items()}) <= stated[max(levels)] + 1e-9
    if kind == "small":
        assert stated[max(levels)] >= max(modularity(weights, x) for x in splits(sorted(stores))) - 0.05
    if kind == "cliques":
        assert all(first[s] == s // 10 * 10 for s in stores)


def test_no_edges_give_no_communities(spark):
    assert community_hierarchy(spark.createDataFrame([], "src long, dst long, weight long")).count() == 0
