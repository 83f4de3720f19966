"""Groups, distances and central stores against brute-force versions, on invented networks."""

from __future__ import annotations

import random
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pytest

from mallscope.operators import graph
from tests.compare import broadcast_joins

SUMMARY = "mall_id long, store_code long, gla double, retailer_code long, bl1_label string, bl2_label string, bl3_label string"


def invented(kind: str) -> dict[tuple[int, int], int]:
    """A hub with a clique and loose ends, a long chain with equal weights, or random edges."""
    rng = random.Random(4)
    if kind == "hub":
        pairs = [(1, i) for i in range(2, 40)] + list(combinations(range(10, 17), 2)) + [(50, 51), (51, 52), (50, 52)]
        return {p: rng.randint(1, 4) for p in pairs}
    if kind == "chain":
        return {(i, i + 1): 2 for i in range(1, 30)} | {(100, 101): 1}
    return {p: rng.randint(1, 9) for p in combinations(range(1, 31), 2) if rng.random() < 0.25}


@pytest.fixture(scope="module", params=["hub", "chain", "random"])
def network(request, spark):
    weights = invented(request.param)
    rows = [(a, b, w) for (a, b), w in weights.items()] + [(3, 99, 0)]  # an edge without visits is none
    areas = {s: 2500.0 if s % 10 == 1 and s < 60 else 100.0 for s in range(1, 45)}
    stores = [(s % 3, s, g, None, None, None, None) for s, g in areas.items()] + [(9, 5, 9999.0, None, None, None, None)]
    return weights, areas, spark.createDataFrame(rows, "src long, dst long, weight long"), spark.createDataFrame(stores, SUMMARY)


def reachable(start: int, pairs: set) -> set:
    seen, waiting = {start}, [start]
    while waiting:
        at = waiting.pop()
        for a, b in pairs:
            for x, y in ((a, b), (b, a)):
                if x == at and y not in seen:
                    seen.add(y)
                    waiting.append(y)
    return seen


def test_synergy_groups_match_peeling(network):
    weights, _, edges, _ = network
    tightness, k, left = {}, 2, set(weights)
    while left:
        near = lambda a, b: {x for p in left if a in p for x in p} & {x for p in left if b in p for x in p} - {a, b}
        loose = {p for p in left if len(near(*p)) < k - 1}
        if loose:
            tightness |= dict.fromkeys(loose, k)
            left -= loose
        else:
            k += 1
    expected = set()
    for (a, b), t in tightness.items():
        group = reachable(a, {p for p, u in tightness.items() if u >= t})
        expected.add((a, b, t, min(group), len(group)))
    found = graph.synergy_groups(edges).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(weights)


def test_anchor_distances_match_dijkstra(network):
    weights, areas, edges, summary = network
    best = {}
    for anchor in sorted(s for s, g in areas.items() if g >= 2000):
        queue, done = [(0.0, anchor)], set()
        while queue:
            distance, at = heappop(queue)
            if at in done:
                continue
            done.add(at)
            if at not in best or distance < best[at][0] * (1 - 1e-9):
                best[at] = (distance, anchor)
            for (a, b), w in weights.items():
                if at in (a, b):
                    heappush(queue, (distance + 1 / w, a + b - at))
    found = {r.store_code: r for r in graph.anchor_distance(edges, summary).collect()}
    assert set(found) == {s for p in weights for s in p}
    for store, r in found.items():
        distance, anchor = best.get(store, (None, None))
        assert r.anchor_code == anchor and r.distance == (distance if distance is None else pytest.approx(distance))
        assert r.mall_id == (store % 3 if store in areas else None)


def test_network_anchors_solve_the_equations(network):
    weights, areas, edges, summary = network
    stores = sorted(set(areas) | {s for p in weights for s in p})
    place, n = {s: i for i, s in enumerate(stores)}, len(stores)
    step = np.zeros((n, n))
    for (a, b), w in weights.items():
        step[place[a], place[b]] = step[place[b], place[a]] = w
    total = step.sum(axis=0)
    step = np.where(total > 0, step / np.where(total > 0, total, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    found = {r.store_code: r for r in graph.network_anchors(edges, summary).collect()}
    assert len(found) == n and sum(r.score for r in found.values()) == pytest.approx(1)
    for store, r in found.items():
        assert r.score == pytest.approx(exact[place[store]], rel=1e-8)
        assert r.large == (areas[store] >= 2000 if store in areas else None)
    for mall in range(3):
        ranked = sorted((r for r in found.values() if r.mall_id == mall), key=lambda r: r.mall_rank)
        assert [r.mall_rank for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(a.score >= b.score * (1 - 1e-6) for a, b in zip(ranked, ranked[1:]))


def test_networks_without_edges(spark):
    edges, summary = spark.createDataFrame([], "src long, dst long, weight long"), spark.createDataFrame([], SUMMARY)
    assert graph.synergy_groups(edges).isEmpty() and graph.anchor_distance(edges, summary).isEmpty()
    assert graph.network_anchors(edges, summary).isEmpty()


def test_rounds_of_synergy_groups_broadcast_nothing(spark, monkeypatch):
    edges = spark.createDataFrame([(1, 2, 5), (2, 3, 5), (1, 3, 5), (3, 4, 5)], "src long, dst long, weight long")
    found, keep = [], graph.written
    monkeypatch.setattr(graph, "written", lambda df: found.append(broadcast_joins(df)) or keep(df))
    found.append(broadcast_joins(graph.synergy_groups(edges)))
    assert len(found) > 5 and not any(found)
