"""Graph measures against plain-Python reference implementations."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from mallscope.operators import network as operators
from mallscope.operators.network import betweenness_centrality, covisit_edges, store_communities
from mallscope.plans import network
from tests.compare import broadcast_joins


def brute_betweenness(edges):
    adj = defaultdict(set)
    for a, b, _ in edges:
        adj[a].add(b)
        adj[b].add(a)
    score = {v: 0.0 for v in adj}
    for s in adj:
        # BFS shortest-path counts from s.
        dist, sigma, order = {s: 0}, defaultdict(float), []
        sigma[s] = 1.0
        queue = deque([s])
        while queue:
            v = queue.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    queue.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
        delta = defaultdict(float)
        for w in reversed(order):
            for v in adj[w]:
                if dist.get(v) == dist[w] - 1:
                    delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                score[w] += delta[w]
    return {v: x / 2 for v, x in score.items()}


def brute_communities(edges, rounds):
    adj = defaultdict(list)
    for a, b, w in edges:
        adj[a].append((b, w))
        adj[b].append((a, w))
    label = {v: v for v in adj}
    for _ in range(rounds):
        new = {}
        for v, nbrs in adj.items():
            votes = defaultdict(int)
            for u, w in nbrs:
                votes[label[u]] += w
            new[v] = min(votes, key=lambda lab: (-votes[lab], lab))
        label = new
    sizes = defaultdict(int)
    for lab in label.values():
        sizes[lab] += 1
    return {v: (lab, sizes[lab]) for v, lab in label.items()}


@pytest.mark.parametrize("pairs_at_once", [5, 1_000_000])
def test_path_graph(spark, pairs_at_once):
    edges = spark.createDataFrame([(1, 2, 5), (2, 3, 5), (3, 4, 5)], "src bigint, dst bigint, weight bigint")
    got = {r.store_code: r.betweenness for r in betweenness_centrality(edges, pairs_at_once).collect()}
    assert got == {1: 0.0, 2: 2.0, 3: 2.0, 4: 0.0}


def test_edges_ignore_mirrors_repeats_loops_and_nulls(spark):
    # Made-up cross-visit rows: a mirrored pair with another count, a repeat, a loop and null ends.
    rows = [(1, 2, 10), (2, 1, 12), (1, 2, 10), (3, 3, 9), (None, 4, 1), (4, None, 1), (2, 5, None), (5, 6, 7)]
    cv = spark.createDataFrame(rows, "store_code_1 bigint, store_code_2 bigint, total_cross_visits bigint")
    got = sorted(tuple(r) for r in covisit_edges(cv).collect())
    assert got == [(1, 2, 12), (5, 6, 7)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_betweenness_matches_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    edges = [tuple(r) for r in network.covisit_edges(spark, root).collect()]
    expected = brute_betweenness(edges)
    got = {r.store_code: r.betweenness for r in network.betweenness_centrality(spark, root).collect()}
    assert set(got) == set(expected)
    for v, x in expected.items():
        assert got[v] == pytest.approx(x, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_communities_match_brute_force(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    edges = [tuple(r) for r in network.covisit_edges(spark, root).collect()]
    expected = brute_communities(edges, 10)
    got = {r.store_code: (r.community, r.community_size) for r in network.store_communities(spark, root).collect()}
    assert got == expected


def test_label_propagation_ties_go_to_smallest_label(spark):
    edges = spark.createDataFrame([(1, 2, 3), (2, 3, 3)], "src bigint, dst bigint, weight bigint")
    got = {r.store_code: r.community for r in store_communities(edges, rounds=1).collect()}
    assert got == {1: 2, 2: 1, 3: 2}


@pytest.mark.parametrize("measure", [betweenness_centrality, store_communities])
def test_rounds_broadcast_nothing(spark, monkeypatch, measure):
    edges = spark.range(1, 4).selectExpr("id AS src", "id + 1 AS dst", "5L AS weight")  # of known, small size
    found, keep = [], operators._checkpointed
    monkeypatch.setattr(operators, "_checkpointed", lambda df: found.append(broadcast_joins(df)) or keep(df))
    found.append(broadcast_joins(measure(edges)))
    assert len(found) > 5 and not any(found)
