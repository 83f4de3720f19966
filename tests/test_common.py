"""Exact ranking helper against brute force, with a dominant group and heavy ties."""

from __future__ import annotations

import random

from mallscope.operators.common import count_below


def test_count_below_matches_brute_force(spark):
    rng = random.Random(7)
    # Made-up rows: group 1 holds most rows, value 5 is a heavy tie, some values are NULL.
    rows = []
    for i in range(3000):
        g = 1 if i % 10 else rng.choice([2, 3, None])
        v = 5.0 if i % 3 == 0 else (None if i % 97 == 0 else float(rng.randint(0, 400)))
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "id bigint, g bigint, v double")
    got = {r.id: (r.below, r.group_size) for r in count_below(df, ["g"], "v").collect()}
    for i, g, v in rows:
        same = [w for _, h, w in rows if h == g and w is not None]
        if v is None:
            assert got[i] == (None, None)
        else:
            assert got[i] == (sum(1 for w in same if w < v), len(same))


def test_count_below_without_groups(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "id bigint, v double")
    got = {r.id: r.below for r in count_below(df, [], "v").collect()}
    assert got == {i: sum(1 for j in range(50) if j % 7 < i % 7) for i in range(50)}


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from mallscope.operators.common import exact_quantiles

    rng = random.Random(11)
    # Made-up values: group "a" dominates and repeats values; group "c" has one value.
    rows = [("a", float(rng.randint(0, 50))) for _ in range(2000)]
    rows += [("b", float(rng.random())) for _ in range(37)] + [("c", 4.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75, 0.95]
    got = {r.g: r.q for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert set(got) == {"a", "b", "c"}
    for g in ("a", "b", "c"):
        values = np.array([v for h, v in rows if h == g])
        for q, p in zip(got[g], probs):
            assert abs(q - np.quantile(values, p)) < 1e-9
