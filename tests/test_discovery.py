"""Label variants and column dependencies against brute-force versions, on invented rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from mallscope.operators import discovery


def test_label_variants_match_brute_force(spark):
    rng = random.Random(8)
    words = ["Fashion", "fashion ", " FASHION", "Fashoin", "Food & Drink", "Food and Drink", "food  & drink", "É", "é", "e", "a", "  ", ""]
    names = ["".join(rng.choices("ab ", k=rng.randrange(1, 14))) for _ in range(150)] + ["Sports wear of the north", "Sports wear of the North!"]
    rows = [(w, rng.choice(names), i) for i, w in enumerate(rng.choices(words, k=300))] + [(None, None, 0), (None, names[-1], 0)]
    df = spark.createDataFrame(rows, "label string, name string, value long")
    found = discovery.label_variants({"t": df}, {"t": ("label", "name")}).collect()

    def pieces(value):
        text = f" {value.strip(' ').lower()} "
        return {text[i : i + 3] for i in range(len(text) - 2)}

    expected = set()
    for place, column in enumerate(("label", "name")):
        counts = Counter(r[place] for r in rows if r[place] is not None)
        for a, b in combinations(sorted(counts), 2):
            p, q = pieces(a), pieces(b)
            if p and q and len(p & q) / len(p | q) >= 0.8:
                expected.add(("t", column, a, b, len(p & q) / len(p | q), counts[a], counts[b]))
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 20
    assert discovery.label_variants({"t": df.limit(0)}, {"t": ("label", "name")}).isEmpty()


@pytest.mark.parametrize("share, at_once", [(0.0, 64), (0.05, 3)])
def test_dependencies_match_brute_force(spark, share, at_once):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        fine = rng.choice([*"abcdefgh", None])
        coarse = "ab" if fine in (None, "a", "b") else fine if fine == "h" else "rest"
        if i % 40 == 0:
            coarse = "slip"
        x, y = rng.randrange(4), rng.randrange(5)
        rows.append((i // 2, fine, coarse, x, y, x * y + (i % 97 == 0)))
    names = ["unit", "fine", "coarse", "x", "y", "product"]
    df = spark.createDataFrame(rows, "unit long, fine string, coarse string, x long, y long, product long")
    found = {(tuple(r.determinant), r.dependent): (r.broken_rows, r.broken_share)
             for r in discovery.column_dependencies(df, share, at_once).collect()}
    expected = {}
    for dependent in range(6):
        smaller = []
        for size in range(1, 6):
            for places in combinations([i for i in range(6) if i != dependent], size):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in places)][r[dependent]] += 1
                broken = sum(sum(c.values()) - max(c.values()) for c in groups.values())
                if broken <= share * len(rows) and not any(set(s) <= set(places) for s in smaller):
                    smaller.append(places)
                    expected[tuple(names[i] for i in places), names[dependent]] = (broken, broken / len(rows))
    assert found == expected and len(found) > 2
    assert discovery.column_dependencies(df.limit(0)).isEmpty()
