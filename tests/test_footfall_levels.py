"""Change points and stored quantile summaries against plain versions, on invented series."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from math import log

import numpy as np

from mallscope.operators import changes, quantiles
from mallscope.plans import footfall
from mallscope.sources.layers import read_intermediate


def unpruned(values: np.ndarray) -> list[int]:
    """The same dynamic programme over every start."""
    n, extra = len(values), 2 * values.var() * log(len(values))
    best = [(-extra, 0, ())]
    for end in range(1, n + 1):
        options = [
            (best[s][0] + extra + ((values[s:end] - values[s:end].mean()) ** 2).sum(), len(best[s][2]) + 1, (*best[s][2], s))
            for s in range(end)
        ]
        least = min(o[0] for o in options)
        best.append(min((o for o in options if o[0] <= least + 1e-9), key=lambda o: o[1:]))
    return list(best[n][2])


def test_pruned_search_equals_the_unpruned_one():
    rng = np.random.default_rng(1)
    for _ in range(40):
        levels = rng.integers(1, 6, rng.integers(1, 6))
        values = np.concatenate([rng.normal(level, 0.3, rng.integers(1, 25)) for level in levels])
        assert changes.best_cuts(values) == unpruned(values)
    assert changes.best_cuts(np.full(100, 0.1) * 3) == [0] and changes.best_cuts(np.array([5.0])) == [0]
    assert changes.best_cuts(np.repeat([1.0, 2.0, 1.0], 20)) == [0, 20, 40]


def test_a_mall_that_grows_has_two_levels(spark):
    day = dt.date(2023, 1, 2)
    rows = [(m, day + dt.timedelta(i), 100.0 * (1 + (m == 1 and i >= 200)) + i % 3) for m in (1, 2) for i in range(400)]
    found = changes.change_points(spark.createDataFrame(rows, "mall_id long, date date, x double")).orderBy("mall_id", "run").collect()
    assert [(r.mall_id, r.run, r.days) for r in found] == [(1, 1, 200), (1, 2, 200), (2, 1, 400)]
    assert found[1].first_date == found[0].last_date + dt.timedelta(1) == day + dt.timedelta(200)
    assert changes.change_points(spark.createDataFrame([], "mall_id long, date date, x double")).isEmpty()


def test_change_points_cover_each_series(spark, data_dir):
    found = footfall.footfall_change_points(spark, f"{data_dir}/odd").collect()
    assert found and all(r.first_date <= r.last_date and r.days > 0 and r.level >= 0 for r in found)


def test_summaries_keep_their_rank_error_over_late_deliveries(spark, scratch):
    """Made-up facts with ties, missing values and invalid dates, delivered in three parts out of order."""
    rng = random.Random(2)
    rows = [
        (f"{rng.randint(1, 28)}/{rng.randint(1, 12)}/{rng.choice((2023, 2024))}", rng.choice((1, 1, 1, 2)), int(rng.expovariate(0.01)) // 7)
        for _ in range(30_000)
    ]
    odd = [("30/02/2024", 1, 5), (None, 1, 5), ("1/1/2024", None, 5), ("1/1/2024", 1, None)]
    for part in (rows[20_000:], rows[:5000] + odd, rows[5000:20_000]):
        quantiles.add_to_summaries(spark.createDataFrame(part, "date string, mall_id long, people_in long"), scratch)
    stored = read_intermediate(spark, scratch, quantiles.TABLE)
    assert stored.count() == 48
    values = defaultdict(list)
    for date, mall, people in rows:
        _, month, year = map(int, date.split("/"))
        for span, first in (("month", month), ("quarter", (month - 1) // 3 * 3 + 1), ("year", 1)):
            values[mall, span, dt.date(year, first, 1)].append(people)
    found = quantiles.span_quantiles(stored).collect()
    assert len(found) == 4 * len(values)
    for r in found:
        some = np.array(values[r.mall_id, r.span, r.span_start])
        assert r.n == len(some) and r.value in some
        assert (some <= r.value).sum() >= (r["quantile"] - 0.01) * r.n and (some < r.value).sum() <= (r["quantile"] + 0.01) * r.n
