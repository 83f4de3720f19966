"""Revenue conversion, replacement pairs, store features and the sales model on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from mallscope.operators import features, models, sales, scoring
from mallscope.session import ensure_checkpoint_dir

SALES = "date string, mall_id long, store_code long, cur_code string, sales double"
RATES = "date string, cur_code string, units_per_eur double, revision long"


def test_revenue_uses_the_latest_rate_and_counts_what_it_cannot_convert(spark):
    sold = spark.createDataFrame(
        [
            ("6/1/2024", 1, 10, " gbp", 80.0),  # a Saturday: Friday's corrected rate of 0.8 holds
            ("07/01/2024", 1, 11, "EUR", 50.0),
            ("08/01/2024", 1, 11, "EUR", -20.0),
            ("01/01/2024", 1, 12, "GBP", 5.0),  # before the first rate
            ("02/01/2024", 2, 13, None, 9.0),
            ("02/01/2024", 3, 14, "EUR", 130.0),
            ("30/02/2024", 3, 14, "EUR", 1.0),
            ("02/01/2024", None, 14, "EUR", 1.0),
            ("02/01/2024", 3, 14, "EUR", None),
        ],
        SALES,
    )
    rates = spark.createDataFrame(
        [("05/01/2024", "GBP", 0.5, 0), ("05/01/2024", "gbp", 0.8, 1), ("06/01/2024", "GBP", None, 0),
         ("09/01/2024", "GBP", 0.1, 0), ("01/01/2024", "EUR", 7.0, 0)],
        RATES,
    )
    split = sales.split_sales(sold)
    assert split.set_aside.count() == 3
    month = dt.date(2024, 1, 1)
    assert sorted(map(tuple, sales.mall_revenue(split.counted, rates).collect())) == [
        (1, month, 130.0, 1, 3, 1), (2, month, None, 1, 1, None), (3, month, 130.0, 0, 1, 1),
    ]


def test_replacements_pair_weakest_stores_with_best_absent_retailers(spark):
    stores = spark.createDataFrame(
        [
            (1, 1, 100, "food"), (1, 2, 101, "food"), (1, 3, 102, "food"), (1, 4, 105, "toys"),
            (2, 5, 100, "food"), (2, 6, 103, "food"), (2, 7, 104, "food"), (2, 8, 105, "food"), (2, 9, 106, "food"),
        ],
        "mall_id long, store_code long, retailer_code long, bl1_label string",
    )
    scores = spark.createDataFrame(
        [(1, 1, 0.1), (1, 2, 0.2), (1, 3, 0.3), (1, 4, 0.5), (2, 5, 0.9), (2, 6, 0.8), (2, 7, 0.7), (2, 8, 0.95), (2, 9, 0.25)],
        "mall_id long, store_code long, score double",
    )
    under = scores.where("mall_id = 1 and store_code < 4").join(stores, ["mall_id", "store_code"])
    plan = {r.store_code: (r.retailer_code, r.candidate_score) for r in scoring.replacement_plan(under, stores, scores).collect()}
    # Retailers 100 and 105 already have a store in the mall; 106 scores below the third store.
    assert plan == {1: (103, 0.8), 2: (104, 0.7), 3: (None, None)}


@pytest.fixture()
def components(spark):
    columns = (
        "mall_id long, store_code long, bl1_label string, bl2_label string, bl3_label string, gla double, people_in long,"
        " days long, capture_rate double, weighted_dwell_time double, sri_score double, cur_code string, sales_per_sqm double"
    )
    return spark.createDataFrame(
        [
            (1, 1, "a", "b", "x", 10.0, 100, 10, 0.1, 5.0, None, "EUR", 3.0),
            (1, 2, "a", "b", "x", 20.0, None, 0, 0.3, 7.0, None, "EUR", None),
            (1, 3, "a", "b", "x", None, None, None, None, None, None, None, None),
            (2, 4, "a", "b", "y", None, 60, 2, None, None, 50.0, "EUR", None),
            (2, 5, None, None, None, 90.0, None, None, None, None, None, "GBP", 1.0),
        ],
        columns,
    )


def test_features_fill_gaps_from_the_closest_category(spark, components):
    ensure_checkpoint_dir(spark)
    degree = spark.createDataFrame([(1, 4)], "store_code long, degree long")
    rows = {r.store_code: r for r in features.store_features(components, degree).collect()}
    assert (rows[3].gla, rows[3].daily_people_in, rows[3].sri_score, rows[3].imputed) == (15.0, 10.0, 50.0, 5)
    assert (rows[4].gla, rows[4].capture_rate, rows[4].imputed) == (15.0, 0.2, 3)
    assert (rows[5].daily_people_in, rows[5].dwell_time) == (20.0, 6.0)
    assert [(rows[i].degree, rows[i].rivals) for i in (1, 2, 4, 5)] == [(4, 2), (0, 2), (0, 0), (0, 0)]


def test_sales_model_beats_the_currency_mean_on_held_out_stores(spark):
    def store(i):
        label, gla = "abc"[i % 3], 20.0 + i * 37 % 400
        return (1, i, label, None, label, gla, 50.0, None, 5.0, 60.0, 0, i % 7, 2, "EUR", 900 * (1 + i % 3) / gla**0.3)

    columns = (
        "mall_id long, store_code long, bl1_label string, bl2_label string, bl3_label string, gla double,"
        " daily_people_in double, capture_rate double, dwell_time double, sri_score double, imputed int, degree long,"
        " rivals long, cur_code string, sales_per_sqm double"
    )
    rows = [store(i) for i in range(300)]
    unknown = [(*store(1001)[:-1], None)]
    found = models.predict_sales(spark.createDataFrame(rows + unknown, columns)).collect()
    held = [r for r in found if r.held_out]
    assert len(held) == 60 and len(found) == 61
    assert all(r.predicted > 0 for r in found) and [r.actual for r in found if not r.held_out] == [None]
    known = [math.log(r[-1]) for r in rows if r[1] % 5]
    mean = sum(known) / len(known)
    error = sum((math.log(r.predicted / r.actual)) ** 2 for r in held)
    assert error < 0.2 * sum((mean - math.log(r.actual)) ** 2 for r in held)
    none = models.predict_sales(spark.createDataFrame(unknown, columns)).collect()
    assert [(r.held_out, r.predicted) for r in none] == [(False, None)]
