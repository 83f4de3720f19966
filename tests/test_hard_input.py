"""Reports on larger and dirtier input than the sample tables hold; all rows here are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mallscope.operators import malls, network, profiling, tables
from mallscope.operators.common import row_numbers
from mallscope.operators.mix import pareto_front
from mallscope.operators.models import ols_report
from mallscope.operators.timeseries import acf_pacf
from mallscope.plans import footfall, scoring
from mallscope.sources.csv import csv_scan
from mallscope.sources.layers import read_intermediate

SUMMARY = "store_code long, mall_id long, gla double, retailer_code long, bl1_label string, bl2_label string, bl3_label string"


def store(code: int, category: str) -> tuple:
    return code, 7, 10.0, code, "x", category, "y"


def test_constant_series_has_no_autocorrelation(spark):
    series = spark.range(700).selectExpr("date_add(date'2023-01-01', cast(id as int)) AS day", "10 / 3 AS x")
    rows = acf_pacf(series, "day", "x").collect()
    assert len(rows) > 10
    assert all((r.acf, r.pacf) == ((1.0, 1.0) if r.lag == 0 else (None, None)) for r in rows)


def test_deviation_of_large_values(spark):
    values = spark.range(1000).selectExpr("1e9 + id % 2 AS x")
    row = profiling.profile_columns({"t": values}, {"t": ["x"]}).first()
    assert row.stddev == pytest.approx(0.50025, abs=1e-4) and row["mean"] == 1e9 + 0.5


def test_small_malls_are_counted_closely(spark):
    blocks = spark.range(5000 * 15).selectExpr("id % 5000 AS mall_id", "id * 7919 AS retailer_code").repartition(7)
    assert malls.approx_retailers_per_mall(blocks).where("abs(estimated_retailers - 15) > 0.75").isEmpty()


def test_affinity_of_very_large_totals(spark):
    edges = spark.createDataFrame([(1, 2, 4_000_000_000), (1, 3, 5_000_000_000)], "src long, dst long, weight long")
    stores = spark.createDataFrame([store(1, "a"), store(2, "b"), store(3, "c")], SUMMARY)
    found = {(r.cat_1, r.cat_2): r.expected for r in network.category_affinity(edges, stores).collect()}
    assert found == {("a", "b"): 9e9 * 4e9 / 18e9, ("a", "c"): 9e9 * 5e9 / 18e9}


def test_pairs_without_visits_have_no_synergy(spark):
    edges = spark.createDataFrame([(1, 2, 0)], "src long, dst long, weight long")
    stores = spark.createDataFrame([store(1, "a"), store(2, "b")], SUMMARY)
    assert [r.synergy for r in network.top_synergy_pairs(edges, stores).collect()] == [None]


def test_model_terms_may_differ_in_case_only(spark):
    rows = spark.range(50).selectExpr("id % 7 + 3 * (id % 2) AS y", "double(id % 2) AS t0", "double(id % 7) AS t1")
    found = {r.term: r.coefficient for r in ols_report(rows, "y", ["t0", "t1"], {"t0": "bl1=Food.Co", "t1": "bl1=FOOD.CO"}).collect()}
    assert found == {"intercept": pytest.approx(0, abs=1e-9), "bl1=Food.Co": pytest.approx(3), "bl1=FOOD.CO": pytest.approx(1)}


def test_long_whole_numbers_stay_whole(spark):
    found = tables.infer_types(spark.createDataFrame([("9" * 25, "5"), ("1", "6")], "a string, b string"))
    assert found.dtypes == [("a", "decimal(38,0)"), ("b", "bigint")] and found.count() == 2


def test_csv_rows_of_other_widths(spark, scratch):
    for name, row in (("short", "1,x"), ("long", "1,x,2,3,4")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(f"a,b,c\n7,y,8\n{row}\n")
    assert [tuple(r) for r in csv_scan(spark, f"{scratch}/short.csv").collect()] == [("7", "y", "8"), ("1", "x", None)]
    with pytest.raises(Exception, match="wider than its header"):
        csv_scan(spark, f"{scratch}/long.csv").collect()


def test_dated_rows_and_quarantine_hold_all_input(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    dated = footfall.parse_fact_dates(spark, root, scratch)
    aside = read_intermediate(spark, scratch, "fact_malls_quarantine")
    assert dated.count() + aside.count() == footfall.cleaned(spark, root, "fact_malls").count()
    assert aside.where("date is null").isEmpty()


@pytest.mark.parametrize("report", ["category_mix_gap", "mix_constraint_report", "mall_objectives", "segment_malls"])
def test_mix_reports_leave_store_traffic_alone(spark, data_dir, report):
    files = getattr(scoring, report)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "people_window_flow" not in files


@pytest.mark.parametrize("tile_rows", [7, 10_000])
def test_pareto_front_with_ties_and_a_large_front(spark, tile_rows):
    rng = random.Random(3)
    rows = [(i, float(i), float(-i)) for i in range(60)]  # nobody dominates anybody
    rows += [(100 + i, 5.0, -5.0) for i in range(3)]  # equal to one of the front
    rows += [(200 + i, rng.uniform(0, 50), -60.0 - i) for i in range(40)] + [(300, None, 1e9)]
    objectives = (("a", True), ("b", True))
    found = pareto_front(spark.createDataFrame(rows, "id long, a double, b double"), "id", objectives, tile_rows)
    valid = [r for r in rows if r[1] is not None]
    best = {i for i, a, b in valid if not any(c >= a and d >= b and (c, d) != (a, b) for _, c, d in valid)}
    assert sorted(r.id for r in found.collect()) == sorted(best)


def test_row_numbers_split_ties(spark):
    rows = [(i * 7919 % 500, 1.0 if i % 3 else float(i)) for i in range(500)]
    found = row_numbers(spark.createDataFrame(rows, "id long, v double"), F.desc("v"), F.asc("id"))
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert {r.id: r.row_number for r in found.collect()} == {r[0]: n for n, r in enumerate(expected, 1)}
