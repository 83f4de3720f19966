"""OLS against NumPy least squares; k-means segments cover every row."""

from __future__ import annotations

import math
import random
import numpy as np
import pytest
from pyspark.sql import functions as F

from mallscope.operators.models import driver_importance, kmeans_segments, ols_report
from mallscope.plans import scoring


def test_ols_matches_numpy(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/sf0.01/fact_malls.parquet")
        .selectExpr("CAST(people_in AS DOUBLE) AS y", "average_dwell_time AS a", "CAST(dwell_time_sample AS DOUBLE) AS b")
        .where("y IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL AND NOT isnan(a)")
    )
    report = {r.term: r for r in ols_report(rows, "y", ["a", "b"]).collect()}
    pdf = rows.toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf["a"], pdf["b"]])
    coef, *_ = np.linalg.lstsq(x, pdf["y"].to_numpy(), rcond=None)
    resid = pdf["y"].to_numpy() - x @ coef
    assert report["intercept"].coefficient == pytest.approx(coef[0], rel=1e-6)
    assert report["a"].coefficient == pytest.approx(coef[1], rel=1e-6)
    assert report["b"].coefficient == pytest.approx(coef[2], rel=1e-6)
    assert report["a"].rmse == pytest.approx(np.sqrt((resid**2).mean()), rel=1e-6)
    r2 = 1 - (resid**2).sum() / ((pdf["y"] - pdf["y"].mean()) ** 2).sum()
    assert report["a"].r2 == pytest.approx(r2, rel=1e-6)
    assert report["a"].standardized == pytest.approx(coef[1] * pdf["a"].std() / pdf["y"].std(), rel=1e-6)
    assert report["intercept"].standardized is None


def test_rank_deficient_design_gives_null_coefficients(spark):
    # Made-up design where one term is twice another.
    df = spark.createDataFrame([(float(i), float(i % 3), 2.0 * (i % 3)) for i in range(20)], "y double, a double, b double")
    report = ols_report(df, "y", ["a", "b"]).collect()
    assert all(r.coefficient is None for r in report)
    assert all(r.n == 20 for r in report)


def test_performance_drivers_shape(spark, data_dir):
    rows = scoring.performance_drivers(spark, f"{data_dir}/sf0.1").collect()
    terms = [r.term for r in rows]
    assert terms[:6] == ["intercept", "ln_gla", "capture_rate", "dwell_time", "sri_score", "degree"]
    assert all(t.startswith("bl1=") for t in terms[6:])
    assert len({r.n for r in rows}) == 1


def test_kmeans_segments_every_row(spark, data_dir):
    out = scoring.segment_stores(spark, f"{data_dir}/sf0.01", k=4).collect()
    assert len(out) > 0 and all(0 <= r.segment < 4 for r in out)
    df = spark.createDataFrame([(i, float(i), float(i % 2)) for i in range(12)], "id long, f1 double, f2 double")
    seg = kmeans_segments(df, ["id"], ["f1", "f2"], k=2).collect()
    assert len(seg) == 12


def test_importance_ranks_a_decisive_feature_first_and_a_meaningless_one_at_zero(spark):
    """Made-up stores whose sales follow a bent curve of size, the category and the currency, and nothing else."""
    rng = random.Random(3)
    rows = []
    for code in range(4000):
        size, label, currency = rng.uniform(10, 500), rng.choice("ab"), rng.choice(["EUR", "eur ", "CZK"])
        y = 2 * abs(size - 250) / 100 + (label == "a") * 0.5 + (currency == "CZK") * 1.0 + rng.gauss(0, 0.1)
        rows.append((code % 7, code, size, rng.random(), None, 1.0, 50.0, 3, 2, label, "x", currency, math.exp(y)))
    schema = (
        "mall_id long, store_code long, gla double, daily_people_in double, capture_rate double, dwell_time double, sri_score double,"
        " degree long, rivals long, bl1_label string, bl2_label string, cur_code string, sales_per_sqm double"
    )
    stores = spark.createDataFrame(rows, schema)
    found = {r.feature: r for r in driver_importance(stores, {"control": F.col("store_code") * 7919 % 1000}).collect()}
    error = found["control"].error
    assert len(found) == 11 and {(r.error, r.held_out) for r in found.values()} == {(error, 800)} and error < 0.4
    ranked = sorted(found, key=lambda f: -found[f].importance)
    assert ranked[:3] == ["gla", "cur_code", "bl1_label"]
    assert all(abs(found[f].importance) < 0.05 * error for f in ranked[3:])
    none = driver_importance(stores.where("store_code % 5 > 0")).collect()
    assert {(r.importance, r.error, r.held_out) for r in none} == {(None, None, 0)}
    assert driver_importance(stores.limit(0)).count() == 10
