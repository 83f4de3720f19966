"""Autocorrelation and partial autocorrelation against independent NumPy code."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from mallscope.operators.timeseries import acf_pacf
from mallscope.plans import footfall
from mallscope.schemas import MISSING_TOKENS
from tests.compare import broadcast_joins


def numpy_acf_pacf(x: np.ndarray):
    n = len(x)
    lags = min(math.ceil(10 * math.log10(n)), n // 2)
    d = x - x.mean()
    denom = (d * d).sum()
    acf = np.array([(d[: n - k] * d[k:]).sum() / denom for k in range(lags + 1)])
    pacf = [1.0]
    for k in range(1, lags + 1):
        toeplitz = np.array([[acf[abs(i - j)] for j in range(k)] for i in range(k)])
        pacf.append(np.linalg.solve(toeplitz, acf[1 : k + 1])[-1])
    acf_band = [0.0] + [1.959964 * math.sqrt((1 + 2 * (acf[1:k] ** 2).sum()) / n) for k in range(1, lags + 1)]
    return acf, np.array(pacf), np.array(acf_band), 1.959964 / math.sqrt(n)


def test_small_series_hand_values(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5])], "t int, x double")
    rows = acf_pacf(df, "t", "x").orderBy("lag").collect()
    assert [r.lag for r in rows] == [0, 1, 2]
    assert [round(r.acf, 6) for r in rows] == [1.0, 0.4, -0.1]
    assert [round(r.pacf, 6) for r in rows] == [1.0, 0.4, -0.309524]
    assert rows[0].acf_band == 0.0 and rows[0].pacf_band == 0.0


def test_constant_series_gives_null_beyond_lag_zero(spark):
    df = spark.createDataFrame([(i, 3.0) for i in range(10)], "t int, x double")
    rows = acf_pacf(df, "t", "x").orderBy("lag").collect()
    assert rows[0].acf == 1.0
    assert all(r.acf is None and r.pacf is None for r in rows[1:])


def _daily_mean(path: str) -> pd.Series:
    pdf = pd.read_parquet(path).drop_duplicates()
    pdf = pdf[~pdf["date"].isin(MISSING_TOKENS) & pdf["date"].notna()]
    ok = pdf["date"].str.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
    pdf = pdf[ok]
    pdf = pdf.assign(d=pd.to_datetime(pdf["date"], format="%d/%m/%Y", errors="coerce")).dropna(subset=["d", "people_in"])
    return pdf.groupby("d")["people_in"].mean().sort_index()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_mall_series_matches_numpy(spark, data_dir, folder):
    series = _daily_mean(f"{data_dir}/{folder}/fact_malls.parquet").to_numpy(dtype=float)
    acf, pacf, acf_band, pacf_band = numpy_acf_pacf(series)
    rows = footfall.footfall_temporal_analysis(spark, f"{data_dir}/{folder}").orderBy("lag").collect()
    assert len(rows) == len(acf)
    for r in rows:
        assert r.acf == pytest.approx(acf[r.lag], abs=1e-9)
        assert r.pacf == pytest.approx(pacf[r.lag], abs=1e-9)
        assert r.acf_band == pytest.approx(acf_band[r.lag], abs=1e-9)
        assert r.pacf_band == pytest.approx(0.0 if r.lag == 0 else pacf_band, abs=1e-9)


def test_per_mall_series_match_numpy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pdf = pd.read_parquet(f"{root}/fact_malls.parquet").drop_duplicates()
    ok = pdf["date"].fillna("").str.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
    pdf = pdf[ok].assign(d=lambda p: pd.to_datetime(p["date"], format="%d/%m/%Y", errors="coerce"))
    pdf = pdf.dropna(subset=["d", "people_in", "mall_id"])
    rows = footfall.mall_footfall_acf_pacf(spark, root).collect()
    for mall, grp in pdf.groupby("mall_id"):
        x = grp.groupby("d")["people_in"].mean().sort_index().to_numpy(dtype=float)
        acf, pacf, _, _ = numpy_acf_pacf(x)
        got = sorted((r.lag, r.acf, r.pacf) for r in rows if r.mall_id == mall)
        assert len(got) == len(acf)
        for lag, a, p in got:
            assert a == pytest.approx(acf[lag], abs=1e-9)
            assert p == pytest.approx(pacf[lag], abs=1e-9)


def test_series_are_joined_without_broadcasts(spark):
    df = spark.range(27).selectExpr("id % 3 AS m", "id AS t", "double(id * id % 7) AS x")  # of known, small size
    assert broadcast_joins(acf_pacf(df, "t", "x", ["m"])) == 0
