"""Sketch-based reports stay within their stated error."""

from __future__ import annotations

import pandas as pd
import pytest

from mallscope.plans import malls, stores


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_retailer_estimate_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exact = {r.mall_id: r.nb_retailers for r in malls.retailers_per_mall(spark, root).collect()}
    approx = {r.mall_id: r.estimated_retailers for r in malls.approx_retailers_per_mall(spark, root).collect()}
    assert set(exact) == set(approx)
    for mall, n in exact.items():
        assert abs(approx[mall] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_footfall_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pdf = pd.read_parquet(f"{root}/fact_stores.parquet").drop_duplicates()
    pdf = pdf.dropna(subset=["mall_id", "people_in"])
    rows = stores.approx_footfall_quantiles(spark, root).collect()
    assert len(rows) == 4 * pdf["mall_id"].nunique()
    for r in rows:
        values = pdf.loc[pdf["mall_id"] == r.mall_id, "people_in"].to_numpy()
        n = len(values)
        assert r.value in set(values.tolist())
        assert (values <= r.value).sum() >= (r.quantile - 0.01) * n
        assert (values < r.value).sum() <= (r.quantile + 0.01) * n
