"""Physical plans: no row-at-a-time Python, pushdown into the scan, no whole-table funnels."""

from __future__ import annotations

import pytest

from mallscope.plans import footfall, malls, network, stores


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        malls.mall_comparison_report,
        malls.total_gla_per_mall,
        stores.build_store_master,
        stores.approx_footfall_quantiles,
        footfall.footfall_temporal_analysis,
        network.top_synergy_pairs,
    ],
)
def test_no_python_evaluation(spark, data_dir, query):
    text = plan_text(query(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_column_pruning_reaches_the_scan(spark, data_dir):
    df = malls.blocks_per_store(spark, f"{data_dir}/sf0.01")
    text = plan_text(df)
    assert "ReadSchema: struct<block_id:bigint,store_code:bigint>" in text


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    df = network.top_synergy_pairs(spark, f"{data_dir}/sf0.01")
    assert "WindowGroupLimit" in plan_text(df)
