"""The command line lists the reports and writes one as parquet."""

from __future__ import annotations

from mallscope.__main__ import main, reports


def test_every_report_is_listed():
    names = set(reports())
    assert {"clean_dim_blocks", "mall_comparison_report", "store_score", "betweenness_centrality"} <= names
    assert "raw_to_intermediate" not in names


def test_report_writes_parquet(spark, data_dir, scratch):
    out = f"{scratch}/ids"
    assert main(["report", "mall_ids", "--raw", f"{data_dir}/sf0.001", "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("mall_id").collect()
    assert rows and rows[0].is_default
