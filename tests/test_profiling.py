"""Profiles and schema checks against pandas; ordered reports keep their order."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from mallscope.plans import footfall, jobs, malls
from mallscope.schemas import MISSING_TOKENS, TABLES


def _normalised(path: str, table: str) -> pd.DataFrame:
    pdf = pd.read_parquet(path)
    pdf.columns = [name for name, _ in TABLES[table]]
    for name, dtype in TABLES[table]:
        if dtype == "string":
            pdf[name] = pdf[name].where(~pdf[name].isin(MISSING_TOKENS), None)
    return pdf


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_profile_all_tables_matches_pandas(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r.table_name, r.column_name): r for r in jobs.profile_all_tables(spark, root).collect()}
    for table, spec in TABLES.items():
        pdf = _normalised(f"{root}/{table}.parquet", table)
        dup = int(pdf.duplicated().sum())
        for pos, (name, dtype) in enumerate(spec, start=1):
            r = got[(table, name)]
            assert r.column_position == pos and r.data_type == dtype
            assert r.non_null == int(pdf[name].notna().sum())
            assert r.row_count == len(pdf) and r.column_count == len(spec)
            assert r.duplicate_rows == dup


def test_schema_report_matches_pandas(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.table_name, r.declared_name): r for r in jobs.schema_report(spark, root).collect()}
    pdf = pd.read_parquet(f"{root}/fact_malls.parquet")
    r = got[("fact_malls", "people_in")]
    assert r.name_matches and r.type_matches
    assert r.missing == int(pdf["people_in"].isna().sum())
    assert r.out_of_range == int((pdf["people_in"] < 0).sum())
    d = got[("fact_malls", "date")]
    text = pdf["date"]
    present = text.notna() & ~text.isin(MISSING_TOKENS)
    ok = text.fillna("").str.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}") & pd.to_datetime(
        text, format="%d/%m/%Y", errors="coerce"
    ).notna()
    assert d.invalid_dates == int((present & ~ok).sum())
    s = got[("fact_sri_scores", "sri_score")]
    scores = pd.read_parquet(f"{root}/fact_sri_scores.parquet")["sri_score"]
    assert s.out_of_range == int(((scores < 0) | (scores > 100)).sum())


def test_profile_columns_matches_numpy(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {(r.table_name, r.column_name): r for r in jobs.profile_columns(spark, root).collect()}
    pdf = pd.read_parquet(f"{root}/fact_malls.parquet").drop_duplicates()
    values = pdf["average_dwell_time"].dropna().to_numpy()
    r = got[("fact_malls", "average_dwell_time")]
    q1, med, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    assert r.rows == len(pdf)
    assert r.missing_share == pytest.approx(1 - len(values) / len(pdf))
    assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
    assert r.stddev == pytest.approx(values.std(ddof=1))
    iqr = q3 - q1
    assert r.outliers == int(((values < q1 - 1.5 * iqr) | (values > q3 + 1.5 * iqr)).sum())


def test_ordered_reports(spark, data_dir):
    root = f"{data_dir}/odd"
    bps = [(r.store_code, r.nb_blocks) for r in malls.blocks_per_store(spark, root).collect()]
    assert bps == sorted(bps, key=lambda t: (-t[1], t[0]))
    ids = [(r.mall_id, r.is_default) for r in malls.mall_ids(spark, root).collect()]
    assert [i for i, _ in ids] == sorted(i for i, _ in ids) and [d for _, d in ids].count(True) == 1 and ids[0][1]
    series = [r.date for r in malls.mall_footfall_series(spark, root).collect()]
    assert series == sorted(series)
    parsed = [(r.date, r.mall_id) for r in footfall.parse_fact_dates(spark, root).collect()]
    key = [(d is None, d, m) for d, m in parsed]
    assert key == sorted(key, key=lambda t: (t[0], t[1] or 0, t[2] if t[2] is not None else 1 << 62))
    head = [r.position for r in jobs.table_head(spark, root).collect()]
    assert head == list(range(1, len(head) + 1)) and len(head) <= 5


def test_label_adds_no_rows_for_repeated_ids(spark, data_dir):
    root = f"{data_dir}/odd"
    labels = malls.label_malls(spark, root).collect()
    assert len(labels) == len({r.mall_id for r in labels})
    assert all(r.mall_label == (r.mall_name or f"Mall {r.mall_id}") for r in labels)
