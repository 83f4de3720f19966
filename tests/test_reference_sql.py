"""Each report with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from mallscope.plans import footfall, jobs, malls, network, sales, scoring, stores, streams
from mallscope.plans.oracle import available, reference_sql
from mallscope.schemas import FEEDS, TABLE_NAMES
from tests.compare import assert_same_rows

REPORTS = {}
for module in (footfall, jobs, malls, network, sales, scoring, stores, streams):
    for name in dir(module):
        REPORTS.setdefault(name, getattr(module, name))


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for table in (*TABLE_NAMES, *FEEDS):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    return [tuple(r) for r in cur.fetchall()], [d[0] for d in cur.description]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = REPORTS[name](spark, root)
    expected, columns = duckdb_rows(root, reference_sql(name))
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, columns)
