"""Streaming tables equal their batch results, across restarts and batch boundaries."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from mallscope.plans.oracle import reference_sql
from mallscope.plans.streams import run_to_end
from mallscope.schemas import TABLE_NAMES, TABLES
from mallscope.streaming.footfall import (
    mall_weekly_footfall_stream,
    mall_weekly_table,
    store_daily_footfall_stream,
    store_daily_table,
)
from mallscope.streaming.upsert import newest_complete, read_latest, write_batch
from tests.compare import assert_same_rows


def _expected(root: str, name: str):
    con = duckdb.connect()
    for table in TABLE_NAMES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return [tuple(r) for r in con.execute(reference_sql(name)).fetchall()]


def _land(table: pa.Table, folder: str, parts: int, start: int = 0) -> None:
    """Write ``table`` in delivery order as ``parts`` files into a landing folder."""
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{start + i:04d}.parquet")


def test_weekly_mall_stream_survives_restart(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    pdf = pq.read_table(f"{root}/fact_malls.parquet")
    landing, table, ckpt = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ckpt"
    import os

    os.makedirs(landing)
    half = pdf.num_rows // 2
    _land(pdf.slice(0, half), landing, 3)
    run_to_end(mall_weekly_footfall_stream(spark, f"{landing}/*.parquet", table, ckpt, files_per_batch=1))
    # Restart with the same checkpoint after more files (late and re-sent rows included) land.
    _land(pdf.slice(half), landing, 3, start=3)
    run_to_end(mall_weekly_footfall_stream(spark, f"{landing}/*.parquet", table, ckpt, files_per_batch=2))
    got = [tuple(r) for r in mall_weekly_table(spark, table).collect()]
    assert_same_rows(got, _expected(root, "stream_weekly_mall_footfall"))


def test_complete_tables_replace_the_change_history(spark, scratch):
    schema = "k bigint, v bigint"
    for batch in range(5):
        rows = spark.createDataFrame([(batch, batch), (99, batch)], schema)
        write_batch(rows, batch, f"{scratch}/upserts", ["k"], schema, compact_every=2)
    assert newest_complete(spark, f"{scratch}/upserts")[0] == 3
    latest = read_latest(spark, f"{scratch}/upserts", ["k"], schema)
    assert sorted(map(tuple, latest.collect())) == [*((k, k) for k in range(5)), (99, 4)]
    files = " ".join(latest.inputFiles())
    assert "complete/3-" in files
    # A batch that is replayed changes nothing.
    write_batch(spark.createDataFrame([(3, 3), (99, 3)], schema), 3, f"{scratch}/upserts", ["k"], schema, compact_every=2)
    assert sorted(map(tuple, read_latest(spark, f"{scratch}/upserts", ["k"], schema).collect()))[-1] == (99, 4)


def test_daily_store_stream_survives_restart_and_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    pdf = pq.read_table(f"{root}/fact_stores.parquet")
    landing = f"{scratch}/landing"
    import os

    os.makedirs(landing)
    half = pdf.num_rows // 2
    _land(pdf.slice(0, half), landing, 2)
    stream = store_daily_footfall_stream
    run_to_end(stream(spark, f"{landing}/*.parquet", f"{scratch}/table", f"{scratch}/ckpt", files_per_batch=1))
    # Restart after more files land.
    _land(pdf.slice(half), landing, 3, start=2)
    run_to_end(stream(spark, f"{landing}/*.parquet", f"{scratch}/table", f"{scratch}/ckpt", files_per_batch=1))
    got = [tuple(r) for r in store_daily_table(spark, f"{scratch}/table").collect()]
    assert_same_rows(got, _expected(root, "stream_store_daily_footfall"))


def test_streams_keep_no_rows_in_memory_between_batches(spark, scratch):
    """Made-up deliveries: a re-sent row, a late row and a new unit of the same day come in later batches."""
    import os

    os.makedirs(f"{scratch}/landing")
    names = [name for name, _ in TABLES["fact_stores"]]
    first = {"date": "1/2/2023", "mall_id": 1, "store_code": 7, "block_id": 5, "people_in": 10}
    batches = [[first, first], [first, first | {"date": "3/1/2023"}], [first | {"block_id": 6, "people_in": 4}]]
    for i, rows in enumerate(batches):
        table = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(f"{n} {t}" for n, t in TABLES["fact_stores"]))
        pq.write_table(table.toArrow(), f"{scratch}/landing/part-{i}.parquet")
    queries = store_daily_footfall_stream(spark, f"{scratch}/landing/*.parquet", f"{scratch}/table", f"{scratch}/ckpt", files_per_batch=1)
    run_to_end(queries)
    assert not any(progress.stateOperators for progress in queries[0].recentProgress)
    got = sorted((str(r.date), r.people_in, r.window_flow, r.blocks, r.rows) for r in store_daily_table(spark, f"{scratch}/table").collect())
    assert got == [("2023-01-03", 10, None, 1, 1), ("2023-02-01", 14, None, 2, 2)]
