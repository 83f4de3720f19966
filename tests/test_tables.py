"""General table operations."""

from __future__ import annotations

import pytest

from mallscope.operators.tables import (
    drop_missing,
    infer_types,
    load_tables,
    lookup_join,
    parse_dates,
    rename_columns,
    rename_positional,
    table_shape,
    time_index,
    with_benchmark,
)


def test_rename_and_shape(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "x bigint, y string")
    assert rename_positional(df, ["p", "q"]).columns == ["p", "q"]
    with pytest.raises(ValueError):
        rename_positional(df, ["p"])
    assert rename_columns(df, {"y": "z"}).columns == ["x", "z"]
    assert tuple(table_shape(df).first()) == (2, 2)
    assert drop_missing(df, ["y"]).count() == 1


def test_infer_types(spark):
    # Made-up text extract: integer, decimal, code-like and mixed columns.
    df = spark.createDataFrame(
        [("1", "1.5", "5F", "7"), ("22", "2", "12d", None), (None, "-3e2", "9", "x")],
        "a string, b string, c string, d string",
    )
    out = infer_types(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "string", "string"]
    assert out.collect()[2]["b"] == -300.0


def test_lookup_join_keeps_left_rows(spark):
    left = spark.createDataFrame([(1,), (2,), (3,)], "mall_id bigint")
    # Made-up lookup with an id delivered twice under two spellings.
    lookup = spark.createDataFrame([(1, "B"), (1, "A"), (2, None)], "id bigint, mall_name string")
    rows = sorted(tuple(r) for r in lookup_join(left, lookup, "mall_id", "id", "mall_name").collect())
    assert rows == [(1, "B"), (2, None), (3, None)]


def test_benchmark_is_mean_of_values(spark):
    df = spark.createDataFrame([(1, 150.0), (2, 600.0)], "mall_id bigint, v double")
    assert {r.benchmark for r in with_benchmark(df, "v").collect()} == {375.0}


def test_strict_and_lenient_dates(spark):
    df = spark.createDataFrame([("1/2/2024", 1), (None, 2), ("30/02/2024", 3)], "date string, mall_id bigint")
    lenient = [r.date for r in parse_dates(df, strict=False).orderBy("mall_id").collect()]
    assert str(lenient[0]) == "2024-02-01" and lenient[1] is None and lenient[2] is None
    with pytest.raises(Exception):
        parse_dates(df, strict=True).collect()
    ordered = [r.mall_id for r in time_index(df).collect()]
    assert ordered == [1, 2, 3]


def test_load_tables_registers_views(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.001", layer="clean")
    assert set(tables) >= {"dim_malls", "fact_stores"}
    assert spark.sql("SELECT count(*) FROM dim_malls").first()[0] == tables["dim_malls"].count()
