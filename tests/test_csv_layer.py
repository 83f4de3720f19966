"""The cleaning job reads CSV extracts (all text) to the same tables as typed parquet."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from mallscope.operators.cleaning import clean
from mallscope.operators.tables import column_kinds, infer_types
from mallscope.plans.jobs import csv_to_intermediate
from mallscope.schemas import TABLE_NAMES, column_names
from mallscope.sources.csv import csv_scan, lines_are_rows
from mallscope.sources.layers import read_intermediate
from mallscope.sources.raw import read_raw
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def csv_root(data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("csv_raw")
    for table in TABLE_NAMES:
        # pandas prints nullable integers as 12.0 and NaN as an empty field,
        # as the original extracts were produced.
        pd.read_parquet(f"{data_dir}/odd/{table}.parquet").to_csv(root / f"{table}_v1.csv", index=False)
    return str(root)


@pytest.mark.parametrize("table", TABLE_NAMES)
def test_csv_and_parquet_clean_to_the_same_rows(spark, data_dir, csv_root, table):
    from_csv = clean(csv_scan(spark, f"{csv_root}/{table}_v1.csv", encoding="UTF-8"), table)
    from_parquet = clean(read_raw(spark, f"{data_dir}/odd", table), table)
    assert from_csv.schema == from_parquet.schema
    assert_same_rows([tuple(r) for r in from_csv.collect()], [tuple(r) for r in from_parquet.collect()])


def test_long_row_fails_the_read(spark, scratch):
    path = os.path.join(scratch, "cross_visits_v1.csv")
    # Made-up extract with one row wider than its header.
    with open(path, "w") as fh:
        fh.write("a,b,c\n1,2,3\n4,5,6,7\n")
    with pytest.raises(Exception):
        csv_scan(spark, path).collect()


def test_csv_job_reads_short_rows_line_breaks_and_long_numbers(spark, scratch):
    """Made-up extracts: one row each but for two tables, which hold the odd cases."""
    for table in TABLE_NAMES:
        names = column_names(table)
        with open(os.path.join(scratch, f"{table}_v1.csv"), "w", encoding="latin-1", newline="") as fh:
            fh.write(",".join(names) + "\n" + ",".join("1" for _ in names) + "\n")
            if table == "dim_malls":
                fh.write('2,Espa\xf1a,"Plaza ""Mayor"",\r\nnorte",NA\n')  # a quoted line break; no closing hour
                fh.write('2,Espa\xf1a,"Plaza ""Mayor"",\r\nnorte",NA\n')
            if table == "cross_visits":
                fh.write("99999999999999999999,-5,1e3\n,,\n")
            if table == "fact_sri_scores":
                fh.write(",\n")
    report = {(r.table_name, r.column_name): r for r in csv_to_intermediate(spark, scratch, f"{scratch}/out").collect()}
    malls = {r.id: r for r in read_intermediate(spark, f"{scratch}/out", "dim_malls").collect()}
    assert (malls[2].mall_name, malls[2].opening_hour, malls[2].closing_hour) == ('Plaza "Mayor",\r\nnorte', None, None)
    visits = read_intermediate(spark, f"{scratch}/out", "cross_visits")
    assert visits.schema["store_code_1"].dataType.simpleString() == "decimal(38,0)"
    assert {int(r.store_code_1 or 0) for r in visits.collect()} == {0, 1, 99999999999999999999}
    assert tuple(report["cross_visits", "store_code_1"])[1:] == (1, "store_code_1", "integer", 3, 2)
    assert report["cross_visits", "total_cross_visits"].inferred_type == "float"
    assert report["dim_malls", "mall_name"].inferred_type == "text"
    assert tuple(report["dim_malls", "closing_hour"])[3:] == ("integer", 2, 1)
    with open(os.path.join(scratch, "cross_visits_v1.csv"), "a") as fh:
        fh.write("1,2,3,4\n")
    with pytest.raises(Exception):
        csv_to_intermediate(spark, scratch, f"{scratch}/out")


def test_large_files_without_line_breaks_are_split(spark, scratch):
    """Made-up extracts of 4,000 visits in one file, of which each task may read 10 kB."""
    for table in TABLE_NAMES:
        names = column_names(table)
        rows = [",".join(names), ",".join("1" for _ in names)]
        if table == "cross_visits":
            rows += [f'{i},"{i + 1}",5' for i in range(2, 4001)]
        with open(os.path.join(scratch, f"{table}_v1.csv"), "w") as fh:
            fh.write("\n".join(rows) + "\n")
    settings = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    path = os.path.join(scratch, "cross_visits_v1.csv")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert lines_are_rows(spark, path)
        report = {(r.table_name, r.column_position): r for r in csv_to_intermediate(spark, scratch, f"{scratch}/out").collect()}
        scan = csv_scan(spark, path, multiline=not lines_are_rows(spark, path))
        assert scan.rdd.getNumPartitions() > 3
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert tuple(report["cross_visits", 2])[3:] == ("integer", 4000, 4000)
    with open(path, "a") as fh:
        fh.write('7,"8\n",9\n')
    assert not lines_are_rows(spark, path)


def test_kinds_of_columns(spark):
    rows = [("7", "1.", None, "x", "9" * 40, "-1"), (None, "2e5", None, "1", "2", "+3")]  # made up
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    assert list(column_kinds(df).values()) == [
        ("integer", "bigint"), ("float", "double"), ("float", "double"), ("text", "string"), ("integer", "string"), ("integer", "bigint")
    ]
    assert infer_types(df).dtypes[4] == ("e", "string")
