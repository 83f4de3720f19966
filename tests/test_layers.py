"""The cleaning job publishes whole tables and survives reruns."""

from __future__ import annotations

import pytest

from mallscope.plans.jobs import clean_dim_malls, intermediate_report, raw_to_intermediate
from mallscope.sources.csv import csv_scan, csv_sink
from mallscope.sources.layers import latest_version, publish_table, read_intermediate, write_version


def test_readers_see_one_complete_version_wherever_a_run_stops(spark, scratch, monkeypatch):
    assert latest_version(spark, scratch, "t") is None
    publish_table(spark.range(5), scratch, "t")
    earlier = read_intermediate(spark, scratch, "t")

    class Stopped(Exception):
        """The run ends here."""

    class Torn:
        columns = ["id"]
        sparkSession = spark

        @property
        def write(self):
            spark.range(3).write.parquet(f"{scratch}/t/_versions/9-torn")  # a part of the rows
            raise Stopped

    with pytest.raises(Stopped):  # while files are written
        publish_table(Torn(), scratch, "t")
    assert read_intermediate(spark, scratch, "t").count() == 5
    write_version(spark.range(100), scratch, "t")  # before the version is made public
    assert read_intermediate(spark, scratch, "t").count() == 5
    publish_table(spark.range(7).withColumnRenamed("id", "other"), scratch, "t")
    plain = spark.read.parquet(latest_version(spark, scratch, "t"))
    assert (plain.columns, plain.count()) == (["other"], 7)
    assert earlier.count() == 5  # an earlier result stays readable


def test_results_of_a_job_outlive_its_next_run(spark, data_dir, scratch):
    first = clean_dim_malls(spark, f"{data_dir}/odd", scratch)
    rows = first.count()
    clean_dim_malls(spark, f"{data_dir}/odd", scratch)
    assert first.count() == rows > 0


def test_job_counts_and_rerun(spark, data_dir, scratch):
    counts = {r.table_name: r for r in raw_to_intermediate(spark, f"{data_dir}/odd", scratch).collect()}
    assert set(counts) == {
        "dim_blocks", "dim_malls", "fact_stores", "fact_malls", "fact_sri_scores", "store_financials", "cross_visits"
    }
    for r in counts.values():
        assert r.duplicates_removed == r.rows_in - r.rows_out >= 0
    raw_to_intermediate(spark, f"{data_dir}/odd", scratch)
    for r in intermediate_report(spark, scratch).collect():
        assert r.rows_out == r.distinct_rows == counts[r.table_name].rows_out


def test_wrong_width_fails_before_writing(spark, scratch):
    bad_root = f"{scratch}/raw"
    spark.range(3).selectExpr("id", "id AS other").write.parquet(f"{bad_root}/dim_blocks.parquet")
    with pytest.raises(Exception):
        raw_to_intermediate(spark, bad_root, f"{scratch}/out")
    assert latest_version(spark, f"{scratch}/out", "dim_blocks") is None


def test_csv_dialect_round_trip(spark, scratch):
    path = f"{scratch}/dim_malls_v1.csv"
    # Made-up Latin-1 extract: an accented name, doubled quotes and padding.
    with open(path, "wb") as fh:
        fh.write(b'id,country,mall_name,opening_hour,closing_hour\n')
        fh.write(b'1,France,"\xc9toile ""Nord"", centre",10:00, 21:00 \n')
        fh.write(b'2,NA,,10:00,20:00\n')
    df = csv_scan(spark, path)
    rows = df.collect()
    assert rows[0]["mall_name"] == 'Étoile "Nord", centre'
    assert rows[0]["closing_hour"] == " 21:00 "
    out = f"{scratch}/out_csv"
    csv_sink(df, out)
    again = csv_scan(spark, out, encoding="UTF-8").collect()
    assert again[0]["mall_name"] == 'Étoile "Nord", centre'
    assert again[0]["closing_hour"] == " 21:00 "
