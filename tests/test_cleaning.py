"""Conforming and deduplicating raw extracts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from mallscope.functions.dates import parse_day_first
from mallscope.operators.cleaning import clean, conform, duplicate_rows
from mallscope.schemas import MISSING_TOKENS

# Made-up raw mall rows for the tests: odd header names, tokens, padding,
# a repeated row and an id delivered twice with two spellings.
MALL_ROWS = [
    (1, "France", "Étoile", "10:00", "21:00"),
    (1, "France", "Étoile", "10:00", "21:00"),
    (1, " France", "ETOILE", "10h00", "21:00:00"),
    (2, "NA", None, "", "20:00"),
    (2, None, "NaN", "n/a", "20:00"),
    (None, "Spain", "null", "9:00", "21:00"),
]
MALL_DDL = "ID bigint, Pays string, Nom string, Ouvre string, Ferme string"


def test_conform_renames_by_position_and_nulls_tokens(spark):
    raw = spark.createDataFrame(MALL_ROWS, MALL_DDL)
    out = conform(raw, "dim_malls")
    assert out.columns == ["id", "country", "mall_name", "opening_hour", "closing_hour"]
    rows = out.collect()
    assert rows[2].country == " France"  # padding kept
    assert rows[3].country is None and rows[3].opening_hour is None
    assert rows[4].mall_name is None and rows[4].opening_hour is None
    assert rows[5].mall_name is None


def test_every_token_is_missing_and_case_matters(spark):
    raw = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [("na",), ("Null ",)], "x string")
    values = [r[0] for r in raw.select(F.when(~F.col("x").isin(*MISSING_TOKENS), F.col("x"))).collect()]
    assert values[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert values[-2:] == ["na", "Null "]


def test_wrong_width_is_an_error(spark):
    raw = spark.createDataFrame([(1, "x")], "a bigint, b string")
    with pytest.raises(ValueError):
        conform(raw, "dim_malls")


def test_nan_becomes_null_and_rows_collapse(spark):
    raw = spark.createDataFrame(
        [(1, float("nan")), (1, None), (2, 12.0), (2, 12.0), (3, 1.5)], "code bigint, score double"
    )
    out = clean(raw, "fact_sri_scores").orderBy("store_code").collect()
    assert [(r.store_code, r.sri_score) for r in out] == [(1, None), (2, 12.0), (3, 1.5)]


def test_integer_text_is_cast_strictly(spark):
    ok = spark.createDataFrame([("12",), ("12.0",), ("NA",)], "c string")
    ok = ok.select(F.col("c").alias("a"), F.lit("x").alias("b"), F.lit(1.0).alias("c2"), F.lit(2.0).alias("d"))
    assert [r.codstr for r in conform(ok, "store_financials").collect()] == [12, 12, None]
    bad = spark.createDataFrame([("12.5",)], "c string").select(
        F.col("c").alias("a"), F.lit("x").alias("b"), F.lit(1.0).alias("c2"), F.lit(2.0).alias("d")
    )
    with pytest.raises(Exception):
        conform(bad, "store_financials").collect()


def test_cleaning_is_idempotent_and_duplicates_add_up(spark, data_dir):
    raw = conform(spark.read.parquet(f"{data_dir}/odd/dim_blocks.parquet"), "dim_blocks")
    once = clean(raw, "dim_blocks")
    twice = clean(once, "dim_blocks")
    assert once.count() == twice.count() == once.distinct().count()
    dups = duplicate_rows(raw)
    assert raw.count() - once.count() == dups.count()
    # Input minus the repeated rows, as multisets, has no repeated row.
    rest = raw.exceptAll(dups)
    assert rest.count() == rest.distinct().count() == once.count()


def test_duplicate_rows_lists_n_minus_one_copies(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a"), (3, "b"), (3, "b")], "k bigint, v string")
    rows = sorted(tuple(r) for r in duplicate_rows(df).collect())
    assert rows == [(1, None), (1, None), (3, "b")]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1/2/2024", "2024-02-01"),
        ("01/02/2024", "2024-02-01"),
        ("29/02/2024", "2024-02-29"),
        ("30/02/2024", None),
        ("29/02/2023", None),
        ("2024-03-05", None),
        ("15/13/2023", None),
        (" 1/2/2024", None),
        ("1/2/24", None),
        (None, None),
    ],
)
def test_day_first_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    got = df.select(parse_day_first(F.col("d")).cast("string")).first()[0]
    assert got == expected


def test_multi_block_store_keeps_all_blocks(spark, data_dir):
    blocks = clean(spark.read.parquet(f"{data_dir}/sf0.01/dim_blocks.parquet"), "dim_blocks")
    per_store = blocks.where(F.col("store_code").isNotNull()).groupBy("store_code").count()
    assert per_store.where(F.col("count") > 1).count() > 0
    assert not math.isnan(blocks.agg(F.sum("gla")).first()[0] or 0.0)
