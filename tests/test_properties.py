"""Property tests: cleaning laws, partition independence, pacf(1) = acf(1)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mallscope.operators.cleaning import clean, conform, duplicate_rows
from mallscope.operators.malls import occupancy_rate, retailers
from mallscope.operators.timeseries import acf_pacf

# Made-up block rows drawn by Hypothesis: small domains force repeats and NULLs.
block_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 3)),
        st.integers(10, 14),
        st.sampled_from(["Kiosk", "NA", "", "Retail unit"]),
        st.one_of(st.none(), st.integers(100, 103)),
        st.none(),
        st.one_of(st.none(), st.integers(7, 9)),
        st.sampled_from(["Food", "Fashion", "Fashion ", "null"]),
        st.just("x"),
        st.just("y"),
        st.one_of(st.none(), st.sampled_from([10.0, 20.5, float("nan")])),
        st.just("S"),
    ),
    min_size=1,
    max_size=25,
)
BLOCK_DDL = (
    "mall_id bigint, block_id bigint, block_type string, store_code bigint, store_name string, "
    "retailer_code bigint, bl1_label string, bl2_label string, bl3_label string, gla double, gla_category string"
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=block_rows)
def test_cleaning_laws(spark, rows):
    raw = spark.createDataFrame(rows, BLOCK_DDL)
    once = clean(raw, "dim_blocks")
    assert once.count() == clean(once, "dim_blocks").count() == once.distinct().count()
    assert once.count() + duplicate_rows(conform(raw, "dim_blocks")).count() == len(rows)


@SETTINGS
@given(rows=block_rows, parts=st.integers(1, 5))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    raw = clean(spark.createDataFrame(rows, BLOCK_DDL), "dim_blocks")
    spread = raw.repartition(parts)
    assert sorted(map(tuple, retailers(raw).collect())) == sorted(map(tuple, retailers(spread).collect()))
    a = sorted(map(tuple, occupancy_rate(raw).collect()), key=str)
    b = sorted(map(tuple, occupancy_rate(spread).collect()), key=str)
    assert [x[0] for x in a] == [x[0] for x in b]
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            assert (p is None and q is None) or abs(p - q) <= 1e-9 * max(1.0, abs(p))


@SETTINGS
@given(values=st.lists(st.integers(-50, 50), min_size=4, max_size=40))
def test_first_partial_autocorrelation_equals_first_autocorrelation(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "t int, x double")
    rows = {r.lag: r for r in acf_pacf(df, "t", "x").collect()}
    if 1 in rows and rows[1].acf is not None:
        assert abs(rows[1].acf - rows[1].pacf) < 1e-12
