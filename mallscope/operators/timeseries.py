"""Autocorrelation and partial autocorrelation of many series at once.

Input rows are ``(keys..., time, value)`` with one row per series point.
Lags count positions in time order, not calendar distance.  For a series of
n points with deviations ``d_t = x_t - mean(x)``:

* ``acf_k = sum_t d_t * d_(t+k) / sum_t d_t^2`` for ``k = 0..L`` with
  ``L = min(ceil(10 * log10(n)), floor(n / 2))``;
* ``pacf_k`` is the Durbin-Levinson recursion on those acf values
  (Yule-Walker without bias correction);
* ``acf_band = z * sqrt((1 + 2 * sum_(j<k) acf_j^2) / n)`` (Bartlett) and
  ``pacf_band = z / sqrt(n)``; both are 0 at lag 0.

The lag products come from an equi-join of each point with the point k
positions later (n * (L + 1) rows per series, never all pairs), summed per
series and lag.  The recursion then runs as a SQL higher-order ``aggregate``
over each series' L + 1 acf values, so no Python runs per row.  A constant
series has no variance: acf and pacf are NULL beyond lag 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Two-sided 95 % normal quantile used for the confidence bands.
Z_95 = 1.959964

_DURBIN_LEVINSON = """
aggregate(
  filter(sequence(1, greatest(__L, 1)), k -> k <= __L),
  named_struct('phi', cast(array() as array<double>), 'v', 1D, 'out', array(1D)),
  (acc, k) -> aggregate(
    array(try_divide(
      element_at(__r, k + 1)
        - aggregate(transform(acc.phi, (q, m) -> q * element_at(__r, k - m)), 0D, (s, x) -> s + x),
      acc.v)),
    acc,
    (a, f) -> named_struct(
      'phi', concat(transform(a.phi, (p, i) -> p - f * element_at(a.phi, k - 1 - i)), array(f)),
      'v', a.v * (1D - f * f),
      'out', concat(a.out, array(f)))),
  acc -> acc.out)
"""


def acf_pacf(
    df: DataFrame,
    time: str,
    value: str,
    keys: Sequence[str] = (),
    alpha_z: float = Z_95,
) -> DataFrame:
    """``(keys..., lag, acf, pacf, acf_band, pacf_band)`` for each series in ``df``.

    NULL values are dropped before positions are numbered.  With no ``keys``
    the whole input is one series; it should already be reduced to one row per
    time point (its size is then bounded by the calendar, not by raw rows).
    """
    keys = list(keys)
    series_keys = keys or ["__series"]
    pts = df.where(F.col(value).isNotNull())
    if not keys:
        pts = pts.withColumn("__series", F.lit(0))
    pts = pts.select(*series_keys, time, F.col(value).cast("double").alias("__x"))

    stats = pts.groupBy(*series_keys).agg(
        F.count(F.lit(1)).alias("__n"), F.avg("__x").alias("__mean"), (F.min("__x") < F.max("__x")).alias("__varies")
    )
    # All joins are sort-merge joins by series: nothing that grows with the
    # number of series is collected by Spark's driver for a broadcast.
    stats = stats.withColumn(
        "__L",
        F.least(F.ceil(F.lit(10.0) * F.log10(F.col("__n").cast("double"))), F.floor(F.col("__n") / 2)).cast("int"),
    )
    w = Window.partitionBy(*series_keys).orderBy(time)
    dev = (
        pts.join(stats.hint("merge"), series_keys)
        .select(
            *series_keys,
            (F.row_number().over(w) - 1).alias("__pos"),
            (F.col("__x") - F.col("__mean")).alias("__d"),
            "__n",
            "__L",
        )
    )
    shifted = dev.select(
        *series_keys,
        F.explode(F.sequence(F.lit(0), F.col("__L"))).alias("lag"),
        "__pos",
        "__d",
    ).withColumn("__pos2", F.col("__pos") + F.col("lag"))
    later = dev.select(*series_keys, F.col("__pos").alias("__pos2"), F.col("__d").alias("__d2"))
    sums = (
        shifted.join(later.hint("merge"), [*series_keys, "__pos2"])
        .groupBy(*series_keys, "lag")
        .agg(F.sum(F.col("__d") * F.col("__d2")).alias("__s"))
    )
    zero = sums.where(F.col("lag") == 0).select(*series_keys, F.col("__s").alias("__s0"))
    acf = (
        sums.join(zero.hint("merge"), series_keys)
        .join(stats.hint("merge"), series_keys)
        .select(
            *series_keys,
            F.col("lag").cast("int").alias("lag"),
            F.when(F.col("lag") == 0, F.lit(1.0))
            .otherwise(F.when(F.col("__varies"), F.col("__s") / F.col("__s0")))
            .alias("acf"),
            "__n",
            "__L",
        )
    )
    lag_order = Window.partitionBy(*series_keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    acf = acf.withColumn(
        "acf_band",
        F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
            F.lit(alpha_z)
            * F.sqrt(
                (F.lit(1.0) + F.lit(2.0) * F.coalesce(F.sum(F.when(F.col("lag") >= 1, F.col("acf") * F.col("acf")).otherwise(F.lit(0.0))).over(lag_order), F.lit(0.0)))
                / F.col("__n")
            )
        ),
    ).withColumn(
        "pacf_band", F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(F.lit(alpha_z) / F.sqrt(F.col("__n")))
    )
    # One row per series with its acf values in lag order; the recursion
    # sees at most L + 1 values.
    per_series = acf.groupBy(*series_keys, "__L").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("lag", "acf"))), lambda s: s["acf"]
        ).alias("__r")
    )
    pacf = per_series.select(
        *series_keys, F.posexplode(F.expr(_DURBIN_LEVINSON)).alias("lag", "pacf")
    )
    # A series without variance has no acf beyond lag 0, and so no pacf.
    return acf.join(pacf.hint("merge"), [*series_keys, "lag"]).select(
        *keys, "lag", "acf", F.when(F.col("acf").isNotNull(), F.col("pacf")).alias("pacf"), "acf_band", "pacf_band"
    )


def acf(df: DataFrame, time: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., lag, acf, band)``: autocorrelation with Bartlett bands."""
    out = acf_pacf(df, time, value, keys)
    return out.select(*keys, "lag", "acf", F.col("acf_band").alias("band"))


def pacf(df: DataFrame, time: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., lag, pacf, band)``: partial autocorrelation with its band."""
    out = acf_pacf(df, time, value, keys)
    return out.select(*keys, "lag", "pacf", F.col("pacf_band").alias("band"))
