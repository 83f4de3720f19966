"""Lasting changes in footfall: each mall's series is cut where its level moves for good."""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs that differ by less than this share of the whole series' squares count as equal.
TIE = 1e-12


def deseasonalised(series: DataFrame, seasonality: DataFrame) -> DataFrame:
    """``(mall_id, date, x)`` divided by the usual effect of weekday and month.

    The weekday's index is the mall's own; the month's is the mean over all
    malls, since one mall's months are too few to tell season from change.
    Dates where either is missing or not above 0 are left out.
    """
    own = seasonality.where("period = 'weekday'").select("mall_id", F.col("period_value").alias("weekday"), F.col("seasonal_index").alias("w"))
    months = seasonality.where("period = 'month'").groupBy(F.col("period_value").alias("month")).agg(F.avg("seasonal_index").alias("m"))
    dated = series.withColumn("weekday", (F.weekday("date") + 1).cast("int")).withColumn("month", F.month("date"))
    known = dated.join(own, ["mall_id", "weekday"]).join(F.broadcast(months), "month")  # at most twelve rows
    return known.where("w > 0 and m > 0").select("mall_id", "date", (F.col("x") / F.col("w") / F.col("m")).alias("x"))


def best_cuts(values: np.ndarray) -> list[int]:
    """Starts of the runs of the cheapest division of a series, found by dynamic programming.

    A run costs the squared differences of its values from their mean, and
    each run after the first costs twice the series' variance times the
    logarithm of its length.  A start is dropped for good once even without
    that extra cost it can't beat a later one (PELT), so the work grows little
    faster than the series where changes are frequent.  Of equal costs the
    division with the fewest runs wins, then the one with the earliest cuts.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = np.r_[0, centred.cumsum()], np.r_[0, np.square(centred).cumsum()]
    tie = TIE * np.square(values).sum()
    extra = 2 * squares[-1] / n * log(n)
    best, cuts = np.zeros(n + 1), [()]
    best[0] = -extra
    starts = np.array([0])
    for end in range(1, n + 1):
        run = squares[end] - squares[starts] - np.square(sums[end] - sums[starts]) / (end - starts)
        costs = best[starts] + run
        least = costs.min()
        equal = starts[costs <= least + tie]
        cuts.append(min(((*cuts[s], int(s)) for s in equal), key=lambda c: (len(c), c)))
        best[end] = least + extra
        starts = np.append(starts[costs <= best[end] + tie], end)
    return list(cuts[n])


def change_points(series: DataFrame) -> DataFrame:
    """``(mall_id, run, first_date, last_date, days, level)``: runs of days with one level, per mall, in order.

    Takes ``(mall_id, date, x)``, one row per mall and date, so a mall's series
    is bounded by the calendar and is cut in one task.  :func:`best_cuts`
    defines the runs; ``level`` is the mean of a run's values.  A constant
    series is one run; a mall without values has none.
    """
    schema = "mall_id long, run int, first_date date, last_date date, days long, level double"

    def cut(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        values, dates = table.column("x").to_numpy(), table.column("date").to_pylist()
        starts = best_cuts(values)
        rows = [
            (key[0].as_py(), i + 1, dates[a], dates[b - 1], b - a, float(values[a:b].mean()))
            for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)]))
        ]
        types = [pa.int64(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in schema.split(", ")])

    return series.groupBy("mall_id").applyInArrow(cut, schema)
