"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.session import ensure_checkpoint_dir


def with_overall(df: DataFrame, *aggs: Column) -> DataFrame:
    """Attach whole-table aggregates of ``df`` to each of its rows.

    The aggregates form a one-row table (a global aggregate always has
    exactly one row), computed with a partial aggregate per task and then
    broadcast, so no all-rows window funnels the table into one partition.
    """
    return attach_single_row(df, df.agg(*aggs))


def attach_single_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row table (a global aggregate) to every row of ``df``.

    Callers pass only tables that have exactly one row by construction (an
    aggregate without grouping), so the broadcast side has a fixed size and
    the join multiplies nothing.
    """
    return df.crossJoin(F.broadcast(single_row))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def row_numbers(df: DataFrame, *order: Column, name: str = "row_number") -> DataFrame:
    """Number all rows of ``df`` from 1 in the given order, without sorting them in one task.

    Rows are cut into ranges of the whole sort key, so ties in its first part
    are split too.  The ranges are checkpointed, since a repeated cut could
    fall elsewhere; each is numbered by itself, after the rows of earlier ones.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()
    sizes = placed.groupBy("__range").agg(F.count("*").alias("__size"))  # one row per range
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return placed.withColumn(name, inside).join(F.broadcast(starts), "__range").withColumn(
        name, F.col(name) + F.col("__start")
    ).drop("__range", "__start")


def ranked_distinct(
    df: DataFrame, groups: list[str], value: str, ranges: int = 16, count: str | None = None
) -> DataFrame:
    """``(groups..., value, count, below, group_size)`` for each distinct non-null value of a group.

    ``below`` is the number of the group's rows with a strictly smaller
    value; ``count`` may name a column that says how many rows a row stands
    for.  Exact, and safe when one group holds a large share of the rows:

    1. rows are reduced to distinct ``(groups, value)`` counts, so ties
       collapse to one row;
    2. each group's distinct values are cut into ``ranges`` value ranges at
       approximate quantiles (equal values always share a range);
    3. per (group, range) totals, ordered by a window over the few ranges of
       a group, give the rows in lower ranges;
    4. a window partitioned by (group, range) adds the smaller values inside
       the range.

    So no task orders more than about 1/``ranges`` of a group's distinct values.
    The distinct-value table feeds four steps, so it is checkpointed once in
    the session's shared folder (this runs a job) rather than re-derived from
    ``df`` by each of them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*groups, value]
    distinct = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg((F.sum(count) if count else F.count(F.lit(1))).alias("count"))
        .checkpoint(eager=True)
    )
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = distinct.groupBy(*groups).agg(F.percentile_approx(value, cuts, 1000).alias("__bounds"))
    ranged = null_safe_join(distinct, bounds, groups) if groups else attach_single_row(distinct, bounds)
    ranged = ranged.select(*keys, "count", F.size(F.filter("__bounds", lambda b: b < F.col(value))).alias("__r"))
    totals = ranged.groupBy(*groups, "__r").agg(F.sum("count").alias("__rc"))
    per_group = Window.partitionBy(*groups)
    totals = totals.select(
        *groups,
        "__r",
        F.coalesce(
            F.sum("__rc").over(per_group.orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__lower"),
        F.sum("__rc").over(per_group).alias("group_size"),
    )
    in_range = Window.partitionBy(*groups, "__r").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counted = ranged.select(
        *keys, "count", "__r", F.coalesce(F.sum("count").over(in_range), F.lit(0)).alias("__within")
    )
    return null_safe_join(counted, totals, [*groups, "__r"]).select(
        *keys, "count", (F.col("__lower") + F.col("__within")).alias("below"), "group_size"
    )


def count_below(
    df: DataFrame,
    groups: list[str],
    value: str,
    below: str = "below",
    size: str = "group_size",
) -> DataFrame:
    """Add, per row, how many rows of its group have a strictly smaller ``value``.

    The counts come from :func:`ranked_distinct` (split into value ranges, so
    a dominant group is ordered by many tasks) and are joined back on
    ``(groups, value)``.  ``size`` is the number of non-null values in the
    group; rows with a NULL ``value`` get NULL in both columns.  They match
    nothing, so a salt spreads them over the tasks of the join.
    """
    counted = ranked_distinct(df, groups, value).select(
        *groups, value, F.col("below").alias(below), F.col("group_size").alias(size), F.lit(0).cast("long").alias("__salt")
    )
    salted = df.withColumn("__salt", F.when(F.col(value).isNull(), F.xxhash64(*df.columns)).otherwise(F.lit(0)))
    return null_safe_join(salted, counted, [*groups, value, "__salt"], "left").drop("__salt")


def exact_quantiles(
    df: DataFrame, groups: list[str], value: str, probs: list[float], out: str = "q", count: str | None = None
) -> DataFrame:
    """Exact quantiles per group by linear interpolation at position ``(n - 1) * p``.

    Built on :func:`ranked_distinct`: every distinct value knows the ranks it
    occupies, so it can tell by itself whether it sits at the lower or upper
    neighbour of a target position; the few matching rows are then combined
    per group.  No group is gathered into one buffer or one ordered task.
    Groups without values get no row.  ``count`` is that of :func:`ranked_distinct`.
    """
    ranked = ranked_distinct(df, groups, value, count=count)
    n = F.col("group_size")
    first, last = F.col("below") + 1, F.col("below") + F.col("count")
    marks = []
    for i, p in enumerate(probs):
        pos = F.lit(1.0) + (n - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        marks.append(
            F.struct(
                F.lit(i).alias("i"),
                ((first <= lo) & (lo <= last)).alias("is_lo"),
                ((first <= hi) & (hi <= last)).alias("is_hi"),
                (pos - lo).alias("frac"),
            )
        )
    hits = (
        ranked.select(*groups, F.col(value).cast("double").alias("__v"), F.explode(F.array(*marks)).alias("m"))
        .where(F.col("m.is_lo") | F.col("m.is_hi"))
        .groupBy(*groups, "m.i")
        .agg(
            F.max(F.when(F.col("m.is_lo"), F.col("__v"))).alias("__lo"),
            F.max(F.when(F.col("m.is_hi"), F.col("__v"))).alias("__hi"),
            F.max("m.frac").alias("__f"),
        )
        .select(*groups, "i", (F.col("__lo") + F.col("__f") * (F.col("__hi") - F.col("__lo"))).alias("__q"))
    )
    return hits.groupBy(*groups).agg(
        F.array(*[F.max(F.when(F.col("i") == i, F.col("__q"))) for i in range(len(probs))]).alias(out)
    )
