"""Mix document sources to target weights by repeating or leaving out documents at random."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.llm.common import materialised, sized_broadcast

#: Largest mean of a single Poisson draw; larger rates are sums of several draws.
MAX_MEAN = 16.0
#: A draw of mean 16 exceeds this with a probability below 2 ** -53, the resolution of the uniform numbers.
MAX_DRAW = 80


def _uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(float(2**53))


def source_rates(docs: DataFrame, weights: Mapping[str, float] | None, exponent: float) -> DataFrame:
    """``(source, rate)``: mean repetitions that bring each source to its share of all characters."""
    size = F.greatest(F.length("text"), F.lit(1))
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.sum(F.coalesce(size, F.lit(1))).cast("double").alias("size")
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        weighted = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    total = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    return weighted.crossJoin(F.broadcast(total)).select(  # one row
        "source", F.coalesce(F.try_divide(F.col("weight") * F.col("all_size"), F.col("all_weight") * F.col("size")), F.lit(0.0)).alias("rate")
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.5, seed: int = 0
) -> DataFrame:
    """Repeat documents so that sources reach target weights, in globally shuffled order.

    ``weights`` gives each source's share of characters; a source it does not
    name is left out.  Without it, shares follow the source sizes to the power
    ``exponent``, which lifts small sources and keeps about the input's total
    size.  A document's number of copies is a Poisson draw with its source's
    mean, inverted from a number hashed from the seed and ``doc_id``, so that a
    rerun draws the same.  Returns the input columns, one row per copy.  Rows
    that repeat a ``doc_id`` are drawn alike; a null source is a source named
    ``""``; null and empty texts count as one character.
    """
    rates = source_rates(docs.select("source", "text"), weights, exponent)
    draws = F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1))
    steps = F.sequence(F.lit(1), F.lit(MAX_DRAW))
    # Probabilities of 0, 1, ... by p(k) = p(k - 1) * mean / k, then their running sums.
    chances = F.aggregate(
        steps,
        F.struct(F.exp(-F.col("mean")).alias("p"), F.array(F.exp(-F.col("mean"))).alias("cdf")),
        lambda acc, k: F.struct(
            (acc["p"] * F.col("mean") / k).alias("p"),
            F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + acc["p"] * F.col("mean") / k)).alias("cdf"),
        ),
        lambda acc: acc["cdf"],
    )
    table = materialised(
        rates.withColumn("draws", draws.cast("int")).withColumn("mean", F.col("rate") / F.col("draws"))
        .select(F.col("source").alias("name"), "draws", chances.alias("cdf"))
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    drawn = rows.join(sized_broadcast(table), F.coalesce("row.source", F.lit("")) == F.col("name"))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda n, j: n + F.size(F.filter("cdf", lambda c: c <= _uniform(seed, F.col("row.doc_id"), j))),
    )
    repeated = drawn.select("row", copies.alias("n")).where("n > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy")
    shuffled = repeated.withColumn("place", order).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*")
