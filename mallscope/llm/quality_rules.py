"""Quality rules: fixed limits on text statistics, then robust multivariate outliers per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.llm.common import BROADCAST_ROWS, materialised

WHITE = r"[\x20\x09-\x0D]+"
WINDOW = 5
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Median of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.3567
#: Smallest standard deviation assumed for each transformed statistic: smaller differences mean nothing.
FLOORS = (0.7, 0.07, 0.25, 0.25)
GROUP = ("lang", "source")
#: Subsets of each group from which its estimate starts, and documents in each: small ones are often free of outliers.
STARTS, SUBSET = 24, 3
#: Starts that are refined to the end.
FINALISTS = 3


def _repeated_words(grams: str) -> tuple[Column, Column]:
    """Sorted (gram, place) pairs, null if no gram repeats; and, from those, the words that repeated grams cover."""
    pairs = F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i")))
    ordered = F.when(F.size(F.array_distinct(grams)) < F.size(grams), F.array_sort(pairs))
    same = F.filter(
        "ordered",
        lambda x, j: F.coalesce(F.get("ordered", j - 1)["g"] == x["g"], F.lit(False))
        | F.coalesce(F.get("ordered", j + 1)["g"] == x["g"], F.lit(False)),
    )
    starts = F.array_sort(F.transform(same, lambda x: x["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n")),
        lambda a: a["n"],
    )
    return ordered, F.coalesce(covered, F.lit(0))


def text_stats(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the statistics ``STATS`` of every whole text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", WHITE), "")
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\r\x0b\x0c")) != "")
    split = docs.select("doc_id", *keep, text.alias("text")).withColumns({"words": words, "lines": lines})
    # Word hashes are read by place: slicing the words once per window would take quadratic time.
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    grams = F.when(F.size("hashes") < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.size("hashes") - WINDOW),
            lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]),
        )
    )
    counted = split.select(
        "doc_id",
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashes.alias("hashes"),
    )
    ordered, covered = _repeated_words("grams")
    found = counted.withColumn("grams", grams).drop("hashes").withColumn("ordered", ordered).drop("grams")
    return found.select("doc_id", *keep, *STATS[:4], covered.cast("long").alias("n_repeat_words"))


def _vector() -> list[Column]:
    """Statistics on scales where clean texts of one language and source are about normal."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return [
        F.log(words.cast("double")),
        F.log(chars / words),
        F.log1p(100 * F.col("n_symbols") / chars),
        F.log1p(10 * F.col("n_repeat_words") / words),
    ]


def _centre(rows: DataFrame, p: int, *keys: str) -> DataFrame:
    """Per group and ``keys``: mean and Cholesky factor of the covariance of ``x0 .. x(p-1)``, and the log-determinant."""
    model = rows.groupBy(*GROUP, *keys).agg(
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(p)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i in range(p) for j in range(i + 1)],
    )
    for i in range(p):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (FLOORS[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            model = model.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    factor = [f"l{i}{j}" for i in range(p) for j in range(i + 1)]
    log_det = sum((2 * F.log(f"l{i}{i}") for i in range(1, p)), 2 * F.log("l00"))
    return model.select(*GROUP, *keys, *[f"m{i}" for i in range(p)], *factor, log_det.alias("log_det"))


def _starts(good: DataFrame, p: int) -> DataFrame:
    """Per group: estimates from ``STARTS`` small fixed subsets, chosen by hashes, and from all documents."""
    x = [f"x{i}" for i in range(p)]
    slot = F.pmod(F.xxhash64(*x), F.lit(STARTS * SUBSET))
    one = F.min(F.struct(F.xxhash64(F.lit(1), *x).alias("order"), *x)).alias("one")
    picked = good.groupBy(*GROUP, slot.alias("slot")).agg(one)
    subsets = picked.select(*GROUP, F.floor(F.col("slot") / SUBSET).alias("start"), *[f"one.{c}" for c in x])
    return _centre(subsets, p, "start").unionByName(_centre(good.withColumn("start", F.lit(-1).cast("long")), p, "start"))


def _best(model: DataFrame, count: int) -> DataFrame:
    """The ``count`` estimates of each group with the smallest determinants."""
    order = Window.partitionBy(*GROUP).orderBy("log_det", "start")  # at most STARTS + 1 rows a group
    return model.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")


def _distances(rows: DataFrame, model: DataFrame, p: int, *more: str) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance ``d2`` from their group's centre, and the model's columns ``more``."""
    found = rows.join(model, list(GROUP), "left")
    for i in range(p):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        found = found.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    d2 = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(1, p)), F.col("y0") * F.col("y0"))
    return found.withColumn("d2", d2).select(*rows.columns, *more, "d2")


def robust_centres(good: DataFrame, p: int, steps: int) -> DataFrame:
    """Minimum-covariance-determinant estimate of each group of ``good``, from its columns ``x0 .. x(p-1)``.

    Every start is refined by concentration steps over all rows: each refits
    centre and spread on the half of the rows closest to the last estimate,
    which never raises the determinant.  After two steps only the ``FINALISTS``
    with the smallest determinants go on, for ``steps`` more; the smallest wins.
    """
    groups = good.select(*GROUP).distinct().limit(BROADCAST_ROWS + 1).count()
    sized = F.broadcast if groups * (STARTS + 1) <= BROADCAST_ROWS else (lambda df: df)
    model = materialised(_starts(good, p))
    for step in range(2 + steps):
        if step == 2:
            model = materialised(_best(model, FINALISTS))
        far = _distances(good, sized(model), p, "start")
        half = far.groupBy(*GROUP, "start").agg(F.percentile_approx("d2", 0.5, 1000).alias("half"))
        closest = far.join(sized(half), [*GROUP, "start"]).where("d2 <= half")
        model = materialised(_centre(closest, p, "start"))
    return materialised(_best(model, 1).drop("start"))


def judge_quality(docs: DataFrame, cutoff: float = 60.0, steps: int = 4) -> DataFrame:
    """Judge every document: ``doc_id``, ``STATS``, ``base_failed``, ``kept`` and ``distance``.

    ``base_failed``: fewer than 10 words, or over 20 % of the words in five-word
    windows that repeat within the text.  The other documents are rejected as
    outliers: each language and source has a minimum-covariance-determinant
    estimate of centre and spread (``robust_centres``), which up to nearly half
    of its documents can't shift; a document goes if its squared Mahalanobis
    ``distance`` from that centre exceeds ``cutoff`` times what is usual.  Covariances have a floor, so
    small or uniform groups reject only gross outliers.  Null and empty texts
    fail the base rules; null languages and sources form groups of their own.
    """
    p = len(FLOORS)
    stats = text_stats(docs, GROUP).fillna("", list(GROUP))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = materialised(
        stats.withColumn("base_failed", failed).withColumns({f"x{i}": x for i, x in enumerate(_vector())})
    )
    good = rows.where("not base_failed").select(*GROUP, *[f"x{i}" for i in range(p)])
    model = robust_centres(good, p, steps)
    sized = F.broadcast if model.count() <= BROADCAST_ROWS else (lambda df: df)  # one row per group
    # The closest half spreads less than the whole: scale distances to the median they have for normal data.
    usual = F.greatest(F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0))
    half = _distances(good, sized(model), p).groupBy(*GROUP).agg(usual.alias("scale"))
    measured = _distances(rows, sized(model.join(half, list(GROUP))), p, "scale")
    distance = F.col("d2") / F.col("scale")
    return measured.select(
        "doc_id",
        *STATS,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(distance <= cutoff, F.lit(True))).alias("kept"),
        distance.alias("distance"),
    )
