"""URL filter: prefix rules, and a character language-model ratio for all other URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mallscope.llm.common import LOWER, UPPER, materialised

#: (verdict, host, path): a rule holds for its host and all subdomains, for paths that start with its path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Times that a context must have been seen before the language models use it; else they use a shorter one.
SEEN = 4
#: Probability of any character where a model has seen nothing.
UNSEEN = 1 / 256
#: A context is common if it precedes at least one of so many characters.  Common contexts are counted in one small table.
COMMON = 2000
#: Distinct URLs whose characters tell which contexts are common.  The choice decides how work is dealt, not the scores.
SAMPLE = 5000
#: Characters of URLs that one task estimates, about.
TASK = 100_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty when it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _by_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], value) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):  # the longest is tested first
        fits = ((host == rule[1]) | host.endswith(f".{rule[1]}")) & path.startswith(rule[2])
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _with_contexts(urls: DataFrame, longest: int) -> DataFrame:
    """Each character of each ``text`` after its start mark, with each context of up to ``longest`` characters.

    ``gram`` holds the character after its longest context, ``size`` is that of ``context``.
    """
    at = F.col("at")
    gram = F.substring("text", F.greatest(at - longest, F.lit(1)), F.least(at, F.lit(longest + 1)))
    first = F.least(F.lit(2), F.length("text"))  # an empty URL has only its start mark
    places = urls.withColumn("at", F.explode(F.sequence(first, F.length("text"))))
    sizes = F.explode(F.sequence(F.lit(0), F.length("gram") - 1))
    return places.withColumn("gram", gram).drop("text").withColumn("size", sizes).withColumn("context", _context("size"))


def _context(size: str) -> Column:
    """The last ``size`` characters before the one that ends ``gram``."""
    return F.expr(f"substring(gram, length(gram) - ({size}), {size})")


def _common_contexts(urls: DataFrame, longest: int) -> DataFrame:
    """Contexts that are common in ``urls``, at most ``COMMON`` of each size; with each one, all its ends."""
    whole = urls.agg(F.sum(F.length("text") - 1)).first()[0] or 0
    counts = _with_contexts(urls, longest).groupBy("context").count()
    return materialised(counts.where(F.col("count") * COMMON >= whole).select("context"))


def _interpolated(first: Column, verdict: str) -> Column:
    """Probability of a character after the contexts in ``steps``, from the shortest to the longest.

    Each class has a variable-order Markov model: the estimate after a context
    is interpolated with the one after the context without its first character
    and so on, and a context weighs more the more often it was seen and the
    fewer different characters followed it.
    """

    def longer(p: Column, step: Column) -> Column:
        weight = step[f"{verdict}_all"] + step[f"{verdict}_kinds"]
        return F.when(step["used"] & (weight > 0), (step[verdict] + step[f"{verdict}_kinds"] * p) / weight).otherwise(p)

    return F.aggregate("steps", first, longer)


def _counted(ends: DataFrame, keep: Column, *group: str) -> DataFrame:
    """``ends`` with what followed each ``context`` in each class: the same character, all, and how many different ones.

    Rows with the same context must share the columns ``group``.  ``used``
    tells if the context was seen often enough; other rows are dropped unless ``keep`` holds.
    """
    ends = ends.withColumn("char", F.right("gram", F.lit(1)))
    context, event = Window.partitionBy(*group, "context"), Window.partitionBy(*group, "context", "char")
    sums = {f"{x}_all": F.sum(x).over(context) for x in ("allow", "block")}
    ends = ends.withColumns(sums).withColumn("used", F.col("allow_all") + F.col("block_all") >= SEEN)
    ends = ends.where(F.col("used") | keep)
    ends = ends.withColumns({"rows": F.count("*").over(event), **{x: F.sum(x).over(event) for x in ("allow", "block")}})
    once = {x: F.when(F.col(x) > 0, 1 / F.col("rows")).otherwise(0.0) for x in ("allow", "block")}  # adds up to 1
    return ends.withColumns({f"{x}_kinds": F.round(F.sum(once[x]).over(context)) for x in once}).drop("char", "rows")


#: What is known of each context of a character.
STEP = ("size", "used", "allow", "allow_all", "allow_kinds", "block", "block_all", "block_kinds")


def _scores(urls: DataFrame) -> DataFrame:
    """``urls`` with their ``score``; the models learn from those that have a rule and aren't held out.

    Common contexts are counted for all URLs together.  A longer context is
    counted in the group of all characters that share the shortest of its ends
    that is not common.  So each character is shuffled once, and no group has
    more than a small share of them.
    """
    length = F.length("host") + F.length("path")
    n, whole = urls.agg(F.count("*"), F.coalesce(F.sum(length), F.lit(0))).first()
    longest, tasks = whole.bit_length(), 1 + whole // TASK
    text = F.concat(F.lit("^"), "host", "path").alias("text")
    some = F.pmod(F.xxhash64("host", "path", F.lit(1)), F.lit(1 + n // SAMPLE)) == 0
    common = _common_contexts(urls.where(some).select(text), longest)

    label = F.when(~F.col("held_out"), F.col("by_rule")).alias("label")
    texts = urls.select("url_id", label, text).repartition(tasks, "url_id")  # small rows, but much work for each
    found = _with_contexts(texts, longest).join(F.broadcast(common), "context")
    places = found.groupBy("url_id", "at", "gram", "label").agg(F.max("size").alias("common"))
    of_class = [F.count_if(F.col("label") == x).alias(x) for x in ("allow", "block")]

    start = F.right("gram", F.col("common") + 1)
    counts = materialised(places.groupBy(start.alias("gram")).agg(*of_class))
    ends = counts.withColumn("size", F.explode(F.sequence(F.lit(0), F.length("gram") - 1)))
    steps = _counted(ends.withColumn("context", _context("size")), F.lit(True)).groupBy("gram")
    steps = steps.agg(F.sort_array(F.collect_list(F.struct(*STEP))).alias("steps"))
    first = [_interpolated(F.lit(UNSEEN), x).alias(f"{x}_first") for x in ("allow", "block")]
    known = materialised(steps.select(F.col("gram").alias("start"), *first))

    # Where all of the context is common, nothing more is counted and any group will do.
    more = F.length("gram") - 1 > F.col("common")
    group = F.when(more, F.hash(_context("common + 1"))).otherwise(F.hash("url_id", "at"))
    dealt = places.select("url_id", "gram", "label", "common", group.alias("group")).repartition(tasks, "group")
    grams = dealt.groupBy("group", "gram", "common").agg(*of_class, F.collect_list("url_id").alias("url_ids"))
    sizes = F.sequence(F.least(F.col("common") + 1, F.length("gram") - 1), F.length("gram") - 1)
    ends = grams.withColumn("size", F.explode(sizes)).withColumn("context", _context("size"))
    shortest = F.col("size") <= F.col("common") + 1
    ends = _counted(ends.withColumn("url_ids", F.when(shortest, F.col("url_ids"))), shortest, "group")
    ends = ends.withColumn("used", F.col("used") & (F.col("size") > F.col("common")))
    steps = ends.groupBy("group", "gram", "common").agg(
        F.sort_array(F.collect_list(F.struct(*STEP, "url_ids"))).alias("steps")
    )
    steps = steps.withColumn("start", start).join(F.broadcast(known), "start")
    ratio = F.log(_interpolated(F.col("allow_first"), "allow")) - F.log(_interpolated(F.col("block_first"), "block"))
    ratios = steps.select(ratio.alias("ratio"), F.explode(F.col("steps")[0]["url_ids"]).alias("url_id"))
    sums = ratios.groupBy("url_id").agg(F.sum("ratio").alias("ratio"))
    score = F.col("ratio") / F.greatest(length, F.lit(1))
    return urls.join(sums, "url_id").select("host", "path", "by_rule", "held_out", score.alias("score"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge every page by its URL: ``page_id, host, path, rule, verdict, score``.

    The longest fitting rule decides.  Other URLs get the verdict of two
    character language models, one trained on the URLs that the rules accept
    and one on those that they reject: ``score`` is the mean difference of
    their log-likelihoods per character.  The models look back as far as the
    URLs repeat often enough, at most by the binary logarithm of all distinct
    URLs' total length, so they grow with the input.  A URL is allowed if it reaches
    the threshold that separates the two classes best on a fifth of the ruled
    URLs, which training leaves out.  A null or empty URL is scored like a
    single ``^``; with no ruled URLs of both classes the threshold is 0.
    Repeated rows and page ids are judged row by row; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = _by_rule(F.col("host"), F.col("path"), rules, lambda r: r[1] + r[2])
    ruled = parsed.withColumn("rule", rule).withColumn(
        "by_rule", _by_rule(F.col("host"), F.col("path"), rules, lambda r: r[0])
    )
    # One row per distinct address: page counts don't weigh the models, and hot URLs are scored once.
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    distinct = ruled.select("host", "path", "by_rule").distinct().withColumn("held_out", held_out)
    urls = materialised(distinct.withColumn("url_id", F.monotonically_increasing_id()))
    scored = materialised(_scores(urls))
    threshold = _threshold(scored.where("held_out and by_rule is not null"))
    judged = scored.crossJoin(F.broadcast(threshold)).select(  # one row
        "host", "path", "score", F.when(F.col("score") >= F.col("threshold"), "allow").otherwise("block").alias("by_model")
    )
    return ruled.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", "by_model").alias("verdict"), "score"
    )


def _threshold(labelled: DataFrame) -> DataFrame:
    """One row: the score, in steps of 0.01, with the best mean of both classes' hit rates; of several the one nearest 0."""
    steps = labelled.groupBy(F.round("score", 2).alias("step")).agg(  # a few thousand steps at most
        F.count_if(F.col("by_rule") == "allow").alias("good"), F.count_if(F.col("by_rule") == "block").alias("bad")
    )
    below, whole = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    hits = (F.sum("good").over(whole) - F.coalesce(F.sum("good").over(below), F.lit(0))) / F.sum("good").over(whole)
    rejected = F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.sum("bad").over(whole)
    # All scores above the step below separate the classes alike.
    nearest = F.greatest(F.max("step").over(below) + 0.01, F.least("step", F.lit(0.0)))
    best = steps.select(nearest.alias("step"), F.try_add(hits, rejected).alias("rate")).where("rate is not null")
    return best.agg(F.coalesce(F.max_by(F.col("step"), F.struct("rate", -F.abs("step"))), F.lit(0.0)).alias("threshold"))
