"""Line dedup: remove lines that many sites share, by the number of distinct sites per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that is stripped before lines are compared.
BLANKS = " \t\r\x0b\x0c"
#: Relative error of a sketch with 2 ** 12 registers, times six: no true count lies further off.
BAND = 0.1


def line_key(line: Column) -> Column:
    """64-bit key of a line without outer white space.

    Two of 10^12 lines may share a key, but hardly one of them shares it with
    one of the few widespread lines, and only that would matter.
    """
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def widespread_lines(docs: DataFrame, min_sites: int) -> DataFrame:
    """``(line, first_doc)``: keys of lines found on at least ``min_sites`` sites, with the smallest document id.

    Every line's sites are counted with HyperLogLog sketches, which merge
    before and after the shuffle, so a line that a third of all documents
    share is no hot key.  Only lines whose estimate lies near the threshold
    have their distinct sites counted exactly.
    """
    lines = docs.select(
        F.col("doc_id").alias("doc"),
        F.coalesce("source", F.lit("")).alias("site"),
        F.explode(F.split("text", "\n")).alias("line"),
    ).where(F.btrim("line", F.lit(BLANKS)) != "")
    keyed = lines.select("doc", "site", line_key(F.col("line")).alias("line"))
    spread = keyed.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(12))).alias("sites"), F.min("doc").alias("first_doc")
    )
    likely = spread.where(F.col("sites") >= min_sites * (1 - BAND))
    near = likely.where(F.col("sites") <= min_sites * (1 + BAND))
    exact = (
        keyed.join(near.select("line"), "line", "left_semi")
        .groupBy("line", "site").count()
        .groupBy("line").agg(F.count("site").alias("exact_sites"))
    )
    counted = likely.join(exact, "line", "left")
    return counted.where(F.coalesce("exact_sites", "sites") >= min_sites).select("line", "first_doc")


def dedup_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Remove lines that at least ``min_sites`` distinct sites (``source``) share.

    Such a line stays in the document with the smallest ``doc_id`` that has it,
    so one copy of each text remains in the corpus.  Lines are compared
    without outer white space; blank lines stay.  Returns every input row with
    its columns, only ``text`` changed; a document may end up empty.  A null
    text stays null, a null source counts as one site, and repeated rows are
    treated alike.
    """
    wide = widespread_lines(docs.select("doc_id", "source", "text"), min_sites)
    lines = docs.select(F.col("doc_id").alias("doc"), F.explode(F.split("text", "\n")).alias("text")).select(
        "doc", line_key(F.col("text")).alias("line")
    )
    drop = lines.join(wide, "line").where("doc > first_doc").groupBy("doc").agg(F.collect_set("line").alias("drop"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    marked = rows.join(drop, F.col("row.doc_id") == F.col("doc"), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda x: ~F.array_contains("drop", line_key(x)))
    text = F.when(F.col("drop").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return marked.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
