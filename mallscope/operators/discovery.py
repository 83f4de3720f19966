"""Finding what tables do not say: spellings that mean the same, and columns that determine others."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mallscope.session import ensure_checkpoint_dir

#: Columns with labels and names, per table.
LABELS = {
    "dim_malls": ("country", "mall_name"),
    "dim_blocks": ("block_type", "store_name", "bl1_label", "bl2_label", "bl3_label", "gla_category"),
}
#: Characters in a piece of text.
PIECE = 3


def label_variants(
    tables: Mapping[str, DataFrame], labels: Mapping[str, tuple[str, ...]] = LABELS, min_similarity: float = 0.8
) -> DataFrame:
    """``(table_name, column_name, value_a, value_b, similarity, rows_a, rows_b)``: pairs of different values
    of a column that resemble each other at least by ``min_similarity``.

    Surrounding spaces and case don't count.  A value's pieces are all runs of
    three characters in it, with a space added at each end; the similarity of
    two values is the share of their pieces that both have.  Values of spaces
    only have no pieces and are left out, as are nulls.

    No two values are compared that can't be similar enough: pieces are ordered
    by how few values have them, and similar values must share one of each
    other's first pieces, be of similar size, and have enough pieces left after
    that one.  Every pair above the threshold is found.
    """
    parts = []
    for table, names in labels.items():
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])).alias("c")
        counted = tables[table].select(cells).select("c.*").where("value is not null").groupBy("column_name", "value")
        parts.append(counted.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "*"))
    values = parts[0]
    for part in parts[1:]:
        values = values.unionByName(part)
    ensure_checkpoint_dir(values.sparkSession)
    place = ["table_name", "column_name"]
    values = values.withColumn("form", F.lower(F.trim("value"))).where("form != ''").checkpoint()

    text = F.concat(F.lit(" "), "form", F.lit(" "))
    pieces = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - PIECE + 1), lambda i: F.substring(text, i, PIECE)))
    forms = values.select(*place, "form").distinct().withColumn("pieces", pieces)
    spread = forms.select(*place, "form", F.explode("pieces").alias("piece"))
    frequency = spread.groupBy(*place, "piece").agg(F.count(F.lit(1)).alias("n"))
    ordered = (
        spread.join(frequency, [*place, "piece"])
        .groupBy(*place, "form")
        .agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).getField("piece").alias("pieces"))
        .withColumn("size", F.size("pieces"))
        .checkpoint()
    )
    first = F.col("size") - F.ceil(min_similarity * F.col("size") - 1e-9).cast("int") + 1
    heads = ordered.select(*place, "form", "size", F.posexplode(F.slice("pieces", F.lit(1), first)).alias("at", "piece"))
    other = heads.withColumnsRenamed({"form": "form_b", "size": "size_b", "at": "at_b"})
    shared = F.ceil(min_similarity / (1 + min_similarity) * (F.col("size") + F.col("size_b")) - 1e-9)
    left = F.least(F.col("size") - F.col("at"), F.col("size_b") - F.col("at_b"))
    sizes = F.least("size", "size_b") >= min_similarity * F.greatest("size", "size_b") - 1e-9
    found = heads.join(other, [*place, "piece"]).where((F.col("form") < F.col("form_b")) & sizes & (left >= shared))
    pairs = found.select(*place, "form", "form_b").distinct()
    sets = ordered.select(*place, "form", "pieces")
    both = F.size(F.array_intersect("pieces", "pieces_b"))
    pairs = (
        pairs.join(sets, [*place, "form"])
        .join(sets.withColumnsRenamed({"form": "form_b", "pieces": "pieces_b"}), [*place, "form_b"])
        .withColumn("similarity", both / (F.size("pieces") + F.size("pieces_b") - both))
        .where(F.col("similarity") >= min_similarity)
        .select(*place, "form", "form_b", "similarity")
    )
    same = ordered.select(*place, "form", F.col("form").alias("form_b"), F.lit(1.0).alias("similarity"))
    a = values.select(*place, "form", F.struct("value", "rows").alias("a"))
    b = values.select(*place, F.col("form").alias("form_b"), F.struct("value", "rows").alias("b"))
    named = pairs.unionByName(same).join(a, [*place, "form"]).join(b, [*place, "form_b"])
    named = named.where((F.col("form") != F.col("form_b")) | (F.col("a.value") < F.col("b.value")))
    low, high = F.least("a", "b"), F.greatest("a", "b")
    return named.select(
        *place, low["value"].alias("value_a"), high["value"].alias("value_b"), "similarity",
        low["rows"].alias("rows_a"), high["rows"].alias("rows_b"),
    )


def _most_kept(df: DataFrame, sets: list[int]) -> dict[tuple[int, int], int]:
    """``(columns, dependent) -> rows``: how many rows can stay for the other columns of a set to determine the dependent.

    Sets of columns are given as bits.  One job counts the rows of every
    combination of values for all sets; the most frequent value of the
    dependent stays.
    """
    has = lambda place: (F.col("set").bitwiseAND(F.lit(1 << place))) != 0
    spread = df.select("*", F.explode(F.lit(sets)).alias("set"))
    masked = [F.when(has(i), F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)]
    names = [f"c{i}" for i in range(len(df.columns))]
    counted = spread.select("set", *masked).groupBy("set", *names).agg(F.count(F.lit(1)).alias("n"))
    inside = F.filter(F.sequence(F.lit(0), F.lit(len(names) - 1)), lambda i: F.getbit(F.col("set"), i) == 1)
    each = counted.select("*", F.explode(inside).alias("dependent"))
    others = [F.when(F.col("dependent") != i, F.col(c)).alias(c) for i, c in enumerate(names)]
    most = each.select("set", "dependent", "n", *others).groupBy("set", "dependent", *names).agg(F.max("n").alias("n"))
    rows = most.groupBy("set", "dependent").agg(F.sum("n").alias("kept")).collect()  # columns times sets
    return {(r.set, r.dependent): r.kept for r in rows}


def column_dependencies(df: DataFrame, max_share: float = 0.02, sets_at_once: int = 64) -> DataFrame:
    """``(determinant, dependent, broken_rows, broken_share)``: minimal sets of columns that determine another one.

    ``broken_rows`` is the smallest number of rows whose removal makes the rule
    hold; rules that break for more than ``max_share`` of the rows are left
    out, and so are those of which a part of the determinant does as well.
    Null is a value like any other.

    The search goes from single columns to larger sets.  More columns never
    break more rows, so a column that all others together don't determine is
    given up at once, and a set is tried only if none of its parts was found.
    Each step reads the table, written once, for up to ``sets_at_once`` sets.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df, names = df.checkpoint(), df.columns
    total, full = df.count(), (1 << len(names)) - 1
    kept: dict[tuple[int, int], int] = _most_kept(df, [full]) if total else {}
    holds = lambda columns, dependent: total - kept[columns, dependent] <= max_share * total
    open_, found = {d for d in range(len(names)) if total and holds(full, d)}, []
    for size in range(1, len(names)):
        tests = []
        for dependent in open_:
            smaller = [s for s, d, _ in found if d == dependent]
            for places in combinations([i for i in range(len(names)) if i != dependent], size):
                determinant = sum(1 << i for i in places)
                if not any(s & determinant == s for s in smaller):
                    tests.append((determinant, dependent))
        sets = sorted({s | 1 << d for s, d in tests} - {full})
        for start in range(0, len(sets), sets_at_once):
            kept |= _most_kept(df, sets[start : start + sets_at_once])
        found += [(s, d, total - kept[s | 1 << d, d]) for s, d in tests if holds(s | 1 << d, d)]
    rows = [([n for i, n in enumerate(names) if s >> i & 1], names[d], broken, broken / total) for s, d, broken in found]
    return df.sparkSession.createDataFrame(rows, "determinant array<string>, dependent string, broken_rows long, broken_share double")
