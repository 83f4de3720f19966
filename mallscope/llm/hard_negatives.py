"""Hard negatives: for each anchor and positive, the differently labelled vectors that score just below the positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mallscope.llm.common import materialised

#: Vectors in one block of the corpus, and anchors in one block of queries; every two blocks meet in a task.
ROWS, ANCHORS = 8192, 8192
#: Dimensions that are accumulated at once, and anchors that are searched at once.
STEP, BATCH = 8, 16
#: Search thresholds as shares of the largest score that an anchor could reach; the last one admits every vector.
LEVELS = (0.8, 0.65, 0.5, 0.4, 0.3, 0.2, -1.0)
#: Integer products are exact in double precision up to this size.
EXACT = 2.0**53
WANTED = "array<struct<id: long, low: long, high: long>>"


def _norms(left: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left).sum(axis=1))


class Index:
    """Inverted index of a block of vectors for one threshold.

    Dimensions are ordered by their weight in the block, heaviest first.  A
    vector's last dimensions are left out as far as their norm shows that they
    alone can't lift any score to the threshold, so the lists get shorter from
    step to step.
    """

    def __init__(self, vectors: np.ndarray, tails: np.ndarray, level: float):
        steps = np.minimum((tails >= level * tails[0].max()).sum(axis=0), len(tails) - 1)  # steps to index per vector
        self.places = np.argsort(-steps, kind="stable")
        self.steps = steps[self.places]
        self.rest = tails[self.steps, self.places]
        listed = np.searchsorted(-self.steps, -np.arange(self.steps.max(initial=0)), side="left")
        self.lists = [vectors[self.places[:n], STEP * s : STEP * (s + 1)] for s, n in enumerate(listed)]

    def near(self, anchors: np.ndarray, tails: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, vector) that may score at least ``least`` by partial scores and remaining norms."""
        partial = np.zeros((len(anchors), len(self.places)))
        for step, part in enumerate(self.lists):
            partial[:, : len(part)] += anchors[:, step * STEP : (step + 1) * STEP] @ part.T
        i, j = (partial + tails[self.steps].T * self.rest >= least[:, None]).nonzero()
        return i, self.places[j]


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of row pairs."""
    if not a.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < EXACT:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    return np.array([sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a, b)], np.int64)


def _search(corpus: dict, anchors: dict, same: bool, count: int) -> Iterator[tuple]:
    """``(anchor, wanted id, vector, score)``: each window's first ``count`` vectors of the block.

    The threshold starts high and is lowered until a window is full or its
    lower end is reached.
    """
    order = np.argsort(-np.square(corpus["vector"]).sum(axis=0))
    vectors, queries = corpus["vector"][:, order], anchors["vector"][:, order]
    starts = range(0, vectors.shape[1] + STEP, STEP)
    tails = np.stack([_norms(vectors[:, s:]) for s in starts])
    query_tails = np.stack([_norms(queries[:, s:]) for s in starts])
    indexes: dict[float, Index] = {}
    for first in range(0, len(queries), BATCH):
        waiting = {i: list(anchors["wanted"][i]) for i in range(first, min(first + BATCH, len(queries)))}
        for level in LEVELS:
            some = np.array([i for i, w in waiting.items() if w], np.int64)
            if not some.size:
                break
            most = tails[0].max() * query_tails[0, some]
            limit = level * most if level > 0 else np.full(len(some), -np.inf)
            # A threshold above all windows finds nothing that they could use.
            use = np.array([level <= 0 or any(w["high"] is None or w["high"] >= t for w in waiting[i]) for i, t in zip(some, limit)])
            some, limit, most = some[use], limit[use], most[use]
            if not some.size:
                continue
            if level not in indexes:
                indexes[level] = Index(vectors, tails, level)
            who, row = indexes[level].near(queries[some], query_tails[:, some], limit - 1e-9 * most)  # for rounding
            right = (corpus["label"][row] == anchors["label"][some[who]]) == same
            right &= corpus["id"][row] != anchors["id"][some[who]]
            who, row = who[right], row[right]
            score = _scores(vectors[row], queries[some[who]])
            ranked = np.lexsort((corpus["id"][row], -score, who))
            who, row, score = who[ranked], row[ranked], score[ranked]
            cuts = np.searchsorted(who, np.arange(len(some) + 1))
            for k, i in enumerate(some):
                mine, ids, left = score[cuts[k] : cuts[k + 1]], corpus["id"][row[cuts[k] : cuts[k + 1]]], []
                for window in waiting[i]:
                    low, high = window["low"], window["high"]
                    fits = np.ones(len(mine), bool) if high is None else (mine <= high) & (mine >= low)
                    found = np.flatnonzero(fits & (mine >= limit[k]))[:count]
                    if len(found) == count or level <= 0 or (low is not None and low >= limit[k]):
                        yield from ((int(anchors["id"][i]), window["id"], int(ids[x]), int(mine[x])) for x in found)
                    else:
                        left.append(window)
                waiting[i] = left


def _block(table: pa.Table) -> dict:
    flat = table.column("vector").combine_chunks().values.to_numpy(zero_copy_only=False)
    block = {"id": table.column("vec_id").to_numpy(), "label": table.column("label").to_numpy()}
    block["vector"] = flat.reshape(table.num_rows, -1)
    return block | ({"wanted": table.column("wanted").to_pylist()} if "wanted" in table.column_names else {})


def _best(rows: DataFrame, anchors: DataFrame, same: bool, count: int) -> DataFrame:
    """``(anchor_id, wanted_id, vec_id, score, rank)``: the first ``count`` vectors of each window of each anchor.

    Rows and anchors are dealt into blocks by their ids, whatever their labels,
    and every two blocks meet once; each sends at most ``count`` vectors per window on.
    """
    row_blocks, anchor_blocks = 1 + rows.count() // ROWS, 1 + anchors.count() // ANCHORS

    key = ["size", "row_block", "anchor_block"]

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int):
        columns = [F.col(c).alias(c) for c in df.columns]  # named anew, as both sides stem from one table
        placed = df.select(*columns, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(own))
        # The number of tasks is set: blocks are small for adaptive execution, but not the work on them.
        every = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return every.repartition(2 * row_blocks * anchor_blocks, *key).groupBy(*key)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = _search(_block(left), _block(right), same, count) if len(left) and len(right) else ()
        found = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(x, pa.int64()) for x in found], ["anchor_id", "wanted_id", "vec_id", "score"])

    found = (
        dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
        .cogroup(dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks))
        .applyInArrow(run, "anchor_id long, wanted_id long, vec_id long, score long")
    )
    window = Window.partitionBy("anchor_id", "wanted_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= count)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: str = "vec_id % 100 = 0",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for contrastive training.

    Scores are inner products of the vectors' components, each multiplied by
    ``scale`` and rounded down, so they are exact integers; of equal scores the
    smaller ``vec_id`` comes first.  ``anchors`` is an SQL condition that picks
    the anchors.  An anchor's positives are its ``positives`` best other
    vectors of the same label.  For each positive, the negatives are the first
    ``negatives`` vectors of other labels that score between ``low`` and
    ``high`` percent of the positive, both included.  Every vector is searched:
    thresholds are lowered until the windows are full.

    Rows with a null id or label, a null or empty vector, or any null or
    non-finite component take no part; only vectors of equal length are
    compared.  Fewer rows than asked for are returned as they are; a positive
    with a score below 0 has no negatives.  ``vec_id`` must be unique.  Other columns are
    ignored.  A score beyond 64 bits is an error.
    """
    value = F.col("embedding").cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad)
    # Beyond this size a double is whole already, and too large for the integer that rounding down gives.
    down = F.transform(value, lambda x: F.when(F.abs(scale * x) < 2.0**62, F.floor(scale * x).cast("double")).otherwise(scale * x))
    rows = materialised(
        usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                      F.size("embedding").alias("size"), down.alias("vector"))
    )
    chosen = rows.where(anchors)
    null = F.lit(None).cast("long")
    any_score = F.array(F.struct(F.col("vec_id").alias("id"), null.alias("low"), null.alias("high"))).cast(WANTED)
    near = materialised(_best(rows, chosen.withColumn("wanted", any_score), True, positives))
    score = F.col("score").cast("decimal(38,0)")
    window = F.struct(
        F.col("vec_id").alias("id"),
        F.ceil(score * low / 100).cast("long").alias("low"),
        F.floor(score * high / 100).cast("long").alias("high"),
    )
    wanted = near.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window).cast(WANTED).alias("wanted"))
    found = _best(rows, chosen.join(wanted, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), False, negatives)
    scores = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = found.withColumnsRenamed({"wanted_id": "positive_id", "vec_id": "negative_id", "score": "negative_score"})
    return named.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
